"""A quality score from a small byte-level convolutional network.

Bytes are grouped into 32 symbols. Each learned filter spans six symbols; its
rectified response is averaged over chunks that overlap by half, and the
strongest chunk of the whole text counts. A logistic layer turns the filters'
maxima and the text's mean responses into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import utf8, with_fields

SYMBOLS = 32
WIDTH = 6
FILTERS = 16
HALF = 64  # positions in half a chunk
_PIECE = HALF << 12


def _symbols() -> np.ndarray:
    """Byte to symbol: vowels, other letters by case, digits, white space and single marks apart."""
    table = np.zeros(256, np.int32)
    groups = ["aeiou", "bcdfghjklm", "npqrstvwxyz", "AEIOU", "BCDFGHJKLM", "NPQRSTVWXYZ", "0123456789", " ", "\n", "\t\r", ".", ",",
              "!", "?", ":;", "'\"`", "-_", "/\\", "()[]{}", "<>", "#", "$", "%", "&", "*", "@", "|", "=+~^"]
    for i, group in enumerate(groups):
        table[list(group.encode())] = i + 1
    table[128:192] = len(groups) + 1
    table[192:] = len(groups) + 2
    return table


_TABLE = _symbols()


def _trigrams(data: np.ndarray) -> np.ndarray:
    symbols = _TABLE[data]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


class Network:
    """Filter weights (width x symbols x filters), filter bias, and the logistic layer's weights and bias."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.top = np.zeros(2 * FILTERS, np.float32)
        self.offset = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.top, self.offset]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Response of each half of every filter to each run of three symbols, so a position costs two look-ups."""
        first, second = (
            (self.filters[k][:, None, None] + self.filters[k + 1][None, :, None] + self.filters[k + 2][None, None, :]).reshape(-1, FILTERS)
            for k in (0, 3)
        )
        return first + self.bias, second

    def chunks(self, text: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Mean rectified response per half chunk (half chunks x filters)."""
        if len(text) < WIDTH:
            text = np.concatenate([text, np.full(WIDTH - len(text), 32, np.uint8)])
        parts = []
        for at in range(0, len(text) - WIDTH + 1, _PIECE):
            grams = _trigrams(text[at : at + _PIECE + WIDTH - 1])
            response = tables[0][grams[:-3]]
            response += tables[1][grams[3:]]
            np.maximum(response, 0, out=response)
            starts = np.arange(0, len(response), HALF)
            parts.append(np.add.reduceat(response, starts, axis=0) / np.diff(np.append(starts, len(response)))[:, None])
        return np.concatenate(parts)

    @staticmethod
    def pool(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features (largest chunk mean and overall mean of each filter) and the first half of each largest chunk."""
        chunk = (halves[:-1] + halves[1:]) / 2 if len(halves) > 1 else halves
        best = chunk.argmax(axis=0)
        return np.concatenate([chunk[best, np.arange(FILTERS)], halves.mean(axis=0)]), best

    def score(self, text: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> float:
        features, _ = self.pool(self.chunks(text, tables))
        return float(1 / (1 + np.exp(-np.clip(features @ self.top + self.offset[0], -30, 30))))


def train(texts: list[bytes], labels: list[int], steps: int = 600, batch: int = 32, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit the network by Adam on the logistic loss; gradients reach the filters through each text's largest chunks."""
    net, random = Network(seed), np.random.default_rng(seed)
    data = [np.frombuffer(t if len(t) >= WIDTH else t + b" " * (WIDTH - len(t)), np.uint8) for t in texts]
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    while data and step < steps:
        order = random.permutation(len(data))
        for low in range(0, len(order), batch):
            tables, gradients = net.tables(), [np.zeros_like(p) for p in net.parameters()]
            rows = order[low : low + batch]
            for i in rows:
                halves = net.chunks(data[i], tables)
                features, best = net.pool(halves)
                error = 1 / (1 + np.exp(-np.clip(features @ net.top + net.offset[0], -30, 30))) - labels[i]
                gradients[2] += error * features
                gradients[3] += error
                _into_filters(net, data[i], tables, best, error * net.top[:FILTERS], gradients)
            step += 1
            pace = rate * max(0.0, 1 - step / steps)
            for p, g, m, v in zip(net.parameters(), gradients, first, second):
                g /= len(rows)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def _into_filters(net, text, tables, best, slope, gradients) -> None:
    """Add the gradient of each filter over the positions of its largest chunk."""
    n = len(text) - WIDTH + 1
    start = np.minimum(best * HALF, max(n - 1, 0))
    at = start[:, None] + np.arange(2 * HALF)
    inside = at < n
    at = np.minimum(at, n - 1)
    symbols = _TABLE[text]
    column = np.arange(FILTERS)[:, None]
    grams = (symbols[at] * SYMBOLS + symbols[at + 1]) * SYMBOLS + symbols[at + 2]
    later = (symbols[at + 3] * SYMBOLS + symbols[at + 4]) * SYMBOLS + symbols[at + 5]
    active = inside & (tables[0][grams, column] + tables[1][later, column] > 0)
    weight = active * (slope / np.maximum(inside.sum(axis=1), 1))[:, None]
    gradients[1] += weight.sum(axis=1)
    for k in range(WIDTH):
        flat = np.bincount((symbols[at + k] * FILTERS + column).ravel(), weight.ravel(), SYMBOLS * FILTERS)
        gradients[0][k] += flat.reshape(SYMBOLS, FILTERS)


def fit(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = 3000, max_text_bytes: int = 100_000,
) -> Network:
    """Train on at most `max_rows` labelled documents, chosen by a hash of their key.

    Texts over `max_text_bytes` and rows with a null text or label are left out
    of training (never of scoring). Without any row every text scores 0.5.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = (
        documents.select(key, text).join(F.broadcast(chosen), key)
        .where(F.octet_length(text) <= max_text_bytes)
        .select(key, F.encode(text, "UTF-8").alias("text"), "_label").collect()
    )
    rows.sort(key=lambda row: (row[key], row["text"], row["_label"]))
    return train([bytes(row["text"]) for row in rows], [row["_label"] for row in rows])


def score_quality(documents: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) to every document, over its whole text; a null text counts as empty. Replaces a `score` column."""
    kept = documents.drop("score")

    def run(batches):
        tables = net.tables()
        for batch in batches:
            data, offsets = utf8(batch.column(text))
            scores = [net.score(data[a:b], tables) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return kept.mapInArrow(run, with_fields(kept, "score double"))
