"""Language identification as inference of each document's mixture of languages.

Every language has a distribution over hashed byte trigrams of its letters.
A document is taken as a mixture of languages: expectation-maximisation
estimates the proportions, and the set of languages is the one with the best
likelihood after a penalty for each further language. The language with the
largest share is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import row_groups, utf8, with_fields

BUCKETS = 8192
UNKNOWN = "und"
_PIECE = 1 << 19  # bytes handled at once
_ROWS = 64  # documents whose count vectors are held at once


def _symbols() -> np.ndarray:
    """Byte to symbol: 0 for anything but letters, 1-26 for a-z, 27-63 for bytes of other scripts' letters."""
    table = np.zeros(256, np.uint32)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 37
    return table


_SYMBOLS = _symbols()


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed letter trigrams, one row per text; trigrams of nothing but separators don't count."""
    rows = len(offsets) - 1
    total = np.zeros(rows * BUCKETS, np.float32)
    start, end = int(offsets[0]), int(offsets[-1])
    for at in range(start, end - 2, _PIECE):
        symbols = _SYMBOLS[data[at : min(at + _PIECE + 2, end)]]
        grams = (symbols[:-2] << 12) | (symbols[1:-1] << 6) | symbols[2:]
        row = np.searchsorted(offsets, np.arange(at, at + len(grams)), "right") - 1 if rows > 1 else np.zeros(len(grams), np.int64)
        whole = (grams > 0) & (np.arange(at, at + len(grams)) + 2 < offsets[row + 1])
        hashed = (grams * np.uint32(2654435761)) >> np.uint32(19)
        total += np.bincount((row * BUCKETS + hashed)[whole], minlength=rows * BUCKETS).astype(np.float32)
    return total.reshape(rows, BUCKETS)


def _groups(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, int, np.ndarray]]:
    data, offsets = utf8(batch.column(column))
    for first, last in row_groups(offsets, _PIECE):
        for low in range(first, last, _ROWS):
            high = min(low + _ROWS, last)
            yield low, high, trigram_counts(data, offsets[low : high + 1])


def learn(documents: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Trigram probabilities of every language, counted over all rows with a text and a language.

    The result holds `BUCKETS` numbers for each language, however many documents there are.
    """

    def count(batches):
        for batch in batches:
            names = np.array(batch.column("language").to_pylist(), object)
            sums: dict[str, np.ndarray] = {}
            for low, high, counts in _groups(batch, "text"):
                for name in set(names[low:high]):
                    part = counts[names[low:high] == name].sum(axis=0)
                    sums[name] = sums[name] + part if name in sums else part
            if sums:
                yield pa.RecordBatch.from_pydict(
                    {"language": list(sums), "counts": pa.array([v.astype(np.int64) for v in sums.values()], pa.list_(pa.int64()))}
                )

    rows = (
        documents.where(F.col(text).isNotNull() & F.col(language).isNotNull())
        .select(F.lower(text).alias("text"), F.col(language).alias("language"))
        .mapInArrow(count, "language string, counts array<bigint>")
        .select("language", F.posexplode("counts").alias("bucket", "n"))
        .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
        .where("n > 0").toPandas()
    )
    model = {}
    for name, part in rows.groupby("language"):
        counts = np.full(BUCKETS, 0.1)
        counts[part["bucket"]] += part["n"]
        model[name] = (counts / counts.sum()).astype(np.float32)
    return model


def mixtures(counts: np.ndarray, model: np.ndarray, start: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Expectation-maximisation of the languages' shares (rows x languages); a share that starts at 0 stays 0."""
    shares = start.astype(np.float32)
    n = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        expected = (counts / np.maximum(shares @ model, 1e-30)) @ model.T
        shares = shares * expected / n
    return shares


def select_languages(counts: np.ndarray, model: np.ndarray, penalty: float = 6.0) -> np.ndarray:
    """Shares of the selected languages per document.

    The best single language competes with the two, three, ... languages of
    the largest shares; each further language must raise the log-likelihood
    by `penalty` times the logarithm of the number of trigrams.
    """
    n_docs, n_languages = len(counts), len(model)
    single = counts @ np.log(model).T
    best = np.eye(n_languages, dtype=np.float32)[single.argmax(axis=1)]
    gain = single.max(axis=1)
    cost = penalty * np.log(np.maximum(counts.sum(axis=1), 2))
    full = mixtures(counts, model, np.full((n_docs, n_languages), 1 / n_languages))
    order = np.argsort(-full, axis=1)
    for size in range(2, n_languages + 1):
        mixed = np.flatnonzero(full[np.arange(n_docs), order[:, size - 1]] > 0.02)
        if not len(mixed):
            break
        start = np.zeros((len(mixed), n_languages), np.float32)
        np.put_along_axis(start, order[mixed, :size], 1 / size, axis=1)
        shares = mixtures(counts[mixed], model, start)
        fit = (counts[mixed] * np.log(np.maximum(shares @ model, 1e-30))).sum(axis=1) - (size - 1) * cost[mixed]
        better = fit > gain[mixed]
        best[mixed[better]], gain[mixed[better]] = shares[better], fit[better]
    return best


def identify(documents: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add `lang_pred`, its share `score` and `languages` (all selected, largest share first) to every document.

    A null text, or one without a letter, gets `und` and score 0; so does every
    text when no language was learned. Existing columns of these names are replaced.
    """
    names = sorted(model)
    table = np.stack([model[name] for name in names]) if names else None
    out = ["lang_pred", "score", "languages"]
    kept = documents.drop(*out)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    source = kept.select(*[F.col(f"`{c}`") for c in kept.columns], F.when(lettered, F.lower(text)).alias("_letters"))
    schema = with_fields(kept, "lang_pred string, score double, languages array<string>")

    def predict(batches):
        for batch in batches:
            lettered = np.array(batch.column("_letters").is_valid())
            top = np.full(batch.num_rows, UNKNOWN, object)
            score = np.zeros(batch.num_rows)
            chosen: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for low, high, counts in _groups(batch, "_letters") if names else ():
                shares = select_languages(counts, table)
                for i in np.flatnonzero(lettered[low:high]):
                    order = [k for k in np.argsort(-shares[i], kind="stable") if shares[i, k] > 0]
                    if order:
                        top[low + i], score[low + i] = names[order[0]], min(1.0, float(shares[i, order[0]]))
                        chosen[low + i] = [names[k] for k in order]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "_letters"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(top, pa.string()), pa.array(score), pa.array(chosen, pa.list_(pa.string()))],
                [*[name for name in batch.schema.names if name != "_letters"], *out],
            )

    return source.mapInArrow(predict, schema)
