"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every byte shingle of a text is hashed once. The hash's top bits choose one of
`BINS` bins and each bin keeps its smallest hash. A bin that stays empty takes
the value of a filled bin that a fixed sequence of draws reaches first (optimal
densification), so two texts agree on it whenever their sources agree. Only the
low `BITS` bits are stored, and the likeness of two fingerprints is corrected
for bits that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import filled_key, null_keys

BINS = 256
BITS = 4
_SHINGLE = 8  # bytes
_PIECE = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(56))
# _DRAWS[i] is the order in which an empty bin i looks at the other bins; any fixed order serves.
_DRAWS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)


def fingerprint(text: bytes) -> np.ndarray:
    """The `BINS` low-order values of a text; a text shorter than a shingle counts as one, padded with zeros."""
    if len(text) < _SHINGLE:
        text = text + bytes(_SHINGLE - len(text))
    smallest = np.full(BINS, np.iinfo(np.uint64).max)
    for at in range(0, len(text) - _SHINGLE + 1, _PIECE):
        n = min(_PIECE, len(text) - _SHINGLE + 1 - at)
        hashes = np.ndarray(n, "<u8", text, at, (1,)) * _MIX
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX
        hashes.sort()
        first = np.searchsorted(hashes, _EDGES)
        last = np.append(first[1:], n)
        filled = first < last
        smallest[filled] = np.minimum(smallest[filled], hashes[first[filled]])
    filled = smallest >> np.uint64(56) == np.arange(BINS, dtype=np.uint64)
    filled[-1] &= smallest[-1] != np.iinfo(np.uint64).max
    empty = np.flatnonzero(~filled)
    if len(empty):
        smallest[empty] = smallest[_DRAWS[empty, filled[_DRAWS[empty]].argmax(axis=1)]]
    # Bits from the middle of the hash: the lowest ones of a product mix least.
    return (smallest >> np.uint64(24)).astype(np.uint8) & np.uint8((1 << BITS) - 1)


def pack(values: np.ndarray) -> str:
    """Fingerprint values as hexadecimal text, `BITS` bits each."""
    return (values[::2] << 4 | values[1::2]).astype(np.uint8).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles: the bins that agree, less those that agree by chance."""
    chance = 2.0**-BITS
    return max(0.0, (float((a == b).mean()) - chance) / (1 - chance))


def _bounds(documents: DataFrame, ranges: int) -> np.ndarray:
    """Up to `ranges` - 1 values of `doc_id` that cut the rows into ranges of about equal size."""
    cuts = documents.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    return np.unique(np.array(cuts, np.int64))


def _first_of_ranges(documents: DataFrame, bounds: np.ndarray) -> dict[int, int]:
    """The largest `doc_id` of every range that has rows."""

    def largest(batches):
        for batch in batches:
            ids = np.asarray(batch.column(0))
            ranges = np.searchsorted(bounds, ids)
            order = np.lexsort((ids, ranges))
            last = np.append(np.flatnonzero(np.diff(ranges[order])), len(ids) - 1) if len(ids) else []
            yield pa.RecordBatch.from_pydict({"range": ranges[order][last].astype(np.int64), "top": ids[order][last]})

    rows = documents.select("doc_id").mapInArrow(largest, "range bigint, top bigint").groupBy("range").agg(F.max("top").alias("top"))
    return {r["range"]: r["top"] for r in rows.collect()}


def with_next(documents: DataFrame, ranges: int) -> DataFrame:
    """Rows (`range`, `guest`, `doc_id`, `text`) dealt into ranges of `doc_id`, each range whole in one partition.

    A range holds its documents by descending `doc_id`, then text; the document that follows its last one comes
    after them as a guest. The guest of the lowest range is the very first document.
    """
    documents = documents.select(filled_key("doc_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = _bounds(documents, ranges)
    tops = _first_of_ranges(documents, bounds)
    order = sorted(tops, reverse=True)
    visits = {tops[after]: own for own, after in zip(order, order[1:] + order[:1])}
    visitors = np.array(sorted(visits), np.int64)
    hosts = np.array([visits[v] for v in sorted(visits)], np.int64)

    def deal(batches):
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            guests = np.flatnonzero(np.isin(ids, visitors))
            for rows, ranges, guest in (
                (batch, np.searchsorted(bounds, ids), False),
                (batch.take(pa.array(guests)), hosts[np.searchsorted(visitors, ids[guests])], True),
            ):
                if rows.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ranges.astype(np.int64)), pa.array(np.full(rows.num_rows, guest)), *rows.columns],
                        ["range", "guest", "doc_id", "text"],
                    )

    schema = "range bigint, guest boolean, doc_id bigint, text string"
    dealt = documents.mapInArrow(deal, schema)
    return dealt.repartition("range").sortWithinPartitions("range", "guest", F.desc("doc_id"), "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, int, str]]:
    for batch in batches:
        for low in range(0, batch.num_rows, 128):
            part = batch.slice(low, 128)
            yield from zip(*(c.to_pylist() for c in part.columns))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare both and the next document's.

    The edited text has its last third of code points replaced by as many from
    the start of the next document, by descending `doc_id` (after the last, the
    first). Null texts are empty. A single document is its own next one. Rows
    that share a `doc_id` follow each other by text; those without one come last.
    """
    # Several ranges for each partition, so that partitions are of similar size.
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def run(batches):
        out: list[tuple] = []
        before = None
        for own, guest, key, text in _rows(batches):
            values = fingerprint(text.encode())
            if before and before[0] == own:
                _, old_key, old_text, old_values = before
                cut = len(old_text) // 3
                edited = (old_text[: len(old_text) - cut] + text[:cut]).encode()
                changed = fingerprint(edited)
                out.append((
                    old_key, len(old_text), hashlib.sha256(edited).hexdigest(), pack(old_values), pack(changed),
                    likeness(old_values, changed), likeness(old_values, values),
                ))
            before = None if guest else (own, key, text, values)
            if len(out) == 1000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    return null_keys(with_next(documents, ranges).mapInArrow(run, schema))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
