"""Removal of byte strings that an earlier document already holds, by fingerprints and a difference cover.

Two equal strings of `LENGTH` bytes, wherever they start, have a common offset
at which both of their suffixes are sampled, if positions are sampled by a
difference cover. So the sampled positions are compared first: bytes are named by
triples, triples by triples of names, and so on until a name stands for 27
bytes. Only where a sampled suffix shares its name with another can a repeat
lie; the remaining positions there are looked up too, each named by two overlapping
27-byte names that span `LENGTH` bytes, and equal names are compared by
document. Names are hashes: suffixes are never put in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import packed
from strata.llm.packed import Block

LENGTH = 50
PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every difference modulo 21 occurs between two of these
NAMED = 27
_SCALE = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_BYTES = packed.mix(np.arange(1, 257, dtype=np.uint64))


def names(data: np.ndarray) -> np.ndarray:
    """A name for the 27 bytes at each position: three times over, three neighbouring names make one."""
    named, step = _BYTES[data], 1
    while step < NAMED:
        n = max(len(named) - 2 * step, 0)
        longer = named[:n] * _SCALE[0]
        longer += named[step : step + n] * _SCALE[1]
        longer ^= longer >> np.uint64(31)
        longer += named[2 * step : 2 * step + n]
        longer *= _SCALE[2]
        longer ^= longer >> np.uint64(29)
        named, step = longer, step * 3
    return named


def _starts(block: Block, offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions at the given offsets, ascending, of every document where `length` bytes stay inside it."""
    room = np.searchsorted(offsets, np.diff(block.offsets) - length, "right")
    return np.concatenate([offsets[:n] + at for n, at in zip(room, block.offsets[:-1])] or [offsets[:0]])


def _sample(block: Block, mask: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all positions, the sampled positions, and the shortened names there."""
    named = names(block.data)
    longest = int(np.diff(block.offsets).max(initial=0))
    offsets = (np.arange(0, longest + PERIOD, PERIOD)[:, None] + np.array(COVER)).ravel()
    at = _starts(block, offsets, NAMED)
    return named, at, named[at] & mask


def _windows(block: Block, mask: np.uint64, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions whose `LENGTH` bytes may repeat, the names of these bytes, and the number of distinct sampled names.

    The first `values` tell which distinct sampled names another suffix shares; a
    window may repeat if such a sample starts in its first `PERIOD` bytes.
    """
    named, at, keys = _sample(block, mask)
    order, first, run = packed.groups(keys)
    hits = at[order[values[: len(first)][run] > 0]]
    near = packed.covered(np.maximum(hits - PERIOD + 1, 0), PERIOD, len(block.data))
    start = np.flatnonzero(near)
    start = start[start + LENGTH <= block.offsets[_document(block)[start] + 1]]
    return start, packed.mix(named[start] * _SCALE[0] + named[start + LENGTH - NAMED]), len(first)


def _held_before(keys: np.ndarray, _extra: None) -> np.ndarray:
    """1 for each key that an earlier block holds."""
    order, first, _ = packed.groups(keys)
    out = np.ones(len(keys), np.uint8)
    out[np.minimum.reduceat(order, first)] = 0
    return out


def whole_characters(kept: Column) -> Column:
    """Kept bytes as text, without the halves of characters that a cut has split."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v.decode("utf-8", "ignore"))

    return decode(kept)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of `LENGTH` bytes that also starts in a document with a smaller key.

    Returns `doc_id`, `kept` (the remaining bytes), `n_bytes`, `n_removed` and
    `n_spans` (maximal removed runs). Overlaps count, strings are judged on the
    input, and none crosses documents. Null and short texts lose nothing. Rows
    that share a key count as documents in the order of their texts. Other
    columns are ignored.
    """
    store = packed.pack(documents, key, text, ordered=True)
    ranges, mask = store.ranges, store.short

    def ask_samples(block: Block):
        keys, times = np.unique(_sample(block, mask)[2], return_counts=True)
        yield packed.question(block.block, keys, np.minimum(times, 2).astype(np.uint8), ranges)

    repeated = packed.keep(packed.answer(packed.each_block(store, packed.QUESTION, ask_samples), "u1", packed.repeated))

    def ask_windows(block: Block, flags: np.ndarray):
        _, keys, _ = _windows(block, mask, flags)
        yield packed.question(block.block, packed.unique(keys), None, ranges)

    asked = packed.with_answers(store, repeated, "u1", packed.QUESTION, ask_windows)
    before = packed.answer(asked, None, _held_before).withColumn("range", F.col("range") + ranges)
    both = packed.keep(before).unionByName(repeated)

    def cut(block: Block, values: np.ndarray):
        start, keys, sampled = _windows(block, mask, values)
        order, first, run = packed.groups(keys)
        document = _document(block)[start[order]]
        # Held by an earlier block, or by an earlier document of this one.
        before = values[sampled:][run] > 0
        if len(first):
            before |= document > np.minimum.reduceat(document, first)[run]
        held = order[before]
        gone = packed.covered(start[held], LENGTH, len(block.data))
        edge = gone & ~np.concatenate([[False], gone[:-1]])
        edge[block.offsets[:-1][np.diff(block.offsets) > 0]] |= gone[block.offsets[:-1][np.diff(block.offsets) > 0]]
        rows = []
        for document, low, high in zip(block.ids.tolist(), block.offsets[:-1], block.offsets[1:]):
            rows.append((
                document, block.data[low:high][~gone[low:high]].tobytes(), int(high - low),
                int(gone[low:high].sum()), int(edge[low:high].sum()),
            ))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return packed.with_answers(store, both, "u1", schema, cut)


def _document(block: Block) -> np.ndarray:
    """The document of every byte, as its place in the block."""
    return np.repeat(np.arange(len(block.ids), dtype=np.int32), np.diff(block.offsets))
