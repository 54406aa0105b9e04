"""Removal of passages that repeat anywhere, by prefix-partitioned suffix trees over words.

A suffix is the run of `LENGTH` words that starts at a word. Suffixes that may
repeat are dealt into groups by a prefix: one symbol of `STEP` words for rare
beginnings, more symbols where a beginning is so common that its group would
outgrow a task's memory. In each group the sorted suffixes and the depths that
neighbours share form the suffix tree; its internal nodes at full depth are the
repeated passages, and all suffixes below them are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import packed
from strata.llm.packed import Block, Words

LENGTH = 35
STEP = 7
DEPTH = LENGTH // STEP
GROUP = 1_000_000  # suffixes of one beginning that a task may hold
_CELLS = 1024
_SUFFIX = np.dtype([("symbols", "<u4", (DEPTH,)), ("times", "u1")])


def _suffixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every full suffix, and its symbols (suffixes x depth)."""
    n = len(words.hashes)
    steps = np.arange(max(n - STEP + 1, 0))
    symbol = packed.span_hashes(words.hashes, steps, steps + STEP)
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(n) + LENGTH <= last)
    return start, np.stack([symbol[start + k * STEP] for k in range(DEPTH)], axis=1)


def _prefixes(symbols: np.ndarray) -> np.ndarray:
    """A hash of the first 1, 2, ... symbols of each suffix."""
    out = symbols.copy()
    for k in range(1, DEPTH):
        out[:, k] = packed.mix(out[:, k - 1] * np.uint64(0x9E3779B97F4A7C15) + symbols[:, k])
    return out


def _cells(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes >> np.uint64(54)).astype(np.int64)


def _partition_keys(prefixes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The hash of the shortest prefix of each suffix that isn't in a common cell (depth x cells)."""
    key = prefixes[:, -1].copy()
    for k in range(DEPTH - 2, -1, -1):
        rare = ~common[k][_cells(prefixes[:, k])]
        key[rare] = prefixes[rare, k]
    return key


def _deep_nodes(keys: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """1 for each suffix under an internal node at full depth of its group's suffix tree."""
    symbols = suffixes["symbols"]
    order = np.lexsort(symbols.T[::-1])
    ranked = symbols[order]
    shared = (ranked[1:] == ranked[:-1]).cumprod(axis=1).sum(axis=1)  # depth of the node above each two neighbours
    deep = np.concatenate([[False], shared == DEPTH, [False]])
    out = np.zeros(len(keys), np.uint8)
    out[order] = deep[1:] | deep[:-1] | (suffixes["times"][order] > 1)
    return out


def remove_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word covered by a run of `LENGTH` words that also starts anywhere else, same document included.

    Returns `doc_id`, `kept` (the remaining words joined by one space, UTF-8
    bytes), `n_words` and `n_removed`. Words are split at U+0020 and U+0009 to
    U+000D and compared unchanged; runs are judged on the input. Null texts have
    no words. Other columns are ignored.
    """
    store = packed.pack(documents, key, text)
    ranges, mask = store.ranges, store.short

    def suffixes(block: Block):
        words = packed.words_of(block.data, block.offsets)
        start, symbols = _suffixes(words)
        return words, start, symbols, _prefixes(symbols)

    def ask_whole(block: Block):
        _, _, _, prefixes = suffixes(block)
        keys, times = np.unique(prefixes[:, -1] & mask, return_counts=True)
        yield packed.question(block.block, keys, np.minimum(times, 2).astype(np.uint8), ranges)

    likely = packed.keep(packed.answer(packed.each_block(store, packed.QUESTION, ask_whole), "u1", packed.repeated))

    def candidates(block: Block, flags: np.ndarray):
        words, start, symbols, prefixes = suffixes(block)
        may = flags[packed.distinct(prefixes[:, -1] & mask)[1]] > 0
        return words, start[may], symbols[may], prefixes[may]

    def count_beginnings(block: Block, flags: np.ndarray):
        _, _, _, prefixes = candidates(block, flags)
        cells = _cells(prefixes[:, :-1]) + np.arange(DEPTH - 1) * _CELLS
        cell, times = np.unique(cells, return_counts=True)
        yield pa.RecordBatch.from_pydict({"cell": cell, "times": times})

    counts = packed.with_answers(store, likely, "u1", "cell bigint, times bigint", count_beginnings)
    large = counts.groupBy("cell").agg(F.sum("times").alias("times")).where(F.col("times") > GROUP).collect()
    common = np.zeros((DEPTH - 1) * _CELLS, bool)
    common[[row["cell"] for row in large]] = True
    common = common.reshape(DEPTH - 1, _CELLS)

    def dealt(block: Block, flags: np.ndarray):
        """Candidates, and the order of the distinct ones by partition key."""
        words, start, symbols, prefixes = candidates(block, flags)
        first, place, times = packed.distinct(prefixes[:, -1])
        keys = _partition_keys(prefixes[first], common)
        return words, start, symbols, first, place, times, keys, np.argsort(keys, kind="stable")

    def ask_suffixes(block: Block, flags: np.ndarray):
        _, _, symbols, first, _, times, keys, order = dealt(block, flags)
        rows = np.zeros(len(order), _SUFFIX)
        rows["symbols"] = symbols[first[order]] >> np.uint64(32)
        rows["times"] = np.minimum(times[order], 2)
        yield packed.question(block.block, keys[order], rows, ranges)

    asked = packed.with_answers(store, likely, "u1", packed.QUESTION, ask_suffixes)
    found = packed.answer(asked, _SUFFIX, _deep_nodes).withColumn("range", F.col("range") + ranges)
    both = packed.keep(found).unionByName(likely)

    def cut(block: Block, values: np.ndarray):
        sent = len(packed.unique(suffixes(block)[3][:, -1] & mask))
        words, start, _, first, place, _, _, order = dealt(block, values[:sent])
        repeats = np.zeros(len(first), bool)
        repeats[order] = values[sent:] > 0
        gone = packed.covered(start[repeats[place]], LENGTH, len(words.hashes))
        yield _kept_words(block, words, gone)

    return packed.with_answers(store, both, "u1", "doc_id bigint, kept binary, n_words bigint, n_removed bigint", cut)


def _kept_words(block: Block, words: Words, gone: np.ndarray) -> pa.RecordBatch:
    """Each document's remaining words, joined by single spaces."""
    rows = []
    for document, low, high in zip(block.ids.tolist(), words.first[:-1], words.first[1:]):
        left = np.flatnonzero(~gone[low:high]) + low
        # Each word with the separator before it; the first one's is cut off.
        length = words.ends[left] - words.starts[left] + 1
        before = np.cumsum(length) - length
        at = np.repeat(words.starts[left] - 1 - before, length) + np.arange(length.sum())
        text = block.data[np.maximum(at, 0)]
        text[before] = 32
        rows.append((document, text[1:].tobytes(), int(high - low), int(high - low - len(left))))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "kept", "n_words", "n_removed"])
