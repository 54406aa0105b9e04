"""Collocations: phrases of two to four words that belong together, mined from all texts of each language.

1. Texts are split into words once. Blocks keep them as numbers into a word list of
   their own, and the word lists together give the vocabulary: every word that
   occurs often enough to be part of a phrase, with its count.
2. At every such word a suffix begins: the word and up to three that follow. Equal
   suffixes of a block are merged, and suffixes are routed by their leading words, so
   that all beginnings of a phrase meet in one task.
3. There a three-way quicksort on words (multikey quicksort) partitions pointers to the
   suffixes. Whatever equals the pivot shares a phrase, so the size of that part is the
   phrase's count; parts that are too small are given up at once.

Words so common that one task could not hold their suffixes don't decide the route
alone: the words after them do, too. Phrases of nothing but such words are counted in
several tasks and summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import row_groups, utf8
from strata.llm.packed import expand, keep, mix, squeeze

LONGEST = 4  # words of a phrase
BLOCK_BYTES = 4 << 20
SUFFIXES_PER_RANGE = 1 << 21
_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def split_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The lower-cased words of UTF-8 bytes as numbers into a list of distinct words, and that list.

    No phrase crosses the places in `edges`; a -1 stands between the words on both sides.
    """
    inside = _KIND[data] == 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = edges[edges < len(data)]
    starts[cuts] = inside[cuts]
    begin = np.flatnonzero(starts)
    letters = _LOWER[data[inside]]
    offsets = np.append((np.cumsum(inside) - 1)[begin], len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    piece = np.searchsorted(edges, begin, "right")
    return np.insert(np.asarray(coded.indices), np.flatnonzero(np.diff(piece)) + 1, -1), coded.dictionary


def _word_blocks(documents: DataFrame) -> DataFrame:
    """Texts as blocks of one language each: the words in order, the distinct words, and how often each occurs."""

    def run(batches):
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table.column("lang").unique():
                rows = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
                data, offsets = utf8(rows.column("text").chunk(0))
                edges = np.union1d(offsets, np.flatnonzero(_KIND[data] == _BREAK) + 1)
                for low, high in row_groups(edges, BLOCK_BYTES):
                    places, words = split_words(data[edges[low] : edges[high]], edges[low : high + 1] - edges[low])
                    if len(words):
                        times = np.bincount(places[places >= 0], minlength=len(words))
                        yield pa.RecordBatch.from_pydict({
                            "block": [made], "lang": pa.array([lang.as_py()], pa.string()), "total": [int(times.sum())],
                            "places": pa.array([squeeze(places)], pa.binary()),
                            "words": pa.array([words.to_pylist()], pa.list_(pa.string())),
                            "times": pa.array([times], pa.list_(pa.int64())),
                        })
                        made += 1

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return keep(rows.mapInArrow(run, "block bigint, lang string, total bigint, places binary, words array<string>, times array<bigint>"))


def _vocabulary(blocks: DataFrame, least: int, common: int) -> DataFrame:
    """Words with at least `least` occurrences in their language, numbered from 1; odd numbers are common words."""
    word = F.explode(F.arrays_zip("words", "times")).alias("w")
    counts = blocks.select("lang", word).groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.times").alias("n"))
    numbered = keep(counts.where(F.col("n") >= least).withColumn("at", F.monotonically_increasing_id()))
    parts = numbered.agg(F.max(F.shiftright("at", 33))).first()[0] or 0
    dense = F.col("at").bitwiseAND((1 << 33) - 1) * (parts + 1) + F.shiftright("at", 33) + 1
    return numbered.select("lang", "word", "n", (dense * 2 + (F.col("n") > common).cast("bigint")).alias("id"))


def suffixes_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of two to `LONGEST` words, filled up with 0, and how often each occurs; a 0 in `words` ends runs."""
    padded = np.append(words, np.zeros(LONGEST, words.dtype))
    runs = np.stack([padded[k : k + len(words)] for k in range(LONGEST)], axis=1)
    runs *= np.logical_and.accumulate(runs > 0, axis=1)
    runs = np.ascontiguousarray(runs[runs[:, 1] > 0])
    rows = pa.Array.from_buffers(pa.binary(8 * LONGEST), len(runs), [None, pa.py_buffer(runs)]).dictionary_encode()
    at = np.asarray(rows.indices)
    first = np.empty(len(rows.dictionary), np.int64)
    first[at[::-1]] = np.arange(len(at))[::-1]
    return runs[first], np.bincount(at, minlength=len(first))


def route(runs: np.ndarray, block: int, ranges: int) -> np.ndarray:
    """The range of each suffix: by its first two words, and by further ones as long as all before are common."""
    key = mix(mix(runs[:, 0].astype(np.uint64)) + runs[:, 1].astype(np.uint64))
    common = (runs[:, 0] & runs[:, 1] & 1) == 1
    for k in range(2, LONGEST):
        key[common] = mix(key[common] + runs[common, k].astype(np.uint64))
        common &= (runs[:, k] & 1 == 1) | (runs[:, k] == 0)
    key[common] = mix(key[common] + np.uint64(block))
    return (key % np.uint64(ranges)).astype(np.int64)


def count_phrases(runs: np.ndarray, times: np.ndarray, least: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Beginnings of two or more words that occur at least `least` times, and their counts, by multikey quicksort.

    All parts of one round are partitioned together, each around its own pivot.
    """
    found, counts = [], []
    order, sizes, depth = np.arange(len(runs)), np.array([len(runs)]), np.zeros(1, np.int64)
    while len(order):
        ends = np.cumsum(sizes)
        part = np.repeat(np.arange(len(sizes)), sizes)
        word = runs[order, depth[part]]
        pivot = np.sort(word[[ends - sizes, ends - sizes // 2 - 1, ends - 1]], axis=0)[1]
        side = np.sign(word - pivot[part])
        left = []
        for where in (-1, 0, 1):
            here = side == where
            weight = np.bincount(part[here], times[order[here]], len(sizes))
            alive = weight >= least
            if where == 0:
                alive &= pivot > 0
            held = here & alive[part]
            pointers, many = order[held], np.bincount(part[held], minlength=len(sizes))[alive]
            deeper = depth[alive]
            if where == 0:
                heads = pointers[np.cumsum(many) - many]
                for d in range(1, LONGEST):
                    found.append(runs[heads[deeper == d], : d + 1])
                    counts.append(weight[alive][deeper == d].astype(np.int64))
                on = deeper < LONGEST - 1
                pointers, many, deeper = pointers[np.repeat(on, many)], many[on], deeper[on] + 1
            left.append((pointers, many, deeper))
        order, sizes, depth = (np.concatenate(x) for x in zip(*left))
    return found, counts


def _counted(blocks: DataFrame, vocabulary: DataFrame, least: int, ranges: int) -> DataFrame:
    """Phrases of vocabulary words (`lang`, `ids`) with at least `least` occurrences, and that count `a`."""

    def cut(block: pa.Table, known: pa.Table) -> pa.Table:
        places = expand(block.column("places")[0].as_py(), np.int32)
        ids = np.zeros(places.max() + 2, np.int64)  # the last stands for -1
        ids[np.asarray(known.column("at"))] = np.asarray(known.column("id"))
        runs, times = suffixes_of(ids[places])
        to = route(runs, block.column("block")[0].as_py(), ranges)
        order = np.lexsort((runs[:, 1], runs[:, 0], to))
        runs, times, to = runs[order], times[order], to[order]
        full, first = np.unique(to, return_index=True)
        ends = np.append(first[1:], len(to))
        return pa.table({
            "lang": pa.array([block.column("lang")[0].as_py()] * len(full), pa.string()),
            "range": pa.array(full, pa.int64()),
            "runs": pa.array([squeeze(np.ascontiguousarray(runs[a:b].T).ravel()) for a, b in zip(first, ends)], pa.binary()),
            "times": pa.array([squeeze(times[a:b]) for a, b in zip(first, ends)], pa.binary()),
        })

    def mine(key: tuple, table: pa.Table) -> pa.Table:
        runs = np.concatenate([expand(r.as_py(), np.int64).reshape(LONGEST, -1).T for r in table.column("runs")])
        times = np.concatenate([expand(t.as_py(), np.int64) for t in table.column("times")])
        spread = (runs[:, 0] & runs[:, 1] & 1) == 1
        found, counts = count_phrases(runs[~spread], times[~spread], least)
        for phrase, count in zip(*count_phrases(runs[spread], times[spread], 1)):
            told = (count >= least) | (phrase & 1 == 1).all(axis=1)
            found.append(phrase[told])
            counts.append(count[told])
        ids = [row for phrase in found for row in phrase.tolist()]
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(ids), pa.string()), "ids": pa.array(ids, pa.list_(pa.int64())),
            "a": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
        })

    known = blocks.select("block", "lang", F.posexplode("words").alias("at", "word")).join(vocabulary, ["lang", "word"])
    routed = (
        blocks.select("block", "lang", "places").groupBy("block")
        .cogroup(known.select(F.col("block").alias("of"), F.col("at").cast("bigint").alias("at"), "id").groupBy("of"))
        .applyInArrow(cut, "lang string, range bigint, runs binary, times binary")
    )
    counted = routed.groupBy("lang", "range").applyInArrow(mine, "lang string, ids array<bigint>, a bigint")
    return keep(counted.groupBy("lang", "ids").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def _inner(ids: Column) -> Column:
    """All shorter phrases of two or more words inside a phrase."""
    size = F.size(ids)
    lengths = F.when(size > 2, F.sequence(F.lit(2), size - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice(ids, at, n))))


def mine_phrases(documents: DataFrame, least: int = 30, top: int = 2000, within: int = 80, common: int = 1 << 24) -> DataFrame:
    """The `top` phrases of every language whose words occur together more than apart.

    `documents` has `lang` and `text`; other columns are ignored, and every row counts,
    repeated or not. A null language is `und`; a null text has no words. A-Z are
    lower-cased; phrases don't cross `.,;:!?` or line ends. A phrase needs `least`
    occurrences `a`. Cut in two, its parts occur `l` and `r` times; the score is
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest (the earliest of
    equals). A phrase goes if a longer one holds it in `within` percent of its
    occurrences. `n` counts the words of the language. Ties are ranked by `a`, then by
    phrase. An empty table gives no rows. Words of more than `common` occurrences are
    spread over several tasks, without effect on the result.
    """
    blocks = _word_blocks(documents)
    vocabulary = keep(_vocabulary(blocks, least, common))
    totals = blocks.groupBy("lang").agg(F.sum("total").alias("n"))
    ranges = max(16, (totals.agg(F.sum("n")).first()[0] or 0) // SUFFIXES_PER_RANGE)
    phrases = _counted(blocks, vocabulary, least, ranges)

    parts = phrases.select("ids", "a").union(vocabulary.select(F.array("id"), "n"))
    cuts = phrases.select("lang", "ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.slice("ids", F.lit(1), F.col("k")), "tail": F.slice("ids", F.col("k") + 1, F.size("ids"))})
    cuts = cuts.join(parts.toDF("head", "l"), "head").join(parts.toDF("tail", "r"), "tail")
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    scored = cuts.groupBy("lang", "ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.select(F.explode(_inner(F.col("ids"))).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    scored = (
        scored.join(longer, "ids", "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
        .select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")
    )

    best = [F.desc("score"), F.desc("a")]
    share = F.pmod(F.hash("ids"), F.lit(32))
    for keys in (["lang", share], ["lang"]):  # in two steps, so that no task sorts a whole language
        scored = scored.withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("place") <= top)
    named = (
        scored.select("*", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "word"), "id")
        .groupBy("lang", "ids", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("bigint"))
    return named.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
