"""Ranked search over whole texts with a length-stratified index.

How much a term counts in a document depends on how often it occurs there (tf) and on
the document's length, through a whole number m. The index groups documents of equal m
into strata. Inside a stratum the postings of a term are ordered by tf, so what a
posting adds to a score is computed once for each tf instead of once per document.

A stratum's best postings also bound the score of every document in it. A search visits
the strata in the order of these bounds and stops where no document can enter the result
any more, so the result is exact. The index consists of segments that are built and
searched independently; each task carries its best documents from segment to segment.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.batches import filled_key, null_keys, row_groups, utf8
from strata.llm.packed import expand, keep, squeeze

SEGMENT_BYTES = 8 << 20
QUERY_TERMS = 20_000  # terms of the items that are searched in one pass
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Index:
    """Stored segments, the number of documents that hold a term, and the number of all their terms."""

    segments: DataFrame
    documents: int
    terms: int


def term_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to terms (runs of ASCII letters, digits and all other characters), and where terms start."""
    inside = _LETTER[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[offsets < len(data)]
    starts[cuts] = inside[cuts]
    return inside, np.flatnonzero(starts)


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every term of the texts its text and its number in a list of distinct lower-cased terms, and that list."""
    inside, begin = term_starts(data, offsets)
    letters = _LOWER[data[inside]]
    ends = np.append((np.cumsum(inside) - 1)[begin], len(letters))
    coded = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
    return np.searchsorted(offsets, begin, "right") - 1, np.asarray(coded.indices), coded.dictionary


def _segment(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, documents: int, terms: int) -> pa.RecordBatch:
    """One segment: its documents in the order of m, and groups of postings of equal term, stratum and tf."""
    text, term, names = terms_of(data, offsets)
    size = np.bincount(text, minlength=len(ids))
    m = np.array([75 + 25 * int(n) * documents // terms for n in size])
    order = np.argsort(m, kind="stable")
    order = order[size[order] > 0]
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(order))
    strata, stratum = np.unique(m[order], return_inverse=True)

    pairs, tf = np.unique(term.astype(np.int64) * len(order) + place[text], return_counts=True)
    term, doc = np.divmod(pairs, len(order))
    by = np.lexsort((-tf, stratum[doc], term))
    term, doc, tf = term[by], doc[by], tf[by]
    groups = np.stack([term, stratum[doc], tf], axis=1)
    first = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]).any(axis=1)))
    return pa.RecordBatch.from_pydict({
        "names": pa.array([names.to_pylist()], pa.list_(pa.string())),
        "held": pa.array([np.bincount(term, minlength=len(names))], pa.list_(pa.int64())),
        "ids": [ids[order].tobytes()],
        "strata": [strata.astype(np.int64).tobytes()],
        "groups": [squeeze(np.ascontiguousarray(groups[first].T).ravel())],
        "first": [squeeze(first)],
        "docs": [squeeze(doc.astype(np.int32))],
    })


def build_index(documents: DataFrame) -> Index:
    """Index the whole texts of `documents` (`doc_id`, `text`); other columns are ignored.

    Texts without terms, null ones included, are left out. Every row is a document of its
    own, also if it repeats another or shares its `doc_id`.
    """
    rows = documents.select(filled_key("doc_id").alias("key"), "text").where("text IS NOT NULL")

    def count(batches):
        for batch in batches:
            _, offsets = (texts := utf8(batch.column("text")))
            size = np.diff(np.searchsorted(term_starts(*texts)[1], offsets))
            yield pa.RecordBatch.from_pydict({"documents": [int((size > 0).sum())], "terms": [int(size.sum())]})

    total = rows.mapInArrow(count, "documents bigint, terms bigint").agg(F.sum("documents"), F.sum("terms")).first()
    held, terms = (int(x or 0) for x in total)

    def build(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = np.asarray(batch.column("key"))
            for low, high in row_groups(offsets, SEGMENT_BYTES):
                part = data[offsets[low] : offsets[high]]
                if _LETTER[part].any():
                    yield _segment(ids[low:high], part, offsets[low : high + 1] - offsets[low], held, terms)

    schema = "names array<string>, held array<bigint>, ids binary, strata binary, groups binary, first binary, docs binary"
    return Index(keep(rows.mapInArrow(build, schema)), held, terms)


class _Best:
    """The best documents found so far for one item, and the score that a further one needs."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids, self.needed = top, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.top:
            self.needed = int(self.scores[-1])


def _search_segment(row: dict, terms: pa.Array, queries: list[tuple[np.ndarray, np.ndarray]], best: list[_Best]) -> None:
    """Update `best` with the documents of one segment. A query holds numbers of `terms` and their weights."""
    ids, strata = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["strata"], np.int64)
    term, stratum, tf = expand(row["groups"], np.int64).reshape(3, -1)
    first, docs = expand(row["first"], np.int64), expand(row["docs"], np.int32)
    many = np.diff(np.append(first, len(docs)))
    asked = np.asarray(pc.fill_null(pc.index_in(pa.array(row["names"], pa.string()), value_set=terms), -1))[term]
    use = np.flatnonzero(asked >= 0)
    use = use[np.argsort(asked[use], kind="stable")]
    asked, stratum, first, many = asked[use], stratum[use], first[use], many[use]
    impact = 1_000_000_000 * tf[use] // (1000 * tf[use] + 12 * strata[stratum])
    begins = np.searchsorted(asked, np.arange(len(terms) + 1))
    leads = np.append(True, (asked[1:] != asked[:-1]) | (stratum[1:] != stratum[:-1]))[: len(asked)]  # of highest tf

    for (wanted, weights), found in zip(queries, best):
        sizes = begins[wanted + 1] - begins[wanted]
        at = np.repeat(begins[wanted] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        value, where = impact[at] * np.repeat(weights, sizes), stratum[at]
        bounds = np.zeros(len(strata), np.int64)
        np.add.at(bounds, where[leads[at]], value[leads[at]])
        order = np.argsort(-bounds, kind="stable")
        done, step = 0, 4
        while done < len(order) and bounds[order[done]] >= found.needed:
            visit = np.zeros(len(strata), bool)
            visit[order[done : done + step]] = True
            visit &= bounds >= found.needed
            taken = visit[where]
            length = many[at[taken]]
            posting = np.repeat(first[at[taken]] - np.cumsum(length) + length, length) + np.arange(length.sum())
            scores = np.zeros(len(ids), np.int64)
            np.add.at(scores, docs[posting], np.repeat(value[taken], length))
            hits = np.flatnonzero(scores >= found.needed)
            found.add(scores[hits], ids[hits])
            done, step = done + step, step * 4


def _in_blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Items with the number of each of their terms, in lists of about `QUERY_TERMS` terms."""
    block, size = [], 0
    for item, text in items.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        data = np.frombuffer(text.encode(), np.uint8)
        _, term, names = terms_of(data, np.array([0, len(data)]))
        block.append((item, Counter(dict(zip(names.to_pylist(), np.bincount(term, minlength=len(names)).tolist())))))
        size += len(names)
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: Index, items: DataFrame, top: int = 20) -> DataFrame:
    """The `top` documents for every item: `item_id`, `rank` from 1, `doc_id` and `score`.

    `items` has `item_id` and `text`. A document's score sums w * (10^9 tf div (1000 tf +
    12 m)) over the item's terms, repeats included, where w falls with the number of
    documents that hold the term and m grows with the document's length. Only scores above
    0 count; equal ones are ordered by `doc_id`, null first. Items without text or terms
    find nothing. Repeated items count once; different texts that share an `item_id` are
    ranked separately. Items are searched in blocks of bounded size, each against all
    segments.
    """
    kind = items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("item_id", kind), *T.StructType.fromDDL("item bigint, doc_id bigint, score bigint").fields])
    found = [index.segments.sparkSession.createDataFrame([], schema)]
    for number, block in enumerate(_in_blocks(items)):
        names = sorted(set().union(*(terms for _, terms in block)))
        word = F.explode(F.arrays_zip("names", "held")).alias("w")
        asked = F.broadcast(index.segments.sparkSession.createDataFrame([(n,) for n in names], "name string"))
        held = index.segments.select(word).select(F.col("w.names").alias("name"), "w.held").join(asked, "name")
        df = dict(held.groupBy("name").agg(F.sum("held")).collect())
        weight = {n: math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df[n] + 1))) for n in names if n in df}
        place = {n: i for i, n in enumerate(weight)}
        queries = [
            (np.array([place[n] for n in terms if n in place], np.int64), np.array([k * weight[n] for n, k in terms.items() if n in place], np.int64))
            for _, terms in block
        ]
        item_ids, known, base = [item for item, _ in block], list(place), number << 32

        def run(batches, item_ids=item_ids, known=known, queries=queries, base=base):
            best, terms = [_Best(top) for _ in queries], pa.array(known, pa.string())
            for batch in batches:
                for row in range(batch.num_rows):
                    _search_segment(batch.slice(row, 1).to_pylist()[0], terms, queries, best)
            of = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array([item_ids[i] for i in of], to_arrow_type(kind)), "item": pa.array(of + base, pa.int64()),
                "doc_id": pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
                "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
            })

        found.append(index.segments.mapInArrow(run, schema))
    ranked = reduce(DataFrame.union, found)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    return null_keys(ranked.where(F.col("rank") <= top)).select("item_id", "rank", "doc_id", "score")
