"""Which pairs of a crowd of sets can overlap enough, found by their rarest elements.

Order all elements from rare to frequent. Two sets that have at least k elements
in common share one among the first n - k + 1 of each, n being the set's size.
Texts made from one template agree in frequent elements, but hardly in rare ones,
so they make few pairs, where comparing all with all would make the square of
their number. No pair that overlaps enough is missed.

How many elements must be common depends on both sizes. So sets are dealt into
strata of sizes within 5% of each other, and a set takes as few elements for each
stratum as the sizes there allow. Every element is listed once, with the strata it
counts for. Only those that several components share are then dealt to the strata of
larger partners, where the larger sets are listed once.

Near copies of one text do share rare elements, though many pairs of them differ a
little too much. So every set also carries a bitmap of the parity of its elements'
hashes. Two bitmaps differ in no more bits than their sets differ in elements:
pairs whose bitmaps differ too much are dropped inside the join, and none that
overlaps enough is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import packed
from strata.llm.batches import utf8

_CELL_BITS = 16  # elements are counted by the upper bits of their hash, so the counts have a fixed size
_LOW = np.uint64((1 << (64 - _CELL_BITS)) - 1)
_SHIFT = np.uint64(64 - _CELL_BITS)
_WORDS = 32  # 64-bit words of a bitmap


def _strata() -> np.ndarray:
    """The smallest size of each stratum."""
    borders = [1]
    while borders[-1] < 1 << 40:
        borders.append(max(borders[-1] + 1, borders[-1] * 21 // 20))
    return np.array(borders)


_BORDERS = _strata()


def partners(size: int, percent: int) -> list[tuple[int, int]]:
    """The strata of sets that can overlap by `percent` of the union with one of `size`, and how many rare elements to look at for each."""
    least, most = -(-percent * size // 100), 100 * size // percent
    first, last = np.searchsorted(_BORDERS, [least, most], "right") - 1
    found = []
    for stratum in range(first, last + 1):
        other = max(int(_BORDERS[stratum]), least)
        common = -(-percent * (size + other) // (100 + percent))
        found.append((stratum, size - common + 1))
    return found


def _frequencies(sets: DataFrame) -> tuple[np.ndarray, np.uint64]:
    """The rank of every cell of elements, rarest first, and the first rank of cells that hold more than one element."""

    def run(batches):
        cells = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            elements = utf8(batch.column("shingles"))[0].view(np.uint64)
            cells += np.bincount((elements >> _SHIFT).astype(np.int64), minlength=len(cells))
        full = np.flatnonzero(cells)
        yield pa.RecordBatch.from_pydict({"cell": full, "n": cells[full]})

    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for row in sets.select("shingles").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks, np.uint64(np.count_nonzero(counts <= 1))


def _bitmaps(sets: DataFrame) -> DataFrame:
    """The `size` of every set and its `bitmap`: a bit is set if an odd number of elements falls on it."""

    def run(batches):
        for batch in batches:
            sizes, maps = [], []
            for value in batch.column("shingles"):
                elements = np.frombuffer(value.as_py(), np.uint64)
                bits = packed.mix(elements) & np.uint64(64 * _WORDS - 1)
                odd = np.bincount(bits.astype(np.int64), minlength=64 * _WORDS) & 1
                sizes.append(len(elements))
                maps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(maps, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "bitmap"])

    return sets.select("id", "shingles").mapInArrow(run, "id bigint, size bigint, bitmap array<bigint>")


def _close(percent: int) -> Column:
    """Whether the bitmaps of two sides allow an overlap of `percent` of the union."""
    differ = sum((F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i])) for i in range(_WORDS)), F.lit(0))
    return differ * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def rare_elements(sets: DataFrame, percent: int) -> DataFrame:
    """The elements of every set that a set overlapping it by `percent` may share first, each once.

    `own` is the stratum of the set. The element counts for partners in the strata from `low` to `top`.
    """
    ranks, several = _frequencies(sets)

    def run(batches):
        for batch in batches:
            keys, tops, rows, strata = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for row, value in enumerate(batch.column("shingles")):
                elements = np.frombuffer(value.as_py(), np.uint64)
                ordered = np.sort(ranks[(elements >> _SHIFT).astype(np.int64)] << _SHIFT | elements & _LOW)
                alone = int(np.searchsorted(ordered >> _SHIFT, several))  # so many stand in no other set
                found = partners(len(elements), percent)
                lengths = np.array([length for _, length in found])  # the larger the partner, the fewer
                places = np.arange(alone, max(alone, lengths[0]))
                strata.append((int(np.searchsorted(_BORDERS, len(elements), "right")) - 1, found[0][0]))
                keys.append(ordered[alone : lengths[0]])
                tops.append(found[0][0] - 1 + np.searchsorted(-lengths, -places, "left"))
                rows.append(np.full(len(places), row))
            at = np.concatenate(rows)
            own, low = np.array(strata, np.int64).reshape(-1, 2)[at].T
            columns = [np.concatenate(keys).view(np.int64), own, low, np.concatenate(tops)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), batch.column("component").take(pa.array(at)), *map(pa.array, columns)],
                ["id", "component", "key", "own", "low", "top"],
            )

    schema = "id bigint, component bigint, key bigint, own bigint, low bigint, top bigint"
    return sets.select("id", "component", "shingles").mapInArrow(run, schema)


def overlapping(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (`a` < `b`) that hold all those whose sets overlap by `percent` of their union, and few others.

    `sets` has `id`, `component` and `shingles` (packed distinct 64-bit hashes, at least one).
    Pairs within a component are left out. An empty table gives no pairs.
    """
    rare = packed.keep(rare_elements(sets, percent))
    # Most rare elements stand in one component only; they go before the rest is dealt into strata. Where one component
    # holds most sets of an element, its members are compared with the sets outside it, not with each other.
    counted = rare.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = counted.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("kinds"))
    rare = packed.keep(rare.join(mixed.where("kinds > 1").select("key", "main"), "key").join(_bitmaps(sets), "id"))
    smaller = rare.where("own <= top").withColumn("stratum", F.explode(F.sequence("own", "top")))
    columns = ["id", "component", "low", "top", "size", "bitmap"]
    larger = rare.select("key", "main", F.col("own").alias("stratum"), *(F.col(c).alias(f"other_{c}") for c in columns))

    def close(a: DataFrame, b: DataFrame) -> DataFrame:
        met = a.join(b.drop("main"), ["key", "stratum"]).where("component != other_component AND own BETWEEN other_low AND other_top")
        return met.where(_close(percent)).select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))

    outside = close(smaller.where("component != main"), larger)
    return outside.union(close(smaller.where("component = main"), larger.where("other_component != main"))).distinct()
