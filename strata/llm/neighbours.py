"""Near-duplicate documents by b-bit MinHash over word shingles.

Each distinct set of shingles gets `BANDS` x `ROWS` minima. Documents that share
all minima of a band are candidates. Only the low `BITS` bits of every minimum
are kept and packed; the agreement of two packed signatures, corrected for bits
that agree by chance, drops candidates that are clearly apart. The rest is
confirmed on the full sets. Links are followed to connected components.

Equal sets are one class, compared once. Within a band, members are first
compared with one member each band draws anew, so a group of thousands of near
copies costs a few comparisons per document. Members of a band that are still
in different components afterwards are compared with each other, so no link
between components is lost to that shortcut. In bands of more than `CROWD`
members, such as pages made from one template, only those are compared that
share one of their rarest shingles and differ in few bits of a bitmap of all; all
others are too far apart to be linked.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import overlaps, packed
from strata.llm.batches import one_row_each, row_groups, utf8

BANDS, ROWS = 24, 4
BITS = 4
CROWD = 64
_HASHES = BANDS * ROWS
_SLACK = 0.2  # how far below the threshold an estimate may lie: five standard errors
_PIECE = 1 << 19
_random = np.random.default_rng(17)
_FACTORS = _random.integers(1, 1 << 31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, _HASHES, dtype=np.uint32)


def shingle_sets(column: pa.Array, width: int):
    """The sorted distinct shingle hashes of every text; fewer words than `width` are one shingle, none give none."""
    data, offsets = utf8(column)
    for low, high in row_groups(offsets, _PIECE):
        cuts = offsets[low : high + 1] - offsets[low]
        words = packed.words_of(data[offsets[low] : offsets[high]], cuts, lower=True)
        first, last = words.first[:-1], words.first[1:]
        whole = np.arange(max(len(words.hashes) - width + 1, 0))
        hashes = packed.span_hashes(words.hashes, whole, whole + width)
        short = packed.span_hashes(words.hashes, first, last)
        for a, b, one in zip(first.tolist(), last.tolist(), short):
            yield packed.unique(hashes[a : b - width + 1]) if b - a >= width else np.array([one] if b > a else [], np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of `BANDS` x `ROWS` hash functions over a set that isn't empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(_HASHES, np.iinfo(np.uint32).max)
    for at in range(0, len(low), 4096):
        part = low[at : at + 4096, None] * _FACTORS + _TERMS
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        smallest = np.minimum(smallest, part.min(axis=0))
    return smallest


def sketch(documents: DataFrame, width: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `digest` of the set, hashes of its `bands`, and the packed low bits of its minima."""

    def run(batches):
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), width):
                if len(shingles):
                    minima = signature(shingles)
                    bands = packed.span_hashes(
                        packed.mix(minima.astype(np.uint64)), np.arange(0, _HASHES, ROWS), np.arange(ROWS, _HASHES + 1, ROWS)
                    ) + np.arange(BANDS, dtype=np.uint64)
                    bits = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint8)
                    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    rows.append((len(shingles), digest, bands.view(np.int64), (bits[::2] << 4 | bits[1::2]).tobytes()))
                else:
                    rows.append((0, None, None, None))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "digest", "bands", "bits"])

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, bits binary"
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def likely(threshold: float) -> Column:
    """Whether the packed signatures `bits_a` and `bits_b` can belong to sets as similar as `threshold`."""
    # A hexadecimal digit of the XOR is 0 where two minima agree in their low bits.
    def words(side: str) -> list[Column]:
        digits = F.hex(side)
        return [F.conv(F.substring(digits, at, 8), 16, 10).cast("bigint") for at in range(1, _HASHES + 1, 8)]

    differ = F.lit(0)
    for a, b in zip(words("bits_a"), words("bits_b")):
        x = a.bitwiseXOR(b)
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2)).bitwiseAND(F.lit(0x11111111))
        differ = differ + F.bit_count(x)
    chance = 2.0**-BITS
    return (1 - differ / _HASHES - chance) / (1 - chance) >= threshold - _SLACK


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full sets have 100 * intersection >= `percent` * union."""

    def run(batches):
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    full = pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return full.mapInArrow(run, "a bigint, b bigint")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node, as (`id`, `component`).

    Each round takes the smallest component among the neighbours and then that
    component's own, so chains shorten by half. Rounds end when nothing changes.
    """
    both = packed.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    linked = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    linked = packed.keep(linked)
    while True:
        near = both.join(linked.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        step = linked.join(near, "id").select("id", F.least("component", "near").alias("next"), "component")
        jump = linked.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        step = packed.keep(step.join(jump, "next").select("id", F.least("next", "beyond").alias("next"), "component"))
        changed = step.where("next != component").limit(1).count()
        linked = step.select("id", F.col("next").alias("component"))
        if not changed:
            return nodes.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def group_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    Documents are linked when their sets of `width`-word shingles (A-Z folded)
    overlap by at least `percent` of their union; `component_id` is the smallest
    `doc_id` reachable by links and `kept` marks the document that bears it. A
    document without words, or null, is linked with nothing. Of rows that share a
    `doc_id` only that of the smallest text counts. A row without a `doc_id` gets
    the component of the documents with an equal set, or null if there are none.
    Other columns are ignored.
    """
    documents = one_row_each(documents.select("doc_id", "text"))
    sketches = packed.keep(sketch(documents, width))
    classes = sketches.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"))
    classes = packed.keep(classes)
    members = sketches.join(classes.select("id"), sketches["doc_id"] == classes["id"], "left_semi")
    bands = members.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    # Of each band that several sets share, one member drawn by a hash that differs by band.
    draw = F.struct(F.xxhash64("band", "id").alias("order"), "id")
    shared = bands.groupBy("band").agg(F.min(draw)["id"].alias("pivot"), F.count("*").alias("size")).where("size > 1")
    crowded = packed.keep(bands.join(shared, "band").select("band", "id", "pivot"))
    bits = packed.keep(members.join(crowded.select("id").distinct(), members["doc_id"] == F.col("id"), "left_semi").select("doc_id", "bits"))

    def plausible(pairs: DataFrame) -> DataFrame:
        compared = pairs.distinct().join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
        return packed.keep(compared.where(likely(percent / 100)).select("a", "b"))

    def ordered(x: str, y: str) -> list[Column]:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    pairs = plausible(crowded.where("id != pivot").select(*ordered("id", "pivot")))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Candidates grow with the corpus, so they are never broadcast: the plan is the same at every size.
    sets = packed.keep(full_sets(texts.hint("merge").join(bits.select("doc_id"), "doc_id", "left_semi"), width))
    links = packed.keep(confirm(pairs, sets, percent))
    nodes = bits.select(F.col("doc_id").alias("id"))
    found = packed.keep(components(nodes, links))
    placed = crowded.select("band", "id").join(found, "id")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    placed = packed.keep(placed.join(mixed.where("low < high").select("band", "size"), "band").select("id", "band", "component", "size"))
    few = placed.where(F.col("size") <= CROWD).drop("size")
    many = placed.where(F.col("size") > CROWD).select("id", "component").distinct()
    other = few.toDF("other", "band", "other_component")
    apart = few.join(other, "band").where("component < other_component").select(*ordered("id", "other"))
    if not many.isEmpty():
        apart = apart.union(overlaps.overlapping(packed.keep(many.join(sets.withColumnRenamed("doc_id", "id"), "id")), percent))
    untried = packed.keep(plausible(apart).join(pairs, ["a", "b"], "left_anti"))
    more = packed.keep(confirm(untried, sets, percent))
    if not more.isEmpty():
        found = packed.keep(components(nodes, links.union(more)))

    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component")), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of every document as packed 64-bit hashes (`doc_id`, `shingles`)."""

    def run(batches):
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, shingles binary")
