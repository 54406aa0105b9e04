"""Documents packed into blocks, and questions that all blocks answer together.

Finding repeated passages or counting words over a corpus means comparing
billions of small keys. As rows they would cost far more than their content, so
texts are packed into blocks of a few megabytes, keys travel as sorted,
compressed arrays, and numpy does the work inside each task:

* `pack` stores the documents as a table of blocks, hash-bucketed by block, so
  later joins by block never shuffle the texts again;
* `ask` sends every block's distinct keys to ranges of the key space. A key held by
  a third of all documents arrives at most once from each block;
* each range is answered by one function over the keys of all blocks, and
  `with_answers` brings the answers back to the blocks' texts.
"""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import filled_key, null_keys, row_groups, utf8
from strata.sources.tables import fresh_location

BLOCK_BYTES = 2 << 20
BLOCKS_PER_RANGE = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, extended as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            steps = np.full(n + n // 4 + 1, 1, np.uint64)
            steps[1:] = _BASE
            cls.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _INVERSE
            cls.down = np.cumprod(steps, dtype=np.uint64)
        return cls.up, cls.down


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run `values[start:end]`; equal runs get equal hashes wherever they stand."""
    up, down = _Powers.of(len(values))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * down[: len(values)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * up[starts])


@dataclass
class Words:
    """The words of a block: where each starts and ends in the data, its hash, and the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more than documents


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split every document at U+0020 and U+0009 to U+000D; `lower` folds A-Z. No word crosses documents."""
    inside = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0], edge[-1] = (inside[0], inside[-1]) if len(data) else (False, False)
    starts = edge[:-1] & inside
    ends = edge[1:] & inside
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    values = _BYTE_VALUES[_LOWER[data] if lower else data]
    return Words(begin, end, span_hashes(values, begin, end), np.searchsorted(begin, offsets))


@dataclass
class Block:
    """One packed row: document keys in ascending order, their texts end to end, and the n+1 offsets of the texts."""

    block: int
    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table, row: int) -> Block:
        def column(name: str, kind) -> np.ndarray:
            return np.frombuffer(batch.column(name)[row].as_py(), kind)

        data = np.frombuffer(zstandard.decompress(batch.column("data")[row].as_py()), np.uint8)
        return Block(batch.column("block")[row].as_py(), column("ids", np.int64), column("offsets", np.int64), data)


def squeeze(values: np.ndarray) -> bytes:
    """Compress an integer array by byte planes."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def expand(blob: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@dataclass
class Packed:
    """A stored table of blocks, their number, and the number of key ranges that questions are dealt into."""

    blocks: DataFrame
    count: int

    @property
    def ranges(self) -> int:
        return max(8, self.count // BLOCKS_PER_RANGE)

    @property
    def short(self) -> np.uint64:
        """Mask for keys that may collide now and then: ten bits more than the corpus has positions."""
        bits = min(64, 10 + max(1, self.count * BLOCK_BYTES).bit_length())
        return np.uint64((1 << 64) - (1 << (64 - bits)))

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now: it does so when the driver collects their plans."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def pack(documents: DataFrame, key: str = "doc_id", text: str = "text", ordered: bool = False) -> Packed:
    """Store the texts as blocks of about `BLOCK_BYTES` (a longer text is a block of its own); null texts are empty.
    A null key comes before all others, and is null again in what `with_answers` returns.

    With `ordered`, blocks of a smaller number hold documents of smaller keys, and of smaller texts for equal keys.
    """
    spark = documents.sparkSession

    def run(batches):
        part = TaskContext.get().partitionId()
        made = 0
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = np.asarray(batch.column("key"))
            for low, high in row_groups(offsets, BLOCK_BYTES):
                order = np.argsort(ids[low:high], kind="stable") + low
                texts = b"".join(data[offsets[i] : offsets[i + 1]].tobytes() for i in order)
                ends = np.concatenate([[0], np.cumsum(offsets[order + 1] - offsets[order])]).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([(part << 32) + made], pa.int64()),
                    "ids": [ids[order].astype(np.int64).tobytes()],
                    "offsets": [ends.tobytes()],
                    "data": [zstandard.compress(texts, 1)],
                })
                made += 1

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(filled_key(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    if ordered:
        rows = rows.repartitionByRange(buckets, "key").sortWithinPartitions("key", "text")
    rows = rows.mapInArrow(run, "block bigint, ids binary, offsets binary, data binary")
    name = f"packed_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, "block").write.bucketBy(buckets, "block").option("compression", "none")
    writer.option("path", fresh_location(spark, "packed")).saveAsTable(name)
    free_shuffles(spark)
    blocks = spark.table(name)
    return Packed(blocks, blocks.count())


def keep(frame: DataFrame) -> DataFrame:
    """Store an intermediate result in the shared folder and read it back, so it is computed once."""
    spark, location = frame.sparkSession, fresh_location(frame.sparkSession, "packed")
    free_shuffles(spark)
    frame.write.option("compression", "none").parquet(location)
    return spark.read.parquet(location)


def slices(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Borders of the `ranges` equal parts of the key space in sorted 64-bit keys."""
    edges = (np.arange(ranges + 1, dtype=object) * (1 << 64) // ranges)[1:-1].astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def question(block: int, keys: np.ndarray, extra: np.ndarray | None, ranges: int) -> pa.RecordBatch:
    """Rows that carry sorted keys, and a value beside each if any, to their ranges."""
    borders = slices(keys, ranges)
    full = np.flatnonzero(np.diff(borders))
    extra = np.zeros((len(keys), 0), np.uint8) if extra is None else extra
    parts = [(keys[borders[r] : borders[r + 1]], extra[borders[r] : borders[r + 1]]) for r in full]
    return pa.RecordBatch.from_pydict({
        "range": pa.array(full, pa.int64()),
        "block": pa.array(np.full(len(full), block), pa.int64()),
        "keys": pa.array([squeeze(np.diff(k, prepend=np.uint64(0))) for k, _ in parts], pa.binary()),
        "extra": pa.array([squeeze(e) if e.size else b"" for _, e in parts], pa.binary()),
    })


QUESTION = "range bigint, block bigint, keys binary, extra binary"
ANSWER = "range bigint, block bigint, answer binary"


def unique(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; for 64-bit keys sorting is many times faster than numpy's own `unique`."""
    ranked = np.sort(keys)
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return ranked[new]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each distinct key, by ascending key; the distinct key at each place; how often each occurs."""
    order, first, run = groups(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = run
    return order[first], place, np.diff(np.append(first, len(keys)))


def repeated(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A reply to questions whose extra value is a count: 1 for each key that occurs more than once in all."""
    order, first, run = groups(keys)
    out = np.zeros(len(keys), np.uint8)
    out[order] = (np.add.reduceat(times[order].astype(np.int64), first) > 1)[run]
    return out


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` places lie in a run of `length` that begins at one of `starts`."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1].astype(np.int64)
    change -= np.bincount(np.minimum(starts + length, size), minlength=size + 1)
    return np.cumsum(change[:-1]) > 0


def answer(
    questions: DataFrame, extra_kind: str | np.dtype | None, reply: Callable[[np.ndarray, np.ndarray | None], np.ndarray]
) -> DataFrame:
    """Answer every range: `reply(keys, extra)` gets the keys of all blocks, in the order of the blocks' numbers.

    It returns one value per key, in the order given; each block gets back those of its own keys.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [np.cumsum(expand(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("keys")]
        extra = np.concatenate([expand(e.as_py(), extra_kind) for e in table.column("extra")]) if extra_kind else None
        values = reply(np.concatenate(keys), extra)
        ends = np.cumsum([len(k) for k in keys])
        return pa.Table.from_pydict({
            "range": table.column("range"), "block": table.column("block"),
            "answer": pa.array([squeeze(v) for v in np.split(values, ends[:-1])], pa.binary()),
        })

    return questions.groupBy("range").applyInArrow(run, ANSWER)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each run of equal keys starts in it, and the run of every sorted key."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def with_answers(
    packed: Packed, answers: DataFrame, kind: str, schema: str, run: Callable[[Block, np.ndarray], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Call `run(block, values)` for every block with the answers to its keys, in the order of the keys it sent."""
    empty = pa.schema(_arrow_schema(schema))

    def both(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(replies.column("range")))
        values = [expand(replies.column("answer")[int(i)].as_py(), kind) for i in order]
        joined = np.concatenate(values) if values else np.zeros(0, kind)
        parts = [batch.cast(empty) for row in range(blocks.num_rows) for batch in run(Block.of(blocks, row), joined)]
        return pa.Table.from_batches(parts, empty)

    rows = packed.blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)
    return null_keys(rows) if "doc_id" in rows.columns else rows


def _arrow_schema(ddl: str) -> list[pa.Field]:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    return [pa.field(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))]


def each_block(packed: Packed, schema: str, run: Callable[[Block], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Call `run(block)` for every block."""

    def rows(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield from run(Block.of(batch, row))

    return packed.blocks.mapInArrow(rows, schema)
