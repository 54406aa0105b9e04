"""Text columns of Arrow batches as flat byte arrays, keys of documents, and their train/held-out split."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NO_KEY = -(1 << 63)  # stands for a null key inside the operators, and sorts before all others


def filled_key(key: str) -> Column:
    """The key as a number that is never null; `null_keys` turns it back."""
    return F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_KEY))


def null_keys(frame: DataFrame) -> DataFrame:
    """The rows with `doc_id` null again where `filled_key` has filled it."""
    return frame.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_KEY)))


def one_row_each(documents: DataFrame) -> DataFrame:
    """One row for each `doc_id`: of rows that share one, that of the smallest text. Rows without a `doc_id` all stay.

    Only the ids are shuffled to find those that repeat; their rows alone are then compared.
    """
    repeated = documents.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return documents
    rank = F.struct(F.isnull("text").alias("_missing"), "text", *[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    first = documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(rank).alias("_row"))
    first = first.select(*[F.col("_row").getField(c).alias(c) for c in documents.columns])
    return documents.join(repeated, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns]).union(first)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the n+1 offsets of its rows; a null row is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends - ends[0]


def row_groups(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most `size` bytes each; a longer row is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row from the CRC-32 of its key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def with_fields(frame: DataFrame, fields: str) -> T.StructType:
    """The frame's schema with further fields, given as DDL text, at its end."""
    return T.StructType([*frame.schema.fields, *T.StructType.fromDDL(fields).fields])
