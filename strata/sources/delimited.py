"""Delimited text with a header, read by many tasks per file and written so that it reads back exactly.

Large files are split at line ends, but a line end inside quotes belongs to a value.
Whether a part of a file starts inside quotes follows from the number of quotes before
it. The quotes of all parts are counted first; then every part is cut into records on
its own, and the few records that cross parts are put together.

This takes quotes to stand only around values, with quotes inside them doubled, as
`write_delimited` and common exports do. Lines end in LF or CR LF.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import strip_spaces
from strata.schema import EXTRACT_HEADER, INTEGER_COLUMNS, RECORD_COLUMNS
from strata.sources.tables import fresh_location

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WHOLE, _TAIL, _HEAD, _MIDDLE = range(4)  # a record, or the part of one that began before, goes on after, or both


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write `df` as delimited text files with a header, replacing the folder.

    NULL becomes an empty field and the empty string `""`, so the two stay distinct;
    padding is kept.
    """
    df.write.mode("overwrite").options(sep=sep, header="true", nullValue="", emptyValue='""', **_COMMON).csv(path)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each part of a file into records; a line goes on if it starts inside quotes."""
    part, held, kind, inside, untouched = None, None, _WHOLE, False, False

    def rows(records, first_kind) -> pa.RecordBatch:
        many = len(records)
        return pa.RecordBatch.from_pydict({
            "file": pa.array([part[0]] * many, pa.string()), "start": pa.array([part[1]] * many, pa.int64()),
            "kind": pa.array([first_kind] + [_WHOLE] * (many - 1), pa.int32()),
            "is_first": pa.array([untouched and part[1] == 0] + [False] * (many - 1), pa.bool_()),
            "record": pa.array(records, pa.string()),
        })

    for batch in batches:
        files, starts = batch.column("file").to_pylist(), np.asarray(batch.column("start"))
        edges = [0, *(i for i in range(1, len(files)) if starts[i] != starts[i - 1] or files[i] != files[i - 1]), len(files)]
        for low, high in zip(edges, edges[1:]):
            here = (files[low], int(starts[low]))
            if here != part:
                if held is not None:
                    yield rows([held], kind | (_HEAD if inside else 0))
                part, held, kind, inside, untouched = here, None, _WHOLE, batch.column("inside")[low].as_py(), True
            lines = batch.column("line").slice(low, high - low)
            odd = np.cumsum(np.asarray(pc.count_substring(lines, '"')) % 2) + inside
            begins = np.flatnonzero(np.append(inside, odd[:-1]) % 2 == 0)
            inside = bool(odd[-1] % 2)
            if untouched and held is None and (len(begins) == 0 or begins[0] > 0):
                kind = _TAIL
            cuts = np.concatenate([[0], begins[begins > 0], [len(lines)]]).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(cuts, lines), "\n").to_pylist()
            if held is not None:
                texts = [held, *texts] if len(begins) and begins[0] == 0 else [f"{held}\n{texts[0]}", *texts[1:]]
            *done, held = texts
            if done:
                yield rows(done, kind)
                kind, untouched = _WHOLE, False
    if held is not None:
        yield rows([held], kind | (_HEAD if inside else 0))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of delimited text files as text, but for blank lines.

    `file` is the path of the file each comes from; `is_first` marks the first record of a file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")
    )
    quotes = lines.groupBy("file", "start").agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each part of a file, so these are few.
    inside = quotes.withColumn("inside", F.sum("quotes").over(before) % 2 == 1).where("inside").drop("quotes")
    parts = lines.join(F.broadcast(inside), ["file", "start"], "left").select("file", "start", F.coalesce("inside", F.lit(False)).alias("inside"), "line")
    # Readers take the records several times, for headers, whole records and crossing ones, so they are cut once and stored.
    stored = fresh_location(spark, "delimited-records")
    parts.mapInArrow(_cut, "file string, start bigint, kind int, is_first boolean, record string").write.parquet(stored)
    cut = spark.read.parquet(stored)
    order = Window.partitionBy("file").orderBy("start", "kind")
    crossing = cut.where(F.col("kind") != _WHOLE).withColumn("number", F.sum((F.col("kind") == _HEAD).cast("int")).over(order))
    pieces = F.sort_array(F.collect_list(F.struct("start", "kind", "record")))
    crossing = crossing.groupBy("file", "number").agg(F.max("is_first").alias("is_first"), F.array_join(pieces["record"], "\n").alias("record"))
    records = cut.where(F.col("kind") == _WHOLE).select("file", "is_first", "record").union(crossing.select("file", "is_first", "record"))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")


def _parsed(record: str, schema: T.StructType | str, sep: str) -> Column:
    """A record's fields as a struct."""
    null = uuid.uuid4().hex  # what the parser reports for an empty field; a new one each time, so that no value equals it
    ddl = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(record, ddl, {**_COMMON, "sep": sep, "mode": "FAILFAST", "multiLine": "true", "nullValue": null, "emptyValue": "", "maxCharsPerColumn": "-1"})


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read delimited text with a header line in each file, which is passed over; columns follow `schema` in order.

    An empty field is NULL and `""` the empty string. A record that doesn't fit fails the read.
    """
    return read_records(spark, path).where("NOT is_first").select(_parsed("record", schema, sep).alias("row")).select("row.*")


def read_extract_files(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The records of delimited extract files with a header line each, plus `source_file`, the file's name.

    Every field goes to the column that its own file's header names, whatever
    the order of the columns or the case of the names; `default` becomes
    `default_status`. A file whose header doesn't name exactly the 17 columns
    fails the load, and so does a malformed number. Integers may be padded with
    U+0020. Empty fields, quoted or not, are NULL.
    """
    schema = ", ".join(f"field{i} string" for i in range(len(EXTRACT_HEADER)))
    # Every header holds this name, so few other records have their fields compared with all names.
    likely = F.lower("record").contains(max(EXTRACT_HEADER, key=len))
    rows = read_records(spark, path).select("file", likely.alias("likely"), _parsed("record", schema, sep).alias("row"))
    lines = rows.select("file", "likely", F.array(*[f"row.field{i}" for i in range(len(EXTRACT_HEADER))]).alias("fields"))
    names = F.transform("fields", lambda name: F.lower(name))
    is_header = F.col("likely") & F.coalesce(F.array_sort(names) == F.array(*[F.lit(c) for c in sorted(EXTRACT_HEADER)]), F.lit(False))
    headers = lines.where(is_header).groupBy("file").agg(F.max(names).alias("names"))
    known = F.coalesce("names", F.raise_error(F.concat(F.lit("header doesn't name the record columns: "), "file")).cast("array<string>"))
    rows = lines.where(~is_header).join(headers, "file", "left").select("file", "fields", known.alias("names"))
    source_file = F.url_decode(F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B"))).alias("source_file")

    def value(column: str, header: str) -> Column:
        text = F.get("fields", (F.array_position("names", header) - 1).cast("int"))
        return F.nullif(strip_spaces(text), F.lit("")).cast("int") if column in INTEGER_COLUMNS else F.nullif(text, F.lit(""))

    return rows.select(*[value(c, h).alias(c) for c, h in zip(RECORD_COLUMNS, EXTRACT_HEADER)], source_file)


def read_extract_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The 17 record columns of delimited extract files, as `read_extract_files` reads them."""
    return read_extract_files(spark, path, sep).drop("source_file")
