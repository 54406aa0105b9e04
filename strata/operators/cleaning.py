"""Cleaning operators that turn landed marketing records into silver.

Each takes and returns a DataFrame and triggers no action. Silver is
built in a fixed order: exact duplicates are removed first, then missing
categories are filled, then U+0020 padding is stripped, then text is
lower-cased. Because duplicates go first, rows that differed only by case,
padding or NULL against 'unknown' survive and may become identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import strip_spaces
from strata.schema import FILL_COLUMNS, FILL_VALUE, RECORD_COLUMNS, TEXT_COLUMNS


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, for example the extract's `default` to `default_status`."""
    return df.withColumnsRenamed(dict(mapping))


def dedup(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal in `columns` (all columns by default).

    NULL equals NULL. Spark plans this as a partial aggregate before the
    shuffle, so a heavily repeated row collapses on the map side.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.dropDuplicates(cols)


def fill_nulls(df: DataFrame, defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Replace NULL with a default per column (silver fills four categories with 'unknown')."""
    defaults = dict(defaults) if defaults is not None else {c: FILL_VALUE for c in FILL_COLUMNS}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def string_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns, found from the schema."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip U+0020 at both ends of the given (default: all string) columns."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: strip_spaces(c) for c in cols})


def lowercase(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lower-case the given columns."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def clean_text(df: DataFrame) -> DataFrame:
    """Fill, trim and lower-case the record's text columns, without removing duplicates.

    The three steps fuse into one projection, so the cost is a single pass.
    """
    filled = {c: F.coalesce(F.col(c), F.lit(FILL_VALUE)) if c in FILL_COLUMNS else F.col(c) for c in TEXT_COLUMNS}
    return df.withColumns({c: F.lower(strip_spaces(e)) for c, e in filled.items()})


def silver_clean(records: DataFrame) -> DataFrame:
    """Silver from landed records: dedup on the 17 record columns, then fill, trim, lower.

    Delivery metadata is dropped before the dedup, so a record delivered
    twice is one silver row.
    """
    return clean_text(dedup(records.select(*RECORD_COLUMNS)))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to a target schema leniently: unparseable values become NULL.

    String targets are kept as they are; other targets are stripped of U+0020
    and cast with `try_cast`, so a malformed value never fails the job.
    """
    out = {}
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            out[field.name] = F.col(field.name).cast(T.StringType())
        else:
            out[field.name] = strip_spaces(F.col(field.name).cast("string")).try_cast(field.dataType)
    return df.withColumns(out)
