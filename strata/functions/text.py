"""Column expressions for text normalisation and indicator flags.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schema import OUTCOME_YES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove U+0020 at both ends; tabs and no-break spaces are kept."""
    return F.btrim(_col(c), F.lit(" "))


def normalise(c: str | Column) -> Column:
    """Strip U+0020 at both ends and lower-case."""
    return F.lower(strip_spaces(c))


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (NULL counts as not holding)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def is_yes(c: str | Column = "y") -> Column:
    """True where the value is exactly 'yes'; NULL gives False."""
    return F.coalesce(_col(c) == F.lit(OUTCOME_YES), F.lit(False))


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate is true, as bigint (0 on no match)."""
    return F.count_if(predicate).cast("bigint")
