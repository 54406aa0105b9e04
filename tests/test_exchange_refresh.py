"""Round trips through databases, folders and text, and the layer refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.schema import RECORD_COLUMNS


def same_multiset(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_keeps_awkward_text(spark, tmp_path):
    from strata.sources import delimited
    # Values made up for the test: separators, quotes, tabs, line breaks, empty and NULL.
    rows = [("a;b", 'q"uote', "\ttab ", "line\nbreak", "", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    delimited.write_delimited(df, str(tmp_path / "out"))
    back = delimited.read_delimited(spark, str(tmp_path / "out"), df.schema)
    assert back.collect() == df.collect()
