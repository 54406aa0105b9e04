"""Small operators on rows built by the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from strata.operators import cleaning
from strata.session import sizing_conf


def test_conform_casts_leniently(spark):
    # Made-up text values: padded, signed, malformed and out of range.
    rows = [(" 30 ", "a", "1.5"), ("-7", " b ", "99999999999"), ("NA", None, "+12"), (None, "c", "")]
    df = spark.createDataFrame(rows, "age string, job string, balance string")
    schema = T.StructType([T.StructField("age", T.IntegerType()), T.StructField("job", T.StringType()),
                           T.StructField("balance", T.IntegerType())])
    got = [tuple(r) for r in cleaning.conform(df, schema).collect()]
    assert got == [(30, "a", None), (-7, " b ", None), (None, None, 12), (None, "c", None)]


def test_fill_trim_lower_only_touch_their_columns(spark):
    # Made-up values with U+0020 padding, a tab and a no-break space.
    rows = [(None, " X ", "\tY", "Z ")]
    df = spark.createDataFrame(rows, "job string, marital string, month string, y string")
    filled = cleaning.fill_nulls(df, {"job": "unknown"})
    trimmed = cleaning.trim_strings(filled)
    lowered = cleaning.lowercase(trimmed, ["marital", "y"])
    assert tuple(lowered.first()) == ("unknown", "x", "\tY", "z ")


def test_rename_and_dedup(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, default string")
    out = cleaning.dedup(cleaning.rename_columns(df, {"default": "default_status"}))
    assert out.columns == ["a", "default_status"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, None), (2, "a")]


def test_sizing_conf_scales_with_input():
    small = sizing_conf(10 * 1024 * 1024)
    big = sizing_conf(100 * 2**40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 * 1024 * 1024)
