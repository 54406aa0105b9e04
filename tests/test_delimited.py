"""Delimited text read in parts. The values are made up for the tests."""

from __future__ import annotations

import random

import pytest

from strata.sources import delimited

AWKWARD = ["", None, "a;b", 'q"uote', '"', '""', "\ttab ", "line\nbreak", "\n", "cr\r", "\r\nboth\r\n", "\u0000", " padded ", "plain", "é", '";"\n"']


@pytest.fixture
def small_parts(spark):
    """Files are split every few hundred bytes."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_parts):
    """Quoted line breaks, one value longer than several parts, and parts without any record."""
    rng = random.Random(4)
    rows = [(i, *(rng.choice(AWKWARD) for _ in range(3))) for i in range(400)]
    rows[100] = (100, "long\n" * 500, 'with "quotes"\n' * 90, "end")
    df = spark.createDataFrame(rows, "n int, a string, b string, c string").coalesce(1)
    delimited.write_delimited(df, str(tmp_path / "out"))
    back = delimited.read_delimited(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert spark.read.text(str(tmp_path / "out")).rdd.getNumPartitions() > 20


def test_carriage_returns_at_line_ends_and_blank_lines(spark, tmp_path, small_parts):
    (tmp_path / "in.csv").write_bytes(b'n;a\r\n1;"x\r\ny"\r\n\r\n2;\r\n3;""\r\n' + b"".join(b"%d;z\r\n" % i for i in range(4, 200)) + b"200;last")
    schema = spark.createDataFrame([], "n int, a string").schema
    got = sorted(map(tuple, delimited.read_delimited(spark, str(tmp_path), schema).collect()))
    assert got == [(1, "x\r\ny"), (2, None), (3, ""), *[(i, "z") for i in range(4, 200)], (200, "last")]


def test_a_record_that_does_not_fit_fails(spark, tmp_path):
    (tmp_path / "in.csv").write_text("n;a\n1;x\nno number;y\n")
    with pytest.raises(Exception):
        delimited.read_delimited(spark, str(tmp_path), spark.createDataFrame([], "n int, a string").schema).collect()


def test_records_are_cut_once_for_all_readers(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n;a\n1;"x\ny"\n2;z\n')
    records = delimited.read_records(spark, str(tmp_path))
    assert "MapInArrow" not in records._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["record"] for r in records.collect()) == ['1;"x\ny"', "2;z", "n;a"]
