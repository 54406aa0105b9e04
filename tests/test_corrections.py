"""Repeated runs, corrections and odd line ends, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import dimensions as dims
from strata.operators import transactions as txn
from strata.plans import customers

SNAPSHOT = "customer_id bigint, snapshot_date date, age int, job string, marital string, education string, balance int, ingested_at timestamp"
JUNE, JULY = dt.date(2024, 6, 30), dt.date(2024, 7, 31)


def snapshot(customer, date, balance, arrived=1):
    return (customer, date, 40, "clerk", "single", "primary", balance, dt.datetime(2024, 8, arrived))


def test_upsert_keeps_departed_customers_and_applies_a_lower_correction(spark, tmp_path):
    base = str(tmp_path)
    rows = [snapshot(1, JUNE, 500), snapshot(2, JUNE, 7)]
    spark.createDataFrame(rows, SNAPSHOT).write.parquet(f"{base}/customer_snapshots.parquet")
    customers.dim_customer_upsert(spark, base)
    later = [snapshot(1, JUNE, 100, arrived=2)]
    spark.createDataFrame(later, SNAPSHOT).write.mode("overwrite").parquet(f"{base}/customer_snapshots.parquet")
    got = customers.dim_customer_upsert(spark, base).orderBy("customer_id").select("customer_id", "balance").collect()
    assert [tuple(r) for r in got] == [(1, 100), (2, 7)]


def test_a_new_customer_of_an_old_snapshot_is_rejected(spark):
    resolved = dims.resolve_snapshots(spark.createDataFrame([snapshot(1, JULY, 5), snapshot(2, JUNE, 5)], SNAPSHOT))
    history = dims.scd2_initial(resolved.where(F.col("snapshot_date") == F.lit(JULY)))
    with pytest.raises(Exception, match="at or before"):
        dims.scd2_merge(history, resolved.where(F.col("snapshot_date") == F.lit(JUNE)), customers.midnight(JUNE)).collect()


def test_history_jobs_accept_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SNAPSHOT).write.parquet(f"{tmp_path}/customer_snapshots.parquet")
    assert customers.scd2_merge(spark, str(tmp_path)).count() == 0
    assert customers.scd2_history_replay(spark, str(tmp_path)).count() == 0


def test_totals_do_not_depend_on_partitions(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 7).alias("customer_id"), (F.col("id") * 1.37 % 1000).cast("decimal(10,2)").cast("double").alias("amount"),
        F.lit(dt.datetime(2024, 1, 1)).alias("booked_at"),
    )
    one, many = (
        {r["customer_id"]: r["total_amount"] for r in txn.customer_totals(rows.repartition(n)).collect()} for n in (1, 13)
    )
    assert one == many
