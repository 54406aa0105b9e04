"""Snapshot dimension and transaction jobs against their SQL statements and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import dimensions as dims
from strata.plans import customers as c
from strata.plans import payments as p
from strata.sources.history import HistoryTable
from tests.oracle import assert_same_rows

CASES = [
    (p.balance_reconciliation, p.BALANCE_RECONCILIATION_SQL),
    (p.month_close_restatement, p.MONTH_CLOSE_RESTATEMENT_SQL),
    (c.dim_customer_snapshot, c.DIM_CUSTOMER_SNAPSHOT_SQL),
    (c.dim_customer_history_initial, c.DIM_CUSTOMER_HISTORY_INITIAL_SQL),
    (c.scd2_merge, c.SCD2_MERGE_SQL),
    (c.scd2_history_replay, c.HISTORY_REPLAY_SQL),
    (c.dim_customer_upsert, c.DIM_CUSTOMER_UPSERT_SQL),
    (c.customer_as_of, c.CUSTOMER_AS_OF_SQL),
    (c.customer_departures, c.CUSTOMER_DEPARTURES_SQL),
    (c.balance_month_over_month, c.BALANCE_MONTH_OVER_MONTH_SQL),
    (c.snapshot_diff, c.SNAPSHOT_DIFF_SQL),
    (c.snapshot_validation, c.SNAPSHOT_VALIDATION_SQL),
    (p.transactions_dedup, p.TRANSACTIONS_DEDUP_SQL),
    (p.transactions_type_summary, p.TRANSACTIONS_TYPE_SUMMARY_SQL),
    (p.transactions_monthly_trend, p.TRANSACTIONS_MONTHLY_TREND_SQL),
    (p.customer_transaction_totals, p.CUSTOMER_TRANSACTION_TOTALS_SQL),
    (p.top_customers_by_volume, p.TOP_CUSTOMERS_BY_VOLUME_SQL),
    (p.late_transaction_report, p.LATE_TRANSACTION_REPORT_SQL),
    (p.transactions_daily_balance, p.TRANSACTIONS_DAILY_BALANCE_SQL),
    (p.orphan_transactions, p.ORPHAN_TRANSACTIONS_SQL),
    (p.transactions_quality_report, p.TRANSACTIONS_QUALITY_REPORT_SQL),
    (p.approx_heavy_customers, p.APPROX_HEAVY_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, base), sql, base)


def test_history_laws(spark, odd_dir):
    hist = c.scd2_history_replay(spark, odd_dir)
    # One current row per customer, current exactly when open.
    assert hist.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0
    assert hist.where(F.col("is_current") != F.col("end_date").isNull()).count() == 0
    assert hist.select("customer_id").distinct().count() == hist.where("is_current").count()


def test_replay_resumes_after_stop(spark, odd_dir, tmp_path):
    raw = c.raw_snapshots(spark, odd_dir)
    location = str(tmp_path / "history")
    partial = c.replay_history(spark, raw, location, max_merges=4)
    assert partial is not None
    resumed = c.replay_history(spark, raw, location)
    full = dims.build_history(dims.resolve_snapshots(raw))
    assert resumed.exceptAll(full).count() == 0 and full.exceptAll(resumed).count() == 0
    # Every date merged exactly once.
    merges = HistoryTable(spark, location, dims.KEY, c.HISTORY_SCHEMA).merges()
    assert [label for _, label, _ in merges] == [d.isoformat() for d in c.snapshot_dates(raw)]


def test_a_merge_writes_only_what_changed(spark, tmp_path):
    """Of 5,000 customers three change, one joins and one leaves; a merge that breaks off leaves the history as it was."""
    def snapshot(day, balance):
        return spark.range(5000).selectExpr("id AS customer_id", "30 AS age", "'a' AS job", "'b' AS marital", "'c' AS education",
                                            f"{balance} AS balance", f"DATE '2024-{day}' AS snapshot_date")

    table = HistoryTable(spark, str(tmp_path), dims.KEY, c.HISTORY_SCHEMA)
    c.merge_snapshot(table, snapshot("01-31", "1"), dt.date(2024, 1, 31))
    later = snapshot("02-29", "IF(id IN (7, 8, 9), 2, 1)").where("customer_id != 0").selectExpr("IF(customer_id = 1, 9999L, customer_id) AS customer_id", "age", "job", "marital", "education", "balance", "snapshot_date")
    with pytest.raises(Exception, match="made-up failure"):
        c.merge_snapshot(table, later.withColumn("balance", F.expr("IF(customer_id = 7, raise_error('made-up failure'), balance)")), dt.date(2024, 2, 29))
    assert table.read().count() == 5000
    c.merge_snapshot(table, later, dt.date(2024, 2, 29))
    assert table.read().count() == 5004 and table.read().where("is_current").count() == 5001
    written = spark.read.parquet(f"{tmp_path}/changes/merge=2").count(), spark.read.parquet(f"{tmp_path}/open/merge=2").count()
    assert written[0] == 7 and written[1] < 600


def test_merge_again_changes_nothing(spark, odd_dir):
    raw = c.raw_snapshots(spark, odd_dir)
    snaps = dims.resolve_snapshots(raw)
    d1, d2 = c.snapshot_dates(raw)[:2]
    hist = dims.scd2_merge(dims.scd2_initial(snaps.where(F.col("snapshot_date") == d1)), snaps.where(F.col("snapshot_date") == d2), c.midnight(d2))
    hist = spark.createDataFrame(hist.collect(), hist.schema)
    again = dims.scd2_merge(hist, snaps.where(F.col("snapshot_date") == d2), c.midnight(d2) + dt.timedelta(days=1))
    assert again.exceptAll(hist).count() == 0 and hist.exceptAll(again).count() == 0


def test_merge_rejects_early_snapshot(spark, odd_dir):
    raw = c.raw_snapshots(spark, odd_dir)
    snaps = dims.resolve_snapshots(raw)
    d1 = c.snapshot_dates(raw)[0]
    first = snaps.where(F.col("snapshot_date") == d1)
    hist = dims.scd2_initial(first)
    with pytest.raises(Exception, match="at or before"):
        dims.scd2_merge(hist, first.withColumn("balance", F.col("balance") + 1), c.midnight(d1)).collect()


def test_customer_360(spark, odd_dir):
    got = p.customer_360(spark, odd_dir)
    dim = c.dim_customer_snapshot(spark, odd_dir).drop("updated_at")
    assert got.count() == dim.count()
    totals = p.customer_transaction_totals(spark, odd_dir)
    joined = got.join(totals.select("customer_id", F.col("txn_count").alias("t")), "customer_id", "left")
    assert joined.where(F.coalesce("t", F.lit(0)) != F.col("txn_count")).count() == 0


def test_approx_distinct_within_bounds(spark, odd_dir):
    got = {r["type"]: r["distinct_customers"] for r in p.approx_distinct_customers(spark, odd_dir).collect()}
    exact_df = p.messages(spark, odd_dir).withColumn("type", F.lower(F.btrim("type", F.lit(" "))))
    exact = {r["type"]: r["n"] for r in exact_df.groupBy("type").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_surrogate_keys_unique_and_stable(spark, odd_dir):
    a = c.surrogate_customer_key(spark, odd_dir)
    assert a.count() == a.select("customer_key").distinct().count()
    b = c.surrogate_customer_key(spark, odd_dir).repartition(3)
    assert a.exceptAll(b).count() == 0
    assert a.count() == c.silver_records(spark, odd_dir).count()


def test_surrogate_keys_for_heavily_repeated_rows(spark):
    from strata.schema import RECORD_SCHEMA
    # Made-up records: one repeated 10 times, another 3 times, one NULL-only row.
    rows = [(30, "a", None, "b", "no", 1, "y", "n", "c", 1, "may", 2, 3, -1, 0, "u", "no")] * 10
    rows += [(None,) * 17] * 3 + [(31, "a", None, "b", "no", 1, "y", "n", "c", 1, "may", 2, 3, -1, 0, "u", "no")]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    keyed = dims.with_surrogate_key(df, chunk=4).collect()
    keys = [r.customer_key for r in keyed]
    assert len(keys) == 14 and len(set(keys)) == 14
    suffixes = sorted(int(k.rsplit("-", 1)[1]) for k in keys if k.startswith(keyed[0].customer_key.rsplit("-", 1)[0]))
    assert suffixes in (list(range(1, 11)), [1, 2, 3], [1])
    again = {r.customer_key for r in dims.with_surrogate_key(df.repartition(5), chunk=3).collect()}
    assert again == set(keys)


def test_departures_match_absent_counts(spark, odd_dir):
    per_date = {r.left_on: r["count"] for r in c.customer_departures(spark, odd_dir).groupBy("left_on").count().collect()}
    absent = {r.snapshot_date: r.absent_keys for r in c.snapshot_diff(spark, odd_dir).collect()}
    assert {d: n for d, n in absent.items() if n} == per_date


def test_month_close_restatement_sorts_no_messages_before_they_are_shuffled(spark, odd_dir, capsys):
    p.month_close_restatement(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    reading = plan[plan.rindex("Exchange"):]
    assert "Scan" in reading and "Sort" not in reading
