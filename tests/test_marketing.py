"""Silver, gold and quality jobs against their SQL statements, on regular and odd data."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from strata.plans import marketing as m
from tests.oracle import assert_same_rows

CASES = [
    (m.silver_clean, m.SILVER_ROWS_SQL),
    (m.gold_customer_summary, m.CUSTOMER_SUMMARY_SQL),
    (m.gold_deposit_summary, m.DEPOSIT_SUMMARY_SQL),
    (m.gold_job_summary, m.JOB_SUMMARY_SQL),
    (m.gold_education_summary, m.EDUCATION_SUMMARY_SQL),
    (m.gold_marital_summary, m.MARITAL_SUMMARY_SQL),
    (m.gold_month_summary, m.MONTH_SUMMARY_SQL),
    (m.month_counts, m.MONTH_COUNTS_SQL),
    (m.data_quality_report, m.QUALITY_REPORT_SQL),
    (m.quality_by_segment, m.QUALITY_BY_SEGMENT_SQL),
    (m.quality_by_ingest_day, m.QUALITY_BY_INGEST_DAY_SQL),
    (m.duplicate_row_groups, m.DUPLICATE_ROW_GROUPS_SQL),
    (m.segment_subscription_rates, m.SEGMENT_SUBSCRIPTION_RATES_SQL),
    (m.segment_cube, m.SEGMENT_CUBE_SQL),
    (m.age_band_summary, m.AGE_BAND_SUMMARY_SQL),
    (m.contact_channel_summary, m.CONTACT_CHANNEL_SUMMARY_SQL),
    (m.segment_shares, m.SEGMENT_SHARES_SQL),
    (m.month_channel_pivot, m.MONTH_CHANNEL_PIVOT_SQL),
    (m.job_balance_bands, m.JOB_BALANCE_BANDS_SQL),
    (m.kpi_history, m.KPI_HISTORY_SQL),
    (m.validate_records, m.VALIDATE_RECORDS_SQL),
    (m.table_profile, m.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, base), sql, base)


def test_monthly_trend_order(spark, odd_dir):
    assert_same_rows(m.monthly_trend(spark, odd_dir), m.MONTHLY_TREND_SQL, odd_dir, ordered=True)


def test_layer_row_counts(spark, odd_dir):
    rows = dict(m.layer_row_counts(spark, odd_dir).collect())
    raw = m.landed_records(spark, odd_dir)
    assert rows["bronze"] == raw.count()
    assert rows["silver"] == raw.select(*m.RECORD_COLUMNS).distinct().count()
    assert rows["silver"] <= rows["bronze"]


def test_preview_rows(spark, small_dir):
    got = m.preview_rows(spark, small_dir, 5)
    assert got.count() == 5
    assert len(got.columns) == 19
    # Every previewed row exists in the input.
    assert got.exceptAll(m.landed_records(spark, small_dir)).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_subscription_drivers_match_spark_ml(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    got = {r["trait"]: r for r in m.subscription_drivers(spark, base).collect()}
    silver = m.silver_records(spark, base).select(
        F.coalesce(F.col("y") == "yes", F.lit(False)).cast("double").alias("label"),
        *[F.coalesce(F.concat(F.lit("="), c), F.lit("missing")).alias(c) for c in got],
    )
    indexed = [f"{c}_index" for c in got]
    coded = StringIndexer(inputCols=list(got), outputCols=indexed).fit(silver).transform(silver)
    vectors = VectorAssembler(inputCols=indexed, outputCol="features").transform(coded)
    want = ChiSquareTest.test(vectors, "features", "label", flatten=True).orderBy("featureIndex").collect()
    assert len(got) == 9
    for trait, test in zip(got, want):
        row = got[trait]
        assert row["degrees_of_freedom"] == row["distinct_values"] - 1 == test["degreesOfFreedom"]
        assert row["chi_square"] == pytest.approx(test["statistic"], rel=1e-9, abs=1e-9)
        assert row["p_value"] == pytest.approx(test["pValue"], abs=1e-6)
