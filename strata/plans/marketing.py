"""Jobs over landed marketing records: silver, gold summaries and quality reports.

Each job takes a session and the folder holding the source tables, runs
the operators as one Spark plan, stores the layer table it owns (replacing
it) and returns the result. The SQL constants state the same results for
DuckDB over the source tables; the test suite compares the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning, quality, summaries
from strata.schema import LANDED_COLUMNS, RECORD_COLUMNS
from strata.sources.tables import read_table, replace_table, table_location, write_parquet

SOURCE = "contact_records"
log = logging.getLogger(__name__)


def landed_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed (bronze-shaped) marketing records as delivered."""
    return read_table(spark, base, SOURCE)


def silver_records(spark: SparkSession, base: str) -> DataFrame:
    """Silver computed from the landed records (not stored)."""
    return cleaning.silver_clean(landed_records(spark, base))


def store_silver(spark: SparkSession, records: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Clean `records` into silver at `path`; return the stored table and the row counts in and out.

    Both counts are observed during the one write, so the input is read once.
    """
    counted_in, obs_in = quality.counted(records.select(*RECORD_COLUMNS), "bronze_rows")
    silver = cleaning.clean_text(cleaning.dedup(counted_in))
    counted_out, obs_out = quality.counted(silver, "silver_rows")
    write_parquet(counted_out, path)
    rows_in = int(obs_in.get.get("rows", 0))
    rows_out = int(obs_out.get.get("rows", 0))
    return spark.read.parquet(path), rows_in, rows_out


def silver_clean(spark: SparkSession, base: str) -> DataFrame:
    """Write the silver table from the landed records, replacing it, and return it."""
    stored, rows_in, rows_out = store_silver(spark, landed_records(spark, base), table_location(spark, "silver", "customer_clean"))
    log.info("silver clean: %d rows in, %d rows out", rows_in, rows_out)
    return stored


def layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows entering (bronze) and leaving (silver) the cleaning stage, counted during the silver write."""
    _, rows_in, rows_out = store_silver(spark, landed_records(spark, base), table_location(spark, "silver", "customer_clean"))
    return spark.createDataFrame([("bronze", rows_in), ("silver", rows_out)], "layer string, row_count bigint")


def _gold(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return replace_table(spark, df, table_location(spark, "gold", name))


def gold_customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """The one-row customer KPI table."""
    return _gold(spark, summaries.kpi_summary(silver_records(spark, base)), "customer_summary")


def gold_deposit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per subscription outcome."""
    return _gold(spark, summaries.segment_summary(silver_records(spark, base), "y"), "deposit_summary")


def gold_job_summary(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per job."""
    return _gold(spark, summaries.segment_summary(silver_records(spark, base), "job"), "job_summary")


def gold_education_summary(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per education level."""
    return _gold(spark, summaries.segment_summary(silver_records(spark, base), "education"), "education_summary")


def gold_marital_summary(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per marital status."""
    return _gold(spark, summaries.segment_summary(silver_records(spark, base), "marital"), "marital_summary")


def gold_month_summary(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows and subscribers per contact month."""
    df = summaries.segment_summary(silver_records(spark, base), "month", with_subscribers=True)
    return _gold(spark, df, "month_summary")


def month_counts(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per contact month as one count, `customers`, stored under its own name."""
    df = summaries.segment_summary(silver_records(spark, base), "month", count_name="customers")
    return _gold(spark, df, "month_counts")


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Publish the five silver quality counts; the counts never fail the run."""
    return _gold(spark, quality.quality_report(silver_records(spark, base)), "data_quality")


def quality_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_by_segment(silver_records(spark, base), "job")


def quality_by_ingest_day(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_by_ingest_day(landed_records(spark, base))


def duplicate_row_groups(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_groups(silver_records(spark, base))


def segment_subscription_rates(spark: SparkSession, base: str) -> DataFrame:
    return summaries.segment_subscription_rates(silver_records(spark, base))


def segment_cube(spark: SparkSession, base: str) -> DataFrame:
    return summaries.segment_cube(silver_records(spark, base))


def age_band_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.age_band_summary(silver_records(spark, base))


def contact_channel_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.contact_channel_summary(silver_records(spark, base))


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return summaries.monthly_trend(silver_records(spark, base))


def segment_shares(spark: SparkSession, base: str) -> DataFrame:
    return summaries.segment_shares(silver_records(spark, base))


def month_channel_pivot(spark: SparkSession, base: str) -> DataFrame:
    return summaries.month_channel_pivot(silver_records(spark, base))


def job_balance_bands(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows and subscribers per job and balance band."""
    return summaries.job_balance_bands(silver_records(spark, base))


def validate_records(spark: SparkSession, base: str) -> DataFrame:
    """Tag silver rows with broken rules; store valid and flagged rows as separate tables."""
    tagged_path = table_location(spark, "silver", "customer_tagged")
    tagged = replace_table(spark, quality.validate(silver_records(spark, base)), tagged_path)
    valid, flagged = quality.split_valid(tagged)
    write_parquet(valid.drop("violations"), table_location(spark, "silver", "customer_valid"))
    write_parquet(flagged, table_location(spark, "silver", "customer_flagged"))
    return tagged


def table_profile(spark: SparkSession, base: str, table: str = SOURCE) -> DataFrame:
    return quality.profile(read_table(spark, base, table))


def kpi_history(spark: SparkSession, base: str) -> DataFrame:
    """The customer KPIs as they stood after each delivery; a record counts from its first arrival."""
    records = landed_records(spark, base)
    first_seen = records.groupBy(*RECORD_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
    return summaries.kpi_history(records, cleaning.clean_text(first_seen))


def subscription_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Which customer and campaign traits go with subscribing, and how strongly."""
    return summaries.subscription_drivers(silver_records(spark, base))


def preview_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return quality.preview(landed_records(spark, base).select(*LANDED_COLUMNS), n)


# ---------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over views named after the
# source tables. Silver first removes exact duplicates, then fills, strips
# U+0020 only (trim with an explicit ' '), and lower-cases.

SILVER_SQL = """
WITH silver AS (
  SELECT age,
         lower(trim(coalesce(job, 'unknown'), ' ')) AS job,
         lower(trim(marital, ' ')) AS marital,
         lower(trim(coalesce(education, 'unknown'), ' ')) AS education,
         lower(trim(default_status, ' ')) AS default_status,
         balance,
         lower(trim(housing, ' ')) AS housing,
         lower(trim(loan, ' ')) AS loan,
         lower(trim(coalesce(contact, 'unknown'), ' ')) AS contact,
         day,
         lower(trim(month, ' ')) AS month,
         duration, campaign, pdays, previous,
         lower(trim(coalesce(poutcome, 'unknown'), ' ')) AS poutcome,
         lower(trim(y, ' ')) AS y
  FROM (SELECT DISTINCT age, job, marital, education, default_status, balance, housing, loan,
               contact, day, month, duration, campaign, pdays, previous, poutcome, y
        FROM contact_records) AS d
)
"""

SILVER_ROWS_SQL = SILVER_SQL + "SELECT * FROM silver"

CUSTOMER_SUMMARY_SQL = SILVER_SQL + """
SELECT count(*)::BIGINT AS total_customers,
       sum(CASE WHEN y = 'yes' THEN 1 ELSE 0 END)::BIGINT AS subscribed_customers,
       avg(age)::DOUBLE AS average_age,
       avg(balance)::DOUBLE AS average_balance,
       sum(balance)::BIGINT AS total_balance
FROM silver
"""

DEPOSIT_SUMMARY_SQL = SILVER_SQL + "SELECT y, count(*)::BIGINT AS total_customers FROM silver GROUP BY y"
JOB_SUMMARY_SQL = SILVER_SQL + "SELECT job, count(*)::BIGINT AS total_customers FROM silver GROUP BY job"
EDUCATION_SUMMARY_SQL = SILVER_SQL + "SELECT education, count(*)::BIGINT AS total_customers FROM silver GROUP BY education"
MARITAL_SUMMARY_SQL = SILVER_SQL + "SELECT marital, count(*)::BIGINT AS total_customers FROM silver GROUP BY marital"
MONTH_SUMMARY_SQL = SILVER_SQL + """
SELECT month, count(*)::BIGINT AS total_customers,
       sum(CASE WHEN y = 'yes' THEN 1 ELSE 0 END)::BIGINT AS subscribed_customers
FROM silver GROUP BY month
"""
MONTH_COUNTS_SQL = SILVER_SQL + "SELECT month, count(*)::BIGINT AS customers FROM silver GROUP BY month"

QUALITY_REPORT_SQL = SILVER_SQL + """
SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM silver) AS u))::BIGINT AS duplicate_records,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS null_age,
       count(*) FILTER (WHERE job IS NULL)::BIGINT AS null_job,
       count(*) FILTER (WHERE balance < 0)::BIGINT AS negative_balance,
       count(*) FILTER (WHERE age < 18)::BIGINT AS invalid_age
FROM silver
"""

QUALITY_BY_SEGMENT_SQL = SILVER_SQL + """
SELECT job, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS null_age,
       count(*) FILTER (WHERE balance < 0)::BIGINT AS negative_balance,
       count(*) FILTER (WHERE age < 18)::BIGINT AS invalid_age
FROM silver GROUP BY job
"""

QUALITY_BY_INGEST_DAY_SQL = """
WITH landed AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, * EXCLUDE (ingested_at, source_file)
  FROM contact_records
),
distinct_rows AS (SELECT ingest_date, count(*) AS n FROM (SELECT DISTINCT * FROM landed) AS d GROUP BY ingest_date)
SELECT l.ingest_date,
       count(*)::BIGINT AS total_rows,
       (count(*) - any_value(d.n))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS null_age,
       count(*) FILTER (WHERE job IS NULL)::BIGINT AS null_job,
       count(*) FILTER (WHERE balance < 0)::BIGINT AS negative_balance,
       count(*) FILTER (WHERE age < 18)::BIGINT AS invalid_age
FROM landed AS l JOIN distinct_rows AS d ON l.ingest_date = d.ingest_date
GROUP BY l.ingest_date
"""

DUPLICATE_ROW_GROUPS_SQL = SILVER_SQL + """
SELECT age, job, marital, education, default_status, balance, housing, loan, contact, day, month,
       duration, campaign, pdays, previous, poutcome, y, count(*)::BIGINT AS copies
FROM silver
GROUP BY ALL
HAVING count(*) >= 2
"""

SEGMENT_SUBSCRIPTION_RATES_SQL = SILVER_SQL + """
, seg AS (
  SELECT 'job' AS dimension, job AS value, y FROM silver
  UNION ALL SELECT 'education', education, y FROM silver
  UNION ALL SELECT 'marital', marital, y FROM silver
  UNION ALL SELECT 'contact', contact, y FROM silver
  UNION ALL SELECT 'poutcome', poutcome, y FROM silver
)
SELECT dimension, value, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE y = 'yes')::BIGINT AS subscribed_customers,
       (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS subscription_rate
FROM seg GROUP BY dimension, value
"""

SEGMENT_CUBE_SQL = SILVER_SQL + """
SELECT job, marital, education, grouping(job, marital, education)::INTEGER AS rollup_mask,
       count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE y = 'yes')::BIGINT AS subscribed_customers
FROM silver
GROUP BY CUBE (job, marital, education)
"""

AGE_BAND_SUMMARY_SQL = SILVER_SQL + """
SELECT (floor(age / 10) * 10)::INTEGER AS age_band, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE y = 'yes')::BIGINT AS subscribed_customers,
       avg(balance)::DOUBLE AS average_balance
FROM silver GROUP BY 1
"""

CONTACT_CHANNEL_SUMMARY_SQL = SILVER_SQL + """
SELECT contact, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE y = 'yes')::BIGINT AS subscribed_customers,
       avg(duration)::DOUBLE AS average_duration,
       avg(campaign)::DOUBLE AS average_campaign
FROM silver GROUP BY contact
"""

MONTHLY_TREND_SQL = SILVER_SQL + """
SELECT CASE month WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
                  WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
                  WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS month_number,
       month, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE y = 'yes')::BIGINT AS subscribed_customers,
       (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS subscription_rate
FROM silver GROUP BY month
ORDER BY month_number NULLS LAST, month NULLS LAST
"""

SEGMENT_SHARES_SQL = SILVER_SQL + """
, seg AS (
  SELECT 'job' AS dimension, job AS value, count(*) AS n FROM silver GROUP BY job
  UNION ALL SELECT 'education', education, count(*) FROM silver GROUP BY education
  UNION ALL SELECT 'marital', marital, count(*) FROM silver GROUP BY marital
)
SELECT dimension, value, n::BIGINT AS total_customers,
       n::DOUBLE / (SELECT count(*) FROM silver) AS share,
       (1 + (SELECT count(*) FROM seg AS o WHERE o.dimension = s.dimension AND o.n > s.n))::INTEGER AS segment_rank
FROM seg AS s
"""

MONTH_CHANNEL_PIVOT_SQL = SILVER_SQL + """
SELECT month,
       count(*) FILTER (WHERE y = 'yes' AND contact = 'cellular')::BIGINT AS cellular,
       count(*) FILTER (WHERE y = 'yes' AND contact = 'telephone')::BIGINT AS telephone,
       count(*) FILTER (WHERE y = 'yes' AND contact = 'unknown')::BIGINT AS unknown,
       count(*) FILTER (WHERE y = 'yes' AND contact NOT IN ('cellular', 'telephone', 'unknown'))::BIGINT AS other
FROM silver GROUP BY month
"""

JOB_BALANCE_BANDS_SQL = SILVER_SQL + """
SELECT job,
       CASE WHEN balance < 0 THEN 'negative' WHEN balance = 0 THEN 'zero' WHEN balance < 1000 THEN '1-999'
            WHEN balance < 10000 THEN '1000-9999' WHEN balance IS NOT NULL THEN '10000+' END AS balance_band,
       count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE y = 'yes')::BIGINT AS subscribed_customers
FROM silver GROUP BY 1, 2
"""

VALIDATE_RECORDS_SQL = SILVER_SQL + """
SELECT *, list_filter([CASE WHEN age IS NULL THEN 'null_age' END,
                       CASE WHEN job IS NULL THEN 'null_job' END,
                       CASE WHEN balance < 0 THEN 'negative_balance' END,
                       CASE WHEN age < 18 THEN 'invalid_age' END], lambda x: x IS NOT NULL) AS violations
FROM silver
"""

TABLE_PROFILE_SQL = """
SELECT column_index::INTEGER AS position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'contact_records')::INTEGER AS column_count,
       (SELECT count(*) FROM contact_records)::BIGINT AS row_count
FROM duckdb_columns() WHERE table_name = 'contact_records'
"""

KPI_HISTORY_SQL = """
WITH first_seen AS (
  SELECT * EXCLUDE (source_file) FROM contact_records
  QUALIFY row_number() OVER (PARTITION BY age, job, marital, education, default_status, balance, housing, loan, contact,
                                          day, month, duration, campaign, pdays, previous, poutcome, y
                             ORDER BY ingested_at) = 1
)
SELECT d.ingested_at, count(r.ingested_at)::BIGINT AS total_customers,
       count(*) FILTER (WHERE lower(trim(r.y, ' ')) = 'yes')::BIGINT AS subscribed_customers,
       avg(r.age)::DOUBLE AS average_age, avg(r.balance)::DOUBLE AS average_balance, sum(r.balance)::BIGINT AS total_balance
FROM (SELECT DISTINCT ingested_at FROM contact_records) d JOIN first_seen r ON r.ingested_at <= d.ingested_at
GROUP BY d.ingested_at
"""
