"""Customer dimension jobs over monthly customer snapshots and keyless marketing records."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import dimensions as dims
from strata.plans.marketing import silver_records
from strata.schema import SNAPSHOT_ATTRIBUTES
from strata.sources.history import HistoryTable, changed_at
from strata.sources.tables import fresh_location, read_table, replace_table, table_location, write_parquet
from strata.sources.versions import VersionedTable

SOURCE = "customer_snapshots"
UTC = dt.timezone.utc

# Load times used when a caller gives none (fixed so reruns are repeatable).
DEFAULT_SCD1_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)
DEFAULT_RECORDS_AS_OF = dt.datetime(2024, 1, 1, tzinfo=UTC)
DEFAULT_POINT_IN_TIME = dt.datetime(2024, 7, 1, tzinfo=UTC)


def raw_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SOURCE)


def resolved_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return dims.resolve_snapshots(raw_snapshots(spark, base))


def source_tag(base: str) -> str:
    """A short, stable tag of an input folder, so state kept for one input is never reused for another."""
    return hashlib.sha1(base.encode()).hexdigest()[:12]


def dim_customer_snapshot(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_SCD1_AS_OF) -> DataFrame:
    """Type 1 dimension from the latest snapshot date, replaced in full and stamped with `as_of`."""
    raw = raw_snapshots(spark, base)
    latest = dims.at_extreme_date(raw, latest=True)
    return replace_table(spark, dims.scd1(latest, as_of), table_location(spark, "gold", "dim_customer"))


def dim_customer_history_initial(spark: SparkSession, base: str) -> DataFrame:
    """Initial Type 2 history: one open version per customer of the earliest snapshot."""
    raw = raw_snapshots(spark, base)
    first = dims.at_extreme_date(raw, latest=False)
    return replace_table(spark, dims.scd2_initial(first), table_location(spark, "gold", "dim_customer_history"))


def snapshot_dates(raw: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates, ascending (one small row per date)."""
    return [r[0] for r in raw.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


HISTORY_SCHEMA = (
    "customer_id bigint, age int, job string, marital string, education string, balance int, "
    "start_date timestamp, end_date timestamp, is_current boolean"
)


def merge_snapshot(table: HistoryTable, snapshot: DataFrame, date: dt.date) -> None:
    """Merge one resolved snapshot into a stored history; the first one opens a version for every customer."""
    if table.merges():
        table.merge(date.isoformat(), lambda current: changed_at(dims.scd2_merge(current, snapshot, midnight(date)), midnight(date)))
    else:
        table.merge(date.isoformat(), lambda _: dims.scd2_initial(snapshot))


def scd2_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the second snapshot into the initial history and return the stored history."""
    raw = raw_snapshots(spark, base)
    table = HistoryTable(spark, fresh_location(spark, "gold", "dim_customer_history_merge", source_tag(base)), dims.KEY, HISTORY_SCHEMA)
    for date in snapshot_dates(raw)[:2]:
        merge_snapshot(table, dims.resolve_snapshots(raw.where(F.col("snapshot_date") == F.lit(date))), date)
    return table.read()


def replay_history(spark: SparkSession, raw: DataFrame, location: str, max_merges: int | None = None) -> DataFrame:
    """Apply the snapshots not merged yet, in date order, to the Type 2 history kept at `location`.

    Every merge is completed before the next starts, so after a stop the job resumes at
    the first snapshot not yet merged and merges none twice. `max_merges` stops early.
    """
    table = HistoryTable(spark, location, dims.KEY, HISTORY_SCHEMA)
    done = {label for _, label, _ in table.merges()}
    pending = [d for d in snapshot_dates(raw) if d.isoformat() not in done][:max_merges]
    for date in pending:
        merge_snapshot(table, dims.resolve_snapshots(raw.where(F.col("snapshot_date") == F.lit(date))), date)
    return table.read()


def scd2_history_replay(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """The full Type 2 history, built by merging every snapshot in date order.

    The history is kept per input folder, unless `location` names another place, so a
    call after a stop, or after further snapshots arrived, merges only what is missing.
    """
    location = location or table_location(spark, "gold", "dim_customer_history_replay", source_tag(base))
    return replay_history(spark, raw_snapshots(spark, base), location)


def dim_customer_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative Type 1 dimension: latest known attributes of every customer ever seen.

    The resolved snapshots are upserted by customer_id into the stored
    dimension (empty on the first run) and the result is committed as a new
    version, so a failed write leaves the previous one. Re-applying snapshots
    changes nothing; a correction of a customer's last snapshot replaces it.
    """
    table = VersionedTable(spark, table_location(spark, "gold", "dim_customer_cumulative", source_tag(base)))
    stored = table.read()
    if stored is None:
        stored = spark.createDataFrame([], dims.upsert_schema())
    return table.commit(dims.upsert_latest(stored, resolved_snapshots(spark, base)), "snapshots")


def snapshot_validation(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine unusable snapshot rows with reasons, and store the accepted (resolved) rows."""
    raw = raw_snapshots(spark, base)
    write_parquet(dims.resolve_snapshots(raw), table_location(spark, "silver", "customer_snapshots_accepted"))
    return replace_table(spark, dims.snapshot_quarantine(raw), table_location(spark, "silver", "customer_snapshots_quarantine"))


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_snapshots(spark, base)
    return dims.snapshot_diff(dims.resolve_snapshots(raw), raw)


def customer_departures(spark: SparkSession, base: str) -> DataFrame:
    """Customers who drop out of the monthly snapshots, with the date they left and their last attributes."""
    raw = raw_snapshots(spark, base)
    return dims.departures(dims.resolve_snapshots(raw), raw)


def customer_as_of(spark: SparkSession, base: str, instant: dt.datetime = DEFAULT_POINT_IN_TIME) -> DataFrame:
    return dims.as_of(resolved_snapshots(spark, base), instant)


def balance_month_over_month(spark: SparkSession, base: str) -> DataFrame:
    return dims.balance_changes(resolved_snapshots(spark, base))


def surrogate_customer_key(spark: SparkSession, base: str) -> DataFrame:
    """Silver records with a repeatable, unique customer_key first."""
    return dims.with_surrogate_key(silver_records(spark, base))


def dim_customer_from_records(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_RECORDS_AS_OF) -> DataFrame:
    """Type 1 and initial Type 2 rows for keyless silver records, keyed by the surrogate key.

    Both tables are rebuilt in full on every run, since a content key changes
    whenever an attribute does.
    """
    keyed = dims.with_surrogate_key(silver_records(spark, base))
    stamp = F.lit(as_of).cast("timestamp")
    attrs = ["customer_key", *SNAPSHOT_ATTRIBUTES]
    dim = keyed.select(*attrs, stamp.alias("updated_at"))
    write_parquet(dim, table_location(spark, "gold", "dim_customer_records"))
    history = keyed.select(
        *attrs, stamp.alias("updated_at"), stamp.alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"), F.lit(True).alias("is_current"),
    )
    return replace_table(spark, history, table_location(spark, "gold", "dim_customer_history_records"))


# ---------------------------------------------------------------------------
# The same results in SQL for DuckDB. S(d): keyed rows, text normalised,
# latest arrival per (customer, date), customers whose latest rows disagree
# dropped.

RESOLVED_SQL = """
WITH norm AS (
  SELECT customer_id, snapshot_date, age,
         coalesce(lower(trim(job, ' ')), 'unknown') AS job,
         lower(trim(marital, ' ')) AS marital,
         coalesce(lower(trim(education, ' ')), 'unknown') AS education,
         balance, ingested_at
  FROM customer_snapshots WHERE customer_id IS NOT NULL
),
latest AS (
  SELECT * FROM norm
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY customer_id, snapshot_date)
),
resolved AS (
  SELECT DISTINCT customer_id, snapshot_date, age, job, marital, education, balance FROM latest
  WHERE (customer_id, snapshot_date) IN (
    SELECT (customer_id, snapshot_date) FROM (
      SELECT DISTINCT customer_id, snapshot_date, age, job, marital, education, balance FROM latest
    ) GROUP BY customer_id, snapshot_date HAVING count(*) = 1)
)
"""

DIM_CUSTOMER_SNAPSHOT_SQL = RESOLVED_SQL + """
SELECT customer_id, age, job, marital, education, balance, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM resolved WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)
"""

DIM_CUSTOMER_HISTORY_INITIAL_SQL = RESOLVED_SQL + """
SELECT customer_id, age, job, marital, education, balance,
       CAST(snapshot_date AS TIMESTAMP) AS start_date, CAST(NULL AS TIMESTAMP) AS end_date, true AS is_current
FROM resolved WHERE snapshot_date = (SELECT min(snapshot_date) FROM customer_snapshots)
"""

HISTORY_REPLAY_SQL = RESOLVED_SQL + """
, marked AS (
  SELECT *, lag(snapshot_date) OVER w AS p_date,
         lag(age) OVER w AS p_age, lag(job) OVER w AS p_job, lag(marital) OVER w AS p_marital,
         lag(education) OVER w AS p_education, lag(balance) OVER w AS p_balance
  FROM resolved WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
),
starts AS (
  SELECT customer_id, age, job, marital, education, balance, CAST(snapshot_date AS TIMESTAMP) AS start_date
  FROM marked
  WHERE p_date IS NULL OR age IS DISTINCT FROM p_age OR job IS DISTINCT FROM p_job
     OR marital IS DISTINCT FROM p_marital OR education IS DISTINCT FROM p_education
     OR balance IS DISTINCT FROM p_balance
)
SELECT customer_id, age, job, marital, education, balance, start_date,
       lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date,
       lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) IS NULL AS is_current
FROM starts
"""

SCD2_MERGE_SQL = RESOLVED_SQL.replace(
    "FROM customer_snapshots WHERE customer_id IS NOT NULL",
    "FROM customer_snapshots WHERE customer_id IS NOT NULL AND snapshot_date IN "
    "(SELECT DISTINCT snapshot_date FROM customer_snapshots ORDER BY 1 LIMIT 2)",
) + HISTORY_REPLAY_SQL[len(RESOLVED_SQL):]

DIM_CUSTOMER_UPSERT_SQL = RESOLVED_SQL + """
SELECT customer_id, age, job, marital, education, balance,
       min(snapshot_date) OVER (PARTITION BY customer_id) AS first_snapshot_date,
       snapshot_date AS last_snapshot_date
FROM resolved
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
"""

CUSTOMER_DEPARTURES_SQL = RESOLVED_SQL + """
, dates AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS left_on
            FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots))
SELECT r.customer_id, r.age, r.job, r.marital, r.education, r.balance,
       r.snapshot_date AS last_snapshot_date, d.left_on
FROM resolved r JOIN dates d USING (snapshot_date)
WHERE d.left_on IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM resolved n WHERE n.customer_id = r.customer_id AND n.snapshot_date = d.left_on)
"""

CUSTOMER_AS_OF_SQL = RESOLVED_SQL + """
SELECT customer_id, age, job, marital, education, balance, snapshot_date
FROM resolved WHERE CAST(snapshot_date AS TIMESTAMP) <= TIMESTAMP '2024-07-01 00:00:00'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
"""

BALANCE_MONTH_OVER_MONTH_SQL = RESOLVED_SQL + """
SELECT customer_id, snapshot_date, balance,
       lag(snapshot_date) OVER w AS previous_snapshot_date,
       lag(balance) OVER w AS previous_balance,
       (CAST(balance AS BIGINT) - CAST(lag(balance) OVER w AS BIGINT)) AS balance_change
FROM resolved WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
"""

SNAPSHOT_DIFF_SQL = RESOLVED_SQL + """
, dates AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
            FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots))
SELECT d AS snapshot_date,
  (SELECT count(*) FROM resolved c WHERE c.snapshot_date = d AND NOT EXISTS
     (SELECT 1 FROM resolved q WHERE q.snapshot_date = p AND q.customer_id = c.customer_id))::BIGINT AS new_keys,
  (SELECT count(*) FROM resolved c JOIN resolved q ON q.customer_id = c.customer_id
     WHERE c.snapshot_date = d AND q.snapshot_date = p
       AND (c.age, c.job, c.marital, c.education, c.balance) IS DISTINCT FROM
           (q.age, q.job, q.marital, q.education, q.balance))::BIGINT AS changed_keys,
  (SELECT count(*) FROM resolved c JOIN resolved q ON q.customer_id = c.customer_id
     WHERE c.snapshot_date = d AND q.snapshot_date = p
       AND (c.age, c.job, c.marital, c.education, c.balance) IS NOT DISTINCT FROM
           (q.age, q.job, q.marital, q.education, q.balance))::BIGINT AS unchanged_keys,
  (SELECT count(*) FROM resolved q WHERE q.snapshot_date = p AND NOT EXISTS
     (SELECT 1 FROM resolved c WHERE c.snapshot_date = d AND c.customer_id = q.customer_id))::BIGINT AS absent_keys
FROM dates WHERE p IS NOT NULL
"""

SNAPSHOT_VALIDATION_SQL = """
WITH norm AS (
  SELECT customer_id, snapshot_date, ingested_at, age,
         coalesce(lower(trim(job, ' ')), 'unknown') AS job,
         lower(trim(marital, ' ')) AS marital,
         coalesce(lower(trim(education, ' ')), 'unknown') AS education, balance
  FROM customer_snapshots WHERE customer_id IS NOT NULL
),
marked AS (
  SELECT *, ingested_at = max(ingested_at) OVER g AS is_latest FROM norm
  WINDOW g AS (PARTITION BY customer_id, snapshot_date)
),
latest_groups AS (
  SELECT customer_id, snapshot_date,
         count(DISTINCT (age, job, marital, education, balance)) AS variants, count(*) AS n
  FROM marked WHERE is_latest GROUP BY customer_id, snapshot_date
)
SELECT customer_id, snapshot_date, ingested_at, 'null_key' AS reason FROM customer_snapshots WHERE customer_id IS NULL
UNION ALL
SELECT customer_id, snapshot_date, ingested_at, 'superseded' FROM marked WHERE NOT is_latest
UNION ALL
SELECT m.customer_id, m.snapshot_date, m.ingested_at, 'conflict'
FROM marked m JOIN latest_groups l USING (customer_id, snapshot_date) WHERE m.is_latest AND l.variants > 1
UNION ALL
SELECT customer_id, snapshot_date, ingested_at, 'duplicate' FROM (
  SELECT m.*, row_number() OVER (PARTITION BY m.customer_id, m.snapshot_date) AS rn
  FROM marked m JOIN latest_groups l USING (customer_id, snapshot_date) WHERE m.is_latest AND l.variants = 1
) WHERE rn > 1
"""
