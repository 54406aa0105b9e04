"""Jobs over account transaction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import dimensions as dims
from strata.operators import transactions as txn
from strata.plans.customers import RESOLVED_SQL, raw_snapshots
from strata.sources.tables import read_table, replace_table, table_location

SOURCE = "transactions"


def messages(spark: SparkSession, base: str) -> DataFrame:
    """Raw transaction messages as delivered."""
    return read_table(spark, base, SOURCE)


def current_transactions(spark: SparkSession, base: str) -> DataFrame:
    return txn.latest_transactions(messages(spark, base))


def transactions_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Store one current row per transaction_id, replacing the table."""
    return replace_table(spark, current_transactions(spark, base), table_location(spark, "silver", "transactions"))


def transactions_type_summary(spark: SparkSession, base: str) -> DataFrame:
    return txn.type_summary(current_transactions(spark, base))


def transactions_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return txn.monthly_type_trend(current_transactions(spark, base))


def customer_transaction_totals(spark: SparkSession, base: str) -> DataFrame:
    return txn.customer_totals(current_transactions(spark, base))


def top_customers_by_volume(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return txn.top_customers(current_transactions(spark, base), n)


def transactions_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and booking day: current transactions, the day's amount and the running amount."""
    return txn.daily_running_totals(current_transactions(spark, base))


def transaction_signed_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every current transaction with the sign its type gives it in the customer's balance."""
    return txn.signed_amounts(current_transactions(spark, base), read_table(spark, base, "transaction_types"))


def balance_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's balance change between snapshots against the transactions booked in between."""
    return txn.reconcile_balances(dims.resolve_snapshots(raw_snapshots(spark, base)), transaction_signed_amounts(spark, base))


def month_close_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Each month's transactions as known at its close, and what late messages and corrections made of them."""
    return txn.month_restatement(messages(spark, base))


def late_transaction_report(spark: SparkSession, base: str) -> DataFrame:
    return txn.late_arrivals(messages(spark, base))


def orphan_transactions(spark: SparkSession, base: str) -> DataFrame:
    return txn.orphans(current_transactions(spark, base), raw_snapshots(spark, base))


def transactions_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return txn.quality_report(messages(spark, base), raw_snapshots(spark, base))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """Current customer dimension (latest snapshot) with each customer's transaction totals.

    Transactions are aggregated per customer before the join, so both join
    sides hold one row per customer and the hot customer causes no skew.
    """
    raw = raw_snapshots(spark, base)
    dim = dims.at_extreme_date(raw, latest=True).drop("snapshot_date")
    totals = txn.customer_totals(current_transactions(spark, base))
    joined = dim.join(totals, "customer_id", "left")
    return joined.select(
        "customer_id", "age", "job", "marital", "education", "balance",
        F.coalesce(F.col("txn_count"), F.lit(0).cast("bigint")).alias("txn_count"),
        "total_amount",
        "last_booked_at",
    )


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    return txn.approx_distinct_customers(messages(spark, base))


def approx_heavy_customers(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    return txn.heavy_customers(messages(spark, base), share)


# ---------------------------------------------------------------------------
# The same results in SQL for DuckDB.

CURRENT_SQL = """
WITH cur AS (
  SELECT transaction_id, customer_id, amount, type, booked_at, ingested_at FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY ingested_at DESC, amount IS NULL, amount DESC,
                                      type ASC NULLS LAST, booked_at DESC) = 1
)
"""

TRANSACTIONS_DEDUP_SQL = CURRENT_SQL + "SELECT * FROM cur"

TRANSACTIONS_TYPE_SUMMARY_SQL = CURRENT_SQL + """
SELECT lower(trim(type, ' ')) AS type, count(*)::BIGINT AS txn_count,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amounts,
       sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM cur GROUP BY 1
"""

TRANSACTIONS_MONTHLY_TREND_SQL = CURRENT_SQL + """
SELECT CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS month_start,
       lower(trim(type, ' ')) AS type, count(*)::BIGINT AS txn_count, sum(amount) AS total_amount
FROM cur GROUP BY 1, 2
"""

CUSTOMER_TRANSACTION_TOTALS_SQL = CURRENT_SQL + """
SELECT customer_id, count(*)::BIGINT AS txn_count, sum(amount) AS total_amount,
       min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
FROM cur GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_VOLUME_SQL = CURRENT_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id)::INTEGER AS volume_rank,
       customer_id, count(*)::BIGINT AS txn_count, sum(amount) AS total_amount
FROM cur GROUP BY customer_id
ORDER BY volume_rank LIMIT 100
"""

TRANSACTIONS_DAILY_BALANCE_SQL = CURRENT_SQL + """
, days AS (
  SELECT customer_id, CAST(timezone('UTC', booked_at) AS DATE) AS booked_date,
         count(*)::BIGINT AS txn_count, sum(amount) AS day_amount
  FROM cur GROUP BY 1, 2
)
SELECT customer_id, booked_date, txn_count, day_amount,
       sum(day_amount) OVER (PARTITION BY customer_id ORDER BY booked_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM days
"""

LATE_TRANSACTION_REPORT_SQL = """
WITH first AS (
  SELECT transaction_id, min(ingested_at) AS arrived_at,
         min(booked_at) FILTER (WHERE ingested_at = arrival) AS booked_at
  FROM (SELECT *, min(ingested_at) OVER (PARTITION BY transaction_id) AS arrival FROM transactions)
  GROUP BY transaction_id
)
SELECT CAST(timezone('UTC', booked_at) AS DATE) AS booked_date, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(booked_at) > 172800000000::BIGINT)::BIGINT AS late_transactions,
       max((epoch_us(arrived_at) - epoch_us(booked_at)) / 3600000000.0)::DOUBLE AS max_lag_hours
FROM first GROUP BY 1
"""

ORPHAN_TRANSACTIONS_SQL = CURRENT_SQL + """
SELECT * FROM cur WHERE customer_id NOT IN
  (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL)
"""

TRANSACTIONS_QUALITY_REPORT_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)))::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM (SELECT transaction_id FROM transactions GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_ids,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amount,
       count(*) FILTER (WHERE amount = 0)::BIGINT AS zero_amount,
       count(*) FILTER (WHERE amount < 0)::BIGINT AS negative_amount,
       count(*) FILTER (WHERE lower(trim(type, ' ')) IS NULL
                           OR lower(trim(type, ' ')) NOT IN ('deposit', 'withdrawal', 'transfer', 'payment', 'fee'))::BIGINT AS unknown_type,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(booked_at) > 172800000000::BIGINT)::BIGINT AS late_rows,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL))::BIGINT AS orphan_rows
FROM transactions
"""

APPROX_HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, count(*)::BIGINT AS estimated_rows FROM transactions
GROUP BY customer_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM transactions)
"""

TRANSACTION_SIGNED_AMOUNTS_SQL = f"""
SELECT t.transaction_id, t.customer_id, t.booked_at, lower(trim(t.type, ' ')) AS type, t.amount,
       e.balance_effect, t.amount * e.balance_effect AS signed_amount
FROM ({TRANSACTIONS_DEDUP_SQL}) t
LEFT JOIN (SELECT DISTINCT type, balance_effect FROM transaction_types) e ON e.type = lower(trim(t.type, ' '))
"""

BALANCE_RECONCILIATION_SQL = f"""
WITH signed AS ({TRANSACTION_SIGNED_AMOUNTS_SQL}),
snapshots AS ({RESOLVED_SQL} SELECT * FROM resolved),
periods AS (
  SELECT customer_id, snapshot_date, lag(snapshot_date) OVER w AS previous_snapshot_date,
         lag(balance) OVER w AS opening_balance, balance AS closing_balance
  FROM snapshots WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
),
totals AS (
  SELECT p.*,
         coalesce(sum(CAST(s.signed_amount AS DECIMAL(28,6))) FILTER (WHERE s.signed_amount > 0), 0) AS credits,
         coalesce(sum(CAST(s.signed_amount AS DECIMAL(28,6))) FILTER (WHERE s.signed_amount < 0), 0) AS debits,
         count(*) FILTER (WHERE s.transaction_id IS NOT NULL AND s.signed_amount IS NULL)::BIGINT AS unsigned_count
  FROM periods p LEFT JOIN signed s ON s.customer_id = p.customer_id
   AND CAST(timezone('UTC', s.booked_at) AS DATE) > p.previous_snapshot_date
   AND CAST(timezone('UTC', s.booked_at) AS DATE) <= p.snapshot_date
  WHERE p.previous_snapshot_date IS NOT NULL
  GROUP BY ALL
)
SELECT customer_id, snapshot_date, previous_snapshot_date, opening_balance, closing_balance,
       round(credits, 2)::DOUBLE AS credits, round(debits, 2)::DOUBLE AS debits, unsigned_count,
       round(closing_balance - opening_balance - credits - debits, 2)::DOUBLE AS unexplained
FROM totals
"""

MONTH_CLOSE_RESTATEMENT_SQL = """
WITH messages AS (
  SELECT transaction_id, CAST(amount AS DECIMAL(28,6)) AS amount, type, ingested_at, booked_at,
         CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS month_start FROM transactions
),
closings AS (
  SELECT DISTINCT month_start AS closing, timezone('UTC', CAST(month_start + INTERVAL 1 MONTH AS TIMESTAMP)) AS closes_at
  FROM messages
),
closed AS (
  SELECT * FROM (
    SELECT * FROM closings JOIN messages ON ingested_at < closes_at
    QUALIFY row_number() OVER (PARTITION BY closing, transaction_id
                               ORDER BY ingested_at DESC, amount IS NULL, amount DESC, type ASC NULLS LAST, booked_at DESC) = 1
  ) WHERE month_start = closing
),
final AS (
  SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY ingested_at DESC, amount IS NULL, amount DESC, type ASC NULLS LAST, booked_at DESC) = 1
)
SELECT coalesce(c.month_start, f.month_start) AS month_start,
       count(c.transaction_id)::BIGINT AS closed_count, count(f.transaction_id)::BIGINT AS final_count,
       round(coalesce(sum(c.amount), 0), 2)::DOUBLE AS closed_amount, round(coalesce(sum(f.amount), 0), 2)::DOUBLE AS final_amount,
       count(*) FILTER (WHERE c.transaction_id IS NULL)::BIGINT AS added_count,
       count(*) FILTER (WHERE f.transaction_id IS NULL)::BIGINT AS removed_count,
       count(*) FILTER (WHERE c.transaction_id IS NOT NULL AND f.transaction_id IS NOT NULL
                          AND c.amount IS DISTINCT FROM f.amount)::BIGINT AS corrected_count,
       round(coalesce(sum(f.amount), 0) - coalesce(sum(c.amount), 0), 2)::DOUBLE AS amount_change
FROM closed c FULL JOIN final f ON c.transaction_id = f.transaction_id AND c.month_start = f.month_start
GROUP BY 1
"""
