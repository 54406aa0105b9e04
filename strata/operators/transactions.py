"""Operators over account transaction messages.

Messages may be retried (same id and content) or corrected (same id, a
later arrival). `latest_transactions` keeps one current row per id; every
other operator here works from that or from the raw messages. Customer
activity is heavily skewed (one customer may hold a large share of all
rows), so per-customer work aggregates before it joins or windows where it
can: partial aggregation collapses the hot customer on the map side. The
one join of raw rows with a customer set (orphans) is an anti-join that
adaptive execution broadcasts or splits by measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import count_where, normalise
from strata.functions.time import MICROS_PER_HOUR, hours_between, micros_between, utc_date, utc_month_start
from strata.schema import TRANSACTION_COLUMNS, TRANSACTION_TYPES

LATE_AFTER_MICROS = 48 * MICROS_PER_HOUR

# Amounts are added up in this type, so totals don't depend on the order of rows.
MONEY = "decimal(28,6)"


def _choice_order() -> list[Column]:
    """Sort key (ascending = preferred) among messages of one transaction id.

    Latest arrival first; then a non-NULL amount, the largest amount, the
    smallest type (NULL last) and the latest booking time.
    """
    return [
        (-F.unix_micros("ingested_at")).alias("k_arrival"),
        F.col("amount").isNull().alias("k_amount_null"),
        (-F.coalesce(F.col("amount"), F.lit(0.0))).alias("k_amount"),
        F.col("type").isNull().alias("k_type_null"),
        F.col("type").alias("k_type"),
        (-F.unix_micros("booked_at")).alias("k_booked"),
    ]


def latest_transactions(messages: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """One current row per transaction_id, or per other keys: the latest arrival wins, ties broken deterministically.

    Planned as a single `min` over a sort-key struct per id, which Spark
    computes partially before the shuffle, so retries of a hot id never
    pile up in one task.
    """
    best = F.min(F.struct(*_choice_order(), *[F.col(c) for c in TRANSACTION_COLUMNS])).alias("best")
    return messages.groupBy(*keys).agg(best).select(*[F.col(f"best.{c}").alias(c) for c in TRANSACTION_COLUMNS])


def with_normalised_type(df: DataFrame) -> DataFrame:
    """Type stripped of U+0020 and lower-cased; NULL stays NULL."""
    return df.withColumn("type", normalise("type"))


def exact_sum(amount: Column | str) -> Column:
    """Sum of amounts as a decimal, so the total doesn't depend on the order in which rows are added."""
    return F.sum(F.col(amount).cast(MONEY) if isinstance(amount, str) else amount.cast(MONEY)).cast("double")


def _amount_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("txn_count"),
        exact_sum("amount").alias("total_amount"),
    ]


def signed_amounts(current: DataFrame, types: DataFrame) -> DataFrame:
    """Every transaction with its normalised type, that type's effect on the balance, and the amount with that sign.

    `types` holds `type` and `balance_effect`; repeated rows count once. Types that aren't listed have no effect
    (NULL). The effects are aggregated to one row per type first, so no transaction is repeated.
    """
    effects = types.groupBy("type").agg(F.max("balance_effect").alias("balance_effect"))
    return with_normalised_type(current).join(effects, "type", "left").select(
        "transaction_id", "customer_id", "booked_at", "type", "amount", "balance_effect",
        (F.col("amount") * F.col("balance_effect")).alias("signed_amount"),
    )


def cents(total: Column) -> Column:
    """An exact decimal total, 0 where there is nothing to add, rounded to the cent."""
    return F.round(F.coalesce(total, F.lit(0)), 2).cast("double")


def reconcile_balances(snapshots: DataFrame, signed: DataFrame) -> DataFrame:
    """Each balance change between a customer's successive snapshots, against the transactions booked in between.

    `snapshots` holds one row per customer and date, `signed` the transactions with their signed amounts.
    Transactions are added up per customer and booking day before they meet the periods, so a customer with
    a large share of them brings one row per day to the join.
    """
    by_date = Window.partitionBy("customer_id").orderBy("snapshot_date")
    periods = snapshots.select(
        "customer_id", "snapshot_date",
        F.lag("snapshot_date").over(by_date).alias("previous_snapshot_date"),
        F.lag("balance").over(by_date).alias("opening_balance"),
        F.col("balance").alias("closing_balance"),
    ).where(F.col("previous_snapshot_date").isNotNull())
    amount = F.col("signed_amount").cast(MONEY)
    days = signed.groupBy("customer_id", utc_date("booked_at").alias("booked_date")).agg(
        F.sum(F.when(amount > 0, amount)).alias("credits"),
        F.sum(F.when(amount < 0, amount)).alias("debits"),
        count_where(F.col("signed_amount").isNull()).alias("unsigned_count"),
    )
    within = (
        (periods["customer_id"] == days["customer_id"])
        & (days["booked_date"] > periods["previous_snapshot_date"])
        & (days["booked_date"] <= periods["snapshot_date"])
    )
    keys = ["customer_id", "snapshot_date", "previous_snapshot_date", "opening_balance", "closing_balance"]
    totals = periods.join(days, within, "left").groupBy(
        *[periods[k] for k in keys]
    ).agg(
        F.coalesce(F.sum("credits"), F.lit(0)).alias("credits"),
        F.coalesce(F.sum("debits"), F.lit(0)).alias("debits"),
        F.coalesce(F.sum("unsigned_count"), F.lit(0)).cast("bigint").alias("unsigned_count"),
    )
    change = F.col("closing_balance").cast("bigint") - F.col("opening_balance").cast("bigint")
    return totals.select(
        *keys, cents(F.col("credits")).alias("credits"), cents(F.col("debits")).alias("debits"), "unsigned_count",
        F.round(change - F.col("credits") - F.col("debits"), 2).cast("double").alias("unexplained"),
    )


def month_restatement(messages: DataFrame) -> DataFrame:
    """Per booking month: its transactions as known when the month closed, and as known now.

    The best message of each transaction is kept per month of arrival. It is what was known from that month
    until the next month in which the transaction was heard of again, so a month's closing state holds it if
    the month it is booked in falls in that span. Everything after the first aggregate works on at most one
    row per transaction and month of arrival.

    Choosing the best message sorts. The messages are shuffled before that, so a task sorts a shuffle partition
    and not a whole part of a file, however many messages that holds. Times of arrival spread a hot id.
    """
    best = F.min(F.struct(*_choice_order(), "booked_at", "amount")).alias("best")
    spread = messages.repartition("transaction_id", "ingested_at")
    known = spread.groupBy("transaction_id", utc_month_start("ingested_at").alias("known_from")).agg(best).select(
        "transaction_id", "known_from",
        utc_month_start("best.booked_at").alias("month_start"), F.col("best.amount").cast(MONEY).alias("amount"),
    )
    latest_first = Window.partitionBy("transaction_id").orderBy(F.desc("known_from"))
    states = known.withColumns({
        "known_until": F.lag("known_from").over(latest_first),
        "now": F.first(F.struct("month_start", "amount")).over(latest_first.rowsBetween(Window.unboundedPreceding, 0)),
    })
    final = F.col("known_until").isNull()
    closed = (F.col("known_from") <= F.col("month_start")) & (final | (F.col("month_start") < F.col("known_until")))
    compared = states.select("month_start", "amount", "now", final.alias("final"), closed.alias("closed")).where("final OR closed")
    # A transaction has one final state, and at most one closing state in a month.
    replaced, same_month = F.col("closed") & ~F.col("final"), F.col("now.month_start").eqNullSafe(F.col("month_start"))
    then = F.coalesce(F.sum(F.when(F.col("closed"), F.col("amount"))), F.lit(0))
    now = F.coalesce(F.sum(F.when(F.col("final"), F.col("amount"))), F.lit(0))
    return compared.groupBy("month_start").agg(
        count_where(F.col("closed")).alias("closed_count"),
        count_where(F.col("final")).alias("final_count"),
        cents(then).alias("closed_amount"),
        cents(now).alias("final_amount"),
        (count_where(F.col("final") & ~F.col("closed")) - count_where(replaced & same_month)).alias("added_count"),
        count_where(replaced & ~same_month).alias("removed_count"),
        count_where(replaced & same_month & ~F.col("amount").eqNullSafe(F.col("now.amount"))).alias("corrected_count"),
        cents(now - then).alias("amount_change"),
    )


def type_summary(current: DataFrame) -> DataFrame:
    """Count, NULL amounts, total and mean amount per normalised type."""
    return with_normalised_type(current).groupBy("type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        count_where(F.col("amount").isNull()).alias("null_amounts"),
        exact_sum("amount").alias("total_amount"),
        (exact_sum("amount") / F.count("amount")).alias("avg_amount"),
    )


def monthly_type_trend(current: DataFrame) -> DataFrame:
    """Count and total amount per UTC booking month and normalised type."""
    return (
        with_normalised_type(current)
        .withColumn("month_start", utc_month_start("booked_at"))
        .groupBy("month_start", "type")
        .agg(*_amount_measures())
    )


def customer_totals(current: DataFrame) -> DataFrame:
    """Per customer: transactions, total amount, first and last booking time."""
    return current.groupBy("customer_id").agg(
        *_amount_measures(),
        F.min("booked_at").alias("first_booked_at"),
        F.max("booked_at").alias("last_booked_at"),
    )


def top_customers(current: DataFrame, n: int = 100) -> DataFrame:
    """The `n` customers with most transactions (ties by customer_id), ranked 1 to n.

    The limit is a distributed top-k; the rank window then runs over at
    most `n` rows.
    """
    totals = current.groupBy("customer_id").agg(*_amount_measures())
    top = totals.orderBy(F.col("txn_count").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("txn_count").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("volume_rank"), "customer_id", "txn_count", "total_amount")


def daily_running_totals(current: DataFrame) -> DataFrame:
    """Per customer and UTC booking day: transactions, the day's total amount and the running total to that day.

    Amounts are summed as delivered (NULL amounts count as transactions but
    add nothing). The rows are aggregated per (customer, day) first, so the
    running-total window sees at most one row per customer and day, however
    many transactions a hot customer makes.
    """
    days = current.withColumn("booked_date", utc_date("booked_at")).groupBy("customer_id", "booked_date").agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("amount").alias("day_amount")
    )
    upto = Window.partitionBy("customer_id").orderBy("booked_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("customer_id", "booked_date", "txn_count", "day_amount", F.sum(F.col("day_amount").cast(MONEY)).over(upto).cast("double").alias("running_amount"))


def late_arrivals(messages: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Per UTC booking day: transactions, those first arriving more than 48 hours late, largest lag.

    A transaction's arrival is its earliest message; its booking time is that
    message's booked_at (the smallest if several arrived at once).
    """
    first = (
        messages.groupBy("transaction_id")
        .agg(F.min(F.struct("ingested_at", "booked_at")).alias("first"))
        .select(F.col("first.ingested_at").alias("arrived_at"), F.col("first.booked_at").alias("booked_at"))
    )
    return (
        first.withColumn("booked_date", utc_date("booked_at"))
        .groupBy("booked_date")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            count_where(micros_between("arrived_at", "booked_at") > F.lit(late_after_micros)).alias("late_transactions"),
            F.max(hours_between("arrived_at", "booked_at")).alias("max_lag_hours"),
        )
    )


def known_customers(snapshots: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids of any snapshot row."""
    return snapshots.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def orphans(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Transactions whose customer appears in no snapshot row.

    One anti-join against the distinct known customer ids: adaptive
    execution broadcasts that set when its measured size allows, and
    otherwise splits the partition of a hot customer on the transaction side.
    """
    return current.join(known_customers(snapshots), "customer_id", "left_anti").select(*TRANSACTION_COLUMNS)


def quality_report(messages: DataFrame, snapshots: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """One row of counts over raw messages; nothing is dropped.

    The messages are scanned and shuffled once, grouped by full content;
    every count is then a sum of group sizes, including the per-id and
    per-customer counts, which re-aggregate those (already reduced) groups.
    """
    zero = F.lit(0).cast("bigint")
    norm_type = normalise("type")
    groups = messages.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    def weighted(pred: Column) -> Column:
        return F.coalesce(F.sum(F.when(pred, F.col("copies"))), zero)

    row_counts = groups.agg(
        F.coalesce(F.sum("copies"), zero).alias("total_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), zero).alias("duplicate_rows"),
        weighted(F.col("amount").isNull()).alias("null_amount"),
        weighted(F.col("amount") == 0).alias("zero_amount"),
        weighted(F.col("amount") < 0).alias("negative_amount"),
        weighted(norm_type.isNull() | ~norm_type.isin(*TRANSACTION_TYPES)).alias("unknown_type"),
        weighted(micros_between("ingested_at", "booked_at") > F.lit(late_after_micros)).alias("late_rows"),
    )
    repeated = (
        groups.groupBy("transaction_id").agg(F.sum("copies").alias("n"))
        .agg(count_where(F.col("n") > 1).alias("repeated_ids"))
    )
    per_customer = groups.groupBy("customer_id").agg(F.sum("copies").alias("n"))
    unknown = per_customer.join(known_customers(snapshots), "customer_id", "left_anti")
    orphan_rows = unknown.agg(F.coalesce(F.sum("n"), zero).cast("bigint").alias("orphan_rows"))
    # Each side is a one-row aggregate, so the cross product is one row.
    return (
        row_counts.crossJoin(repeated).crossJoin(orphan_rows)
        .select("total_rows", "duplicate_rows", "repeated_ids", "null_amount", "zero_amount",
                "negative_amount", "unknown_type", "late_rows", "orphan_rows")
    )


def approx_distinct_customers(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per normalised type, from mergeable HLL sketches.

    The DataSketches HLL counts small sets exactly (its list and set modes)
    and stays within about 1% for large ones at lg_config_k 14. Sketches are
    built per partition and merged, so no distinct (type, customer) pairs
    are shuffled.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return with_normalised_type(messages).groupBy("type").agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("bigint").alias("distinct_customers")
    )


def heavy_customers(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers producing at least `share` of all messages, with their row counts.

    Counted exactly with one partial-then-final aggregate, which already
    absorbs the skew; the threshold comes from a one-row total.
    """
    total = F.broadcast(messages.agg(F.count(F.lit(1)).alias("_n")))
    per_customer = messages.groupBy("customer_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return (
        per_customer.crossJoin(total)
        .where(F.col("estimated_rows") >= F.lit(share) * F.col("_n"))
        .select("customer_id", "estimated_rows")
    )
