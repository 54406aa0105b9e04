"""Gold summaries over silver marketing records.

"Customers" means silver rows. Every summary is one aggregate, planned by
Spark as a partial aggregate on each partition followed by a final one, so
a hot segment is reduced to one row per task before it is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import count_where, flag, is_yes
from strata.schema import MONTHS


def subscribed() -> F.Column:
    """Subscribers in a group: rows with y exactly 'yes', 0 when none (NULL on no rows)."""
    return F.sum(flag(is_yes("y"))).cast("bigint")


def kpi_summary(silver: DataFrame) -> DataFrame:
    """One KPI row: customers, subscribers, mean age, mean balance, 64-bit total balance.

    An empty input gives a count of 0 and NULL in the other four columns.
    """
    return silver.agg(
        F.count(F.lit(1)).alias("total_customers"),
        subscribed().alias("subscribed_customers"),
        F.avg("age").cast("double").alias("average_age"),
        F.avg("balance").cast("double").alias("average_balance"),
        F.sum(F.col("balance").cast("bigint")).alias("total_balance"),
    )


def segment_summary(silver: DataFrame, key: str, with_subscribers: bool = False, count_name: str = "total_customers") -> DataFrame:
    """Rows per value of `key` (NULL is a group of its own), optionally with subscribers."""
    measures = [F.count(F.lit(1)).alias(count_name)]
    if with_subscribers:
        measures.append(subscribed().alias("subscribed_customers"))
    return silver.groupBy(key).agg(*measures)


def month_number(month: str | F.Column = "month") -> F.Column:
    """1 to 12 for exactly 'jan' to 'dec', NULL for any other value."""
    m = F.col(month) if isinstance(month, str) else month
    pos = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), m)
    return F.when(pos > 0, pos.cast("int"))


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Customers, subscribers and subscription rate per contact month, in calendar order."""
    by_month = segment_summary(silver, "month", with_subscribers=True)
    return (
        by_month.select(
            month_number("month").alias("month_number"),
            "month",
            "total_customers",
            "subscribed_customers",
            (F.col("subscribed_customers") / F.col("total_customers")).cast("double").alias("subscription_rate"),
        )
        .orderBy(F.col("month_number").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def _by_dimension(silver: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """One row per (dimension, value) from a single scan: stack the columns, then aggregate."""
    stacked = ", ".join(f"'{d}', CAST(`{d}` AS STRING)" for d in dimensions)
    return (
        silver.select(F.expr(f"stack({len(dimensions)}, {stacked}) AS (dimension, value)"), is_yes("y").alias("_yes"))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("total_customers"), F.sum(flag(F.col("_yes"))).cast("bigint").alias("subscribed_customers"))
    )


def segment_subscription_rates(silver: DataFrame, dimensions: Sequence[str] = ("job", "education", "marital", "contact", "poutcome")) -> DataFrame:
    """Rows, subscribers and subscription rate of every segment of each dimension."""
    return _by_dimension(silver, dimensions).withColumn(
        "subscription_rate", (F.col("subscribed_customers") / F.col("total_customers")).cast("double")
    )


def segment_shares(silver: DataFrame, dimensions: Sequence[str] = ("job", "education", "marital")) -> DataFrame:
    """Each segment's share of all silver rows and its rank within its dimension (ties share a rank).

    The windows run over the aggregated segments, one row per distinct
    value, never over the records themselves.
    """
    segments = _by_dimension(silver, dimensions).drop("subscribed_customers")
    per_dim = Window.partitionBy("dimension")
    return segments.select(
        "dimension",
        "value",
        "total_customers",
        (F.col("total_customers") / F.sum("total_customers").over(per_dim)).cast("double").alias("share"),
        F.rank().over(per_dim.orderBy(F.col("total_customers").desc())).cast("int").alias("segment_rank"),
    )


def segment_cube(silver: DataFrame, dimensions: Sequence[str] = ("job", "marital", "education")) -> DataFrame:
    """Counts for every combination of the dimensions, with all subtotals and the grand total.

    rollup_mask has a bit per rolled-up dimension, the first dimension being
    the highest bit, so a real NULL is told apart from a subtotal. The grand
    total comes from a plain aggregate so that it exists even on empty input.
    """
    full = (1 << len(dimensions)) - 1
    measures = [F.count(F.lit(1)).alias("total_customers"), subscribed().alias("subscribed_customers")]
    parts = (
        silver.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rollup_mask"), *measures)
        .where(F.col("rollup_mask") != full)
    )
    total = silver.agg(*measures).select(
        *[F.lit(None).cast("string").alias(d) for d in dimensions],
        F.lit(full).alias("rollup_mask"),
        "total_customers",
        F.coalesce("subscribed_customers", F.lit(0).cast("bigint")).alias("subscribed_customers"),
    )
    return parts.select(*dimensions, "rollup_mask", "total_customers", "subscribed_customers").unionByName(total)


def age_band_summary(silver: DataFrame, width: int = 10) -> DataFrame:
    """Customers, subscribers and mean balance per age band of `width` years (NULL age is its own band)."""
    band = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int")
    return (
        silver.withColumn("age_band", band)
        .groupBy("age_band")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            subscribed().alias("subscribed_customers"),
            F.avg("balance").cast("double").alias("average_balance"),
        )
    )


def contact_channel_summary(silver: DataFrame) -> DataFrame:
    """Per contact channel: rows, subscribers, mean call duration and mean campaign contacts."""
    return silver.groupBy("contact").agg(
        F.count(F.lit(1)).alias("total_customers"),
        subscribed().alias("subscribed_customers"),
        F.avg("duration").cast("double").alias("average_duration"),
        F.avg("campaign").cast("double").alias("average_campaign"),
    )


def month_channel_pivot(silver: DataFrame, channels: Sequence[str] = ("cellular", "telephone", "unknown")) -> DataFrame:
    """Subscribers per contact month, one column per channel plus `other` for any other channel.

    Every silver month appears, with zeros where it has no subscribers.
    """
    yes = is_yes("y")
    known = F.col("contact").isin(*channels)
    cols = [count_where(yes & (F.col("contact") == F.lit(c))).alias(c) for c in channels]
    cols.append(count_where(yes & (F.col("contact").isNull() | ~known)).alias("other"))
    return silver.groupBy("month").agg(*cols)


def balance_band(balance: str | F.Column = "balance") -> F.Column:
    """Balance band: 'negative', 'zero', '1-999', '1000-9999' or '10000+'; NULL balance gives NULL."""
    b = F.col(balance) if isinstance(balance, str) else balance
    return (
        F.when(b < 0, F.lit("negative"))
        .when(b == 0, F.lit("zero"))
        .when(b < 1000, F.lit("1-999"))
        .when(b < 10000, F.lit("1000-9999"))
        .when(b.isNotNull(), F.lit("10000+"))
    )


def job_balance_bands(silver: DataFrame) -> DataFrame:
    """Rows and subscribers per job and balance band, to size campaign target groups."""
    return silver.withColumn("balance_band", balance_band("balance")).groupBy("job", "balance_band").agg(
        F.count(F.lit(1)).alias("total_customers"), subscribed().alias("subscribed_customers")
    )


# ---------------------------------------------------------------------------
# The six gold summaries as additive partial aggregates, so they can be kept
# current from new silver rows only: partials of separate batches merge by
# summing, and the final tables are derived from the merged partials.

GOLD_KEYS: dict[str, str | None] = {
    "customer_summary": None,
    "deposit_summary": "y",
    "job_summary": "job",
    "education_summary": "education",
    "marital_summary": "marital",
    "month_summary": "month",
}


# One row per delivery, summary and segment; the sums over age and balance serve the KPI row.
PARTIALS_SCHEMA = (
    "delivery bigint, summary string, segment string, rows bigint, subscribed bigint, "
    "age_sum bigint, age_n bigint, balance_sum bigint, balance_n bigint"
)


def kpi_sums() -> list[F.Column]:
    """Aggregates from which the KPI row follows, and which add up over separate sets of rows."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(subscribed(), F.lit(0)).cast("bigint").alias("subscribed"),
        F.coalesce(F.sum(F.col("age").cast("bigint")), F.lit(0)).cast("bigint").alias("age_sum"),
        F.count("age").alias("age_n"),
        F.coalesce(F.sum(F.col("balance").cast("bigint")), F.lit(0)).cast("bigint").alias("balance_sum"),
        F.count("balance").alias("balance_n"),
    ]


def kpis_from_sums() -> list[F.Column]:
    """The KPI columns from the columns of `kpi_sums`, added up."""
    return [
        F.col("rows").alias("total_customers"),
        F.when(F.col("rows") > 0, F.col("subscribed")).alias("subscribed_customers"),
        F.when(F.col("age_n") > 0, F.col("age_sum") / F.col("age_n")).cast("double").alias("average_age"),
        F.when(F.col("balance_n") > 0, F.col("balance_sum") / F.col("balance_n")).cast("double").alias("average_balance"),
        F.when(F.col("balance_n") > 0, F.col("balance_sum")).alias("total_balance"),
    ]


def gold_partials(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What the silver rows of each delivery add to each of the six gold summaries, from one scan and one aggregate.

    The KPI row has a NULL segment. Every row of `deliveries` brings a KPI row of zeros, so a delivery
    without new records has partials too.
    """
    stacked = ", ".join(f"'{name}', {f'`{key}`' if key else 'CAST(NULL AS STRING)'}" for name, key in GOLD_KEYS.items())
    added = (
        silver.select("delivery", F.expr(f"stack({len(GOLD_KEYS)}, {stacked}) AS (summary, segment)"), "y", "age", "balance")
        .groupBy("delivery", "summary", "segment").agg(*kpi_sums())
    )
    sums = [F.lit(0).cast("bigint").alias(c) for c in added.columns[3:]]
    nothing = deliveries.select("delivery", F.lit("customer_summary").alias("summary"), F.lit(None).cast("string").alias("segment"), *sums)
    return nothing.unionByName(added)


def gold_from_partials(name: str, partials: DataFrame) -> DataFrame:
    """The gold summary from any number of batches' partials, equal to a full recomputation."""
    key = GOLD_KEYS[name]
    own = partials.where(F.col("summary") == name)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "subscribed", "age_sum", "age_n", "balance_sum", "balance_n")]
    if key is None:
        return own.agg(*sums).select(*kpis_from_sums())
    columns = [F.col("segment").alias(key), F.col("rows").alias("total_customers")]
    if name == "month_summary":
        columns.append(F.col("subscribed").alias("subscribed_customers"))
    return own.groupBy("segment").agg(*sums).select(*columns)


def kpi_history(records: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The KPI row as it stood after each delivery.

    `cleaned` holds each distinct record once, cleaned, with the `ingested_at` at which it first arrived;
    `records` names every delivery, those without new records included. Rows are added up per delivery
    first, so the running totals pass over one row per delivery.
    """
    added = cleaned.groupBy("ingested_at").agg(*kpi_sums())
    sums = [c for c in added.columns if c != "ingested_at"]
    upto = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("bigint").alias(c) for c in sums]
    deliveries = records.select("ingested_at").distinct()
    return deliveries.join(added, "ingested_at", "left").select("ingested_at", *running).select("ingested_at", *kpis_from_sums())


# ---------------------------------------------------------------------------
# Which traits go with subscribing.

TRAITS = ("job", "marital", "education", "default_status", "housing", "loan", "contact", "month", "poutcome")


def chi_square_tail(statistic: float, degrees: int) -> float:
    """Probability that a chi-square variable with whole `degrees` of freedom is at least `statistic`."""
    if degrees < 1 or statistic <= 0:
        return 1.0
    half = statistic / 2
    odd = degrees % 2
    first = math.erfc(math.sqrt(half)) if odd else math.exp(-half)
    orders = (i + (0.5 if odd else 1.0) for i in range((degrees - 1) // 2))
    return min(1.0, first + math.fsum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in orders))


def subscription_drivers(silver: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Pearson's chi-square test of subscribing against each trait, and its strength (Cramer's V).

    All traits are counted in one scan. With two outcomes, the cells of a value with n rows, s of them
    subscribed, add up to (s - n p)^2 / (n p (1 - p)), where p is the overall share of subscribers.
    The probability is computed on one row per trait.
    """
    values = _by_dimension(silver, traits).withColumnsRenamed({"total_customers": "n", "subscribed_customers": "s"})
    trait = Window.partitionBy("dimension")
    share = F.sum("s").over(trait) / F.sum("n").over(trait)
    deviation = F.col("s") - F.col("n") * F.col("p")
    part = F.when((F.col("p") > 0) & (F.col("p") < 1), deviation * deviation / (F.col("n") * F.col("p") * (1 - F.col("p"))))
    tested = values.withColumn("p", share).groupBy("dimension").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum(part).alias("statistic"), F.sum("n").alias("rows")
    )
    statistic = F.when(F.col("distinct_values") > 1, F.coalesce("statistic", F.lit(0.0))).otherwise(F.lit(0.0))
    degrees = F.col("distinct_values") - 1
    tail = F.udf(chi_square_tail, "double")
    return tested.withColumn("chi_square", statistic).select(
        F.col("dimension").alias("trait"), "distinct_values", "chi_square", degrees.alias("degrees_of_freedom"),
        F.round(tail("chi_square", degrees), 6).alias("p_value"),
        F.sqrt(F.col("chi_square") / F.col("rows")).alias("strength"),
    )
