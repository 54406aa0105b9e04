"""Approximate and sampled estimates for fast previews over large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.summaries import kpi_summary


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000, names: Sequence[str] = ("p25", "p50", "p75")) -> DataFrame:
    """Approximate quantiles of `value` per `key`, over groups with at least one non-NULL value.

    Uses Spark's mergeable quantile summaries (Greenwald-Khanna): a
    returned value's rank is within n / accuracy of the exact rank.
    """
    qs = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(qs.alias("_q"))
    value_type = df.schema[value].dataType
    return agg.select(key, *[F.col("_q")[i].cast(value_type).alias(n) for i, n in enumerate(names)])


def sampled_kpi(silver: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate the KPI row from a Bernoulli sample of silver rows.

    Counts and the total are scaled up by 1 / fraction; means are taken from
    the sample as they are. The sample size and fraction are reported with it.
    """
    sample = silver.sample(withReplacement=False, fraction=fraction, seed=seed)
    kpi = kpi_summary(sample)
    scale = F.lit(1.0 / fraction)
    return kpi.select(
        F.round(F.col("total_customers") * scale).cast("bigint").alias("total_customers"),
        F.round(F.col("subscribed_customers") * scale).cast("bigint").alias("subscribed_customers"),
        "average_age",
        "average_balance",
        F.round(F.col("total_balance") * scale).cast("bigint").alias("total_balance"),
        F.col("total_customers").alias("sample_rows"),
        F.lit(fraction).alias("sample_fraction"),
    )
