"""Reading source tables and storing layer tables as Parquet.

Layer tables live under one shared root: the folder the cluster names in
`spark.checkpoint.dir` when set, else the SQL warehouse folder. Writes
replace the target in full, so a rerun gives the same table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from the folder `base`."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def storage_root(spark: SparkSession) -> str:
    """Shared folder for the tables the jobs write."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_location(spark: SparkSession, *parts: str) -> str:
    """Location of a layer table under the shared root."""
    return "/".join([storage_root(spark), "strata", *parts])


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared root (one per call)."""
    return table_location(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the warehouse only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "_checkpoints"])
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` to `path`, replacing whatever was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write `df` partitioned by `column`, replacing the folder.

    The rebalance hint lets adaptive execution split a value holding a large
    share of the rows over several tasks and merge small values, so neither
    one huge file nor a file per task per value is written.
    """
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and return the stored table."""
    write_parquet(df, path)
    return spark.read.parquet(path)
