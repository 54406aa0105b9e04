"""A table kept as numbered, immutable versions with a commit log.

Each commit writes the new rows to a fresh folder first and only then
appends one row to the log, so a failed write never destroys the previous
version and a reader always sees the last completed one. The log also
records what each version applied (for example a snapshot date), which lets
an interrupted sequence of merges resume where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version int, path string, applied string, committed_at timestamp"


class VersionedTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log_path = f"{self.location}/_commits"

    def log(self) -> DataFrame:
        """The commit log; empty when nothing was committed yet."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def head(self) -> tuple[int, str] | None:
        """(version, path) of the last committed version, or None."""
        row = self.log().orderBy(F.col("version").desc()).select("version", "path").first()
        return (row["version"], row["path"]) if row else None

    def applied(self) -> set[str]:
        """Labels recorded by every committed version (one small row per commit)."""
        return {r["applied"] for r in self.log().select("applied").collect()}

    def read(self) -> DataFrame | None:
        head = self.head()
        return self.spark.read.parquet(head[1]) if head else None

    def commit(self, df: DataFrame, applied: str) -> DataFrame:
        """Write `df` as the next version, then record it; returns the stored version."""
        head = self.head()
        version = (head[0] if head else 0) + 1
        path = f"{self.location}/v{version:06d}"
        df.write.mode("overwrite").parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, applied, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(path)
