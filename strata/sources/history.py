"""A Type 2 history stored so that a merge writes no more than what it changes.

* `changes/merge=n` holds the versions that merge n closed or opened. Closed versions
  stay there for good.
* `open/merge=n/bucket=b` holds the open versions of the customers in bucket b as merge n
  left them. A merge writes only the buckets in which a customer changed.
* `merges` has one row for each completed merge: its label and the buckets it wrote. A
  merge that broke off is missing there, so readers pass over its files and it can be run
  again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import write_parquet

MERGE_SCHEMA = "merge int, label string, buckets array<int>"


class HistoryTable:
    """The history of one dimension at `location`; `key` names its customers and `schema` its columns."""

    def __init__(self, spark: SparkSession, location: str, key: str, schema: str, buckets: int = 64):
        self.spark, self.location, self.key, self.schema = spark, location.rstrip("/"), key, schema
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    def merges(self) -> list[tuple[int, str, list[int]]]:
        """Number, label and written buckets of every completed merge, in order."""
        try:
            rows = self.spark.read.schema(MERGE_SCHEMA).parquet(f"{self.location}/merges").collect()
        except AnalysisException:
            return []
        return sorted((r["merge"], r["label"], r["buckets"]) for r in rows)

    def open_versions(self) -> DataFrame:
        """The open version of every customer, with its `bucket`."""
        newest = {bucket: merge for merge, _, buckets in self.merges() for bucket in buckets}
        schema = f"{self.schema}, merge int, bucket int"
        if not newest:
            return self.spark.createDataFrame([], schema).drop("merge")
        folders = [f"{self.location}/open/merge={merge}/bucket={bucket}" for bucket, merge in newest.items()]
        return self.spark.read.schema(schema).option("basePath", f"{self.location}/open").parquet(*folders).drop("merge")

    def read(self) -> DataFrame:
        """All versions, closed and open."""
        current, done = self.open_versions().drop("bucket"), [merge for merge, *_ in self.merges()]
        if not done:
            return current
        changes = self.spark.read.schema(f"{self.schema}, merge int").parquet(f"{self.location}/changes")
        return changes.where(F.col("merge").isin(done) & ~F.col("is_current")).select(*current.columns).unionByName(current)

    def merge(self, label: str, changed: Callable[[DataFrame], DataFrame]) -> None:
        """Apply one merge: `changed` gets the open versions and returns those it closes and those it opens."""
        number = max((merge for merge, *_ in self.merges()), default=0) + 1
        before = self.open_versions()
        folder = f"{self.location}/changes/merge={number}"
        write_parquet(changed(before.drop("bucket")), folder)
        changes = self.spark.read.schema(self.schema).parquet(folder).select("*", self.bucket)
        buckets = sorted(r["bucket"] for r in changes.select("bucket").distinct().collect())
        kept = before.where(F.col("bucket").isin(buckets)).join(changes.where("NOT is_current").select(self.key), self.key, "left_anti")
        after = kept.unionByName(changes.where("is_current"))
        after.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.location}/open/merge={number}")
        done = self.spark.createDataFrame([(number, label, buckets)], MERGE_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{self.location}/merges")


def changed_at(versions: DataFrame, when: dt.datetime) -> DataFrame:
    """The versions that start or end at `when`."""
    at = F.lit(when).cast("timestamp")
    return versions.where((F.col("start_date") == at) | F.coalesce(F.col("end_date") == at, F.lit(False)))
