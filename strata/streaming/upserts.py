"""Keyed upserts and late-tolerant windows over message streams, applied micro-batch by micro-batch.

Each micro-batch is folded into a table by a merge that gives the same
result in any order and when applied twice, so a batch replayed after a
restart changes nothing and the final table equals the batch computation
over all messages. Keyed tables keep a compacted base version plus one
delta per batch (`KeyedTable`), so a batch writes only what it changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import normalise
from strata.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day_start
from strata.operators import dimensions as dims
from strata.operators import transactions as txn
from strata.schema import TRANSACTION_COLUMNS
from strata.sources.versions import VersionedTable

LATE_WINDOW_MICROS = 48 * MICROS_PER_HOUR
WINDOW_SCHEMA = "window_start timestamp, type string, txn_count bigint, total_amount double"


class KeyedTable:
    """One row per key, kept as a compacted base version plus one delta per micro-batch.

    A micro-batch writes only its own rows, as they are, as a delta named by
    its batch id (a replayed batch replaces its delta). Reading reduces the
    base together with the deltas newer than it, or returns the base alone if
    there are none; every `compact_every` batches the result becomes the next
    base version. So a row is shuffled once, when it enters the base. The
    reduction must be associative, commutative and idempotent (the latest
    arrival wins), so the table does not depend on how messages were split
    into batches, and a batch costs time in proportion to its own size.
    """

    def __init__(self, spark: SparkSession, root: str, reduce, schema: str, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reduce = reduce
        self.schema = schema
        self.compact_every = compact_every
        self.base = VersionedTable(spark, f"{self.root}/base")
        self.deltas_path = f"{self.root}/deltas"

    def _base(self) -> tuple[DataFrame | None, int]:
        head = self.base.head()
        if head is None:
            return None, -1
        label = self.base.log().where(F.col("version") == F.lit(head[0])).select("applied").first()[0]
        return self.spark.read.parquet(head[1]), int(label)

    def _deltas(self, after: int, upto: int | None = None) -> DataFrame:
        try:
            deltas = self.spark.read.schema(self.schema + ", batch_id bigint").parquet(self.deltas_path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        keep = F.col("batch_id") > F.lit(after)
        if upto is not None:
            keep = keep & (F.col("batch_id") <= F.lit(upto))
        return deltas.where(keep).drop("batch_id")

    def read(self, upto: int | None = None) -> DataFrame:
        base, merged_upto = self._base()
        deltas = self._deltas(merged_upto, upto)
        if base is None:
            return self.reduce(deltas)
        return base if deltas.isEmpty() else self.reduce(base.unionByName(deltas))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.deltas_path}/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Make the table as of batch `upto` the new base version (unless the base already covers it)."""
        if self._base()[1] >= upto:
            return
        self.base.commit(self.read(upto), str(upto))


TRANSACTION_SCHEMA = (
    "transaction_id bigint, customer_id bigint, amount double, type string, booked_at timestamp, ingested_at timestamp"
)


def transaction_table(spark: SparkSession, root: str, compact_every: int = 8) -> KeyedTable:
    """A keyed table of current transactions (latest arrival per transaction_id)."""
    return KeyedTable(spark, root, txn.latest_transactions, TRANSACTION_SCHEMA, compact_every)


def upsert_transactions(messages: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Keep one current row per transaction_id: a later arrival replaces the stored row, ties resolved as in dedup."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.select(*TRANSACTION_COLUMNS), batch_id)

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(availableNow=True).start()


def _closes(lateness_micros: int) -> Column:
    """When the booking day (UTC) of a message closes, in microseconds."""
    return (F.floor(F.unix_micros("booked_at") / F.lit(MICROS_PER_DAY)) + 1) * F.lit(MICROS_PER_DAY) + F.lit(lateness_micros)


def accepted(messages: DataFrame, lateness_micros: int = LATE_WINDOW_MICROS) -> DataFrame:
    """Messages arriving at most `lateness_micros` after the end of their booking day (UTC)."""
    return messages.where(F.unix_micros("ingested_at") <= _closes(lateness_micros))


def one_per_arrival(messages: DataFrame) -> DataFrame:
    """Of the messages of a transaction that arrived at the same time, the one that deduplication would choose."""
    return txn.latest_transactions(messages, ["transaction_id", "ingested_at"])


def final_messages(messages: DataFrame, lateness_micros: int = LATE_WINDOW_MICROS) -> DataFrame:
    """The message that counts for each transaction, of those accepted.

    In the order of arrival each message replaces the one before, until one arrives after
    the day of the one before has closed: it and all later ones come too late.
    """
    arrivals = Window.partitionBy("transaction_id").orderBy("ingested_at")
    too_late = (F.unix_micros("ingested_at") > F.lag(_closes(lateness_micros)).over(arrivals)).cast("int")
    kept = messages.withColumn("late", F.coalesce(too_late, F.lit(0))).withColumn("late", F.sum("late").over(arrivals)).where("late = 0")
    return txn.latest_transactions(kept)


def daily_type_totals(current: DataFrame) -> DataFrame:
    """Transactions and total amount per UTC booking day and normalised type."""
    return (
        current.select(utc_day_start("booked_at").alias("window_start"), normalise("type").alias("type"), "amount")
        .groupBy("window_start", "type")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


class DailyWindows:
    """Daily per-type totals from a message stream, emitting each day once it can no longer change.

    The stream's progress is the latest arrival seen; a day is final when that passes the
    day's end plus the allowed lateness, and is emitted once, keyed by the micro-batch that
    closed it. Messages come in order of arrival.

    A batch stores the message that counts for each transaction it leaves open or closes.
    The next one takes up the open ones together with its own messages, and leaves out
    transactions that were counted in a day that has closed. So a batch works on new and
    open messages; of all older ones it reads the ids only.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_micros: int = LATE_WINDOW_MICROS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.counted = VersionedTable(spark, f"{self.root}/counted")
        self.output_path = f"{self.root}/windows"
        self.lateness = lateness_micros

    def emitted(self, except_batch: int | None = None) -> DataFrame:
        """Windows emitted so far (leaving out those closed by `except_batch`, when it is being redone)."""
        try:
            out = self.spark.read.schema(WINDOW_SCHEMA + ", closed_by int").parquet(self.output_path)
        except AnalysisException:
            return self.spark.createDataFrame([], WINDOW_SCHEMA)
        if except_batch is not None:
            out = out.where(F.col("closed_by") != F.lit(except_batch))
        return out.drop("closed_by")

    def _stored(self, before: int | None = None) -> list[str]:
        """Where earlier batches stored their messages, in order; of a batch that was redone, the last version."""
        log = sorted((r["version"], int(r["applied"]), r["path"]) for r in self.counted.log().collect())
        paths = {batch: path for _, batch, path in log if before is None or batch < before}
        return [paths[batch] for batch in sorted(paths)]

    def _read(self, paths: list[str]) -> DataFrame:
        schema = TRANSACTION_SCHEMA + ", closed boolean"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _emit(self, batch_id: int, final: DataFrame) -> None:
        done = self.emitted(except_batch=batch_id).select("window_start").distinct()
        ready = daily_type_totals(final).join(done, "window_start", "left_anti")
        ready.write.mode("overwrite").parquet(f"{self.output_path}/closed_by={batch_id}")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        progress = batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        if progress is None:
            return
        stored = self._stored(before=batch_id)
        waiting = self._read(stored[-1:]).where("NOT closed").drop("closed")
        settled = self._read(stored).where("closed").select("transaction_id")
        messages = waiting.unionByName(accepted(batch.select(*TRANSACTION_COLUMNS), self.lateness))
        # Ids grow with the stream, so they are never broadcast; all later steps keep this partitioning.
        messages = messages.join(settled.hint("merge"), "transaction_id", "left_anti")
        current = final_messages(one_per_arrival(messages), self.lateness)
        kept = self.counted.commit(current.withColumn("closed", _closes(self.lateness) < F.lit(progress)), str(batch_id))
        self._emit(batch_id, kept.where("closed"))

    def query(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self._apply).trigger(availableNow=True).start()

    def close(self) -> DataFrame:
        """At the end of the input every day is final: emit the rest and return all emitted windows."""
        self._emit(-1, self._read(self._stored()[-1:]).where("NOT closed"))
        return self.emitted()


def _latest_change(rows: DataFrame) -> DataFrame:
    """Per customer, the dimension row written by the latest micro-batch."""
    payload = [c for c in rows.columns if c not in (dims.KEY, "_batch")]
    latest = F.max(F.struct("_batch", *[F.col(c) for c in payload])).alias("_last")
    return rows.groupBy(dims.KEY).agg(latest).select(dims.KEY, *[F.col(f"_last.{c}").alias(c) for c in ["_batch", *payload]])


SNAPSHOT_STATE_SCHEMA = (
    "customer_id bigint, snapshot_date date, "
    "hi struct<t:bigint,age:int,job:string,marital:string,education:string,balance:int>, "
    "lo struct<t:bigint,age:int,job:string,marital:string,education:string,balance:int>"
)
DIMENSION_CHANGE_SCHEMA = (
    "customer_id bigint, _batch bigint, _present boolean, age int, job string, marital string, education string, "
    "balance int, first_snapshot_date date, last_snapshot_date date"
)


class SnapshotUpserts:
    """The cumulative Type 1 customer dimension kept current from a snapshot row stream.

    Rows without a key go to the quarantine. Keyed rows are folded into a
    per (customer, date) state that resolves late and corrected rows exactly
    as a batch resolution would. Each micro-batch then recomputes the
    dimension rows of the customers it touched, from their state only, and
    upserts them by customer_id; a customer left with no resolved snapshot
    is marked removed. State and dimension are keyed tables (a compacted
    base plus per-batch deltas), so a batch writes only what it changed and
    a replayed batch changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = KeyedTable(spark, f"{self.root}/state", dims.reduce_snapshot_states, SNAPSHOT_STATE_SCHEMA, compact_every)
        self.changes = KeyedTable(spark, f"{self.root}/dimension", _latest_change, DIMENSION_CHANGE_SCHEMA, compact_every)
        self.quarantine_path = f"{self.root}/quarantine"

    def dimension(self) -> DataFrame:
        """The current dimension: one row per customer seen in any resolved snapshot."""
        return self.changes.read().where(F.col("_present")).select(*dims.UPSERT_COLUMNS)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col(dims.KEY).isNull()).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
        self.state.write_batch(dims.snapshot_state(batch), batch_id)
        touched = batch.where(F.col(dims.KEY).isNotNull()).select(dims.KEY).distinct()
        state = self.state.read(upto=batch_id).join(touched, dims.KEY, "left_semi")
        rows = dims.latest_per_customer(dims.resolved_from_state(state))
        changes = touched.join(rows, dims.KEY, "left").select(
            dims.KEY, F.lit(batch_id).cast("bigint").alias("_batch"),
            F.col("last_snapshot_date").isNotNull().alias("_present"),
            *[c for c in dims.UPSERT_COLUMNS if c != dims.KEY],
        )
        self.changes.write_batch(changes, batch_id)

    def query(self, rows: DataFrame, checkpoint: str) -> StreamingQuery:
        return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self._apply).trigger(availableNow=True).start()
