"""Customer dimensions from monthly snapshots: Type 1, Type 2 and point-in-time views.

A resolved snapshot S(d) holds one row per customer for date d: rows with a
key, text normalised, only the latest arrival per (customer, date) counted,
and customers whose latest rows still disagree left out. Every operator
below works on resolved snapshots of all dates at once.

History intervals are [start_date, end_date); the open version has a NULL
end_date and is_current true.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import normalise
from strata.functions.time import utc_midnight
from strata.schema import FILL_VALUE, RECORD_COLUMNS, SNAPSHOT_ATTRIBUTES, SNAPSHOT_FILL, SNAPSHOT_TEXT

KEY = "customer_id"
HISTORY_COLUMNS: tuple[str, ...] = (KEY, *SNAPSHOT_ATTRIBUTES, "start_date", "end_date", "is_current")


def normalise_snapshot_text(df: DataFrame) -> DataFrame:
    """Strip U+0020 and lower-case the text attributes, then fill NULL job and education."""
    out = {c: normalise(c) for c in SNAPSHOT_TEXT}
    for c in SNAPSHOT_FILL:
        out[c] = F.coalesce(out[c], F.lit(FILL_VALUE))
    return df.withColumns(out)


def attributes_equal(left: str, right: str, attrs: Sequence[str] = SNAPSHOT_ATTRIBUTES) -> Column:
    """NULL-safe equality of every attribute between two prefixed column sets."""
    cond = F.lit(True)
    for a in attrs:
        cond = cond & F.col(f"{left}{a}").eqNullSafe(F.col(f"{right}{a}"))
    return cond


def snapshot_state(raw: DataFrame) -> DataFrame:
    """Per (customer, date): the largest and smallest attribute tuple among the latest arrivals.

    `hi` is the max of (arrival, attributes) and `lo` the min of (-arrival,
    attributes), so both pick rows of the latest arrival. States of two sets
    of rows merge with `merge_snapshot_states`, which lets late and
    corrected rows be folded in batch by batch.
    """
    attrs = [F.col(a) for a in SNAPSHOT_ATTRIBUTES]
    keyed = normalise_snapshot_text(raw.where(F.col(KEY).isNotNull()))
    return keyed.groupBy(KEY, "snapshot_date").agg(
        F.max(F.struct(F.unix_micros("ingested_at").alias("t"), *attrs)).alias("hi"),
        F.min(F.struct((-F.unix_micros("ingested_at")).alias("t"), *attrs)).alias("lo"),
    )


def reduce_snapshot_states(states: DataFrame) -> DataFrame:
    """One state row per (customer, date) from any number of partial states; associative, commutative, idempotent."""
    return states.groupBy(KEY, "snapshot_date").agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def merge_snapshot_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two snapshot states."""
    cols = [KEY, "snapshot_date", "hi", "lo"]
    return reduce_snapshot_states(a.select(*cols).unionByName(b.select(*cols)))


def resolved_from_state(state: DataFrame) -> DataFrame:
    """S(d) rows from a snapshot state: customers whose latest rows agree."""
    agreed = F.lit(True)
    for a in SNAPSHOT_ATTRIBUTES:
        agreed = agreed & F.col(f"hi.{a}").eqNullSafe(F.col(f"lo.{a}"))
    return state.where(agreed).select(KEY, "snapshot_date", *[F.col(f"hi.{a}").alias(a) for a in SNAPSHOT_ATTRIBUTES])


def resolve_snapshots(raw: DataFrame) -> DataFrame:
    """S(d) for every snapshot date: (customer_id, snapshot_date, age, job, marital, education, balance).

    One aggregate per (customer, date): the largest and the smallest attribute
    tuple among the rows with the latest arrival. They are equal exactly when
    those rows agree; otherwise the customer is left out of that date.
    """
    return resolved_from_state(snapshot_state(raw))


def snapshot_quarantine(raw: DataFrame) -> DataFrame:
    """Snapshot rows that cannot be used, with a reason per row.

    'null_key' for a missing key; within (customer, date), 'superseded' for
    rows older than the latest arrival; among the latest rows, 'conflict' for
    all of them when they disagree, else 'duplicate' for all but one.

    Output rows carry only the key, date, arrival and reason, so rows of one
    arrival are counted rather than numbered: rows are first aggregated per
    (customer, date, arrival), compared with the latest arrival of their
    (customer, date) on those aggregates, and re-expanded to one output row
    per input row. A heavily repeated key is reduced on the map side and
    never sorted in one task.
    """
    attrs = F.struct(*[F.col(a) for a in SNAPSHOT_ATTRIBUTES])
    norm = normalise_snapshot_text(raw.where(F.col(KEY).isNotNull()))
    arrivals = norm.groupBy(KEY, "snapshot_date", "ingested_at").agg(
        F.count(F.lit(1)).alias("_n"), F.max(attrs).alias("_hi"), F.min(attrs).alias("_lo")
    )
    latest = arrivals.groupBy(KEY, "snapshot_date").agg(F.max("ingested_at").alias("_latest_at"))
    joined = arrivals.join(latest, [KEY, "snapshot_date"])
    is_latest = F.col("ingested_at") == F.col("_latest_at")
    agreed = F.lit(True)
    for a in SNAPSHOT_ATTRIBUTES:
        agreed = agreed & F.col(f"_hi.{a}").eqNullSafe(F.col(f"_lo.{a}"))
    reason = F.when(~is_latest, F.lit("superseded")).when(~agreed, F.lit("conflict")).otherwise(F.lit("duplicate"))
    copies = F.when(~is_latest | ~agreed, F.col("_n")).otherwise(F.col("_n") - 1)
    keyed = (
        joined.select(KEY, "snapshot_date", "ingested_at", reason.alias("reason"), copies.alias("_copies"))
        .where(F.col("_copies") > 0)
        .select(KEY, "snapshot_date", "ingested_at", "reason", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_i"))
    )
    nulls = raw.where(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key"))
    cols = [KEY, "snapshot_date", "ingested_at", "reason"]
    return keyed.select(*cols).unionByName(nulls.select(*cols))


def _one_row(df: DataFrame) -> DataFrame:
    """Mark a one-row global aggregate for broadcast; its size is fixed at one row."""
    return F.broadcast(df)


def at_extreme_date(raw: DataFrame, latest: bool) -> DataFrame:
    """Resolved rows of the latest (or earliest) snapshot date of the raw table.

    The date is looked up first, so only that date's rows are read and resolved.
    """
    date = raw.agg((F.max if latest else F.min)("snapshot_date")).first()[0]
    return resolve_snapshots(raw.where(F.col("snapshot_date") == F.lit(date)))


def scd1(snapshot: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Type 1 rows by full replacement: key, attributes and the load time as updated_at."""
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return snapshot.select(KEY, *SNAPSHOT_ATTRIBUTES, stamp.alias("updated_at"))


def scd2_initial(snapshot: DataFrame) -> DataFrame:
    """One open version per customer, starting at midnight UTC of its snapshot date."""
    return snapshot.select(
        KEY,
        *SNAPSHOT_ATTRIBUTES,
        utc_midnight("snapshot_date").alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
        F.lit(True).alias("is_current"),
    )


def scd2_merge(history: DataFrame, snapshot: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge one resolved snapshot into a Type 2 history at `as_of`.

    New customers open a version; changed customers (NULL-safe comparison)
    close theirs at `as_of` and open a new one; unchanged and absent
    customers keep their open version; closed versions pass through. A
    snapshot at or before the start of any current version fails the job
    when it runs. One full outer join of the open versions with the
    snapshot, each joined row yielding one or two versions.
    """
    t = F.lit(as_of).cast("timestamp")
    closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    current = history.where(F.col("is_current")).select(*[F.col(c).alias(f"h_{c}") for c in HISTORY_COLUMNS])
    incoming = snapshot.select(F.col(KEY).alias(f"s_{KEY}"), *[F.col(a).alias(f"s_{a}") for a in SNAPSHOT_ATTRIBUTES])
    newest = _one_row(current.agg(F.max("h_start_date").alias("_newest")))
    joined = current.join(incoming, current[f"h_{KEY}"] == incoming[f"s_{KEY}"], "full_outer").crossJoin(newest)

    has_h = F.col(f"h_{KEY}").isNotNull()
    has_s = F.col(f"s_{KEY}").isNotNull()
    same = attributes_equal("h_", "s_")
    changed = has_h & has_s & ~same
    too_early = has_s & F.coalesce(F.col("_newest") >= t, F.lit(False))

    def version(prefix: str, start: Column, end: Column, is_current: Column) -> Column:
        return F.struct(
            F.coalesce(F.col(f"h_{KEY}"), F.col(f"s_{KEY}")).alias(KEY),
            *[F.col(f"{prefix}{a}").alias(a) for a in SNAPSHOT_ATTRIBUTES],
            start.alias("start_date"),
            end.alias("end_date"),
            is_current.alias("is_current"),
        )

    null_ts = F.lit(None).cast("timestamp")
    kept = version("h_", F.col("h_start_date"), F.col("h_end_date"), F.col("h_is_current"))
    closing = version("h_", F.col("h_start_date"), t, F.lit(False))
    opening = version("s_", t, null_ts, F.lit(True))
    versions = (
        F.when(too_early, F.raise_error(F.lit("snapshot is dated at or before the start of a current version")))
        .when(~has_h, F.array(opening))
        .when(changed, F.array(closing, opening))
        .otherwise(F.array(kept))
    )
    merged = joined.select(F.explode(versions).alias("v")).select("v.*")
    return merged.unionByName(closed)


def build_history(snapshots: DataFrame) -> DataFrame:
    """The whole Type 2 history from resolved snapshots of every date, in one pass.

    Equivalent to merging the snapshots one by one in date order: per
    customer, a version starts on the first date and whenever the attributes
    differ from the customer's previous present snapshot; it ends where the
    next version starts. One shuffle by customer; each partition holds at most
    one row per customer and date.
    """
    per_customer = Window.partitionBy(KEY).orderBy("snapshot_date")
    prev = snapshots.select(
        "*", *[F.lag(a).over(per_customer).alias(f"p_{a}") for a in SNAPSHOT_ATTRIBUTES],
        F.lag("snapshot_date").over(per_customer).alias("p_date"),
    )
    starts = prev.where(F.col("p_date").isNull() | ~attributes_equal("", "p_"))
    versions = starts.select(KEY, *SNAPSHOT_ATTRIBUTES, utc_midnight("snapshot_date").alias("start_date"))
    next_start = F.lead("start_date").over(Window.partitionBy(KEY).orderBy("start_date"))
    return versions.select(
        KEY, *SNAPSHOT_ATTRIBUTES, "start_date", next_start.alias("end_date"),
    ).withColumn("is_current", F.col("end_date").isNull())


def latest_per_customer(snapshots: DataFrame) -> DataFrame:
    """Cumulative Type 1 rows: attributes of each customer's latest snapshot, first and last dates.

    A single aggregate, so applying snapshots in any order, or one twice,
    gives the same rows.
    """
    latest = F.max(F.struct("snapshot_date", *[F.col(a) for a in SNAPSHOT_ATTRIBUTES])).alias("last")
    return snapshots.groupBy(KEY).agg(latest, F.min("snapshot_date").alias("first_snapshot_date")).select(
        KEY,
        *[F.col(f"last.{a}").alias(a) for a in SNAPSHOT_ATTRIBUTES],
        "first_snapshot_date",
        F.col("last.snapshot_date").alias("last_snapshot_date"),
    )


UPSERT_COLUMNS: tuple[str, ...] = (KEY, *SNAPSHOT_ATTRIBUTES, "first_snapshot_date", "last_snapshot_date")


def upsert_latest(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert resolved snapshot rows into a cumulative Type 1 dimension by customer_id.

    The merge is associative and commutative: the later last_snapshot_date
    wins and the earlier first_snapshot_date is kept. For equal dates the
    given snapshot wins over the stored row, as it holds later corrections.
    """
    updates = snapshots.select(
        KEY, *SNAPSHOT_ATTRIBUTES, F.col("snapshot_date").alias("first_snapshot_date"), F.col("snapshot_date").alias("last_snapshot_date"),
        F.lit(1).alias("_given"),
    )
    both = dimension.select(*UPSERT_COLUMNS, F.lit(0).alias("_given")).unionByName(updates)
    latest = F.max(F.struct("last_snapshot_date", "_given", *[F.col(a) for a in SNAPSHOT_ATTRIBUTES])).alias("last")
    return both.groupBy(KEY).agg(latest, F.min("first_snapshot_date").alias("first_snapshot_date")).select(
        KEY, *[F.col(f"last.{a}").alias(a) for a in SNAPSHOT_ATTRIBUTES], "first_snapshot_date",
        F.col("last.last_snapshot_date").alias("last_snapshot_date"),
    )


def as_of(snapshots: DataFrame, instant: dt.datetime) -> DataFrame:
    """Each customer's attributes at `instant`: its latest snapshot dated (midnight UTC) at or before it."""
    t = F.lit(instant).cast("timestamp")
    upto = snapshots.where(utc_midnight("snapshot_date") <= t)
    latest = F.max(F.struct("snapshot_date", *[F.col(a) for a in SNAPSHOT_ATTRIBUTES])).alias("last")
    return upto.groupBy(KEY).agg(latest).select(
        KEY, *[F.col(f"last.{a}").alias(a) for a in SNAPSHOT_ATTRIBUTES], F.col("last.snapshot_date").alias("snapshot_date")
    )


def snapshot_diff(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """Per snapshot date but the first: new, changed, unchanged and absent customers against the previous date.

    The previous date is the previous snapshot_date of the raw table. One
    window per customer over their own dates gives, for each resolved row,
    the customer's previous and next dates and previous attributes; set
    against the table's calendar of dates, each row adds to the counts of its
    own date (new, changed or unchanged) and, when the customer is missing
    from the next table date, to that date's absent count. No self-join.
    """
    by_date = Window.orderBy("snapshot_date")
    calendar = raw.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(by_date).alias("_table_prev"),
        F.lead("snapshot_date").over(by_date).alias("_table_next"),
    )
    per_customer = Window.partitionBy(KEY).orderBy("snapshot_date")
    marked = snapshots.select(
        "*",
        F.lag("snapshot_date").over(per_customer).alias("_own_prev"),
        F.lead("snapshot_date").over(per_customer).alias("_own_next"),
        *[F.lag(a).over(per_customer).alias(f"p_{a}") for a in SNAPSHOT_ATTRIBUTES],
    ).join(calendar, "snapshot_date")
    compared = F.col("_table_prev").isNotNull()
    was_there = compared & F.coalesce(F.col("_own_prev") == F.col("_table_prev"), F.lit(False))
    same = attributes_equal("", "p_")
    leaves = F.col("_table_next").isNotNull() & ~F.coalesce(F.col("_own_next") == F.col("_table_next"), F.lit(False))
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")

    def contribution(date: Column, new: Column, changed: Column, unchanged: Column, absent: Column) -> Column:
        return F.struct(date.alias("d"), new.alias("n"), changed.alias("c"), unchanged.alias("u"), absent.alias("a"))

    here = contribution(
        F.col("snapshot_date"),
        F.when(compared & ~was_there, one).otherwise(zero),
        F.when(was_there & ~same, one).otherwise(zero),
        F.when(was_there & same, one).otherwise(zero),
        zero,
    )
    gone = contribution(F.col("_table_next"), zero, zero, zero, F.when(leaves, one).otherwise(zero))
    parts = marked.select(F.explode(F.array(here, gone)).alias("x")).select("x.*").where(F.col("d").isNotNull())
    counts = parts.groupBy("d").agg(
        F.sum("n").alias("new_keys"), F.sum("c").alias("changed_keys"),
        F.sum("u").alias("unchanged_keys"), F.sum("a").alias("absent_keys"),
    )
    # Every date but the first appears, even when no customer is resolved on either side.
    later = calendar.where(F.col("_table_prev").isNotNull()).select("snapshot_date")
    return later.join(counts, later["snapshot_date"] == counts["d"], "left").select(
        "snapshot_date",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("new_keys", "changed_keys", "unchanged_keys", "absent_keys")],
    )


def departures(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """Customers present in a resolved snapshot and missing from the next snapshot date, with their last attributes.

    One row per departure: customer_id, the five attributes and
    last_snapshot_date from the snapshot they were last in, and left_on,
    the next snapshot date of the table. A customer who returns later and
    leaves again appears once per departure.
    """
    by_date = Window.orderBy("snapshot_date")
    calendar = raw.select("snapshot_date").distinct().select(
        "snapshot_date", F.lead("snapshot_date").over(by_date).alias("left_on")
    )
    own_next = F.lead("snapshot_date").over(Window.partitionBy(KEY).orderBy("snapshot_date"))
    marked = snapshots.select("*", own_next.alias("_own_next")).join(calendar, "snapshot_date")
    gone = F.col("left_on").isNotNull() & ~F.coalesce(F.col("_own_next") == F.col("left_on"), F.lit(False))
    return marked.where(gone).select(KEY, *SNAPSHOT_ATTRIBUTES, F.col("snapshot_date").alias("last_snapshot_date"), "left_on")


def balance_changes(snapshots: DataFrame) -> DataFrame:
    """Each customer's balance per snapshot with the previous snapshot's date, balance and the change."""
    w = Window.partitionBy(KEY).orderBy("snapshot_date")
    prev_balance = F.lag("balance").over(w)
    return snapshots.select(
        KEY,
        "snapshot_date",
        "balance",
        F.lag("snapshot_date").over(w).alias("previous_snapshot_date"),
        prev_balance.alias("previous_balance"),
        (F.col("balance").cast("bigint") - prev_balance.cast("bigint")).alias("balance_change"),
    )


def with_surrogate_key(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, name: str = "customer_key", chunk: int = 4096) -> DataFrame:
    """Give keyless rows a repeatable, unique key: a content hash plus an occurrence number.

    The hash is SHA-256 of the row as JSON with NULLs written out, so NULL
    differs from every value and column position counts. Identical rows are
    counted with a partial aggregate and re-expanded with their occurrence
    numbers. A row repeated more than `chunk` times is split into chunks that
    are spread over tasks before expanding, so it is never numbered inside
    one task; only those rows' chunks are reshuffled.
    """
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    small = groups.where(F.col("_copies") <= chunk).select(
        *columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_occurrence")
    )
    chunks = groups.where(F.col("_copies") > chunk).select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(chunk)).cast("int"))).alias("_chunk")
    ).repartition("_chunk", *columns)
    first = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * F.lit(chunk))
    large = chunks.select(*columns, F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))).alias("_occurrence"))
    numbered = small.unionByName(large)
    key = F.concat_ws("-", content, F.col("_occurrence").cast("string"))
    return numbered.select(key.alias(name), *columns)


def upsert_schema() -> str:
    """Schema of the cumulative Type 1 dimension, for starting from an empty table."""
    return (
        "customer_id bigint, age int, job string, marital string, education string, balance int, "
        "first_snapshot_date date, last_snapshot_date date"
    )
