"""Streaming jobs over small made-up streams, stopped and restarted between waves of files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata.operators import  transactions as txn
from strata.schema import LANDED_COLUMNS
from strata.streaming import upserts

UTC = dt.timezone.utc


def land(df, landing, name, scratch):
    """Write `df` as one Parquet file named `name` into the landing folder."""
    tmp = os.path.join(scratch, f"tmp-{name}")
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(landing, f"{name}.parquet"))


@pytest.fixture()
def landed(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/contact_records.parquet").select(*LANDED_COLUMNS)


def test_keyed_table_replay_and_compaction(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/transactions.parquet")
    table = upserts.transaction_table(spark, str(tmp_path / "t"), compact_every=2)
    parts = messages.randomSplit([0.3, 0.3, 0.4], seed=1)
    for i, part in enumerate(parts):
        table.write_batch(part, i)
    # Batch 1 is replayed after a restart; batch 2 arrives again as batch 3.
    table.write_batch(parts[1], 1)
    table.write_batch(parts[2], 3)
    want = txn.latest_transactions(messages)
    got = table.read()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert table.base.head()[0] == 2


def test_a_compacted_table_is_read_without_a_shuffle(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/transactions.parquet")
    table = upserts.transaction_table(spark, str(tmp_path / "t"), compact_every=2)
    for i, part in enumerate(messages.randomSplit([0.5, 0.5], seed=1)):
        table.write_batch(part, i)
    got, want = table.read(), txn.latest_transactions(messages)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
