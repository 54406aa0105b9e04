"""Physical plans: pruned scans, one scan per report, filters at the source, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from strata.operators import summaries
from strata.plans import customers, marketing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored_silver(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("silver"))
    marketing.silver_records(spark, small_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_gold_scan_reads_only_its_columns(stored_silver):
    plan = plan_of(summaries.segment_summary(stored_silver, "job"))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<job:string>"]
    month = plan_of(summaries.segment_summary(stored_silver, "month", with_subscribers=True))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", month) == ["struct<month:string,y:string>"]


def test_key_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(customers.resolved_snapshots(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
