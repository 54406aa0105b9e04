"""The command-line runner finds the jobs and stores a job's result."""

from __future__ import annotations

from strata import __main__ as cli


def test_run_job_and_store_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "job_summary")
    cli.main(["gold_job_summary", small_dir, "--show", "0", "--output", out])
    stored = spark.read.parquet(out)
    assert stored.columns == ["job", "total_customers"]
    assert stored.agg({"total_customers": "sum"}).first()[0] == spark.read.parquet(f"{small_dir}/contact_records.parquet").select(
        "age", "job", "marital", "education", "default_status", "balance", "housing", "loan", "contact", "day",
        "month", "duration", "campaign", "pdays", "previous", "poutcome", "y").distinct().count()
