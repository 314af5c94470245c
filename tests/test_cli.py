"""The command-line runner lists jobs and stores a job's result."""

from riverbed.__main__ import jobs, run
from riverbed.session import work_dir


def test_jobs_are_listed():
    names = jobs()
    assert {"songplays_all", "lakehouse_promotion", "keyed_tables_build", "dq_non_empty_gate"} <= set(names)


def test_run_stores_the_result(spark, odd):
    out = f"{work_dir(spark, 'cli')}/plays_per_hour"
    run("plays_per_hour", odd, out, spark)
    stored = spark.read.parquet(out)
    assert stored.columns == ["hour_start", "plays", "listeners", "sessions", "paid_plays"]
    assert stored.count() > 0
