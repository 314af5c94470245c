"""Plan properties: filters and column pruning reach the scans, lookups read
one bucket, and the hot paths run without Python UDFs or single-partition
shuffles of data rows."""

import uuid

import pytest

from riverbed.plans import keyed, reports, star
from riverbed.session import work_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(star.songplays_all_job(spark, sf001))
    assert "EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "log_events" in line][0]
    assert "auth" not in scan and "registration" not in scan and "method" not in scan


@pytest.mark.parametrize("job", [reports.plays_per_hour_job, reports.top_songs_daily_job,
                                 reports.session_summary_job, reports.sessionize_by_gap_job,
                                 reports.user_level_history_job])
def test_no_python_udf_or_single_partition_shuffle(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_dense_ids_gather_only_range_sizes(spark, sf001):
    df = star.songplays_matched_job(spark, sf001)
    df.collect()
    lines = _plan(df).splitlines()
    gathered = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathered and all("keys=[_part" in g for g in gathered)


def test_keyed_lookup_reads_one_bucket(spark, sf001):
    old = spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        db = f"keyed_plan_{uuid.uuid4().hex[:8]}"
        wd = work_dir(spark, "keyed_plan")
        keyed.use_namespace(spark, db, f"{wd}/_catalog")
        table = keyed.keyed_tables(spark, wd, db)["songs_by_session_id"]
        typed = keyed.type_rows(spark.read.parquet(f"{sf001}/event_csv_lines.parquet"), f"{wd}/typed")
        stored = table.upsert(keyed.songs_by_session_rows(typed))
        lookup = keyed.lookup_session_item(keyed.songs_by_session_view(stored), 101, 2)
        plan = _plan(lookup)
        assert f"SelectedBucketsCount: 1 out of {table.buckets}" in plan
    finally:
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", old)
        spark.sql("USE default")
