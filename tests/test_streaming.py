"""Streams over hand-written landing files: once-only ingestion across
restarts, late rows within the bound, idempotent keyed merges."""

import json
import os
import time

from pyspark.sql.types import StructType

from riverbed import schemas
from riverbed.session import work_dir
from riverbed.streaming import jobs
from riverbed.streaming.ingest import file_stream, ingest_files, run_available


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def _log_file(landing, day, rows, mtime):
    rel = f"log_data/{day[:4]}/{day[5:7]}/{day}-events.json"
    path = os.path.join(_local(landing), rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")
    os.utime(path, (mtime, mtime))


# Made-up play-log rows for the stream tests.
def _row(user, ts, page="NextSong", level="free", item=0):
    return {"userId": user, "ts": ts, "page": page, "level": level, "itemInSession": item,
            "sessionId": 1, "auth": "Logged In", "firstName": "F" + user, "status": 200}


HOUR = 3_600_000
T0 = 1_733_011_200_000  # 2024-12-01 00:00 UTC


def test_ingest_reads_each_file_once_across_restarts(spark):
    base = work_dir(spark, "ingest_test")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    _log_file(landing, "2024-12-01", [_row("1", T0), _row("1", T0)], 1_700_000_000)
    assert jobs.ingest_log_files(spark, landing, out, ckpt).count() == 2
    assert jobs.ingest_log_files(spark, landing, out, ckpt).count() == 2
    _log_file(landing, "2024-12-02", [_row("2", T0 + 24 * HOUR)], 1_700_000_100)
    df = jobs.ingest_log_files(spark, landing, out, ckpt)
    assert df.count() == 3
    assert set(r.src_file for r in df.collect()) == {"log_data/2024/12/2024-12-01-events.json",
                                                     "log_data/2024/12/2024-12-02-events.json"}


def test_hourly_stream_counts_late_rows_within_bound(spark):
    base = work_dir(spark, "hourly_test")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    _log_file(landing, "2024-12-01", [_row("1", T0 + 5), _row("2", T0 + HOUR + 5)], 1_700_000_000)
    jobs.hourly_plays_stream(spark, landing, out, ckpt)
    # Three days later a late play for the first hour arrives, then a play
    # five days later that moves the watermark past both hours.
    _log_file(landing, "2024-12-04", [_row("3", T0 + 10), _row("3", T0 + 72 * HOUR)], 1_700_000_100)
    jobs.hourly_plays_stream(spark, landing, out, ckpt)
    _log_file(landing, "2024-12-09", [_row("4", T0 + 200 * HOUR, page="Home")], 1_700_000_200)
    jobs.hourly_plays_stream(spark, landing, out, ckpt)
    _log_file(landing, "2024-12-10", [_row("4", T0 + 201 * HOUR, page="Home")], 1_700_000_300)
    got = {r.window_start.hour + 24 * (r.window_start.day - 1): r.plays
           for r in jobs.hourly_plays_stream(spark, landing, out, ckpt).collect()}
    assert got == {0: 2, 1: 1, 72: 1}


def test_users_merge_stream_matches_batch(spark):
    base = work_dir(spark, "users_stream_test")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    _log_file(landing, "2024-12-02", [_row("1", T0 + 50, level="paid"), _row("2", T0)], 1_700_000_000)
    jobs.users_latest_stream(spark, landing, out, ckpt)
    # A late file with an older row must not replace the stored newer one.
    _log_file(landing, "2024-12-01", [_row("1", T0 + 10, level="free")], 1_700_000_100)
    got = jobs.users_latest_stream(spark, landing, out, ckpt)
    assert {r.user_id: (r.level, r.events) for r in got.collect()} == {"1": ("paid", 2), "2": ("free", 1)}


def test_a_late_file_with_an_old_timestamp_is_ingested(spark):
    root, out = work_dir(spark, "old_file"), work_dir(spark, "old_file_out")
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(local, exist_ok=True)
    now = time.time()
    for name, age in (("new", 0), ("old", 30 * 86_400)):
        with open(f"{local}/{name}.json", "w", encoding="utf-8") as fh:
            fh.write('{"v": "%s"}\n' % name)
        os.utime(f"{local}/{name}.json", (now - age, now - age))
        ingest_files(spark, root, "*.json", StructType.fromDDL("v string"), f"{out}/table", f"{out}/checkpoint")
    assert sorted(r.v for r in spark.read.parquet(f"{out}/table").collect()) == ["new", "old"]


def test_small_sensor_files_share_a_batch(spark):
    """Made-up readings: the number of batches follows the size of the landing files, not their number."""
    base = work_dir(spark, "reading_batches")
    landing, local = f"{base}/landing", _local(f"{base}/landing")
    customers = spark.createDataFrame([("Ann", "ann@x", "555", None, "S1", 1, 1, 5, None, None)], schemas.CUSTOMER)
    os.makedirs(local)
    for wave, batches in ((0, 1), (1, 2)):
        for i in range(12):
            with open(f"{local}/{wave}-{i:02d}.json", "w", encoding="utf-8") as fh:
                fh.write(json.dumps({"user": "ann@x", "timestamp": i, "x": 0.5, "y": 0.0, "z": 0.0}) + "\n")
                fh.write(json.dumps({"sensorreadingtime": i, "serialnumber": "S1", "distancefromobject": 7}) + "\n")
        for job in (jobs.trusted_readings_stream, jobs.trusted_device_stream):
            own = f"{base}/{job.__name__}"
            got = job(spark, landing, "*.json", customers, f"{own}/out", f"{own}/ckpt", max_bytes_per_trigger=2**20)
            assert got.count() == 12 * (wave + 1)
            assert len([f for f in os.listdir(_local(f"{own}/ckpt/commits")) if f.isdigit()]) == batches


def test_a_folder_of_many_files_is_listed_without_a_spark_job(spark):
    """Made-up files; those of other kinds of names, such as a writer's marker, are passed over."""
    root = work_dir(spark, "many_files")
    os.makedirs(_local(root))
    for name in (*(f"{i:02d}.json" for i in range(40)), "_SUCCESS"):
        with open(f"{_local(root)}/{name}", "w", encoding="utf-8") as fh:
            fh.write('{"v": "%s"}\n' % name)
    spark.sparkContext.setJobGroup("many_files", "open a folder")
    try:
        stream = file_stream(spark, root, "", StructType.fromDDL("v string"))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("many_files")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    run_available(stream.writeStream.format("parquet").option("path", f"{root}-out/table"), f"{root}-out/checkpoint")
    assert spark.read.parquet(f"{root}-out/table").distinct().count() == 40
