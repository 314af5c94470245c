"""Templated staging and day backfills over hand-written log folders."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException

from riverbed import schemas
from riverbed.operators.load import Warehouse
from riverbed.plans import staging
from riverbed.session import work_dir


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


# Made-up play-log rows, one file per day.
def _day_file(root, day, users):
    rel = f"log_data/{day[:4]}/{day[5:7]}/{day}-events-0000.json"
    path = os.path.join(_local(root), rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for u in users:
            fh.write(json.dumps({"userId": u, "ts": 1733011200000, "page": "NextSong"}) + "\n")


def test_render_key():
    assert staging.render_key(staging.LOG_KEY_TEMPLATE, dt.date(2024, 12, 5)) == \
        "log_data/2024/12/2024-12-05"


def test_stage_for_day_replaces_rows(spark):
    root = work_dir(spark, "stage_day_test")
    _day_file(root, "2024-12-05", ["a", "b"])
    _day_file(root, "2024-12-06", ["c"])
    wh = Warehouse(spark, work_dir(spark, "stage_day_wh"))
    wh.reset({"staging_events": schemas.STAGING_EVENTS})
    first = staging.stage_events_for_day(wh, root, dt.date(2024, 12, 5))
    assert sorted(r.userId for r in first.collect()) == ["a", "b"]
    again = staging.stage_events_for_day(wh, root, dt.date(2024, 12, 5))
    assert sorted(r.userId for r in again.collect()) == ["a", "b"]
    other = staging.stage_events_for_day(wh, root, dt.date(2024, 12, 6))
    assert [r.userId for r in other.collect()] == ["c"]
    spark.sql("USE default")


def test_backfill_touches_only_its_days(spark):
    root = work_dir(spark, "backfill_test")
    for day, users in [("2024-12-01", ["a"]), ("2024-12-02", ["b", "b"]), ("2024-12-03", ["c"])]:
        _day_file(root, day, users)
    table = f"{work_dir(spark, 'backfill_table')}/events"
    staging.load_partitioned(staging.read_log_days_all(spark, root), table)
    # The second day's file is re-exported with one more row; the third day's
    # file changes too, but lies outside the backfilled range.
    _day_file(root, "2024-12-02", ["b", "b", "d"])
    _day_file(root, "2024-12-03", ["c", "e"])
    staging.backfill_days(spark, root, table, dt.date(2024, 12, 2), dt.date(2024, 12, 2))
    counts = {r.file_date.isoformat(): r.rows for r in staging.day_counts(spark, table).collect()}
    assert counts == {"2024-12-01": 1, "2024-12-02": 3, "2024-12-03": 1}


def test_backfill_clears_an_emptied_day_and_needs_its_folder(spark):
    root = work_dir(spark, "backfill_empty")
    for day, users in [("2024-12-01", ["a"]), ("2024-12-02", ["b"])]:
        _day_file(root, day, users)
    table = f"{work_dir(spark, 'backfill_empty_table')}/events"
    staging.load_partitioned(staging.read_log_days_all(spark, root), table)
    _day_file(root, "2024-12-02", [])
    staging.backfill_days(spark, root, table, dt.date(2024, 12, 2), dt.date(2024, 12, 3))
    counts = {r.file_date.isoformat(): r.rows for r in staging.day_counts(spark, table).collect()}
    assert counts == {"2024-12-01": 1}
    with pytest.raises(AnalysisException):
        staging.backfill_days(spark, f"{root}/elsewhere", table, dt.date(2024, 12, 1), dt.date(2024, 12, 1))
    assert staging.day_counts(spark, table).count() == 1
