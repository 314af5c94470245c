"""Warehouse loads, load modes and quality checks."""

import pytest
from pyspark.sql import functions as F

from riverbed import schemas
from riverbed.operators.load import Warehouse
from riverbed.plans import lake, pipelines, pipelines_sql, quality, quality_sql
from riverbed.plans import star
from riverbed.session import work_dir
from conftest import assert_same_rows, duck

CASES = [
    (pipelines.warehouse_load_job, pipelines_sql.WAREHOUSE_LOAD_SQL),
    (pipelines.hourly_refresh_job, pipelines_sql.HOURLY_REFRESH_SQL),
    (pipelines.songplay_dense_ids_job, pipelines_sql.SONGPLAY_DENSE_IDS_SQL),
    (pipelines.dimension_load_modes_job, pipelines_sql.DIMENSION_LOAD_MODES_SQL),
    (pipelines.stage_append_twice_job, pipelines_sql.STAGE_APPEND_TWICE_SQL),
    (pipelines.sql_transform_job, pipelines_sql.SQL_TRANSFORM_SQL),
    (quality.dq_non_empty_gate_job, quality_sql.DQ_NON_EMPTY_GATE_SQL),
    (quality.dq_key_uniqueness_job, quality_sql.DQ_KEY_UNIQUENESS_SQL),
    (quality.dq_column_constraints_job, quality_sql.DQ_COLUMN_CONSTRAINTS_SQL),
    (lake.lakehouse_promotion_job, quality_sql.LAKEHOUSE_PROMOTION_SQL),
    (lake.dq_column_count_rule_job, quality_sql.DQ_COLUMN_COUNT_RULE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
    spark.sql("USE default")


def test_second_refresh_doubles_fact_and_time(spark, odd):
    ev = spark.read.parquet(f"{odd}/log_events.parquet")
    so = spark.read.parquet(f"{odd}/song_files.parquet")
    wh = Warehouse(spark, work_dir(spark, "refresh_twice"))
    wh.reset(pipelines.STAR_TABLES_SCHEDULED)
    first = {r.table_name: r.row_count for r in pipelines.refresh_run(spark, wh, ev, so).collect()}
    second = {r.table_name: r.row_count for r in pipelines.refresh_run(spark, wh, ev, so).collect()}
    for t in ("staging_events", "staging_songs", "users", "songs", "artists"):
        assert second[t] == first[t]
    assert second["songplays"] == 2 * first["songplays"]
    assert second["time"] == 2 * first["time"]
    spark.sql("USE default")


def test_refresh_gate_names_first_empty_table(spark, odd):
    ev = spark.read.parquet(f"{odd}/log_events.parquet").where("page = 'no such page'")
    so = spark.read.parquet(f"{odd}/song_files.parquet")
    wh = Warehouse(spark, work_dir(spark, "refresh_empty"))
    wh.reset(pipelines.STAR_TABLES_SCHEDULED)
    with pytest.raises(quality.EmptyTableError, match="songplays"):
        pipelines.refresh_run(spark, wh, ev, so)
    with pytest.raises(ValueError, match="empty"):
        pipelines.refresh_run(spark, wh, ev, so, gate_tables=[])
    spark.sql("USE default")


def test_unknown_load_mode_leaves_table_untouched(spark, odd):
    songs = star.songs_dim(spark.read.parquet(f"{odd}/song_files.parquet"))
    wh = Warehouse(spark, work_dir(spark, "bad_mode"))
    wh.reset({"songs": schemas.SONGS})
    wh.load_dimension("songs", songs, "append")
    before = wh.count("songs")
    with pytest.raises(ValueError, match="unknown load mode"):
        wh.load_dimension("songs", songs, "upsert")
    assert wh.count("songs") == before
    spark.sql("USE default")


def test_failed_replace_keeps_old_rows(spark, odd):
    songs = star.songs_dim(spark.read.parquet(f"{odd}/song_files.parquet"))
    wh = Warehouse(spark, work_dir(spark, "failed_replace"))
    wh.reset({"songs": schemas.SONGS})
    wh.load_dimension("songs", songs, "truncate-insert")
    before = wh.count("songs")
    broken = songs.withColumn("year", F.raise_error("load failed midway").cast("int"))
    with pytest.raises(Exception):
        wh.load_dimension("songs", broken, "truncate-insert")
    assert wh.count("songs") == before
    spark.sql("USE default")


def test_gate_reports_then_raises(spark):
    full = spark.range(3)
    empty = spark.range(0)
    with pytest.raises(quality.EmptyTableError, match="second"):
        quality.non_empty_gate(spark, [("first", full), ("second", empty), ("third", empty)])
    with pytest.raises(ValueError):
        quality.non_empty_gate(spark, [])


def test_column_constraints_flags_bad_rows(spark, odd):
    rows = {(r.table_name, r.column_name, r.check): r
            for r in quality.dq_column_constraints_job(spark, odd).collect()}
    exp = duck(odd, "SELECT count(*) FILTER (WHERE gender IS NOT NULL AND length(gender) <> 1), "
                    "count(*) FROM log_events")[0]
    r = rows[("log_events", "gender", "char_1")]
    assert (r.violations, r.rows, r.passed) == (exp[0], exp[1], exp[0] == 0)
    nulls = duck(odd, "SELECT count(*) FILTER (WHERE artist_id IS NULL) FROM (" +
                 quality_sql.SONGPLAYS_ALL_SQL + ") q")[0][0]
    assert rows[("songplays_all", "artist_id", "not_null")].violations == nulls


def test_long_names_break_max_256(spark):
    # Made-up catalogue rows: one artist name of 257 characters.
    songs = spark.createDataFrame(
        [("S1", 1, "A1", None, None, "", "x" * 257, "t", 1.0, 0),
         ("S2", 1, "A2", None, None, "", "ok", "t", 1.0, 0)],
        "song_id string, num_songs int, artist_id string, artist_latitude double, "
        "artist_longitude double, artist_location string, artist_name string, title string, "
        "duration double, year int")
    events = spark.createDataFrame([], schemas.STAGING_EVENTS)
    rows = {(r.table_name, r.column_name, r.check): r
            for r in quality.column_constraints(events, songs).collect()}
    assert rows[("artists_dim", "name", "max_256")].violations == 1
    assert rows[("songs_dim", "title", "max_256")].violations == 0


def test_sql_expectations_pass(spark, sf001):
    assert all(r.passed for r in quality.dq_sql_expectations_job(spark, sf001).collect())


def test_second_warehouse_run_gives_same_report(spark, odd):
    ev = spark.read.parquet(f"{odd}/log_events.parquet")
    so = spark.read.parquet(f"{odd}/song_files.parquet")
    wh = Warehouse(spark, work_dir(spark, "warehouse_twice"))
    first = sorted(pipelines.warehouse_run(wh, ev, so).collect())
    second = sorted(pipelines.warehouse_run(wh, ev, so).collect())
    assert first == second
    ids = [r.songplay_id for r in wh.table("songplays").collect()]
    assert sorted(ids) == list(range(len(ids)))
    spark.sql("USE default")
