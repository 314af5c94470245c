"""End-to-end loads of the star schema: the script-style warehouse run, the
scheduled hourly refresh, and the load-mode building blocks they use."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import schemas
from riverbed.operators.load import Warehouse
from riverbed.plans import quality, star
from riverbed.plans.lake import customer_trusted
from riverbed.sources.tables import read_table
from riverbed.session import work_dir

log = logging.getLogger(__name__)

STAR_TABLES_SCRIPT = {
    "staging_events": schemas.STAGING_EVENTS, "staging_songs": schemas.STAGING_SONGS,
    "songplays": schemas.SONGPLAYS_MATCHED, "users": schemas.USERS, "songs": schemas.SONGS,
    "artists": schemas.ARTISTS, "time": schemas.TIME,
}
STAR_TABLES_SCHEDULED = dict(STAR_TABLES_SCRIPT, songplays=schemas.SONGPLAYS_ALL,
                             users=schemas.USERS_DAG)
REPORT_ORDER = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
GATED_TABLES = ["songplays", "users", "songs", "artists", "time"]


def run_parallel(steps) -> None:
    """Run independent table loads as concurrent Spark jobs from driver
    threads (the scheduler shares the executors between them); the first
    failure is raised after all steps end."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    for f in futures:
        f.result()


def sql_transform(spark: SparkSession, query: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Run user SQL over named input frames: each frame becomes a temporary
    view under its alias and the statement is planned by Catalyst as a whole."""
    for alias, df in frames.items():
        df.createOrReplaceTempView(alias)
    return spark.sql(query)


def warehouse_run(wh: Warehouse, log_events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Reset the seven typed tables, append both inputs to staging by field
    name, insert the fact with generated ids and the four dimensions."""
    wh.reset(STAR_TABLES_SCRIPT)
    wh.append_by_name("staging_events", log_events)
    wh.append_by_name("staging_songs", song_files)
    ev, so = wh.table("staging_events"), wh.table("staging_songs")
    run_parallel([
        lambda: wh.insert_with_ids("songplays", star.songplays_matched_rows(ev, so), "songplay_id",
                                   star.FACT_ORDER),
        lambda: wh.append_by_position("users", star.users_active(ev)),
        lambda: wh.append_by_position("songs", star.songs_dim(so)),
        lambda: wh.append_by_position("artists", star.artists_dim(so)),
        lambda: wh.append_by_position("time", star.time_from_events(ev)),
    ])
    return wh.counts(REPORT_ORDER)


def refresh_run(spark: SparkSession, wh: Warehouse, log_events: DataFrame,
                song_files: DataFrame, gate_tables: list[str] = GATED_TABLES) -> DataFrame:
    """One scheduled refresh over existing tables: restage both inputs (empty
    then reload), append every play to the fact, rebuild the four dimensions
    (time from the fact) and gate on the star tables being non-empty."""
    run_parallel([lambda: wh.replace("staging_events", star.staged_events(log_events)),
                  lambda: wh.replace("staging_songs", star.staged_songs(song_files))])
    ev, so = wh.table("staging_events"), wh.table("staging_songs")

    def fact_then_time():
        wh.append_by_position("songplays", star.songplays_all(ev, so))
        wh.load_dimension("time", star.time_from_fact(wh.table("songplays")), "truncate-insert")

    run_parallel([
        fact_then_time,
        lambda: wh.load_dimension("users", star.users_listeners(ev), "truncate-insert"),
        lambda: wh.load_dimension("songs", star.songs_dim(so), "truncate-insert"),
        lambda: wh.load_dimension("artists", star.artists_dim(so), "truncate-insert"),
    ])
    quality.non_empty_gate(spark, [(t, wh.table(t)) for t in gate_tables])
    report = wh.counts(REPORT_ORDER)
    for r in report.collect():
        log.info("table %s: %d rows", r.table_name, r.row_count)
    return report


def _inputs(spark, root):
    return read_table(spark, root, "log_events"), read_table(spark, root, "song_files")


def warehouse_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Script-style warehouse run; row counts of the seven tables."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"))
    return warehouse_run(wh, *_inputs(spark, root))


def hourly_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled refresh on fresh tables; row counts of the seven tables."""
    wh = Warehouse(spark, work_dir(spark, "refresh"))
    wh.reset(STAR_TABLES_SCHEDULED)
    return refresh_run(spark, wh, *_inputs(spark, root))


def songplay_dense_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the matched fact in two batches (before 2025, then the rest);
    ids are dense, follow the row order, and continue across appends."""
    ev, so = _inputs(spark, root)
    wh = Warehouse(spark, work_dir(spark, "dense_ids"))
    wh.reset({"songplays": schemas.SONGPLAYS_MATCHED})
    rows = star.songplays_matched_rows(ev, so)
    cut = F.col("start_time") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    wh.insert_with_ids("songplays", rows.where(cut), "songplay_id", star.FACT_ORDER)
    wh.insert_with_ids("songplays", rows.where(~cut), "songplay_id", star.FACT_ORDER)
    return wh.table("songplays")


def dimension_load_modes_job(spark: SparkSession, root: str) -> DataFrame:
    """Two loads of the songs dimension per mode into empty tables, reported
    as the copies of each row afterwards."""
    songs = star.songs_dim(read_table(spark, root, "song_files"))
    wh = Warehouse(spark, work_dir(spark, "load_modes"))
    out = None
    for mode in ("truncate-insert", "append"):
        t = "songs_" + mode.replace("-", "_")
        wh.reset({t: schemas.SONGS})
        wh.load_dimension(t, songs, mode)
        wh.load_dimension(t, songs, mode)
        part = (wh.table(t).groupBy(*schemas.SONGS.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))
                .select(F.lit(mode).alias("mode"), *schemas.SONGS.fieldNames(), "copies"))
        out = part if out is None else out.unionByName(part)
    return out


def stage_append_twice_job(spark: SparkSession, root: str) -> DataFrame:
    """Songs staged twice without emptying, as a rerun of the script would."""
    wh = Warehouse(spark, work_dir(spark, "stage_twice"))
    wh.reset({"staging_songs": schemas.STAGING_SONGS})
    songs = read_table(spark, root, "song_files")
    wh.append_by_name("staging_songs", songs)
    wh.append_by_name("staging_songs", songs)
    return wh.table("staging_songs")


DEVICE_RANGE_TRANSFORM = """
SELECT owner.serialnumber AS device, COUNT(DISTINCT owner.email) AS owners,
  MIN(reading.distancefromobject) AS nearest, MAX(reading.distancefromobject) AS farthest
FROM consenting_owner AS owner LEFT JOIN device_reading AS reading
  ON reading.serialnumber = owner.serialnumber
GROUP BY owner.serialnumber
"""


def sql_transform_job(spark: SparkSession, root: str) -> DataFrame:
    """A user transform passed as SQL: the range of distances that each consenting
    owner's device has measured, with devices that sent nothing."""
    return sql_transform(spark, DEVICE_RANGE_TRANSFORM, {
        "device_reading": read_table(spark, root, "step_trainer_landing"),
        "consenting_owner": customer_trusted(read_table(spark, root, "customer_landing")),
    })
