"""Event-time aggregations of the play-log stream with a lateness bound.

Windows are emitted in append mode once the watermark (latest event time
seen minus the lateness bound) passes their end, so state stays bounded and
each window is written once.  Rows later than the bound are dropped by
Spark; rows within it still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import schemas
from riverbed.streaming.ingest import file_stream, ms_to_event_time, run_available

LATENESS = "4 days"
# Session gap: a new session starts after more than 30 minutes without events.
# Half a millisecond is added because times are whole milliseconds and a
# session window closes at the last event plus the gap.
SESSION_GAP = "30 minutes 500 microseconds"


def _utc_ntz(ts_col):
    """A ``TIMESTAMP`` rendered as the UTC wall clock in ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts_col),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _after_watermark(condition):
    """A filter the optimizer keeps above the watermark node: it references the
    event time, so rows it drops (such as heartbeat events on other pages)
    still move the watermark forward."""
    return F.when(F.col("event_time").isNotNull(), condition)


def hourly_plays(stream: DataFrame) -> DataFrame:
    """Tumbling one-hour play counts by event time."""
    ev = stream.withColumn("event_time", ms_to_event_time("ts")).withWatermark("event_time", LATENESS)
    plays = ev.where(_after_watermark(F.col("page") == "NextSong"))
    return (plays.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("plays"))
            .select(_utc_ntz(F.col("w.start")).alias("window_start"),
                    _utc_ntz(F.col("w.end")).alias("window_end"), "plays"))


def user_sessions(stream: DataFrame) -> DataFrame:
    """Per-user session windows closed after 30 minutes of inactivity; a
    repeated (user, time) pair counts once."""
    ev = stream.withColumn("event_time", ms_to_event_time("ts")).withWatermark("event_time", LATENESS)
    named = ev.where(_after_watermark(F.col("userId").isNotNull() & (F.col("userId") != "")))
    distinct = named.dropDuplicates(["userId", "ts", "event_time"])
    return (distinct.groupBy(F.col("userId").alias("user_id"),
                             F.session_window("event_time", SESSION_GAP).alias("s"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"))
            .select("user_id", "session_start", "session_end", "events"))


def run_windowed(spark: SparkSession, root: str, pattern: str, build, out_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 state_partitions: int | None = None) -> None:
    stream = file_stream(spark, root, pattern, schemas.STAGING_EVENTS,
                         max_files_per_trigger=max_files_per_trigger)
    run_available(build(stream).writeStream.format("parquet").option("path", out_path)
                  .outputMode("append"), checkpoint, spark, state_partitions)
