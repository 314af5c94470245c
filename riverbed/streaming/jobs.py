"""Streaming jobs over landing folders.  Each call processes every file that
has arrived since the last call (trigger ``availableNow``) and keeps its
progress in ``checkpoint``, so jobs can be stopped and restarted at will."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riverbed import schemas
from riverbed.plans import lake
from riverbed.operators.filters import known_user
from riverbed.operators.lasting import LastingTables, Layout, merge_by_key
from riverbed.plans.reports import USER_ORDER, USER_STATE_COLUMNS, users_latest_view
from riverbed.streaming.ingest import file_stream, filter_stream, ingest_files, run_available
from riverbed.streaming.windows import hourly_plays, run_windowed, user_sessions

LOG_PATTERN = "log_data/*/*/*.json"


def ingest_log_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage new play-log files, each exactly once, with their file path."""
    ingest_files(spark, landing, LOG_PATTERN, schemas.STAGING_EVENTS, table_path, checkpoint,
                 max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(table_path)


def hourly_plays_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly play counts of closed windows (four days of lateness allowed)."""
    run_windowed(spark, landing, LOG_PATTERN, hourly_plays, out_path, checkpoint,
                 max_files_per_trigger)
    return spark.read.parquet(out_path)


def user_sessions_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed listening sessions per user (30-minute inactivity gap)."""
    run_windowed(spark, landing, LOG_PATTERN, user_sessions, out_path, checkpoint,
                 max_files_per_trigger)
    return spark.read.parquet(out_path)


def trusted_readings_stream(spark: SparkSession, landing: str, pattern: str, customers: DataFrame,
                            out_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Phone readings of consenting customers (fixed for the run) as they land."""
    trusted = lake.customer_trusted(customers)
    filter_stream(spark, landing, pattern, schemas.ACCELEROMETER,
                  lambda s: lake.accelerometer_trusted(s, trusted), out_path, checkpoint,
                  max_files_per_trigger, max_bytes_per_trigger)
    return spark.read.schema(schemas.ACCELEROMETER).json(out_path)


def trusted_device_stream(spark: SparkSession, landing: str, pattern: str, customers: DataFrame,
                          out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Device readings of consenting customers' serials as they land."""
    trusted = lake.customer_trusted(customers)
    out_schema = StructType([StructField(c, schemas.STEP_TRAINER[c].dataType if c in
                                         schemas.STEP_TRAINER.fieldNames() else
                                         schemas.CUSTOMER[c].dataType, True)
                             for c in lake.STEP_TRUSTED_COLUMNS])
    filter_stream(spark, landing, pattern, schemas.STEP_TRAINER,
                  lambda s: lake.step_trainer_trusted(s, trusted), out_path, checkpoint,
                  max_files_per_trigger, max_bytes_per_trigger)
    return spark.read.schema(out_schema).json(out_path)


_LOG = {f.name: f for f in [*schemas.STAGING_EVENTS, StructField("src_file", StringType())]}
CURRENT_USERS = {"users_latest": Layout(StructType([*[_LOG[c] for c in USER_STATE_COLUMNS],
                                                    StructField("events", LongType())]), "users_latest")}


def users_latest_stream(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, database: str | None = None,
                        buckets: int = 32) -> DataFrame:
    """Keep the current-user table from the log stream by merging each batch into it.

    A user's stored row is the greatest by the user ordering, so late rows never replace
    newer ones, and ``events`` counts all rows.  A batch rewrites only the parts that hold
    its users.  The table remembers the last batch it took in, so one that is repeated after
    a stop changes nothing; ``checkpoint`` and ``table_root`` belong together."""
    own = f"users_{hashlib.md5(table_root.encode()).hexdigest()[:10]}"
    tables = LastingTables(spark, table_root, database or own, CURRENT_USERS)

    def merge(batch: DataFrame, number: int) -> None:
        if number > tables.last_batch:
            rows = known_user(batch).select(*USER_STATE_COLUMNS, F.lit(1).cast("long").alias("events"))
            merge_by_key(tables, "users_latest", rows, ["userId"], ["userId"], USER_ORDER, count_col="events",
                         buckets=buckets)
            tables.commit(number)

    stream = file_stream(spark, landing, LOG_PATTERN, schemas.STAGING_EVENTS,
                         max_files_per_trigger=max_files_per_trigger, file_column="src_file")
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return users_latest_view(tables.read("users_latest"))
