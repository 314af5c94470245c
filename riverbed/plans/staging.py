"""Templated staging runs over the raw log folders: reload one run date's
files, or backfill a range of days into a day-partitioned table."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import schemas
from riverbed.operators.load import Warehouse
from riverbed.plans.reports import file_date
from riverbed.sources.files import json_load_declared, relative_file_path

# File key of one run date's play-log files.
LOG_KEY_TEMPLATE = "log_data/{year}/{month:02d}/{ds}"


def render_key(template: str, run_date: dt.date) -> str:
    """Fill a file key template from the run's date (``ds`` is YYYY-MM-DD)."""
    return template.format(year=run_date.year, month=run_date.month, day=run_date.day,
                           ds=run_date.isoformat())


def stage_events_for_day(wh: Warehouse, log_root: str, run_date: dt.date,
                         template: str = LOG_KEY_TEMPLATE) -> DataFrame:
    """Empty the events staging table and reload it, by field name, from the
    files under the rendered key only."""
    prefix = render_key(template, run_date)
    rows = json_load_declared(wh.spark, f"{log_root.rstrip('/')}/{prefix}*", schemas.STAGING_EVENTS,
                              key_spellings=schemas.STAGING_EVENTS.fieldNames())
    wh.replace("staging_events", rows)
    return wh.table("staging_events")


def _day_glob(log_root: str, days: list[dt.date]) -> str:
    alts = ",".join(d.isoformat() for d in days)
    return f"{log_root.rstrip('/')}/log_data/*/*/{{{alts}}}-*"


def read_log_days(spark: SparkSession, log_root: str, days: list[dt.date]) -> DataFrame:
    """Rows of the log files named for ``days`` only, with their relative path;
    none when no such file exists.  A missing log folder is an error."""
    try:
        df = (spark.read.schema(schemas.STAGING_EVENTS).option("mode", "FAILFAST")
              .json(_day_glob(log_root, days)))
    except AnalysisException:
        return read_log_days_all(spark, log_root).where(F.lit(False))
    return df.select("*", relative_file_path(log_root).alias("src_file"))


def read_log_days_all(spark: SparkSession, log_root: str) -> DataFrame:
    """Every play-log file under ``log_root/log_data`` with its relative path."""
    df = (spark.read.schema(schemas.STAGING_EVENTS).option("mode", "FAILFAST")
          .option("recursiveFileLookup", "true").json(f"{log_root.rstrip('/')}/log_data"))
    return df.select("*", relative_file_path(log_root).alias("src_file"))


def load_partitioned(df: DataFrame, table_path: str) -> None:
    """Write rows into the day-partitioned table, replacing only the days
    present in ``df`` (dynamic partition overwrite); every other day's files
    are left as they are."""
    (df.withColumn("file_date", file_date()).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(table_path))


def backfill_days(spark: SparkSession, log_root: str, table_path: str, first: dt.date,
                  last: dt.date) -> None:
    """Replace the days ``first`` to ``last`` by what their log files hold now;
    a day without rows ends up empty."""
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = read_log_days(spark, log_root, days)
    filled = {r[0] for r in rows.select(file_date()).distinct().collect()}
    if filled:
        load_partitioned(rows, table_path)
    nothing = rows.where(F.lit(False))
    for day in days:
        if day not in filled:
            nothing.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/file_date={day.isoformat()}")


def day_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return (spark.read.parquet(table_path).groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("rows")))
