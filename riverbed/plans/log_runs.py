"""Staging of play-log files that stores each event once, even when a later file sends it again.

Stored events are kept in parts by their day.  An event that is sent again has the same time,
so a run reads only the parts of days that its files have events of, and never writes a stored
part again.  Events and the report of their files change in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riverbed import schemas
from riverbed.functions import epoch_ms_to_date
from riverbed.operators.lasting import LastingTables, Layout
from riverbed.session import reliable_checkpoint
from riverbed.streaming.ingest import take_new_files

EVENT = schemas.STAGING_EVENTS.fieldNames()
#: Columns that deal events out to tasks.  Numbers with fractions are left out, as grouping changes their zeros first.
DEALT_BY = [f.name for f in schemas.STAGING_EVENTS if f.dataType != DoubleType()]
COUNTS = ["rows", "new_events", "resent_events", "repeats_in_file"]
FILE = StructField("src_file", StringType())
TABLES = {
    "unique_events": Layout(StructType([*schemas.STAGING_EVENTS, FILE]), "unique_events"),
    "log_files": Layout(StructType([FILE, *[StructField(c, LongType()) for c in COUNTS]]), "log_files"),
}
RUN = "-run-"


def log_tables(spark: SparkSession, root: str, database: str) -> LastingTables:
    """The table of unique events and the report of log files, created if they are missing."""
    return LastingTables(spark, root, database, TABLES)


def count_in_files(log_events: DataFrame) -> DataFrame:
    """Each event of each file with its copies there, the first file that has it and its day.

    Rows are dealt out by event once, which serves the copies as well as the first files."""
    return (log_events.repartition(*DEALT_BY).groupBy(*EVENT, "src_file").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("first", F.min("src_file").over(Window.partitionBy(*EVENT)))
            .withColumn("day", F.coalesce(epoch_ms_to_date("ts").cast("string"), F.lit("undated"))))


def load_unique(tables: LastingTables, log_events: DataFrame, batch: int | None = None) -> None:
    """Add the events that are not stored yet, each with the file that brought it first, and
    a report row per file, in one commit.

    Events are the same when all columns but ``src_file`` are, NULLs included.  Files count in
    the order of their arrival, and those of one run in the order of their names.  A stream
    batch that was loaded before changes nothing."""
    if batch is not None and batch <= tables.last_batch:
        return
    run = tables.last_run + 1
    in_file = reliable_checkpoint(count_in_files(log_events))
    days = {r[0] for r in in_file.select("day").distinct().collect()}
    held = {p: p.split(RUN)[0] for p in tables.parts["unique_events"] if p.split(RUN)[0] in days}
    stored = tables.read("unique_events", held)
    arrived = in_file.where(F.col("src_file").eqNullSafe(F.col("first"))).select(*EVENT, "day", "src_file")
    # Most events are of days without stored ones and need not be compared.
    late = F.col("day").isin(set(held.values()))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in EVENT]
    new = (arrived.where(late).alias("a").join(stored.alias("s"), same, "left_anti").unionByName(arrived.where(~late))
           .withColumn("_part", F.concat("day", F.lit(f"{RUN}{run}"))))
    written = tables.write_split("unique_events", new, "_part")

    first = written.groupBy("src_file").agg(F.count(F.lit(1)).alias("new_events")).withColumnRenamed("src_file", "_file")
    files = in_file.groupBy("src_file").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
    added = F.coalesce("new_events", F.lit(0))
    tables.write("log_files", f"run-{run}", files.join(first, F.col("src_file").eqNullSafe(F.col("_file")), "left").select(
        "src_file", "rows", added.alias("new_events"), (F.col("_distinct") - added).alias("resent_events"),
        (F.col("rows") - F.col("_distinct")).alias("repeats_in_file")))
    tables.commit(batch)


def ingest_unique(spark: SparkSession, landing: str, root: str, database: str) -> LastingTables:
    """Load the JSON log files below ``landing`` that no earlier run has loaded.  Progress is
    kept below ``root``; a run that was stopped is repeated with the same files."""
    tables = log_tables(spark, root, database)
    take_new_files(spark, {"log_events": (landing, schemas.STAGING_EVENTS)}, f"{tables.root}/_progress",
                   lambda rows, batch: load_unique(tables, rows["log_events"], batch))
    return tables
