"""File-stream ingestion: each landing file is read once and tracked in the
query's checkpoint, so a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riverbed.sources.files import relative_file_path


def file_stream(spark: SparkSession, root: str, pattern: str, schema: StructType,
                fmt: str = "json", max_files_per_trigger: int | None = None,
                file_column: str | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over files matching ``root/pattern``, oldest first,
    with each row's file path relative to ``root`` if ``file_column`` is set.

    An empty ``pattern`` takes every file of the folder.  That is quicker where files are many:
    the folder is listed once, while Spark looks up the matches of a pattern one by one.

    A batch is limited by its number of files or by their size, not both.  Each batch has
    a fixed cost, so where files are many and small only a size keeps batches few.

    Files count as new whatever their timestamps: Spark by default passes over
    those more than a week older than the newest one seen.  The price is that
    the checkpoint keeps every file's name, and the driver holds them in memory."""
    r = (spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
         .option("maxFileAge", "36500d"))
    if fmt == "json":
        r = r.option("mode", "FAILFAST")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    df = r.load(f"{root.rstrip('/')}/{pattern}")
    if file_column:
        df = df.select(*schema.fieldNames(), relative_file_path(root).alias(file_column))
    return df


def run_available(writer, checkpoint: str, spark: SparkSession | None = None,
                  state_partitions: int | None = None) -> None:
    """Process everything available now, in as many batches as the source's
    limits give, then stop; progress is kept in ``checkpoint``.

    Stateful queries keep their state in as many partitions as the shuffle
    partition setting has when the query first starts (the count is then fixed
    in the checkpoint).  ``state_partitions`` sets it for this query only,
    defaulting to the cluster's parallelism; the session setting is restored
    once the query has started."""
    if spark is None:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    else:
        n = state_partitions or spark.sparkContext.defaultParallelism
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ingest_files(spark: SparkSession, root: str, pattern: str, schema: StructType, table_path: str,
                 checkpoint: str, file_column: str = "src_file",
                 max_files_per_trigger: int | None = None) -> None:
    """Append each new landing file's rows to a Parquet staging table once.
    The file sink commits each batch atomically with its checkpoint entry."""
    df = file_stream(spark, root, pattern, schema, max_files_per_trigger=max_files_per_trigger,
                     file_column=file_column)
    run_available(df.writeStream.format("parquet").option("path", table_path).outputMode("append"),
                  checkpoint)


def filter_stream(spark: SparkSession, root: str, pattern: str, schema: StructType,
                  transform: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> None:
    """Apply a stateless transform (such as a stream-static join against the
    consenting customers, fixed for the run) to a landing stream and append
    the result as JSON files to a zone folder."""
    df = transform(file_stream(spark, root, pattern, schema, max_files_per_trigger=max_files_per_trigger,
                               max_bytes_per_trigger=max_bytes_per_trigger))
    run_available(df.writeStream.format("json").option("path", out_path).outputMode("append"),
                  checkpoint)


def take_new_files(spark: SparkSession, sources: dict[str, tuple[str, StructType]], checkpoint: str,
                   take: Callable[[dict[str, DataFrame], int], None], spelled: dict[str, str] | None = None,
                   file_names: bool = True) -> None:
    """Hand all JSON files that arrived in several folders since the last call to ``take``,
    as one batch: the new rows of each source, and the batch's number.

    Which files a batch has is recorded before ``take`` runs; after a failure the next call
    repeats the batch with the same files and number.  Without new files ``take`` is not
    called.  ``spelled`` gives the spelling of keys that differ from the column names.  Each
    row has the path of its file, relative to its source's folder, as ``src_file``, unless
    ``file_names`` is off, which keeps the stored batch much smaller."""
    spelled, streams = spelled or {}, []
    extra = [StructField("src_file", StringType())] if file_names else []
    structs = {n: StructType([*schema.fields, *extra]) for n, (_, schema) in sources.items()}
    for name, (folder, schema) in sources.items():
        keys = StructType([StructField(spelled.get(f.name, f.name), f.dataType) for f in schema.fields])
        rows = (spark.readStream.schema(keys).option("recursiveFileLookup", "true").option("mode", "FAILFAST")
                .option("maxFileAge", "36500d").json(folder))
        own = F.struct(*[F.col(f"`{k.name}`").alias(f.name) for k, f in zip(keys.fields, schema.fields)],
                       *[relative_file_path(folder).alias(f.name) for f in extra])
        streams.append(rows.select(*[(own if n == name else F.lit(None).cast(s)).alias(n) for n, s in structs.items()]))

    def run(batch: DataFrame, number: int) -> None:
        batch.persist()  # every source is selected from it
        take({n: batch.where(F.col(n).isNotNull()).select(f"{n}.*") for n in sources}, number)
        batch.unpersist()

    run_available(reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(run), checkpoint)


def ms_to_event_time(col: str):
    """Epoch milliseconds as a Spark event-time ``TIMESTAMP``."""
    return F.timestamp_millis(F.col(col))
