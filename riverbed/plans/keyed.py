"""Query-first keyed tables from the daily CSV exports of the app log.

The daily files are consolidated into one eleven-column play file, typed
(rows whose numbers do not parse go to a quarantine instead of failing the
load), and loaded into three keyed tables, one per question.  A keyed table
keeps one row per primary key — the last written, by an explicit order — and
is stored bucketed by its partition key and sorted by the full key, so a
lookup reads one bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riverbed import schemas
from riverbed.operators.filters import non_empty
from riverbed.operators.latest import latest_per_key
from riverbed.sources.catalog import use_namespace
from riverbed.sources.files import csv_dir_scan
from riverbed.sources.sinks import write_csv_quote_all
from riverbed.sources.tables import read_table
from riverbed.session import work_dir

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TYPED_COLUMNS = ["src_file", "sessionId", "itemInSession", "userId", "artist", "song", "length",
                 "firstName", "lastName"]


def consolidate_events(lines: DataFrame) -> DataFrame:
    """Plays of the daily files as eleven text columns, rows without an artist
    dropped, text kept exactly as read."""
    return non_empty(lines, "artist").select(*schemas.CONSOLIDATED_COLUMNS)


def _whole(c: str):
    t = F.trim(F.col(c))
    return F.when(t.rlike(WHOLE_NUMBER), F.expr(f"try_cast(trim(`{c}`) AS INT)"))


def typed_with_reason(lines: DataFrame) -> DataFrame:
    """Typed play rows with a ``reason`` column: NULL for rows that parse,
    otherwise the first field that does not."""
    plays = non_empty(lines, "artist")
    length_t = F.trim(F.col("length"))
    typed = plays.select(
        "src_file", _whole("sessionId").alias("sessionId"),
        _whole("itemInSession").alias("itemInSession"), _whole("userId").alias("userId"),
        "artist", "song",
        F.when(length_t.rlike(DECIMAL_NUMBER), length_t.cast("float")).alias("length"),
        "firstName", "lastName",
        F.col("sessionId").alias("_raw_session"), F.col("itemInSession").alias("_raw_item"),
        F.col("userId").alias("_raw_user"), F.col("length").alias("_raw_length"))
    reason = (F.when(F.col("itemInSession").isNull(), F.lit("itemInSession is not a whole number"))
              .when(F.col("sessionId").isNull(), F.lit("sessionId is not a whole number"))
              .when(F.col("userId").isNull(), F.lit("userId is not a whole number"))
              .when((F.trim(F.col("_raw_length")) != "") & F.col("length").isNull(),
                    F.lit("length is not a decimal number")))
    return typed.withColumn("reason", reason)


def split_typed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = typed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    bad = typed.where(F.col("reason").isNotNull()).select(
        "src_file", "reason", F.col("_raw_session").alias("sessionId"),
        F.col("_raw_item").alias("itemInSession"), F.col("_raw_user").alias("userId"),
        F.col("_raw_length").alias("length"), "artist", "song")
    return good, bad


def type_rows(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Type the rows in one pass: every row is written once, under
    ``status=ok`` or ``status=quarantine``; the typed rows are read back."""
    typed = typed_with_reason(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantine"))
    typed.write.partitionBy("status").parquet(quarantine_path)
    spark = lines.sparkSession
    stored = spark.read.parquet(quarantine_path)
    return stored.where(F.col("status") == "ok").select(*TYPED_COLUMNS)


def songs_by_session_rows(typed: DataFrame) -> DataFrame:
    """Stored form: key, ordering and value columns."""
    return latest_per_key(
        typed.select("sessionId", "itemInSession", "src_file", "userId", "artist", "song", "length"),
        ["sessionId", "itemInSession"], ["src_file", "userId", "artist", "song", "length"])


def songs_by_session_view(stored: DataFrame) -> DataFrame:
    return stored.select("sessionId", "itemInSession", "artist", "length",
                         F.col("song").alias("song_title"))


def songs_by_user_session_rows(typed: DataFrame) -> DataFrame:
    return latest_per_key(
        typed.select("userId", "sessionId", "itemInSession", "src_file", "artist", "song", "length",
                     "firstName", "lastName"),
        ["userId", "sessionId", "itemInSession"], ["src_file", "artist", "song", "length"])


def songs_by_user_session_view(stored: DataFrame) -> DataFrame:
    return stored.select("userId", "sessionId", "itemInSession", "artist",
                         F.col("song").alias("song_title"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"))


def listeners_by_song_rows(typed: DataFrame) -> DataFrame:
    return latest_per_key(
        typed.select(F.col("song").alias("song_title"), "userId", "src_file", "firstName", "lastName"),
        ["song_title", "userId"], ["src_file", "firstName", "lastName"])


def listeners_by_song_view(stored: DataFrame) -> DataFrame:
    return stored.select("song_title", "userId", F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"))


class KeyedTable:
    """A table with one row per primary key, stored bucketed by the partition
    key and sorted by the full key.  ``upsert`` merges new rows into the stored
    ones (the greater row by ``order`` wins), materializes the result at a new
    location and only then repoints the table, so a failed load never leaves
    it empty.  The bucket count is fixed when the table is first written.  One
    writer at a time is assumed."""

    def __init__(self, spark: SparkSession, name: str, root: str, partition_key: list[str],
                 clustering: list[str], order: list[str], buckets: int | None = None):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self.partition_key, self.clustering, self.order = partition_key, clustering, order
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @property
    def key(self) -> list[str]:
        return self.partition_key + self.clustering

    def _stored_buckets(self) -> int:
        """The bucket count that the catalog has for the stored table."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        return int(details.where("col_name = 'Num Buckets'").first()["data_type"])

    def upsert(self, rows: DataFrame) -> DataFrame:
        exists = self.spark.catalog.tableExists(self.name)
        buckets = self._stored_buckets() if exists else self.buckets
        if exists:
            rows = self.spark.table(self.name).select(*rows.columns).unionByName(rows)
        merged = latest_per_key(rows, self.key, self.order)
        path = f"{self.root}/{self.name.replace('`', '').replace('.', '_')}-{uuid.uuid4().hex[:8]}"
        target = f"{self.name}_load_{uuid.uuid4().hex[:6]}" if exists else self.name
        # Rebalancing splits a hot partition key among tasks; each adds a file to its bucket.
        (merged.hint("rebalance", buckets, *self.partition_key).write.format("parquet")
         .bucketBy(buckets, *self.partition_key).sortBy(*self.key)
         .option("path", path).saveAsTable(target))
        if exists:
            # One catalog change repoints the table to the finished files.
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            self.spark.sql(f"DROP TABLE {target}")
            self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def keyed_tables(spark: SparkSession, root: str, database: str) -> dict[str, KeyedTable]:
    return {
        "songs_by_session_id": KeyedTable(spark, f"{database}.songs_by_session_id", root,
                                          ["sessionId"], ["itemInSession"],
                                          ["src_file", "userId", "artist", "song", "length"]),
        "songs_by_user_id": KeyedTable(spark, f"{database}.songs_by_user_id", root,
                                       ["userId"], ["sessionId", "itemInSession"],
                                       ["src_file", "artist", "song", "length"]),
        "songs_by_song_title": KeyedTable(spark, f"{database}.songs_by_song_title", root,
                                          ["song_title"], ["userId"],
                                          ["src_file", "firstName", "lastName"]),
    }


ROW_BUILDERS = {"songs_by_session_id": songs_by_session_rows,
                "songs_by_user_id": songs_by_user_session_rows,
                "songs_by_song_title": listeners_by_song_rows}
VIEWS = {"songs_by_session_id": songs_by_session_view,
         "songs_by_user_id": songs_by_user_session_view,
         "songs_by_song_title": listeners_by_song_view}


def lookup_session_item(songs_by_session: DataFrame, session: int, item: int) -> DataFrame:
    """Full-key lookup: artist, title and length of one item in one session."""
    return (songs_by_session.where((F.col("sessionId") == session) & (F.col("itemInSession") == item))
            .select("artist", "song_title", "length"))


def lookup_user_session(songs_by_user_session: DataFrame, user: int, session: int) -> DataFrame:
    """Partition lookup in play order; ``position`` keeps the order visible."""
    return (songs_by_user_session.where((F.col("userId") == user) & (F.col("sessionId") == session))
            .select(F.col("itemInSession").alias("position"), "artist", "song_title", "first_name",
                    "last_name").orderBy("position"))


def lookup_song_listeners(listeners: DataFrame, title: str) -> DataFrame:
    """Reverse lookup: each user who played ``title`` (exact text), by user id."""
    return (listeners.where(F.col("song_title") == F.lit(title))
            .select("userId", "first_name", "last_name").orderBy("userId"))


LOOKUPS = {"songs_by_session_id": lookup_session_item,
           "songs_by_user_id": lookup_user_session,
           "songs_by_song_title": lookup_song_listeners}


def build_keyed_tables(spark: SparkSession, lines: DataFrame, work_root: str, namespace: str,
                       drop_at_end: bool = False, questions: dict[str, tuple] | None = None) -> DataFrame:
    """The keyed pipeline: namespace, consolidated quoted CSV, typing with a
    quarantine, three keyed tables; returns each output's row count.

    ``questions`` gives the lookup values for each table to be asked; the answers
    are stored as Parquet in ``<work_root>/answers/<table>``, which must not exist."""
    root = work_root.rstrip("/")
    use_namespace(spark, namespace, f"{root}/_catalog")
    consolidated_path = f"{root}/event_datafile"
    write_csv_quote_all(consolidate_events(lines), consolidated_path)
    consolidated = csv_dir_scan(spark, consolidated_path, _consolidated_schema(), file_column=None)
    # Typing starts from the scanned rows, which still carry each row's source
    # file for the last-write rule; the consolidated file drops it.
    typed = type_rows(lines, f"{root}/typed")
    counts = [("event_datafile", consolidated)]
    tables = keyed_tables(spark, root, namespace)
    for name, table in tables.items():
        counts.append((name, table.upsert(ROW_BUILDERS[name](typed))))
    for name, values in (questions or {}).items():
        LOOKUPS[name](VIEWS[name](dict(counts)[name]), *values).write.parquet(f"{root}/answers/{name}")
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output_name"),
                                                                   "row_count")
        out = part if out is None else out.unionByName(part)
    result = spark.createDataFrame(out.collect(), "output_name string, row_count bigint")
    if drop_at_end:
        for table in tables.values():
            table.drop()
    return result


def _consolidated_schema() -> StructType:
    return StructType([StructField(c, StringType(), True) for c in schemas.CONSOLIDATED_COLUMNS])


# Jobs over a folder of input tables.

def _typed(spark: SparkSession, root: str) -> DataFrame:
    return type_rows(read_table(spark, root, "event_csv_lines"), work_dir(spark, "typed_rows"))


def event_csv_consolidation_job(spark: SparkSession, root: str) -> DataFrame:
    """Consolidate the rows into one quoted CSV output and read it back."""
    path = work_dir(spark, "event_datafile")
    write_csv_quote_all(consolidate_events(read_table(spark, root, "event_csv_lines")), path)
    return csv_dir_scan(spark, path, _consolidated_schema(), file_column=None)


def csv_rows_typed_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed play rows of the daily CSVs; unparseable rows are quarantined."""
    return _typed(spark, root)


def _keyed(spark, root, name):
    db = f"keyed_{uuid.uuid4().hex[:10]}"
    wd = work_dir(spark, "keyed")
    use_namespace(spark, db, f"{wd}/_catalog")
    table = keyed_tables(spark, wd, db)[name]
    return VIEWS[name](table.upsert(ROW_BUILDERS[name](_typed(spark, root))))


def songs_by_session_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed table of songs by session and item."""
    return _keyed(spark, root, "songs_by_session_id")


def songs_by_user_session_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed table of songs and user names by user, session and item."""
    return _keyed(spark, root, "songs_by_user_id")


def listeners_by_song_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed table of each user who played a title."""
    return _keyed(spark, root, "songs_by_song_title")


# Lookup parameters of the registered jobs.
LOOKUP_SESSION, LOOKUP_ITEM = 101, 2
LOOKUP_USER, LOOKUP_USER_SESSION = 126, 184
LOOKUP_TITLE = "Zeshiqui Xoto Ba Bel"
LOOKUP_QUESTIONS = {"songs_by_session_id": (LOOKUP_SESSION, LOOKUP_ITEM),
                    "songs_by_user_id": (LOOKUP_USER, LOOKUP_USER_SESSION),
                    "songs_by_song_title": (LOOKUP_TITLE,)}


def lookup_session_item_job(spark: SparkSession, root: str) -> DataFrame:
    """Point lookup of one session item."""
    return lookup_session_item(songs_by_session_job(spark, root), LOOKUP_SESSION, LOOKUP_ITEM)


def lookup_user_session_job(spark: SparkSession, root: str) -> DataFrame:
    """One user's session in play order."""
    return lookup_user_session(songs_by_user_session_job(spark, root), LOOKUP_USER,
                               LOOKUP_USER_SESSION)


def lookup_song_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Every user who played one title."""
    return lookup_song_listeners(listeners_by_song_job(spark, root), LOOKUP_TITLE)


def keyed_tables_build_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole keyed pipeline; row counts of its four outputs."""
    db = f"keyed_{uuid.uuid4().hex[:10]}"
    return build_keyed_tables(spark, read_table(spark, root, "event_csv_lines"),
                              work_dir(spark, "keyed_build"), db, drop_at_end=True, questions=LOOKUP_QUESTIONS)
