"""Keeping the three keyed tables up to date as daily exports arrive.

A delivery is merged into the stored tables by key.  A row from a later file replaces one
from an earlier file, whichever arrives first, so late and repeated deliveries do no harm.
Only parts that hold a new or changed key are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from riverbed.operators.lasting import Changes, LastingTables, Layout, merge_by_key
from riverbed.plans import keyed

_TYPES = {"sessionId": IntegerType(), "itemInSession": IntegerType(), "userId": IntegerType(), "length": FloatType()}


def _layout(folder: str, *columns: str) -> Layout:
    return Layout(StructType([StructField(c, _TYPES.get(c, StringType())) for c in columns]), folder)


TABLES = {
    "songs_by_session_id": _layout("songs_by_session_id", "sessionId", "itemInSession", "src_file", "userId", "artist",
                                   "song", "length"),
    "songs_by_user_id": _layout("songs_by_user_id", "userId", "sessionId", "itemInSession", "src_file", "artist", "song",
                                "length", "firstName", "lastName"),
    "songs_by_song_title": _layout("songs_by_song_title", "song_title", "userId", "src_file", "firstName", "lastName"),
}
#: Partition key, whole key, order and the columns that readers see beside the key.
KEYS = {
    "songs_by_session_id": (["sessionId"], ["sessionId", "itemInSession"],
                            ["src_file", "userId", "artist", "song", "length"], ["artist", "length", "song"]),
    "songs_by_user_id": (["userId"], ["userId", "sessionId", "itemInSession"], ["src_file", "artist", "song", "length"],
                         ["artist", "song", "firstName", "lastName"]),
    "songs_by_song_title": (["song_title"], ["song_title", "userId"], ["src_file", "firstName", "lastName"],
                            ["firstName", "lastName"]),
}


def keyed_run_tables(spark: SparkSession, root: str, database: str) -> LastingTables:
    """The three keyed tables, created if they are missing."""
    return LastingTables(spark, root, database, TABLES)


def merge_delivery(tables: LastingTables, lines: DataFrame, buckets: int = 32) -> dict[str, Changes]:
    """Merge the lines of daily exports, with their ``src_file``, into all three tables in
    one commit.  Lines whose numbers do not parse are left out."""
    typed, _ = keyed.split_typed(keyed.typed_with_reason(lines))
    changes = {t: merge_by_key(tables, t, keyed.ROW_BUILDERS[t](typed), *KEYS[t], buckets=buckets) for t in TABLES}
    tables.commit()
    return changes


def stored_view(tables: LastingTables, table: str) -> DataFrame:
    """A table's rows as readers see them."""
    return keyed.VIEWS[table](tables.read(table))


def delivery_report(tables: LastingTables, changes: dict[str, Changes]) -> DataFrame:
    """Stored rows and changed keys of each table after a delivery."""
    return tables.spark.createDataFrame([(t, tables.rows(t), *changes[t]) for t in TABLES],
                                        "table_name string, row_count bigint, inserted bigint, updated bigint")
