"""Data-quality checks.  Each check returns a small report DataFrame; raising
is a separate gate step.  Checks that look at one table share one aggregation
over it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.plans import lake, star
from riverbed.sources.tables import read_table
from riverbed.functions import start_time_text

log = logging.getLogger(__name__)

INPUT_TABLES = ["log_events", "song_files", "event_csv_lines", "customer_landing",
                "accelerometer_landing", "step_trainer_landing"]


class EmptyTableError(ValueError):
    pass


def row_counts(tables: list[tuple[str, DataFrame]]) -> list[tuple[str, int]]:
    """Row count of each named frame, gathered in one Spark job."""
    if not tables:
        raise ValueError("the list of tables to check is empty")
    out = None
    for i, (name, df) in enumerate(tables):
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        out = part if out is None else out.unionByName(part)
    by_pos = {r.i: r.n for r in out.collect()}
    return [(name, int(by_pos[i])) for i, (name, _) in enumerate(tables)]


def non_empty_gate(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Count each listed table, log the counts, and raise at the first empty
    one in list order.  An empty list is an error."""
    counts = row_counts(tables)
    for name, n in counts:
        log.info("table %s has %d rows", name, n)
    report = spark.createDataFrame([(n, c, c > 0) for n, c in counts],
                                   "table_name string, row_count bigint, passed boolean")
    for name, n in counts:
        if n == 0:
            raise EmptyTableError(f"data quality check failed: table {name} has no rows")
    return report


def zone_counts(spark: SparkSession, observed: dict[str, int], expected: dict[str, int | None]) -> DataFrame:
    rows = []
    for t, n in observed.items():
        e = expected.get(t)
        rows.append((t, n, e, None if e is None else n == e))
    return spark.createDataFrame(rows, "table_name string, observed bigint, expected bigint, passed boolean")


def _constraint_rows(table_name: str, df: DataFrame, checks: list[tuple[str, str, object]]) -> DataFrame:
    """One aggregation over ``df`` evaluating every ``(column, check, violation
    predicate)``, unpivoted to one report row per check."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, _, pred) in enumerate(checks):
        aggs.append(F.count_if(pred).alias(f"_v{i}"))
    agg = df.agg(*aggs)
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(k).alias("check"), F.col(f"_v{i}").alias("violations"),
                 F.col("_rows").alias("rows"))
        for i, (c, k, _) in enumerate(checks)])).alias("r")).select("r.*") \
        .withColumn("passed", F.col("violations") == 0)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _max_256(df: DataFrame):
    return [(c, "max_256", F.length(F.col(c)) > 256) for c in _string_columns(df)]


def _not_one_char(c: str):
    return F.col(c).isNotNull() & (F.length(F.col(c)) != 1)


def column_constraints(events: DataFrame, songs: DataFrame) -> DataFrame:
    fact = star.songplays_all(events, songs)
    users = star.users_listeners(events)
    songs_d = star.songs_dim(songs)
    artists = star.artists_dim(songs)
    parts = [
        _constraint_rows("songplays_all", fact, [
            ("start_time", "not_null", F.col("start_time").isNull()),
            ("artist_id", "not_null", F.col("artist_id").isNull()),
            ("userid", "not_null", F.col("userid").isNull())] + _max_256(fact)),
        _constraint_rows("users_listeners", users,
                         _max_256(users) + [("gender", "char_1", _not_one_char("gender"))]),
        _constraint_rows("songs_dim", songs_d, _max_256(songs_d)),
        _constraint_rows("artists_dim", artists, _max_256(artists)),
        _constraint_rows("log_events", events, [("gender", "char_1", _not_one_char("gender"))]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(table_name: str, df: DataFrame, key) -> DataFrame:
    k = key.cast("string") if not isinstance(key, str) else F.col(key).cast("string")
    return (df.groupBy(k.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1).select(F.lit(table_name).alias("table_name"), "key_value", "rows"))


def key_uniqueness(events: DataFrame, songs: DataFrame) -> DataFrame:
    parts = [
        duplicate_keys("users_active", star.users_active(events), "user_id"),
        duplicate_keys("songs_dim", star.songs_dim(songs), "song_id"),
        duplicate_keys("artists_dim", star.artists_dim(songs), "artist_id"),
        duplicate_keys("time_from_events", star.time_from_events(events),
                       start_time_text("start_time")),
        duplicate_keys("time_from_fact", star.time_from_fact(star.songplays_all(events, songs)),
                       start_time_text("start_time")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(value) -> str | None:
    """Expected values as Spark renders them in text (``true``, ``12``)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def sql_expectations(spark: SparkSession, cases: list[tuple[str, str, object]]) -> DataFrame:
    """Run SQL test cases ``(name, statement, expected)``: each statement
    returns one value, compared NULL-safely with the expected one as text.
    All cases run as one union of single-row aggregates."""
    out = None
    for name, sql, expected in cases:
        result = spark.sql(sql)
        part = result.select(
            F.lit(name).alias("case_name"), F.lit(sql.strip()).alias("statement"),
            F.col(result.columns[0]).cast("string").alias("observed"),
            F.lit(_as_text(expected)).cast("string").alias("expected"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("observed").eqNullSafe(F.col("expected")))


# Expected zone counts published for the original sensor data set; an operator
# supplies their own per data set.
PUBLISHED_ZONE_COUNTS = {
    "customer_landing": 956, "accelerometer_landing": 81273, "step_trainer_landing": 28680,
    "customer_trusted": 482, "accelerometer_trusted": 40981, "step_trainer_trusted": 14460,
    "customer_curated": 482, "machine_learning_curated": 43681,
}


# Jobs over a folder of input tables.

def dq_non_empty_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six inputs; fails at the first empty one."""
    return non_empty_gate(spark, [(t, read_table(spark, root, t)) for t in INPUT_TABLES])


def dq_zone_counts_job(spark: SparkSession, root: str,
                       expected: dict[str, int | None] | None = None) -> DataFrame:
    counts = lake.lakehouse_promotion_job(spark, root)
    observed = {r.zone_table: int(r.row_count) for r in counts.collect()}
    return zone_counts(spark, observed, PUBLISHED_ZONE_COUNTS if expected is None else expected)


def dq_column_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Violations of NOT NULL, 256-character and one-character constraints."""
    return column_constraints(read_table(spark, root, "log_events"), read_table(spark, root, "song_files"))


def dq_key_uniqueness_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared dimension keys that occur on more than one row."""
    return key_uniqueness(read_table(spark, root, "log_events"), read_table(spark, root, "song_files"))


def dq_sql_expectations_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the star and lake tables as views and check invariants they must
    hold: no consent leaks, full staging, keyed facts, no lost plays."""
    ev, so = read_table(spark, root, "log_events"), read_table(spark, root, "song_files")
    c = read_table(spark, root, "customer_landing")
    a = read_table(spark, root, "accelerometer_landing")
    views = {
        "log_events": ev, "staging_events": star.staged_events(ev),
        "songplays": star.songplays_all(ev, so), "songs": star.songs_dim(so),
        "customer_trusted": lake.customer_trusted(c),
        "accelerometer_trusted": lake.accelerometer_trusted(a, lake.customer_trusted(c)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    cases = [
        ("staging keeps every log row",
         "SELECT (SELECT count(*) FROM staging_events) - (SELECT count(*) FROM log_events)", 0),
        ("fact rows have a start time", "SELECT count(*) FROM songplays WHERE start_time IS NULL", 0),
        ("every play reaches the fact",
         "SELECT (SELECT count(*) FROM songplays) >= "
         "(SELECT count(*) FROM log_events WHERE page = 'NextSong')", True),
        ("no refused consent in trusted customers",
         "SELECT count(*) FROM customer_trusted WHERE sharewithresearchasofdate = 0 "
         "OR sharewithresearchasofdate IS NULL", 0),
        ("trusted readings belong to trusted customers",
         "SELECT count(*) FROM accelerometer_trusted t LEFT ANTI JOIN customer_trusted c "
         "ON t.`user` = c.email", 0),
        ("song ids are present", "SELECT count(*) FROM songs WHERE song_id IS NULL", 0),
    ]
    return sql_expectations(spark, cases)
