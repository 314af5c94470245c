"""Approximate reports for dashboards: distinct counts by paired HyperLogLog++,
quantiles by Greenwald-Khanna summaries, heavy hitters by Misra-Gries.
All sketches are built per task and merged, so no group is ever gathered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import epoch_ms_to_date
from riverbed.operators.filters import song_plays
from riverbed.operators.sketches import approx_distinct, heavy_hitters
from riverbed.plans.reports import session_summary
from riverbed.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches: finer for the
# few daily groups, coarser (4096 registers, about 3 KB) for per-song groups,
# whose count grows with the catalogue.
DISTINCT_RSD = 0.01
PER_SONG_RSD = 0.02
QUANTILE_ACCURACY = 10000
SESSION_QUANTILES = [0.5, 0.9, 0.99]


def song_listeners_approx(events: DataFrame) -> DataFrame:
    plays = song_plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                                     & F.col("userId").isNotNull() & (F.col("userId") != ""))
    return plays.groupBy("song", "artist").agg(
        approx_distinct("userId", PER_SONG_RSD).alias("listeners"),
        F.count(F.lit(1)).alias("plays"))


def daily_active_users_approx(events: DataFrame) -> DataFrame:
    active = F.when(F.col("userId") != "", F.col("userId"))
    return (events.where(F.col("auth") == "Logged In")
            .groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(approx_distinct(active, DISTINCT_RSD).alias("active_users")))


def session_length_quantiles(events: DataFrame) -> DataFrame:
    sessions = session_summary(events.where(F.col("userId") != "")).withColumn(
        "minutes", (F.col("last_ts") - F.col("first_ts")) / 60000.0)
    qs = SESSION_QUANTILES
    agg = sessions.groupBy(F.col("level_at_end").alias("level")).agg(
        F.percentile_approx("plays", qs, QUANTILE_ACCURACY).alias("pq"),
        F.percentile_approx("minutes", qs, QUANTILE_ACCURACY).alias("mq"),
        F.count(F.lit(1)).alias("sessions"))
    z = F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("pq").alias("p"),
                               F.col("mq").alias("m")))
    return agg.select("level", z.alias("z"), "sessions").select(
        "level", F.col("z.q").alias("q"), F.col("z.p").cast("long").alias("plays_q"),
        F.col("z.m").cast("double").alias("minutes_q"), "sessions")


# Heavy-hitter report: every song above 0.1% of plays.
TOP_SONG_SHARE = 0.001


def top_songs_approx(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Songs above 0.1% of plays with an upper-bound play count.  ``limit``
    keeps only the most played; by default every heavy hitter is reported."""
    plays = song_plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    return heavy_hitters(plays, ["song", "artist"], TOP_SONG_SHARE, limit=limit, count_col="plays")


def song_listeners_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners and exact plays per song."""
    return song_listeners_approx(read_table(spark, root, "log_events"))


def daily_active_users_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return daily_active_users_approx(read_table(spark, root, "log_events"))


def session_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of session plays and minutes per level."""
    return session_length_quantiles(read_table(spark, root, "log_events"))


def top_songs_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter songs above 0.1% of plays with upper-bound counts."""
    return top_songs_approx(read_table(spark, root, "log_events"))
