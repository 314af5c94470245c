"""Star schema of song plays: the songplays fact in both variants and the
users, songs, artists and time dimensions.

The script variant keeps distinct plays that match the catalogue and numbers
them; the scheduled variant keeps every play (left join, hash key).  Both read
the raw log and the catalogue once; Catalyst prunes every unused column at the
Parquet scan and pushes the page filter into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import schemas
from riverbed.functions import calendar_parts, epoch_ms_to_second, md5_surrogate_key
from riverbed.operators.filters import outside_navigation, song_plays
from riverbed.operators.identity import dense_ids
from riverbed.operators.joins import match_songs
from riverbed.sources.tables import read_table

FACT_ORDER = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
              "location", "user_agent"]


def staged_events(log_events: DataFrame) -> DataFrame:
    """The eighteen staging columns of the play log, without the file column."""
    return log_events.select(*[F.col(f.name).cast(f.dataType) for f in schemas.STAGING_EVENTS.fields])


def staged_songs(song_files: DataFrame) -> DataFrame:
    """The ten staging columns of the song catalogue."""
    return song_files.select(*[F.col(f.name).cast(f.dataType) for f in schemas.STAGING_SONGS.fields])


def _plays_with_time(events: DataFrame) -> DataFrame:
    return song_plays(events).withColumn("start_time", epoch_ms_to_second("ts"))


def songplays_all(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play, left-joined to every exactly matching song, with an MD5 key
    of session id and start second (not unique, never used to deduplicate)."""
    plays = _plays_with_time(events).select(
        "song", "artist", "length", "start_time", "userId", "level", "sessionId", "location",
        "userAgent")
    j = match_songs(plays, songs, "left")
    return j.select(
        md5_surrogate_key("sessionId", "start_time").alias("songplay_id"),
        "start_time", F.col("userId").alias("userid"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("sessionid"), "location", F.col("userAgent").alias("useragent"))


def songplays_matched_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct plays that match a catalogue song, without row ids."""
    plays = _plays_with_time(events).select(
        "song", "artist", "length", "start_time", F.col("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    return match_songs(plays, songs, "inner").select(*FACT_ORDER).distinct()


def songplays_matched(events: DataFrame, songs: DataFrame, start: int = 0) -> DataFrame:
    """Script-variant fact with dense ids following the full row order."""
    rows = songplays_matched_rows(events, songs)
    return dense_ids(rows, FACT_ORDER, "songplay_id", start).select("songplay_id", *FACT_ORDER)


def users_active(events: DataFrame) -> DataFrame:
    """Distinct user identity and level outside the navigation pages."""
    return outside_navigation(events).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level").distinct()


def users_listeners(events: DataFrame) -> DataFrame:
    """Distinct user identity and level of users who played a song."""
    return song_plays(events).select(
        F.col("userId").alias("userid"), F.col("firstName").alias("firstname"),
        F.col("lastName").alias("lastname"), "gender", "level").distinct()


def songs_dim(songs: DataFrame) -> DataFrame:
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists_dim(songs: DataFrame) -> DataFrame:
    return songs.select("artist_id", F.col("artist_name").alias("name"),
                        F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"),
                        F.col("artist_longitude").alias("longitude")).distinct()


def with_calendar(df: DataFrame, col: str = "start_time") -> DataFrame:
    return df.select(col, *calendar_parts(col))


def time_from_events(events: DataFrame) -> DataFrame:
    """One row per distinct second of any event; seconds are deduplicated
    before the calendar parts are computed."""
    secs = events.where(F.col("ts").isNotNull()).select(
        epoch_ms_to_second("ts").alias("start_time")).distinct()
    return with_calendar(secs)


def time_from_fact(songplays: DataFrame) -> DataFrame:
    """Calendar parts of every fact row, duplicates included."""
    return with_calendar(songplays.select("start_time"))


# Jobs over a folder of input tables.

def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "log_events"), read_table(spark, root, "song_files")


def songplays_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled-variant fact: every play, catalogue ids where it matches, MD5 key."""
    ev, so = _inputs(spark, root)
    return songplays_all(ev, so)


def songplays_matched_job(spark: SparkSession, root: str) -> DataFrame:
    """Script-variant fact: distinct matched plays with dense row ids."""
    ev, so = _inputs(spark, root)
    return songplays_matched(ev, so)


def users_active_job(spark: SparkSession, root: str) -> DataFrame:
    """Users seen outside the navigation pages, one row per identity and level."""
    return users_active(read_table(spark, root, "log_events"))


def users_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who played a song, one row per identity and level."""
    return users_listeners(read_table(spark, root, "log_events"))


def songs_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct songs of the catalogue."""
    return songs_dim(read_table(spark, root, "song_files"))


def artists_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist records of the catalogue."""
    return artists_dim(read_table(spark, root, "song_files"))


def time_from_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every distinct second in the log."""
    return time_from_events(read_table(spark, root, "log_events"))


def time_from_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every row of the scheduled-variant fact."""
    return time_from_fact(songplays_all_job(spark, root))
