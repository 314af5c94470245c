"""Listening reports over the play log and the star schema.

Every report is one Catalyst plan over the raw log: filters reach the Parquet
scan, aggregations are partial on the map side (so the hot user and hot songs
are pre-combined before any shuffle), and no step gathers a user's or a day's
rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions import (epoch_ms_to_date, epoch_ms_to_hour_start, epoch_ms_to_second,
                                int_div, state_codes)
from riverbed.functions.timefns import MS_PER_HOUR
from riverbed.operators.filters import known_user, song_plays
from riverbed.operators.joins import SONG_KEY, catalogue_keyed, song_is_known
from riverbed.operators.latest import latest_per_key, merge_latest
from riverbed.operators.sequence import with_previous, with_running_sum
from riverbed.operators.topk import top_k_with_ties
from riverbed.plans.star import songplays_all, time_from_events
from riverbed.session import reliable_checkpoint, work_dir
from riverbed.sources.tables import read_table

SESSION_GAP_MS = 30 * 60 * 1000


def _named_user(col: str = "userId"):
    """The user id when it is neither NULL nor empty, else NULL."""
    return F.when(F.col(col) != "", F.col(col))


def plays_per_hour(events: DataFrame) -> DataFrame:
    """Plays are first combined per (hour, user, session), so the two distinct
    counts run over those combinations rather than over every play."""
    per_pair = (song_plays(events)
                .groupBy(epoch_ms_to_hour_start("ts").alias("hour_start"), "userId", "sessionId")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("level") == "paid").alias("_paid")))
    return (per_pair.groupBy("hour_start")
            .agg(F.sum("_n").cast("long").alias("plays"),
                 F.countDistinct(_named_user()).alias("listeners"),
                 F.countDistinct("sessionId").alias("sessions"),
                 F.sum("_paid").cast("long").alias("paid_plays")))


def top_songs_daily(events: DataFrame, k: int = 10) -> DataFrame:
    plays = song_plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    per_song = (plays.groupBy(epoch_ms_to_date("ts").alias("day"), "song", "artist")
                .agg(F.count(F.lit(1)).alias("plays"),
                     F.countDistinct(_named_user()).alias("listeners")))
    top = top_k_with_ties(per_song, ["day"], ["song", "artist"], "plays", k)
    return top.select("day", "rank", "song", "artist", "plays", "listeners")


def artist_popularity(events: DataFrame, songs: DataFrame) -> DataFrame:
    fact = songplays_all(events, songs).where(F.col("artist_id").isNotNull())
    return (fact.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("userid").alias("listeners"),
                 (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).cast("double")
                 .alias("paid_share"),
                 F.min("start_time").alias("first_play"), F.max("start_time").alias("last_play")))


def session_summary(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull())
    return (rows.groupBy("userId", "sessionId")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == "NextSong").alias("plays"),
                 F.countDistinct("song", "artist").alias("distinct_songs"),
                 F.max("itemInSession").alias("max_item"),
                 F.max_by("level", F.struct("ts", "itemInSession", "level")).alias("level_at_end")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Two aggregation levels instead of three distinct counts: per (day, user)
    flags and row counts first (combined on the map side, so a hot user is one
    row per task), then per day.  No row is expanded per distinct count."""
    named = F.col("userId").isNotNull() & (F.col("userId") != "")
    active = named & (F.col("auth") == "Logged In")
    per_user = (events.groupBy(epoch_ms_to_date("ts").alias("day"), "userId")
                .agg(F.max(active).alias("_a"),
                     F.max(active & (F.col("level") == "paid")).alias("_p"),
                     F.max(active & (F.col("level") == "free")).alias("_f"),
                     F.count_if(F.col("status") == 404).alias("_e"),
                     F.count_if(F.col("page") == "Submit Upgrade").alias("_u"),
                     F.count_if(F.col("auth") == "Logged Out").alias("_o")))
    return (per_user.groupBy("day")
            .agg(F.count_if(F.col("_a")).alias("active_users"),
                 F.count_if(F.col("_p")).alias("paid_users"),
                 F.count_if(F.col("_f")).alias("free_users"),
                 F.sum("_e").cast("long").alias("errors"),
                 F.sum("_u").cast("long").alias("upgrades"),
                 F.sum("_o").cast("long").alias("logged_out_rows")))


def plays_by_state(events: DataFrame) -> DataFrame:
    plays = song_plays(events).select(F.explode(state_codes("location")).alias("state"), "userId")
    return plays.groupBy("state").agg(F.count(F.lit(1)).alias("plays"),
                                      F.countDistinct(_named_user()).alias("listeners"))


def listening_funnel(events: DataFrame) -> DataFrame:
    page, level = F.col("page"), F.col("level")
    return (known_user(events).groupBy(F.col("userId").alias("user_id"))
            .agg(F.count_if((page == "NextSong") & (level == "free")).alias("free_plays"),
                 F.count_if((page == "NextSong") & (level == "paid")).alias("paid_plays"),
                 F.count_if(page == "Upgrade").alias("upgrade_page_views"),
                 F.count_if(page == "Submit Upgrade").alias("upgrades"),
                 F.count_if(page == "Submit Downgrade").alias("downgrades"),
                 F.min(F.when(level == "paid", F.col("ts"))).alias("first_paid_ts")))


def song_catalogue_coverage(events: DataFrame, songs: DataFrame) -> DataFrame:
    plays = song_is_known(song_plays(events).select("ts", *SONG_KEY), songs)
    return (plays.groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if("matched").alias("matched"))
            .withColumn("coverage", (F.col("matched") / F.col("plays")).cast("double")))


def star_daily_rollup(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows joined to the time dimension, combined per report cell, user
    and song first, so the two distinct counts run over those combinations."""
    fact = songplays_all(events, songs)
    time_dim = time_from_events(events)
    cell = ["year", "week", "weekday", "hour", "level"]
    per_pair = (fact.join(time_dim, "start_time").groupBy(*cell, "userid", "song_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_pair.groupBy(*cell)
            .agg(F.sum("_n").cast("long").alias("plays"), F.countDistinct("userid").alias("listeners"),
                 F.countDistinct("song_id").alias("songs")))


def file_date(src_col: str = "src_file"):
    """The ``YYYY-MM-DD`` date in a log file's name."""
    return F.to_date(F.regexp_extract(F.col(src_col), r"(\d{4}-\d{2}-\d{2})", 1))


def late_rows_report(events: DataFrame) -> DataFrame:
    rows = events.select(file_date().alias("file_date"), epoch_ms_to_date("ts").alias("event_date"),
                         "userId")
    return (rows.groupBy("file_date", F.datediff("file_date", "event_date").cast("int")
                         .alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(_named_user()).alias("users")))


LOG_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
               "level", "location", "method", "page", "registration", "sessionId", "song",
               "status", "ts", "userAgent", "userId"]


def duplicate_log_rows(events: DataFrame) -> DataFrame:
    """Events recorded more than once: all eighteen log columns equal (NULLs
    group together), the file aside."""
    g = (events.groupBy(*LOG_COLUMNS)
         .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("src_file").alias("files"))
         .where(F.col("copies") > 1))
    return g.select("sessionId", "itemInSession", "ts", "userId", "copies", "files")


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    plays = song_plays(events).select(*SONG_KEY, "userId")
    exact = catalogue_keyed(songs).distinct()
    unmatched = plays.join(exact, list(SONG_KEY), "left_anti")
    titled = (songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
              .distinct().withColumn("near_title", F.lit(True)))
    agg = unmatched.groupBy(*SONG_KEY).agg(F.count(F.lit(1)).alias("plays"),
                                           F.countDistinct("userId").alias("users"))
    return (agg.join(titled, ["song", "artist"], "left")
            .withColumn("near_title", F.coalesce("near_title", F.lit(False)))
            .select("song", "artist", "length", "plays", "users", "near_title"))


def sessionize_by_gap(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from event times: a new one starts after a gap longer
    than ``gap_ms``.  Per-user order is handled in day buckets, see
    :mod:`riverbed.operators.sequence` (hour buckets here).  The distinct (user, time) pairs and
    the session-start flags are checkpointed, so the log is scanned once and
    each step reads a compact table."""
    pairs = reliable_checkpoint(
        known_user(events).where(F.col("ts").isNotNull())
        .select(F.col("userId").alias("user_id"), "ts").distinct()
        .withColumn("_hour", int_div("ts", MS_PER_HOUR)))
    p = with_previous(pairs, ["user_id"], ["ts"], "_hour", ["ts"])
    p = reliable_checkpoint(p.withColumn(
        "_new", F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms), 1)
        .otherwise(0)))
    s = with_running_sum(p, ["user_id"], ["ts"], "_hour", "_new", "session_no")
    return (s.groupBy("user_id", F.col("session_no").cast("int").alias("session_no"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events")))


def user_level_history(events: DataFrame) -> DataFrame:
    """Type-2 periods of each user's level: runs of equal level in ts order
    (ties by level), with the next period's start as ``valid_to``."""
    rows = reliable_checkpoint(
        known_user(events).where(F.col("level").isNotNull() & F.col("ts").isNotNull())
        .select(F.col("userId").alias("user_id"), "ts", "level").distinct()
        .withColumn("_hour", int_div("ts", MS_PER_HOUR)))
    p = with_previous(rows, ["user_id"], ["ts", "level"], "_hour", ["level"])
    starts = reliable_checkpoint(
        p.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
        .select("user_id", F.col("ts").alias("valid_from"), "level", "_hour"))
    nxt = with_previous(starts, ["user_id"], ["valid_from", "level"], "_hour", ["valid_from"],
                        prefix="next_", ascending=False)
    return nxt.select("user_id", "level", "valid_from",
                      F.col("next_valid_from").alias("valid_to"),
                      F.col("next_valid_from").isNull().alias("is_current"))


def listening_streaks(events: DataFrame) -> DataFrame:
    """Per user: days with plays, the longest run of consecutive such days
    (earliest on ties) and the last such day.  Runs are found by the
    gaps-and-islands rule (day minus its rank is constant within a run) over
    one row per user and day, so a user's window holds at most one row per
    calendar day."""
    days = (known_user(song_plays(events)).select(F.col("userId").alias("user_id"),
                                                  epoch_ms_to_date("ts").alias("day")).distinct())
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "_island").agg(F.count(F.lit(1)).alias("_len"),
                                                     F.min("day").alias("_start"))
    best = runs.groupBy("user_id").agg(
        F.sum("_len").alias("active_days"),
        F.max_by(F.struct(F.col("_len").cast("int").alias("len"), F.col("_start").alias("start")),
                 F.struct(F.col("_len"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("_start"))))
        .alias("_best"))
    last = days.groupBy("user_id").agg(F.max("day").alias("last_day"))
    return best.join(last, "user_id").select(
        "user_id", F.col("active_days").cast("long").alias("active_days"),
        F.col("_best.len").alias("longest_streak"), F.col("_best.start").alias("longest_streak_start"),
        "last_day")


# A catalogue duration within this distance of a play's length, but not equal
# to it, is a near miss (durations carry five decimals; the last one differs).
NEAR_MISS_TOLERANCE = 0.0001


def catalogue_near_misses(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays without an exact catalogue match whose length differs from a
    catalogue song of the same title and artist by less than the tolerance,
    with that song's id and duration and the number of such plays."""
    plays = song_plays(events).select(*SONG_KEY)
    exact = catalogue_keyed(songs).distinct()
    unmatched = plays.join(exact, list(SONG_KEY), "left_anti")
    per_key = unmatched.groupBy(*SONG_KEY).agg(F.count(F.lit(1)).alias("plays"))
    cat = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                       "song_id", F.col("duration").alias("catalogue_duration")).distinct()
    near = per_key.join(cat, ["song", "artist"]).where(
        (F.abs(F.col("length") - F.col("catalogue_duration")) < NEAR_MISS_TOLERANCE))
    return near.select("song", "artist", "length", "song_id", "catalogue_duration", "plays")


USER_ORDER = ["ts", "src_file", "itemInSession", "level", "location", "firstName", "lastName",
              "gender"]
USER_STATE_COLUMNS = ["userId", "ts", "src_file", "itemInSession", "level", "location",
                      "firstName", "lastName", "gender"]


def user_state(events: DataFrame) -> DataFrame:
    """Keyed user table in its stored form: the winning row's ordering and
    value columns per user, plus the event count, ready for later merges."""
    return latest_per_key(known_user(events).select(*USER_STATE_COLUMNS), ["userId"], USER_ORDER,
                          count_as="events")


def merge_user_state(state: DataFrame, events: DataFrame) -> DataFrame:
    return merge_latest(state, known_user(events).select(*USER_STATE_COLUMNS), ["userId"],
                        USER_ORDER, count_col="events")


def users_latest_view(state: DataFrame) -> DataFrame:
    return state.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "location", "level",
                        epoch_ms_to_second("ts").alias("last_seen"), "events")


def users_latest(events: DataFrame) -> DataFrame:
    return users_latest_view(user_state(events))


def listener_retention(events: DataFrame) -> DataFrame:
    """Of the listeners who first played in a week, those who played again in each later week,
    up to the last week of the log.  Weeks begin on Monday; weeks without a return have 0."""
    plays = known_user(song_plays(events)).where(F.col("ts").isNotNull())
    weeks = plays.select("userId", F.trunc(epoch_ms_to_date("ts"), "week").alias("week")).distinct()
    first = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    returned = (weeks.join(first, "userId").groupBy("cohort_week", since.alias("weeks_since"))
                .agg(F.count(F.lit(1)).alias("listeners")))
    # A row for each pair of weeks at most from here on.
    last = F.max(F.max(F.date_add("cohort_week", F.col("weeks_since") * 7))).over(Window.partitionBy())
    cohorts = (returned.groupBy("cohort_week").agg(
        F.max(F.when(F.col("weeks_since") == 0, F.col("listeners"))).alias("cohort_size"), last.alias("last_week"))
        .withColumn("weeks_since", F.explode(F.sequence(
            F.lit(0), (F.datediff("last_week", "cohort_week") / 7).cast("int")))))
    listeners = F.coalesce("listeners", F.lit(0))
    return cohorts.join(returned, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", listeners.alias("listeners"),
        (listeners / F.col("cohort_size")).alias("retention"))


# Jobs over a folder of input tables.

def _log(spark, root):
    return read_table(spark, root, "log_events")


def _log_songs(spark, root):
    return read_table(spark, root, "log_events"), read_table(spark, root, "song_files")


def plays_per_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners, sessions and paid plays per UTC hour."""
    return plays_per_hour(_log(spark, root))


def top_songs_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played songs of each UTC day, ties included."""
    return top_songs_daily(_log(spark, root))


def artist_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners, paid share and first/last play per matched artist."""
    return artist_popularity(*_log_songs(spark, root))


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user, session) with its span, size and songs."""
    return session_summary(_log(spark, root))


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Active, paid and free users, errors, upgrades and logged-out rows per day."""
    return daily_active_users(_log(spark, root))


def plays_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per US state code of the listener's location."""
    return plays_by_state(_log(spark, root))


def listening_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Per user: free and paid plays, upgrade views, upgrades, downgrades."""
    return listening_funnel(_log(spark, root))


def song_catalogue_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's plays that the catalogue resolves exactly."""
    return song_catalogue_coverage(*_log_songs(spark, root))


def star_daily_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and songs by year, week, weekday, hour and level."""
    return star_daily_rollup(*_log_songs(spark, root))


def late_rows_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and users per file date and lag behind the event's own day."""
    return late_rows_report(_log(spark, root))


def duplicate_log_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Events recorded more than once, with copy and file counts."""
    return duplicate_log_rows(_log(spark, root))


def unmatched_plays_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays without an exact catalogue match, grouped by song, artist, length."""
    return unmatched_plays(*_log_songs(spark, root))


def sessionize_by_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """Sessions rebuilt from event times with a 30-minute gap."""
    return sessionize_by_gap(_log(spark, root))


def user_level_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each user's subscription level."""
    return user_level_history(_log(spark, root))


def users_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the keyed user table by merging two halves of the log files into
    a persistent table, then read the current view of it."""
    events = _log(spark, root)
    half = F.pmod(F.xxhash64("src_file"), F.lit(2))
    path = work_dir(spark, "users_latest")
    user_state(events.where(half == 0)).write.parquet(f"{path}/v0")
    merged = merge_user_state(spark.read.parquet(f"{path}/v0"), events.where(half == 1))
    merged.write.parquet(f"{path}/v1")
    return users_latest_view(spark.read.parquet(f"{path}/v1"))


def listening_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Per user: play days and the longest run of consecutive play days."""
    return listening_streaks(_log(spark, root))


def catalogue_near_misses_job(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched plays whose length is a near miss of a catalogue duration."""
    return catalogue_near_misses(*_log_songs(spark, root))


def listener_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of listeners by the week of their first play."""
    return listener_retention(_log(spark, root))
