"""Scheduled refreshes of the star schema on lasting tables, safe to repeat.

A refresh loads the log and song files that arrived since the last one, once each.  A play
without a matching song is stored apart from the matched ones of its day.  When songs
arrive, only those days' unmatched plays are matched again that hold a play of theirs, and
plays that were matched before gain a row where another song file matches too.

Fact, dimensions and the staged plays behind them change in one commit.  The fact and the
time dimension are stored in parts by the date of the log file, so past days can be reloaded
by replacing their parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from riverbed import schemas
from riverbed.functions import calendar_parts, epoch_ms_to_second, md5_surrogate_key
from riverbed.operators.filters import song_plays
from riverbed.operators.joins import SONG_KEY, catalogue_keyed
from riverbed.operators.lasting import LastingTables, Layout
from riverbed.plans import star
from riverbed.plans.pipelines import GATED_TABLES
from riverbed.plans.quality import EmptyTableError
from riverbed.streaming.ingest import take_new_files

PLAY_COLUMNS = ["song", "artist", "length", "userId", "firstName", "lastName", "gender", "level", "sessionId",
                "location", "userAgent"]
#: Plays with the songs they match.  ``first`` marks one row of each play.
STAGED_PLAYS = StructType([*[schemas.STAGING_EVENTS[c] for c in PLAY_COLUMNS], schemas.SONGPLAYS_ALL["start_time"],
                           StructField("song_id", StringType()), StructField("artist_id", StringType()),
                           StructField("first", BooleanType())])
TABLES = {
    "staging_songs": Layout(schemas.STAGING_SONGS, "staging_songs"),
    "staging_plays": Layout(STAGED_PLAYS, "staging_plays"),
    "songplays": Layout(schemas.SONGPLAYS_ALL, "songplays"),
    "users": Layout(schemas.USERS_DAG, "users"),
    "songs": Layout(schemas.SONGS, "songs"),
    "artists": Layout(schemas.ARTISTS, "artists"),
    "time": Layout(schemas.TIME, "time"),
}
BY_DAY = ["staging_plays", "songplays", "time"]
#: Parts are named by the day, whether their plays matched a song, and the run.
MATCHED, OPEN, UNDATED = "-run-", "-open-", "undated"


def star_tables(spark: SparkSession, root: str, database: str) -> LastingTables:
    """The star schema's tables, created if they are missing."""
    return LastingTables(spark, root, database, TABLES)


def _plays(log_events: DataFrame) -> DataFrame:
    """The plays of log rows with the day in the name of their file."""
    day = F.regexp_extract(F.coalesce("src_file", F.lit("")), r"(\d{4}-\d{2}-\d{2})", 1)
    return song_plays(log_events).select(*PLAY_COLUMNS, epoch_ms_to_second("ts").alias("start_time"),
                                         F.when(day == "", UNDATED).otherwise(day).alias("day"))


def _match(plays: DataFrame, songs: DataFrame, run: int) -> DataFrame:
    """Plays beside every song that matches, and the part that each row goes to."""
    same_key = Window.partitionBy(*SONG_KEY).orderBy("song_id", "artist_id")
    numbered = catalogue_keyed(songs, "song_id", "artist_id").withColumn("copy", F.row_number().over(same_key))
    kind = F.when(F.col("copy").isNull(), OPEN).otherwise(MATCHED)
    return (plays.join(numbered, list(SONG_KEY), "left")
            .withColumn("first", F.coalesce(F.col("copy") == 1, F.lit(True)))
            .withColumn("_part", F.concat("day", kind, F.lit(str(run)))))


def _store(tables: LastingTables, rows: DataFrame) -> DataFrame:
    """Write staged plays, and from them the fact's rows and their times."""
    staged = tables.write_split("staging_plays", rows, "_part")
    held = tables.parts["staging_plays"]
    counts = {p: x.rows for p, x in tables.coming("staging_plays").items() if p not in held}
    tables.write_split("songplays", staged.select(
        md5_surrogate_key("sessionId", "start_time").alias("songplay_id"), "start_time", F.col("userId").alias("userid"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("sessionid"), "location",
        F.col("userAgent").alias("useragent"), "part"), "part", counts, gathered=True)
    tables.write_split("time", staged.select("start_time", *calendar_parts("start_time"), "part"), "part", counts,
                       gathered=True)
    return staged


def _drop(tables: LastingTables, parts: list[str]) -> None:
    for table in BY_DAY:
        tables.drop(table, parts)


def _users(staged: DataFrame) -> DataFrame:
    return staged.select(F.col("userId").alias("userid"), F.col("firstName").alias("firstname"),
                         F.col("lastName").alias("lastname"), "gender", "level").distinct()


def _day(part: str) -> str:
    return part.split(MATCHED)[0].split(OPEN)[0]


def load_new(tables: LastingTables, log_events: DataFrame, song_files: DataFrame, batch: int | None = None) -> None:
    """Add log rows (with their ``src_file``) and song rows to the star, in one commit.  A
    stream batch that was loaded before changes nothing."""
    if batch is not None and batch <= tables.last_batch:
        return
    run = tables.last_run + 1
    part, known = f"run-{run}", tables.read("staging_songs")
    new_songs = tables.write("staging_songs", part, star.staged_songs(song_files))
    songs, new_keys = known.unionByName(new_songs), catalogue_keyed(new_songs).distinct()

    # Unmatched plays that a new song matches: all of their parts are matched again.
    open_parts = [p for p in tables.parts["staging_plays"] if OPEN in p]
    waiting = tables.read_parts("staging_plays", open_parts)
    hit = [r[0] for r in waiting.join(new_keys, list(SONG_KEY), "left_semi").select("_part").distinct().collect()]
    _drop(tables, hit)
    again = (tables.read_parts("staging_plays", hit)
             .withColumn("day", F.regexp_extract("_part", f"^(.*){OPEN}", 1)))
    plays = _plays(log_events)
    rows = _match(plays.unionByName(again.select(*plays.columns)), songs, run)

    # Matched plays gain a row for every further song file with their title, artist and length.
    matched = [p for p in tables.parts["staging_plays"] if MATCHED in p]
    more = catalogue_keyed(new_songs, "song_id", "artist_id").join(
        catalogue_keyed(known).distinct(), list(SONG_KEY), "left_semi")
    further = (tables.read_parts("staging_plays", matched)
               .where("first").drop("song_id", "artist_id", "first").join(more, list(SONG_KEY))
               .withColumn("first", F.lit(False))
               .withColumn("_part", F.concat(F.regexp_extract("_part", f"^(.*){MATCHED}", 1), F.lit(f"{MATCHED}{run}"))))
    staged = _store(tables, rows.select(*further.columns).unionByName(further))

    for table, found in (("users", _users(staged)), ("songs", star.songs_dim(new_songs)),
                         ("artists", star.artists_dim(new_songs))):
        tables.write(table, part, found.subtract(tables.read(table)))
    tables.commit(batch)


def reload_days(tables: LastingTables, log_events: DataFrame, days: list[dt.date]) -> None:
    """Replace the plays of past days by those of ``log_events``, the complete rows of these
    days' files.  All days change in one commit, and other days' plays keep their files."""
    run, wanted = tables.last_run + 1, {d.isoformat() for d in days}
    _drop(tables, [p for p in tables.parts["staging_plays"] if _day(p) in wanted])
    plays = _plays(log_events).where(F.col("day").isin(list(wanted)))
    _store(tables, _match(plays, tables.read("staging_songs"), run))
    # People may be gone with the old rows, so this dimension is built anew.
    tables.drop("users", tables.parts["users"])
    tables.write("users", f"run-{run}", _users(tables.read("staging_plays", coming=True)))
    tables.commit()


def plays_by_day(tables: LastingTables) -> dict[str, int]:
    """Rows of the fact by the date of the log file they came from."""
    counts: dict[str, int] = {}
    for part, held in tables.parts["songplays"].items():
        counts[_day(part)] = counts.get(_day(part), 0) + held.rows
    return counts


def refresh_star(spark: SparkSession, landing: str, root: str, database: str,
                 spelled: dict[str, str] | None = None) -> LastingTables:
    """Load the JSON files below ``<landing>/log_data`` and ``<landing>/song_data`` that no
    earlier refresh has loaded.  Progress is kept below ``root``.

    An empty fact or dimension afterwards is an error; what was loaded stays."""
    tables = star_tables(spark, root, database)
    sources = {"log_events": (f"{landing.rstrip('/')}/log_data", schemas.STAGING_EVENTS),
               "song_files": (f"{landing.rstrip('/')}/song_data", schemas.STAGING_SONGS)}
    take_new_files(spark, sources, f"{tables.root}/_progress",
                   lambda rows, batch: load_new(tables, rows["log_events"], rows["song_files"], batch), spelled)
    for table in GATED_TABLES:
        if not tables.rows(table):
            raise EmptyTableError(f"data quality check failed: table {table} has no rows")
    return tables
