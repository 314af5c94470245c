"""DuckDB statements of the warehouse loads' results."""

from riverbed.plans.star_sql import (ARTISTS_DIM_SQL, SONGPLAYS_ALL_SQL, SONGPLAYS_MATCHED_SQL,
                                     SONGS_DIM_SQL, START_TIME, TIME_FROM_EVENTS_SQL,
                                     USERS_ACTIVE_SQL, USERS_LISTENERS_SQL)
from riverbed.plans.lake_sql import CUSTOMER_TRUSTED_SQL


def _counts(pairs):
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) q"
                               for name, sql in pairs)


WAREHOUSE_LOAD_SQL = _counts([
    ("staging_events", "SELECT * FROM log_events"), ("staging_songs", "SELECT * FROM song_files"),
    ("songplays", SONGPLAYS_MATCHED_SQL), ("users", USERS_ACTIVE_SQL), ("songs", SONGS_DIM_SQL),
    ("artists", ARTISTS_DIM_SQL), ("time", TIME_FROM_EVENTS_SQL)])

HOURLY_REFRESH_SQL = _counts([
    ("staging_events", "SELECT * FROM log_events"), ("staging_songs", "SELECT * FROM song_files"),
    ("songplays", SONGPLAYS_ALL_SQL), ("users", USERS_LISTENERS_SQL), ("songs", SONGS_DIM_SQL),
    ("artists", ARTISTS_DIM_SQL), ("time", SONGPLAYS_ALL_SQL)])

SONGPLAY_DENSE_IDS_SQL = f"""
WITH m AS (
  SELECT DISTINCT {START_TIME} AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
    e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM log_events e JOIN song_files s
    ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
  WHERE e.page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY start_time >= TIMESTAMP '2025-01-01 00:00:00',
    start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST,
    artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
    user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM m
"""

DIMENSION_LOAD_MODES_SQL = f"""
SELECT 'truncate-insert' AS mode, *, CAST(1 AS BIGINT) AS copies FROM ({SONGS_DIM_SQL}) a
UNION ALL
SELECT 'append' AS mode, *, CAST(2 AS BIGINT) AS copies FROM ({SONGS_DIM_SQL}) b
"""

STAGE_APPEND_TWICE_SQL = """
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
  song_id, title, duration, year FROM song_files
UNION ALL
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
  song_id, title, duration, year FROM song_files
"""

SQL_TRANSFORM_SQL = f"""
WITH o AS ({CUSTOMER_TRUSTED_SQL}),
  r AS (SELECT serialnumber, MIN(distancefromobject) AS nearest, MAX(distancefromobject) AS farthest
        FROM step_trainer_landing GROUP BY serialnumber)
SELECT o.serialnumber, COUNT(DISTINCT o.email), ANY_VALUE(r.nearest), ANY_VALUE(r.farthest)
FROM o LEFT JOIN r ON r.serialnumber = o.serialnumber GROUP BY o.serialnumber
"""
