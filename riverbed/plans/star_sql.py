"""DuckDB statements of the star-schema tables, used to test the Spark jobs
over the same input tables registered as views under their own names."""

START_TIME = "TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000)"

SONGPLAYS_ALL_SQL = f"""
WITH plays AS (
  SELECT *, {START_TIME} AS start_time FROM log_events WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
  p.start_time, p.userId AS userid, p.level, s.song_id, s.artist_id, p.sessionId AS sessionid,
  p.location, p.userAgent AS useragent
FROM plays p LEFT JOIN song_files s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

SONGPLAYS_MATCHED_SQL = f"""
WITH m AS (
  SELECT DISTINCT {START_TIME} AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
    e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM log_events e JOIN song_files s
    ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
  WHERE e.page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
    level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST,
    location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM m
"""

USERS_ACTIVE_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_events WHERE page NOT IN ('Login', 'Home', 'About', 'Help')
"""

USERS_LISTENERS_SQL = """
SELECT DISTINCT userId AS userid, firstName AS firstname, lastName AS lastname, gender, level
FROM log_events WHERE page = 'NextSong'
"""

SONGS_DIM_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files"

ARTISTS_DIM_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM song_files
"""

CALENDAR = """start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday"""

TIME_FROM_EVENTS_SQL = f"""
WITH s AS (SELECT DISTINCT {START_TIME} AS start_time FROM log_events WHERE ts IS NOT NULL)
SELECT {CALENDAR} FROM s
"""

TIME_FROM_FACT_SQL = f"""
WITH f AS ({SONGPLAYS_ALL_SQL})
SELECT {CALENDAR} FROM f
"""
