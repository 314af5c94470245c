"""DuckDB statements of the listening reports, used to test the Spark jobs."""

from riverbed.plans.star_sql import CALENDAR, SONGPLAYS_ALL_SQL, START_TIME, TIME_FROM_EVENTS_SQL

DAY = "DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER)"
NAMED_USER = "CASE WHEN userId <> '' THEN userId END"

PLAYS_PER_HOUR_SQL = f"""
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds((ts // 3600000) * 3600) AS hour_start,
  count(*) AS plays, count(DISTINCT {NAMED_USER}) AS listeners,
  count(DISTINCT sessionId) AS sessions, count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM log_events WHERE page = 'NextSong' GROUP BY 1
"""

TOP_SONGS_DAILY_SQL = f"""
WITH d AS (
  SELECT {DAY} AS day, song, artist, count(*) AS plays, count(DISTINCT {NAMED_USER}) AS listeners
  FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY plays DESC) AS INTEGER) AS rank FROM d)
SELECT day, rank, song, artist, plays, listeners FROM r WHERE rank <= 10
"""

ARTIST_POPULARITY_SQL = f"""
WITH f AS ({SONGPLAYS_ALL_SQL})
SELECT artist_id, count(*) AS plays, count(DISTINCT userid) AS listeners,
  CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share,
  min(start_time) AS first_play, max(start_time) AS last_play
FROM f WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

SESSION_SUMMARY_SQL = """
SELECT userId, sessionId, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT [song, artist]) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
  max(itemInSession) AS max_item,
  (array_agg(level ORDER BY ts DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC NULLS LAST))[1]
    AS level_at_end
FROM log_events WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY userId, sessionId
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {DAY} AS day,
  count(DISTINCT CASE WHEN auth = 'Logged In' AND userId <> '' THEN userId END) AS active_users,
  count(DISTINCT CASE WHEN auth = 'Logged In' AND userId <> '' AND level = 'paid' THEN userId END) AS paid_users,
  count(DISTINCT CASE WHEN auth = 'Logged In' AND userId <> '' AND level = 'free' THEN userId END) AS free_users,
  count(*) FILTER (WHERE status = 404) AS errors,
  count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
  count(*) FILTER (WHERE auth = 'Logged Out') AS logged_out_rows
FROM log_events GROUP BY 1
"""

PLAYS_BY_STATE_SQL = f"""
WITH p AS (
  SELECT userId, CASE WHEN location IS NULL OR strpos(location, ', ') = 0 THEN [NULL::VARCHAR]
    ELSE string_split(regexp_extract(location, '^.*, (.*)$', 1), '-') END AS parts
  FROM log_events WHERE page = 'NextSong'),
e AS (SELECT userId, unnest(parts) AS state FROM p)
SELECT state, count(*) AS plays, count(DISTINCT {NAMED_USER}) AS listeners FROM e GROUP BY state
"""

LISTENING_FUNNEL_SQL = """
SELECT userId AS user_id,
  count(*) FILTER (WHERE page = 'NextSong' AND level = 'free') AS free_plays,
  count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays,
  count(*) FILTER (WHERE page = 'Upgrade') AS upgrade_page_views,
  count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
  count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
  min(ts) FILTER (WHERE level = 'paid') AS first_paid_ts
FROM log_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId
"""

SONG_CATALOGUE_COVERAGE_SQL = f"""
WITH k AS (SELECT DISTINCT title, artist_name, duration FROM song_files),
p AS (
  SELECT {DAY} AS day, k.title IS NOT NULL AS m
  FROM log_events l LEFT JOIN k ON l.song = k.title AND l.artist = k.artist_name AND l.length = k.duration
  WHERE l.page = 'NextSong')
SELECT day, count(*) AS plays, count(*) FILTER (WHERE m) AS matched,
  CAST(count(*) FILTER (WHERE m) AS DOUBLE) / count(*) AS coverage
FROM p GROUP BY day
"""

STAR_DAILY_ROLLUP_SQL = f"""
WITH f AS ({SONGPLAYS_ALL_SQL}), t AS ({TIME_FROM_EVENTS_SQL})
SELECT t.year, t.week, t.weekday, t.hour, f.level, count(*) AS plays,
  count(DISTINCT f.userid) AS listeners, count(DISTINCT f.song_id) AS songs
FROM f JOIN t ON f.start_time = t.start_time GROUP BY 1, 2, 3, 4, 5
"""

LATE_ROWS_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(regexp_extract(src_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date,
    {DAY} AS event_date, userId FROM log_events)
SELECT file_date, CAST(file_date - event_date AS INTEGER) AS lag_days, count(*) AS rows,
  count(DISTINCT {NAMED_USER}) AS users
FROM r GROUP BY 1, 2
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT sessionId, itemInSession, ts, userId, copies, files FROM (
  SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
    page, registration, sessionId, song, status, ts, userAgent, userId,
    count(*) AS copies, count(DISTINCT src_file) AS files
  FROM log_events
  GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
    page, registration, sessionId, song, status, ts, userAgent, userId) g
WHERE copies > 1
"""

UNMATCHED_PLAYS_SQL = """
WITH k AS (SELECT DISTINCT title, artist_name, duration FROM song_files),
t AS (SELECT DISTINCT title, artist_name FROM song_files),
u AS (
  SELECT l.song, l.artist, l.length, l.userId FROM log_events l
  WHERE l.page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM k WHERE k.title = l.song AND k.artist_name = l.artist AND k.duration = l.length)),
a AS (SELECT song, artist, length, count(*) AS plays, count(DISTINCT userId) AS users
      FROM u GROUP BY song, artist, length)
SELECT a.song, a.artist, a.length, a.plays, a.users, t.title IS NOT NULL AS near_title
FROM a LEFT JOIN t ON t.title = a.song AND t.artist_name = a.artist
"""

SESSIONIZE_BY_GAP_SQL = """
WITH p AS (SELECT DISTINCT userId AS user_id, ts FROM log_events
           WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS new
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no FROM f)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start,
  max(ts) AS session_end, count(*) AS events
FROM s GROUP BY user_id, session_no
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT userId AS user_id, ts, level FROM log_events
           WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev FROM r),
s AS (SELECT user_id, level, ts AS valid_from FROM c WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, valid_from,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS valid_to,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) IS NULL AS is_current
FROM s
"""

USERS_LATEST_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
      src_file DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC NULLS LAST,
      location DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
      gender DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY userId) AS events
  FROM log_events WHERE userId IS NOT NULL AND userId <> '')
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, location, level,
  {START_TIME} AS last_seen, events
FROM r WHERE rn = 1
"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userId AS user_id, {DAY} AS day FROM log_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, island, count(*) AS len, min(day) AS start FROM i GROUP BY 1, 2),
b AS (SELECT user_id, sum(len) AS active_days,
        (array_agg(len ORDER BY len DESC, start ASC))[1] AS longest_streak,
        (array_agg(start ORDER BY len DESC, start ASC))[1] AS longest_streak_start
      FROM r GROUP BY user_id),
l AS (SELECT user_id, max(day) AS last_day FROM d GROUP BY user_id)
SELECT b.user_id, CAST(b.active_days AS BIGINT) AS active_days, CAST(b.longest_streak AS INTEGER) AS longest_streak,
  b.longest_streak_start, l.last_day
FROM b JOIN l USING (user_id)
"""

CATALOGUE_NEAR_MISSES_SQL = """
WITH k AS (SELECT DISTINCT title, artist_name, duration FROM song_files),
u AS (
  SELECT l.song, l.artist, l.length, count(*) AS plays FROM log_events l
  WHERE l.page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM k WHERE k.title = l.song AND k.artist_name = l.artist AND k.duration = l.length)
  GROUP BY 1, 2, 3),
c AS (SELECT DISTINCT title, artist_name, song_id, duration FROM song_files)
SELECT u.song, u.artist, u.length, c.song_id, c.duration AS catalogue_duration, u.plays
FROM u JOIN c ON c.title = u.song AND c.artist_name = u.artist
WHERE abs(u.length - c.duration) < 0.0001
"""

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["CALENDAR"]

LISTENER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT userId, CAST(date_trunc('week', DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER)) AS DATE) AS week
           FROM log_events WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
f AS (SELECT userId, min(week) AS cohort_week FROM p GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1),
w AS (SELECT unnest(generate_series((SELECT min(week) FROM p), (SELECT max(week) FROM p), INTERVAL 7 DAY))::DATE AS week)
SELECT s.cohort_week, CAST((w.week - s.cohort_week) // 7 AS INTEGER) AS weeks_since, any_value(cohort_size) AS cohort_size,
  count(p.userId) AS listeners, count(p.userId) / any_value(cohort_size) AS retention
FROM s JOIN w ON w.week >= s.cohort_week JOIN f ON f.cohort_week = s.cohort_week
LEFT JOIN p ON p.userId = f.userId AND p.week = w.week GROUP BY 1, 2
"""
