"""DuckDB statements of the consolidated play file, the typed rows and the
keyed tables with their lookups."""

from riverbed.plans.keyed import (LOOKUP_ITEM, LOOKUP_SESSION, LOOKUP_TITLE, LOOKUP_USER,
                                  LOOKUP_USER_SESSION)

EVENT_CSV_CONSOLIDATION_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv_lines WHERE artist <> ''
"""

_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

CSV_ROWS_TYPED_SQL = f"""
WITH t AS (
  SELECT src_file, {_WHOLE.format(c='sessionId')} AS sessionId,
    {_WHOLE.format(c='itemInSession')} AS itemInSession, {_WHOLE.format(c='userId')} AS userId,
    artist, song,
    CASE WHEN regexp_full_match(trim(length), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(trim(length) AS FLOAT) END AS length,
    firstName, lastName, trim(length) = '' AS no_length
  FROM event_csv_lines WHERE artist <> '')
SELECT src_file, sessionId, itemInSession, userId, artist, song, length, firstName, lastName FROM t
WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL AND userId IS NOT NULL
  AND (no_length OR length IS NOT NULL)
"""

SONGS_BY_SESSION_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY
    src_file DESC NULLS LAST, userId DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
    length DESC NULLS LAST) AS rn FROM ({CSV_ROWS_TYPED_SQL}) t)
SELECT sessionId, itemInSession, artist, length, song AS song_title FROM r WHERE rn = 1
"""

SONGS_BY_USER_SESSION_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession ORDER BY
    src_file DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST, length DESC NULLS LAST,
    firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn FROM ({CSV_ROWS_TYPED_SQL}) t)
SELECT userId, sessionId, itemInSession, artist, song AS song_title, firstName AS first_name,
  lastName AS last_name FROM r WHERE rn = 1
"""

LISTENERS_BY_SONG_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY song, userId ORDER BY
    src_file DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn
  FROM ({CSV_ROWS_TYPED_SQL}) t)
SELECT song AS song_title, userId, firstName AS first_name, lastName AS last_name FROM r WHERE rn = 1
"""

LOOKUP_SESSION_ITEM_SQL = f"""
SELECT artist, song_title, length FROM ({SONGS_BY_SESSION_SQL}) k
WHERE sessionId = {LOOKUP_SESSION} AND itemInSession = {LOOKUP_ITEM}
"""

LOOKUP_USER_SESSION_SQL = f"""
SELECT itemInSession AS position, artist, song_title, first_name, last_name
FROM ({SONGS_BY_USER_SESSION_SQL}) k
WHERE userId = {LOOKUP_USER} AND sessionId = {LOOKUP_USER_SESSION} ORDER BY position
"""

LOOKUP_SONG_LISTENERS_SQL = f"""
SELECT userId, first_name, last_name FROM ({LISTENERS_BY_SONG_SQL}) k
WHERE song_title = '{LOOKUP_TITLE}' ORDER BY userId
"""

KEYED_TABLES_BUILD_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql}) q"
    for name, sql in [("event_datafile", EVENT_CSV_CONSOLIDATION_SQL),
                      ("songs_by_session_id", SONGS_BY_SESSION_SQL),
                      ("songs_by_user_id", SONGS_BY_USER_SESSION_SQL),
                      ("songs_by_song_title", LISTENERS_BY_SONG_SQL)])
