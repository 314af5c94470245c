"""DuckDB statements of the data-quality reports whose result is fixed by the inputs."""

from riverbed.plans import lake_sql
from riverbed.plans.star_sql import (ARTISTS_DIM_SQL, SONGPLAYS_ALL_SQL, SONGS_DIM_SQL,
                                     TIME_FROM_EVENTS_SQL, TIME_FROM_FACT_SQL, USERS_ACTIVE_SQL,
                                     USERS_LISTENERS_SQL)

INPUT_TABLES = ["log_events", "song_files", "event_csv_lines", "customer_landing",
                "accelerometer_landing", "step_trainer_landing"]

DQ_NON_EMPTY_GATE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {t}"
    for t in INPUT_TABLES)


def _dupes(name, sql, key):
    return (f"SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS rows FROM ({sql}) q "
            f"GROUP BY 2 HAVING count(*) > 1")


_TEXT = "strftime(start_time, '%Y-%m-%d %H:%M:%S')"
DQ_KEY_UNIQUENESS_SQL = "\nUNION ALL ".join([
    _dupes("users_active", USERS_ACTIVE_SQL, "user_id"),
    _dupes("songs_dim", SONGS_DIM_SQL, "song_id"),
    _dupes("artists_dim", ARTISTS_DIM_SQL, "artist_id"),
    _dupes("time_from_events", TIME_FROM_EVENTS_SQL, _TEXT),
    _dupes("time_from_fact", TIME_FROM_FACT_SQL, _TEXT),
])

_ZONES = [
    ("customer_landing", "SELECT * FROM customer_landing"),
    ("accelerometer_landing", "SELECT * FROM accelerometer_landing"),
    ("step_trainer_landing", "SELECT * FROM step_trainer_landing"),
    ("customer_trusted", lake_sql.CUSTOMER_TRUSTED_SQL),
    ("accelerometer_trusted", lake_sql.ACCELEROMETER_TRUSTED_SQL),
    ("customer_curated", lake_sql.CUSTOMER_CURATED_SQL),
    ("step_trainer_trusted", lake_sql.STEP_TRAINER_TRUSTED_SQL),
    ("machine_learning_curated", lake_sql.MACHINE_LEARNING_CURATED_SQL),
]

LAKEHOUSE_PROMOTION_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS zone_table, count(*) AS row_count FROM ({sql}) q" for name, sql in _ZONES)

_WIDTHS = {"customer_trusted": 10, "accelerometer_trusted": 5, "customer_curated": 10,
           "step_trainer_trusted": 11, "machine_learning_curated": 16}
DQ_COLUMN_COUNT_RULE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, 'ColumnCount > 0' AS \"check\", CAST({_WIDTHS[name]} AS BIGINT) "
    f"AS observed, '> 0' AS expected, true AS passed, count(*) AS rows FROM ({sql}) q"
    for name, sql in _ZONES if name in _WIDTHS)

__all__ = ["DQ_NON_EMPTY_GATE_SQL", "DQ_KEY_UNIQUENESS_SQL", "LAKEHOUSE_PROMOTION_SQL",
           "DQ_COLUMN_COUNT_RULE_SQL", "DQ_COLUMN_CONSTRAINTS_SQL", "SONGPLAYS_ALL_SQL"]


def _check_rows(table: str, sql: str, checks: list[tuple[str, str, str]]) -> str:
    parts = []
    for column, check, violation in checks:
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS \"check\", "
            f"count(*) FILTER (WHERE {violation}) AS violations, count(*) AS rows, "
            f"count(*) FILTER (WHERE {violation}) = 0 AS passed FROM ({sql}) q")
    return "\nUNION ALL ".join(parts)


def _max_256(columns: list[str]) -> list[tuple[str, str, str]]:
    return [(c, "max_256", f"length({c}) > 256") for c in columns]


_ONE_CHAR = "gender IS NOT NULL AND length(gender) <> 1"

DQ_COLUMN_CONSTRAINTS_SQL = "\nUNION ALL ".join([
    _check_rows("songplays_all", SONGPLAYS_ALL_SQL,
                [("start_time", "not_null", "start_time IS NULL"),
                 ("artist_id", "not_null", "artist_id IS NULL"),
                 ("userid", "not_null", "userid IS NULL")]
                + _max_256(["songplay_id", "userid", "level", "song_id", "artist_id", "location",
                            "useragent"])),
    _check_rows("users_listeners", USERS_LISTENERS_SQL,
                _max_256(["userid", "firstname", "lastname", "gender", "level"])
                + [("gender", "char_1", _ONE_CHAR)]),
    _check_rows("songs_dim", SONGS_DIM_SQL, _max_256(["song_id", "title", "artist_id"])),
    _check_rows("artists_dim", ARTISTS_DIM_SQL, _max_256(["artist_id", "name", "location"])),
    _check_rows("log_events", "SELECT * FROM log_events", [("gender", "char_1", _ONE_CHAR)]),
])
