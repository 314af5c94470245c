"""Star tables and listening reports agree with independent DuckDB statements,
on the regular inputs and on the small inputs with NULLs and repeats."""

import pytest

from riverbed.plans import reports, reports_sql, star, star_sql
from conftest import assert_same_rows, duck

CASES = [
    (star.songplays_all_job, star_sql.SONGPLAYS_ALL_SQL),
    (star.songplays_matched_job, star_sql.SONGPLAYS_MATCHED_SQL),
    (star.users_active_job, star_sql.USERS_ACTIVE_SQL),
    (star.users_listeners_job, star_sql.USERS_LISTENERS_SQL),
    (star.songs_dim_job, star_sql.SONGS_DIM_SQL),
    (star.artists_dim_job, star_sql.ARTISTS_DIM_SQL),
    (star.time_from_events_job, star_sql.TIME_FROM_EVENTS_SQL),
    (star.time_from_fact_job, star_sql.TIME_FROM_FACT_SQL),
    (reports.plays_per_hour_job, reports_sql.PLAYS_PER_HOUR_SQL),
    (reports.top_songs_daily_job, reports_sql.TOP_SONGS_DAILY_SQL),
    (reports.artist_popularity_job, reports_sql.ARTIST_POPULARITY_SQL),
    (reports.session_summary_job, reports_sql.SESSION_SUMMARY_SQL),
    (reports.daily_active_users_job, reports_sql.DAILY_ACTIVE_USERS_SQL),
    (reports.plays_by_state_job, reports_sql.PLAYS_BY_STATE_SQL),
    (reports.listening_funnel_job, reports_sql.LISTENING_FUNNEL_SQL),
    (reports.song_catalogue_coverage_job, reports_sql.SONG_CATALOGUE_COVERAGE_SQL),
    (reports.star_daily_rollup_job, reports_sql.STAR_DAILY_ROLLUP_SQL),
    (reports.late_rows_report_job, reports_sql.LATE_ROWS_REPORT_SQL),
    (reports.duplicate_log_rows_job, reports_sql.DUPLICATE_LOG_ROWS_SQL),
    (reports.unmatched_plays_job, reports_sql.UNMATCHED_PLAYS_SQL),
    (reports.sessionize_by_gap_job, reports_sql.SESSIONIZE_BY_GAP_SQL),
    (reports.user_level_history_job, reports_sql.USER_LEVEL_HISTORY_SQL),
    (reports.users_latest_job, reports_sql.USERS_LATEST_SQL),
    (reports.listening_streaks_job, reports_sql.LISTENING_STREAKS_SQL),
    (reports.listener_retention_job, reports_sql.LISTENER_RETENTION_SQL),
    (reports.catalogue_near_misses_job, reports_sql.CATALOGUE_NEAR_MISSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
