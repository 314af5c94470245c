"""Lakehouse zone tables and sensor reports agree with DuckDB statements."""

import pytest

from riverbed.plans import lake, lake_runs, lake_runs_sql, lake_sql
from conftest import assert_same_rows, duck

CASES = [
    (lake.customer_landing_to_trusted_job, lake_sql.CUSTOMER_TRUSTED_SQL),
    (lake.customer_trusted_literal_job, lake_sql.CUSTOMER_TRUSTED_LITERAL_SQL),
    (lake.accelerometer_landing_to_trusted_job, lake_sql.ACCELEROMETER_TRUSTED_SQL),
    (lake.customer_trusted_to_curated_job, lake_sql.CUSTOMER_CURATED_SQL),
    (lake.step_trainer_trusted_job, lake_sql.STEP_TRAINER_TRUSTED_SQL),
    (lake.step_trainer_trusted_curated_job, lake_sql.STEP_TRAINER_TRUSTED_CURATED_SQL),
    (lake.machine_learning_curated_job, lake_sql.MACHINE_LEARNING_CURATED_SQL),
    (lake.machine_learning_curated_same_user_job, lake_sql.MACHINE_LEARNING_CURATED_SAME_USER_SQL),
    (lake.phone_session_stats_job, lake_sql.PHONE_SESSION_STATS_SQL),
    (lake.device_daily_usage_job, lake_sql.DEVICE_DAILY_USAGE_SQL),
    (lake.consent_summary_job, lake_sql.CONSENT_SUMMARY_SQL),
    (lake.duplicate_serial_report_job, lake_sql.DUPLICATE_SERIAL_REPORT_SQL),
    (lake.customer_latest_record_job, lake_sql.CUSTOMER_LATEST_RECORD_SQL),
    (lake_runs.research_consent_withdrawal_job, lake_runs_sql.RESEARCH_CONSENT_WITHDRAWAL_SQL),
    (lake.customer_identity_groups_job, lake_sql.CUSTOMER_IDENTITY_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
