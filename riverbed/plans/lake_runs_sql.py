"""DuckDB statement of the report on withdrawn research consent."""

from riverbed.plans.lake_sql import (ACCELEROMETER_TRUSTED_SQL, CUSTOMER_CURATED_SQL, CUSTOMER_LATEST_RECORD_SQL,
                                     CUSTOMER_TRUSTED_SQL, MACHINE_LEARNING_CURATED_SQL, STEP_TRAINER_TRUSTED_SQL)

_PEOPLE = [("customer_trusted", CUSTOMER_TRUSTED_SQL, "email IN (FROM gone)"),
           ("accelerometer_trusted", ACCELEROMETER_TRUSTED_SQL, '"user" IN (FROM gone)'),
           ("customer_curated", CUSTOMER_CURATED_SQL, "email IN (FROM gone)"),
           ("step_trainer_trusted", STEP_TRAINER_TRUSTED_SQL, "email IN (FROM gone)"),
           ("machine_learning_curated", MACHINE_LEARNING_CURATED_SQL, 'email IN (FROM gone) OR "user" IN (FROM gone)')]

RESEARCH_CONSENT_WITHDRAWAL_SQL = f"""
WITH gone AS (SELECT email FROM ({CUSTOMER_LATEST_RECORD_SQL}) WHERE coalesce(sharewithresearchasofdate, 0) = 0),
""" + "counts AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {gone}) AS rows_removed FROM ({sql})"
    for table, sql, gone in _PEOPLE) + ") SELECT *, rows_before - rows_removed AS rows_after FROM counts"
