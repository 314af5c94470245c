"""DuckDB statement of the report of log files whose events are stored once."""

from riverbed.plans.log_runs import EVENT

_COLUMNS = ", ".join(f'"{c}"' for c in EVENT)

LOG_FILES_SQL = f"""
WITH e AS (SELECT src_file, count(*) AS n, min(src_file) OVER (PARTITION BY {_COLUMNS}) AS first_file
           FROM log_events GROUP BY src_file, {_COLUMNS})
SELECT src_file, sum(n)::BIGINT, count(*) FILTER (first_file = src_file), count(*) FILTER (first_file <> src_file),
  (sum(n) - count(*))::BIGINT FROM e GROUP BY src_file
"""
