"""Log files whose events are stored once, whichever run and file brings them."""

import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from conftest import as_bag, assert_same_rows, duck
from riverbed import schemas
from riverbed.plans import log_runs, log_runs_sql
from riverbed.sources.tables import read_table


def _fresh(spark, tmp_path):
    return log_runs.log_tables(spark, f"{tmp_path}/log", f"log_{uuid.uuid4().hex[:8]}")


def _rows(df):
    return as_bag(tuple(r) for r in df.collect())


def test_any_split_in_file_order_gives_the_same_report(spark, odd, tmp_path):
    log = read_table(spark, odd, "log_events")
    tables = _fresh(spark, tmp_path)
    border = "log_data/2024/12/2024-12-20"
    log_runs.load_unique(tables, log.where(F.col("src_file") < border), 0)
    log_runs.load_unique(tables, log.where(F.col("src_file") >= border), 1)
    log_runs.load_unique(tables, log, 1)  # a batch that was loaded before
    tables = log_runs.log_tables(spark, tables.root, tables.database)
    assert_same_rows(tables.read("log_files"), duck(odd, log_runs_sql.LOG_FILES_SQL))
    assert _rows(tables.read("unique_events").drop("src_file")) == _rows(log.drop("src_file").distinct())


def test_resent_events_and_stopped_runs(spark, tmp_path, monkeypatch):
    """Made-up events: one is repeated in its file and sent again by two later ones."""
    def event(ts, song, file):
        return ("art", None, None, None, 1, "l", 1.5, "free", "x", "PUT", "NextSong", None, 7, song, 200, ts, None, "8", file)

    schema = StructType([*schemas.STAGING_EVENTS, StructField("src_file", StringType())])
    first = spark.createDataFrame([event(1, "a", "f1"), event(1, "a", "f1"), event(1, None, "f1"), event(1, "a", "f2")], schema)
    second = spark.createDataFrame([event(1, "a", "f3"), event(1, None, "f3"), event(90_000_000, "a", "f3")], schema)
    tables = _fresh(spark, tmp_path)
    log_runs.load_unique(tables, first)
    stored = dict(tables.parts["unique_events"])

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "commit", stop)
        try:
            log_runs.load_unique(tables, second)
        except RuntimeError:
            pass
    tables = log_runs.log_tables(spark, tables.root, tables.database)
    assert tables.parts["unique_events"] == stored
    log_runs.load_unique(tables, second)
    assert _rows(tables.read("log_files")) == [("f1", 3, 2, 0, 1), ("f2", 1, 0, 1, 0), ("f3", 3, 1, 2, 0)]
    assert tables.rows("unique_events") == 3 and stored.items() <= tables.parts["unique_events"].items()


def test_landing_files_load_once(spark, odd, tmp_path):
    log = read_table(spark, odd, "log_events").where(F.col("src_file").contains("2024-12-1"))
    args = (spark, f"{tmp_path}/landing", f"{tmp_path}/log", f"log_{uuid.uuid4().hex[:8]}")
    for part in ("a", "b"):
        log.drop("src_file").write.json(f"{tmp_path}/landing/{part}")
        for _ in range(2):
            tables = log_runs.ingest_unique(*args)
            assert _rows(tables.read("unique_events").drop("src_file")) == _rows(log.drop("src_file").distinct())
    assert tables.read("log_files").agg(F.sum("rows")).first()[0] == 2 * log.count()


def test_events_are_shuffled_once_to_count_them(spark, odd):
    plan = log_runs.count_in_files(read_table(spark, odd, "log_events"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
