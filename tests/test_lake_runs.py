"""Lasting zone tables: incremental runs and withdrawn consent."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from riverbed.plans import lake, lake_runs
from riverbed.session import work_dir
from riverbed.sources.tables import read_table

LANDING = [t for _, t, _ in lake.LANDING_ENTITIES]


def _fresh(spark, tmp_path):
    return lake_runs.zone_tables(spark, f"{tmp_path}/zones", f"zones_{uuid.uuid4().hex[:8]}")


def _expected(c, a, s):
    ct = lake.customer_trusted(c)
    at, st = lake.accelerometer_trusted(a, ct), lake.step_trainer_trusted(s, ct)
    return {"customer_trusted": ct, "accelerometer_trusted": at, "customer_curated": lake.customer_curated(ct, a),
            "step_trainer_trusted": st, "machine_learning_curated": lake.machine_learning_curated(st, at)}


def _rows(df):
    return as_bag(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, odd):
    return {t: read_table(spark, odd, t).sample(0.2, 1) if t != "customer_landing" else read_table(spark, odd, t)
            for t in LANDING}


def test_runs_equal_one_load_and_catalog_shows_them(spark, landing, tmp_path):
    """Rows come in three runs, dealt by chance, so every kind of late row occurs."""
    zones = _fresh(spark, tmp_path)
    dealt = {t: df.withColumn("_run", F.pmod(F.xxhash64(*df.columns, F.lit(7)), F.lit(3))) for t, df in landing.items()}
    for run in range(3):
        lake_runs.promote(zones, {t: df.where(F.col("_run") == run).drop("_run") for t, df in dealt.items()}, run)
    lake_runs.promote(zones, landing, 2)  # a batch that was taken in before
    again = lake_runs.zone_tables(spark, zones.root, f"{zones.database}_again")
    for table, want in _expected(*landing.values()).items():
        rows = _rows(want)
        assert _rows(again.read(table)) == rows and len(rows) == again.rows(table)
        for database in (zones.database, again.database):
            assert _rows(spark.table(f"{database}.{table}").drop("part")) == rows


def test_stopped_run_is_repeated(spark, landing, tmp_path, monkeypatch):
    """Files land, a run stops before its commit, and the next one takes the same files."""
    for entity, table, _ in lake.LANDING_ENTITIES:
        spelled = landing[table].withColumnsRenamed({"email": "eMail", "timestamp": "timeStamp"})
        spelled.write.json(f"{tmp_path}/landing/{entity}/landing/first")
    args = (spark, f"{tmp_path}/landing", f"{tmp_path}/zones", f"zones_{uuid.uuid4().hex[:8]}",
            {"email": "eMail", "timestamp": "timeStamp"})

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(lake_runs.LastingTables, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            lake_runs.lakehouse_run(*args)
    want = {t: df.count() for t, df in {**landing, **_expected(*landing.values())}.items()}
    for _ in range(2):
        assert {r.zone_table: r.row_count for r in lake_runs.lakehouse_run(*args).collect()} == want


def test_withdrawn_people_leave_tables_and_files(spark, tmp_path):
    """The people, with made-up addresses: a agrees, b withdrew later, c is only named by readings."""
    def customer(email, serial, updated, consent):
        return (email, email, "1", None, serial, 1, updated, consent, None, None)

    customers = spark.createDataFrame([
        customer("a@x", "s1", 1, 5), customer("b@x", "s2", 1, 5), customer("b@x", "s2", 2, 0), customer("c@x", "s3", 1, 5)],
        lake_runs.schemas.CUSTOMER)
    readings = spark.createDataFrame([("a@x", 10, 1.0, 1.0, 1.0), ("b@x", 10, 2.0, 2.0, 2.0), ("a@x", 11, 1.0, 1.0, 1.0)],
                                     lake_runs.schemas.ACCELEROMETER)
    steps = spark.createDataFrame([(10, "s1", 7), (11, "s3", None), (12, "s2", 1)], lake_runs.schemas.STEP_TRAINER)
    zones = _fresh(spark, tmp_path)
    lake_runs.promote(zones, {"customer_landing": customers.where("email <> 'c@x'"), "accelerometer_landing": readings,
                              "step_trainer_landing": steps})
    lake_runs.promote(zones, {"customer_landing": customers.where("email = 'c@x'"),
                              "accelerometer_landing": readings.limit(0), "step_trainer_landing": steps.limit(0)})
    untouched = zones.parts["step_trainer_trusted"]["run-1"]
    report = {tuple(r) for r in lake_runs.withdraw_consent(zones, customers).collect()}
    assert report == {("customer_trusted", 3, 1, 2), ("accelerometer_trusted", 3, 1, 2), ("customer_curated", 2, 1, 1),
                      ("step_trainer_trusted", 3, 1, 2), ("machine_learning_curated", 3, 1, 2)}
    assert zones.parts["step_trainer_trusted"]["run-1"] == untouched
    for table, before, removed, after in report:
        assert spark.table(f"{zones.database}.{table}").count() == after
        files = f"{zones.root}/{lake_runs.ZONES[table].folder}"
        assert spark.read.option("recursiveFileLookup", "true").text(files).where("value like '%b@x%'").count() == 0
    again = lake_runs.withdraw_consent(lake_runs.zone_tables(spark, zones.root, zones.database), customers)
    assert {(r.rows_before, r.rows_removed) for r in again.collect()} == {(after, 0) for *_, after in report}


def test_zone_files_are_compressed(spark, landing, tmp_path):
    zones = _fresh(spark, tmp_path)
    lake_runs.promote(zones, {t: df.limit(50) for t, df in landing.items()})
    files = [f for t in lake_runs.ZONES for f in zones.read(t).inputFiles()]
    assert files and all(f.endswith(".json.gz") for f in files)


def test_joins_with_tables_still_empty_are_left_out(spark):
    """A first run would otherwise shuffle every reading to join it with nothing."""
    zones = lake_runs.zone_tables(spark, work_dir(spark, "empty_zones"), f"lake_{uuid.uuid4().hex[:10]}")
    readings = spark.range(3).selectExpr("'ann@x' AS user", "id AS timestamp", "0.5F AS x", "0F AS y", "0F AS z")
    joined = lake.accelerometer_trusted(readings, zones.read("customer_trusted"))
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "empty" in plan, plan
