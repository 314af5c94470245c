"""Scheduled runs of the sensor lakehouse on lasting zone tables.

A run takes in the landing files that arrived since the last one and adds to every zone
table what they bring.  All joins are between rows that only ever grow in number, so what is
new in a result pairs a new row with any other, and stored rows are never written again:
a customer who arrives late brings in readings that landed long before.

Which files a run takes is recorded in its stream checkpoint before it starts.  A run that
stops half-way is repeated with the same files, and its unfinished parts are never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riverbed import schemas
from riverbed.operators.lasting import LastingTables, Layout
from riverbed.plans import lake
from riverbed.session import reliable_checkpoint, work_dir
from riverbed.sources.tables import read_table
from riverbed.streaming.ingest import take_new_files

STEP_TRUSTED = StructType([
    StructField(c, (schemas.STEP_TRAINER if c in schemas.STEP_TRAINER.fieldNames() else schemas.CUSTOMER)[c].dataType)
    for c in lake.STEP_TRUSTED_COLUMNS])
#: JSON repeats every column name in every row, so all zones are stored compressed.
ZONES = {
    "customer_landing": Layout(schemas.CUSTOMER, "customer/landing", "json", "gzip"),
    "accelerometer_landing": Layout(schemas.ACCELEROMETER, "accelerometer/landing", "json", "gzip"),
    "step_trainer_landing": Layout(schemas.STEP_TRAINER, "step_trainer/landing", "json", "gzip"),
    "customer_trusted": Layout(schemas.CUSTOMER, "customer/trusted", "json", "gzip"),
    "accelerometer_trusted": Layout(schemas.ACCELEROMETER, "accelerometer/trusted", "json", "gzip"),
    "customer_curated": Layout(schemas.CUSTOMER, "customer/curated", "json", "gzip"),
    "step_trainer_trusted": Layout(STEP_TRUSTED, "step_trainer/trusted", "json", "gzip"),
    "machine_learning_curated": Layout(StructType([*STEP_TRUSTED, *schemas.ACCELEROMETER]),
                                       "machine_learning/curated", "json", "gzip"),
}


def zone_tables(spark: SparkSession, zone_root: str, database: str) -> LastingTables:
    """The eight zone tables, created if they are missing."""
    return LastingTables(spark, zone_root, database, ZONES)


def promote(zones: LastingTables, arrived: dict[str, DataFrame], batch: int | None = None) -> None:
    """Add what new landing rows bring to the zone tables, in one commit.  A stream batch
    that was taken in before changes nothing."""
    if batch is not None and batch <= zones.last_batch:
        return
    part = f"run-{zones.last_run + 1}"
    old = {t: zones.read(t) for t in ZONES}
    new: dict[str, DataFrame] = {}

    def add(table: str, *rows: DataFrame) -> None:
        new[table] = zones.write(table, part, reduce(DataFrame.unionByName, rows))

    def everything(table: str) -> DataFrame:
        return old[table].unionByName(new[table])

    for table, rows in arrived.items():
        add(table, rows)
    readings, steps = "accelerometer_landing", "step_trainer_landing"
    add("customer_trusted", lake.customer_trusted(new["customer_landing"]))
    add("accelerometer_trusted", lake.accelerometer_trusted(new[readings], everything("customer_trusted")),
        lake.accelerometer_trusted(old[readings], new["customer_trusted"]))
    curated = (lake.customer_curated(new["customer_trusted"], everything(readings))
               .unionByName(lake.customer_curated(old["customer_trusted"], new[readings])))
    add("customer_curated", curated.subtract(old["customer_curated"]))
    add("step_trainer_trusted", lake.step_trainer_trusted(new[steps], everything("customer_trusted")),
        lake.step_trainer_trusted(old[steps], new["customer_trusted"]))
    aligned = lake.machine_learning_curated
    add("machine_learning_curated", aligned(new["step_trainer_trusted"], everything("accelerometer_trusted")),
        aligned(old["step_trainer_trusted"], new["accelerometer_trusted"]))
    zones.commit(batch)


def lakehouse_run(spark: SparkSession, landing_root: str, zone_root: str, database: str,
                  spelled: dict[str, str] | None = None) -> DataFrame:
    """Take in the JSON files below ``<landing_root>/<entity>/landing`` that no earlier run
    has taken, and return each zone table's row count.

    ``spelled`` gives the producers' spelling of keys that differ from the column names.
    Progress is kept below ``zone_root``.  Without new files nothing changes."""
    zones = zone_tables(spark, zone_root, database)
    sources = {t: (f"{landing_root.rstrip('/')}/{entity}/landing", schema) for entity, t, schema in lake.LANDING_ENTITIES}
    take_new_files(spark, sources, f"{zones.root}/_progress", lambda rows, batch: promote(zones, rows, batch), spelled,
                   file_names=False)
    return spark.createDataFrame([(t, zones.rows(t)) for t in ZONES], "zone_table string, row_count bigint")


#: The columns by which a zone table names people.
PEOPLE = {"customer_trusted": ["email"], "accelerometer_trusted": ["user"], "customer_curated": ["email"],
          "step_trainer_trusted": ["email"], "machine_learning_curated": ["email", "user"]}


def withdraw_consent(zones: LastingTables, customers: DataFrame) -> DataFrame:
    """Remove the people whose latest customer record does not agree to research from the
    trusted and curated tables, and report the rows of each table before and after.

    Only parts that hold such rows are written again.  All five tables change in one commit;
    then the files that it replaced are emptied.  A repeated run removes nothing."""
    zones.erase_replaced()
    consent = F.coalesce(F.col("sharewithresearchasofdate"), F.lit(0))
    gone = lake.customer_latest_record(customers).where(consent == 0).select(F.col("email").alias("_gone"))
    gone = reliable_checkpoint(gone.where(F.col("_gone").isNotNull()))
    report = []
    for table, columns in PEOPLE.items():
        rows = zones.read_parts(table)
        for i, column in enumerate(columns):
            rows = rows.join(gone.withColumnRenamed("_gone", f"_gone{i}"), F.col(column) == F.col(f"_gone{i}"), "left")
        found = F.coalesce(*[F.col(f"_gone{i}") for i in range(len(columns))])
        removed = {r[0]: r[1] for r in rows.where(found.isNotNull()).groupBy("_part").count().collect()}
        before = zones.rows(table)
        if removed:
            kept = rows.where(found.isNull() & F.col("_part").isin(list(removed)))
            zones.drop(table, removed)
            zones.write_split(table, kept, "_part", {p: zones.parts[table][p].rows - n for p, n in removed.items()})
        n = sum(removed.values())
        report.append((table, before, n, before - n))
    if any(r[2] for r in report):
        zones.commit(erase=True)
    return zones.spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def research_consent_withdrawal_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill new zone tables from the landing tables of a folder, then remove the people who
    withdrew; rows per table before and after."""
    landing = {t: read_table(spark, root, t) for _, t, _ in lake.LANDING_ENTITIES}
    zones = zone_tables(spark, work_dir(spark, "consent"), f"consent_{uuid.uuid4().hex[:10]}")
    promote(zones, landing)
    return withdraw_consent(zones, landing["customer_landing"])
