"""Sensor data for research: which step trainer a person really uses, and the training set
released to data scientists.

Customer records often carry another person's serial number.  A person's phone and their own
device take readings at the same instants, so the pair that shares most instants tells who
uses which device.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.plans.lake import magnitude
from riverbed.sources.tables import read_table


def person(email: str) -> Column:
    """The person an email belongs to, whatever its case and outer spaces."""
    return F.lower(F.trim(F.col(email)))


def _people(customers: DataFrame) -> DataFrame:
    return customers.select(person("email").alias("person")).where("person IS NOT NULL").distinct()


def _spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt by some columns over all shuffle partitions.  Repeats can then be removed in
    place, and a task holds only its share of them.  A given number of partitions stays as it
    is; otherwise Spark would merge them into few large ones."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def true_devices(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """``(person, device_serial, shared_instants)`` of each person and serial that are each
    other's only partner with the most shared milliseconds.

    Repeated readings are removed before the join, and shared instants are counted where the
    join makes them, so only one row per pair of person and serial is shuffled on.  Readings are
    spread by their instant first: removing repeats where the files are read would hold all
    rows of a file in the memory of one task.  Users who
    are no person leave after that, by an inner join, which stays behind the counting as a semi
    join would not: readings are never gathered by person, as one may hold a large share."""
    phones = readings.select(person("user").alias("person"), F.col("timestamp").alias("at")).where(
        "person IS NOT NULL").transform(_spread, "at").distinct()
    devices = (steps.where("serialnumber IS NOT NULL")
               .select(F.col("serialnumber").alias("device_serial"), F.col("sensorreadingtime").alias("at"))
               .transform(_spread, "at").distinct())
    pairs = phones.join(devices, "at").groupBy("person", "device_serial").agg(
        F.count(F.lit(1)).alias("shared_instants")).join(_people(customers), "person")

    def only_best(side: str) -> Column:
        most = F.max("shared_instants").over(Window.partitionBy(side))
        equals = F.count(F.lit(1)).over(Window.partitionBy(side, "shared_instants"))
        return (F.col("shared_instants") == most) & (equals == 1)

    return (pairs.withColumn("_of_person", only_best("person")).withColumn("_of_device", only_best("device_serial"))
            .where("_of_person AND _of_device").select("person", "device_serial", "shared_instants"))


def customer_device_repair(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Every person with their true device, or NULL, and whether a record of theirs has it."""
    recorded = (customers.select(person("email").alias("person"), F.col("serialnumber").alias("device_serial"))
                .distinct().withColumn("_recorded", F.lit(True)))
    found = true_devices(customers, readings, steps).join(recorded, ["person", "device_serial"], "left")
    return _people(customers).join(found, "person", "left").select(
        "person", "device_serial", F.coalesce("shared_instants", F.lit(0)).alias("shared_instants"),
        F.when(F.col("device_serial").isNotNull(), F.coalesce("_recorded", F.lit(False))).alias("on_record"))


def consenting_people(customers: DataFrame) -> DataFrame:
    """People whose newest records, all of them if several are equally new, allow research."""
    refused = F.coalesce(F.col("sharewithresearchasofdate") == 0, F.lit(True))
    newest = F.max(F.struct("lastupdatedate", refused.alias("refused")))  # true is the greater
    return (customers.groupBy(person("email").alias("person")).agg(newest.alias("_newest"))
            .where("person IS NOT NULL AND NOT _newest.refused").select("person"))


def research_training_set(customers: DataFrame, readings: DataFrame, steps: DataFrame,
                          key: str | None = None) -> DataFrame:
    """Device readings beside the same person's phone readings of the same millisecond, of
    people who consent, each reading once and without personal details.

    ``subject_id`` is a digest of the person and a secret ``key``.  Without a key a random one
    is used and forgotten, so that nobody can find a person by digesting known emails; pass
    the same key to keep subjects' ids from one release to the next."""
    key = key or secrets.token_hex(32)
    released = true_devices(customers, readings, steps).join(consenting_people(customers), "person", "left_semi")
    # One row per device is hashed, so the readings of a busy device pass by without being sorted.
    owners = released.select("person", F.col("device_serial").alias("serialnumber")).hint("shuffle_hash")
    # Rows are spread before repeats are removed, so a task holds a share of them, not a whole file.
    instant = ["person", "sensorreadingtime"]
    device = (steps.join(owners, "serialnumber").select(*instant, "distancefromobject")
              .transform(_spread, *instant).distinct())
    phone = readings.select(person("user").alias("person"), F.col("timestamp").alias("sensorreadingtime"),
                            "x", "y", "z").transform(_spread, *instant).distinct()
    return device.join(phone, instant).select(
        F.sha2(F.concat(F.lit(key), "person"), 256).alias("subject_id"),
        "sensorreadingtime", "distancefromobject", "x", "y", "z")


def feature_windows(training: DataFrame, window_ms: int = 1000) -> DataFrame:
    """Features of each subject's motion and distance per window of time, from the rows of
    :func:`research_training_set`.  ``mean_distance`` is NULL where no reading has one."""
    at = F.col("sensorreadingtime")
    return (training.groupBy("subject_id", (at - F.pmod(at, F.lit(window_ms))).alias("second_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in ("x", "y", "z")],
                 F.avg(magnitude()).alias("mean_magnitude"), F.stddev_pop(magnitude()).alias("sd_magnitude"),
                 F.avg(F.col("distancefromobject").cast("double")).alias("mean_distance")))


# Jobs over a folder of input tables.

def _inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, t) for t in
            ("customer_landing", "accelerometer_landing", "step_trainer_landing")]


def customer_device_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's true step trainer, found from readings taken at the same instants."""
    return customer_device_repair(*_inputs(spark, root))


def research_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """The sensor training data of consenting people, without personal details."""
    return research_training_set(*_inputs(spark, root))


def training_feature_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-second features of the released sensor training data."""
    return feature_windows(research_training_set(*_inputs(spark, root)))
