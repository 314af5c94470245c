"""Sensor lakehouse: customer, phone (accelerometer) and device (step
trainer) data promoted from landing to trusted and curated zones, keeping
only customers who consented to research use.

Zone writes go through :class:`ZoneWriter`, which evaluates the advisory
column-count rule, gathers the row count with an observation during the write
(no extra pass), adds JSON files under ``<root>/<entity>/<zone>/`` and creates
or updates the catalog table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riverbed import schemas
from riverbed.functions import epoch_ms_to_date
from riverbed.operators.filters import consent_filter
from riverbed.operators.graph import bipartite_components
from riverbed.operators.latest import latest_per_key, merge_latest
from riverbed.operators.profile import PROFILE_SCHEMA, profile_measures, profile_rows
from riverbed.sources.catalog import declare_table, use_namespace
from riverbed.sources.files import json_load_declared
from riverbed.sources.sinks import write_json_zone
from riverbed.sources.tables import read_table
from riverbed.session import work_dir

CUSTOMER_COLUMNS = schemas.CUSTOMER.fieldNames()
STEP_TRUSTED_COLUMNS = ["serialnumber", "sensorreadingtime", "distancefromobject", "customername",
                        "email", "birthday", "sharewithpublicasofdate",
                        "sharewithresearchasofdate", "sharewithfriendsasofdate",
                        "lastupdatedate", "phone"]
ACCEL_COLUMNS = ["user", "timestamp", "x", "y", "z"]
COLUMN_COUNT_CHECK = "ColumnCount > 0"


# Transforms.

def customer_trusted(customers: DataFrame, keep_null: bool = False) -> DataFrame:
    """Customer records with research consent (set and not 0).  With
    ``keep_null`` records never asked are kept too."""
    return consent_filter(customers, "sharewithresearchasofdate", keep_null).select(*CUSTOMER_COLUMNS)


def accelerometer_trusted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Readings whose ``user`` equals a consenting record's email exactly; a
    reading matching k records appears k times."""
    c = trusted.select(F.col("email").alias("_email"))
    return readings.join(c, readings["user"] == c["_email"]).select(
        *[readings[col] for col in ACCEL_COLUMNS])


def customer_curated(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct consenting records with at least one reading (a semi-join, so
    readings never multiply customers).  The readings are reduced to their
    distinct users first, which the map side does before any shuffle."""
    users = readings.select(F.col("user").alias("email")).distinct()
    return trusted.join(users, "email", "left_semi").select(*CUSTOMER_COLUMNS).distinct()


def step_trainer_trusted(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Device readings of serials carried by the given customer records, with
    the customer's details attached (registration date not kept)."""
    c = customers.select(F.col("serialnumber").alias("_serial"),
                         *[col for col in STEP_TRUSTED_COLUMNS[3:]])
    j = steps.join(c, steps["serialnumber"] == c["_serial"])
    return j.select(*[j[col] for col in STEP_TRUSTED_COLUMNS])


def machine_learning_curated(step_trusted: DataFrame, accel_trusted: DataFrame,
                             same_user: bool = False) -> DataFrame:
    """Device readings paired with phone readings of the same millisecond.
    On time alone readings of different people pair up; ``same_user`` also
    requires the phone's user to be the device row's customer email."""
    a = accel_trusted.select(*ACCEL_COLUMNS)
    cond = step_trusted["sensorreadingtime"] == a["timestamp"]
    if same_user:
        cond = cond & (step_trusted["email"] == a["user"])
    j = step_trusted.join(a, cond)
    return j.select(*[step_trusted[c] for c in STEP_TRUSTED_COLUMNS], *[a[c] for c in ACCEL_COLUMNS])


def magnitude(x="x", y="y", z="z"):
    fx, fy, fz = (F.col(c).cast("double") for c in (x, y, z))
    return F.sqrt(fx * fx + fy * fy + fz * fz)


def phone_session_stats(accel_trusted: DataFrame) -> DataFrame:
    rows = accel_trusted.select(*ACCEL_COLUMNS).distinct()
    return (rows.groupBy("user", epoch_ms_to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ms"),
                 F.max("timestamp").alias("last_ms"), F.avg(magnitude()).alias("mean_magnitude")))


def device_daily_usage(steps: DataFrame) -> DataFrame:
    d = F.col("distancefromobject")
    return (steps.groupBy("serialnumber", epoch_ms_to_date("sensorreadingtime").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min(d).alias("min_distance"),
                 F.max(d).alias("max_distance"), F.avg(d).alias("avg_distance"),
                 F.count_if(d.isNull()).alias("null_distance")))


CONSENT_PURPOSES = [("research", "sharewithresearchasofdate"), ("public", "sharewithpublicasofdate"),
                    ("friends", "sharewithfriendsasofdate")]
CONSENT_STATES = ["granted", "declined", "unknown"]


def consent_summary(customers: DataFrame) -> DataFrame:
    """Records and distinct emails per sharing purpose and consent state;
    every purpose and state appears, with zeros when empty."""
    spark = customers.sparkSession
    stacked = customers.select("email", F.explode(F.array(*[
        F.struct(F.lit(p).alias("purpose"), F.col(c).alias("v")) for p, c in CONSENT_PURPOSES
    ])).alias("s")).select("email", "s.purpose", "s.v")
    state = (F.when(F.col("v").isNull(), "unknown").when(F.col("v") == 0, "declined")
             .otherwise("granted"))
    counts = stacked.groupBy("purpose", state.alias("state")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("email").alias("emails"))
    grid = spark.createDataFrame([(p, s) for p, _ in CONSENT_PURPOSES for s in CONSENT_STATES],
                                 "purpose string, state string")
    return (F.broadcast(grid).join(counts, ["purpose", "state"], "left")
            .select("purpose", "state", F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("emails", F.lit(0)).alias("emails")))


def duplicate_serial_report(customers: DataFrame, steps: DataFrame) -> DataFrame:
    shared = (customers.where(F.col("serialnumber").isNotNull())
              .groupBy("serialnumber")
              .agg(F.countDistinct("email").alias("emails"), F.count(F.lit(1)).alias("records"))
              .where(F.col("emails") >= 2))
    # Counted before the join, so a busy device's readings are combined where they are read.
    readings = steps.groupBy("serialnumber").agg(F.count(F.lit(1)).alias("device_readings"))
    return (shared.join(readings, "serialnumber", "left")
            .select("serialnumber", "emails", "records",
                    F.coalesce("device_readings", F.lit(0)).alias("device_readings")))


def customer_latest_record(customers: DataFrame) -> DataFrame:
    return latest_per_key(customers.select(*CUSTOMER_COLUMNS), ["email"], ["lastupdatedate"],
                          count_as="versions")


def merge_customer_records(current: DataFrame, batch: DataFrame) -> DataFrame:
    return merge_latest(current, batch.select(*CUSTOMER_COLUMNS), ["email"], ["lastupdatedate"],
                        count_col="versions")


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Emails grouped by shared serial numbers, to any path length."""
    nodes = customers.where(F.col("email").isNotNull()).select("email").distinct()
    comp = bipartite_components(customers.select("email", "serialnumber"), "email", "serialnumber",
                                nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select("email", F.col("component").alias("group_id"),
                                                "group_size")


QUANTILE_LEVELS = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_quantiles(values: DataFrame, measure: str, col: str, qs=QUANTILE_LEVELS,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) with exact n."""
    agg = values.agg(F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy).alias("v"),
                     F.count(F.col(col)).alias("n"))
    return agg.select(F.lit(measure).alias("measure"),
                      F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("value"))).alias("z"), "n") \
        .select("measure", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"), "n")


def sensor_magnitude_quantiles(accel_trusted: DataFrame, step_trusted: DataFrame) -> DataFrame:
    mags = accel_trusted.select(magnitude().alias("m"))
    dist = step_trusted.where(F.col("distancefromobject").isNotNull()).select("distancefromobject")
    return approx_quantiles(mags, "magnitude", "m").unionByName(
        approx_quantiles(dist, "distance", "distancefromobject"))


# Zone writes.

def column_count_rule(df: DataFrame) -> tuple[int, bool]:
    n = len(df.columns)
    return n, n > 0


class ZoneWriter:
    """Writes zone tables under ``root`` and registers them in ``database``,
    keeping one report row per table written.  With ``profiled`` it also keeps a
    profile of every column, measured by the same pass that writes the table."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, profiled: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"lake_{uuid.uuid4().hex[:10]}"
        use_namespace(spark, self.database, f"{self.root}/_catalog")
        self.report: list[tuple] = []
        self.profiled, self.profiles = profiled, []

    def table_name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def write(self, df: DataFrame, entity: str, zone: str, table: str,
              compression: str | None = None) -> DataFrame:
        observed, passed = column_count_rule(df)
        obs = Observation(f"{table}_rows_{uuid.uuid4().hex[:6]}")
        measures = profile_measures(df) if self.profiled else []
        watched = df.observe(obs, F.count(F.lit(1)).alias("rows"), *measures)
        write_json_zone(watched, self.table_name(table), f"{self.root}/{entity}/{zone}", compression)
        measured = obs.get
        self.report.append((table, COLUMN_COUNT_CHECK, observed, "> 0", passed,
                            int(measured.get("rows", 0))))
        if self.profiled:
            self.profiles += profile_rows(table, df.columns, measured)
        return self.spark.table(self.table_name(table))

    def profile_frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.profiles, PROFILE_SCHEMA)

    def report_frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            self.report, "table_name string, check string, observed bigint, expected string, "
                         "passed boolean, rows bigint")


def _landing(spark: SparkSession, root: str):
    return (read_table(spark, root, "customer_landing"), read_table(spark, root, "accelerometer_landing"),
            read_table(spark, root, "step_trainer_landing"))


def promote_zones(spark: SparkSession, customers: DataFrame, readings: DataFrame, steps: DataFrame,
                  zone_root: str, database: str | None = None, profiled: bool = False) -> ZoneWriter:
    """Run the five zone jobs in dependency order.  Each job reads its inputs
    back from the catalog, as separately scheduled jobs would."""
    zw = ZoneWriter(spark, zone_root, database, profiled)
    ct = zw.write(customer_trusted(customers), "customer", "trusted", "customer_trusted",
                  compression="gzip")
    at = zw.write(accelerometer_trusted(readings, ct), "accelerometer", "trusted",
                  "accelerometer_trusted")
    zw.write(customer_curated(ct, readings), "customer", "curated", "customer_curated")
    st = zw.write(step_trainer_trusted(steps, ct), "step_trainer", "trusted", "step_trainer_trusted")
    zw.write(machine_learning_curated(st, at), "machine_learning", "curated",
             "machine_learning_curated")
    return zw


# Jobs over a folder of input tables.

def _zone_writer(spark, name):
    return ZoneWriter(spark, work_dir(spark, name))


def customer_landing_to_trusted_job(spark: SparkSession, root: str) -> DataFrame:
    """Trusted customer zone: records with research consent (gzip JSON)."""
    c, _, _ = _landing(spark, root)
    return _zone_writer(spark, "customer_trusted").write(
        customer_trusted(c), "customer", "trusted", "customer_trusted", compression="gzip")


def accelerometer_landing_to_trusted_job(spark: SparkSession, root: str) -> DataFrame:
    """Trusted phone-reading zone: readings of consenting customers."""
    c, a, _ = _landing(spark, root)
    return _zone_writer(spark, "accelerometer_trusted").write(
        accelerometer_trusted(a, customer_trusted(c)), "accelerometer", "trusted",
        "accelerometer_trusted")


def customer_trusted_to_curated_job(spark: SparkSession, root: str) -> DataFrame:
    """Curated customer zone: consenting records with phone readings."""
    c, a, _ = _landing(spark, root)
    return _zone_writer(spark, "customer_curated").write(
        customer_curated(customer_trusted(c), a), "customer", "curated", "customer_curated")


def step_trainer_trusted_job(spark: SparkSession, root: str) -> DataFrame:
    """Trusted device zone: readings of consenting customers' serials."""
    c, _, s = _landing(spark, root)
    return _zone_writer(spark, "step_trainer_trusted").write(
        step_trainer_trusted(s, customer_trusted(c)), "step_trainer", "trusted",
        "step_trainer_trusted")


def machine_learning_curated_job(spark: SparkSession, root: str) -> DataFrame:
    """Curated training zone: device and phone readings at the same millisecond."""
    c, a, s = _landing(spark, root)
    ct = customer_trusted(c)
    ml = machine_learning_curated(step_trainer_trusted(s, ct), accelerometer_trusted(a, ct))
    return _zone_writer(spark, "machine_learning_curated").write(
        ml, "machine_learning", "curated", "machine_learning_curated")


def customer_trusted_literal_job(spark: SparkSession, root: str) -> DataFrame:
    """Consent filter that drops only explicit refusals."""
    c, _, _ = _landing(spark, root)
    return customer_trusted(c, keep_null=True)


def step_trainer_trusted_curated_job(spark: SparkSession, root: str) -> DataFrame:
    """Device readings of curated customers only."""
    c, a, s = _landing(spark, root)
    return step_trainer_trusted(s, customer_curated(customer_trusted(c), a))


def machine_learning_curated_same_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Training rows pairing readings of the same person only."""
    c, a, s = _landing(spark, root)
    ct = customer_trusted(c)
    return machine_learning_curated(step_trainer_trusted(s, ct), accelerometer_trusted(a, ct),
                                    same_user=True)


def duplicate_serial_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Device serials carried by several people, with device readings."""
    c, _, s = _landing(spark, root)
    return duplicate_serial_report(c, s)


def consent_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Records and emails per sharing purpose and consent state."""
    return consent_summary(read_table(spark, root, "customer_landing"))


def phone_session_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per consenting customer and day: readings, span and mean magnitude."""
    c, a, _ = _landing(spark, root)
    return phone_session_stats(accelerometer_trusted(a, customer_trusted(c)))


def device_daily_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day: readings and distance statistics."""
    return device_daily_usage(read_table(spark, root, "step_trainer_landing"))


def customer_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer emails grouped by shared serial numbers."""
    return customer_identity_groups(read_table(spark, root, "customer_landing"))


def customer_latest_record_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge two batches of customer records into a persistent keyed table."""
    c = read_table(spark, root, "customer_landing")
    half = F.pmod(F.xxhash64(*CUSTOMER_COLUMNS), F.lit(2))
    path = work_dir(spark, "customer_latest")
    customer_latest_record(c.where(half == 0)).write.parquet(f"{path}/v0")
    merged = merge_customer_records(spark.read.parquet(f"{path}/v0"), c.where(half == 1))
    merged.write.parquet(f"{path}/v1")
    return spark.read.parquet(f"{path}/v1")


def sensor_magnitude_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of motion magnitude and device distance."""
    c, a, s = _landing(spark, root)
    ct = customer_trusted(c)
    return sensor_magnitude_quantiles(accelerometer_trusted(a, ct), step_trainer_trusted(s, ct))


def lakehouse_promotion_job(spark: SparkSession, root: str) -> DataFrame:
    """Declare typed landing tables over the raw files in place, run the five
    zone jobs, and report each zone table's row count."""
    zw = ZoneWriter(spark, work_dir(spark, "lakehouse"))
    landing = {}
    for name, schema in [("customer_landing", schemas.CUSTOMER),
                         ("accelerometer_landing", schemas.ACCELEROMETER),
                         ("step_trainer_landing", schemas.STEP_TRAINER)]:
        landing[name] = declare_table(spark, zw.table_name(name), f"{root.rstrip('/')}/{name}.parquet",
                                      schema, "parquet")
    written = promote_zones(spark, landing["customer_landing"], landing["accelerometer_landing"],
                            landing["step_trainer_landing"], zw.root, zw.database)
    return zone_report(spark, written, landing)


def zone_report(spark: SparkSession, zw: "ZoneWriter", landing: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the landing tables (one job over the three) and of the
    zone tables (observed while they were written, so not read again)."""
    from riverbed.plans.quality import row_counts
    counts = dict(row_counts(list(landing.items())))
    counts.update({r[0]: r[5] for r in zw.report})
    return spark.createDataFrame([(t, counts[t]) for t in ZONE_TABLES],
                                 "zone_table string, row_count bigint")


LANDING_ENTITIES = [("customer", "customer_landing", schemas.CUSTOMER),
                    ("accelerometer", "accelerometer_landing", schemas.ACCELEROMETER),
                    ("step_trainer", "step_trainer_landing", schemas.STEP_TRAINER)]
ZONE_TABLES = ["customer_landing", "accelerometer_landing", "step_trainer_landing",
               "customer_trusted", "accelerometer_trusted", "customer_curated",
               "step_trainer_trusted", "machine_learning_curated"]


def promote_json_landing(spark: SparkSession, landing_root: str, zone_root: str) -> DataFrame:
    """The lakehouse run from raw JSON landing folders
    (``<landing_root>/<entity>/landing/``, any depth).  Landing keys may be
    spelled in any case (``shareWithResearchAsOfDate`` fills the declared
    ``sharewithresearchasofdate``); each landing table is declared as a typed
    view over the files in place, then the five zone jobs run."""
    zw = ZoneWriter(spark, zone_root)
    landing = {}
    for entity, table, schema in LANDING_ENTITIES:
        df = json_load_declared(spark, f"{landing_root.rstrip('/')}/{entity}/landing", schema)
        df.createOrReplaceTempView(f"{zw.database}_{table}")
        landing[table] = spark.table(f"{zw.database}_{table}")
    written = promote_zones(spark, landing["customer_landing"], landing["accelerometer_landing"],
                            landing["step_trainer_landing"], zw.root, zw.database)
    return zone_report(spark, written, landing)


def dq_column_count_rule_job(spark: SparkSession, root: str) -> DataFrame:
    """The advisory column-count rule evaluated on each zone write."""
    c, a, s = _landing(spark, root)
    zw = promote_zones(spark, c, a, s, work_dir(spark, "lake_rules"))
    return zw.report_frame()


def zone_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, range and distinct values of every zone column, measured while writing."""
    return promote_zones(spark, *_landing(spark, root), work_dir(spark, "lake_profile"), profiled=True).profile_frame()


def json_zone_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the trusted phone readings to an empty zone twice, in two runs;
    the catalog table is created by the first and read back after the second."""
    c, a, _ = _landing(spark, root)
    rows = accelerometer_trusted(a, customer_trusted(c))
    zw = ZoneWriter(spark, work_dir(spark, "zone_append"))
    zw.write(rows, "accelerometer", "trusted", "accelerometer_trusted")
    return zw.write(rows, "accelerometer", "trusted", "accelerometer_trusted")
