"""Results do not depend on the shuffle partition count or the session time
zone, and no record without research consent reaches a trusted or curated
zone."""

import pytest
from pyspark.sql import functions as F

from riverbed.plans import keyed, lake, reports, star
from conftest import as_bag

JOBS = [star.songplays_matched_job, star.time_from_events_job, reports.sessionize_by_gap_job,
        reports.user_level_history_job, reports.top_songs_daily_job, reports.users_latest_job,
        keyed.songs_by_session_job, lake.customer_identity_groups_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_partition_count_and_zone(spark, odd, job):
    base = as_bag([tuple(r) for r in job(spark, odd).collect()])
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = as_bag([tuple(r) for r in job(spark, odd).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.sql("USE default")
    assert other == base


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_no_refused_consent_in_trusted_or_curated_zones(spark, request, which):
    root = request.getfixturevalue(which)
    customers = spark.read.parquet(f"{root}/customer_landing.parquet")
    consenting = lake.customer_trusted(customers).select("email").distinct()
    refused_only = (customers.select("email").distinct()
                    .join(consenting, "email", "left_anti"))
    outputs = {
        "customer_trusted": lake.customer_landing_to_trusted_job(spark, root).select("email"),
        "customer_curated": lake.customer_trusted_to_curated_job(spark, root).select("email"),
        "accelerometer_trusted": lake.accelerometer_landing_to_trusted_job(spark, root)
        .select(F.col("user").alias("email")),
        "step_trainer_trusted": lake.step_trainer_trusted_job(spark, root).select("email"),
        "machine_learning_curated": lake.machine_learning_curated_job(spark, root).select("email"),
    }
    for name, df in outputs.items():
        assert df.join(refused_only, "email", "left_semi").count() == 0, name
    for name in ("customer_trusted", "customer_curated"):
        df = lake.customer_landing_to_trusted_job(spark, root) if name == "customer_trusted" else \
            lake.customer_trusted_to_curated_job(spark, root)
        assert df.where(F.col("sharewithresearchasofdate").isNull()
                        | (F.col("sharewithresearchasofdate") == 0)).count() == 0
    spark.sql("USE default")
