"""Consent and matching rules of the lakehouse on hand-written records."""

import pytest

from riverbed import schemas
from riverbed.plans import lake


def _customers(spark, rows):
    full = []
    for email, serial, research in rows:
        full.append((email.split("@")[0], email, "555", "2000-01-01", serial, 1, 2, research, None, None))
    return spark.createDataFrame(full, schemas.CUSTOMER)


# Made-up customer records and readings for the tests below.
@pytest.fixture
def customers(spark):
    return _customers(spark, [
        ("a@x", "S1", 1700000000000), ("a@x", "S1", 1700000000000), ("b@x", "S1", 0),
        ("c@x", "S2", None), ("d@x", "S3", 1700000000001), ("e@x", "S4", 1700000000002)])


@pytest.fixture
def readings(spark):
    return spark.createDataFrame([("a@x", 10, 0.5, 0.0, 0.0), ("A@x", 10, 1.0, 0.0, 0.0),
                                  ("d@x", 10, 0.0, 1.0, 0.0), ("c@x", 20, 0.0, 0.0, 1.0),
                                  (None, 10, 0.0, 0.0, 0.0)], schemas.ACCELEROMETER)


def test_consent_null_and_zero(customers):
    assert sorted(r.email for r in lake.customer_trusted(customers).collect()) == ["a@x", "a@x", "d@x", "e@x"]
    literal = sorted(r.email for r in lake.customer_trusted(customers, keep_null=True).collect())
    assert literal == ["a@x", "a@x", "c@x", "d@x", "e@x"]


def test_repeated_email_repeats_readings_and_case_matters(customers, readings):
    got = lake.accelerometer_trusted(readings, lake.customer_trusted(customers)).collect()
    assert sorted((r.user, r.x) for r in got) == [("a@x", 0.5), ("a@x", 0.5), ("d@x", 0.0)]


def test_curated_once_per_record_with_readings(customers, readings):
    cur = lake.customer_curated(lake.customer_trusted(customers), readings).collect()
    assert sorted(r.email for r in cur) == ["a@x", "d@x"]


def test_time_only_alignment_pairs_people(spark, customers, readings):
    steps = spark.createDataFrame([(10, "S1", 200), (10, "S3", 210), (10, "S9", 220)], schemas.STEP_TRAINER)
    trusted = lake.customer_trusted(customers)
    st = lake.step_trainer_trusted(steps, trusted)
    assert sorted((r.serialnumber, r.email) for r in st.collect()) == [("S1", "a@x"), ("S1", "a@x"),
                                                                       ("S3", "d@x")]
    at = lake.accelerometer_trusted(readings, trusted)
    ml = lake.machine_learning_curated(st, at)
    assert ml.count() == 3 * 3
    same = lake.machine_learning_curated(st, at, same_user=True)
    assert sorted((r.email, r.user) for r in same.collect()) == [("a@x", "a@x")] * 4 + [("d@x", "d@x")]
    assert len(ml.columns) == 16


def test_missing_user_column_is_an_error(spark, customers):
    no_user = spark.createDataFrame([(10, 0.0)], "timestamp bigint, x float")
    with pytest.raises(Exception):
        lake.accelerometer_trusted(no_user, lake.customer_trusted(customers)).collect()
