"""Column expressions: zone-free time conversion, calendar parts, hash keys
and state codes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverbed.functions import (calendar_parts, epoch_ms_to_date, epoch_ms_to_hour_start,
                                epoch_ms_to_second, md5_surrogate_key, state_codes)


def _ms(y, mo, d, h=0, mi=0, s=0, ms=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp() * 1000) + ms


@pytest.fixture
def la_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def test_times_do_not_depend_on_session_zone(spark, la_zone):
    # 2018-03-11 10:30 UTC is 02:30 wall clock in a DST gap of the session zone.
    ts = [_ms(2018, 11, 4, 12, 0, 0, 999), _ms(2018, 12, 31, 23, 59, 59, 1), _ms(2018, 3, 11, 2, 30)]
    df = spark.createDataFrame([(t,) for t in ts], "ts bigint")
    rows = df.select(epoch_ms_to_second("ts").alias("st"), epoch_ms_to_date("ts").alias("d"),
                     epoch_ms_to_hour_start("ts").alias("h"),
                     md5_surrogate_key(F.lit(7), epoch_ms_to_second("ts")).alias("k")).collect()
    assert rows[0].st == dt.datetime(2018, 11, 4, 12, 0, 0)
    assert rows[1].d == dt.date(2018, 12, 31)
    assert rows[1].h == dt.datetime(2018, 12, 31, 23, 0)
    assert rows[2].st == dt.datetime(2018, 3, 11, 2, 30)
    import hashlib
    assert rows[2].k == hashlib.md5(b"72018-03-11 02:30:00").hexdigest()


def test_calendar_parts_iso_week_and_sunday_zero(spark, la_zone):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 13, 5),), (dt.datetime(2018, 12, 31, 0, 0),),
                                (dt.datetime(2024, 12, 30, 8, 0),)], "t timestamp_ntz")
    rows = df.select(*calendar_parts("t")).collect()
    assert (rows[0].hour, rows[0].day, rows[0].week, rows[0].month, rows[0].year, rows[0].weekday) == \
        (13, 4, 44, 11, 2018, 0)
    assert (rows[1].week, rows[1].year, rows[1].weekday) == (1, 2018, 1)
    assert rows[2].week == 1


def test_hash_key_is_null_when_session_is_null(spark):
    df = spark.createDataFrame([(None, dt.datetime(2020, 1, 1))], "s int, t timestamp_ntz")
    assert df.select(md5_surrogate_key("s", "t").alias("k")).first().k is None


def test_state_codes(spark):
    df = spark.createDataFrame([("Town, NY-NJ",), ("A, B, CA",), ("Nowhere",), (None,)], "loc string")
    got = [r.s for r in df.select(state_codes("loc").alias("s")).collect()]
    assert got == [["NY", "NJ"], ["CA"], [None], [None]]
