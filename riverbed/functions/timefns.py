"""Epoch-millisecond conversions that never depend on the session time zone.

Times in the logs are epoch milliseconds in UTC.  Converting them through
``TIMESTAMP`` (which is zone-aware in Spark) would shift wall-clock values
whenever the session zone is not UTC, so everything here goes through
``TIMESTAMP_NTZ`` or plain integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c, divisor: int) -> Column:
    """Integer division truncating toward zero, like SQL ``DIV``."""
    return F.call_function("div", _col(c), F.lit(divisor))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_second(c) -> Column:
    """``ts DIV 1000`` seconds after 1970-01-01 00:00:00, as a whole-second
    ``TIMESTAMP_NTZ`` (the warehouse's ``TIMESTAMP`` without a zone)."""
    return F.timestamp_add("SECOND", int_div(c, MS_PER_SECOND), _epoch_ntz())


def epoch_ms_to_hour_start(c) -> Column:
    """Start of the UTC hour containing epoch-ms ``c``, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("HOUR", int_div(c, MS_PER_HOUR), _epoch_ntz())


def epoch_ms_to_date(c) -> Column:
    """UTC calendar date of epoch-ms ``c`` (non-negative times)."""
    return F.date_from_unix_date(int_div(c, MS_PER_DAY).cast("int"))


def start_time_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` rendering of a whole-second ``TIMESTAMP_NTZ``.
    The plain cast is zone-free, unlike ``date_format``, which goes through
    the session zone and would move wall-clock times that fall in a DST gap."""
    return _col(c).cast("string")


def calendar_parts(c) -> list[Column]:
    """Hour, day of month, ISO-8601 week, month, calendar year and weekday
    (0 = Sunday .. 6 = Saturday) of a ``TIMESTAMP_NTZ`` column."""
    t = _col(c)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).alias("weekday"),
    ]
