"""Ordered-sequence helpers (previous row, running sums) that never put one
key's whole history in a single task.

A plain ``Window.partitionBy(user).orderBy(ts)`` sends every row of a user to
one task, and one user can hold a large share of a log.  Here each key is
split into buckets (for example hours of its timestamp): the per-row work runs
in windows over ``(key, bucket)``, and only one summary row per bucket crosses
bucket borders, in a window over the small per-bucket frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(cols: Sequence[str], ascending: bool) -> list[Column]:
    return [F.col(c).asc() if ascending else F.col(c).desc() for c in cols]


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                  cols: Sequence[str], prefix: str = "prev_", ascending: bool = True) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key
    in ``order`` (the next row when ``ascending`` is False); NULL on the first.
    ``bucket`` must be a column that does not decrease along ``order``, and
    ``order`` must be unique within a key.  Keys must not be NULL."""
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*_ordered(order, ascending))
    local = df.withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    for c in cols:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    pick = F.max_by if ascending else F.min_by
    last = (df.groupBy(*keys, bucket)
            .agg(pick(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
                 .alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(F.col(bucket).asc() if ascending else F.col(bucket).desc())
    edge = last.withColumn("_edge", F.lag("_last").over(wb)).select(*keys, bucket, "_edge")
    out = local.join(edge, keys + [bucket], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col("_edge")[c])
                             .otherwise(F.col(prefix + c)))
    return out.drop("_first", "_edge")


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                     value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the running sum of ``value`` per key in ``order``, the
    current row included.  Same bucket rule as :func:`with_previous`."""
    keys = list(keys)
    w = (Window.partitionBy(*keys, bucket).orderBy(*_ordered(order, True))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local", F.sum(value).over(w))
    totals = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_tot"))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(wb), F.lit(0))) \
        .select(*keys, bucket, "_off")
    res = local.join(offsets, keys + [bucket], "left")
    return res.withColumn(out_col, (F.col("_local") + F.col("_off"))).drop("_local", "_off")
