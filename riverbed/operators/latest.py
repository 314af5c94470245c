"""Keyed upserts: keep one row per key, the greatest by an explicit ordering.

A single ``groupBy(key).agg(max_by(struct(values), struct(order)))`` does the
work: the aggregation is partial on the map side, so a hot key is collapsed in
every task before the shuffle and no key's rows are ever gathered in one place.
Struct comparison orders NULL fields lowest, which is the documented tie rule.
The ordering always ends with every value column, so the winner is unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _latest(df: DataFrame, keys: list[str], order: Sequence[str], value_cols: list[str],
            extra: list[Column]) -> DataFrame:
    tie = [c for c in value_cols if c not in order]
    order_struct = F.struct(*[F.col(c) for c in list(order) + tie])
    winner = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_struct).alias("_v")
    return df.groupBy(*keys).agg(winner, *extra)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` followed by
    all remaining columns in table order.  ``count_as`` adds the row count."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    extra = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    out = _latest(df, keys, order, values, extra)
    tail = [count_as] if count_as else []
    return out.select(*keys, "_v.*", *tail).select(*df.columns, *tail)


def merge_latest(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Merge a batch of raw rows into a keyed table: for each key the greater row
    by ``order`` wins, and ``count_col`` (if given) adds the batch's row count.
    Merging batches one by one gives the same table as one ``latest_per_key``
    over all of them."""
    keys = list(keys)
    cols = [c for c in current.columns if c != count_col]
    inc = incoming.select(*cols)
    if count_col:
        inc = inc.withColumn(count_col, F.lit(1).cast("long"))
    both = current.unionByName(inc)
    values = [c for c in cols if c not in keys]
    extra = [F.sum(count_col).alias(count_col)] if count_col else []
    out = _latest(both, keys, order, values, extra)
    tail = [count_col] if count_col else []
    return out.select(*keys, "_v.*", *tail).select(*current.columns)
