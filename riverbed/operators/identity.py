"""Dense, reproducible row ids without a single-partition window.

Rows are range-partitioned on the full sort key and sorted inside each range.
``monotonically_increasing_id`` then numbers rows within a range (its upper
bits hold the partition index, its lower bits the position), the per-range
sizes (one small row per partition) give each range its offset, and the
offsets are broadcast back — a table bounded by the partition count, not by
the data.  The numbered frame is checkpointed so both uses see one evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import reliable_checkpoint


def _sort_cols(order: Sequence[str]):
    return [F.col(c).asc_nulls_first() for c in order]


def dense_ids(df: DataFrame, order: Sequence[str], id_col: str = "id", start: int = 0,
              num_ranges: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order`` (NULLs first).
    Ties in ``order`` are numbered in an unspecified order, so pass a key that
    makes rows distinct when the ids must be reproducible."""
    # Without an explicit count the range exchange is sized by adaptive query
    # execution; coalesced ranges stay contiguous and in order.
    if num_ranges:
        ranged = df.repartitionByRange(num_ranges, *_sort_cols(order))
    else:
        ranged = df.repartitionByRange(*_sort_cols(order))
    ranged = ranged.sortWithinPartitions(*_sort_cols(order))
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    numbered = reliable_checkpoint(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = numbered.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    out = out.withColumn(id_col, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long"))
    return out.drop("_mid", "_part", "_pos", "_off")


def next_id(table: DataFrame, id_col: str) -> int:
    """One more than the largest id in ``table`` (0 when empty)."""
    m = table.agg(F.max(id_col)).first()[0]
    return 0 if m is None else int(m) + 1
