"""Heavy hitters with a mergeable Misra-Gries summary per partition.

Each task keeps at most ``k`` counters over its rows (Arrow batches through
``mapInArrow``); when more than ``k`` items are counted, every counter drops
by the (k+1)-th largest value.  A task's counters undercount an item by at
most its total decrement ``D_p <= n_p / (k + 1)``, and an item missing from
the summary occurred at most ``D_p`` times.  Summaries are merged with a
``groupBy`` on the item: ``sum(count) + sum(D_p)`` is an upper bound of the
true count that exceeds it by at most ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from riverbed.session import reliable_checkpoint


def _summary_schema(df: DataFrame, item: Sequence[str]) -> StructType:
    fields = [StructField(c, df.schema[c].dataType, True) for c in item]
    return StructType(fields + [StructField("_cnt", LongType(), False),
                                StructField("_dec", LongType(), False),
                                StructField("_meta", BooleanType(), False)])


#: Rows that a task gathers before it adds them to its counters.
MERGE_ROWS = 500_000


def misra_gries_summaries(df: DataFrame, item: Sequence[str], k: int) -> DataFrame:
    """Per-partition summaries: up to ``k`` item counters per task plus one
    meta row carrying the task's row count and total decrement.

    Going through all counters costs as much as counting many rows, so rows are
    gathered over several batches and counted together."""
    item = list(item)

    def merged(tables: list[pa.Table]) -> tuple[pa.Table, int]:
        counts = pa.concat_tables(tables).group_by(item).aggregate([("_cnt", "sum")])
        counts = counts.select([*item, "_cnt_sum"]).rename_columns([*item, "_cnt"])
        if len(counts) <= k:
            return counts, 0
        n = counts["_cnt"].to_numpy()
        cut = int(np.partition(n, len(n) - k - 1)[len(n) - k - 1])
        left = counts.set_column(len(item), "_cnt", pa.array(n - cut))
        return left.filter(pa.array(n > cut)), cut

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, waiting, rows, decrement = [], 0, 0, 0
        schema = None
        for b in batches:
            schema = b.schema
            tables.append(pa.Table.from_batches([b]).append_column("_cnt", pa.array(np.ones(len(b), "int64"))))
            rows, waiting = rows + len(b), waiting + len(b)
            if waiting >= MERGE_ROWS:
                counts, cut = merged(tables)
                tables, waiting, decrement = [counts], 0, decrement + cut
        if schema is None:
            return
        counts, cut = merged(tables)
        meta = pa.table([*[pa.nulls(1, f.type) for f in schema], pa.array([rows])], names=[*item, "_cnt"])
        for table, dec, is_meta in ((counts, 0, False), (meta, decrement + cut, True)):
            table = table.append_column("_dec", pa.array(np.full(len(table), dec, "int64")))
            yield from table.append_column("_meta", pa.array(np.full(len(table), is_meta))).to_batches()

    return df.select(*item).mapInArrow(summarize, _summary_schema(df, item))


def heavy_hitters(df: DataFrame, item: Sequence[str], share: float, k: int = 20000,
                  limit: int | None = None, count_col: str = "count") -> DataFrame:
    """Items whose upper-bound count exceeds ``share`` of all rows, with that
    upper bound.  Every item above ``share`` is reported; a reported count
    exceeds the true one by at most ``N / (k + 1)``."""
    item = list(item)
    # The summaries are small (at most k rows per task); one pass over the
    # input builds them and the checkpoint serves both uses below.
    s = reliable_checkpoint(misra_gries_summaries(df, item, k))
    totals = s.where("_meta").agg(F.sum("_dec").alias("_d"), F.sum("_cnt").alias("_n")).first()
    dec, n = int(totals["_d"] or 0), int(totals["_n"] or 0)
    merged = s.where(~F.col("_meta")).groupBy(*item).agg(F.sum("_cnt").alias("_c"))
    out = (merged.withColumn(count_col, (F.col("_c") + F.lit(dec)).cast("long"))
           .where(F.col(count_col) > F.lit(share * n))
           .select(*item, count_col))
    if limit:
        out = out.orderBy(F.col(count_col).desc(), *item).limit(limit)
    return out


def approx_distinct(col, rsd: float = 0.01):
    """Distinct-count estimate from two HyperLogLog++ sketches over independent
    hashes of the value, taking the larger.  At small counts a sketch can only
    undercount (two values sharing a register), and both sketches must collide
    for the result to be low; at large counts the two agree within ``rsd``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.greatest(F.approx_count_distinct(c, rsd),
                      F.approx_count_distinct(F.concat(c.cast("string"), F.lit("\u0001")), rsd))
