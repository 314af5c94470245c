"""Top-k per group with ties.

Rank is ``1 + number of items with strictly more``, so ties at the boundary
all stay.  The plan filters on ``rank() <= k``, which Spark executes with a
partial window-group limit before the shuffle: each map task forwards at most
its own top k (with ties) per group, so a group holding most of the rows
never sends them all to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: Sequence[str], item: Sequence[str], score: str,
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` (one per group and item) whose rank by ``score``
    descending within ``group`` is at most ``k``."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    ranked = df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
