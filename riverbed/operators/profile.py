"""Column profiles measured while a table is written, and rules over them.

All measures are aggregates that tasks combine, so they ride along with the write as an
observation, and neither a second read nor a shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

PROFILE_SCHEMA = ("table_name string, column_name string, rows bigint, nulls bigint, min_value double, "
                  "max_value double, distinct_values bigint")
#: Standard error of the distinct counts; five of them stay within 5 percent.
DISTINCT_ERROR = 0.01


def profile_measures(df: DataFrame) -> list[Column]:
    """The aggregates of every column: nulls, distinct values, and the range of numbers."""
    out = []
    for i, field in enumerate(df.schema.fields):
        value = F.col(f"`{field.name}`")
        out += [F.count_if(value.isNull()).alias(f"nulls_{i}"),
                F.approx_count_distinct(value, DISTINCT_ERROR).alias(f"distinct_{i}")]
        if isinstance(field.dataType, NumericType):
            out += [F.min(value).cast("double").alias(f"min_{i}"), F.max(value).cast("double").alias(f"max_{i}")]
    return out


def profile_rows(table: str, columns: list[str], measured: dict) -> list[tuple]:
    """Rows of ``PROFILE_SCHEMA`` from the observed aggregates; a table without rows has
    zero counts."""
    rows = int(measured.get("rows") or 0)
    return [(table, name, rows, int(measured.get(f"nulls_{i}") or 0), measured.get(f"min_{i}"), measured.get(f"max_{i}"),
             int(measured.get(f"distinct_{i}") or 0)) for i, name in enumerate(columns)]


class ColumnRule(NamedTuple):
    """Bounds for a measure of a column: ``null_share``, ``min_value``, ``max_value`` or
    ``distinct_values``.  A missing bound is not checked."""
    table_name: str
    column_name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


def check_rules(spark: SparkSession, profile: DataFrame, rules: Iterable[ColumnRule]) -> DataFrame:
    """Every rule with the ``observed`` measure and whether it ``passed``.  A column without
    the measure (no such column, no value, or a range of texts) fails; nothing is blocked."""
    rows = [(*r[:3], *(None if bound is None else float(bound) for bound in r[3:])) for r in rules]
    bounds = spark.createDataFrame(rows, "table_name string, column_name string, measure string, "
                                                "at_least double, at_most double")
    share = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows"))
    observed = (F.when(F.col("measure") == "null_share", share).when(F.col("measure") == "min_value", F.col("min_value"))
                .when(F.col("measure") == "max_value", F.col("max_value"))
                .when(F.col("measure") == "distinct_values", F.col("distinct_values").cast("double")))
    held = F.coalesce(F.col("observed") >= F.coalesce("at_least", "observed"), F.lit(False)) & F.coalesce(
        F.col("observed") <= F.coalesce("at_most", "observed"), F.lit(False))
    return (bounds.join(profile, ["table_name", "column_name"], "left").withColumn("observed", observed)
            .select(*bounds.columns, "observed", held.alias("passed")))
