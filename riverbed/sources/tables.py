"""Reading the input tables of a run folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections applied later
    reach the Parquet scan through Catalyst."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
