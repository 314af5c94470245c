"""Namespaces, declared external tables and catalog reads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def use_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it is missing and make it current."""
    if not _NAME.match(name):
        raise ValueError(f"invalid namespace name: {name!r}")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")
    spark.catalog.setCurrentDatabase(name)


def declare_table(spark: SparkSession, name: str, path: str, schema: StructType,
                  source: str = "json") -> DataFrame:
    """Declare a typed table over files in place (subfolders included); the
    declaration is applied on read and nothing is copied."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=source, schema=schema,
                              recursiveFileLookup="true")
    return spark.table(name)


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")
