"""Warehouse tables and their load modes.

Tables are Parquet tables in a namespace whose files live under a given root.
Loads are bulk writes: appends by field name (staging), appends by position
(fact), replace (write the new rows to a new folder, then repoint the table,
so a failed load never leaves it empty), and inserts into a named column list
with generated dense ids.  One writer per table is assumed.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.operators.identity import dense_ids, next_id
from riverbed.sources.catalog import use_namespace

log = logging.getLogger(__name__)

LOAD_MODES = ("truncate-insert", "append")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"wh_{uuid.uuid4().hex[:10]}"
        use_namespace(spark, self.database, f"{self.root}/_catalog")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def drop_tables(self, tables) -> None:
        for t in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def create_tables(self, specs: dict[str, StructType]) -> None:
        """``CREATE TABLE IF NOT EXISTS`` for each typed table; each table's
        files live in their own folder per creation."""
        for t, schema in specs.items():
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            loc = f"{self.root}/{t}-{uuid.uuid4().hex[:8]}"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(t)} ({cols}) USING parquet "
                           f"LOCATION '{loc}'")

    def reset(self, specs: dict[str, StructType]) -> None:
        self.drop_tables(specs)
        self.create_tables(specs)

    def table(self, t: str) -> DataFrame:
        return self.spark.table(self.name(t))

    def columns(self, t: str) -> list[str]:
        return self.table(t).columns

    def append_by_name(self, t: str, df: DataFrame) -> None:
        """Append rows matching columns by (case-insensitive) name; the
        table's column types are applied."""
        target = self.table(t).schema
        lower = {c.lower(): c for c in df.columns}
        cols = [F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) if f.name.lower() in lower
                else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
        df.select(*cols).write.insertInto(self.name(t))

    def append_by_position(self, t: str, df: DataFrame) -> None:
        """Append a query's rows matching columns by position."""
        target = self.table(t).schema
        if len(df.columns) != len(target.fields):
            raise ValueError(f"{t}: {len(df.columns)} columns for {len(target.fields)}")
        df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                    for c, f in zip(df.columns, target.fields)]).write.insertInto(self.name(t))

    def replace(self, t: str, df: DataFrame) -> None:
        """Replace a table's rows: the new rows are written in full to a new
        folder, then the table is repointed to it in one catalog change.  A
        failure at any point before leaves the old rows in place, and readers
        never see a half-written table.  The old files are kept."""
        target = self.table(t).schema
        staged = f"{self.root}/{t}-{uuid.uuid4().hex[:8]}"
        df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                    for c, f in zip(df.columns, target.fields)]).write.parquet(staged)
        self.spark.sql(f"ALTER TABLE {self.name(t)} SET LOCATION '{staged}'")
        self.spark.catalog.refreshTable(self.name(t))

    def load_dimension(self, t: str, df: DataFrame, mode: str = "append") -> None:
        """``truncate-insert`` replaces the rows, ``append`` adds to them; any
        other mode is rejected before the table is touched."""
        if mode not in LOAD_MODES:
            raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
        if mode == "truncate-insert":
            self.replace(t, df)
        else:
            self.append_by_position(t, df)

    def insert_with_ids(self, t: str, df: DataFrame, id_col: str, order: list[str]) -> None:
        """Append into the named columns of ``df``; the omitted id column gets
        dense ids in ``order``, continuing after the table's largest id."""
        start = next_id(self.table(t), id_col)
        numbered = dense_ids(df, order, id_col, start)
        self.append_by_name(t, numbered)

    def count(self, t: str) -> int:
        return self.table(t).count()

    def counts(self, tables) -> DataFrame:
        out = None
        for t in tables:
            part = self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count")
            out = part if out is None else out.unionByName(part)
        return out
