"""File sinks: quoted CSV, and JSON zone folders with a catalog table over them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_quote_all(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header and every field quoted, inner quotes doubled, text kept
    byte for byte (no blank trimming).  Written in parallel as part files."""
    (df.write.mode(mode)
     .option("header", "true").option("quoteAll", "true")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(path))


def table_exists(spark, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_json_zone(df: DataFrame, table: str, path: str, compression: str | None = None,
                    partition_by: list[str] | None = None) -> None:
    """Add ``df`` as JSON files to a zone folder and create or update the catalog
    table over it.  New columns are added to an existing table's schema first, so
    the table keeps reading older files."""
    spark = df.sparkSession
    exists = table_exists(spark, table)
    if exists:
        existing = {f.name.lower() for f in spark.table(table).schema.fields}
        new = [f for f in df.schema.fields if f.name.lower() not in existing]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        df = df.select(*spark.table(table).columns)
    w = df.write.format("json").mode("append").option("path", path)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if exists:
        w.save()
        if partition_by:
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    else:
        w.saveAsTable(table)
