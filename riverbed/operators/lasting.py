"""Tables that last across runs and change together.

A table is a set of named parts, each a folder of files that is written once.  A run writes
the parts that it adds or changes next to the old ones, and then one small file that lists
the parts of all tables.  That file is the commit: a run that stops before it changes
nothing, and parts that a run does not touch keep their files.  Row counts are taken while
parts are written, so the tables need not be read to count them.

Every table is also a catalog table with a ``part`` column.  The catalog is brought up to
date after each commit, and again when the tables are next opened.  It changes one table
after the other; ``read`` always gives one state.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riverbed.session import reliable_checkpoint
from riverbed.sources.catalog import use_namespace

#: One row per part, and one without a part for every replaced folder still to be emptied.
LOG_SCHEMA = "table_name string, part string, path string, rows bigint, batch bigint"


class Layout(NamedTuple):
    """Where and how a table is stored: ``folder`` is relative to the tables' root."""
    schema: StructType
    folder: str
    format: str = "parquet"
    compression: str | None = None


class Part(NamedTuple):
    path: str
    rows: int


class LastingTables:
    """The tables named in ``layouts`` below ``root``, registered in ``database``.
    ``last_batch`` is the number of the last stream batch that they took in."""

    def __init__(self, spark: SparkSession, root: str, database: str, layouts: dict[str, Layout]):
        self.spark, self.root, self.database, self.layouts = spark, root.rstrip("/"), database, layouts
        use_namespace(spark, database, f"{self.root}/_catalog")
        self.last_run = self.last_batch = -1
        self.parts: dict[str, dict[str, Part]] = {t: {} for t in layouts}
        self.replaced: list[tuple[str, str]] = []
        self._load()
        self._changed: dict[str, dict[str, Part | None]] = {t: {} for t in layouts}
        self._publish()

    # The record of runs.

    def _load(self) -> None:
        path, schema = f"{self.root}/runs", f"{LOG_SCHEMA}, run bigint"
        # Appending nothing makes the folder if it is missing.
        self.spark.createDataFrame([], schema).write.mode("append").partitionBy("run").parquet(path)
        runs = self.spark.read.schema(schema).parquet(path)
        last = runs.agg(F.max("run")).first()[0]
        for r in runs.where(F.col("run") == last).collect() if last is not None else []:
            self.last_run, self.last_batch = last, r.batch
            if r.part is not None:
                self.parts[r.table_name][r.part] = Part(r.path, r.rows)
            elif r.path is not None:
                self.replaced.append((r.table_name, r.path))

    def commit(self, batch: int | None = None, erase: bool = False) -> None:
        """Make all parts written since the last commit take effect at once.  ``batch`` is the
        stream batch they come from.  With ``erase`` the files they replace are emptied, so
        that nothing is left of rows that had to go."""
        batch = self.last_batch if batch is None else batch
        parts = {t: self.coming(t) for t in self.layouts}
        if erase:
            self.replaced += [(t, self.parts[t][k].path) for t in parts for k in self._changed[t] if k in self.parts[t]]
        rows = [(t, k, p.path, p.rows, batch) for t in parts for k, p in parts[t].items()]
        rows += [(t, None, path, 0, batch) for t, path in self.replaced] + [(None, None, None, 0, batch)]
        run = self.last_run + 1
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.root}/runs/run={run}"))
        changed = {t: set(c) for t, c in self._changed.items()}
        self.last_run, self.last_batch, self.parts = run, batch, parts
        self._changed = {t: {} for t in self.layouts}
        self._publish(changed)
        self.erase_replaced()

    def erase_replaced(self) -> None:
        """Empty the files of parts that were replaced for good.  The record keeps them until
        the next commit, so this can be repeated after a stop."""
        for table, path in self.replaced:
            layout = self.layouts[table]
            nothing = self.spark.createDataFrame([], layout.schema)
            nothing.write.mode("overwrite").format(layout.format).save(path)
        self.replaced = []

    # Reading and writing.

    def _files(self, table: str, paths: list[str]) -> DataFrame:
        layout = self.layouts[table]
        if not paths:
            # The filter tells the optimizer that there are no rows, so joins with them are left out.
            return self.spark.createDataFrame([], layout.schema).where(F.lit(False))
        return self.spark.read.schema(layout.schema).format(layout.format).load(paths)

    def coming(self, table: str) -> dict[str, Part]:
        """The parts that a table will have after the next commit."""
        return {k: p for k, p in {**self.parts[table], **self._changed[table]}.items() if p}

    def read(self, table: str, parts=None, coming: bool = False) -> DataFrame:
        """A table's committed rows, or those of some of its parts.  With ``coming``, its
        rows as the next commit will have them."""
        held = self.coming(table) if coming else self.parts[table]
        return self._files(table, [held[p].path for p in (held if parts is None else parts) if p in held])

    def rows(self, table: str) -> int:
        """A table's committed row count."""
        return sum(p.rows for p in self.parts[table].values())

    def read_parts(self, table: str, parts=None) -> DataFrame:
        """As ``read``, with the part that each row comes from as ``_part``."""
        held = {p: x for p, x in self.parts[table].items() if parts is None or p in parts}
        if not held:
            return self._files(table, []).withColumn("_part", F.lit(""))
        # A part's folder is one level below the table's, or two where many were written together.
        table_folder = f"{self.root}/{self.layouts[table].folder}/"
        names = F.create_map(*[F.lit(x) for p, h in held.items() for x in (h.path.removeprefix(table_folder), p)])
        levels = F.split("_metadata.file_path", "/")
        below, two = F.element_at(levels, -2), F.concat_ws("/", F.element_at(levels, -3), F.element_at(levels, -2))
        return self._files(table, [h.path for h in held.values()]).withColumn(
            "_part", F.coalesce(F.try_element_at(names, two), F.try_element_at(names, below)))

    def write(self, table: str, part: str, df: DataFrame) -> DataFrame:
        """Write a part anew; it takes effect with the next commit, and is dropped there if
        ``df`` has no rows.  Returns the written rows."""
        layout = self.layouts[table]
        path = f"{self.root}/{layout.folder}/{part}-{uuid.uuid4().hex[:8]}"
        counted = Observation(f"{table}_{uuid.uuid4().hex[:8]}")
        out = (df.select(*[F.col(f.name).cast(f.dataType) for f in layout.schema.fields])
               .observe(counted, F.count(F.lit(1)).alias("rows")).write.format(layout.format))
        (out.option("compression", layout.compression) if layout.compression else out).save(path)
        rows = int(counted.get.get("rows", 0))
        self._changed[table][part] = Part(path, rows) if rows else None
        return self._files(table, [path] if rows else [])

    def write_split(self, table: str, df: DataFrame, column: str, counts: dict[str, int] | None = None,
                    order: Sequence[str] = (), gathered: bool = False) -> DataFrame:
        """Write many parts anew in one job, from the rows whose ``column`` names each.
        ``order`` sorts the rows of each file, so lookups by these columns skip most of it.
        ``counts`` may give the rows of each, which are counted from the written files
        otherwise.  ``gathered`` says that ``df`` comes from files that each hold one part, so
        its rows need not be shuffled again.  Returns the written rows with their ``part``."""
        layout = self.layouts[table]
        path = f"{self.root}/{layout.folder}/split-{uuid.uuid4().hex[:8]}"
        # Rebalancing gathers a part's rows in few files, and splits a very large part.
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in layout.schema.fields], F.col(column).alias("part"))
        out = ((rows if gathered else rows.hint("rebalance", "part"))
               .sortWithinPartitions("part", *order).write.partitionBy("part").format(layout.format))
        (out.option("compression", layout.compression) if layout.compression else out).save(path)
        fields = StructType([*layout.schema.fields, StructField("part", StringType())])
        written = self.spark.read.schema(fields).format(layout.format).load(path)
        if counts is None:
            counts = {r.part: r["count"] for r in written.groupBy("part").count().collect()}
        self._changed[table].update({p: Part(f"{path}/part={p}", n) for p, n in counts.items() if n})
        return written

    def drop(self, table: str, parts) -> None:
        """Leave out parts from the next commit on, unless they are written anew."""
        self._changed[table].update(dict.fromkeys(parts))

    # The catalog.

    def _publish(self, changed: dict[str, set[str]] | None = None) -> None:
        """Bring the catalog tables up to date for the parts in ``changed``; without it, for
        all parts of tables that miss the last run."""
        for table, layout in self.layouts.items():
            name, held = f"`{self.database}`.`{table}`", self.parts[table]
            if not self.spark.catalog.tableExists(name):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout.schema.fields)
                self.spark.sql(f"CREATE TABLE {name} ({columns}, part STRING) USING {layout.format} "
                               f"PARTITIONED BY (part) LOCATION '{self.root}/{layout.folder}'")
            if changed is None and self.spark.sql(f"SHOW TBLPROPERTIES {name} ('run')").first()[1] == str(self.last_run):
                continue
            if changed is None or changed[table]:
                known = {r[0].removeprefix("part=") for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
                names = known | held.keys() if changed is None else changed[table]
                added = [f"PARTITION (part='{p}') LOCATION '{held[p].path}'" for p in sorted(names - known) if p in held]
                if added:
                    self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
                for p in sorted(names & known):
                    self.spark.sql(f"ALTER TABLE {name} PARTITION (part='{p}') SET LOCATION '{held[p].path}'"
                                   if p in held else f"ALTER TABLE {name} DROP PARTITION (part='{p}')")
                self.spark.catalog.refreshTable(name)
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('run' = '{self.last_run}')")


class Changes(NamedTuple):
    """Keys that a merge added, and stored ones whose shown columns it changed."""
    inserted: int
    updated: int


def merge_by_key(tables: LastingTables, table: str, rows: DataFrame, partition_key: Sequence[str], key: Sequence[str],
                 order: Sequence[str], shown: Sequence[str] | None = None, count_col: str | None = None,
                 buckets: int = 32) -> Changes:
    """Merge rows into a table with one row per ``key``; it takes effect with the next commit.

    For each key the greatest row by ``order``, then by the other columns, stays, so the
    order in which rows arrive does not matter.  ``count_col`` is added up instead.  A part
    holds the keys with the same hash of ``partition_key``, a part of ``key``; only parts
    with a new or changed row are read and written.  ``shown`` are the columns whose change
    counts as an update, by default all."""
    values = [f.name for f in tables.layouts[table].schema.fields if f.name not in key and f.name != count_col]
    bucket = F.concat(F.lit("bucket-"), F.pmod(F.xxhash64(*partition_key), F.lit(buckets)).cast("string"))
    ranked = F.struct(*[F.col(c) for c in [*order, *(v for v in values if v not in order)]])
    extra = [F.sum(count_col).alias(count_col)] if count_col else []
    # Rows are merged among themselves first, so a hot key is a single row from here on.
    new = reliable_checkpoint(rows.groupBy(*key).agg(F.max(ranked).alias("_new"), *extra)
                              .select(*key, "_new.*", *([count_col] if count_col else [])))
    touched = [r[0] for r in new.select(bucket).distinct().collect()]
    both = (tables.read(table, touched).withColumn("_stored", F.lit(True))
            .unionByName(new.withColumn("_stored", F.lit(False))))
    merged = reliable_checkpoint(both.groupBy(*key).agg(
        F.max(ranked).alias("_now"), F.max(F.when(F.col("_stored"), ranked)).alias("_before"), *extra)
        .withColumn("_part", bucket))
    added = F.col("_before").isNull()
    differs = [~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")) for c in (values if shown is None else shown)]
    seen = reduce(Column.__or__, differs, F.lit(False))
    moved = added | ~F.col("_now").eqNullSafe(F.col("_before")) | F.lit(bool(count_col))
    report = merged.groupBy("_part").agg(F.count_if(added), F.count_if(~added & seen), F.count_if(moved),
                                         F.count(F.lit(1))).collect()
    changed = {r[0]: r[4] for r in report if r[3]}
    if changed:
        out = merged.where(F.col("_part").isin(list(changed))).select(
            *key, "_now.*", "_part", *([count_col] if count_col else []))
        tables.write_split(table, out, "_part", changed, order=key)
    return Changes(sum(r[1] for r in report), sum(r[2] for r in report))
