"""Running a Python function over slices of a DataFrame's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "binary": pa.binary(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a flat ``name type, name type`` column list."""
    return pa.schema([(name, _TYPES[kind]) for name, kind in
                      (column.split() for column in ddl.split(","))])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def map_slices(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]], ddl: str,
               rows: int = 256) -> DataFrame:
    """Apply a function to every slice of at most ``rows`` rows.

    ``start`` runs once per task and returns the function, which may keep caches; the
    function takes a record batch and returns a dictionary of output columns.  Small
    slices bound the memory that Python strings take beside the batch."""
    schema = arrow_schema(ddl)

    def run(batches):
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(work(batch.slice(at, rows)), schema=schema)

    return df.mapInArrow(run, ddl)
