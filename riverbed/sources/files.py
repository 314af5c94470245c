"""File scans: JSON Lines (by field name or through JSON paths), key-prefix
scans and recursive CSV folder scans.

All readers take an explicit schema, so no inference pass runs over the data,
and keep each file's path relative to the scanned root where it is needed.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Marker that never occurs in the text files read here; it keeps an empty
# quoted CSV field ("") as the empty string instead of NULL.
_NO_NULL_MARKER = "\u0000"


_STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_file_path(root: str) -> Column:
    """Path of the row's source file relative to ``root``, as plain text.

    Spark reports files as encoded URIs of their store.  The store is left out of
    the comparison, so ``root`` may name it or not; a file outside ``root`` is an
    error."""
    folder = re.sub(_STORE, "", root)
    prefix = (folder if folder.startswith("/") else os.path.abspath(folder)).rstrip("/") + "/"
    plus_kept = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(plus_kept), _STORE, "")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(
        F.raise_error(F.concat(path, F.lit(f" is not below {prefix}"))))


def json_scan_recursive(spark: SparkSession, paths, schema: StructType | None = None,
                        expected: StructType | None = None) -> DataFrame:
    """JSON Lines from nested folders; the schema is inferred when not given.

    An inferred schema lacks keys that no object has.  With ``expected`` the result has
    exactly its columns, in order, and those keys give NULL.  Blank lines and empty files
    give no rows; a malformed line fails the scan."""
    r = spark.read.option("recursiveFileLookup", "true").option("mode", "FAILFAST")
    if schema is not None:
        r = r.schema(schema)
    found = r.json(paths)
    if expected is None:
        return found
    return found.select(*[(F.col(f"`{f.name}`") if f.name in found.columns else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in expected.fields])


def discover_json_keys(spark: SparkSession, path: str, columns: list[str]) -> list[str]:
    """The spellings, in upper or lower case, that JSON Lines files use for
    ``columns``; other keys never leave the tasks."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    keys = lines.select(F.explode(F.json_object_keys("value")).alias("k"))
    known = F.lower("k").isin([c.lower() for c in columns])
    return [r.k for r in keys.where(known).distinct().collect()]


def _json_line(ok: Column) -> Column:
    """The line's text; a line that is not ``ok`` fails the load."""
    return F.when(ok, F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("not a valid JSON line: "), F.substring("value", 1, 200))))


def json_load_declared(spark: SparkSession, path: str, schema: StructType,
                       key_spellings: list[str] | None = None) -> DataFrame:
    """Load JSON Lines under ``path`` (any depth) into a declared schema, matching
    keys to columns case-insensitively.  Missing keys give NULL, unknown keys are
    ignored, and a malformed line or a value of the wrong type fails the load.

    ``key_spellings`` lists the key spellings the producer uses, and a key that
    matches a column in another spelling fails the load; when omitted they are
    discovered from the files first, which reads them twice.  Blank lines fail.
    """
    if key_spellings is None:
        key_spellings = discover_json_keys(spark, path, schema.fieldNames())
    variants: dict[str, list[str]] = {f.name: [] for f in schema.fields}
    by_lower = {f.name.lower(): f.name for f in schema.fields}
    for k in sorted(set(key_spellings)):
        target = by_lower.get(k.lower())
        if target is not None:
            variants[target].append(k)
    read_fields, alias_fields, out_cols = [], [], []
    for f in schema.fields:
        aliases = []
        for i, s in enumerate(variants[f.name] or [f.name]):
            alias = f"_{len(read_fields)}"
            read_fields.append(StructField(s, f.dataType, True))
            alias_fields.append(StructField(alias, f.dataType, True))
            aliases.append(alias)
        out_cols.append((f.name, aliases))
    # Keys are matched exactly by the parser, then the struct is recast by
    # position to unique names: spellings differing only in case would be
    # ambiguous to name-based field access.
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    spelled = [f.name for f in read_fields]
    strange = F.exists(F.json_object_keys("value"),
                       lambda k: F.lower(k).isin(list(by_lower)) & ~k.isin(spelled))
    lines = lines.select(_json_line(F.coalesce(~strange, F.lit(False))).alias("value"))
    parsed = lines.select(F.from_json("value", StructType(read_fields), {"mode": "FAILFAST"})
                          .cast(StructType(alias_fields)).alias("j"))
    cols = []
    for name, aliases in out_cols:
        exprs = [F.col(f"j.{a}") for a in aliases]
        cols.append((exprs[0] if len(exprs) == 1 else F.coalesce(*exprs)).alias(name))
    return parsed.select(*cols)


_TOP_LEVEL = re.compile(r"""^\$(?:\.([A-Za-z_][A-Za-z0-9_]*)|\[['"]([^'"]+)['"]\])$""")


def _top_level_key(path: str) -> str | None:
    m = _TOP_LEVEL.match(path)
    return None if m is None else (m.group(1) or m.group(2))


def json_load_paths(spark: SparkSession, path: str, schema: StructType,
                    json_paths: list[str]) -> DataFrame:
    """Load JSON Lines through an ordered list of JSON paths: path ``i`` fills
    column ``i`` of ``schema``, converted to its type (ANSI casts fail on bad
    values); an absent path gives NULL.  When every path names a top-level key
    each line is parsed once (``json_tuple``); other paths are evaluated one by
    one.  A blank or malformed line fails the load."""
    if len(json_paths) != len(schema.fields):
        raise ValueError(f"{len(json_paths)} JSON paths for {len(schema.fields)} columns")
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(_json_line(F.json_object_keys("value").isNotNull()).alias("value")))
    keys = [_top_level_key(p) for p in json_paths]
    if all(k is not None for k in keys):
        distinct = list(dict.fromkeys(keys))
        raw = lines.select(F.json_tuple("value", *distinct).alias(*[f"_{i}" for i in range(len(distinct))]))
        pos = {k: i for i, k in enumerate(distinct)}
        return raw.select(*[F.col(f"_{pos[k]}").cast(f.dataType).alias(f.name)
                            for k, f in zip(keys, schema.fields)])
    return lines.select(*[F.get_json_object("value", p).cast(f.dataType).alias(f.name)
                          for p, f in zip(json_paths, schema.fields)])


def prefix_glob(root: str, prefix: str) -> str:
    """Glob that matches every file whose path relative to ``root`` starts with
    ``prefix`` (a plain string prefix, so sibling folders sharing it match)."""
    literal = re.sub(r"([*?\[\]{}\\])", r"\\\1", prefix)
    return f"{root.rstrip('/')}/{literal}*"


def prefix_scan_json(spark: SparkSession, root: str, prefix: str, schema: StructType,
                     file_column: str = "src_file") -> DataFrame:
    """Read only the JSON files under a key prefix, recursively, keeping each
    row's file path relative to ``root``.  Only matching folders are listed."""
    df = (spark.read.schema(schema).option("recursiveFileLookup", "true")
          .option("mode", "FAILFAST").json(prefix_glob(root, prefix)))
    return df.select(*schema.fieldNames(), relative_file_path(root).alias(file_column))


def csv_dir_scan(spark: SparkSession, root: str, schema: StructType,
                 file_column: str | None = "src_file", relative_to: str | None = None) -> DataFrame:
    """Every CSV file below ``root`` at any depth, each header skipped, every
    field kept as text exactly as written: quoted commas and doubled quotes are
    decoded, blanks and quoted line breaks are kept, an empty quoted field stays
    ``''``.  A file is one task's work, since a line break may lie inside quotes.  The file
    column holds paths relative to ``relative_to`` (default ``root``)."""
    df = spark.read.csv(root, schema=schema, header=True, quote='"', escape='"',
                        encoding="UTF-8", recursiveFileLookup=True, multiLine=True,
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                        nullValue=_NO_NULL_MARKER, mode="FAILFAST")
    cols = [F.col(c) for c in schema.fieldNames()]
    if file_column:
        cols = [relative_file_path(relative_to or root).alias(file_column)] + cols
    return df.select(*cols)
