"""Jaccard self-join of documents on word n-grams, with set relations used for skipping.

Each document is the set of its distinct word shingles, and two link when their sets'
Jaccard similarity reaches a percentage.  The join is exact and returns classes of linked
documents, so groups of copies are never expanded into pairs:

1. Equal sets share one entry.
2. The index.  In a global order of shingles, each set is cut at fixed positions into more
   blocks than linked sets can differ in shingles, so linked sets of similar length agree in
   some whole blocks.  A block is an index key, so lists of other blocks are skipped unread.
   In sets too short for that, every shingle is a key.
   Linked sets agree in a few blocks more than needed; each set passes over as many of its
   keys, those with the longest lists, and still keeps one in common with all it links to.
   So a passage that many documents quote joins none of them.  Sets that share a key that
   is left, directly or through others, form a candidate cluster.
3. The join.  A task gets whole clusters (of very large ones, every two chunks).  Shingles
   are ordered by how many of its sets have them; a set whose first positions hold only
   shingles of its own cannot link and is skipped.  For each other set, the overlaps with
   all sets come from the lists at once.  A set that was found highly similar to it gets its
   own answers from those: what links to it is at most as far away as its distance plus the
   distance allowed, and if all such sets are in the class already, its lists are not read.
4. Links across tasks are united by connected components.

Defined results: a NULL text and a text without words have an empty set, link with nothing
and are classes of their own; fewer words than a shingle's width are one shingle; repeated
rows are in one class; a NULL ``doc_id`` takes part but is never a class's id unless no
member has one.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import map_slices, unused_name
from riverbed.llm.shingles import mix, shingle_sets
from riverbed.operators.graph import connected_components
from riverbed.session import reliable_checkpoint
from riverbed.sources.tables import read_table

SET_SCHEMA = ("doc_id bigint, row_key bigint, n_shingles bigint, set_id bigint, keys array<bigint>, "
              "spare array<bigint>")

#: Ratio of the longest to the shortest set of a length class.
_CLASS_RATIO = 1.4


def _length_bounds() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 2**40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * _CLASS_RATIO)))
    return np.array(bounds)


_BOUNDS = _length_bounds()


def _most_different(size: int, percent: int) -> int:
    """The most shingles in which a set of at most ``size`` and a longer linked one differ."""
    return size * (100 - percent) // percent


def set_id(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


@cache
def _blocks(level: int, percent: int) -> tuple[int, int]:
    """How many blocks the sets of a length class are cut into, and the most shingles in which
    linked ones differ.  0 blocks stand for a key per shingle.

    Blocks without shingles tell nothing, so there are enough blocks that all but one set in a
    million fill more of them than linked sets differ in.  Short sets cannot."""
    shortest, longest = int(_BOUNDS[level]), int(_BOUNDS[level + 1]) - 1
    differ = _most_different(longest, percent)
    for blocks in range(differ + 1 + -(-differ // 4), shortest):
        load = shortest / blocks
        empty = np.exp(-load)
        spread = np.sqrt(blocks * empty * (1 - (1 + load) * empty))
        if blocks * (1 - empty) - 5 * spread > differ:
            return blocks, differ
    return 0, differ


def block_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Index keys of a sorted shingle set, and how many of them it may pass over.

    A set has keys for its own length class, and for the class below if a linked set may
    lie there.  The lowest bit of a key tells the two apart, and is the position of the
    class's number of spare keys.  Two linked sets have more keys of one class in common than
    either has spare ones.  Only a set that fills too few blocks has keys for empty ones."""
    size, keys, left = len(shingles), [], [0, 0]
    own = int(np.searchsorted(_BOUNDS, size, side="right")) - 1
    for level in {own, max(own - 1, 0)}:
        if level < own and size * percent > 100 * (int(_BOUNDS[level + 1]) - 1):
            continue
        blocks, differ = _blocks(level, percent)
        salt = lambda b: mix(b + np.uint64(level << 40))
        if blocks:
            at = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(at, prepend=np.uint64(blocks)))
            found = [mix(np.add.reduceat(mix(shingles), first) + salt(at[first]))]
            spare = len(first) - differ - 1
            if spare < 0:
                found.append(salt(np.setdiff1d(np.arange(blocks, dtype=np.uint64), at[first])))
        else:
            found, spare = [mix(shingles + salt(np.zeros(1, dtype=np.uint64)))], -(-size * percent // 100) - 1
        keys += [k & ~np.uint64(1) | np.uint64(level % 2) for k in found]
        left[level % 2] = max(0, spare)
    return np.concatenate(keys).view(np.int64), left


def shingle_index(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The set's id, size and index keys of every document, one row per input row."""
    def start():
        def index(batch):
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            keys = [block_keys(s, percent) if len(s) else ([], []) for s in sets]
            return {"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                    "n_shingles": list(map(len, sets)), "set_id": [set_id(s) if len(s) else None for s in sets],
                    "keys": [k for k, _ in keys], "spare": [spare for _, spare in keys]}
        return index

    return map_slices(_keyed(docs), start, SET_SCHEMA)


def _row_key() -> Column:
    """One number for a row's id and text, so that a shuffle by it serves both a join and the
    removal of repeated rows."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("doc_id").isNull(), F.col("text"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key"), "text")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the smallest id of those linked with it through any path."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    _, number, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists = owner[np.argsort(number, kind="stable")]
    ends = np.cumsum(shared)
    position = np.cumsum(sizes) - sizes
    own_only = np.bincount(owner, weights=shared[number] == 1, minlength=len(sets))
    # Own shingles come first in the order; links need a shared one before this position.
    done = own_only > sizes - -(-sizes * percent // 100)
    allowed = sizes + sizes * 100 / percent
    allowed = allowed * (100 - percent) / (100 + percent) + 1e-6
    group = np.arange(len(sets))
    for x in np.argsort(-sizes, kind="stable"):
        if done[x]:
            continue
        mine = number[position[x]:position[x] + sizes[x]]
        mine = mine[shared[mine] > 1]
        reads = shared[mine]
        offsets = np.arange(reads.sum()) - np.repeat(np.cumsum(reads) - reads, reads)
        overlap = np.bincount(lists[np.repeat(ends[mine] - reads, reads) + offsets], minlength=len(sets))
        linked = 100 * overlap >= percent * (sizes + sizes[x] - overlap)
        linked[x] = True
        joined = np.unique(group[linked])
        group[np.isin(group, joined)] = joined[0]
        # What links to y lies within y's distance and the allowed one of x.
        distance = sizes + sizes[x] - 2 * overlap
        outside = distance[group != joined[0]].min(initial=np.iinfo(np.int64).max)
        done |= linked & (distance + allowed < outside)
        done[x] = True
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return smallest[group]


def _clusters(sets: DataFrame) -> DataFrame:
    """``(set_id, cluster)`` of the sets that share an index key with another set, those
    passed over left out."""
    level = F.col("key").bitwiseAND(F.lit(1)).cast("int")
    keys = (sets.select("set_id", "spare", F.explode("keys").alias("key"))
            .select("set_id", "key", F.get("spare", level).cast("int").alias("spare")))
    heads = (keys.groupBy("key").agg(F.min("set_id").alias("head"), F.count("*").alias("length"))
             .where("length > 1"))
    # Copies of a set bring the same keys; one of each stays, where the join left them.
    shared = (keys.join(heads, "key").groupBy("key", "set_id")
              .agg(F.first("spare").alias("spare"), F.first("head").alias("head"), F.first("length").alias("length"))
              .select("set_id", level.alias("level"), "spare", "head", "length"))
    longest = Window.partitionBy("set_id", "level").orderBy(F.desc("length"), "head")
    edges = (shared.withColumn("_place", F.count("*").over(longest))  # of the last among equals
             .where("_place > spare AND set_id <> head").select("set_id", "head").distinct())
    return connected_components(edges, "set_id", "head").select(
        F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def _tasks(members: DataFrame, task_shingles: int) -> DataFrame:
    """Adds ``task``, an array of the tasks that need the set: one with other whole clusters
    or, for a cluster of more than ``task_shingles``, every pair of chunks with its own."""
    size = reliable_checkpoint(members.groupBy("cluster").agg(F.sum("n_shingles").alias("_size")))
    chunks = F.ceil(F.col("_size") / task_shingles).cast("int")
    total = size.where(chunks == 1).agg(F.sum("_size")).first()[0] or 0
    shared = F.array(F.pmod(F.xxhash64("cluster"), F.lit(-(-total // task_shingles) or 1)))
    own = F.pmod(F.xxhash64("set_id"), F.col("_chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_chunks") - 1), lambda c: c != own)
    pairs = F.transform(others, lambda c: F.xxhash64("cluster", F.least(c, own), F.greatest(c, own)))
    return (members.join(size, "cluster").withColumn("_chunks", chunks)
            .withColumn("task", F.when(F.col("_chunks") == 1, shared).otherwise(pairs))
            .withColumn("whole", F.col("_chunks") == 1).drop("_size", "_chunks", "cluster"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80,
                   task_shingles: int = 1_500_000) -> DataFrame:
    """``(doc_id, row_key, n_shingles, class_id, component_id)``, one row per input row.

    ``class_id`` is shared by linked documents and NULL for those without shingles;
    ``component_id`` is the class's smallest ``doc_id``."""
    index = shingle_index(docs, width, percent)
    # Keys take more room than the texts they come from, so they are made again, not stored.
    rows = reliable_checkpoint(index.drop("keys", "spare"))
    sets = rows.where("set_id IS NOT NULL")
    first = sets.groupBy("set_id").agg(F.min(F.struct("doc_id", "row_key")).alias("_first"),
                                       F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("_least"))
    first = reliable_checkpoint(first)
    members = _tasks(first.join(_clusters(index.where("set_id IS NOT NULL")), "set_id"), task_shingles).select(
        "set_id", "task", "whole", F.col("_first.row_key").alias("row_key"))
    texts = _keyed(docs).join(members, "row_key").dropDuplicates(["row_key"])

    def hashed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data = [s.tobytes() for s in shingle_sets(part.column("text").to_pylist(), width)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), part.column("task"), part.column("whole"), pa.array(data, pa.binary())],
                    ["set_id", "task", "whole", "shingles"])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["set_id"].to_numpy()
        heads = link_sets(ids, [np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame({"set_id": ids, "head": heads, "whole": group["whole"]})

    links = (texts.select("set_id", "task", "whole", "text")
             .mapInArrow(hashed, "set_id bigint, task array<bigint>, whole boolean, shingles binary")
             .withColumn("task", F.explode("task")).groupBy("task")
             .applyInPandas(join, "set_id bigint, head bigint, whole boolean"))
    links = reliable_checkpoint(links.where("set_id <> head"))
    split = connected_components(links.where(~F.col("whole")), "set_id", "head").select(
        F.col("node").alias("set_id"), F.col("component").alias("head"))
    heads = links.where("whole").select("set_id", "head").unionByName(split)
    classes = first.join(heads, "set_id", "left").select(
        "set_id", "_least", F.coalesce("head", "set_id").alias("class_id"))
    # Stored before the join, so that a class of very many sets can be split there.
    ids = reliable_checkpoint(classes.groupBy("class_id").agg(F.min("_least").alias("component_id")))
    classes = reliable_checkpoint(classes.join(ids, "class_id").select("set_id", "class_id", "component_id"))
    return rows.join(classes, "set_id", "left").select(
        "doc_id", "row_key", "n_shingles", "class_id",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents with one of every class of linked ones, the one with the smallest id;
    all their columns stay, and so does every document without words."""
    linked = link_documents(docs, **options).where("class_id IS NOT NULL")
    name = unused_name(docs, "_row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = linked.groupBy("class_id").agg(first.alias("_first")).select(F.col("_first.row_key").alias(name))
    words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    own = docs.where(words).withColumn(name, _row_key())
    return (own.join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
            .unionByName(docs.where(~words)))


def ngram_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a folder that are linked by a similarity of 90 percent or more on
    three-word shingles, as the smallest id of each one's class."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return link_documents(docs, width=3, percent=90).select("doc_id", "n_shingles", "component_id")
