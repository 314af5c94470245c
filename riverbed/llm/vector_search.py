"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into slices, each of which scores candidates on its own (Cao and Wang's
three-phase uniform threshold, 2004).  Phase one gathers every slice's best candidates of
each block of vectors, with their whole scores; the k-th best of them is a lower bound for
a query's k-th result.  A result has to reach that bound, so at least one of its slices
reaches the bound divided by the number of slices.  Phase two passes the bound back to the
blocks, which collect the candidates with such a slice; phase three resolves their whole
scores and keeps those that reach the bound, ties included.

Queries and candidates meet as blocks: a bounded number of queries with a bounded number of
candidates as one matrix product.  The pairs form a grid: candidate blocks are dealt to
stripes by a hash, and an ordinary join on the query block's and the stripe's number brings a
query block together with a few candidate blocks at a time, so no key holds the whole table.
Before phase two multiplies a pair, the lengths of its vectors' slices tell whether any slice
can reach its share of the bound; queries and candidates that cannot are left out.

Defined results: vectors that are NULL, or hold NULL or non-finite components, take no part;
vectors of different lengths do not meet; scores are exact while they fit 63 bits; a query
that has a repeated row finds the other row; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import arrow_schema
from riverbed.operators.identity import dense_ids
from riverbed.session import reliable_checkpoint
from riverbed.sources.tables import read_table

BLOCK_SCHEMA = "size int, ids binary, vectors binary"
HIT_SCHEMA = "query_block int, place int, query_id bigint, vec_id bigint, score bigint, own boolean"

_EXACT = 2 ** 53  # integers that a double holds


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, v)`` with every component ``floor(scale * x)`` as a long, of the rows whose
    components are all finite."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"),
                    F.transform(values, lambda x: F.floor(x * scale)).alias("v")))


def _blocks(batches, rows: int):
    """Blocks of at most ``rows`` vectors of one length, ids and components as bytes."""
    schema = arrow_schema(BLOCK_SCHEMA)
    for batch in batches:
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        lists = batch.column("v")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            of_size = np.flatnonzero(sizes == size)
            for at in range(0, len(of_size), rows):
                part = of_size[at:at + rows]
                matrix = values[(starts[part][:, None] + np.arange(size)).astype(np.int64)]
                most = np.abs(matrix.astype(float)).max(initial=0)
                kind = "<i2" if most < 2**15 else "<i4" if most < 2**31 else "<i8"
                yield pa.RecordBatch.from_pydict(
                    {"size": [int(size)], "ids": [ids[part].astype("<i8").tobytes()],
                     "vectors": [matrix.astype(kind).tobytes()]}, schema=schema)


def _matrix(data: bytes, size: int, rows: int) -> np.ndarray:
    width = len(data) // (size * rows) if size else 8
    return np.frombuffer(data, f"<i{width}").reshape(rows, size).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles while no sum can pass their integers."""
    most = [float(np.abs(m.astype(float)).max(initial=0)) for m in (a, b)]
    if most[0] * most[1] * a.shape[1] < _EXACT:
        return a.astype(float) @ b.T.astype(float)
    return a @ b.T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of each row, in no order."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _first(place: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The entries that are among the ``k`` highest scores of their place, smaller ids first."""
    order = np.lexsort((ids, -scores, place))
    sorted_place = place[order]
    start = np.searchsorted(sorted_place, sorted_place)
    return order[np.arange(len(order)) - start < k]


def _in_reach(queries: np.ndarray, vectors: np.ndarray, cuts: list[np.ndarray],
              bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Queries and vectors with a slice that may reach its share of the bound: a product is at
    most that of the lengths."""
    share = np.floor(bound / len(cuts))
    asked, offered = np.zeros(len(queries), dtype=bool), np.zeros(len(vectors), dtype=bool)
    for cut in cuts:
        # Rounded up, so that no exact tie is lost.
        q, v = (np.linalg.norm(m[:, cut].astype(float), axis=1) * (1 + 1e-9) for m in (queries, vectors))
        asked |= q * v.max(initial=0) >= share
        # The shortest vector that some query's share needs.
        needed = np.divide(share, q, out=np.where(share > 0, np.inf, -np.inf), where=(q > 0) & (share > 0))
        offered |= v >= needed.min(initial=np.inf)
    return asked, offered


def _meet(k: int, slices: int, bounded: bool):
    """The work on pairs of blocks: phase one, or phases two and three if ``bounded``."""
    schema = arrow_schema(HIT_SCHEMA)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], "<i8") for c in ("query_ids", "ids"))
                queries = _matrix(row["queries"], row["size"], len(query_ids))
                vectors = _matrix(row["vectors"], row["size"], len(ids))
                cuts = np.array_split(np.arange(row["size"]), max(1, min(slices, row["size"])))
                places = np.arange(len(query_ids))
                if bounded:
                    bound = np.array(row["bounds"], dtype=float)
                    asked, offered = _in_reach(queries, vectors, cuts, bound)
                    places, queries, query_ids, bound = places[asked], queries[asked], query_ids[asked], bound[asked]
                    vectors, ids = vectors[offered], ids[offered]
                if not len(ids) or not len(places):
                    continue
                parts = [_products(queries[:, c], vectors[:, c]) for c in cuts]
                scores = sum(parts[1:], parts[0])
                listed = np.zeros(scores.shape, dtype=bool)
                if bounded:
                    for part in parts:
                        listed |= part >= np.floor(bound / len(parts))[:, None]
                    listed &= scores >= bound[:, None]
                else:
                    for part in parts:
                        np.put_along_axis(listed, _best(part, k + 1), True, axis=1)
                place, found = np.nonzero(listed)
                top = _first(place, scores[place, found], ids[found], k + 1)
                place, found = place[top], found[top]
                score = scores[place, found]
                own = (ids[found] == query_ids[place]) & (score == (queries * queries).sum(axis=1)[place])
                hits = [np.full(len(place), row["query_block"]), places[place], query_ids[place], ids[found], score, own]
                yield pa.RecordBatch.from_arrays([pa.array(h.astype(f.type.to_pandas_dtype()), f.type)
                                                  for h, f in zip(hits, schema)], schema=schema)
    return run


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = 4,
                   query_rows: int = 1024, block_rows: int = 1024, stripe_blocks: int = 32) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other rows.

    Both inputs are ``(vec_id, v)`` with integer components, ``queries`` being rows of
    ``vectors``.  A query's own row is left out."""
    packed = reliable_checkpoint(queries.mapInArrow(lambda b: _blocks(b, query_rows), BLOCK_SCHEMA)
                                 .withColumn("_order", F.monotonically_increasing_id()))
    packed = dense_ids(packed, ["_order"], "query_block").select(
        F.col("query_block").cast("int"), F.col("size").alias("query_size"), F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"))
    packed = reliable_checkpoint(packed)
    blocks = packed.count()
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    stripes = vectors.count() // (block_rows * stripe_blocks) + 1
    dealt = (vectors.mapInArrow(lambda b: _blocks(b, block_rows), BLOCK_SCHEMA)
             .withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)).cast("int"))
             .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def hits(query_blocks: DataFrame, bounded: bool) -> DataFrame:
        striped = query_blocks.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
        pairs = dealt.join(striped, ["query_block", "stripe"]).where("size = query_size")
        return pairs.mapInArrow(_meet(k, slices, bounded), HIT_SCHEMA)

    # Leaving out the query's own row, k others at least reach the score at place k + 1.
    place = ["query_block", "place"]
    ranked = Window.partitionBy(place).orderBy(F.desc("score"), "vec_id")
    lows = (hits(packed, False).withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= k + 1)
            .groupBy(place).agg(F.min("score").alias("_low"), F.count("*").alias("_n"))
            .withColumn("_low", F.when(F.col("_n") > k, F.col("_low").cast("double")).otherwise(-float("inf"))))
    bounds = lows.groupBy("query_block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "_low"))), lambda b: b["_low"]).alias("bounds"))
    found = hits(packed.join(bounds, "query_block"), True)
    # Of rows equal to the query's own, one is its own.
    seen_own = F.sum(F.col("own").cast("int")).over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    return (found.withColumns({"_n": F.row_number().over(ranked), "_own": seen_own})
            .where(~(F.col("own") & (F.col("_own") == 1)))
            .withColumn("rank", F.col("_n") - F.least("_own", F.lit(1)).cast("int")).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best other vectors for every vector whose id is divisible by 50."""
    vectors = scaled_vectors(read_table(spark, root, "embeddings"))
    return top_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
