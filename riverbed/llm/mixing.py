"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words, so each of its documents should be taken
``target / source size`` times.  The whole part is taken outright; the fractional rest is a
copy probability.  Two documents at a time, words are moved from one's probability to the
other's until one is 0 or 1, in a random direction whose odds keep both expectations.  The
probable words of a source thus never change, and what is taken misses the target by less
than one document; the last two of a source are settled so that it comes closest.

The rounding runs as a reduction tree: documents are dealt to buckets of bounded size by a
hash, each bucket leaves at most one undecided document, and those are dealt to buckets
again until one is left for each source.  Random numbers follow from the documents' keys,
so reruns agree on any cluster.

Defined results: a NULL text has size 0; documents without words are taken or left by
their probability alone; a NULL source is a source of its own, ordered last; repeated rows
are rounded each; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import unused_name
from riverbed.operators.identity import dense_ids
from riverbed.session import reliable_checkpoint
from riverbed.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Without NULL numbers, which pandas would turn into doubles together with all others of their
#: column: a NULL ``doc_id`` is 0 with ``no_id`` set.
UNIT_SCHEMA = ("no_id boolean, doc_id bigint, text_hash bigint, source string, size bigint, source_size bigint, "
               "target double, bucket bigint, copies bigint, rest double")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``(source, source_size, rows, target)`` of each source of ``(source, size)`` rows.

    Sources in code point order, NULL last, take ``weights`` in turn and share ``share``
    times all sizes.  A target stops at ``most`` times its source's size; what is over is
    shared again by weight among the others until none is above."""
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
               .withColumn("_last", F.col("source").isNull().cast("int")))
    sources = dense_ids(sources, ["_last", "source"], "_no").withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                (F.col("_no") % len(weights) + 1).cast("int")))
    limit = most * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        # Capping sources only raises the others' rate, so every pass caps more or ends.
        full = limit <= rate * F.col("_weight")
        capped, open_weight = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                          F.sum(F.when(~full, F.col("_weight")))).first()
        if not open_weight:
            break
        raised = (share * total - capped) / open_weight
        if raised <= rate:
            break
        rate = raised
    return sources.select("source", "source_size", "rows",
                          F.least(limit, F.lit(rate) * F.col("_weight")).alias("target"))


def _pivot(sizes: np.ndarray, rest: np.ndarray, random: np.random.Generator,
           last: bool) -> np.ndarray:
    """Round the copy probabilities ``rest``; all but one end at 0 or 1, and that one too
    if this is the last bucket of its source."""
    before, rest = rest, rest.tolist()
    draws = random.random(len(rest))
    held = None
    for i, size in enumerate(sizes.tolist()):
        if not 0 < rest[i] < 1:
            continue
        if size == 0:
            rest[i] = float(draws[i] < rest[i])
            continue
        if held is None:
            held = i
            continue
        j, other = held, float(sizes[held])
        up = min((1 - rest[i]) * size, rest[j] * other)      # words that i can take from j
        down = min(rest[i] * size, (1 - rest[j]) * other)    # words that i can give to j
        moved = up if draws[i] * (up + down) < down else -down
        for k, words, own in ((i, moved, size), (j, -moved, other)):
            value = rest[k] + words / own
            rest[k] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        open_ = [k for k in (i, j) if 0 < rest[k] < 1]
        held = open_[0] if open_ else None
    rounded = np.array(rest)
    if last and held is not None:
        _settle(sizes.astype(float), before, rounded, held)
    return rounded


def _settle(sizes: np.ndarray, before: np.ndarray, rest: np.ndarray, held: int) -> None:
    """Round the last open document, and change one other rounded one if that brings the
    words taken closer to what was expected."""
    kept, best = rest[held], (np.inf, 0.0, held)
    change = np.where(before > 0, np.where(rest == 1, -sizes, sizes), 0.0)
    change[held] = 0.0
    for value in (0.0, 1.0):
        missed = np.abs(change + (value - kept) * sizes[held])
        best = min(best, (float(missed.min()), value, int(missed.argmin())))
    if best[2] != held and change[best[2]]:
        rest[best[2]] = 1 - rest[best[2]]
    rest[held] = best[1]


def _round_buckets(units: DataFrame, level: int, seed: int) -> DataFrame:
    def round_bucket(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["no_id", "doc_id", "text_hash", "size"], kind="stable", ignore_index=True)
        state = [seed, level, int(group["bucket"][0]) + 1, int(group["text_hash"].iloc[0]) & (2**63 - 1)]
        rest = _pivot(group["size"].to_numpy(), group["rest"].to_numpy(),
                      np.random.default_rng(state), bool(group["bucket"][0] < 0))
        taken = rest == 1
        return group.assign(copies=group["copies"] + taken, rest=np.where(taken, 0.0, rest))

    return units.groupBy("source", "bucket").applyInPandas(round_bucket, UNIT_SCHEMA)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, bucket_rows: int = 4096, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``(doc_id, text_hash, source, size,
    source_size, target, copies)``, one row per input row.

    A bucket holds about ``bucket_rows`` documents of one source, so a large source is
    spread over many tasks and each level of the tree has that many times fewer rows."""
    units = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    units = reliable_checkpoint(units)
    targets = reliable_checkpoint(source_targets(units, weights, share, most))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(share))
    buckets = F.ceil(F.col("rows") / bucket_rows)
    # A bucket number below 0 marks the only bucket of its source: nothing is left over.
    spread = F.when(buckets > 1, F.pmod(F.xxhash64("doc_id", "text_hash"), buckets)).otherwise(F.lit(-1))
    units = (units.join(targets, units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("copies", F.floor(expected)).withColumn("rest", expected - F.col("copies"))
             .withColumn("bucket", spread.cast("long"))
             .withColumns({"no_id": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0))}))
    most_buckets = -(-(targets.agg(F.max("rows")).first()[0] or 0) // bucket_rows)
    columns = UNIT_SCHEMA.replace(",", "").split()[::2]
    done, level = [], 0
    while True:
        rounded = reliable_checkpoint(_round_buckets(units.select(columns), level, seed))
        undecided = (F.col("rest") > 0) & (F.col("rest") < 1)
        done.append(rounded.where(~undecided))
        if most_buckets <= 1:
            break
        most_buckets, level = -(-most_buckets // bucket_rows), level + 1
        upper = F.floor(F.col("bucket") / bucket_rows) if most_buckets > 1 else F.lit(-1)
        units = rounded.where(undecided).withColumn("bucket", upper.cast("long"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).drop("no_id", "bucket", "rest")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mix_sources` takes it, with all
    its columns.  Rows equal in id, source and text stand for each other."""
    name, copy = unused_name(docs, "_key"), unused_name(docs, "_copy")
    key = lambda text_hash: F.xxhash64(F.col("doc_id").cast("long"), F.col("doc_id").isNull(), text_hash,
                                       F.col("source").isNull(), "source").alias(name)
    taken = (mix_sources(docs, **options).groupBy(key(F.col("text_hash"))).agg(F.sum("copies").alias("n"))
             .where("n > 0").select(name, F.sequence(F.lit(1), "n").alias(copy)))
    own = docs.select("*", key(F.xxhash64("text"))).dropDuplicates([name])
    return own.join(taken, name).withColumn(copy, F.explode(copy)).select(*docs.columns)


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document of a folder, beside its source's target."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
