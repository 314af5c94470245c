"""Labelled documents: the training fold and a bounded sample of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id as text leaves ``fold`` when divided by ``folds``;
    false for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column,
                    rows: int, per_class: bool = False) -> list[tuple[str, int]]:
    """``(text, label)`` of at most ``rows`` labelled documents, or of as many of either
    class if ``per_class``.

    ``keep`` selects label rows.  The rows are the first by a hash of their ids, so reruns
    draw the same.  Rows without an id, a text or a label take no part."""
    known = labels.where(keep & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("_y"))
    first = lambda part: part.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    drawn = (first(known.where("_y = 0")).unionByName(first(known.where("_y = 1"))) if per_class
             else first(known.where("_y IN (0, 1)")))
    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(drawn), "doc_id")  # two times ``rows`` rows at most
            .dropDuplicates(["doc_id", "_y"]).select("doc_id", "text", "_y").collect())
    return [(r["text"], r["_y"]) for r in sorted(found, key=lambda r: (r["doc_id"], r["_y"]))]
