"""Quality classification with naive Bayes support vectors (Wang and Manning, 2012).

A document's features are its distinct words and pairs of neighbouring words, runs of signs
counting as words.  Each indicator is scaled by the log ratio of the classes' smoothed
counts, and a linear model with hinge loss is fitted to the scaled indicators by dual
coordinate descent.  The fit uses a bounded sample of labelled documents; every document is
scored over its whole text by a task-local lookup of its features' weights.

Defined results: a NULL or empty text has no features and gets the score of the bias alone;
equal texts get equal scores; without labels of both classes every score is 0.5.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import map_slices
from riverbed.llm.labelled import in_fold, labelled_sample
from riverbed.sources.tables import read_table

_WORDS = re.compile(r"\w+|[^\w\s]+")

Gram = str | tuple[str, ...]


def grams(text: str) -> set[Gram]:
    """Distinct words and word pairs of a text, and one feature for how often its words
    come again."""
    words = _WORDS.findall(text)
    found: set[Gram] = set(words)
    if words:
        repeats = (len(words) // len(found)).bit_length()
        found.update(zip(words, words[1:]))
        found.add(("repeats", str(repeats), ""))
    return found


@dataclass
class QualityModel:
    weights: dict[Gram, float] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, text: str) -> float:
        """The probability-like score of label 1, above 0.5 on its side of the plane."""
        known = [self.weights[g] for g in self.weights.keys() & grams(text)]
        margin = (math.fsum(known) / math.sqrt(len(known)) if known else 0.0) + self.bias
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, 2 * margin))))


def hinge_fit(rows: Sequence[np.ndarray], values: Sequence[np.ndarray], signs: np.ndarray,
              features: int, cost: float = 1.0, passes: int = 10, seed: int = 3) -> np.ndarray:
    """Weights of a linear model with squared-norm penalty and hinge loss, by dual
    coordinate descent over sparse ``rows`` of feature numbers and their ``values``."""
    weights, dual = np.zeros(features), np.zeros(len(rows))
    norms = [float(v @ v) or 1.0 for v in values]
    random = np.random.default_rng(seed)
    for _ in range(passes):
        most = 0.0
        for i in random.permutation(len(rows)):
            slope = signs[i] * float(weights[rows[i]] @ values[i]) - 1
            moved = min(max(dual[i] - slope / norms[i], 0.0), cost) - dual[i]
            if moved:
                dual[i] += moved
                weights[rows[i]] += moved * signs[i] * values[i]
                most = max(most, abs(moved))
        if most < 1e-3 * cost:
            break
    return weights


def fit_quality(sample: Sequence[tuple[str, int]], least_docs: int = 5, smoothing: float = 1.0,
                cost: float = 1.0) -> QualityModel:
    """A model from ``(text, label)`` rows; features of fewer than ``least_docs`` are left out."""
    if len({label for _, label in sample}) < 2:
        return QualityModel()
    # Most features occur once.  Counts by hash tell them apart before any is kept.
    slots = 1 << 22
    seen = np.zeros(slots, dtype=np.int32)
    for text, _ in sample:
        seen[np.unique(np.fromiter((hash(g) % slots for g in grams(text)), dtype=np.int64))] += 1
    frequent = (seen >= least_docs).tobytes()
    counts = (Counter(), Counter())
    for text, label in sample:
        counts[label].update(g for g in grams(text) if frequent[hash(g) % slots])
    names = sorted((g for g in counts[0].keys() | counts[1].keys() if counts[0][g] + counts[1][g] >= least_docs),
                   key=str)
    number = {g: i for i, g in enumerate(names)}
    good, bad = (np.array([counts[label][g] + smoothing for g in names]) for label in (1, 0))
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    rows, values = [], []
    for text, _ in sample:
        row = np.array(sorted(number[g] for g in number.keys() & grams(text)), dtype=np.int64)
        rows.append(np.append(row, len(names)))  # the last feature is the bias
        values.append(np.append(ratio[row] / math.sqrt(max(1, len(row))), 1.0))
    signs = np.array([1.0 if label else -1.0 for _, label in sample])
    weights = hinge_fit(rows, values, signs, len(names) + 1, cost)
    scaled = weights[:-1] * ratio
    return QualityModel({g: w for g, w in zip(names, scaled.tolist()) if w}, float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of every document, one row per input row."""
    def start():
        return lambda batch: {"doc_id": batch.column("doc_id"),
                              "score": [model.score(t or "") for t in batch.column("text").to_pylist()]}

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id bigint, score double")


def train_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1,
                  rows: int = 6000) -> QualityModel:
    """A model from at most ``rows`` labelled documents outside the held-out fold, in their
    natural proportion of classes."""
    return fit_quality(labelled_sample(docs, labels, "quality", ~in_fold("doc_id", folds, fold), rows))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for at in range(0, batch.num_rows, 256):
                good = [model.score(t or "") >= least for t in texts.slice(at, 256).to_pylist()]
                yield batch.slice(at, 256).take([i for i, g in enumerate(good) if g])

    return docs.mapInArrow(run, docs.schema)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents of a folder, learned from its labels outside the
    held-out third."""
    docs = read_table(spark, root, "documents")
    model = train_quality(docs, read_table(spark, root, "labels"))
    return (score_quality(docs, model)
            .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
