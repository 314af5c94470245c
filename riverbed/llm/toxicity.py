"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled text, one for ordinary and one for toxic
documents.  Each window of a text (two words, by default) is compressed with both; the bytes
that the toxic dictionary saves are the window's distance.  Windows that save a calibrated
number of bytes or more are flagged, and a document's score follows from its share of flagged
windows against a calibrated threshold.

A toxic document is mostly ordinary prose, so its windows are narrowed down by compression
before they train the toxic dictionary: of every document those stay that save most with a
dictionary from other toxic documents.  Ordinary windows that such a dictionary wrongly saves
bytes on go into the ordinary dictionary, so that the next step no longer rewards them.

The dictionaries are trained on two thirds of a bounded sample of labelled documents and the
thresholds are calibrated on the rest.  Windows are framed by a fixed text that both
dictionaries hold, since zstandard neither compresses very short inputs nor starts matches in
an input's last bytes.

Defined results: a NULL or empty text has no flagged window and scores 0; equal texts get
equal scores; without labels of both classes every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import map_slices
from riverbed.llm.labelled import in_fold, labelled_sample
from riverbed.sources.tables import read_table

_WORDS = re.compile(r"\w+")
_FRAME = b"\n=0123456789ABCDEF=\n"


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _windows(text: str, words: int) -> list[str]:
    found = _words(text)
    return [" ".join(found[i:i + words]) for i in range(0, len(found), words)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters(
        compression_level=3, strategy=zstandard.STRATEGY_GREEDY, min_match=5, search_log=5, window_log=18,
        hash_log=16, chain_log=16, write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content + _FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)


class WindowDistance:
    """Bytes that the toxic dictionary saves on a window, with the latest results kept."""

    def __init__(self, ordinary: bytes, toxic: bytes, most_cached: int = 250_000):
        self.ordinary, self.toxic = _compressor(ordinary), _compressor(toxic)
        self.most_cached, self.known = most_cached, {}

    def __call__(self, window: str) -> int:
        saved = self.known.get(window)
        if saved is None:
            framed = _FRAME + f" {window} ".encode("utf-8", "replace") + _FRAME
            saved = len(self.ordinary.compress(framed)) - len(self.toxic.compress(framed))
            if len(self.known) >= self.most_cached:
                self.known.clear()
            self.known[window] = saved
        return saved


@cache
def _distance(ordinary: bytes, toxic: bytes) -> WindowDistance:
    """One for all tasks that a Python worker runs."""
    return WindowDistance(ordinary, toxic)


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes = b""
    toxic: bytes = b""
    least_saved: int = 1
    threshold: float = 1.0
    window_words: int = 2

    def savings(self, text: str) -> list[int]:
        """The bytes saved on each window of a text."""
        return list(map(_distance(self.ordinary, self.toxic), _windows(text, self.window_words)))

    def score(self, text: str) -> float:
        """0 without flagged windows, 0.5 at the calibrated share of them, below 1."""
        share = _share(self.savings(text), self.least_saved)
        return share / (share + self.threshold)


def _share(saved: Sequence[int], least: int) -> float:
    """The flagged share of windows; three more are counted, so that one flagged window in
    a short text does not decide alone."""
    return sum(s >= least for s in saved) / (len(saved) + 3)


def _dictionary(samples: Sequence[str], size: int) -> bytes:
    """A dictionary trained on the samples; those themselves where they are too few to train on."""
    encoded = [f" {s} ".lower().encode("utf-8", "replace") for s in samples]
    try:
        return zstandard.train_dictionary(size, encoded, k=16, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(encoded)[-size:]


def _most_saved(windows: list[str], saved: WindowDistance, share: float) -> list[str]:
    """The given share of a document's windows, one at least, on which most bytes are saved."""
    ranked = sorted(((saved(w), w) for w in windows), reverse=True)
    return [w for bytes_saved, w in ranked[:max(1, int(share * len(ranked)))] if bytes_saved > 0]


def train_dictionaries(toxic: Sequence[str], ordinary: Sequence[str], window_words: int = 2,
                       ordinary_bytes: int = 65_536, toxic_bytes: int = 4096, steps: int = 3,
                       share: float = 0.3) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary; the second continues with the first, so that it
    saves bytes only by what is its own."""
    base = _dictionary(ordinary, ordinary_bytes)
    # Each half is narrowed down by a dictionary from the other, which has not seen its windows.
    bad = [[_windows(t, window_words) for t in toxic[i::2]] for i in (0, 1)]
    good = [[w for t in ordinary[i::2] for w in _windows(t, window_words)] for i in (0, 1)]
    for _ in range(steps):
        trained = [_dictionary([w for windows in half for w in windows], toxic_bytes) for half in bad]
        for i in (0, 1):
            saved = WindowDistance(base, trained[1 - i] + base)
            bad[i] = [_most_saved(windows, saved, share) for windows in bad[i]]
            good[i] = [w for w in good[i] if saved(w) > 1]
        base = _dictionary(good[0] + good[1], ordinary_bytes // 4) + base
    return base, _dictionary([w for half in bad for windows in half for w in windows], toxic_bytes) + base


def fit_toxicity(sample: Sequence[tuple[str, int]], window_words: int = 2) -> ToxicityModel:
    """A model from ``(text, label)`` rows, label 1 being toxic."""
    learn, check = [r for i, r in enumerate(sample) if i % 3], sample[::3]
    if any(len({label for _, label in part}) < 2 for part in (learn, check)):
        return ToxicityModel()
    toxic, ordinary = ([t for t, label in learn if label == wanted] for wanted in (1, 0))
    dictionaries = train_dictionaries(toxic, ordinary, window_words)
    model = ToxicityModel(*dictionaries, window_words=window_words)
    labels = np.array([label for _, label in check], dtype=bool)
    savings = [model.savings(t) for t, _ in check]
    best = (-1.0, 1, 1.0)
    for least in range(2, 9):
        shares = np.array([_share(s, least) for s in savings])
        for cut in np.unique(np.quantile(shares[labels], np.linspace(0, 1, 101))):
            if cut > 0:
                # Clean documents are far more numerous, so a false alarm weighs more.
                right = (shares[labels] >= cut).mean() + 3 * (shares[~labels] < cut).mean()
                below = shares[shares < cut].max(initial=0.0)
                best = max(best, (float(right), least, float(cut + below) / 2))
    return ToxicityModel(*dictionaries, least_saved=best[1], threshold=best[2], window_words=window_words)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every document, one row per input row."""
    def start():
        return lambda batch: {"doc_id": batch.column("doc_id"),
                              "score": [model.score(t or "") for t in batch.column("text").to_pylist()]}

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id bigint, score double")


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
                   rows_per_class: int = 3000) -> ToxicityModel:
    """A model from at most ``rows_per_class`` labelled documents of either class outside
    the held-out fold."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", ~in_fold("doc_id", folds, fold),
                                        rows_per_class, per_class=True))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents of a folder, learned from its labels outside the
    held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = train_toxicity(docs, read_table(spark, root, "labels"))
    return (score_toxicity(docs, model)
            .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
