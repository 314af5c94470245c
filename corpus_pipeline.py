"""Building a training corpus from raw documents, stage by stage.

Documents of low quality go, one of every group of near duplicates stays, secrets are
masked, sources are mixed to their target weights, and the rest is packed into training
sequences.  Every stage reads what its predecessor wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm.mixing import take_mix
from riverbed.llm.ngram_join import keep_one_of_each
from riverbed.llm.packing import pack_documents
from riverbed.llm.quality import keep_good, train_quality
from riverbed.llm.secret_scan import mask_secrets
from riverbed.session import work_dir
from riverbed.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier learned from the folder's labels accepts."""
    return keep_good(docs, train_quality(docs, read_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group linked by 80 percent or more of five-word shingles."""
    return keep_one_of_each(docs, width=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in token sequences of bounded length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
