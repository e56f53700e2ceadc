"""Prepare a raw text corpus for training: filter, deduplicate, mix and encode it.

Every stage reads what the stage before it wrote and decides which documents go
on. The last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart.llm import byte_bpe, exact_dedup, mixing, ngram_join, quality
from clickmart.llm.batches import documents, without
from clickmart.llm.pieces import read_vocabulary
from clickmart.sources.io import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return without(docs, quality.resample_by_quality(docs, labels).where("NOT selected"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word n-grams, similarity 0.8 or more."""
    return without(docs, ngram_join.near_duplicates(docs, width=5, percent=80).where("component_id != doc_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources don't drown the small ones, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_rates(docs, temper=0.5))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests that prove the round trip."""
    return byte_bpe.encode_documents(docs, read_vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing each stage's result in the shared checkpoint folder."""
    home = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{home}/stage{number}")
        docs = spark.read.parquet(f"{home}/stage{number}")
    return docs
