"""The corpus pipeline: from raw documents to training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, sf_dir) and returns a
DataFrame that is written as Parquet and read again as the next stage's ``docs``; all but the
last return the columns of ``documents``. ``run`` applies them to a folder's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carteira.llm import line_rules, mixing, packing, secret_scan, simhash
from carteira.session import materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out menu, notice and noise lines; rejects documents that are short, repetitive or mostly such lines."""
    return line_rules.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents from all sources by weight; some are taken twice, some not at all."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, passes=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a sequence of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on ``documents.parquet`` in ``sf_dir``; each stage's result is a written table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
