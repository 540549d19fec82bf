"""Jobs on a folder of corpus tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import (
    benchmark_overlap, collocations, language, line_rules, mixing, neighbors, packing, quality_model, repeats,
    secret_scan, simhash, url_rules, whitening,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality measures and verdict of every document."""
    return line_rules.rule_report(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weights 5, 2, 1 in turn."""
    return mixing.mix_report(table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, passes=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials found in every document."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


# Sites the crawl takes or leaves as a whole; the longest rule that fits a URL decides.
PLACE_RULES = [
    url_rules.place_rule("com", "/", "allow"),
    url_rules.place_rule("example.com", "/en/", "block"),
    url_rules.place_rule("www.example.com", "/en/", "allow"),
    url_rules.place_rule("net", "/es/", "block"),
    url_rules.place_rule("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL, and the place rule that says so, if one does."""
    return url_rules.judge_pages(table(spark, data_dir, "pages"), PLACE_RULES)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.group_near_copies(table(spark, data_dir, "documents"), shingle_words=3, max_distance=2).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-word runs that earlier documents have."""
    left = repeats.remove_repeats(table(spark, data_dir, "documents"), depth=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", capacity=4096, end_id=1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the others are held out."""
    documents = table(spark, data_dir, "documents")
    held_out = language.fold(F.col("doc_id"), 3) == 1
    found = language.identify(documents.select("doc_id", "text"), documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has under its label, and the group it belongs to."""
    return neighbors.link_vectors(table(spark, data_dir, "embeddings"), least=0.98)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones; the others are held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = language.fold(F.col("doc_id"), 4) == 2
    scored = quality_model.score_quality(documents, documents.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def phrase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_phrases(table(spark, data_dir, "documents"), least=10, covered=50, top=2000)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that benchmark items have, and which items."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlap(documents, table(spark, data_dir, "benchmark"), width=10)
    hits = benchmark_overlap.hit_words()
    items = F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256)
    return found.select(
        "doc_id", "overlap.n_words", hits.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
        items.alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four components of largest variance, each scaled to variance one."""
    return whitening.whiten(table(spark, data_dir, "embeddings"), count=4)
