"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in few bits have a common variant half-way between them. Every
distinct fingerprint emits all variants within half the distance; fingerprints that meet at a
variant are linked after their distance is verified. A variant is met by no more fingerprints
than a ball of that radius has points, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.components import components
from carteira.llm.text import text_key
from carteira.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: bit i is set if it is in over half the shingle hashes.

    A-Z count as a-z; a text of fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(shingle_words))) if len(tokens) >= shingle_words else [tokens]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(documents: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """The documents with a column ``fingerprint``, a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return documents.withColumn("fingerprint", fingerprints(F.col(text_col).cast("binary")))


def ball_masks(radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    Not every close pair is listed: at each variant one fingerprint is linked with the others,
    which leaves the same groups. For an odd distance one side lies within the smaller half
    and the other within the larger.
    """
    inner, outer = max_distance // 2, (max_distance + 1) // 2
    masks = ball_masks(outer)
    spread = fingerprints.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    variants = spread.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), (F.bit_count("mask") <= inner).alias("inner"))
    hub = F.min(F.when(F.col("inner"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (
        variants.withColumn("hub", hub)
        .where("hub <> fingerprint")
        .where(F.bit_count(F.col("hub").bitwiseXOR(F.col("fingerprint"))) <= max_distance)
        .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
    )


def group_near_copies(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id, and
    ``key``, a digest of its text.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that can be reached. Texts without words, NULL among
    them, share fingerprint 0 and are linked like any other. A row without id takes part but
    never names a group: if no other row does, component_id is NULL. Links and groups are
    worked out between distinct fingerprints, so copies cost nothing.
    """
    prints = materialize(
        with_fingerprints(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", shingle_words)
        .select("doc_id", text_key(F.col("text")).alias("key"), "fingerprint"),
        "fingerprints",
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = distinct.join(
        components(near_links(distinct.select("fingerprint"), max_distance)), F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "key"
    )


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, with the columns it came with.

    It is the one with the smallest id; rows without id come last, and of rows with the same
    id the one with the smallest text digest stays.
    """
    grouped = group_near_copies(documents, id_col=id_col, text_col=text_col, **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "fingerprint"))
    kept = materialize(
        grouped.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("unnamed"))
        .agg(first.alias("first")).select("first.doc_id", "first.key"),
        "kept-documents",
    )
    whole = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.col(f"`{id_col}`").alias("id"), text_key(F.col(f"`{text_col}`")).alias("text_key"),
    )
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("key"))
    left = whole.join(kept, same, "left_semi")
    chosen = kept.select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key"))
    repeated = (
        grouped.join(chosen, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
        .groupBy("doc_id", "key").count().where("count > 1")
    )
    if not repeated.isEmpty():  # rows that repeat both id and text
        left = left.dropDuplicates(["id", "text_key"])
    return left.select("row.*")
