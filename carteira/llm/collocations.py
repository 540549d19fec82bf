"""Phrases whose words occur together far more often than apart.

Counting follows the stripes pattern: each task keeps, for every prefix, a counter of the words
that come next, and sends it as one row. Counters of one prefix are merged word by word. The
empty prefix gives the counts of single words, prefixes of one word those of pairs, prefixes of
two words those of triples; each length is also the total of the next one's prefixes. A longer
run is only counted where both shorter ones within it are frequent. Tasks know that from a
bitmap of fixed size, which may take a rare run for a frequent one but never the other way. A text
is read in pieces between punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.ordered import top_k_per_group
from carteira.session import materialize

# Lower case for A to Z; every character that ends a piece becomes a full stop.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 46 if c in b".,;:!?\x0a\x0b\x0c\x0d" else c for c in range(256))

CHUNK_BYTES = 4 << 20  # text counted at once
WIDE_SHARE, WIDE_PARTS = 0.001, 64
BITMAP_BITS, BLOCK_BITS = 27, 15  # Spark builds bitmaps in blocks of 2**15 bits

STRIPES = "lang string, prefix string, part int, next string, counts array<int>"


def run_places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bit of every run of ``size`` words, given a hash of each word."""
    count = max(0, len(hashes) - size + 1)
    value = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        value = (value + hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return value >> np.uint64(64 - BITMAP_BITS)


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def frequent_bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap with the bits of all ``phrases``, which have ``size`` words each."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words = pc.list_flatten(pc.split_pattern(batch.column(0), " "))
                yield pa.RecordBatch.from_arrays([pa.array(run_places(word_hashes(words), size)[::size].astype(np.int64))], ["place"])

    blocks = (
        phrases.select("phrase").mapInArrow(places, "place long")
        .groupBy(F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(F.bitmap_construct_agg(F.col("place") % (1 << BLOCK_BITS)).alias("bits"))
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    width = 1 << (BLOCK_BITS - 3)
    for row in blocks.collect():  # at most 2**12 blocks
        bitmap[row.block * width : (row.block + 1) * width] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap


def count_chunk(lang: str, texts: list[bytes], size: int, bitmap: np.ndarray | None, wide: set[str]) -> pa.RecordBatch:
    """The stripes of the runs of ``size`` words in some texts of one language. ``bitmap`` knows
    the frequent runs of one word less; the stripes of the prefixes ``wide`` come in parts by next word."""
    tokens = b" . ".join([b"", *(t.translate(FOLD).replace(b".", b" . ") for t in texts), b""]).split()
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    words, ids = coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64)  # 0 is a full stop
    count = max(0, len(ids) - size + 1)
    inside = np.ones(count, dtype=bool)
    for i in range(size):
        inside &= ids[i : i + count] > 0
    hashes = word_hashes(words) if size > 1 else None
    if size > 1:
        places = run_places(hashes[ids], size - 1)
        known = (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        inside &= known[:-1] & known[1:]
    runs = np.zeros(int(inside.sum()), dtype=np.int64)
    for i in range(size):  # a chunk has under 2**21 words, so three numbers fit 64 bits
        runs = runs * len(words) + ids[i : i + count][inside]
    runs, counts = np.unique(runs, return_counts=True)
    before, after = np.divmod(runs, len(words))

    first = np.flatnonzero(np.diff(before, prepend=-1))
    numbers = [before[first] // len(words) ** i % len(words) for i in reversed(range(size - 1))]
    prefixes = pc.binary_join_element_wise(*[words.take(pa.array(n)) for n in numbers], " ") if numbers else pa.array([""] * len(first))
    stripe = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(runs))))
    parts = np.zeros(len(runs), dtype=np.int64)
    split = pc.is_in(prefixes, pa.array(sorted(wide), pa.string())).to_numpy(zero_copy_only=False)[stripe]
    if split.any():
        parts[split] = hashes[after[split]] % np.uint64(WIDE_PARTS)
        order = np.lexsort((parts, stripe))
        stripe, parts, after, counts = stripe[order], parts[order], after[order], counts[order]
        first = np.flatnonzero(np.diff(stripe * WIDE_PARTS + parts, prepend=-1))
    offsets = pa.array(np.append(first, len(runs)), pa.int32())
    following = pc.binary_join(pa.ListArray.from_arrays(offsets, words.take(pa.array(after))), " ")
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(lang, len(first)), prefixes.take(pa.array(stripe[first])), pa.array(parts[first], pa.int32()), following,
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
        ],
        ["lang", "prefix", "part", "next", "counts"],
    )


def run_counts(texts: DataFrame, size: int, bitmap: Broadcast | None = None, wide: dict[str, set[str]] | None = None) -> DataFrame:
    """How often each run of ``size`` words occurs in each language: lang, phrase, n.

    ``texts`` has the columns lang and text, neither NULL. The stripes of one prefix meet in one
    task; ``wide`` names the very frequent prefixes of each language, whose stripes are cut by next
    word and spread over many tasks.
    """
    wide = wide or {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stripes(lang: str, chunk: list[bytes]) -> pa.RecordBatch:
            return count_chunk(lang, chunk, size, bitmap and bitmap.value, wide.get(lang, set()))

        for batch in batches:
            chunks: dict[str, list[bytes]] = {}
            sizes: dict[str, int] = {}
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                lang, text = lang.as_py(), text.as_py()
                chunks.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= CHUNK_BYTES:
                    yield stripes(lang, chunks.pop(lang))
                    del sizes[lang]
            for lang, chunk in chunks.items():
                yield stripes(lang, chunk)

    stripes = texts.mapInArrow(count, STRIPES)
    if size > 1:
        stripes = stripes.repartition("lang", "prefix", "part")
    entries = stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip(F.split("next", " ").alias("word"), F.col("counts").alias("n"))))
    phrase = F.concat_ws(" ", "prefix", "word") if size > 1 else F.col("word")
    merged = entries.groupBy("lang", "prefix", "part", "word").agg(F.sum("n").alias("n"))
    return merged.select("lang", phrase.alias("phrase"), "n")


def score_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``a`` (its count), ``l`` and ``r`` (those of the parts) and ``score``."""
    words = F.split("phrase", " ")

    def cut(k):
        left, right = F.slice(words, F.lit(1), k), F.slice(words, k + 1, F.size(words))
        return F.struct(k.alias("k"), F.array_join(left, " ").alias("left"), F.array_join(right, " ").alias("right"))

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.inline(F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("1000000 * cast(a as decimal(20, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) * cast(r as decimal(20, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    return scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")


def mine_phrases(
    documents: DataFrame, least: int = 10, covered: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two and three words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs (``least`` times or more), ``l`` and ``r`` how often the
    two parts of its weakest cut do, ``n`` the number of all words of the language. ``score`` is
    1,000,000 * a * a / (l * r), rounded down. A phrase is left out if one longer phrase around it
    has ``covered`` per cent of its occurrences or more. Equal scores rank by ``a``, then by the
    phrase. A NULL language is ``und``; NULL, empty and blank texts have no words.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = materialize(run_counts(texts, 1), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    everything = words.agg(F.sum("n")).first()[0] or 0
    frequent = [words.where(F.col("n") >= least)]
    for size in (2, 3):
        bitmap = documents.sparkSession.sparkContext.broadcast(frequent_bitmap(frequent[-1], size - 1))
        wide: dict[str, set[str]] = {}
        for row in frequent[-1].where(F.col("n") > everything * WIDE_SHARE).collect():  # at most 1 / WIDE_SHARE prefixes
            wide.setdefault(row.lang, set()).add(row.phrase)
        frequent.append(materialize(run_counts(texts, size, bitmap, wide).where(F.col("n") >= least), "phrase-counts"))
    phrases = frequent[1].unionByName(frequent[2])

    parts = F.split("phrase", " ")
    shorter = F.array(F.concat_ws(" ", parts[0], parts[1]), F.concat_ws(" ", parts[1], parts[2]))
    around = (
        frequent[2].select("lang", F.explode(shorter).alias("phrase"), F.col("n").alias("around"))
        .groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    )
    alone = phrases.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered * F.col("n"), F.lit(True)))
    counts = frequent[0].unionByName(phrases)
    ranked = top_k_per_group(score_cuts(alone, counts), ["lang"], [("score", True), ("a", True), ("phrase", False)], top, "rank")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
