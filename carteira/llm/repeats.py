"""Removing long passages that an earlier document already has.

Every word of a document starts a suffix of it. A run of ``depth`` words that two documents
have is a node, that many words deep, of the tree of all suffixes. The tree is built in parts
that fit in memory:

1. Each run of ``depth`` words belongs to one prefix of ``short`` words inside it, chosen by a
   rule on the words alone, so equal runs always belong to the same prefix. Neighbouring runs
   with the same prefix travel together as one stretch of words.
2. Equal stretches are folded into one, with the first document that has them, however many
   copies there are. Prefixes found in one document only end here.
3. The stretches are dealt by prefix into groups of bounded size. A prefix with more stretches
   than a group may hold is lengthened to the full depth, where each group is a single node.
4. One task builds the subtrees of its group, comparing words, and reports for every stretch
   which of its runs an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def slide_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class Stretches:
    """The stretches of one text. Stretch i holds the runs ``first[i]`` to ``last[i]`` (exclusive),
    numbered by their first word; ``prefix`` is the prefix they belong to and ``key`` a hash of
    all words of the stretch. A text of fewer than ``depth`` words has none."""

    def __init__(self, text: bytes | None, depth: int, short: int):
        self.words = (text or b"").split()
        self.depth = depth
        self.runs = max(0, len(self.words) - depth + 1)
        self.first = self.last = np.empty(0, np.int64)
        self.chosen = self.prefix = self.key = np.empty(0, np.int64)
        if not self.runs:
            return
        self.hashes = word_hashes(self.words)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers(BASE, len(self.words)), dtype=np.uint64)])
        self._down = powers(INVERSE, len(self.words))
        starts = np.arange(len(self.words) - short + 1)
        chosen = slide_min(self._hash(starts, starts + short).view(np.uint64), depth - short + 1)
        # A stretch ends where the prefix changes, and after as many runs as can share one place.
        begins = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
        since = np.arange(self.runs) - np.repeat(begins, np.diff(begins, append=self.runs))
        self.first = np.flatnonzero(since % (depth - short + 1) == 0)
        self.last = np.append(self.first[1:], self.runs)
        self.chosen = chosen.view(np.int64)
        self.prefix = self.chosen[self.first]
        self.key = self._hash(self.first, self.last + depth - 1)

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._down[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(BASE)
        return (value ^ (value >> np.uint64(29))).view(np.int64)

    def run_keys(self) -> np.ndarray:
        """A hash of each run: the key it has as a stretch of its own."""
        starts = np.arange(self.runs)
        return self._hash(starts, starts + self.depth) if self.runs else np.empty(0, np.int64)


def earlier_runs(hashes: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each stretch whether each of its runs also starts in a stretch of a smaller document id.

    ``hashes`` holds the words of all stretches, one after the other. The subtrees grow level by
    level: a node of up to twice the depth is a pair of nodes, so places share a node exactly if
    their next words are equal one by one.
    """
    node, size = pd.factorize(hashes)[0].astype(np.int64), 1
    while size < depth:
        step = min(size, depth - size)
        node = pd.factorize(node[:-step] * (node.max() + 1) + node[step:])[0].astype(np.int64)
        size += step
    counts = lengths - depth + 1
    ends = np.cumsum(counts)
    # Places where a run would reach into the next stretch are left out.
    node = node[np.arange(ends[-1]) + np.repeat(np.cumsum(lengths) - lengths - (ends - counts), counts)]
    owner = np.repeat(doc_ids, counts)
    first = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, node, owner)
    return np.split(first[node] < owner, ends[:-1])


def _rows(ids: pd.Series, found: Iterable[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Rows (doc_id, prefix, stretch), each stretch once for a document."""
    kept = []
    for prefix, key in found:
        key, place = np.unique(key, return_index=True)
        kept.append((prefix[place], key))
    return pd.DataFrame({
        "doc_id": np.repeat(ids.to_numpy(dtype=np.int64), [len(key) for _, key in kept]),
        "prefix": np.concatenate([p for p, _ in kept] or [np.empty(0, np.int64)]),
        "stretch": np.concatenate([k for _, k in kept] or [np.empty(0, np.int64)]),
    })


def stretch_rows(batch: pd.DataFrame, depth: int, short: int) -> pd.DataFrame:
    """The stretches of all texts of ``batch``. The words and hashes of a text take many times its
    size, so they are let go before the next text is cut."""

    def found(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        stretches = Stretches(text, depth, short)
        return stretches.prefix, stretches.key

    return _rows(batch["doc_id"], map(found, batch["text"]))


def fold_copies(places: DataFrame) -> DataFrame:
    """Each distinct stretch with the first and the last document that has it."""
    return places.groupBy("prefix", "stretch").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))


def find_repeats(documents: DataFrame, depth: int, short: int, group_rows: int) -> DataFrame:
    """Per document what earlier documents have of it: ``whole``, the keys of stretches (or of
    single runs) that are repeats throughout, and ``partly``, stretches with the runs that are.

    ``documents`` has the columns doc_id (never NULL) and text (binary).
    """

    def all_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield stretch_rows(batch, depth, short)

    def single_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, prefixes in zip(batch["text"], batch["prefixes"]):
                stretches = Stretches(text, depth, short)
                keys = stretches.run_keys()[np.isin(stretches.chosen, np.asarray(prefixes, dtype=np.int64))]
                found.append((keys, keys))
            yield _rows(batch["doc_id"], found)

    def stretch_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["stretches"]):
                t = Stretches(text, depth, short)
                _, place = np.unique(t.key, return_index=True)
                for i in place[np.isin(t.key[place], np.asarray(wanted, dtype=np.int64))].tolist():
                    rows.append((doc_id, t.prefix[i], t.key[i], t.hashes[t.first[i] : t.last[i] + depth - 1].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "prefix", "stretch", "words"])

    def subtrees(group: pd.DataFrame) -> pd.DataFrame:
        words = group["words"].to_list()
        lengths = np.array([len(w) // 8 for w in words])
        earlier = earlier_runs(np.frombuffer(b"".join(words), np.uint64), lengths, group["doc_id"].to_numpy(), depth)
        some = [i for i, runs in enumerate(earlier) if runs.any()]
        return pd.DataFrame({
            "doc_id": group["doc_id"].iloc[some], "stretch": group["stretch"].iloc[some], "runs": [np.packbits(earlier[i]).tobytes() for i in some],
        })

    schema = "doc_id long, prefix long, stretch long"
    places = materialize(documents.mapInPandas(all_stretches, schema), "stretches")
    folded = materialize(fold_copies(places), "distinct-stretches")
    # Prefixes of one stretch need no tree: it has no branches.
    branching = materialize(
        folded.groupBy("prefix").agg(F.count("*").alias("stretches"), F.min("first_id").alias("a"), F.max("last_id").alias("b"))
        .where("a < b and stretches > 1").select("prefix", "stretches"),
        "branching-prefixes",
    )
    large, small = branching.where(F.col("stretches") > group_rows), branching.where(F.col("stretches") <= group_rows)

    copies = folded.where("first_id < last_id").select("stretch", "first_id")
    repeated = places.join(copies, "stretch").where("doc_id > first_id").select("doc_id", "stretch")
    if not large.isEmpty():
        prefixes = places.join(large, "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("prefixes"))
        runs = materialize(documents.join(prefixes, "doc_id").mapInPandas(single_runs, schema), "single-runs")
        nodes = fold_copies(runs).where("first_id < last_id").select("stretch", "first_id")
        repeated = repeated.unionByName(runs.join(nodes, "stretch").where("doc_id > first_id").select("doc_id", "stretch"))

    groups = (small.agg(F.sum("stretches")).first()[0] or 0) // group_rows + 1
    wanted = folded.join(small, "prefix").groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_set("stretch").alias("stretches"))
    partly = (
        documents.join(wanted, "doc_id").mapInPandas(stretch_words, f"{schema}, words binary")
        .groupBy(F.pmod(F.xxhash64("prefix"), F.lit(groups))).applyInPandas(subtrees, "doc_id long, stretch long, runs binary")
    )
    none = F.lit(None).cast("binary")
    return (
        repeated.withColumn("runs", none).unionByName(partly).groupBy("doc_id")
        .agg(
            F.collect_set(F.when(F.col("runs").isNull(), F.col("stretch"))).alias("whole"),
            F.collect_list(F.when(F.col("runs").isNotNull(), F.struct("stretch", "runs"))).alias("partly"),
        )
    )


def remove_repeats(
    documents: DataFrame, depth: int = 50, short: int = 12, id_col: str = "doc_id", text_col: str = "text", group_rows: int = 10_000
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the text that is left.

    A word is removed if it lies in a run of ``depth`` words that also starts in a document
    with a smaller id. The words left are joined by one space. A text of fewer words loses
    none, and NULL counts as empty; a row without id loses none and isn't earlier than any
    other. Rows with the same id aren't repeats of each other. Ids are whole numbers: a text
    id that isn't one fails the job. ``group_rows`` is about how many stretches of words one
    task compares; it doesn't change the result.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    repeats = find_repeats(rows.where("doc_id is not null"), depth, short, group_rows)

    def cut(text: bytes | None, whole: list[int] | None, partly: list[dict] | None) -> tuple[int, int, bytes]:
        if not whole and not partly:
            words = (text or b"").split()
            return len(words), 0, b" ".join(words)
        t = Stretches(text, depth, short)
        keys = np.asarray(whole, dtype=np.int64)
        gone = np.isin(t.run_keys(), keys) | np.repeat(np.isin(t.key, keys), t.last - t.first)
        runs = {p["stretch"]: p["runs"] for p in partly}
        for i in np.flatnonzero(np.isin(t.key, np.fromiter(runs, np.int64, len(runs)))).tolist():
            bits = np.frombuffer(runs[int(t.key[i])], np.uint8)
            gone[t.first[i] : t.last[i]] |= np.unpackbits(bits, count=int(t.last[i] - t.first[i])).astype(bool)
        starts = np.flatnonzero(gone)
        ends = np.zeros(len(t.words) + 1, dtype=np.int64)
        ends[starts] += 1
        ends[starts + depth] -= 1
        keep = np.cumsum(ends)[:-1] == 0
        return len(t.words), int(len(t.words) - keep.sum()), b" ".join([w for w, k in zip(t.words, keep.tolist()) if k])

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [cut(*row) for row in zip(*(batch[c].to_pylist() for c in ("text", "whole", "partly")))]
            n_words, n_removed, texts = zip(*cuts) if cuts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return rows.join(repeats, "doc_id", "left").mapInArrow(cut_all, "doc_id long, n_words long, n_removed long, text string")
