"""Finding and removing passages of benchmark texts in training documents.

Texts are compared word by word, in lower case and without punctuation. Every run of ``width``
words of a benchmark item is a window; the set of all windows goes to every task, which looks
up the runs of words in its documents and compares those that it finds word by word. The set is
cut into parts of about ``PART_WORDS`` words, so that it fits a task however large the benchmark
is; the documents are read once for each part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.session import materialize

# A word is a run of ASCII letters and digits and of any other characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

PART_WORDS = 4_000_000
PIECE_WORDS = 10_000
TEXT_BYTES = 1 << 20  # texts searched at once

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("ranges", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_ARROW_OVERLAP = pa.struct([
    ("n_words", pa.int64()), ("ranges", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string())),
])


def runs(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` ids from each of ``starts`` on, one row each."""
    return ids[starts[:, None] + np.arange(width)]


def run_hashes(ids: np.ndarray, starts: np.ndarray, width: int, base: int) -> np.ndarray:
    value = np.zeros(len(starts), dtype=np.uint64)
    for i in range(width):
        value = value * np.uint64(base) + ids[starts + i].astype(np.uint64)
    return value * np.uint64(0x9E3779B97F4A7C15)


def starts_of_runs(stops: np.ndarray, width: int) -> np.ndarray:
    """Where ``width`` neighbours in a row have no stop among them."""
    before = np.concatenate([[0], np.cumsum(stops)])
    return np.flatnonzero(before[width:] == before[:-width]) if len(stops) >= width else np.empty(0, np.int64)


class Windows:
    """The windows of one width: their hashes in order, where each lies, and the items that have it."""

    def __init__(self, ids: np.ndarray, items: np.ndarray, starts: np.ndarray, width: int):
        self.width, self.base = width, 0x100000001B3
        while True:
            hashes = run_hashes(ids, starts, width, self.base)
            order = np.lexsort((items[starts], hashes))
            hashes, at = hashes[order], starts[order]
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            same = np.flatnonzero(~first)
            if (runs(ids, at[same], width) == runs(ids, at[same - 1], width)).all():
                break
            self.base += 2  # two windows share a hash: take another one
        groups = np.flatnonzero(first)
        self.hashes, self.starts = hashes[groups], at[groups]
        self.items, self.bounds = items[at], np.append(groups, len(at))
        self.shift = np.uint64(64 - max(10, int(len(groups)).bit_length() + 4))
        self.known = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.known[self.hashes >> self.shift] = True

    def find(self, ids: np.ndarray, starts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts of runs in ``ids`` that are windows, and which; ``own`` are the ids of the items."""
        hashes = run_hashes(ids, starts, self.width, self.base)
        likely = self.known[hashes >> self.shift]
        starts, hashes = starts[likely], hashes[likely]
        which = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = (runs(ids, starts, self.width) == runs(own, self.starts[which], self.width)).all(axis=1)
        return starts[same], which[same]


class Benchmark:
    """Part of a benchmark, ready to be looked for in texts."""

    def __init__(self, names: list[str | None], texts: list[list[str]], width: int):
        self.names = np.array(names, dtype=object)
        self.vocabulary: dict[bytes, int] = {b".": -1}
        words = [[self.vocabulary.setdefault(w.encode(), len(self.vocabulary)) for w in text] + [-1] for text in texts]
        self.ids = np.array([w for text in words for w in text], dtype=np.int32)
        items = np.repeat(np.arange(len(words)), [len(text) for text in words])
        size = np.repeat([len(text) - 1 for text in words], [len(text) for text in words])
        self.windows = []
        for length in range(1, width + 1):
            fits = size >= width if length == width else size == length
            starts = starts_of_runs((self.ids < 0) | ~fits, length)
            if len(starts):
                self.windows.append(Windows(self.ids, items, starts, length))

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text its number of words, the ranges of them that lie in a window, and the items that have these."""
        words = b" . ".join([*(text.translate(FOLD) for text in texts), b""]).split()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.int32, count=len(words))
        ends = np.flatnonzero(ids == -1)
        edges, found = np.zeros(len(ids) + 1, dtype=np.int64), []
        for windows in self.windows:
            starts, which = windows.find(ids, starts_of_runs(ids <= 0, windows.width), self.ids)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + windows.width, -1)
            found.append((np.searchsorted(ends, starts), which))
        hit = np.cumsum(edges) > 0
        hit_texts = {int(t) for text, _ in found for t in np.unique(text)}
        begin = 0
        for i, end in enumerate(ends.tolist()):
            ranges, items = [], []
            if i in hit_texts:
                turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[begin:end], [False]]).astype(np.int8)))
                ranges = list(zip(turns[::2].tolist(), turns[1::2].tolist()))
                having = [
                    windows.items[windows.bounds[w] : windows.bounds[w + 1]]
                    for windows, (text, which) in zip(self.windows, found)
                    for w in np.unique(which[np.searchsorted(text, i) : np.searchsorted(text, i, "right")])
                ]
                items = [name for name in self.names[np.unique(np.concatenate(having))] if name is not None]
            yield end - begin, ranges, items
            begin = end + 1


def united(one: Iterable[tuple[int, int]], other: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges that cover what either list covers."""
    out: list[tuple[int, int]] = []
    for start, end in sorted([*one, *other]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _groups(texts: list[bytes]) -> Iterator[slice]:
    """Slices of neighbouring texts of about ``TEXT_BYTES`` together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= TEXT_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def item_pieces(benchmark: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """The words of the items (columns ``item`` and ``words``), long ones in pieces that overlap by
    ``width`` - 1 words and so have the same windows."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), letters, letters.lower())
    words = F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - width, F.lit(0))
    pieces = F.transform(F.sequence(F.lit(0), last, F.lit(PIECE_WORDS)), lambda i: F.slice("words", i + 1, PIECE_WORDS + width - 1))
    return items.select("item", F.explode(pieces).alias("words")).distinct()


def find_overlap(
    documents: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "item_id", text_col: str = "text", name: str = "overlap"
) -> DataFrame:
    """``documents`` with a column ``overlap``: what each shares with the benchmark.

    ``overlap.n_words`` counts the document's words, ``overlap.ranges`` holds the ranges of
    words (from 0, ends exclusive) that lie in a window of any item, and ``overlap.items`` the
    ids of these items as text, each once. An item of fewer than ``width`` words is one window;
    an item without words has none. NULL texts have no words. Items without id are looked for,
    but not listed; rows of one id are one item. A column of the same ``name`` is replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop(name)
    columns = rows.columns
    nothing = F.lit(None).cast(OVERLAP).alias(name)
    pieces = item_pieces(benchmark, width, id_col, text_col)
    total = pieces.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    parts = max(1, -(-total // PART_WORDS))
    found = rows.select("*", nothing)
    for part in range(parts):
        some = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()  # about PART_WORDS words
        shared = spark.sparkContext.broadcast(Benchmark([r.item for r in some], [r.words for r in some], width))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [text or b"" for text in batch.column(columns.index(text_col)).cast(pa.binary()).to_pylist()]
                results = [r for group in _groups(texts) for r in shared.value.search(texts[group])]
                overlaps = []
                for (n_words, ranges, items), known in zip(results, batch.column(len(columns)).to_pylist()):
                    if known:
                        ranges = united(ranges, [(r["start"], r["end"]) for r in known["ranges"]])
                        items = [*items, *known["items"]]
                    overlaps.append({"n_words": n_words, "ranges": [{"start": s, "end": e} for s, e in ranges], "items": sorted(set(items))})
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(overlaps, _ARROW_OVERLAP)], [*columns, name])

        found = found.mapInArrow(search, T.StructType([*rows.schema.fields, T.StructField(name, OVERLAP)]))
        if part < parts - 1:
            found = materialize(found, "benchmark-overlap")  # so that a task holds one part at a time
    return found


def hit_words(overlap: str = "overlap") -> Column:
    """The number of words that lie in a window."""
    return F.aggregate(f"{overlap}.ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def without_words(text: str, ranges: Iterable[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words, punctuation between the words of a range included."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, end = [], 0
    for first, last in ranges:
        kept.append(text[end : places[first][0]])
        end = places[last - 1][1]
    return "".join([*kept, text[end:]])


def remove_overlap(
    documents: DataFrame, benchmark: DataFrame, width: int = 10, most: float = 0.5, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` without benchmark passages: they are cut out of the texts, and documents
    of which they make up more than ``most`` of the words are left out."""

    @F.udf("string")
    def cut(text, ranges):
        return None if text is None else without_words(text, [(r["start"], r["end"]) for r in ranges])

    found = find_overlap(documents, benchmark, width, id_col, text_col, "_overlap")
    kept = found.where(hit_words("_overlap") <= F.col("_overlap.n_words") * F.lit(most))
    hit = F.when(F.size("_overlap.ranges") > 0, F.col(text_col))  # only these texts go to Python
    return kept.withColumn(text_col, F.coalesce(cut(hit, "_overlap.ranges"), F.col(text_col))).drop("_overlap")
