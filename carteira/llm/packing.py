"""Packing tokenized documents into sequences of fixed length, planned on a length histogram.

Best-fit packing needs only to know how many pieces there are of each length, so the plan is
made from the histogram: a short list of runs, however many documents there are. Pieces then
take the planned slots by their rank within their length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carteira.llm.totals import hash_slices, totals_before
from carteira.session import materialize

PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
LETTERS = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))


class BlankSeparated(dict):
    """The ids (bytes, little-endian 32-bit) of pieces of text between blanks.

    For tokenizers that drop white space, a text's ids are those of its pieces one after the
    other, and most pieces recur. ``most`` bounds how many are remembered.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 400_000):
        self.tokenizer, self.most, self.parts = tokenizer, most, {}
        self.model = tokenizer.model
        split = self._split("Ab,")
        # Plain words can skip the normalizer if it does no more than lower their case.
        self.plain = split == ["ab", ","]
        self.letters = {ord(c): self._split(c)[0] for c in LETTERS} if self.plain else {}

    def _split(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if self.tokenizer.pre_tokenizer else [normal]

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= self.most:
                self.parts.clear()
            ids = self.parts[part] = np.array([t.id for t in self.model.tokenize(part.translate(self.letters))], "<u4").tobytes()
        return ids

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        word = PLAIN_WORD.fullmatch(text) if self.plain else None
        if word:
            ids = self._part(word[1].lower()) + (self._part(word[2]) if word[2] else b"")
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        self[piece] = ids
        return ids


def text_encoder(tokenizer_json: str):
    """A function from UTF-8 text to its ids as bytes."""
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def whole(text: bytes) -> bytes:
        return np.array(tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    if whole(b" a \n b") != whole(b"a") + whole(b"b"):  # white space is part of its tokens
        return whole
    pieces = BlankSeparated(tokenizer)
    return lambda text: b"".join(map(pieces.__getitem__, text.split()))


def cut_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids, then ``end_id``; NULL counts as an empty text. Only longer
    ones are cut, every ``capacity`` ids.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_json)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = memoryview(encode(text or b"") + end)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append(row)
                    pieces.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(pieces, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Each row of the plan is a run of equal pieces: length, the first one's rank among the
    pieces of that length, pieces per sequence, first sequence, offset of the first piece in
    its sequence. A piece goes where it leaves the least room; sequences with the same room
    are filled alike, so they are handled as one run.
    """
    plan, rooms, by_room, fresh = [], [], {}, 0

    def put_back(room: int, run: tuple[int, int]) -> None:
        if room and run[1]:
            if room not in by_room:
                insort(rooms, room)
            by_room.setdefault(room, []).append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, sequences = capacity, -(-left // (capacity // length))
                first, fresh = fresh, fresh + sequences
            else:
                room = rooms[at]
                first, sequences = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            each = min(room // length, left)
            used = min(sequences, left // each)
            plan.append((length, rank, each, first, capacity - room))
            put_back(room - each * length, (first, used))
            put_back(room, (first + used, sequences - used))
            rank, left = rank + used * each, left - used * each
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", rows_per_range: int = 20_000,
) -> DataFrame:
    """One row per piece: what :func:`cut_pieces` gives, with sequence_id and offset.

    Pieces fill each sequence from offset 0 without gaps. Rows that repeat an id are packed
    like any others. Ids are whole numbers: a text id that isn't one fails the job. The
    histogram has at most ``capacity`` rows, whatever the input.
    """
    pieces = materialize(cut_pieces(documents, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_slots(counts, capacity)
    # (length, rank) as one number, in the order in which the runs of a length follow each other.
    width = max([1, *counts.values()])
    order = np.argsort(plan[:, 0] * width + plan[:, 1])
    plan = plan[order]
    starts = plan[:, 0] * width + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = plan[np.searchsorted(starts, length * width + rank, side="right") - 1]
        place = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + place // run[:, 2], "offset": run[:, 4] + place % run[:, 2] * length})

    slices = max(1, sum(counts.values()) // rows_per_range)
    spread = pieces.withColumn("range", hash_slices(F.xxhash64("doc_id", "piece", "ids_crc32"), slices)).withColumn("one", F.lit(1))
    ranked = totals_before(spread, ["length"], "range", ["doc_id", "piece", "ids_crc32"], "one")
    return ranked.withColumn("slot", slot("length", "before")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset"
    )
