"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit a binary classifier on letter n-grams tells the
languages that have it from those that don't. A text goes to the language whose codeword
costs the predicted bits least, each bit weighted by how well its classifier does; where the
runner-up comes close the answer is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 2048
# ASCII letters in lower case, bytes of other letters as they are, all else as a blank.
FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def ngram_shares(texts: list[bytes | None]) -> np.ndarray:
    """Per text the square roots of the shares of its hashed three-byte sequences."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(out, texts):
        letters = np.frombuffer(b" " + (text or b"").translate(FOLDED) + b" ", dtype=np.uint8).astype(np.uint32)
        if len(letters) > 2:
            codes = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
            codes = codes[(letters[1:-1] != 32)]
            row[:] = np.sqrt(np.bincount(codes, minlength=FEATURES) / max(1, len(codes)))
    return out


def codewords(languages: int, bits: int, seed: int = 0, least: int = 3) -> np.ndarray:
    """A codeword of -1 and 1 for each language, chosen from random ones so that the closest
    two differ in as many bits as possible.

    Codewords have ``bits`` bits, or more where the closest two would differ in under ``least``:
    with 3, one wrong bit still leaves the right language nearest.
    """
    while True:
        rng = np.random.default_rng(seed)
        best, widest = None, -1
        for _ in range(200):
            code = np.where(rng.permuted(np.tile(np.arange(languages) % 2, (bits, 1)), axis=1).T, 1, -1)
            alike = code.astype(np.float32) @ code.T.astype(np.float32)
            np.fill_diagonal(alike, -bits)
            apart = int(bits - alike.max()) // 2
            if apart > widest:
                best, widest = code, apart
        if widest >= min(least, bits):
            return best
        bits += 3


class LanguageModel:
    """Binary classifiers for the bits of the languages' codewords."""

    def __init__(self, features: np.ndarray, languages: list[str], bits: int = 15, steps: int = 120, penalty: float = 1e-4):
        self.languages = sorted(set(languages))
        self.code = codewords(len(self.languages), bits)
        bits = self.code.shape[1]
        which = np.searchsorted(self.languages, languages)
        wanted = self.code[which].astype(np.float32)
        share = np.bincount(which, minlength=len(self.languages)) * len(self.languages)
        weight = (1 / share[which]).astype(np.float32)[:, None]
        self.mean = features.mean(axis=0)
        x = features - self.mean
        rate = 4 / max(float((weight * x * x).sum()), 1e-6)
        self.weights = np.zeros((FEATURES, bits), dtype=np.float32)
        self.bias = np.zeros(bits, dtype=np.float32)
        ahead = self.weights
        for step in range(steps):
            slope = -wanted * weight / (1 + np.exp(np.clip(wanted * (x @ ahead + self.bias), -30, 30)))
            new = ahead - rate * (x.T @ slope + penalty * ahead)
            ahead = new + step / (step + 3) * (new - self.weights)
            self.weights = new
            self.bias -= slope.sum(axis=0)
        right = (weight * (np.sign(x @ self.weights + self.bias) == wanted)).sum(axis=0)
        self.trust = np.clip(2 * right - 1, 0.05, 1).astype(np.float32)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row: the language's index, a score from 0 to 1, and whether the answer is ambiguous."""
        margins = (features - self.mean) @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -margins * word) * self.trust).sum(axis=1) for word in self.code], axis=1)
        shares = np.exp(loss.min(axis=1, keepdims=True) - loss)
        shares /= shares.sum(axis=1, keepdims=True)
        ranked = np.sort(shares, axis=1)
        second = ranked[:, -2] if shares.shape[1] > 1 else 0 * ranked[:, -1]
        return shares.argmax(axis=1), ranked[:, -1], ranked[:, -1] < 2 * second


def has_letters(text: bytes | None) -> bool:
    return bool(text) and (ASCII_LETTER.search(text) is not None or any(c.isalpha() for c in text.decode()))


def train(documents: DataFrame, id_col: str, text_col: str, lang_col: str, sample_rows: int) -> LanguageModel | None:
    """Learns from a sample of about ``sample_rows`` labelled texts, spread evenly over the languages.

    None if there are no labelled texts.
    """
    labelled = documents.where(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(lang_col)).count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, sample_rows / len(counts) / n))])
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("language")), F.lit(1 << 20)) / (1 << 20)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "shares": [x.astype("<f2").tobytes() for x in ngram_shares(list(batch["text"]))]})

    sample = (
        labelled.where(place < shares[F.col(lang_col)])
        .select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))
        .mapInPandas(measure, "lang string, shares binary")
        .collect()
    )
    if not sample:
        return None
    sample.sort()
    features = np.stack([np.frombuffer(r["shares"], "<f2") for r in sample]).astype(np.float32)
    return LanguageModel(features, [r["lang"] for r in sample])


def identify(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 4000) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1) and ambiguous.

    The model is learned from ``labelled``. A text that is NULL or has no letters is ``und``
    with score 0; so is every text if nothing is labelled.
    """
    model = train(labelled, id_col, text_col, lang_col, sample_rows)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = np.array([model is not None and has_letters(t) for t in texts], dtype=bool)
            names, scores, unsure = np.full(len(texts), "und", dtype=object), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            places = np.flatnonzero(known)
            for start in range(0, len(places), 1000):
                rows = places[start : start + 1000]
                which, scores[rows], unsure[rows] = model.predict(ngram_shares([texts.iloc[i] for i in rows]))
                names[rows] = np.array(model.languages, dtype=object)[which]
            yield pd.DataFrame({"lang_pred": names, "score": scores, "ambiguous": unsure})

    return documents.select(F.col(id_col).alias("doc_id"), predict(F.col(text_col).cast("binary")).alias("found")).select("doc_id", "found.*")


def fold(id_column: Column, folds: int) -> Column:
    """A fixed fold of a row, from the CRC-32 of its id as text; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0))
