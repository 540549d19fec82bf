"""A text quality classifier: an additive model with pairwise interactions.

Shallow trees, boosted in turn on one feature at a time, add up to a lookup table for each
feature; trees on two features then learn what pairs of features add. A text's score is the
sum of its table entries, so the model is as fast to apply as to read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER, DIGITS = (bytes(range(a, b + 1)) for a, b in ((65, 90), (97, 122), (48, 57)))
SYMBOLS, ENDS, LOUD, BARS = b"#*$%&<>@^~_=+{}[]\\/", b".?;:", b"!", b"|"
FEATURES = (
    "words", "word_length", "upper", "digits", "symbols", "sentence_ends", "exclamations", "bars",
    "distinct_words", "repeated_lines", "line_length", "short_words", "other_bytes", "repeated_pairs",
)


def measure(text: bytes | None) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a UTF-8 text; all 0 for one without words."""
    text = text or b""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)

    def share(characters: bytes) -> float:
        return (size - len(text.translate(None, characters))) / size

    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = set(zip(words, words[1:]))
    return (
        np.log1p(n), (size - n) / n, share(UPPER), share(DIGITS), share(SYMBOLS), share(ENDS) * size / n,
        share(LOUD) * size / n, share(BARS) * size / n, len(set(words)) / n, 1 - len(set(lines)) / len(lines),
        np.log1p(size / len(lines)), sum(len(w) < 4 for w in words) / n, 1 - share(UPPER + LOWER), 1 - len(pairs) / max(1, n - 1),
    )


def best_cuts(slope: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> list[int]:
    """Where a tree of ``leaves`` leaves cuts the bins of a feature, the best cut first."""
    cuts = [0, len(slope)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a < 2:
                continue
            s, w = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
            left, right = w[:-1], w[-1] - w[:-1]
            gain = s[:-1] ** 2 / (left + 1) + (s[-1] - s[:-1]) ** 2 / (right + 1) - s[-1] ** 2 / (w[-1] + 1)
            gain = np.where((left >= least) & (right >= least), gain, 0)
            if gain.max() > best[0]:
                best = (gain.max(), a + 1 + int(gain.argmax()))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return cuts


class QualityModel:
    """Lookup tables over binned features and over pairs of them."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, bins: int = 32, coarse: int = 8, rounds: int = 60, pairs: int = 6, rate: float = 0.15):
        inner = np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, inner)) for column in values.T]
        self.coarse_edges = [np.unique(np.quantile(column, np.linspace(0, 1, coarse + 1)[1:-1])) for column in values.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        fine, rough = self._bin(values, self.edges), self._bin(values, self.coarse_edges)
        total = np.full(len(labels), self.base)

        def gradients() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(rounds):
            for feature, table in enumerate(self.tables):
                slope, weight = (np.bincount(fine[feature], g, len(table)) for g in gradients())
                cuts = best_cuts(slope, weight, leaves=4, least=1.0)
                step = np.zeros(len(table))
                for a, b in zip(cuts, cuts[1:]):
                    step[a:b] = rate * slope[a:b].sum() / (weight[a:b].sum() + 1)
                table += step
                total += step[fine[feature]]
        ranked = sorted(combinations(range(values.shape[1]), 2), key=lambda p: -self._quarters(p, rough, *gradients())[0])
        for _ in range(rounds // 2):
            for pair in ranked[:pairs]:
                _, step = self._quarters(pair, rough, *gradients())
                self.pairs[pair] = self.pairs.get(pair, 0) + rate * step
                total += rate * step[rough[pair[0]], rough[pair[1]]]

    @staticmethod
    def _bin(values: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, column, side="right") for e, column in zip(edges, values.T)]

    def _quarters(self, pair: tuple[int, int], rough: list[np.ndarray], slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """The tree that cuts both features once and fits best: its gain and its table."""
        shape = tuple(len(self.coarse_edges[f]) + 1 for f in pair)
        cell = rough[pair[0]] * shape[1] + rough[pair[1]]
        s, w = (np.bincount(cell, g, shape[0] * shape[1]).reshape(shape) for g in (slope, weight))
        best = (0.0, np.zeros(shape))
        for i in range(1, shape[0]):
            for j in range(1, shape[1]):
                quarters = [(a, b) for a in (slice(0, i), slice(i, None)) for b in (slice(0, j), slice(j, None))]
                gain = sum(s[q].sum() ** 2 / (w[q].sum() + 1) for q in quarters)
                if gain > best[0]:
                    step = np.zeros(shape)
                    for q in quarters:
                        step[q] = s[q].sum() / (w[q].sum() + 1)
                    best = (gain, step)
        return best

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of feature values."""
        total = np.full(len(values), self.base)
        for table, places in zip(self.tables, self._bin(values, self.edges)):
            total += table[places]
        rough = self._bin(values, self.coarse_edges)
        for (a, b), table in self.pairs.items():
            total += table[rough[a], rough[b]]
        return 1 / (1 + np.exp(-total))


def train(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample_rows: int) -> QualityModel | None:
    """Learns from about ``sample_rows`` labelled texts, chosen by a hash of their ids; None without any."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1 << 20)) < share * (1 << 20))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": [list(map(float, measure(t))) for t in batch["text"]]})

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # The sample is bounded by sample_rows, so its ids and labels fit every executor.
    rows = (
        texts.join(F.broadcast(sample), "id").select(F.col("label").cast("double"), "text")
        .mapInPandas(measured, "label double, features array<double>").collect()
    )
    if not rows:
        return None
    rows.sort()
    return QualityModel(np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows]))


def score_quality(
    documents: DataFrame, labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", sample_rows: int = 20_000,
) -> DataFrame:
    """One row per document: doc_id and score, the chance (0 to 1) that its label would be 1.

    The model is learned from the texts of ``labelled`` that ``labels`` has a label for. NULL
    and empty texts are scored like any other; without labels every score is 0.5. Of several
    labels for one document the largest counts.
    """
    model = train(labelled, labels, id_col, text_col, label_col, sample_rows)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(np.full(len(texts), 0.5))
            else:
                yield pd.Series(model.score(np.array([measure(t) for t in texts])))

    return documents.select(F.col(id_col).alias("doc_id"), score(F.col(text_col).cast("binary")).alias("score"))
