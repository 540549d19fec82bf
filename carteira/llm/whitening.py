"""Whitening of embeddings with components worked out exactly.

Vectors are taken to whole steps of 1/256. Sums of their products are then whole numbers, and so
is the scatter matrix: no rounding depends on the order or number of rows. Its characteristic
polynomial is found exactly, modulo many primes, each a task of its own, and put together by
Chinese remainders. The largest roots are isolated by counting sign changes and narrowed down to
more digits than a double holds; inverse iteration at a root gives its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb, gcd, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize

STEPS = 256
PART_BITS = 60  # sums leave a task in parts of that many bits
PRIMES_PER_TASK = 12
ROOT_BITS = 160  # digits of a root, counted from the largest possible one


# ------------------------------------------------------------- exact sums over rows


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sums of ``row[i] * row[j]`` over all rows (64-bit integers), as Python integers."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    if largest * largest * len(rows) < 1 << 53:  # then sums of doubles are exact
        numbers = rows.astype(np.float64)
        return (numbers.T @ numbers).astype(np.int64).astype(object)
    numbers = rows.astype(object)
    return numbers.T @ numbers


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Sums of products of the columns (1, x) over the vectors in column ``x``: the number of
    vectors, their sums, and the sums of all products, as Python integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total = total + exact_products(np.column_stack([np.ones(len(x), dtype=np.int64), x]))
        i, j = np.triu_indices(width + 1)
        values, part = total[i, j], 0
        while any(values):
            sign = np.where(values < 0, -1, 1).astype(object)
            size = values * sign
            low = (size % (1 << PART_BITS) * sign).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(np.full(len(i), part)), pa.array(low)], ["i", "j", "part", "value"])
            values, part = size // (1 << PART_BITS) * sign, part + 1

    parts = (
        vectors.select("x").mapInArrow(sums, "i long, j long, part long, value long")
        .groupBy("i", "j", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    )
    total = np.zeros((width + 1, width + 1), dtype=object)
    for row in parts.collect():  # a row for each pair of dimensions, however many vectors there are
        total[row.i, row.j] += int(row.value) << (PART_BITS * row.part)
    return np.triu(total) + np.triu(total, 1).T


# ------------------------------------------------------------- the characteristic polynomial


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` (at most 2**31) whose product is over ``product``."""
    found, so_far, candidate = [], 1, limit - 1 | 1
    while so_far <= product:
        candidate -= 2
        odd = candidate - 1
        twos = (odd & -odd).bit_length() - 1
        # these three bases tell all primes below 4,759,123,141
        if all(
            pow(a, odd >> twos, candidate) == 1 or any(pow(a, odd >> k, candidate) == odd for k in range(1, twos + 1)) for a in (2, 7, 61)
        ):
            found.append(candidate)
            so_far *= candidate
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime ``p``, the constant one first, by way of
    Hessenberg form."""
    a = (matrix % p).astype(np.int64)
    n = len(a)
    for k in range(1, n - 1):
        pivots = np.flatnonzero(a[k:, k - 1])
        if not len(pivots):
            continue
        pivot = k + int(pivots[0])
        a[[k, pivot]] = a[[pivot, k]]
        a[:, [k, pivot]] = a[:, [pivot, k]]
        factors = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factors[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((n + 1, n + 1), dtype=np.int64)
    polynomials[0, 0] = 1
    for k in range(n):
        below, chain = np.zeros(k, dtype=np.int64), 1
        for i in range(k - 1, -1, -1):  # products of the entries below the diagonal
            chain = chain * int(a[i + 1, i]) % p
            below[i] = a[i, k] * chain % p
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] -= int(a[k, k]) * polynomials[k] % p
        polynomials[k + 1] = (polynomials[k + 1] - (below[:, None] * polynomials[:k] % p).sum(axis=0)) % p
    return polynomials[n]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(t - matrix) of a symmetric matrix of integers without negative roots,
    the constant one first."""
    n, trace = len(matrix), int(np.trace(matrix))
    # no sum of products of k roots is over comb(n, k) * (trace / n)**k
    largest = max(comb(n, k) * (trace // n + 1) ** k for k in range(n + 1))
    primes = primes_below(1 << 31, 2 * largest)
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "residues": [polynomial_modulo(shared.value, int(p)).tolist() for p in batch["p"]]})

    table = spark.createDataFrame(pd.DataFrame({"p": primes})).repartition(-(-len(primes) // PRIMES_PER_TASK))
    product = reduce(int.__mul__, primes, 1)
    total = [0] * (n + 1)
    for p, found in table.mapInPandas(residues, "p long, residues array<long>").collect():  # a row for each prime
        others = product // p
        unit = others * pow(others, -1, p)
        total = [t + r * unit for t, r in zip(total, found)]
    return [c - product if c > product // 2 else c for c in (t % product for t in total)]


# ------------------------------------------------------------- roots and components


def roots_above(polynomial: list[int], t: int) -> int:
    """How many roots are over ``t``: the sign changes of the polynomial shifted by ``t``, as all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += t * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], limit: int, count: int) -> list[tuple[int, int]]:
    """The ``count`` largest roots within 0 and ``limit``, largest first: (t, multiplicity) for roots over t, up to t + 1."""
    found: list[tuple[int, int]] = []
    ranges = [(0, limit, roots_above(polynomial, 0), 0)]  # the highest range last
    while ranges and sum(m for _, m in found) < count:
        low, high, above_low, above_high = ranges.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            # one root: its side follows from the sign of the polynomial
            while high - low > 1:
                middle = (low + high) // 2
                value = reduce(lambda v, c: v * middle + c, reversed(polynomial), 0)
                # over the root the sign is that of (-1) ** above_high
                if value == 0 or (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
            found.append((low, 1))
        elif high - low == 1:
            found.append((low, above_low - above_high))
        else:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def solve(matrix: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """``matrix`` \\ ``right`` in whole numbers with ``bits`` binary places, by elimination with pivots."""
    a = np.concatenate([matrix, right], axis=1) * (1 << bits)
    n = len(matrix)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k] = a[k] * (1 << bits) // a[k, k]
        others = np.arange(n) != k
        a[others] = a[others] - a[others, k][:, None] * a[k] // (1 << bits)
    return a[:, n:]


def components_of(matrix: np.ndarray, polynomial: list[int], count: int) -> list[tuple[int, int, np.ndarray]]:
    """The ``count`` largest roots over zero as fractions (numerator, denominator), each with its unit vector."""
    n, trace = len(matrix), int(np.trace(matrix))
    if trace == 0:
        return []
    scale = 1 << max(0, ROOT_BITS - trace.bit_length())
    scaled = [c * scale ** (n - k) for k, c in enumerate(polynomial)]
    found = []
    for low, times in largest_roots(scaled, trace * scale, count):
        # half way between whole numbers lies no root, so this matrix can be inverted
        shifted = matrix * (2 * scale) - np.diag([2 * low + 1] * n).astype(object)
        vectors = np.random.default_rng(times).standard_normal((n, times))
        for _ in range(2):
            whole = np.array([[int(v * (1 << 53)) for v in row] for row in vectors], dtype=object)
            solved = solve(shifted, whole, 2 * ROOT_BITS)
            vectors = np.linalg.qr((solved / np.abs(solved).max(axis=0)).astype(np.float64))[0]
        found += [(2 * low + 1, 2 * scale, vector) for vector in vectors.T]
    return found[:count]


# ------------------------------------------------------------- whitening


def whole_steps(embeddings: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``embeddings`` with each vector in whole steps (column ``x``), without unusable vectors.

    Left out are vectors that are NULL, empty, or hold NULL or non-finite numbers, and vectors of
    another length than most usable ones have (the longer, if two lengths are as frequent). Numbers
    beyond 64 bits count as the largest such number.
    """
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    rows = embeddings.where(usable & (F.size(vector_col) > 0))
    length = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    width = length.select("length").scalar()
    return rows.where(F.size(vector_col) == width).withColumn("x", F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS)))


class Whitening:
    """What :func:`fit` finds: number and sums of the fitted vectors, and per component its unit
    vector, variance and share of all variance."""

    def __init__(self, n: int, sums: list[int], vectors: np.ndarray, variances: np.ndarray, shares: np.ndarray):
        self.n, self.sums, self.vectors, self.variances, self.shares = n, sums, vectors, variances, shares

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly: 64-bit integers where they can hold its squares, or else Python integers."""
        largest = self.n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.sums), default=0)
        if largest * largest * max(1, len(self.sums)) < 1 << 63:
            return self.n * x - np.array(self.sums, dtype=np.int64)
        return self.n * x.astype(object) - np.array(self.sums, dtype=object)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(np.float64) @ self.vectors.T / np.sqrt(self.variances)


def fit(vectors: DataFrame, width: int, count: int) -> Whitening:
    """The ``count`` components of largest variance of the vectors in column ``x``; components without variance are left out."""
    total = moments(vectors, width)
    n, sums = int(total[0, 0]), total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    divisor = gcd(*scatter.ravel().tolist()) or 1
    found = components_of(scatter // divisor, characteristic_polynomial(vectors.sparkSession, scatter // divisor), count) if n else []
    trace = int(np.trace(scatter))
    return Whitening(
        n, sums.tolist(), np.array([v for _, _, v in found]).reshape(-1, width),
        np.array([a * divisor / (b * n * n) for a, b, _ in found]), np.array([a * divisor / (b * trace) for a, b, _ in found]),
    )


def identity_error(vectors: DataFrame, width: int, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    count = len(fitted.variances)
    if not count:
        return 0.0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = fitted.whiten(fitted.centred(_matrix(batch.column(0), width)))
            white = np.column_stack([np.ones(len(white)), white])
            i, j = np.indices((count + 1, count + 1)).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array((white.T @ white).ravel())], ["i", "j", "value"])

    total = np.zeros((count + 1, count + 1))
    for row in vectors.select("x").mapInArrow(sums, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[row.i, row.j] = row.value / fitted.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(count)).max())


def whiten(embeddings: DataFrame, count: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened values of all usable embeddings: one row per row and component.

    The fit takes every different vector once, so copies don't weigh more. Columns: the id,
    ``component`` (from 1, by falling variance), ``n`` (fitted vectors), ``deviation`` (the sum of
    squares of n * x - sums; NULL if it takes over 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``. :func:`whole_steps` says which
    vectors are left out. Components without variance have no rows, so equal vectors give none.
    """
    rows = whole_steps(embeddings.select(id_col, vector_col), vector_col).select(id_col, "x")
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    first = distinct.select(F.size("x")).first()
    width = first[0] if first else 0
    fitted = fit(distinct, width, count) if first else Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    error = identity_error(distinct, width, fitted)
    found = len(fitted.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not found:
                continue
            centred = fitted.centred(_matrix(batch.column(1), width))
            deviation = [d if d < 1 << 63 else None for d in (centred * centred).sum(axis=1).tolist()]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), found)))
            yield pa.RecordBatch.from_arrays(
                [
                    ids, pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))), pa.array(np.full(len(ids), fitted.n)),
                    pa.array([d for d in deviation for _ in range(found)], pa.int64()), pa.array(fitted.whiten(centred).ravel()),
                    pa.array(np.tile(fitted.shares, len(batch))), pa.array(np.full(len(ids), error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = embeddings.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(apply, f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
