"""Whitening of embeddings from an exact covariance.

Entries become whole numbers, so the scatter matrix of all distinct vectors is
known without rounding.  Its characteristic polynomial is found modulo many
primes, one Spark row each, by reduction to Hessenberg form, and put together
by Chinese remaindering.  All its roots are real, so sign changes after a shift
count the roots above any number exactly; that isolates each eigenvalue to
dozens of digits, also where several are equal or nearly so.  Inverse iteration
in long decimals gives the components.

The driver holds one matrix of the vectors' dimension and nothing that grows
with the number of vectors.  The cost grows with about the fourth power of the
dimension, which suits up to a few hundred.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.llm.rows import named, read, staged

#: Whole steps per unit, and what is added so that all usual entries are positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this many steps are held there.
FARTHEST = 1 << 40
COMPONENTS = 16
#: Bits to which the largest eigenvalue is known, and digits of the inverse iteration.
ROOT_BITS, DIGITS = 160, 110
_LIMB = 20


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector in whole steps, ``x``, of each row whose vector is
    not null and holds only finite numbers."""
    vector = named(vector_col).cast("array<double>")
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))) + SHIFT)
    return rows.where(vector.isNotNull()).where(~wrong).select(named(id_col).cast("long").alias("vec_id"), steps.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one Arrow column less the shift, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width) - SHIFT


def products(y: np.ndarray) -> np.ndarray:
    """The exact sum of outer products of the rows, as Python integers."""
    total = np.zeros((y.shape[1], y.shape[1]), object)
    for at in range(0, len(y), 1 << 12):  # so few rows that all sums stay exact in doubles
        part = y[at : at + (1 << 12)]
        low, high = (part & ((1 << _LIMB) - 1)).astype(float), (part >> _LIMB).astype(float)
        cross = low.T @ high
        for shift, m in ((0, low.T @ low), (_LIMB, cross), (_LIMB, cross.T), (2 * _LIMB, high.T @ high)):
            if m.any():
                total += m.astype(np.int64).astype(object) << shift
    return total


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Count, sums S, and n * (sum of outer products) - S S' of the vectors, all exact."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            y = _matrix(batch.column(0), width)
            total += products(np.column_stack([np.ones(len(y), np.int64), y]))
        i, j = np.triu_indices(width + 1)
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "v"])

    found = vectors.select("x").mapInArrow(sums, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v"))
    m = np.zeros((width + 1, width + 1), object)
    for i, j, v in found.collect():
        m[i, j] = m[j, i] = int(v)
    n, s = m[0, 0], m[0, 1:]
    return n, list(s), n * m[1:, 1:] - np.outer(s, s)


def characteristic_residue(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients modulo the prime ``p`` of det(t - matrix), highest power first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks, lowest power first
    leading[0, 0] = 1
    for m in range(1, d + 1):
        weights, path = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weights[i] = int(h[i, m - 1]) * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        leading[m, 1:] = leading[m - 1, :-1]
        leading[m] = (leading[m] - (weights[:, None] * leading[:m] % p).sum(axis=0)) % p
    return leading[d, ::-1].tolist()


def _primes(count: int) -> list[int]:
    """The largest primes below 2**31."""
    divisors, found, p = np.arange(3, 46342, 2), [], (1 << 31) - 1
    while len(found) < count:
        if (p % divisors).all():
            found.append(p)
        p -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(t - matrix), highest power first, for a symmetric matrix
    of integers without negative eigenvalues."""
    d, trace = len(matrix), int(np.trace(matrix))
    largest = max(math.comb(d, k) * trace**k // d**k for k in range(d + 1)) + 1
    primes = _primes(largest.bit_length() // 30 + 2)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ps = [primes[i] for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ps, pa.int64()), pa.array([characteristic_residue(matrix, p) for p in ps], pa.list_(pa.int64()))], ["p", "r"])

    rows = spark.range(len(primes)).mapInArrow(residues, "p long, r array<long>").collect()
    modulus = math.prod(primes)
    parts = [(modulus // p * pow(modulus // p, -1, p), r) for p, r in rows]
    sums = [sum(unit * r[k] for unit, r in parts) % modulus for k in range(d + 1)]
    return [c - modulus if 2 * c > modulus else c for c in sums]


def roots_above(poly: list[int], bound: int) -> int:
    """How many roots, counted as often as they occur, are greater than ``bound``,
    for a polynomial with real roots only: the sign changes of its shifted form."""
    shifted = list(poly)
    for end in range(len(poly), 1, -1):
        for i in range(1, end):
            shifted[i] += shifted[i - 1] * bound
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def nth_root(poly: list[int], nth: int, top: int) -> tuple[int, int, int]:
    """The ``nth`` greatest root rounded up, and how many roots are greater than
    that and than one less.  ``top`` is no less than any root."""
    low, high, above_low, above_high = -1, top, len(poly) - 1, 0
    while high - low > 1:
        mid = (low + high) // 2
        if above_low - above_high == 1:  # isolated: the sign at the middle tells the side
            value = 0
            for c in poly:
                value = value * mid + c
            above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
        else:
            above = roots_above(poly, mid)
        if above >= nth:
            low, above_low = mid, above
        else:
            high, above_high = mid, above
    return high, above_high, above_low


def null_vectors(matrix: np.ndarray, root: Decimal, count: int) -> np.ndarray:
    """``count`` orthonormal eigenvectors for eigenvalues that agree with ``root``."""
    d = len(matrix)
    a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    a[np.diag_indices(d)] -= root
    tiny = max(root, Decimal(1)).scaleb(20 - DIGITS)
    order = np.arange(d)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    start = np.random.default_rng(1).integers(1, 1 << 30, (count, d))
    vectors = np.array([[Decimal(int(v)) for v in row] for row in start], object)
    for _ in range(2):
        for c in range(count):
            v = vectors[c][order]
            for k in range(d):
                v[k + 1 :] -= a[k + 1 :, k] * v[k]
            for k in range(d - 1, -1, -1):
                v[k] /= a[k, k]
                v[:k] -= a[:k, k] * v[k]
            v = v / np.abs(v).max()
            for _ in range(2):
                for other in vectors[:c]:
                    v = v - other * (v @ other)
            vectors[c] = v / (v @ v).sqrt()
    return vectors


def components(spark: SparkSession, matrix: np.ndarray, count: int = COMPONENTS) -> list[tuple[float, list[float]]]:
    """Eigenvalue and unit eigenvector of up to ``count`` positive eigenvalues of a
    symmetric matrix of integers without negative ones, greatest first."""
    poly, trace = characteristic_polynomial(spark, matrix), int(np.trace(matrix))
    bits = max(0, ROOT_BITS - trace.bit_length())
    finer = [c << bits * k for k, c in enumerate(poly)]  # its roots are 2**bits times as large

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nths, values, vectors = batch.column(0).to_pylist(), [], []
            for nth in nths:
                root, greater, at_least = nth_root(finer, nth, trace << bits)
                with localcontext(prec=DIGITS):
                    value = Decimal(root) / (1 << bits)
                    values.append(float(value))
                    vectors.append([float(v) for v in null_vectors(matrix, value, at_least - greater)[nth - greater - 1]])
            yield pa.RecordBatch.from_arrays([pa.array(nths), pa.array(values), pa.array(vectors, pa.list_(pa.float64()))], ["n", "value", "vector"])

    positive = min(count, roots_above(poly, 0))
    found = spark.range(1, positive + 1, 1, max(1, positive)).mapInArrow(solve, "n long, value double, vector array<double>")
    return [(r["value"], r["vector"]) for r in sorted(found.collect())]


def _whitener(n: int, sums: list[int], found: list[tuple[float, list[float]]]) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from vectors to their whitened form and to their exact n * y - S."""
    axes = np.array([v for _, v in found]).T / np.sqrt([e for e, _ in found])
    room = (1 << 62) - max(map(abs, sums))

    def whitened(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = np.int64 if not y.size or n * int(np.abs(y).max()) < room else object
        exact = y.astype(kind) * n - np.array(sums, kind)
        return exact.astype(float) @ axes, exact

    return whitened


def _deviations(exact: np.ndarray) -> list[int | None]:
    """Exact sums of squares by row; None where a long can't hold one."""
    if exact.size and exact.shape[1] * int(np.abs(exact).max()) ** 2 < 1 << 63:
        return (exact.astype(np.int64) ** 2).sum(axis=1).tolist()
    sums = [sum(int(v) ** 2 for v in row) for row in exact]
    return [s if s < 1 << 63 else None for s in sums]


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per component.

    Means and covariance are those of the distinct vectors, so copies don't
    weigh more; repeated rows each get their rows.  Rows whose vector is null
    or holds null or non-finite entries are left out; rows without an id take
    part.  Shorter vectors count as zero in the dimensions they lack.  Only
    components with a positive eigenvalue are given, so fewer than two distinct
    vectors, or none at all, give no rows.  ``deviation`` is null where it
    exceeds a long.
    """
    spark = rows.sparkSession
    every = whole_vectors(rows, id_col, vector_col)
    width = every.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(width) - F.size("x")))
    every = every.select("vec_id", padded.alias("x"))
    distinct = staged(every.select("x").distinct(), "distinct-vectors")
    n, sums, matrix = scatter(distinct, width) if width else (0, [], np.zeros((0, 0), object))
    found = components(spark, matrix, count) if n > 1 else []
    if not found:
        return spark.createDataFrame([], WHITENED)
    k, whitened = len(found), _whitener(n, sums, found)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            w, _ = whitened(_matrix(batch.column(0), width))
            total += w.T @ w
        i, j = np.indices((k, k))
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    covariance = distinct.mapInArrow(spread, "i long, j long, v double").groupBy("i", "j").agg((F.sum("v") / n).alias("v"))
    error = covariance.agg(F.max(F.abs(F.col("v") - (F.col("i") == F.col("j")).cast("int")))).first()[0]
    trace = int(np.trace(matrix))
    explained = np.array([e / trace for e, _ in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w, exact = whitened(_matrix(batch.column(1), width))
            size = batch.num_rows
            each = np.repeat(np.arange(size), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, n)),
                    pa.array(_deviations(exact), pa.int64()).take(pa.array(each)),
                    pa.array(w.ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * k, error)),
                ],
                [c.split()[0] for c in WHITENED.split(", ")],
            )

    return every.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in whitened coordinates."""
    return whiten(read(spark, sf_dir, "embeddings"))
