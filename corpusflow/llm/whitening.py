"""Whitening of embeddings by exact principal components.

Vectors are rounded to integers, so their scatter matrix is exact however many
rows it sums. Its characteristic polynomial is exact as well: each task reduces
the matrix to Hessenberg form modulo some primes, and the Chinese remainder
theorem joins the residues. All roots of that polynomial are real, so the sign
changes of its shifted coefficients count the eigenvalues above any number;
bisection on that count isolates each one, equal ones included. A component is
then the null space at its eigenvalue, found by inverse iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.documents import read
from corpusflow.session import ship_package
from corpusflow.sources import RunFolder

#: An entry ``c`` is rounded to ``floor(SCALE * c)``; results name it with ``OFFSET`` added.
SCALE, OFFSET = 1024, 100_000
#: Primes whose residues one task computes, and rows multiplied at a time.
TASK_PRIMES, TASK_ROWS = 16, 4096
#: Sums of any size travel as parts of this many bits, which Spark adds up separately.
PART_BITS, PARTS = 40, 5
#: Decimal digits for inverse iteration, and bits to which eigenvalues are isolated.
DIGITS, ROOT_BITS = 60, 100


# ---- exact scatter ----------------------------------------------------------------------------


def rounded(vectors: pa.Array) -> np.ndarray:
    """Entries as whole numbers within the range of a long, one row per vector of one length."""
    with np.errstate(over="ignore"):
        flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE)
    return np.clip(flat, -(2.0**63), 2.0**63).reshape(len(vectors), -1)


def _product(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers, exact for entries of any size."""
    if np.abs(x).max(initial=0) ** 2 * len(x) < 2**53:
        return (x.T @ x).astype(np.int64).astype(object)
    x = np.array([[int(value) for value in row] for row in x], dtype=object)
    return x.T @ x


def _partial_sums(dim: int):
    """Per task the upper triangle of the sum of ``v v'``, where ``v`` is a vector with a one put before it."""
    above = np.triu_indices(dim + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1), dtype=object)
        for batch in batches:
            for first in range(0, batch.num_rows, TASK_ROWS):
                x = rounded(batch.column("embedding").slice(first, TASK_ROWS))
                total += _product(np.column_stack([np.ones(len(x)), x]))
        sums = total[above]
        parts = [[int(s) >> PART_BITS * k & (1 << PART_BITS) - 1 for s in sums] for k in range(PARTS - 1)]
        parts.append([int(s) >> PART_BITS * (PARTS - 1) for s in sums])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), *map(pa.array, parts)], names=["cell", *[f"p{k}" for k in range(PARTS)]])

    return run


def exact_sums(vectors: DataFrame, dim: int) -> tuple[int, list[int], np.ndarray]:
    """Number of ``vectors``, their sums, and the sums of products of their rounded entries."""
    names = [f"p{k}" for k in range(PARTS)]
    parts = vectors.select("embedding").mapInArrow(_partial_sums(dim), "cell long, " + ", ".join(f"{p} long" for p in names))
    # One row per pair of dimensions, whatever the number of vectors.
    rows = parts.groupBy("cell").agg(*[F.sum(p).alias(p) for p in names]).collect()
    total = np.zeros((dim + 1, dim + 1), dtype=object)
    above = np.transpose(np.triu_indices(dim + 1))
    for row in rows:
        i, j = above[row["cell"]]
        total[i, j] = total[j, i] = sum(row[p] << PART_BITS * k for k, p in enumerate(names))
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:]


# ---- characteristic polynomial ----------------------------------------------------------------


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3 * 10**9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        if not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2**31, as many as needed for their product to exceed ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def _inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes)], dtype=np.int64)


def polynomial_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of ``matrix``'s characteristic polynomial modulo each prime, lowest first."""
    size, p = len(matrix), np.array(primes, dtype=np.int64)
    p1, p2 = p[:, None], p[:, None, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    every = np.arange(len(p))
    for k in range(size - 2):
        # Bring an entry other than zero below the diagonal, then clear what is under it.
        pivot = k + 1 + np.argmax(h[:, k + 1 :, k] != 0, axis=1)
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1]
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1]
        factor = h[:, k + 2 :, k] * _inverses(h[:, k + 1, k], p)[:, None] % p1
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, None, k + 1] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None, :] % p2).sum(axis=2)) % p1
    polynomials = [np.zeros((len(p), size + 1), dtype=np.int64)]
    polynomials[0][:, 0] = 1
    for k in range(size):
        last = polynomials[-1]
        new = (np.roll(last, 1, axis=1) - h[:, k, k, None] * last) % p1
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new = (new - (below * h[:, i, k] % p)[:, None] * polynomials[i]) % p1
        polynomials.append(new)
    return polynomials[-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of the characteristic polynomial of an integer matrix without negative eigenvalues, lowest first."""
    size = len(matrix)
    # The k-th coefficient is at most what equal eigenvalues would give.
    bound = (1 + -(-int(matrix.trace()) // size)) ** size
    primes = primes_beyond(2 * bound)
    entries = [[str(x) for x in row] for row in matrix]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array([[int(x) for x in row] for row in entries], dtype=object)
        for batch in batches:
            for group in batch.column("primes").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(polynomial_residues(own, group).tolist())], names=["prime", "residues"])

    groups = [(primes[i : i + TASK_PRIMES],) for i in range(0, len(primes), TASK_PRIMES)]
    tasks = spark.createDataFrame(groups, "primes array<long>").repartition(len(groups))
    found = tasks.mapInArrow(run, "prime long, residues array<long>").collect()
    coefficients, product = [0] * (size + 1), 1
    for prime, residues in found:
        step = pow(product, -1, prime)
        coefficients = [c + product * ((r - c) * step % prime) for c, r in zip(coefficients, residues)]
        product *= prime
    return [c - product if 2 * c > product else c for c in coefficients]


# ---- eigenvalues and components ---------------------------------------------------------------


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``x``."""
    shifted = polynomial.copy()
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += x * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, high: int) -> list[int]:
    """The ``count`` largest positive roots, each rounded down; all are at most ``high``.

    Equal roots are listed as often as they occur.
    """
    roots = []
    for wanted in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low, top = 0, roots[-1] + 1 if roots else high
        while top - low > 1:
            middle = (low + top) // 2
            low, top = (middle, top) if roots_above(polynomial, middle) >= wanted else (low, middle)
        roots.append(low)
    return roots


def null_vectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each eigenvalue, all at right angles to each other; its largest entry is positive."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(x)) for x in row] for row in matrix], dtype=object)
        found: list[np.ndarray] = []
        for number, root in enumerate(roots):
            upper = exact - np.diag([root] * size)
            steps = []
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(upper[k:, k])))
                upper[[k, pivot]] = upper[[pivot, k]]
                # A root that is met exactly leaves a zero; a tiny number keeps the direction.
                upper[k, k] = upper[k, k] or Decimal(10) ** (roots[0].adjusted() - DIGITS)
                factor = upper[k + 1 :, k] / upper[k, k]
                upper[k + 1 :] -= np.outer(factor, upper[k])
                steps.append((pivot, factor))
            v = np.array([Decimal(int(x)) for x in np.random.default_rng(number).integers(1, 1000, size)], dtype=object)
            for _ in range(4):
                for k, (pivot, factor) in enumerate(steps):
                    v[[k, pivot]] = v[[pivot, k]]
                    v[k + 1 :] -= factor * v[k]
                for k in reversed(range(size)):
                    v[k] = (v[k] - upper[k, k + 1 :] @ v[k + 1 :]) / upper[k, k]
                v = v / max(abs(v))
                for other in found:
                    v = v - (v @ other) * other
                v = v / (v @ v).sqrt()
            found.append(v if v[int(np.argmax(np.abs(v)))] > 0 else -v)
        return np.array([[float(x) for x in v] for v in found]).reshape(len(found), size)


class Components:
    """Principal components of exact sums: unit vectors (rows of ``axes``), their variances and shares of the whole variance."""

    def __init__(self, spark: SparkSession, n: int, sums: list[int], products: np.ndarray, count: int):
        self.n, self.sums = n, sums
        # n * n times the covariance: the centred products, summed without rounding.
        scatter = n * products - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
        trace = int(scatter.trace())
        self.axes, self.variances, self.shares = np.zeros((0, len(sums))), np.zeros(0), np.zeros(0)
        if trace == 0:
            return
        shift = max(0, ROOT_BITS - trace.bit_length())
        polynomial = characteristic_polynomial(spark, scatter)
        scaled = [c << shift * (len(sums) - k) for k, c in enumerate(polynomial)]
        with localcontext() as context:
            context.prec = DIGITS
            roots = [(Decimal(r) + Decimal("0.5")) / 2**shift for r in largest_roots(scaled, count, (trace << shift) + 1)]
            self.variances = np.array([float(r / n / n) for r in roots])
            self.shares = np.array([float(r / trace) for r in roots])
        self.axes = null_vectors(scatter, roots)


# ---- whitening --------------------------------------------------------------------------------


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.col(column).isNotNull() & F.forall(column, finite))


def _along(fitted: Components):
    """Per vector its exact squared distance from the mean and its whitened coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = fitted.n, np.array(fitted.sums, dtype=object)
        largest = max(map(abs, fitted.sums))
        for batch in batches:
            for first in range(0, batch.num_rows, TASK_ROWS):
                part = batch.slice(first, TASK_ROWS)
                x = rounded(part.column("embedding"))
                if n * np.abs(x).max() + largest < 2**53:
                    centred = n * x - sums.astype(np.float64)
                    whole = centred.astype(np.int64).astype(object)
                else:
                    whole = np.array([[n * int(c) for c in row] for row in x], dtype=object) - sums
                    centred = whole.astype(np.float64)
                squares = [d if d < 10**38 else None for d in (whole * whole).sum(axis=1).tolist()]
                whitened = centred / n @ fitted.axes.T / np.sqrt(fitted.variances)
                columns = [part.column("key"), pa.array(squares, pa.decimal128(38, 0)), pa.array(whitened.tolist(), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "deviation", "whitened"])

    return run


def _identity_error(rows: DataFrame, count: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, by its largest entry."""
    at = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    if not pairs:
        return 0.0
    found = rows.agg(*[F.covar_pop(at(i), at(j)) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(rows: DataFrame, key: str = "vec_id", components: int = 8) -> DataFrame:
    """Each vector along the principal components of all of them, scaled to variance one.

    ``rows`` have ``key`` and ``embedding``. Rows whose vector is null or holds a
    null, NaN or infinite entry are left out, and so are those shorter or longer
    than most (of equally common lengths the longest stays). Returns one row per
    vector and component, numbered from 1 by falling variance: ``n`` (vectors),
    ``deviation`` (``n * n`` times the squared distance from the mean, exact;
    null beyond 38 digits), ``whitened``, ``explained`` (the component's share of
    the whole variance) and ``identity_error`` (measured on the result: the
    largest entry of its covariance minus the identity). Components without
    variance are left out, so equal vectors give no rows. Repeated rows and keys
    count each time. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = usable_vectors(rows.select(F.col(key).alias("key"), F.col("embedding").cast("array<double>").alias("embedding")))
    lengths = usable.groupBy(F.size("embedding").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    kind = usable.schema["key"].dataType.simpleString()
    if lengths is None or lengths["dim"] == 0:
        columns = f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    usable = usable.where(F.size("embedding") == lengths["dim"])
    fitted = Components(spark, *exact_sums(usable, lengths["dim"]), components)
    vectors = usable.mapInArrow(_along(fitted), f"key {kind}, deviation decimal(38,0), whitened array<double>")
    vectors = RunFolder(spark, "whiten").write(vectors, "whitened")
    shares = F.array(*map(F.lit, fitted.shares.tolist())).cast("array<double>")
    return vectors.select(F.col("key").alias(key), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(_identity_error(vectors, len(fitted.shares))).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their eight main components; a deviation that no long can hold is null."""
    return whiten(read(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
