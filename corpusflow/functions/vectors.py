"""Vector checks and cosine similarity as built-in Spark expressions.

Arithmetic runs in double precision. A zero vector has no direction, so its
cosine is null (never NaN, and never a division error under ANSI mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_null_element(col: Column | str) -> Column:
    return F.exists(_c(col), lambda x: x.isNull())


def is_zero_vector(col: Column | str) -> Column:
    """True when every element is zero (an empty vector counts as zero)."""
    return F.forall(_c(col), lambda x: x == F.lit(0.0))


def well_formed(col: Column | str, dim: int) -> Column:
    """Non-null, exactly ``dim`` elements, none null. Zero and NaN elements pass."""
    c = _c(col)
    return c.isNotNull() & (F.size(c) == F.lit(dim)) & ~has_null_element(c)


def searchable(col: Column | str, dim: int) -> Column:
    """Well formed and not the zero vector: the vectors that have a direction."""
    return well_formed(col, dim) & ~is_zero_vector(col)


def size_problem(col: Column | str, dim: int, wrong_size: str = "wrong_size", null_element: str = "null_element") -> Column:
    """Null for a null or well-formed vector; else why it fails (size first)."""
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.size(c) != F.lit(dim), F.lit(wrong_size))
        .when(has_null_element(c), F.lit(null_element))
    )


def norm(col: Column | str) -> Column:
    c = _c(col)
    return F.sqrt(
        F.aggregate(c, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def dot(a: Column | str, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(_c(a), b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def vector_literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)).cast("double") for v in values])


def cosine_to(col: Column | str, query: Sequence[float]) -> Column:
    """Cosine similarity of each vector with one fixed query vector; null for zero norms."""
    q = [float(v) for v in query]
    qnorm = sum(v * v for v in q) ** 0.5
    denom = norm(col) * F.lit(qnorm)
    return F.when(denom == F.lit(0.0), F.lit(None).cast("double")).otherwise(dot(col, vector_literal(q)) / denom)


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity of two vector columns of equal length; null for zero norms."""
    denom = norm(a) * norm(b)
    return F.when(denom == F.lit(0.0), F.lit(None).cast("double")).otherwise(dot(a, _c(b)) / denom)
