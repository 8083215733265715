"""Listing queries: projection, predicates, multi-key sort, offset and limit.

Predicates are ordinary Spark ``Column`` expressions and follow SQL
three-valued logic: a comparison with null is unknown, its negation is
unknown too, and unknown rows are not selected. Sorts always put nulls last
(in both directions) and end with the key, so every listing is a total order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.operators.scan import with_position


def project(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Keep the requested columns in the requested order; drop unknown names.

    No request keeps every column. A request naming no known column is an error.
    """
    if not names:
        return df
    known = [n for n in names if n in df.columns]
    if not known:
        raise ValueError(f"none of the requested columns exist: {list(names)}")
    return df.select(*known)


def eq(field: str, value: Any) -> Column:
    return F.col(field) == F.lit(value)


def ne(field: str, value: Any) -> Column:
    return F.col(field) != F.lit(value)


def gt(field: str, value: Any) -> Column:
    return F.col(field) > F.lit(value)


def gte(field: str, value: Any) -> Column:
    return F.col(field) >= F.lit(value)


def lt(field: str, value: Any) -> Column:
    return F.col(field) < F.lit(value)


def lte(field: str, value: Any) -> Column:
    return F.col(field) <= F.lit(value)


def is_in(field: str, values: Sequence[Any]) -> Column:
    """Membership in a literal list; an empty list is false for every row."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(field).isin(values)


def semi_in(df: DataFrame, field: str, keys: DataFrame, key: str | None = None) -> DataFrame:
    """Membership in a large set held in a DataFrame: a left-semi join, not a literal list."""
    key = key or field
    return df.join(keys.select(F.col(key).alias("_k")).distinct(), F.col(field) == F.col("_k"), "left_semi")


def both(left: Column, right: Column) -> Column:
    return left & right


def either(left: Column, right: Column) -> Column:
    return left | right


def negate(cond: Column) -> Column:
    return ~cond


def sort_keys(fields: Sequence[str], tie_break: str | None = "id") -> list[Column]:
    """Sort columns from field names; a leading ``-`` means descending; nulls last.

    The tie-break column is appended unless already listed.
    """
    keys, named = [], set()
    for f in fields:
        name = f[1:] if f.startswith("-") else f
        named.add(name)
        keys.append(F.col(name).desc_nulls_last() if f.startswith("-") else F.col(name).asc_nulls_last())
    if tie_break and tie_break not in named:
        keys.append(F.col(tie_break).asc_nulls_last())
    return keys


def find(
    df: DataFrame,
    where: Column | None = None,
    order_by: Sequence[str] = (),
    offset: int = 0,
    limit: int | None = None,
    select: Sequence[str] | None = None,
    tie_break: str | None = "id",
    position: str | None = None,
) -> DataFrame:
    """Filter, sort, skip ``offset`` rows, keep ``limit`` rows, then project.

    Sort and filter columns need not be selected. ``limit=0`` gives no rows and
    ``None`` no cap. With ``position`` set, each row carries its 1-based
    position within the result. A bounded page is cut by Spark's top-k (per
    partition, then merged); an uncapped listing is numbered by a distributed
    range sort.
    """
    out = df if where is None else df.where(where)
    keys = sort_keys(order_by, tie_break)
    if limit is not None and limit <= 0:
        out = out.limit(0)
        if position:
            out = out.withColumn(position, F.lit(None).cast("int"))
    elif limit is not None:
        page = out.orderBy(*keys)
        if offset and offset > 0:
            page = page.offset(offset)
        out = page.limit(limit)
        if position:
            # At most ``limit`` rows reach this window.
            out = out.withColumn(position, F.row_number().over(Window.orderBy(*keys)))
    else:
        if position:
            out = with_position(out, keys, position)
            if offset and offset > 0:
                out = out.where(F.col(position) > F.lit(offset)).withColumn(position, F.col(position) - F.lit(offset))
        else:
            out = out.orderBy(*keys)
            if offset and offset > 0:
                out = out.offset(offset)
    if select:
        cols = list(select) + ([position] if position and position not in select else [])
        out = project(out, cols)
    return out
