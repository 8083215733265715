"""Order-dependent building blocks that stay balanced under skew.

A window over a whole table (``row_number().over(Window.orderBy(...))``) moves
every row into one task, and a window partitioned by a hot key puts that key's
rows into one task. Both helpers here instead cut the data into range
partitions of bounded size, compute inside each partition, and carry a small
per-partition summary across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.sources.store import checkpoint


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order.

    The order must be total (end it with a unique key). Rows are range
    partitioned and sorted inside each partition; each row's position is the
    number of rows in earlier partitions plus its index within its own. Only the
    per-partition counts (one row per partition) are combined in one place.
    """
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    part = F.spark_partition_id().cast("long")
    tagged = ranged.withColumn("_part", part).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(part, 33)
    )
    tagged = checkpoint(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the broadcast side is bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def segmented_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, tuple[str, Column | str]],
    inclusive: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Running aggregates within each group, in ascending ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``count`` (rows), ``sum``, ``max`` or ``last`` (the value of the latest row
    whose value is not null). With ``inclusive=False`` each row sees only the
    rows before it; otherwise itself too. ``order`` must be unique within a
    group; group columns must not be null.

    Rows are range partitioned on ``group + order``, so a hot group spans many
    partitions ("chunks"); windows run per (group, chunk) and a per-chunk
    summary, at most one row per chunk, carries totals from earlier chunks.
    """
    n = _partitions(df, partitions)
    chunked = checkpoint(df.repartitionByRange(n, *group, *order).withColumn("_chunk", F.spark_partition_id()))
    frame_end = 0 if inclusive else -1
    w_local = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    w_carry = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    order_cols = [F.col(o) for o in order]

    local_cols, chunk_aggs, carry_cols, combine = [], [], [], []
    for out, (kind, col) in aggs.items():
        c = F.col(col) if isinstance(col, str) else col
        lo, ck, ca = f"_lo_{out}", f"_ck_{out}", f"_ca_{out}"
        if kind == "count":
            local_cols.append(F.count(F.lit(1)).over(w_local).alias(lo))
            chunk_aggs.append(F.count(F.lit(1)).alias(ck))
            carry_cols.append(F.sum(ck).over(w_carry).alias(ca))
            combine.append((F.coalesce(F.col(ca), F.lit(0)) + F.col(lo)).alias(out))
        elif kind == "sum":
            local_cols.append(F.sum(c).over(w_local).alias(lo))
            chunk_aggs.append(F.sum(c).alias(ck))
            carry_cols.append(F.sum(ck).over(w_carry).alias(ca))
            combine.append(
                F.when(F.col(ca).isNull(), F.col(lo))
                .when(F.col(lo).isNull(), F.col(ca))
                .otherwise(F.col(ca) + F.col(lo))
                .alias(out)
            )
        elif kind == "max":
            local_cols.append(F.max(c).over(w_local).alias(lo))
            chunk_aggs.append(F.max(c).alias(ck))
            carry_cols.append(F.max(ck).over(w_carry).alias(ca))
            combine.append(F.greatest(F.col(ca), F.col(lo)).alias(out))
        elif kind == "last":
            keyed = F.when(c.isNotNull(), F.struct(*order_cols, c.alias("_v")))
            local_cols.append(F.max(keyed).over(w_local).alias(lo))
            chunk_aggs.append(F.max(keyed).alias(ck))
            carry_cols.append(F.max(ck).over(w_carry).alias(ca))
            combine.append(F.coalesce(F.col(lo)["_v"], F.col(ca)["_v"]).alias(out))
        else:
            raise ValueError(f"unknown running aggregate: {kind}")

    rows = chunked.select("*", *local_cols)
    carry = chunked.groupBy(*group, "_chunk").agg(*chunk_aggs).select(*group, "_chunk", *carry_cols)
    joined = rows.join(carry, [*group, "_chunk"], "left")
    keep = [c for c in df.columns]
    return joined.select(*keep, *combine)
