"""Per-micro-batch tables: write under ``batch=<id>``, read back with the batch number."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write (or on replay, rewrite) one micro-batch's rows."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


#: Keys of a micro-batch that every task may hold as a lookup table, about 50 bytes each.
MAX_BROADCAST_KEYS = 1_000_000


def matching(stored: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The rows of a stored table that a micro-batch names, without shuffling the table.

    ``keys`` should be persisted or stored. Beyond ``MAX_BROADCAST_KEYS`` keys Spark plans
    the join by size; cap the files per trigger to stay below.
    """
    wanted = keys.select(key).distinct()
    return stored.join(F.broadcast(wanted) if keys.count() <= MAX_BROADCAST_KEYS else wanted, key, "left_semi")


def _exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def has_batch(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether a micro-batch's rows were written to their end."""
    return _exists(spark, os.path.join(folder, f"batch={batch_id}", "_SUCCESS"))


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only by batches before ``before``), with ``batch``."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if not _exists(spark, folder):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", folder).parquet(folder)
    return df if before is None else df.where(F.col("batch") < F.lit(before))


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row of each key from its latest batch (a partial aggregate, not a window)."""
    cols = [c for c in df.columns if c not in (key, "batch")]
    latest = df.groupBy(key).agg(F.max(F.struct("batch", *cols)).alias("_l"))
    return latest.select(key, *[F.col("_l")[c].alias(c) for c in cols], F.col("_l")["batch"].alias("batch"))
