"""Readers for the store's Parquet tables.

Every reader applies the declared schema instead of inferring one, so a file
written by another tool with wider or looser types is read as the store expects
and only the needed columns reach the scan (column pruning and filter pushdown
happen on top of these readers).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schema as S


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the store's tables with its declared schema.

    Columns are cast to the declared types; columns the file lacks are added as
    nulls, so an older file still reads with the current layout.
    """
    declared = S.TABLES[name]
    raw = spark.read.parquet(table_path(tables_dir, name))
    present = set(raw.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]
    return raw.select(*cols)


def read_corpus(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a corpus version (one or more Parquet folders or files) with the corpus schema."""
    return spark.read.schema(S.CORPUS).parquet(*paths)


def read_corpus_version(spark: SparkSession, version: str) -> DataFrame:
    """The whole corpus of a version that a job wrote as a list of its parts."""
    return read_corpus(spark, *[row[0] for row in spark.read.text(version).collect()])
