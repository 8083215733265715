"""Settings shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Spark setting that overrides the content-id key (hex) of the store.
CONTENT_KEY_SETTING = "spark.corpusflow.contentIdKey"

# The store's content-id key, 32 bytes as hex: the key its stored ids were made with.
STORE_CONTENT_KEY = "6b1e0f3a9d2c4e57a8b61f0d3c7e9a25d4f81b6c0e3a5d7f9b2c4e6a8d0f1b3c"

# Creation time given to rows ingested by the batch and streaming ingest jobs.
INGEST_NOW = dt.datetime(2026, 9, 8, 0, 0, 0)


def content_key(spark: SparkSession) -> str:
    return spark.conf.get(CONTENT_KEY_SETTING, None) or STORE_CONTENT_KEY
