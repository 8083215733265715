"""Continuous decoding of task messages into typed rows and a quarantine."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from corpusflow import schema as S
from corpusflow.operators import envelopes as EV
from corpusflow.streaming.batches import read_batches, write_batch

DECODED = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("root_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("handler", T.StringType()),
        T.StructField("payload", S.PAYLOAD),
        T.StructField("queue_ref", T.StringType()),
        T.StructField("available_at", T.TimestampNTZType()),
        T.StructField("is_due", T.BooleanType()),
    ]
)
QUARANTINE = T.StructType([T.StructField("message_id", T.StringType()), T.StructField("reason", T.StringType())])


def start(envelopes: DataFrame, as_of: dt.datetime, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded, quarantine = EV.decode(batch, as_of)
        write_batch(decoded, os.path.join(out_dir, "decoded"), batch_id)
        write_batch(quarantine, os.path.join(out_dir, "quarantine"), batch_id)

    writer = envelopes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def decoded(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "decoded"), DECODED).drop("batch")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "quarantine"), QUARANTINE).drop("batch")
