"""Streaming jobs: each streams a table's file(s) in order to the end, then
returns the state the stream produced."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusflow import schema as S
from corpusflow.plans.embed_jobs import lookup_embedder
from corpusflow.plans.envelope_jobs import DECODED_MESSAGES_SQL, DUE_AS_OF
from corpusflow.plans.params import INGEST_NOW, content_key
from corpusflow.plans.task_jobs import CURRENT_LEDGER_SQL
from corpusflow.sources import RunFolder, read_table
from corpusflow.sources.tables import table_path
from corpusflow.streaming import embed as SE
from corpusflow.streaming import envelopes as SV
from corpusflow.streaming import ingest as SI
from corpusflow.streaming import tasks as ST


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table's file(s) in the folder as a file stream, one file per micro-batch."""
    return (
        spark.readStream.schema(S.TABLES[name])
        .option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", os.path.basename(table_path(tables_dir, name)))
        .parquet(tables_dir)
    )


def stream_ingest_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``text_inputs`` as a stream; the outcome of every distinct seq."""
    out = RunFolder(spark, "stream_ingest_texts")
    base = read_table(spark, tables_dir, "corpus_rows")
    q = SI.start(_stream(spark, tables_dir, "text_inputs"), base, out.sub("tables"), out.sub("checkpoint"), content_key(spark), INGEST_NOW)
    q.awaitTermination()
    return SI.outcomes(spark, out.sub("tables"))


def stream_embed_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill vectors from the message stream; the outcome of every message."""
    out = RunFolder(spark, "stream_embed_backfill")
    base = read_table(spark, tables_dir, "corpus_rows")
    q = SE.start(
        _stream(spark, tables_dir, "task_envelopes"), base, lookup_embedder(spark, tables_dir), out.sub("tables"), out.sub("checkpoint")
    )
    q.awaitTermination()
    return SE.outcomes(spark, out.sub("tables"))


def stream_envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the message stream; the decoded rows."""
    out = RunFolder(spark, "stream_envelope_decode")
    q = SV.start(_stream(spark, tables_dir, "task_envelopes"), DUE_AS_OF, out.sub("tables"), out.sub("checkpoint"))
    q.awaitTermination()
    return SV.decoded(spark, out.sub("tables")).select("message_id", "task_id", "payload", "queue_ref", "available_at", "is_due")


def stream_task_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep task state current from the event stream; the resulting ledger."""
    out = RunFolder(spark, "stream_task_state")
    tasks = read_table(spark, tables_dir, "embed_tasks")
    q = ST.start(_stream(spark, tables_dir, "task_transitions"), tasks, out.sub("tables"), out.sub("checkpoint"))
    q.awaitTermination()
    return ST.ledger(spark, out.sub("tables")).select(
        "id", "status", "started_at", "finished_at", "attempts", "worker_id", "last_error", "reservation_ref"
    )


# Reference SQL (DuckDB): a stream, once consumed, equals the batch result.

STREAM_DECODED_MESSAGES_SQL = (
    "SELECT message_id, task_id, payload, queue_ref, available_at, is_due FROM (" + DECODED_MESSAGES_SQL + ")"
)

STREAMED_TASK_STATE_SQL = (
    "SELECT id, status, started_at, finished_at, attempts, worker_id, last_error, reservation_ref FROM ("
    + CURRENT_LEDGER_SQL
    + ")"
)
