"""Streaming embedding backfill driven by task messages.

Each message naming a corpus row (an object payload with a string ``id`` and
repository ``raw_inputs``) asks for that row's vector. Per micro-batch, rows
that already have a vector (stored, or written by an earlier micro-batch)
are ``already_present``; for every other row only its first message in
stream order embeds, and later messages for the same row see the result.
Redelivered messages are therefore harmless, and a restart re-embeds nothing
already stored.

* ``outcomes/``       message_id, task_id, doc_id, outcome
* ``vectors/``        id, embedding written by each micro-batch
* ``task_outcomes/``  message_id, task_id, status, last_error: a message whose row
  has its vector completes the task, any other fails it with the reason
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from corpusflow import schema as S
from corpusflow.functions import payload as P
from corpusflow.operators import corpus as C
from corpusflow.operators import embed as E
from corpusflow.operators.envelopes import stream_position
from corpusflow.streaming.batches import matching, read_batches, write_batch

OUTCOME = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)
VECTORS = T.StructType([T.StructField("id", T.StringType()), T.StructField("embedding", S.VECTOR)])


def start(
    envelopes: DataFrame,
    base_corpus: DataFrame,
    embedder,
    out_dir: str,
    checkpoint_dir: str,
    dim: int = S.DECLARED_DIM,
    repository: str = S.CORPUS_REPOSITORY,
    available_now: bool = True,
) -> StreamingQuery:
    spark = envelopes.sparkSession
    folders = {n: os.path.join(out_dir, n) for n in ("outcomes", "vectors", "task_outcomes")}
    docs = base_corpus.select("id", "text", F.col("embedding").isNotNull().alias("_has"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        msgs = batch.select(
            "message_id",
            "task_id",
            stream_position("message_id").alias("_pos"),
            P.payload_details("payload_ref").alias("_payload"),
        ).withColumn("doc_id", F.col("_payload")["doc_id"])
        work = (F.col("_payload")["repository"] == repository) & F.col("doc_id").isNotNull()
        msgs = msgs.withColumn("_work", F.coalesce(work, F.lit(False))).drop("_payload")
        msgs = msgs.persist()
        ids = msgs.select(F.col("doc_id").alias("id"))
        earlier = read_batches(spark, folders["vectors"], VECTORS, before=batch_id).select("id", F.lit(True).alias("_done"))
        # Only the documents that the messages name leave the stored corpus.
        state = matching(docs, ids).join(matching(earlier, ids), "id", "left").select(
            F.col("id").alias("doc_id"), "text", (F.col("_has") | F.coalesce(F.col("_done"), F.lit(False))).alias("_present")
        )
        tagged = msgs.join(state, "doc_id", "left").persist()
        needing = tagged.where(F.col("_work") & F.col("text").isNotNull() & ~F.col("_present"))
        first = needing.groupBy("doc_id").agg(F.min(F.struct("_pos", "message_id")).alias("_first"), F.first("text").alias("text"))
        embedded = E.embed_column(first.select(F.col("doc_id").alias("id"), "text"), embedder, "text", dim).select(
            F.col("id").alias("doc_id"), "embedding", "error"
        ).persist()
        j = tagged.join(first.select("doc_id", F.col("_first")["message_id"].alias("_first_msg")), "doc_id", "left").join(
            embedded, "doc_id", "left"
        )
        outcome = (
            F.when(~F.col("_work"), F.lit("bad_payload"))
            .when(F.col("text").isNull(), F.lit("missing_row"))
            .when(F.col("_present"), F.lit("already_present"))
            .when(F.col("error").isNotNull(), F.lit("failed"))
            .when(F.col("message_id") == F.col("_first_msg"), F.lit("embedded"))
            .otherwise(F.lit("already_present"))
        )
        results = j.select("message_id", "task_id", "doc_id", outcome.alias("outcome"), "error").persist()
        write_batch(embedded.where(F.col("error").isNull()).select(F.col("doc_id").alias("id"), "embedding"), folders["vectors"], batch_id)
        write_batch(results.select("message_id", "task_id", "doc_id", "outcome"), folders["outcomes"], batch_id)
        done = F.col("outcome").isin("embedded", "already_present")
        task_rows = results.select(
            "message_id",
            "task_id",
            F.when(done, F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
            F.when(~done, F.coalesce("error", "outcome")).alias("last_error"),
        )
        write_batch(task_rows, folders["task_outcomes"], batch_id)
        for df in (results, embedded, tagged, msgs):
            df.unpersist()

    writer = envelopes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "outcomes"), OUTCOME).drop("batch")


def corpus(spark: SparkSession, base_corpus: DataFrame, out_dir: str) -> DataFrame:
    """The base corpus with every vector the stream wrote."""
    vectors = read_batches(spark, os.path.join(out_dir, "vectors"), VECTORS).groupBy("id").agg(F.first("embedding").alias("embedding"))
    return C.fill_missing(base_corpus, vectors)
