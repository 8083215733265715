"""Continuous ingest: texts arrive as a stream; the first copy of each new id is stored.

Deliveries repeated with the same ``seq`` are dropped by Spark's streaming
deduplication (state kept in the checkpoint). Each micro-batch records its
submissions and, per id, the smallest seq seen so far for ids not in the base
corpus ("winners"). A smaller seq arriving later replaces the earlier winner,
so the final outcomes equal the batch ingest over the whole stream:

* ``submissions/``  seq, id, text per micro-batch
* ``winners/``      id, seq, text whenever an id's winner changes
* ``corpus/``       corpus rows for those winners (latest per id counts)
* ``work_items/``   one embedding work item per id inserted for the first time
* ``quarantine/``   null texts

Each micro-batch looks its ids up among the stored ids and the earlier winners.
That takes a pass over both id columns, as in any design without a key index,
but neither is shuffled and no stored text is read. Keyed streaming state
(``applyInPandasWithState``) would avoid re-reading the winners but calls
Python once per id, which measured about six times slower.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from corpusflow import schema as S
from corpusflow.functions import text as TX
from corpusflow.operators import ingest as G
from corpusflow.streaming.batches import latest_per_key, matching, read_batches, write_batch

SUBMISSION = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()), T.StructField("text", T.StringType())]
)
WINNER = SUBMISSION


def start(
    texts: DataFrame,
    base_corpus: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    key,
    now: dt.datetime,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of ``text_inputs`` rows."""
    spark = texts.sparkSession
    base_ids = base_corpus.select("id")
    folders = {n: os.path.join(out_dir, n) for n in ("submissions", "winners", "corpus", "work_items", "quarantine")}
    deduped = texts.dropDuplicates(["seq"]).select("seq", "text", TX.content_id("text", key).alias("id"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        subs = batch.select("seq", "id", "text").persist()
        write_batch(subs, folders["submissions"], batch_id)
        write_batch(subs.where(F.col("text").isNull()).select("seq", F.lit("null_text").alias("reason")), folders["quarantine"], batch_id)
        ids = subs.where(F.col("id").isNotNull()).select("id")
        firsts = subs.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct("seq", "text")).alias("_f"))
        firsts = firsts.join(matching(base_ids, ids), "id", "left_anti")
        winners = read_batches(spark, folders["winners"], WINNER, before=batch_id).select("id", "seq", "batch")
        earlier = latest_per_key(matching(winners, ids), "id").select("id", F.col("seq").alias("_prev"))
        changed = (
            firsts.join(earlier, "id", "left")
            .where(F.col("_prev").isNull() | (F.col("_f")["seq"] < F.col("_prev")))
            .select("id", F.col("_f")["seq"].alias("seq"), F.col("_f")["text"].alias("text"), "_prev")
            .persist()
        )
        write_batch(changed.select("id", "seq", "text"), folders["winners"], batch_id)
        rows = G.new_rows(changed.select("id", "text"), now)
        write_batch(rows, folders["corpus"], batch_id)
        write_batch(G.worklist(G.new_rows(changed.where(F.col("_prev").isNull()).select("id", "text"), now)), folders["work_items"], batch_id)
        changed.unpersist()
        subs.unpersist()

    writer = deduped.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcome per distinct seq after the stream so far: null_text, inserted or duplicate."""
    subs = read_batches(spark, os.path.join(out_dir, "submissions"), SUBMISSION).drop("batch")
    winners = latest_per_key(read_batches(spark, os.path.join(out_dir, "winners"), WINNER), "id").select(
        "id", F.col("seq").alias("_win")
    )
    return subs.join(winners, "id", "left").select(
        "seq",
        "id",
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("seq") == F.col("_win"), F.lit("inserted"))
        .otherwise(F.lit("duplicate"))
        .alias("outcome"),
    )


def corpus(spark: SparkSession, base_corpus: DataFrame, out_dir: str) -> DataFrame:
    """The base corpus plus the current row of every id the stream inserted."""
    added = latest_per_key(read_batches(spark, os.path.join(out_dir, "corpus"), S.CORPUS), "id").drop("batch")
    return base_corpus.unionByName(added.select(*S.CORPUS_COLUMNS))
