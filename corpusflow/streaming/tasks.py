"""Task state kept current as transition events stream in.

Replayed deliveries (same ``seq``) are dropped by streaming deduplication; the
remaining events are reduced per task by a stateful streaming aggregation in
update mode (reserve count, last reserve and last event by seq), so an event
that arrives late but has the larger seq still wins.

The ledger is a table of its own: it starts with the snapshot, and each
micro-batch adds the current row of every task it changed. So it can be read
after any micro-batch, by any job, and needs neither the snapshot nor the log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow import schema as S
from corpusflow.operators import tasks as TK
from corpusflow.streaming.batches import has_batch, latest_per_key, matching, read_batches, write_batch

#: The ledger's first rows are those of no micro-batch.
SNAPSHOT = -1


def start(transitions: DataFrame, tasks: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the ledger in ``out_dir``; ``tasks`` is only read if there is none yet."""
    spark = transitions.sparkSession
    folder, changes_folder = os.path.join(out_dir, "ledger"), os.path.join(out_dir, "changes")
    if not has_batch(spark, folder, SNAPSHOT):
        write_batch(tasks.select(*S.TASKS.names), folder, SNAPSHOT)
    snapshot = spark.read.schema(S.TASKS).parquet(os.path.join(folder, f"batch={SNAPSHOT}"))
    changes = TK.state_changes(transitions.dropDuplicates(["seq"]).where(F.col("kind").isin(TK.KINDS)))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes_folder, batch_id)
        changed = spark.read.schema(batch.schema).parquet(os.path.join(changes_folder, f"batch={batch_id}"))
        # Events of tasks that the ledger doesn't have match nothing.
        known = matching(snapshot, changed.select(F.col("task_id").alias("id")))
        write_batch(TK.apply_changes(known, changed), folder, batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row of every task, as of the last micro-batch."""
    return latest_per_key(read_batches(spark, os.path.join(out_dir, "ledger"), S.TASKS), "id").select(*S.TASKS.names)
