"""Task messages: the eight string fields of a stream message and typed rows.

On the wire every field is a string and ``""`` means none. Decoding types
them: empty routing fields become null, the payload JSON becomes a struct,
``queue_ref`` defaults to the message's own id and ``available_at`` becomes a
UTC instant (an offset is applied; naive text is UTC). A message is due when
it has no ``available_at`` or that instant is not after ``as_of``. Messages
whose payload is not JSON or whose time is not ISO 8601 are quarantined.

Message ids are ``<milliseconds>-<number>``; stream order compares both parts
as integers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions import payload as P
from corpusflow.functions import times as TM

FIELDS = ["task_id", "root_id", "parent_id", "plugin_id", "hook", "payload_ref", "queue_ref", "available_at"]


def _nullif_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def stream_position(message_id: Column | str) -> Column:
    """``struct<ms, n>`` of a message id, comparable in stream order."""
    c = F.col(message_id) if isinstance(message_id, str) else message_id
    return F.struct(
        F.split(c, "-").getItem(0).try_cast("long").alias("ms"),
        F.split(c, "-").getItem(1).try_cast("long").alias("n"),
    )


def decode(envelopes: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Typed rows with due flags, and the quarantine ``(message_id, reason)``."""
    read = envelopes.select("*", P.payload_details("payload_ref").alias("_payload"), TM.parse_iso_utc("available_at").alias("_at"))
    payload_ok = F.col("payload_ref").isNotNull() & (F.col("_payload")["payload_status"] != P.MALFORMED)
    time_ok = (F.col("available_at") == "") | F.col("_at").isNotNull()
    checked = read.select(
        "*",
        F.when(~payload_ok, F.lit("malformed_payload"))
        .when(~F.coalesce(time_ok, F.lit(False)), F.lit("malformed_time"))
        .alias("_reason"),
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select("message_id", F.col("_reason").alias("reason"))
    good = checked.where(F.col("_reason").isNull())
    decoded = good.select(
        "message_id",
        "task_id",
        _nullif_empty(F.col("root_id")).alias("root_id"),
        _nullif_empty(F.col("parent_id")).alias("parent_id"),
        F.col("plugin_id").alias("producer"),
        F.col("hook").alias("handler"),
        P.payload_struct(F.col("_payload")).alias("payload"),
        F.coalesce(_nullif_empty(F.col("queue_ref")), F.col("message_id")).alias("queue_ref"),
        F.col("_at").alias("available_at"),
    ).withColumn(
        "is_due",
        F.col("available_at").isNull() | (F.col("available_at") <= TM.ntz_literal(as_of)),
    )
    return decoded, quarantine


def encode(tasks: DataFrame) -> DataFrame:
    """Ledger tasks as the eight string fields of a message; no field is ever null."""
    tasks = tasks.withColumn("_payload", P.payload_details("payload_ref"))
    d = F.col("_payload")
    status = d["payload_status"]
    payload = F.when(status == P.OK, d["payload_json"]).when(status == P.NONE, F.lit("")).otherwise(F.col("payload_ref"))
    cols = {
        "task_id": F.col("id"),
        "root_id": F.col("root_id"),
        "parent_id": F.col("parent_id"),
        "plugin_id": F.col("producer"),
        "hook": F.col("handler"),
        "payload_ref": payload,
        "queue_ref": F.col("queue_ref"),
        "available_at": F.lit(""),
    }
    return tasks.select(*[F.coalesce(c, F.lit("")).alias(n) for n, c in cols.items()])


def due_per_task(decoded: DataFrame) -> DataFrame:
    """Per task: messages due, messages held and when the next held one becomes due."""
    return decoded.groupBy("task_id").agg(
        F.count_if(F.col("is_due")).alias("due"),
        F.count_if(~F.col("is_due")).alias("held"),
        F.min(F.when(~F.col("is_due"), F.col("available_at"))).alias("next_available"),
    )


def latest_per_task(envelopes: DataFrame) -> DataFrame:
    """Per task: its message count and the raw fields of its last message in stream order."""
    last = F.max(F.struct(stream_position("message_id").alias("p"), "message_id", "available_at", "queue_ref"))
    return envelopes.groupBy("task_id").agg(F.count(F.lit(1)).alias("messages"), last.alias("_l")).select(
        "task_id",
        "messages",
        F.col("_l")["message_id"].alias("last_message_id"),
        F.col("_l")["available_at"].alias("last_available_at"),
        F.col("_l")["queue_ref"].alias("last_queue_ref"),
    )


def reconcile(tasks: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Ledger against stream: never published, unknown to the ledger, published more than once."""
    ledger = tasks.select(F.col("id").alias("task_id"), F.col("status").alias("ledger_status"), F.lit(True).alias("_l"))
    counts = envelopes.groupBy("task_id").agg(F.count(F.lit(1)).alias("_m"))
    j = ledger.join(counts, "task_id", "full")
    in_ledger = F.coalesce(F.col("_l"), F.lit(False))
    messages = F.coalesce(F.col("_m"), F.lit(0)).cast("long")
    finding = (
        F.when(in_ledger & (messages == 0), F.lit("never_published"))
        .when(~in_ledger, F.lit("unknown_task"))
        .when(messages > 1, F.lit("republished"))
        .otherwise(F.lit("ok"))
    )
    return j.select("task_id", in_ledger.alias("in_ledger"), messages.alias("messages"), "ledger_status", finding.alias("finding"))


def unpublished_work(corpus: DataFrame, envelopes: DataFrame, tasks: DataFrame, repository: str = "raw_inputs") -> DataFrame:
    """Rows still waiting for a vector that no work-item message on the stream asks for.

    Such rows are never embedded by the stream (a work item lost between
    insert and publish). One row per corpus row with a null vector and no
    message whose payload names it: ``id``, ``task_id``, ``task_status`` (the
    ledger status of its task, null if absent) and ``task_published`` (whether
    any message carries its task id, for example with a bad payload).
    """
    named = envelopes.select(P.payload_details("payload_ref").alias("_p")).where(F.col("_p")["repository"] == repository)
    named = named.select(F.col("_p")["doc_id"].alias("id")).where(F.col("id").isNotNull()).distinct()
    by_task = envelopes.select(F.col("task_id")).distinct().withColumn("_pub", F.lit(True))
    status = tasks.select(F.col("id").alias("task_id"), F.col("status").alias("task_status"))
    waiting = corpus.where(F.col("embedding").isNull()).select("id", "task_id")
    return (
        waiting.join(named, "id", "left_anti")
        .join(status, "task_id", "left")
        .join(by_task, "task_id", "left")
        .select("id", "task_id", "task_status", F.coalesce(F.col("_pub"), F.lit(False)).alias("task_published"))
    )
