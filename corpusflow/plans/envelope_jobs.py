"""Jobs on task messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import envelopes as EV
from corpusflow.sources import RunFolder, read_table

# Instant at which message due flags are evaluated.
DUE_AS_OF = dt.datetime(2026, 9, 5, 12, 0, 0)


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages with due flags; undecodable messages are quarantined."""
    out = RunFolder(spark, "decode_envelopes")
    decoded, quarantine = EV.decode(read_table(spark, tables_dir, "task_envelopes"), DUE_AS_OF)
    out.write(quarantine, "quarantine")
    return out.write(decoded, "decoded")


def envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger tasks as message fields."""
    return EV.encode(read_table(spark, tables_dir, "embed_tasks"))


def due_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task: due and held messages and the next due time."""
    decoded, _ = EV.decode(read_table(spark, tables_dir, "task_envelopes"), DUE_AS_OF)
    return EV.due_per_task(decoded)


def envelope_latest_per_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task: message count and its last message."""
    return EV.latest_per_task(read_table(spark, tables_dir, "task_envelopes"))


def unpublished_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows waiting for a vector that no work-item message asks for."""
    return EV.unpublished_work(
        read_table(spark, tables_dir, "corpus_rows"),
        read_table(spark, tables_dir, "task_envelopes"),
        read_table(spark, tables_dir, "embed_tasks"),
    )


def envelope_ledger_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger against stream."""
    return EV.reconcile(read_table(spark, tables_dir, "embed_tasks"), read_table(spark, tables_dir, "task_envelopes"))


# Reference SQL (DuckDB, tables registered as views under their names).

_ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

DECODED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT *,
         CASE WHEN payload_ref <> '' AND json_valid(payload_ref) THEN payload_ref END AS jp,
         CASE WHEN available_at = '' THEN NULL
              WHEN NOT regexp_matches(available_at, '{_ISO_RE}') THEN NULL
              WHEN regexp_matches(available_at, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$')
                   AND regexp_matches(available_at, 'T\\d{{2}}:\\d{{2}}.*[Z+-]')
                THEN try_cast(available_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
              ELSE try_cast(available_at AS TIMESTAMP) END AS avail_ts
  FROM task_envelopes
)
SELECT message_id, task_id, nullif(root_id, '') AS root_id, nullif(parent_id, '') AS parent_id,
       plugin_id AS producer, hook AS handler,
       CASE WHEN json_type(jp) = 'OBJECT' THEN
         {{'id': CASE WHEN json_type(jp, '$.id') = 'VARCHAR' THEN json_extract_string(jp, '$.id') END,
          'meta': CAST(json_extract(jp, '$.meta') AS MAP(VARCHAR, VARCHAR)),
          'repository': CASE WHEN json_type(jp, '$.repository') = 'VARCHAR' THEN json_extract_string(jp, '$.repository') END}}
       END AS payload,
       coalesce(nullif(queue_ref, ''), message_id) AS queue_ref,
       avail_ts AS available_at,
       avail_ts IS NULL OR avail_ts <= TIMESTAMP '2026-09-05 12:00:00' AS is_due
FROM m
WHERE (payload_ref = '' OR json_valid(payload_ref)) AND (available_at = '' OR avail_ts IS NOT NULL)
"""

DUE_PER_TASK_SQL = f"""
SELECT task_id, count(*) FILTER (WHERE is_due) AS due, count(*) FILTER (WHERE NOT is_due) AS held,
       min(available_at) FILTER (WHERE NOT is_due) AS next_available
FROM ({DECODED_MESSAGES_SQL}) GROUP BY task_id
"""

LATEST_MESSAGE_PER_TASK_SQL = """
SELECT task_id, count(*) AS messages,
       arg_max(message_id, [CAST(split_part(message_id, '-', 1) AS BIGINT), CAST(split_part(message_id, '-', 2) AS BIGINT)]) AS last_message_id,
       arg_max(available_at, [CAST(split_part(message_id, '-', 1) AS BIGINT), CAST(split_part(message_id, '-', 2) AS BIGINT)]) AS last_available_at,
       arg_max(queue_ref, [CAST(split_part(message_id, '-', 1) AS BIGINT), CAST(split_part(message_id, '-', 2) AS BIGINT)]) AS last_queue_ref
FROM task_envelopes GROUP BY task_id
"""

LEDGER_STREAM_FINDINGS_SQL = """
WITH m AS (SELECT task_id, count(*) AS n FROM task_envelopes GROUP BY task_id),
ids AS (SELECT id AS task_id FROM embed_tasks UNION SELECT task_id FROM m)
SELECT ids.task_id, t.id IS NOT NULL AS in_ledger, coalesce(m.n, 0) AS messages, t.status AS ledger_status,
       CASE WHEN t.id IS NOT NULL AND m.n IS NULL THEN 'never_published'
            WHEN t.id IS NULL THEN 'unknown_task'
            WHEN m.n > 1 THEN 'republished' ELSE 'ok' END AS finding
FROM ids LEFT JOIN embed_tasks t ON t.id = ids.task_id LEFT JOIN m ON m.task_id = ids.task_id
"""

UNPUBLISHED_WORK_SQL = """
WITH named AS (
  SELECT DISTINCT json_extract_string(jp, '$.id') AS id
  FROM (SELECT CASE WHEN payload_ref <> '' AND json_valid(payload_ref) THEN payload_ref END AS jp FROM task_envelopes)
  WHERE json_type(jp) = 'OBJECT' AND json_type(jp, '$.id') = 'VARCHAR'
    AND json_type(jp, '$.repository') = 'VARCHAR' AND json_extract_string(jp, '$.repository') = 'raw_inputs'
)
SELECT c.id, c.task_id, t.status AS task_status, c.task_id IN (SELECT task_id FROM task_envelopes) AND c.task_id IS NOT NULL AS task_published
FROM corpus_rows c LEFT JOIN embed_tasks t ON t.id = c.task_id
WHERE c.embedding IS NULL AND c.id NOT IN (SELECT id FROM named)
"""
