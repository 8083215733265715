"""Jobs over the task ledger and its transition log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import tasks as TK
from corpusflow.sources import RunFolder, read_table

# Instant at which reservations are checked for being stuck.
STUCK_AS_OF = dt.datetime(2026, 9, 8, 0, 0, 0)
# Hourly backlog window: the week after the ledger snapshot.
BACKLOG_START = dt.datetime(2026, 9, 1, 0, 0, 0)
BACKLOG_HOURS = 7 * 24


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embed_tasks")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_transitions")


def transition_log_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per distinct event; writes the deduplicated log and quarantines ignored events."""
    out = RunFolder(spark, "transition_log_checks")
    checked = out.write(TK.log_checks(_log(spark, tables_dir), _tasks(spark, tables_dir)), "checked")
    out.write(checked.where(F.col("verdict").isin("unknown_kind", "unknown_task")), "quarantine")
    out.write(checked.drop("copies", "verdict"), "log_deduplicated")
    return checked.select("seq", "task_id", "copies", "verdict")


def retry_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty tasks retried or failed most often in the log."""
    return TK.retry_hotspots(_log(spark, tables_dir), _tasks(spark, tables_dir), 20)


def rebuild_task_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ledger after the log; writes it as a new table with the ignored events."""
    out = RunFolder(spark, "rebuild_task_state")
    ledger, ignored = TK.rebuild_state(_tasks(spark, tables_dir), _log(spark, tables_dir))
    out.write(ignored, "ignored_events")
    return out.write(ledger, "ledger")


def stuck_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks still reserved more than an hour after their reservation, on the current ledger."""
    ledger, _ = TK.rebuild_state(_tasks(spark, tables_dir), _log(spark, tables_dir))
    return TK.stuck_reservations(ledger, STUCK_AS_OF)


def worker_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations and the outcomes that followed them, per worker and hour."""
    return TK.worker_throughput(_log(spark, tables_dir))


def error_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error patterns with their counts in the ledger and the log."""
    return TK.error_summary(_tasks(spark, tables_dir), _log(spark, tables_dir))


def task_wait_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait and run times per handler."""
    return TK.wait_run_times(_tasks(spark, tables_dir))


def task_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate run-time percentiles per handler."""
    return TK.latency_quantiles(_tasks(spark, tables_dir))


def backlog_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and reserved tasks at the end of each hour of the week after the snapshot."""
    return TK.backlog_by_hour(_tasks(spark, tables_dir), _log(spark, tables_dir), BACKLOG_START, BACKLOG_HOURS)


def corpus_ledger_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document checked against its embedding task."""
    return TK.corpus_ledger_reconcile(read_table(spark, tables_dir, "corpus_rows"), _tasks(spark, tables_dir))


def task_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed tree root of every task beside the recorded one."""
    return TK.roots(_tasks(spark, tables_dir))


def task_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows for every task id seen in the log."""
    return TK.lookup(_tasks(spark, tables_dir), _log(spark, tables_dir))


def task_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct children with their rank among siblings."""
    return TK.children(_tasks(spark, tables_dir))


def task_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished tasks, oldest first."""
    return TK.backlog(_tasks(spark, tables_dir))


def task_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every descendant of every task with depth and pre-order position."""
    return TK.descendants(_tasks(spark, tables_dir))


def task_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded payloads; malformed ones are quarantined with their task id."""
    out = RunFolder(spark, "task_payloads")
    decoded = out.write(TK.payloads(_tasks(spark, tables_dir)), "payloads")
    out.write(decoded.where(F.col("payload_status") == "malformed").select("id"), "quarantine")
    return decoded


def task_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and descendant counts of every known task id."""
    return TK.status_report(_tasks(spark, tables_dir), _log(spark, tables_dir))


def orphan_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks whose parent is missing, with the size of their subtree."""
    return TK.orphans(_tasks(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

_EVENTS_SQL = """
SELECT seq, any_value(task_id) AS task_id, any_value(ts) AS ts, any_value(kind) AS kind,
       any_value(worker_id) AS worker_id, any_value(reservation_ref) AS reservation_ref,
       any_value(error) AS error, count(*) AS copies
FROM task_transitions GROUP BY seq
"""

_APPLIED_SQL = f"""
SELECT e.* FROM ({_EVENTS_SQL}) e
WHERE e.kind IN ('reserve', 'complete', 'fail', 'retry') AND e.task_id IN (SELECT id FROM embed_tasks)
"""

CURRENT_LEDGER_SQL = f"""
WITH ev AS ({_APPLIED_SQL}),
agg AS (
  SELECT task_id, count(*) FILTER (WHERE kind = 'reserve') AS reserves,
         arg_max(ts, seq) FILTER (WHERE kind = 'reserve') AS last_reserve_ts,
         arg_max(kind, seq) AS kind, arg_max(ts, seq) AS ts, arg_max_null(worker_id, seq) AS w,
         arg_max_null(reservation_ref, seq) AS r, arg_max_null(error, seq) AS err
  FROM ev GROUP BY task_id
)
SELECT t.id, t.root_id, t.parent_id, t.producer, t.handler, t.payload_ref,
       CASE a.kind WHEN 'reserve' THEN 'reserved' WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed'
                   WHEN 'retry' THEN 'retry_scheduled' ELSE t.status END AS status,
       t.created_at,
       coalesce(a.last_reserve_ts, t.started_at) AS started_at,
       CASE WHEN a.kind IS NULL THEN t.finished_at WHEN a.kind IN ('complete', 'fail') THEN a.ts END AS finished_at,
       CAST(t.attempts + coalesce(a.reserves, 0) AS INTEGER) AS attempts,
       CASE WHEN a.kind IS NULL THEN t.worker_id WHEN a.kind = 'reserve' THEN a.w END AS worker_id,
       CASE WHEN a.kind IS NULL THEN t.last_error WHEN a.kind IN ('fail', 'retry') THEN a.err END AS last_error,
       t.queue_ref,
       CASE WHEN a.kind IS NULL THEN t.reservation_ref WHEN a.kind = 'reserve' THEN a.r END AS reservation_ref
FROM embed_tasks t LEFT JOIN agg a ON a.task_id = t.id
"""

STUCK_RESERVATIONS_SQL = f"""
SELECT id, worker_id, started_at,
       CAST(floor(epoch_us(TIMESTAMP '2026-09-08 00:00:00' - started_at) / 1e6) AS BIGINT) AS held_seconds
FROM ({CURRENT_LEDGER_SQL})
WHERE status = 'reserved' AND (started_at IS NULL OR started_at < TIMESTAMP '2026-09-07 23:00:00')
"""

EVENT_VERDICTS_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT seq, task_id, copies,
       CASE WHEN kind NOT IN ('reserve', 'complete', 'fail', 'retry') THEN 'unknown_kind'
            WHEN task_id NOT IN (SELECT id FROM embed_tasks) THEN 'unknown_task'
            WHEN ts < max(ts) OVER (PARTITION BY task_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'out_of_order'
            ELSE 'ok' END AS verdict
FROM e
"""

RETRY_HOTSPOTS_SQL = f"""
WITH c AS (
  SELECT task_id, count(*) FILTER (WHERE kind = 'reserve') AS reserves, count(*) FILTER (WHERE kind = 'retry') AS retries,
         count(*) FILTER (WHERE kind = 'fail') AS fails
  FROM ({_EVENTS_SQL}) GROUP BY task_id
)
SELECT CAST(row_number() OVER (ORDER BY retries + fails DESC, task_id) AS INTEGER) AS rank, task_id, reserves, retries, fails,
       task_id IN (SELECT id FROM embed_tasks) AS in_ledger
FROM c ORDER BY retries + fails DESC, task_id LIMIT 20
"""

WORKER_HOURLY_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS_SQL}) WHERE kind IN ('reserve', 'complete', 'fail', 'retry')),
w AS (
  SELECT e.*, CASE WHEN kind = 'reserve' THEN worker_id ELSE
    (SELECT arg_max_null(r.worker_id, r.seq) FROM e r WHERE r.task_id = e.task_id AND r.kind = 'reserve' AND r.seq < e.seq) END AS credited
  FROM e
)
SELECT credited AS worker_id, date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE kind = 'reserve') AS reserves, count(*) FILTER (WHERE kind = 'complete') AS completes,
       count(*) FILTER (WHERE kind = 'fail') AS fails, count(*) FILTER (WHERE kind = 'retry') AS retries
FROM w GROUP BY 1, 2
"""

ERROR_PATTERNS_SQL = f"""
WITH msgs AS (
  SELECT last_error AS msg, 1 AS l, 0 AS e FROM embed_tasks WHERE last_error IS NOT NULL
  UNION ALL
  SELECT error, 0, 1 FROM ({_EVENTS_SQL}) WHERE error IS NOT NULL
),
p AS (
  SELECT split_part(msg, chr(10), 1) AS first_line, l, e FROM msgs
)
SELECT regexp_replace(regexp_replace(regexp_replace(first_line, '[0-9a-f]{{8,}}', '<id>', 'g'), '[0-9]+', '#', 'g'), '^\\s+|\\s+$', '', 'g') AS pattern,
       sum(l) AS ledger_tasks, sum(e) AS events, min(first_line) AS example
FROM p GROUP BY 1
"""

HANDLER_TIMES_SQL = """
SELECT handler, count(*) AS tasks, count(started_at) AS started,
       avg(epoch_us(started_at - created_at) / 1e6) FILTER (WHERE started_at IS NOT NULL) AS mean_wait_s,
       count(*) FILTER (WHERE status = 'completed' AND started_at IS NOT NULL AND finished_at IS NOT NULL) AS completed,
       avg(epoch_us(finished_at - started_at) / 1e6) FILTER (WHERE status = 'completed' AND started_at IS NOT NULL AND finished_at IS NOT NULL) AS mean_run_s,
       max(epoch_us(finished_at - started_at) / 1e6) FILTER (WHERE status = 'completed' AND started_at IS NOT NULL AND finished_at IS NOT NULL) AS max_run_s
FROM embed_tasks GROUP BY handler
"""

HOURLY_BACKLOG_SQL = f"""
WITH ev AS ({_APPLIED_SQL}),
hours AS (SELECT TIMESTAMP '2026-09-01 00:00:00' + INTERVAL (h) HOUR AS hour FROM range(168) t(h)),
last AS (
  SELECT h.hour, e.task_id, arg_max(e.kind, e.seq) AS kind
  FROM hours h JOIN ev e ON e.ts < h.hour + INTERVAL 1 HOUR GROUP BY 1, 2
),
state AS (
  SELECT h.hour, t.id,
         CASE l.kind WHEN 'reserve' THEN 'reserved' WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed'
                     WHEN 'retry' THEN 'retry_scheduled' ELSE t.status END AS status
  FROM hours h CROSS JOIN embed_tasks t LEFT JOIN last l ON l.hour = h.hour AND l.task_id = t.id
)
SELECT hour, count(*) FILTER (WHERE status NOT IN ('completed', 'failed')) AS open_tasks,
       count(*) FILTER (WHERE status = 'reserved') AS reserved
FROM state GROUP BY hour
"""

CORPUS_TASK_FINDINGS_SQL = """
WITH t AS (
  SELECT id, status, CASE WHEN json_valid(payload_ref) AND json_type(payload_ref) = 'OBJECT'
                               AND json_type(payload_ref, '$.id') = 'VARCHAR'
                          THEN json_extract_string(payload_ref, '$.id') END AS pid
  FROM (SELECT id, status, CASE WHEN payload_ref <> '' AND json_valid(payload_ref) THEN payload_ref END AS payload_ref FROM embed_tasks)
)
SELECT c.id, c.task_id, t.status AS task_status,
       CASE WHEN c.task_id IS NULL THEN 'no_task_id'
            WHEN t.id IS NULL THEN 'task_missing'
            WHEN t.pid IS NULL OR t.pid <> c.id THEN 'payload_mismatch'
            WHEN t.status = 'completed' AND c.embedding IS NULL THEN 'completed_without_vector'
            WHEN c.embedding IS NOT NULL AND t.status <> 'completed' THEN 'vector_without_completion'
            ELSE 'ok' END AS finding
FROM corpus_rows c LEFT JOIN t ON t.id = c.task_id
"""

LOGGED_TASK_LOOKUP_SQL = """
SELECT k.task_id, t.id IS NOT NULL AS found, t.status, t.attempts, t.created_at
FROM (SELECT DISTINCT task_id FROM task_transitions) k LEFT JOIN embed_tasks t ON t.id = k.task_id
"""

CHILD_RANKS_SQL = """
SELECT id, parent_id, CAST(row_number() OVER (PARTITION BY parent_id ORDER BY created_at, id) AS INTEGER) AS rank
FROM embed_tasks WHERE parent_id IS NOT NULL
"""

OPEN_TASKS_SQL = """
SELECT row_number() OVER (ORDER BY created_at, id) AS pos, id, status, created_at
FROM embed_tasks WHERE status NOT IN ('completed', 'failed')
"""

COMPUTED_ROOTS_SQL = """
WITH RECURSIVE walk(id, root) AS (
  SELECT id, CASE WHEN parent_id IS NULL THEN id ELSE root_id END FROM embed_tasks
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM embed_tasks)
  UNION ALL
  SELECT t.id, w.root FROM embed_tasks t JOIN walk w ON t.parent_id = w.id
)
SELECT w.id, w.root AS root_id, t.root_id AS recorded_root, w.root IS DISTINCT FROM t.root_id AS differs
FROM walk w JOIN embed_tasks t ON t.id = w.id
"""

_PATHS_SQL = """
WITH RECURSIVE walk(id, depth, ancestors, path) AS (
  SELECT id, 0, []::VARCHAR[], [{'c': created_at, 'i': id}] FROM embed_tasks
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM embed_tasks)
  UNION ALL
  SELECT t.id, w.depth + 1, list_append(w.ancestors, t.parent_id), list_append(w.path, {'c': t.created_at, 'i': t.id})
  FROM embed_tasks t JOIN walk w ON t.parent_id = w.id
)
SELECT * FROM walk
"""

DESCENDANTS_PREORDER_SQL = f"""
WITH p AS ({_PATHS_SQL}),
pairs AS (
  SELECT unnest(ancestors) AS ancestor_id, id, depth, path FROM p
),
anc AS (SELECT id, depth AS adepth FROM p)
SELECT pairs.ancestor_id, pairs.id, CAST(pairs.depth - anc.adepth AS INTEGER) AS depth,
       CAST(row_number() OVER (PARTITION BY pairs.ancestor_id ORDER BY pairs.path) AS INTEGER) AS ord
FROM pairs JOIN anc ON anc.id = pairs.ancestor_id
"""

TREE_STATUS_SQL = f"""
WITH p AS ({_PATHS_SQL}),
pairs AS (SELECT unnest(p.ancestors) AS ancestor_id, t.status FROM p JOIN embed_tasks t ON t.id = p.id),
agg AS (
  SELECT ancestor_id AS id, count(*) AS n,
         count(*) FILTER (WHERE status = 'pending') AS pending, count(*) FILTER (WHERE status = 'reserved') AS reserved,
         count(*) FILTER (WHERE status = 'completed') AS completed, count(*) FILTER (WHERE status = 'failed') AS failed,
         count(*) FILTER (WHERE status = 'retry_scheduled') AS retry_scheduled,
         bool_and(status = 'completed') AS all_done
  FROM pairs GROUP BY 1
),
keys AS (SELECT id FROM embed_tasks UNION SELECT task_id FROM task_transitions)
SELECT k.id, t.id IS NOT NULL AS "exists", coalesce(t.status, 'missing') AS status,
       coalesce(a.n, 0) > 0 AS has_children, coalesce(a.n, 0) AS descendant_count,
       coalesce(a.pending, 0), coalesce(a.reserved, 0), coalesce(a.completed, 0), coalesce(a.failed, 0),
       coalesce(a.retry_scheduled, 0),
       t.id IS NOT NULL AND t.status = 'completed' AND coalesce(a.all_done, true) AS tree_completed
FROM keys k LEFT JOIN embed_tasks t ON t.id = k.id LEFT JOIN agg a ON a.id = k.id
"""

ORPHAN_SUBTREES_SQL = f"""
WITH p AS ({_PATHS_SQL}),
sizes AS (SELECT unnest(ancestors) AS id, count(*) AS n FROM p GROUP BY 1)
SELECT t.id, t.parent_id, t.root_id, coalesce(s.n, 0) AS descendant_count
FROM embed_tasks t LEFT JOIN sizes s ON s.id = t.id
WHERE t.parent_id IS NOT NULL AND t.parent_id NOT IN (SELECT id FROM embed_tasks)
"""
