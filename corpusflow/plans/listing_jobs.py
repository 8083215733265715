"""Listing jobs: projections, predicates, sorted pages over the corpus, ledger and requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import query as Q
from corpusflow.operators.scan import with_position
from corpusflow.sources import read_table
from corpusflow.functions import times as TM

# Worker compared against by the inequality listings.
WORKER = "embed-w07"


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embed_tasks")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus columns text and id, in that order (the unknown name ``score`` is dropped)."""
    return Q.project(read_table(spark, tables_dir, "corpus_rows"), ["text", "id", "score"])


def failed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks whose status is exactly ``failed``."""
    return _tasks(spark, tables_dir).where(Q.eq("status", "failed")).select("id", "status")


def tasks_of_other_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks held by a worker other than WORKER; null workers are unknown and not selected."""
    return _tasks(spark, tables_dir).where(Q.ne("worker_id", WORKER)).select("id", "worker_id")


def tasks_reserved_more_than_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks with more than one reservation."""
    return _tasks(spark, tables_dir).where(Q.gt("attempts", 1)).select("id", "attempts")


def tasks_created_since(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2026, 8, 1)) -> DataFrame:
    """Tasks created at or after ``since``."""
    return _tasks(spark, tables_dir).where(F.col("created_at") >= TM.ntz_literal(since)).select("id", "created_at")


def tasks_finished_before(spark: SparkSession, tables_dir: str, before: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Tasks finished before ``before``; unfinished tasks are not selected."""
    return _tasks(spark, tables_dir).where(F.col("finished_at") < TM.ntz_literal(before)).select("id", "finished_at")


def tasks_never_reserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks with no reservation."""
    return _tasks(spark, tables_dir).where(Q.lte("attempts", 0)).select("id", "attempts")


def tasks_waiting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks pending or scheduled for retry (membership in a literal list)."""
    return _tasks(spark, tables_dir).where(Q.is_in("status", ["pending", "retry_scheduled"])).select("id", "status")


def completed_after_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed tasks that needed more than one reservation."""
    cond = Q.both(Q.eq("status", "completed"), Q.gt("attempts", 1))
    return _tasks(spark, tables_dir).where(cond).select("id", "status", "attempts")


def chunk_tasks_or_many_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk-embedding tasks, or tasks reserved at least three times (each once)."""
    cond = Q.either(Q.eq("handler", "embed_chunk"), Q.gte("attempts", 3))
    return _tasks(spark, tables_dir).where(cond).select("id", "handler", "attempts")


def tasks_not_of_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks for which "held by WORKER" is false; unknown stays unselected."""
    return _tasks(spark, tables_dir).where(Q.negate(Q.eq("worker_id", WORKER))).select("id", "worker_id")


def find_failing_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 2 (rows 21-70) of failing or retrying tasks by attempts desc, created_at, id."""
    return Q.find(
        _tasks(spark, tables_dir),
        where=Q.is_in("status", ["failed", "retry_scheduled"]),
        order_by=["-attempts", "created_at", "id"],
        offset=20,
        limit=50,
        select=["id", "attempts", "created_at", "status"],
        position="pos",
    ).select(F.col("pos").cast("int").alias("pos"), "id", "attempts", "created_at", "status")


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus by task_id (nulls last), created descending, id; with positions."""
    corpus = read_table(spark, tables_dir, "corpus_rows").select("id", "task_id", "created")
    keys = Q.sort_keys(["task_id", "-created", "id"])
    return with_position(corpus, keys, "pos").select("pos", "id", "task_id", "created")


def limit_documents(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` ledger tasks in creation order."""
    return Q.find(
        _tasks(spark, tables_dir), order_by=["created_at", "id"], limit=n, select=["id", "created_at"], position="pos"
    ).select(F.col("pos").cast("int").alias("pos"), "id", "created_at")


def paginate_requests(spark: SparkSession, tables_dir: str, page: int = 3, size: int = 25) -> DataFrame:
    """Page ``page`` of ``size`` requests in time order; positions count from the first request."""
    skip = (page - 1) * size
    out = Q.find(
        read_table(spark, tables_dir, "query_texts"),
        order_by=["asked_at", "query_id"],
        offset=skip,
        limit=size,
        select=["query_id", "asked_at"],
        tie_break="query_id",
        position="pos",
    )
    return out.select((F.col("pos") + F.lit(skip)).cast("int").alias("pos"), "query_id", "asked_at")


# Reference SQL (DuckDB, tables registered as views under their names).

FAILED_TASKS_SQL = "SELECT id, status FROM embed_tasks WHERE status = 'failed'"
TASKS_OF_OTHER_WORKERS_SQL = "SELECT id, worker_id FROM embed_tasks WHERE worker_id <> 'embed-w07'"
TASKS_RESERVED_MORE_THAN_ONCE_SQL = "SELECT id, attempts FROM embed_tasks WHERE attempts > 1"
TASKS_CREATED_SINCE_SQL = "SELECT id, created_at FROM embed_tasks WHERE created_at >= TIMESTAMP '2026-08-01 00:00:00'"
TASKS_FINISHED_BEFORE_SQL = "SELECT id, finished_at FROM embed_tasks WHERE finished_at < TIMESTAMP '2026-04-01 00:00:00'"
TASKS_NEVER_RESERVED_SQL = "SELECT id, attempts FROM embed_tasks WHERE attempts <= 0"
TASKS_WAITING_SQL = "SELECT id, status FROM embed_tasks WHERE status IN ('pending', 'retry_scheduled')"
COMPLETED_AFTER_RETRIES_SQL = "SELECT id, status, attempts FROM embed_tasks WHERE status = 'completed' AND attempts > 1"
CHUNK_TASKS_OR_MANY_ATTEMPTS_SQL = "SELECT id, handler, attempts FROM embed_tasks WHERE handler = 'embed_chunk' OR attempts >= 3"
TASKS_NOT_OF_WORKER_SQL = "SELECT id, worker_id FROM embed_tasks WHERE NOT (worker_id = 'embed-w07')"
TEXT_AND_ID_SQL = "SELECT text, id FROM corpus_rows"

FAILING_TASKS_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY attempts DESC NULLS LAST, created_at ASC NULLS LAST, id ASC) AS INTEGER) AS pos,
       id, attempts, created_at, status
FROM (
  SELECT * FROM embed_tasks WHERE status IN ('failed', 'retry_scheduled')
  ORDER BY attempts DESC NULLS LAST, created_at ASC NULLS LAST, id ASC
  LIMIT 50 OFFSET 20
)
"""

CORPUS_IN_TASK_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY task_id ASC NULLS LAST, created DESC NULLS LAST, id ASC) AS pos, id, task_id, created
FROM corpus_rows
"""

FIRST_TASKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS pos, id, created_at
FROM (SELECT id, created_at FROM embed_tasks ORDER BY created_at, id LIMIT 100)
"""

THIRD_PAGE_OF_REQUESTS_SQL = """
SELECT CAST(pos AS INTEGER) AS pos, query_id, asked_at
FROM (SELECT row_number() OVER (ORDER BY asked_at, query_id) AS pos, query_id, asked_at FROM query_texts)
WHERE pos BETWEEN 51 AND 75
"""
