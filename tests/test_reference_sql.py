"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import Row

from corpusflow.plans import corpus_jobs as CJ
from corpusflow.plans import embed_jobs as EJ
from corpusflow.plans import envelope_jobs as VJ
from corpusflow.plans import listing_jobs as LJ
from corpusflow.plans import retrieve_jobs as RJ
from corpusflow.plans import search_jobs as SJ
from corpusflow.plans import stream_jobs as STJ
from corpusflow.plans import task_jobs as TJ
from corpusflow.schema import TABLES

PAIRS = [
    (CJ.scan_corpus, CJ.CORPUS_SCAN_SQL),
    (CJ.bulk_get, CJ.LOOKUP_PATCHED_IDS_SQL),
    (CJ.bulk_delete, CJ.DELETE_CANCELLED_REPORT_SQL),
    (CJ.apply_patches, CJ.PATCHED_CORPUS_SQL),
    (CJ.conform_corpus, CJ.CONFORMED_CORPUS_SQL),
    (CJ.load_corpus_checked, CJ.CHECKED_CORPUS_SQL),
    (CJ.coerce_columns, CJ.COERCED_PATCH_IDS_SQL),
    (CJ.validate_embeddings, CJ.EMBEDDING_CHECKS_SQL),
    (LJ.project_columns, LJ.TEXT_AND_ID_SQL),
    (LJ.failed_tasks, LJ.FAILED_TASKS_SQL),
    (LJ.tasks_of_other_workers, LJ.TASKS_OF_OTHER_WORKERS_SQL),
    (LJ.tasks_reserved_more_than_once, LJ.TASKS_RESERVED_MORE_THAN_ONCE_SQL),
    (LJ.tasks_created_since, LJ.TASKS_CREATED_SINCE_SQL),
    (LJ.tasks_finished_before, LJ.TASKS_FINISHED_BEFORE_SQL),
    (LJ.tasks_never_reserved, LJ.TASKS_NEVER_RESERVED_SQL),
    (LJ.tasks_waiting, LJ.TASKS_WAITING_SQL),
    (LJ.completed_after_retries, LJ.COMPLETED_AFTER_RETRIES_SQL),
    (LJ.chunk_tasks_or_many_attempts, LJ.CHUNK_TASKS_OR_MANY_ATTEMPTS_SQL),
    (LJ.tasks_not_of_worker, LJ.TASKS_NOT_OF_WORKER_SQL),
    (LJ.find_failing_tasks, LJ.FAILING_TASKS_PAGE_SQL),
    (LJ.order_documents, LJ.CORPUS_IN_TASK_ORDER_SQL),
    (LJ.limit_documents, LJ.FIRST_TASKS_SQL),
    (LJ.paginate_requests, LJ.THIRD_PAGE_OF_REQUESTS_SQL),
]


def extra_pairs():
    out = []
    for module, job, name in [
        (EJ, "embed_texts", "MISSING_VECTOR_EMBEDDINGS_SQL"),
        (EJ, "fill_missing_embeddings", "FILLED_FROM_PATCHES_SQL"),
        (EJ, "embed_backfill", "BACKFILL_OUTCOMES_SQL"),
        (EJ, "embed_queries", "REQUEST_EMBEDDINGS_SQL"),
        (EJ, "embedding_coverage", "DAILY_COVERAGE_SQL"),
        (RJ, "retrieve_hits", "RANKED_HITS_SQL"),
        (RJ, "answer_queries", "EXTRACTIVE_ANSWERS_SQL"),
        (RJ, "answers_with_items", "ANSWERS_WITH_ITEMS_SQL"),
        (RJ, "retrieval_status_daily", "DAILY_REQUEST_STATUS_SQL"),
        (SJ, "vector_topk", "TOP10_ALL_ONES_SQL"),
        (SJ, "vector_topk_untyped", "TOP10_ALL_ONES_48_SQL"),
        (SJ, "vector_topk_filtered", "TOP10_ALL_ONES_SINCE_AUGUST_SQL"),
        (SJ, "knn_join", "TOP10_PER_REQUEST_SQL"),
        (SJ, "near_duplicate_vectors", "NEAR_DUPLICATE_PAIRS_SQL"),
        (VJ, "decode_envelopes", "DECODED_MESSAGES_SQL"),
        (VJ, "due_envelopes", "DUE_PER_TASK_SQL"),
        (VJ, "envelope_latest_per_task", "LATEST_MESSAGE_PER_TASK_SQL"),
        (VJ, "envelope_ledger_reconcile", "LEDGER_STREAM_FINDINGS_SQL"),
        (VJ, "unpublished_work", "UNPUBLISHED_WORK_SQL"),
        (STJ, "stream_envelope_decode", "STREAM_DECODED_MESSAGES_SQL"),
        (STJ, "stream_task_state", "STREAMED_TASK_STATE_SQL"),
        (TJ, "transition_log_checks", "EVENT_VERDICTS_SQL"),
        (TJ, "retry_hotspots", "RETRY_HOTSPOTS_SQL"),
        (TJ, "rebuild_task_state", "CURRENT_LEDGER_SQL"),
        (TJ, "stuck_reservations", "STUCK_RESERVATIONS_SQL"),
        (TJ, "worker_throughput", "WORKER_HOURLY_SQL"),
        (TJ, "error_message_summary", "ERROR_PATTERNS_SQL"),
        (TJ, "task_wait_run_times", "HANDLER_TIMES_SQL"),
        (TJ, "backlog_by_hour", "HOURLY_BACKLOG_SQL"),
        (TJ, "corpus_ledger_reconcile", "CORPUS_TASK_FINDINGS_SQL"),
        (TJ, "task_roots", "COMPUTED_ROOTS_SQL"),
        (TJ, "task_lookup", "LOGGED_TASK_LOOKUP_SQL"),
        (TJ, "task_children", "CHILD_RANKS_SQL"),
        (TJ, "task_backlog", "OPEN_TASKS_SQL"),
        (TJ, "task_descendants", "DESCENDANTS_PREORDER_SQL"),
        (TJ, "task_status_report", "TREE_STATUS_SQL"),
        (TJ, "orphan_tasks", "ORPHAN_SUBTREES_SQL"),
    ]:
        sql = getattr(module, name, None)
        if sql is not None:
            out.append((getattr(module, job), sql))
    return out


ALL = PAIRS + extra_pairs()


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", ALL, ids=[j.__name__ for j, _ in ALL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    got = sorted((norm(tuple(r)) for r in job(spark, tables_dir).collect()), key=repr)
    want = sorted((norm(tuple(r)) for r in duck(tables_dir, sql)), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w
