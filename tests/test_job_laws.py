"""Laws the jobs promise, checked on the small tables: reruns, error bounds, round trips."""

import bisect
import json
import math

from pyspark.sql import functions as F

from corpusflow.operators import corpus as C
from corpusflow.operators import embed as E
from corpusflow.operators import ingest as G
from corpusflow.operators import tasks as TK
from corpusflow.plans import ingest_jobs, task_jobs
from corpusflow.plans.embed_jobs import lookup_embedder
from corpusflow.plans.params import INGEST_NOW, STORE_CONTENT_KEY
from corpusflow.sources import read_table


def test_ingest_rerun_turns_inserted_into_duplicate(spark, sf_small):
    corpus = read_table(spark, sf_small, "corpus_rows")
    subs = G.with_content_ids(G.distinct_submissions(read_table(spark, sf_small, "text_inputs")), STORE_CONTENT_KEY).cache()
    first, rows, work = G.ingest(subs, corpus, INGEST_NOW)
    first = {r.seq: r.outcome for r in first.collect()}
    grown = corpus.unionByName(rows)
    second = {r.seq: r.outcome for r in G.ingest(subs, grown, INGEST_NOW)[0].collect()}
    assert first.keys() == second.keys()
    assert all(second[s] == ("duplicate" if o == "inserted" else o) for s, o in first.items())
    assert rows.select("task_id").distinct().count() == rows.count() == work.count()
    assert rows.where(F.col("task_id").isNull()).count() == 0


def test_backfill_rerun_lists_only_failures(spark, sf_small):
    corpus = read_table(spark, sf_small, "corpus_rows")
    embedder = lookup_embedder(spark, sf_small)
    filled, first = E.backfill(corpus, embedder)
    first = {r.id: (r.outcome, r.reason) for r in first.collect()}
    _, second = E.backfill(filled, embedder)
    second = {r.id: (r.outcome, r.reason) for r in second.collect()}
    assert second == {k: v for k, v in first.items() if v[0] == "failed"}
    assert filled.count() == corpus.count()


def test_delete_rerun_deletes_nothing(spark, sf_small):
    corpus = read_table(spark, sf_small, "corpus_rows")
    tasks = read_table(spark, sf_small, "embed_tasks")
    keys = C.named_documents(tasks.where(F.col("status").isin("cancelled", "expired")))
    remaining, report = C.delete(corpus, keys)
    _, again = C.delete(remaining, keys)
    assert again.where("deleted").count() == 0
    assert remaining.count() == corpus.count() - report.where("deleted").count()


def test_approx_distinct_within_bounds(spark, sf_small):
    approx = {r.day: r.distinct_ids for r in ingest_jobs.approx_distinct_texts(spark, sf_small).collect()}
    subs = ingest_jobs._submissions(spark, sf_small).where(F.col("text").isNotNull())
    exact = {r.day: r.n for r in subs.groupBy(F.to_date("received_at").alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    exact[None] = subs.select("id").distinct().count()
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_latency_quantiles_within_rank_bound(spark, sf_small):
    got = {r.handler: r for r in task_jobs.task_latency_quantiles(spark, sf_small).collect()}
    tasks = read_table(spark, sf_small, "embed_tasks").where(
        (F.col("status") == "completed") & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    )
    runs = {}
    for r in tasks.select("handler", "started_at", "finished_at").collect():
        runs.setdefault(r.handler, []).append((r.finished_at - r.started_at).total_seconds())
    for h, vals in runs.items():
        vals.sort()
        n = len(vals)
        assert got[h].n == n
        for q, v in [(0.5, got[h].p50), (0.9, got[h].p90), (0.99, got[h].p99)]:
            lo, hi = bisect.bisect_left(vals, v - 1e-9), bisect.bisect_right(vals, v + 1e-9)
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in range(lo, hi + 1)), (h, q)


def test_payload_json_parses_back_to_the_same_object(spark, sf_small):
    for r in task_jobs.TK.payloads(read_table(spark, sf_small, "embed_tasks")).join(
        read_table(spark, sf_small, "embed_tasks").select("id", "payload_ref"), "id"
    ).collect():
        if r.payload_status == "ok":
            assert json.loads(r.payload_json) == json.loads(r.payload_ref)
            assert all(ord(ch) < 128 for ch in r.payload_json)


def test_hot_texts_shares(spark, sf_small):
    rows = ingest_jobs.hot_texts_topk(spark, sf_small).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 20
    counts = [r.submissions for r in rows]
    assert counts == sorted(counts, reverse=True)
    total = ingest_jobs._submissions(spark, sf_small).where(F.col("text").isNotNull()).count()
    assert all(math.isclose(r.share, r.submissions / total) for r in rows)


def test_corpus_sql_takes_the_statement_from_the_session(spark, sf_small):
    from corpusflow.plans import corpus_jobs

    assert corpus_jobs.corpus_sql(spark, sf_small).count() > 0
    spark.conf.set(corpus_jobs.CORPUS_SQL_SETTING, "SELECT count(*) AS n FROM corpus WHERE embedding IS NULL")
    try:
        n = corpus_jobs.corpus_sql(spark, sf_small).collect()[0].n
    finally:
        spark.conf.unset(corpus_jobs.CORPUS_SQL_SETTING)
    assert n == read_table(spark, sf_small, "corpus_rows").where(F.col("embedding").isNull()).count()


def test_command_line_runs_a_job(spark, sf_tiny, tmp_path):
    from corpusflow.__main__ import main
    from corpusflow.plans.catalog import JOBS

    assert {"ingest_texts", "knn_join", "rebuild_task_state", "stream_task_state", "unpublished_work"} <= set(JOBS)
    out = str(tmp_path / "result")
    main(["task_backlog", sf_tiny, out])
    assert spark.read.parquet(out).count() == task_jobs.task_backlog(spark, sf_tiny).count()
