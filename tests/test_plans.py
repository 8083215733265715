"""The physical plans keep the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from corpusflow.operators import search as SR
from corpusflow.operators import tasks as TK
from corpusflow.plans import listing_jobs, search_jobs
from corpusflow.sources import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    p = plan(listing_jobs.tasks_created_since(spark, sf_small))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in p
    assert "ReadSchema: struct<id:string,created_at:timestamp_ntz>" in p


def test_single_vector_top_k_is_a_bounded_sort(spark, sf_small):
    p = plan(search_jobs.vector_topk(spark, sf_small))
    assert "TakeOrderedAndProject" in p and "Exchange hashpartitioning" not in p
    assert "ReadSchema: struct<id:string,embedding:array<float>>" in p


def test_exact_search_never_shuffles_the_corpus(spark, sf_small):
    corpus = read_table(spark, sf_small, "corpus_rows")
    queries = corpus.where(F.col("embedding").isNotNull() & (F.size("embedding") == 64)).select(
        F.monotonically_increasing_id().alias("query_id"), "embedding"
    ).limit(5)
    p = plan(SR.knn(corpus, queries, k=10))
    # The only exchange moves candidates by query, after the partial top-k.
    assert len(re.findall(r"Exchange hashpartitioning\(query_id", p)) == 1
    assert p.count("Exchange") == 1
    # Blocks of both sides meet on the executors; a broadcast would pass the driver.
    assert "CartesianProduct" in p and "Broadcast" not in p
    assert "WindowGroupLimit" in p


def test_task_state_is_partially_aggregated_before_its_shuffle(spark, sf_small):
    ledger, _ = TK.rebuild_state(read_table(spark, sf_small, "embed_tasks"), read_table(spark, sf_small, "task_transitions"))
    p = plan(ledger)
    assert re.search(r"partial_count\(|partial_max\(", p)


def test_per_request_k_keeps_the_group_limit(spark, sf_small):
    corpus = read_table(spark, sf_small, "corpus_rows")
    queries = corpus.where(F.col("embedding").isNotNull() & (F.size("embedding") == 64)).select(
        F.monotonically_increasing_id().alias("query_id"), "embedding", F.lit(3).alias("k")
    ).limit(5)
    assert "WindowGroupLimit" in plan(SR.knn(corpus, queries, dim=64, k_col="k"))
