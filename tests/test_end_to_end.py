import datetime as dt

from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.operators import embed as E
from corpusflow.operators import ingest as G
from corpusflow.operators import retrieve as R

KEY = bytes(range(32))
NOW = dt.datetime(2026, 9, 8)


def test_ingest_embed_search_answer(spark):
    corpus = spark.createDataFrame([], S.CORPUS)
    texts = spark.createDataFrame([(1, "alpha document", NOW), (2, "beta document", NOW), (3, "Alpha  Document", NOW)], S.TEXT_INPUTS)
    subs = G.with_content_ids(G.distinct_submissions(texts), KEY)
    outcomes, rows, work = G.ingest(subs, corpus, NOW)
    assert sorted(r.outcome for r in outcomes.collect()) == ["duplicate", "inserted", "inserted"]
    assert rows.where(F.col("embedding").isNull()).count() == 2 and work.count() == 2
    embedder = E.LookupEmbedder(
        spark.createDataFrame(
            [("alpha document", [1.0, 0.0, 0.0]), ("beta document", [0.0, 1.0, 0.0]), ("alpha query", [0.9, 0.1, 0.0])], S.EMBEDDER_VECTORS
        )
    )
    filled, backfill = E.backfill(rows, embedder, dim=3)
    assert sorted(r.outcome for r in backfill.collect()) == ["embedded", "embedded"]
    again, rerun = E.backfill(filled, embedder, dim=3)
    assert rerun.count() == 0
    queries = spark.createDataFrame(
        [(1, "alpha query", None, NOW), (2, "unknown", 5, NOW), (3, "alpha query", 0, NOW)], S.QUERY_TEXTS
    )
    hits = R.retrieve(queries, embedder, filled, dim=3)
    got = sorted((r.query_id, r.status, r.rank, r.text) for r in hits.collect())
    assert got == [(1, "OK", 1, "alpha document"), (1, "OK", 2, "beta document"), (2, "INVALID", None, None), (3, "NO_RESULTS", None, None)]
    answers = {r.query_id: r for r in R.answer(hits).collect()}
    assert answers[1].response == "alpha document" and len(answers[1].used_source_ids) == 2
    assert answers[2].used_source_ids == [] and answers[3].status == "NO_RESULTS"


def test_batch_embedder_backfills(spark):
    def make_length_embedder():
        """A toy model for the test: the vector is (length, vowels, 1)."""

        def embed(texts):
            return [[float(len(t)), float(sum(ch in "aeiou" for ch in t)), 1.0] if t != "fail" else None for t in texts]

        return embed

    corpus = spark.createDataFrame(
        [("a", "alpha", NOW, None, "t1"), ("b", "fail", NOW, None, "t2"), ("c", "x", NOW, [0.0, 0.0, 1.0], "t3")], S.CORPUS
    )
    filled, outcomes = E.backfill(corpus, E.BatchEmbedder(make_length_embedder), dim=3)
    got = {r.id: (r.outcome, r.reason) for r in outcomes.collect()}
    assert got == {"a": ("embedded", None), "b": ("failed", "no_vector")}
    vecs = {r.id: r.embedding for r in filled.collect()}
    assert vecs["a"] == [5.0, 2.0, 1.0] and vecs["b"] is None and vecs["c"] == [0.0, 0.0, 1.0]
    wrong = E.embed_missing(corpus, E.BatchEmbedder(make_length_embedder), dim=2).collect()
    assert {r.id: r.error for r in wrong} == {"a": "wrong_size", "b": "no_vector"}


def test_strict_batch_embedder_fails_the_job(spark):
    import pytest

    def make_broken():
        def embed(texts):
            raise RuntimeError("model unavailable")

        return embed

    corpus = spark.createDataFrame([("a", "alpha", NOW, None, "t1")], S.CORPUS)
    lenient = E.embed_missing(corpus, E.BatchEmbedder(make_broken), dim=3).collect()
    assert [(r.id, r.error) for r in lenient] == [("a", "no_vector")]
    with pytest.raises(Exception, match="model unavailable"):
        E.embed_missing(corpus, E.BatchEmbedder(make_broken, strict=True), dim=3).collect()


def test_text_retrieval_orders_by_similarity(spark):
    corpus = spark.createDataFrame(
        [("01", "one", NOW, [1.0, 0.0, 0.0], None), ("02", "two", NOW, [0.0, 1.0, 0.0], None)], S.CORPUS
    )
    embedder = E.LookupEmbedder(spark.createDataFrame([("needle", [1.0, 0.0, 0.0])], S.EMBEDDER_VECTORS))
    queries = spark.createDataFrame([(7, "needle", 2, NOW)], S.QUERY_TEXTS)
    hits = sorted((r.rank, r.id, r.score) for r in R.retrieve(queries, embedder, corpus, dim=3).collect())
    assert hits == [(1, "01", 1.0), (2, "02", 0.0)]
