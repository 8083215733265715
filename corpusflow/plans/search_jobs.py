"""Vector search jobs: exact top-k, query tables, the IVF index and its recall."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions import times as TM
from corpusflow.functions import vectors as V
from corpusflow.operators import corpus as C
from corpusflow.operators import embed as E
from corpusflow.operators import search as SR
from corpusflow.operators import vector_index as VI
from corpusflow.operators.ingest import with_content_ids
from corpusflow.plans.embed_jobs import lookup_embedder
from corpusflow.plans.params import content_key
from corpusflow.sources import RunFolder, read_table

#: Cells that a query probes, whatever the size of the index.
PROBES = 8


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_rows")


def vector_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 against the all-ones vector of the declared size."""
    return SR.topk(_corpus(spark, tables_dir), [1.0] * S.DECLARED_DIM, k=10)


def vector_topk_untyped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 with no declared size: the all-ones query of 48 elements ranks only 48-element vectors."""
    return SR.topk(_corpus(spark, tables_dir), [1.0] * 48, k=10, dim=None)


def vector_topk_filtered(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2026, 8, 1)) -> DataFrame:
    """Top 10 among documents created since ``since``; the filter runs before ranking."""
    where = F.col("created") >= TM.ntz_literal(since)
    return SR.topk(_corpus(spark, tables_dir), [1.0] * S.DECLARED_DIM, k=10, where=where)


def query_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests the embedder serves with a vector of the declared size that is not all zero."""
    emb = E.embed_queries(read_table(spark, tables_dir, "query_texts"), lookup_embedder(spark, tables_dir))
    nonzero = F.exists("embedding", lambda x: x != F.lit(0.0))
    return emb.where(
        F.col("embedding").isNotNull() & (F.size("embedding") == S.DECLARED_DIM) & F.coalesce(nonzero, F.lit(False))
    ).select("query_id", "embedding")


def knn_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top 10 for every request vector."""
    return SR.knn(_corpus(spark, tables_dir), query_vectors(spark, tables_dir), k=10)


def ann_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells for every searchable vector, written partitioned by cell, with the centroid table."""
    out = RunFolder(spark, "ann_index_build")
    assignments, centroids = SR.build_ivf(_corpus(spark, tables_dir))
    index = out.write(assignments.repartitionByRange("cell", "id"), "index", partition_by=["cell"])
    centroids = out.write(centroids, "centroids")
    return index.select("id", "cell").join(F.broadcast(centroids), "cell").select("id", "cell", "centroid")


def ann_search(spark: SparkSession, tables_dir: str, n_probe: int = PROBES, index: str | None = None) -> DataFrame:
    """Approximate top 10 per request vector from the nearest cells of a saved index.

    ``index`` is the path of an index version; without one, the corpus is indexed first.
    """
    saved = index or VI.create(RunFolder(spark, "ann_search"), _corpus(spark, tables_dir))
    return SR.ivf_search(*VI.read(spark, saved), query_vectors(spark, tables_dir), k=10, n_probe=n_probe)


def refresh_search_index(spark: SparkSession, tables_dir: str, n_probe: int = PROBES, index: str | None = None) -> DataFrame:
    """Patch the corpus, bring its saved index up to date and answer every request from it.

    Only documents whose vector a patch names are indexed anew. ``index`` is the
    saved index of the corpus before the patches; without one it is made first.
    """
    out = RunFolder(spark, "refresh_search_index")
    corpus = _corpus(spark, tables_dir)
    saved = index or VI.create(out, corpus)
    checked = out.write(C.check_patches(corpus, read_table(spark, tables_dir, "corpus_patches")), "patches_checked")
    patched = out.write(C.merge_patches(corpus, checked), "corpus")
    changed = C.patched_ids(checked, "embedding")
    saved = VI.update(out, saved, patched.join(changed, "id", "left_semi"), "index_patched")
    return SR.ivf_search(*VI.read(spark, saved), query_vectors(spark, tables_dir), k=10, n_probe=n_probe)


def ann_recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall at 10 of the IVF search against exact search, with both timings."""
    out = RunFolder(spark, "ann_recall_at_k")
    index, centroids = VI.read(spark, VI.create(out, _corpus(spark, tables_dir)))
    queries = out.write(query_vectors(spark, tables_dir), "queries")
    cells = centroids.count()
    n_probe = min(cells, PROBES)
    t0 = time.perf_counter()
    exact = out.write(SR.knn(_corpus(spark, tables_dir), queries, k=10), "exact")
    t1 = time.perf_counter()
    approx = out.write(SR.ivf_search(index, centroids, queries, k=10, n_probe=n_probe), "approx")
    t2 = time.perf_counter()
    return SR.recall_at_k(approx, exact).select(
        "queries",
        F.lit(10).alias("k"),
        F.lit(cells).alias("cells"),
        F.lit(n_probe).alias("n_probe"),
        F.col("recall").alias("recall_at_k"),
        F.lit(t1 - t0).alias("exact_seconds"),
        F.lit(t2 - t1).alias("approx_seconds"),
    )


def known_item_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request that is itself a stored text, the rank of that document in the whole corpus.

    Missing vectors are embedded first. Score and rank are null when the request
    or the document has no searchable vector.
    """
    out = RunFolder(spark, "known_item_ranks")
    embedder = lookup_embedder(spark, tables_dir)
    corpus, _ = E.backfill(_corpus(spark, tables_dir), embedder)
    corpus = out.write(corpus.select("id", F.when(V.searchable("embedding", S.DECLARED_DIM), F.col("embedding")).alias("embedding")), "vectors")
    asked = read_table(spark, tables_dir, "query_texts").where(F.col("query").isNotNull())
    names = with_content_ids(asked.select("query_id", "query"), content_key(spark), "query", "doc_id").select("query_id", "doc_id")
    vectors = E.embed_queries(asked, embedder).select("query_id", F.when(V.searchable("embedding", S.DECLARED_DIM), F.col("embedding")).alias("embedding"))
    documents = corpus.select(F.col("id").alias("doc_id"), F.col("embedding").alias("_document"))
    known = names.join(vectors, "query_id").join(documents, "doc_id")
    known = out.write(known.select("query_id", "doc_id", "embedding", V.cosine("embedding", "_document").alias("score")), "known_items")
    higher = SR.higher_scores(corpus, known.where(F.col("score").isNotNull()))
    return known.join(higher, "query_id", "left").select(
        "query_id", "doc_id", "score", F.when(F.col("score").isNotNull(), F.coalesce("higher", F.lit(0)) + 1).alias("rank")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str, threshold: float = 0.999) -> DataFrame:
    """Pairs of stored documents whose vectors have cosine similarity of at least 0.999."""
    return SR.near_duplicates(_corpus(spark, tables_dir), threshold)


# Reference SQL (DuckDB, tables registered as views under their names).

_COSINE = """
CASE WHEN sqrt(list_dot_product(v::DOUBLE[], v::DOUBLE[])) * sqrt(list_dot_product(q::DOUBLE[], q::DOUBLE[])) = 0 THEN NULL
     ELSE list_dot_product(v::DOUBLE[], q::DOUBLE[])
          / (sqrt(list_dot_product(v::DOUBLE[], v::DOUBLE[])) * sqrt(list_dot_product(q::DOUBLE[], q::DOUBLE[]))) END
"""


def _topk_sql(dim: int, where: str = "TRUE") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS rank, id, score
FROM (
  SELECT id, {_COSINE.replace('q::', f'list_resize([1.0], {dim}, 1.0)::')} AS score
  FROM (SELECT id, embedding AS v FROM corpus_rows
        WHERE embedding IS NOT NULL AND len(embedding) = {dim} AND list_count(embedding) = {dim} AND {where})
  ORDER BY score DESC NULLS LAST, id LIMIT 10
)
"""


TOP10_ALL_ONES_SQL = _topk_sql(64)
TOP10_ALL_ONES_48_SQL = _topk_sql(48)
TOP10_ALL_ONES_SINCE_AUGUST_SQL = _topk_sql(64, "created >= TIMESTAMP '2026-08-01 00:00:00'")

TOP10_PER_REQUEST_SQL = f"""
WITH ev AS (SELECT text, any_value(embedding) AS embedding FROM embedder_vectors GROUP BY text),
qv AS (
  SELECT q.query_id, ev.embedding AS q FROM query_texts q JOIN ev ON ev.text = q.query
  WHERE len(ev.embedding) = 64 AND list_bool_or(list_transform(ev.embedding, lambda x: x <> 0))
),
cv AS (SELECT id, embedding AS v FROM corpus_rows WHERE len(embedding) = 64 AND list_count(embedding) = 64),
scored AS (SELECT query_id, id, {_COSINE} AS score FROM qv, cv)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC NULLS LAST, id) AS rank FROM scored
) WHERE rank <= 10
"""

NEAR_DUPLICATE_PAIRS_SQL = """
WITH v AS (
  SELECT id, embedding::DOUBLE[] AS e, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS n
  FROM corpus_rows
  WHERE len(embedding) = 64 AND list_count(embedding) = 64 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
)
SELECT a.id AS id_a, b.id AS id_b, list_dot_product(a.e, b.e) / (a.n * b.n) AS score
FROM v a JOIN v b ON a.id < b.id
WHERE list_dot_product(a.e, b.e) / (a.n * b.n) >= 0.999
"""
