"""Retrieval: text queries to ranked corpus items, extractive answers, reports.

A request is embedded as typed; its ``k`` defaults to 10 and a negative ``k``
means 0. Ranking is exact cosine search (:func:`corpusflow.operators.search.knn`);
text and time are joined on after the top k is cut, so only ``k`` rows per
query ever carry text. A request that cannot be embedded is ``INVALID``; one
with no hit is ``NO_RESULTS``. There is no score threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions import times as TM
from corpusflow.operators import embed as E
from corpusflow.operators import search as SR
from corpusflow.sources.store import RunFolder, checkpoint

DEFAULT_K = 10


def effective_k(col: str = "k", default: int = DEFAULT_K):
    return F.when(F.col(col).isNull(), F.lit(default)).when(F.col(col) < 0, F.lit(0)).otherwise(F.col(col))


def retrieve(
    queries: DataFrame,
    embedder,
    corpus: DataFrame,
    dim: int = S.DECLARED_DIM,
    default_k: int = DEFAULT_K,
) -> DataFrame:
    """Ranked hits per request: ``query_id, status, rank, id, text, created, score``.

    Requests without hits give one row with status ``INVALID`` or
    ``NO_RESULTS`` and nulls elsewhere.
    """
    asked = queries.select("query_id", "query", effective_k("k", default_k).alias("_k"))
    # Used by the search and by the empty-result branch: checkpointed once
    # rather than cached, so nothing stays pinned in executor memory.
    embedded = checkpoint(E.embed_queries(asked, embedder, dim).join(asked.select("query_id", "_k"), "query_id"))
    searchable = embedded.where((F.col("status") == "OK") & (F.col("_k") > 0))
    # Every request keeps its own k inside the scoring kernel.
    hits = SR.knn(corpus, searchable.select("query_id", "embedding", "_k"), dim=dim, k_col="_k")
    # Written, so that the corpus is scored once and Spark knows how few the hits are.
    hits = RunFolder(corpus.sparkSession, "retrieve").write(hits, "hits")
    docs = corpus.select("id", "text", "created").join(hits.select("id").distinct(), "id", "left_semi")
    ranked = hits.join(docs, "id").select(
        "query_id", F.lit("OK").alias("status"), F.col("rank").cast("int").alias("rank"), "id", "text", "created", "score"
    )
    answered = hits.select("query_id").distinct()
    empty = embedded.join(answered, "query_id", "left_anti").select(
        "query_id",
        F.when(F.col("status") == "INVALID", F.lit("INVALID")).otherwise(F.lit("NO_RESULTS")).alias("status"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("timestamp_ntz").alias("created"),
        F.lit(None).cast("double").alias("score"),
    )
    return ranked.unionByName(empty)


def answer(hits: DataFrame) -> DataFrame:
    """Extractive answer per request: the best hit's text and all hit ids in rank order."""
    ranked = F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct("rank", "id"))))
    best = F.max(F.when(F.col("rank") == 1, F.col("text")))
    grouped = hits.groupBy("query_id").agg(F.first("status").alias("status"), best.alias("_text"), ranked.alias("_hits"))
    ok = F.col("status") == "OK"
    return grouped.select(
        "query_id",
        "status",
        F.when(ok, F.col("_text")).alias("response"),
        F.when(ok, F.transform("_hits", lambda h: h["id"])).otherwise(F.array().cast("array<string>")).alias("used_source_ids"),
    )


def answer_with_items(hits: DataFrame, repository: str = S.CORPUS_REPOSITORY) -> DataFrame:
    """Extractive answer per request with its ranked source items, for callers that show them.

    Each item has the document's ``id``, ``text``, ``metadata`` (repository and
    ISO time) and ``score``; a request without hits has an empty list.
    """
    metadata = F.struct(F.lit(repository).alias("repository_id"), TM.iso_text("created").alias("created"))
    item = F.struct("rank", "id", "text", metadata.alias("metadata"), "score")
    ranked = F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(), item)))
    grouped = hits.groupBy("query_id").agg(F.first("status").alias("status"), ranked.alias("_hits"))
    return grouped.select(
        "query_id",
        "status",
        F.try_element_at("_hits", F.lit(1))["text"].alias("response"),
        F.transform("_hits", lambda h: F.struct(h["id"].alias("id"), h["text"].alias("text"), h["metadata"].alias("metadata"), h["score"].alias("score"))).alias("items"),
    )


def status_daily(answers: DataFrame, queries: DataFrame) -> DataFrame:
    """Requests per day of ``asked_at`` and outcome."""
    return (
        answers.join(queries.select("query_id", "asked_at"), "query_id")
        .groupBy(F.to_date("asked_at").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("queries"))
    )
