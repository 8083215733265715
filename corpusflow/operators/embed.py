"""Embedding: pluggable embedders, backfill of missing vectors, coverage reports.

An embedder turns a text column into a vector column. Two kinds are offered:

* :class:`LookupEmbedder` answers from a table of ``(text, embedding)`` pairs by
  exact, byte-for-byte text match. It is a join, so it runs entirely in the
  JVM and scales like any other join.
* :class:`BatchEmbedder` calls a user function on batches of texts inside
  ``mapInPandas``; the model is created once per Python worker, not per row.

Only rows still without a vector are embedded, and vectors are written once,
so re-running a backfill never re-embeds a stored vector.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow import schema as S
from corpusflow.functions import vectors as V
from corpusflow.operators import corpus as C
from corpusflow.session import ship_package
from corpusflow.sources.store import checkpoint


class LookupEmbedder:
    """Embeds a text with the vector stored for exactly that text (no canonicalising).

    ``vectors`` has columns ``text`` and ``embedding``; rows equal in text are
    copies, so they are collapsed before the join. A null stored vector means
    the embedder failed on that text.
    """

    def __init__(self, vectors: DataFrame):
        self.table = vectors.where(F.col("text").isNotNull()).groupBy(F.col("text").alias("_etext")).agg(
            F.first("embedding", ignorenulls=True).alias("_vec"), F.lit(True).alias("_known")
        )

    def embed(self, df: DataFrame, text_col: str, out: str = "embedding") -> DataFrame:
        """Add ``out`` (the raw vector or null) and ``_known`` (a row matched)."""
        joined = df.join(self.table, F.col(text_col) == F.col("_etext"), "left").drop("_etext")
        return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))).withColumnRenamed("_vec", out)


class BatchEmbedder:
    """Embeds with a user function called on batches of texts in Python workers.

    ``factory`` returns the function ``texts -> vectors`` (a vector or None per
    text); it runs once per worker batch iterator, so a model is loaded once
    per task rather than once per row. A batch whose call raises gives no
    vectors (each text is then reported as failed); with ``strict=True`` the
    error fails the job instead.
    """

    def __init__(
        self, factory: Callable[[], Callable[[Sequence[str]], Sequence[Sequence[float] | None]]], strict: bool = False
    ):
        self.factory = factory
        self.strict = strict

    def embed(self, df: DataFrame, text_col: str, out: str = "embedding") -> DataFrame:
        factory = self.factory
        strict = self.strict
        ship_package(df.sparkSession)
        schema = T.StructType(
            df.schema.fields + [T.StructField(out, S.VECTOR), T.StructField("_known", T.BooleanType())]
        )

        def run(batches):
            fn = factory()
            for pdf in batches:
                texts = pdf[text_col].tolist()
                vecs = [None] * len(texts)
                todo = [i for i, t in enumerate(texts) if t is not None]
                if todo:
                    try:
                        got = list(fn([texts[i] for i in todo]))
                    except Exception:
                        if strict:
                            raise
                        got = [None] * len(todo)
                    for i, v in zip(todo, got):
                        vecs[i] = None if v is None else [float(x) for x in v]
                pdf = pdf.copy()
                pdf[out] = vecs
                pdf["_known"] = [t is not None for t in texts]
                yield pdf

        return df.mapInPandas(run, schema)


def embed_column(df: DataFrame, embedder, text_col: str, dim: int, out: str = "embedding", error: str = "error") -> DataFrame:
    """Embed ``text_col``; keep a vector only when it has ``dim`` elements.

    ``error`` is null on success, ``no_vector`` when the embedder has nothing
    (or failed), ``wrong_size`` when the vector has another length.
    """
    raw = embedder.embed(df, text_col, "_raw")
    err = (
        F.when(~F.col("_known") | F.col("_raw").isNull(), F.lit("no_vector"))
        .when(F.size("_raw") != F.lit(dim), F.lit("wrong_size"))
    )
    return (
        raw.withColumn(error, err)
        .withColumn(out, F.when(F.col(error).isNull(), F.col("_raw")).cast(S.VECTOR))
        .drop("_raw", "_known")
    )


def embed_missing(corpus: DataFrame, embedder, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Embed the stored original text of every row without a vector: ``id``, ``embedding``, ``error``."""
    todo = corpus.where(F.col("embedding").isNull()).select("id", "text")
    return embed_column(todo, embedder, "text", dim, out="embedding").select("id", "embedding", "error")


def supplied_vectors(patches: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Per trimmed, lower-cased id: the vector of its largest-seq patch naming a well-formed embedding."""
    ok = F.array_contains("fields", "embedding") & V.well_formed("embedding", dim)
    return (
        patches.select(F.lower(F.trim("id")).alias("id"), F.when(ok, F.struct("seq", "embedding")).alias("_p"))
        .groupBy("id")
        .agg(F.max("_p").alias("_p"))
        .where(F.col("_p").isNotNull())
        .select("id", F.col("_p")["embedding"].alias("embedding"))
    )


def backfill(corpus: DataFrame, embedder, dim: int = S.DECLARED_DIM) -> tuple[DataFrame, DataFrame]:
    """Embed every row still without a vector and store the vectors.

    Returns ``(new corpus, outcomes[id, task_id, outcome, reason])`` where
    outcome is ``embedded`` or ``failed`` and reason the embedder error. Rows
    that had any vector are not listed; a rerun lists only the failures again.
    """
    todo = corpus.where(F.col("embedding").isNull()).select("id", "task_id", "text")
    # Written once, so that a slow or varying embedder sees each text once for both results.
    embedded = checkpoint(embed_column(todo, embedder, "text", dim))
    outcomes = embedded.select(
        "id",
        "task_id",
        F.when(F.col("error").isNull(), F.lit("embedded")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("error").alias("reason"),
    )
    vectors = embedded.where(F.col("error").isNull()).select("id", "embedding")
    return C.fill_missing(corpus, vectors), outcomes


def task_outcomes(outcomes: DataFrame) -> DataFrame:
    """Task records for a backfill: completed or failed, with the reason as error."""
    return outcomes.where(F.col("task_id").isNotNull()).select(
        "task_id",
        F.when(F.col("outcome") == "embedded", F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
        F.col("reason").alias("last_error"),
    )


def embed_queries(queries: DataFrame, embedder, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Embed each request as typed: ``query_id``, ``embedding``, ``status`` (OK or INVALID)."""
    out = embed_column(queries.select("query_id", "query"), embedder, "query", dim)
    return out.select(
        "query_id",
        "embedding",
        F.when(F.col("embedding").isNotNull(), F.lit("OK")).otherwise(F.lit("INVALID")).alias("status"),
    )


def coverage_daily(corpus: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Per day of ``created``: documents that are searchable, waiting for a vector, or invalid."""
    searchable = V.searchable("embedding", dim)
    pending = F.col("embedding").isNull()
    return (
        corpus.groupBy(F.to_date("created").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.count_if(searchable).alias("searchable"),
            F.count_if(pending).alias("pending"),
            F.count_if(~pending & ~searchable).alias("invalid"),
        )
    )
