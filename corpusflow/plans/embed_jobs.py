"""Jobs that embed texts and report on embedding coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import corpus as C
from corpusflow.operators import embed as E
from corpusflow.sources import RunFolder, read_table


def lookup_embedder(spark: SparkSession, tables_dir: str) -> E.LookupEmbedder:
    """The stand-in embedder: text to vector by exact match in ``embedder_vectors``."""
    return E.LookupEmbedder(read_table(spark, tables_dir, "embedder_vectors"))


def embed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every stored text still without a vector: vector or error per row."""
    return E.embed_missing(read_table(spark, tables_dir, "corpus_rows"), lookup_embedder(spark, tables_dir))


def fill_missing_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set vectors supplied by patches only where the stored vector is null."""
    supplied = E.supplied_vectors(read_table(spark, tables_dir, "corpus_patches"))
    return C.fill_missing(read_table(spark, tables_dir, "corpus_rows"), supplied)


def embed_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed, store the vectors as a new corpus version and record task outcomes."""
    out = RunFolder(spark, "embed_backfill")
    corpus, outcomes = E.backfill(read_table(spark, tables_dir, "corpus_rows"), lookup_embedder(spark, tables_dir))
    outcomes = out.write(outcomes, "outcomes")
    out.write(corpus, "corpus")
    out.write(E.task_outcomes(outcomes), "task_outcomes")
    return outcomes


def embed_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every retrieval request as typed."""
    return E.embed_queries(read_table(spark, tables_dir, "query_texts"), lookup_embedder(spark, tables_dir))


def embedding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily searchable / pending / invalid document counts."""
    return E.coverage_daily(read_table(spark, tables_dir, "corpus_rows"))


# Reference SQL (DuckDB, tables registered as views under their names).

# The stand-in embedder: one vector per distinct text.
_EMBEDDER_SQL = "SELECT text, any_value(embedding) AS embedding FROM embedder_vectors GROUP BY text"

MISSING_VECTOR_EMBEDDINGS_SQL = f"""
WITH ev AS ({_EMBEDDER_SQL})
SELECT c.id,
       CASE WHEN ev.embedding IS NOT NULL AND len(ev.embedding) = 64 THEN ev.embedding END AS embedding,
       CASE WHEN ev.embedding IS NULL THEN 'no_vector' WHEN len(ev.embedding) <> 64 THEN 'wrong_size' END AS error
FROM corpus_rows c LEFT JOIN ev ON ev.text = c.text
WHERE c.embedding IS NULL
"""

FILLED_FROM_PATCHES_SQL = """
WITH s AS (
  SELECT lower(trim(id)) AS id, arg_max(embedding, seq) AS v
  FROM corpus_patches
  WHERE list_contains(fields, 'embedding') AND embedding IS NOT NULL
    AND len(embedding) = 64 AND list_count(embedding) = 64
  GROUP BY 1
)
SELECT c.id, c.text, c.created, coalesce(c.embedding, s.v) AS embedding, c.task_id
FROM corpus_rows c LEFT JOIN s ON s.id = c.id
"""

BACKFILL_OUTCOMES_SQL = f"""
WITH e AS ({MISSING_VECTOR_EMBEDDINGS_SQL})
SELECT e.id, c.task_id, CASE WHEN e.error IS NULL THEN 'embedded' ELSE 'failed' END AS outcome, e.error AS reason
FROM e JOIN corpus_rows c ON c.id = e.id
"""

REQUEST_EMBEDDINGS_SQL = f"""
WITH ev AS ({_EMBEDDER_SQL})
SELECT q.query_id,
       CASE WHEN len(ev.embedding) = 64 THEN ev.embedding END AS embedding,
       CASE WHEN len(ev.embedding) = 64 THEN 'OK' ELSE 'INVALID' END AS status
FROM query_texts q LEFT JOIN ev ON ev.text = q.query
"""

DAILY_COVERAGE_SQL = """
SELECT CAST(created AS DATE) AS day, count(*) AS docs,
       count(*) FILTER (WHERE s) AS searchable,
       count(*) FILTER (WHERE embedding IS NULL) AS pending,
       count(*) FILTER (WHERE embedding IS NOT NULL AND NOT s) AS invalid
FROM (
  SELECT created, embedding,
         coalesce(len(embedding) = 64 AND list_count(embedding) = 64
                  AND list_bool_or(list_transform(embedding, lambda x: x <> 0)), false) AS s
  FROM corpus_rows
)
GROUP BY 1
"""
