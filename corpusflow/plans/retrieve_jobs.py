"""Jobs that answer retrieval requests, alone or after ingest and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import embed as E
from corpusflow.operators import ingest as G
from corpusflow.operators import retrieve as R
from corpusflow.plans.embed_jobs import lookup_embedder
from corpusflow.plans.params import INGEST_NOW, content_key
from corpusflow.sources import RunFolder, read_table
from corpusflow.sources.tables import table_path


def retrieve_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked hits with id, text, time and score for every request."""
    return R.retrieve(
        read_table(spark, tables_dir, "query_texts"), lookup_embedder(spark, tables_dir), read_table(spark, tables_dir, "corpus_rows")
    )


def answer_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extractive answers for every request; writes the answers table."""
    out = RunFolder(spark, "answer_queries")
    return out.write(R.answer(retrieve_hits(spark, tables_dir)), "answers")


def answers_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extractive answers for every request, each with its ranked source items."""
    return R.answer_with_items(retrieve_hits(spark, tables_dir))


def retrieval_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day by outcome."""
    answers = R.answer(retrieve_hits(spark, tables_dir))
    return R.status_daily(answers, read_table(spark, tables_dir, "query_texts"))


def ingest_to_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest new texts, embed every row without a vector, then answer every request."""
    out = RunFolder(spark, "ingest_to_answer")
    embedder = lookup_embedder(spark, tables_dir)
    corpus = read_table(spark, tables_dir, "corpus_rows")
    subs = out.write(
        G.with_content_ids(G.distinct_submissions(read_table(spark, tables_dir, "text_inputs")), content_key(spark)), "submissions"
    )
    _, rows, work = G.ingest(subs, corpus, INGEST_NOW)
    appended = out.write(rows, "corpus_appended")
    out.write_version("corpus", table_path(tables_dir, "corpus_rows"), out.sub("corpus_appended"))
    out.write(work, "work_items")
    ingested = corpus.unionByName(appended)
    filled, outcomes = E.backfill(ingested, embedder)
    out.write(outcomes, "backfill_outcomes")
    backfilled = out.write(filled, "corpus_backfilled")
    hits = R.retrieve(read_table(spark, tables_dir, "query_texts"), embedder, backfilled)
    return out.write(R.answer(hits), "answers")


# Reference SQL (DuckDB, tables registered as views under their names).

RANKED_HITS_SQL = """
WITH ev AS (SELECT text, any_value(embedding) AS embedding FROM embedder_vectors GROUP BY text),
q AS (
  SELECT q.query_id, CASE WHEN q.k IS NULL THEN 10 WHEN q.k < 0 THEN 0 ELSE q.k END AS k,
         CASE WHEN len(ev.embedding) = 64 THEN ev.embedding END AS qv
  FROM query_texts q LEFT JOIN ev ON ev.text = q.query
),
cv AS (SELECT id, text, created, embedding AS v FROM corpus_rows WHERE len(embedding) = 64 AND list_count(embedding) = 64),
scored AS (
  SELECT q.query_id, q.k, cv.id, cv.text, cv.created,
         CASE WHEN sqrt(list_dot_product(v::DOUBLE[], v::DOUBLE[])) * sqrt(list_dot_product(qv::DOUBLE[], qv::DOUBLE[])) = 0 THEN NULL
              ELSE list_dot_product(v::DOUBLE[], qv::DOUBLE[])
                   / (sqrt(list_dot_product(v::DOUBLE[], v::DOUBLE[])) * sqrt(list_dot_product(qv::DOUBLE[], qv::DOUBLE[]))) END AS score
  FROM q, cv WHERE q.qv IS NOT NULL AND q.k > 0
),
ranked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC NULLS LAST, id) AS rank FROM scored)
  WHERE rank <= k
)
SELECT query_id, 'OK' AS status, CAST(rank AS INTEGER) AS rank, id, text, created, score FROM ranked
UNION ALL
SELECT query_id, CASE WHEN qv IS NULL THEN 'INVALID' ELSE 'NO_RESULTS' END, NULL, NULL, NULL, NULL, NULL
FROM q WHERE query_id NOT IN (SELECT query_id FROM ranked)
"""

EXTRACTIVE_ANSWERS_SQL = f"""
WITH h AS ({RANKED_HITS_SQL})
SELECT query_id, any_value(status) AS status,
       CASE WHEN any_value(status) = 'OK' THEN arg_min(text, rank) END AS response,
       CASE WHEN any_value(status) = 'OK' THEN list(id ORDER BY rank) ELSE [] END AS used_source_ids
FROM h GROUP BY query_id
"""

ANSWERS_WITH_ITEMS_SQL = f"""
WITH h AS ({RANKED_HITS_SQL}),
items AS (
  SELECT query_id, status, rank, {{
    'id': id, 'text': text,
    'metadata': {{
      'repository_id': 'raw_inputs',
      'created': strftime(created, '%Y-%m-%dT%H:%M:%S')
                 || CASE WHEN microsecond(created) % 1000000 = 0 THEN '' ELSE strftime(created, '.%f') END
    }},
    'score': score
  }} AS item
  FROM h
)
SELECT query_id, any_value(status) AS status, any_value(item.text) FILTER (rank = 1) AS response,
       coalesce(list(item ORDER BY rank) FILTER (rank IS NOT NULL), []) AS items
FROM items GROUP BY query_id
"""

DAILY_REQUEST_STATUS_SQL = f"""
WITH a AS ({EXTRACTIVE_ANSWERS_SQL})
SELECT CAST(q.asked_at AS DATE) AS day, a.status, count(*) AS queries
FROM a JOIN query_texts q USING (query_id) GROUP BY 1, 2
"""
