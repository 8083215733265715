"""Jobs on the corpus table: scans, keyed changes, checks and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions import ids as I
from corpusflow.operators import corpus as C
from corpusflow.operators import documents_json as DJ
from corpusflow.operators import ingest as G
from corpusflow.plans.params import INGEST_NOW, content_key
from corpusflow.sources import RunFolder, read_table
from corpusflow.sources.store import checkpoint
from corpusflow.sources.tables import table_path

# A statement users might run over the corpus: documents and vectors per month.
MONTHLY_VECTORS_SQL = """
SELECT date_trunc('MONTH', created) AS month,
       count(*) AS documents,
       count(embedding) AS with_vector,
       count(task_id) AS with_task
FROM corpus
GROUP BY 1
"""


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus, five columns as stored, read with the declared schema."""
    return spark.read.schema(S.CORPUS).parquet(table_path(tables_dir, "corpus_rows"))


# Spark setting holding the statement ``corpus_sql`` runs when none is passed.
CORPUS_SQL_SETTING = "spark.corpusflow.corpusSql"


def corpus_sql(spark: SparkSession, tables_dir: str, statement: str | None = None) -> DataFrame:
    """Run a SQL statement over the corpus registered as view ``corpus``.

    The statement is the argument, else the ``spark.corpusflow.corpusSql``
    setting, else the monthly documents-and-vectors report.
    """
    chosen = statement or spark.conf.get(CORPUS_SQL_SETTING, None) or MONTHLY_VECTORS_SQL
    return C.run_sql(spark, scan_corpus(spark, tables_dir), chosen)


def bulk_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every valid id named by the patch table; misses come back with ``found`` false."""
    keys = read_table(spark, tables_dir, "corpus_patches").select(I.coerce_id("id").alias("id")).where(F.col("id").isNotNull())
    return C.lookup(read_table(spark, tables_dir, "corpus_rows"), keys, ["text", "created"])


def bulk_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the submitted texts as documents with explicit ids and times; write the grown corpus."""
    out = RunFolder(spark, "bulk_insert")
    corpus = read_table(spark, tables_dir, "corpus_rows")
    subs = G.distinct_submissions(read_table(spark, tables_dir, "text_inputs")).where(F.col("text").isNotNull())
    batch = checkpoint(G.with_content_ids(subs, content_key(spark))).select(
        "seq",
        "id",
        "text",
        F.col("received_at").alias("created"),
        F.lit(None).cast(S.VECTOR).alias("embedding"),
        F.lit(None).cast("string").alias("task_id"),
    )
    tagged = out.write(C.tag_inserts(corpus, batch), "batch_tagged")
    out.write(C.inserted_rows(tagged), "corpus_appended")
    out.write_version("corpus", table_path(tables_dir, "corpus_rows"), out.sub("corpus_appended"))
    out.write(tagged.where(F.col("outcome") == "duplicate").select("seq", "id", F.lit("duplicate").alias("reason")), "rejects")
    return tagged.select("seq", "id", "outcome")


def import_documents(spark: SparkSession, tables_dir: str, documents: DataFrame) -> DataFrame:
    """Add JSON documents (``seq``, ``json``) to the corpus; write the new version and the rejects."""
    out = RunFolder(spark, "import_documents")
    corpus = read_table(spark, tables_dir, "corpus_rows")
    outcomes = out.write(DJ.import_documents(documents, corpus, INGEST_NOW), "outcomes")
    out.write(outcomes.where(F.col("outcome") == "inserted").select(*S.CORPUS_COLUMNS).to(S.CORPUS), "corpus_appended")
    out.write_version("corpus", table_path(tables_dir, "corpus_rows"), out.sub("corpus_appended"))
    out.write(outcomes.where(F.col("outcome") != "inserted").select("seq", "id", F.col("outcome").alias("reason")), "rejects")
    return outcomes


def bulk_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete documents whose embedding task was cancelled or expired; write the smaller corpus."""
    out = RunFolder(spark, "bulk_delete")
    corpus = read_table(spark, tables_dir, "corpus_rows")
    tasks = read_table(spark, tables_dir, "embed_tasks")
    keys = C.named_documents(tasks.where(F.col("status").isin("cancelled", "expired")))
    remaining, report = C.delete(corpus, keys)
    report = out.write(report, "report")
    out.write(remaining, "corpus")
    return report


def apply_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the patch table into the corpus; write the new version and the rejects."""
    out = RunFolder(spark, "apply_patches")
    corpus = read_table(spark, tables_dir, "corpus_rows")
    checked = out.write(C.check_patches(corpus, read_table(spark, tables_dir, "corpus_patches")), "patches_checked")
    out.write(checked.where(F.col("reason").isNotNull()).select("seq", "id", "reason"), "rejects")
    return out.write(C.merge_patches(corpus, checked), "corpus")


def conform_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring an older corpus file to the current schema and vector size; reject the rest."""
    out = RunFolder(spark, "conform_corpus")
    raw = spark.read.parquet(table_path(tables_dir, "corpus_rows"))
    conformed, rejects = C.conform(raw)
    out.write(rejects, "rejects")
    return out.write(conformed, "corpus")


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every document as one JSON line; write the lines to a folder."""
    out = RunFolder(spark, "export_documents")
    rendered = out.write(C.export_json(read_table(spark, tables_dir, "corpus_rows")), "documents")
    out.write_json_lines(rendered, "json", "documents_json")
    return rendered


def load_corpus_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the corpus with its schema, validate every row, write valid rows and a quarantine."""
    out = RunFolder(spark, "load_corpus_checked")
    checked = out.write(C.check_rows(scan_corpus(spark, tables_dir)), "checked_all")
    out.write(checked.where("valid").select(*S.CORPUS_COLUMNS), "corpus")
    out.write(checked.where(~F.col("valid")).select("id", "reason"), "quarantine")
    return checked.select("id", "valid", "reason")


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coerce the ids sent with patches into stored ids; invalid ones go to rejects."""
    out = RunFolder(spark, "coerce_columns")
    patches = read_table(spark, tables_dir, "corpus_patches")
    coerced = patches.select("seq", F.col("id").alias("raw_id"), I.coerce_id("id").alias("id")).withColumn(
        "valid", F.col("id").isNotNull()
    )
    coerced = out.write(coerced, "coerced")
    out.write(coerced.where(~F.col("valid")).select("seq", "raw_id"), "rejects")
    return coerced


def validate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored vector against the declared size."""
    return C.validate_embeddings(read_table(spark, tables_dir, "corpus_rows"))


# Reference SQL (DuckDB, tables registered as views under their names).

CORPUS_SCAN_SQL = "SELECT id, text, created, embedding, task_id FROM corpus_rows"

LOOKUP_PATCHED_IDS_SQL = """
WITH keys AS (
  SELECT DISTINCT lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS id FROM corpus_patches
)
SELECT k.id, c.id IS NOT NULL AS found, c.text, c.created
FROM keys k LEFT JOIN corpus_rows c ON c.id = k.id
WHERE regexp_full_match(k.id, '[0-9a-f]{32}')
"""

DELETE_CANCELLED_REPORT_SQL = """
WITH keys AS (
  SELECT DISTINCT json_extract_string(payload_ref, '$.id') AS id
  FROM embed_tasks
  WHERE status IN ('cancelled', 'expired')
    AND json_valid(payload_ref) AND json_type(payload_ref) = 'OBJECT'
    AND json_type(payload_ref, '$.id') = 'VARCHAR'
)
SELECT k.id, k.id IN (SELECT id FROM corpus_rows) AS deleted FROM keys k
"""

PATCHED_CORPUS_SQL = """
WITH p AS (
  SELECT seq, lower(trim(id)) AS id,
         list_distinct(list_filter(fields, lambda f: f IN ('text', 'created', 'embedding', 'task_id'))) AS f,
         text, created, embedding, task_id
  FROM corpus_patches
),
ok AS (
  SELECT p.* FROM p JOIN corpus_rows c ON c.id = p.id
  WHERE NOT (list_contains(f, 'text') AND p.text IS NULL)
    AND NOT (list_contains(f, 'created') AND p.created IS NULL)
    AND NOT (list_contains(f, 'embedding') AND p.embedding IS NOT NULL
             AND NOT (len(p.embedding) = 64 AND list_count(p.embedding) = 64))
),
last_text AS (SELECT id, arg_max(text, seq) AS v FROM ok WHERE list_contains(f, 'text') GROUP BY id),
last_created AS (SELECT id, arg_max(created, seq) AS v FROM ok WHERE list_contains(f, 'created') GROUP BY id),
last_embedding AS (SELECT id, arg_max_null(embedding, seq) AS v FROM ok WHERE list_contains(f, 'embedding') GROUP BY id),
last_task AS (SELECT id, arg_max_null(task_id, seq) AS v FROM ok WHERE list_contains(f, 'task_id') GROUP BY id)
SELECT c.id,
       CASE WHEN t.id IS NULL THEN c.text ELSE t.v END AS text,
       CASE WHEN cr.id IS NULL THEN c.created ELSE cr.v END AS created,
       CASE WHEN e.id IS NULL THEN c.embedding ELSE e.v END AS embedding,
       CASE WHEN k.id IS NULL THEN c.task_id ELSE k.v END AS task_id
FROM corpus_rows c
LEFT JOIN last_text t ON t.id = c.id
LEFT JOIN last_created cr ON cr.id = c.id
LEFT JOIN last_embedding e ON e.id = c.id
LEFT JOIN last_task k ON k.id = c.id
"""

CONFORMED_CORPUS_SQL = """
SELECT id, text, created, embedding, task_id FROM corpus_rows
WHERE embedding IS NULL OR (len(embedding) = 64 AND list_count(embedding) = 64)
"""

CHECKED_CORPUS_SQL = """
WITH r AS (
  SELECT c.*, count(*) OVER (PARTITION BY id) AS n FROM corpus_rows c
),
v AS (
  SELECT id, CASE
    WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9a-f]{32}') THEN 'bad_id'
    WHEN n > 1 THEN 'duplicate_id'
    WHEN text IS NULL THEN 'null_text'
    WHEN created IS NULL THEN 'null_created'
    WHEN embedding IS NOT NULL AND len(embedding) <> 64 THEN 'bad_size'
    WHEN embedding IS NOT NULL AND list_count(embedding) <> 64 THEN 'null_element'
  END AS reason
  FROM r
)
SELECT id, reason IS NULL AS valid, reason FROM v
"""

COERCED_PATCH_IDS_SQL = """
SELECT seq, id AS raw_id,
       CASE WHEN regexp_full_match(lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')), '[0-9a-f]{32}')
            THEN lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) END AS id,
       regexp_full_match(lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')), '[0-9a-f]{32}') AS valid
FROM corpus_patches
"""

EMBEDDING_CHECKS_SQL = """
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT id, CASE
    WHEN embedding IS NULL THEN NULL
    WHEN len(embedding) <> 64 THEN 'wrong_size'
    WHEN list_count(embedding) <> 64 THEN 'null_element'
  END AS reason
  FROM corpus_rows
)
"""
