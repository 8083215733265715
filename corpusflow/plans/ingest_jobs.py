"""Jobs on submitted texts: canonical form, content ids, ingest and intake reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import corpus as C
from corpusflow.operators import ingest as G
from corpusflow.plans.params import INGEST_NOW, content_key
from corpusflow.sources import RunFolder, read_table
from corpusflow.sources.store import checkpoint
from corpusflow.sources.tables import table_path


def _submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct submissions with their content ids, hashed once and checkpointed.

    Most intake reports use the submissions in more than one branch; the
    checkpoint keeps the Python hash from running once per branch and cuts the
    lineage.
    """
    subs = G.distinct_submissions(read_table(spark, tables_dir, "text_inputs"))
    return checkpoint(G.with_content_ids(subs, content_key(spark)))


def canonicalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical form of every distinct submission."""
    subs = G.distinct_submissions(read_table(spark, tables_dir, "text_inputs"))
    return G.with_canonical(subs).select("seq", "canonical")


def content_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed content id of every distinct submission with text."""
    return _submissions(spark, tables_dir).where(F.col("text").isNotNull()).select("seq", "id")


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag submissions already stored or repeating an earlier submission."""
    return G.flag_duplicates(_submissions(spark, tables_dir), read_table(spark, tables_dir, "corpus_rows"))


def ingest_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every submission; append new rows, quarantine null texts, publish work items."""
    out = RunFolder(spark, "ingest_texts")
    corpus = read_table(spark, tables_dir, "corpus_rows")
    tagged = out.write(G.tag(_submissions(spark, tables_dir), corpus, INGEST_NOW), "submissions_tagged")
    rows = out.write(G.new_rows(C.inserted_rows(tagged), INGEST_NOW), "corpus_appended")
    out.write_version("corpus", table_path(tables_dir, "corpus_rows"), out.sub("corpus_appended"))
    out.write(G.worklist(rows), "work_items")
    out.write(tagged.where(F.col("outcome") == "null_text").select("seq", F.lit("null_text").alias("reason")), "quarantine")
    return tagged.select("seq", "id", "outcome")


def embedding_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One work item per stored text still without a vector."""
    return G.worklist(read_table(spark, tables_dir, "corpus_rows"))


def ingest_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily intake: submissions, null texts, distinct ids and ids new to the corpus."""
    return G.outcomes_daily(_submissions(spark, tables_dir), read_table(spark, tables_dir, "corpus_rows"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content ids submitted more than once, with variants and first copy."""
    return G.duplicate_groups(_submissions(spark, tables_dir), read_table(spark, tables_dir, "corpus_rows"))


def hot_texts_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most submitted content ids with their share of all submissions."""
    return G.hot_texts(_submissions(spark, tables_dir), 20)


def approx_distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct content ids per day and overall."""
    return G.approx_distinct_ids(_submissions(spark, tables_dir))


def stale_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose id no longer matches their current text."""
    return G.stale_ids(read_table(spark, tables_dir, "corpus_rows"), content_key(spark))
