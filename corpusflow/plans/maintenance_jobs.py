"""Jobs that turn the whole corpus into a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.operators import corpus as C
from corpusflow.operators import embed as E
from corpusflow.operators import ingest as G
from corpusflow.operators import versions as VE
from corpusflow.plans.embed_jobs import lookup_embedder
from corpusflow.plans.params import INGEST_NOW, content_key
from corpusflow.sources import RunFolder, read_table

#: The content-id key that the corpus moves to, 32 bytes as hex.
NEXT_CONTENT_KEY = "c41d7a90e2b35f8617fa0c6d94be2183507e9ad2f61b4c38e5a70f92d86b3c14"


def nightly_corpus_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patch, clean, extend and embed the corpus, write the new version and list what changed.

    Documents of cancelled or expired tasks go. Rejected patches, null texts and
    the outcome of every embedding attempt are written beside the new version.
    """
    out = RunFolder(spark, "nightly_corpus_update")
    before = read_table(spark, tables_dir, "corpus_rows")
    checked = out.write(C.check_patches(before, read_table(spark, tables_dir, "corpus_patches")), "patches_checked")
    out.write(checked.where(F.col("reason").isNotNull()).select("seq", "id", "reason"), "patch_rejects")

    dropped = read_table(spark, tables_dir, "embed_tasks").where(F.col("status").isin("cancelled", "expired"))
    remaining, _ = C.delete(C.merge_patches(before, checked), C.named_documents(dropped))
    remaining = out.write(remaining, "corpus_cleaned")

    texts = G.distinct_submissions(read_table(spark, tables_dir, "text_inputs"))
    tagged = out.write(G.tag(G.with_content_ids(texts, content_key(spark)), remaining, INGEST_NOW), "submissions_tagged")
    out.write(tagged.where(F.col("outcome") == "null_text").select("seq", F.lit("null_text").alias("reason")), "text_rejects")
    extended = remaining.unionByName(G.new_rows(C.inserted_rows(tagged), INGEST_NOW).select(*S.CORPUS_COLUMNS))

    embedded, outcomes = E.backfill(extended, lookup_embedder(spark, tables_dir))
    out.write(outcomes, "embedding_outcomes")
    return VE.compare(before, out.write(embedded, "corpus"))


def rekey_corpus(spark: SparkSession, tables_dir: str, key: str = NEXT_CONTENT_KEY) -> DataFrame:
    """Give every document the content id of another key; write the new corpus and a ledger that names it."""
    out = RunFolder(spark, "rekey_corpus")
    rekeyed = out.write(VE.rekey(read_table(spark, tables_dir, "corpus_rows"), key), "rekeyed")
    out.write(rekeyed.select(*S.CORPUS_COLUMNS), "corpus")
    renamed = rekeyed.select(F.explode("old_ids").alias("old_id"), F.col("id").alias("new_id"))
    out.write(VE.repoint_payloads(read_table(spark, tables_dir, "embed_tasks"), renamed), "embed_tasks")
    return rekeyed
