"""From raw documents to piece ids for training: filter, deduplicate, clean, encode.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last one returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.llm import decontaminate, ngram_join, personal_data, pieces, toxicity
from corpusflow.llm.documents import read
from corpusflow.sources import RunFolder


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text scores as toxic."""
    return toxicity.drop_toxic(docs, read(spark, tables_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return ngram_join.distinct_texts(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; ``restored`` tells that decoding gives the text back."""
    return pieces.with_pieces(docs.select("doc_id", "text", "lang", "source"), pieces.read_model()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark_texts),
    ("personal_data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    out = RunFolder(spark, "corpus_pipeline")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = out.write(stage(spark, docs, tables_dir), name)
    return docs
