"""Keyed changes and checks on the corpus table.

Parquet files are immutable, so every change returns new DataFrames (the new
version of the corpus and a report or rejects) instead of editing in place;
the caller writes the new version to a new folder. Per-row failures become
rows with a ``reason`` instead of exceptions.

All joins are on ``id``. Key lists and patch sets are aggregated before they
meet the corpus, so each id joins at most one row from the smaller side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions import ids as I
from corpusflow.functions import payload as P
from corpusflow.functions import times as TM
from corpusflow.functions import vectors as V

PATCHABLE = ["text", "created", "embedding", "task_id"]


def conform(df: DataFrame, dim: int = S.DECLARED_DIM) -> tuple[DataFrame, DataFrame]:
    """Bring a corpus written by an older version to the current layout.

    Missing columns (such as ``task_id``) are added as nulls and columns are
    cast and ordered as the corpus schema. Rows whose vector is null or well
    formed pass; others are rejected as ``bad_size`` or ``null_element``.
    Returns ``(conformed, rejects[id, reason])``.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in S.CORPUS.fields
    ]
    shaped = df.select(*cols)
    reason = V.size_problem("embedding", dim, wrong_size="bad_size")
    tagged = shaped.withColumn("_reason", reason)
    conformed = tagged.where(F.col("_reason").isNull()).drop("_reason").to(S.CORPUS)
    rejects = tagged.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    return conformed, rejects


def validate_embeddings(df: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Per row: ``id``, ``valid``, ``reason`` (``wrong_size`` checked before ``null_element``)."""
    reason = V.size_problem("embedding", dim)
    return df.select("id", reason.isNull().alias("valid"), reason.alias("reason"))


def check_rows(df: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Validate keys, required fields and vectors: ``id``, ``valid``, ``reason``.

    The first failing check wins: ``bad_id`` (not 32 lowercase hex digits),
    ``duplicate_id`` (every row of a repeated id), ``null_text``,
    ``null_created``, ``bad_size``, ``null_element``.
    """
    repeated = (
        df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id", F.lit(True).alias("_dup"))
    )
    tagged = df.join(repeated, "id", "left")
    reason = (
        F.when(~I.is_stored_id("id"), F.lit("bad_id"))
        .when(F.col("_dup"), F.lit("duplicate_id"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("created").isNull(), F.lit("null_created"))
        .otherwise(V.size_problem("embedding", dim, wrong_size="bad_size"))
    )
    return tagged.select(*df.columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def lookup(corpus: DataFrame, keys: DataFrame, select: Sequence[str] = ("text", "created")) -> DataFrame:
    """Look many ids up at once: one row per distinct key with ``found`` and the selected columns.

    Misses are rows with ``found`` false and null columns, not errors.
    """
    cols = [c for c in select if c in corpus.columns and c != "id"]
    keys = keys.select("id").distinct()
    # Reduced to the wanted rows first: few keys are broadcast, and the corpus stays where it is.
    found = corpus.select("id", *cols, F.lit(True).alias("found")).join(keys, "id", "left_semi")
    return (
        keys.join(found, "id", "left")
        .select("id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *cols)
    )


def tag_inserts(corpus: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch with an ``outcome`` per row: ``inserted``, ``duplicate`` or ``null_text``.

    ``batch`` has a ``seq`` (arrival order) and the corpus columns. A row is
    ``inserted`` when its id is not stored and it has the smallest seq among
    batch rows with that id; otherwise it is a ``duplicate``.
    """
    first = batch.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("seq").alias("seq"))
    winners = first.join(corpus.select("id"), "id", "left_anti").select("seq", F.lit(True).alias("_new"))
    outcome = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("_new"), F.lit("inserted"))
        .otherwise(F.lit("duplicate"))
    )
    return batch.join(winners, "seq", "left").withColumn("outcome", outcome).drop("_new")


def inserted_rows(tagged: DataFrame) -> DataFrame:
    """The corpus rows of the ``inserted`` rows of a tagged batch."""
    return tagged.where(F.col("outcome") == "inserted").select(*S.CORPUS_COLUMNS).to(S.CORPUS)


def insert(corpus: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert documents with explicit ids.

    Returns ``(outcomes[seq, id, outcome], inserted rows)``; see :func:`tag_inserts`.
    """
    tagged = tag_inserts(corpus, batch)
    return tagged.select("seq", "id", "outcome"), inserted_rows(tagged)


def named_documents(tasks: DataFrame) -> DataFrame:
    """The document ids (``id``) that task payloads name; other payloads give a null."""
    return tasks.select(P.payload_details("payload_ref").alias("_p")).select(F.col("_p")["doc_id"].alias("id"))


def delete(corpus: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete rows by id. Returns ``(remaining corpus, report[id, deleted])``."""
    distinct_keys = keys.select("id").where(F.col("id").isNotNull()).distinct()
    report = distinct_keys.join(corpus.select("id", F.lit(True).alias("_hit")), "id", "left").select(
        "id", F.coalesce(F.col("_hit"), F.lit(False)).alias("deleted")
    )
    remaining = corpus.join(distinct_keys, "id", "left_anti")
    return remaining, report


def _names(field: str) -> Column:
    return F.array_contains(F.col("_fields"), field)


def check_patches(corpus: DataFrame, patches: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Patches with their trimmed, lower-cased id, known field names and a reject ``reason``.

    Only the exact names ``text``, ``created``, ``embedding`` and ``task_id``
    count; other names and repeats are dropped. The first failing check wins:
    ``not_found``, ``null_text``, ``null_created``, ``bad_embedding`` (a
    non-null vector that is not well formed); accepted patches have no reason.
    """
    known = F.array_distinct(F.filter("fields", lambda f: f.isin(PATCHABLE)))
    p = patches.select(
        "seq",
        F.lower(F.trim(F.col("id"))).alias("id"),
        known.alias("_fields"),
        "text",
        "created",
        "embedding",
        "task_id",
    )
    stored = corpus.select("id", F.lit(True).alias("_stored"))
    return p.join(stored, "id", "left").withColumn(
        "reason",
        F.when(F.col("_stored").isNull(), F.lit("not_found"))
        .when(_names("text") & F.col("text").isNull(), F.lit("null_text"))
        .when(_names("created") & F.col("created").isNull(), F.lit("null_created"))
        .when(
            _names("embedding") & F.col("embedding").isNotNull() & ~V.well_formed("embedding", dim),
            F.lit("bad_embedding"),
        ),
    ).drop("_stored")


def patched_ids(checked: DataFrame, field: str) -> DataFrame:
    """Documents (``id``) of which an accepted patch of :func:`check_patches` sets ``field``."""
    return checked.where(F.col("reason").isNull() & _names(field)).select("id").distinct()


def merge_patches(corpus: DataFrame, checked: DataFrame) -> DataFrame:
    """Apply the accepted patches of :func:`check_patches`: per row and field the
    largest seq naming the field wins; a null clears ``embedding`` or ``task_id``.

    The patches are reduced to one row per id (a partial aggregate) before
    they meet the corpus.
    """
    accepted = checked.where(F.col("reason").isNull())
    latest = accepted.groupBy("id").agg(
        *[F.max(F.when(_names(f), F.struct(F.col("seq"), F.col(f).alias("v")))).alias(f"_p_{f}") for f in PATCHABLE]
    )
    merged = corpus.join(latest, "id", "left").select(
        "id",
        *[
            F.when(F.col(f"_p_{f}").isNotNull(), F.col(f"_p_{f}")["v"]).otherwise(F.col(f)).alias(f)
            for f in PATCHABLE
        ],
    )
    return merged.select(*S.CORPUS_COLUMNS).to(S.CORPUS)


def apply_patches(corpus: DataFrame, patches: DataFrame, dim: int = S.DECLARED_DIM) -> tuple[DataFrame, DataFrame]:
    """Merge partial updates into the corpus.

    A patch's id is trimmed and lower-cased; values in columns a patch does
    not name are ignored; a rejected patch changes nothing. Patching ``text``
    leaves ``id`` and ``embedding`` as they were.

    Returns ``(patched corpus, rejects[seq, id, reason])``.
    """
    checked = check_patches(corpus, patches, dim)
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "id", "reason")
    return merge_patches(corpus, checked), rejects


def fill_missing(corpus: DataFrame, vectors: DataFrame) -> DataFrame:
    """Set supplied vectors (``id``, ``embedding``; one per id) only where the stored vector is null."""
    supplied = vectors.select("id", F.col("embedding").alias("_new"))
    return (
        corpus.join(supplied, "id", "left")
        .withColumn("embedding", F.coalesce(F.col("embedding"), F.col("_new")))
        .select(*S.CORPUS_COLUMNS)
        .to(S.CORPUS)
    )


def export_json(corpus: DataFrame) -> DataFrame:
    """Render each document: ``id``, ``created_iso`` and one JSON object per row.

    The object has keys id, text, created (the ISO text), embedding (a list of
    numbers, nulls kept) and task_id. JSON has no NaN or infinity, so such
    elements are written as null to keep every line valid JSON.
    """
    iso = TM.iso_text("created")
    finite = F.transform(
        "embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("float")).otherwise(x)
    )
    doc = F.struct(
        F.col("id").alias("id"),
        F.col("text").alias("text"),
        iso.alias("created"),
        finite.alias("embedding"),
        F.col("task_id").alias("task_id"),
    )
    return corpus.select("id", iso.alias("created_iso"), F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def run_sql(spark: SparkSession, corpus: DataFrame, statement: str, view: str = "corpus") -> DataFrame:
    """Run user SQL with the corpus registered as a temporary view."""
    corpus.createOrReplaceTempView(view)
    return spark.sql(statement)
