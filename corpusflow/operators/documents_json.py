"""Documents as JSON objects, read into corpus rows with checks and defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions import ids as I
from corpusflow.functions import times as TM
from corpusflow.functions import vectors as V
from corpusflow.operators import corpus as C

_MEMBERS = "id string, text string, created string, embedding array<float>, task_id string"


def read_documents(documents: DataFrame, now: dt.datetime, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Corpus rows from JSON texts (``seq``, ``json``), with a ``reason`` for those that can't be stored.

    An absent ``text`` becomes empty and an absent ``created`` becomes ``now``;
    other absent members are null. A member that is present but null counts as
    sent. The first failing check wins: ``bad_id`` (no id of 32 hex digits, or no
    JSON object), ``bad_embedding`` (neither null nor ``dim`` numbers),
    ``null_text``, ``null_created``, ``bad_created`` (no ISO 8601 time). Names
    other than the corpus columns are ignored.
    """
    rows = documents.select("seq", "json", F.from_json("json", _MEMBERS).alias("_d"), F.json_object_keys("json").alias("_names"))
    sent = lambda name: F.coalesce(F.array_contains("_names", name), F.lit(False))
    # A vector of another type than a list of numbers reads as null, but its text is there.
    vector = F.get_json_object("json", "$.embedding")
    created = TM.parse_iso_utc("_d.created")
    reason = (
        F.when(I.coerce_id("_d.id").isNull(), F.lit("bad_id"))
        .when(vector.isNotNull() & ~F.coalesce(V.well_formed("_d.embedding", dim), F.lit(False)), F.lit("bad_embedding"))
        .when(sent("text") & F.col("_d.text").isNull(), F.lit("null_text"))
        .when(sent("created") & F.col("_d.created").isNull(), F.lit("null_created"))
        .when(sent("created") & created.isNull(), F.lit("bad_created"))
    )
    return rows.select(
        "seq",
        I.cleaned_id("_d.id").alias("id"),
        F.coalesce("_d.text", F.lit("")).alias("text"),
        F.coalesce(created, TM.ntz_literal(now)).alias("created"),
        F.col("_d.embedding").alias("embedding"),
        F.col("_d.task_id").alias("task_id"),
        reason.alias("reason"),
    )


def import_documents(documents: DataFrame, corpus: DataFrame, now: dt.datetime, dim: int = S.DECLARED_DIM) -> DataFrame:
    """What happens to each JSON document (``seq``, ``json``) that is to be added to ``corpus``.

    Returns ``seq``, ``id``, ``outcome`` (``inserted``, ``duplicate`` or a reason of
    :func:`read_documents`) and the stored values, which are null unless the
    document is inserted. Of documents with one id the smallest ``seq`` counts.
    """
    rows = read_documents(documents, now, dim).withColumn("_sent_id", F.col("id"))
    # A document that can't be stored takes no id from others.
    tagged = C.tag_inserts(corpus, rows.withColumn("id", F.when(F.col("reason").isNull(), F.col("id"))))
    outcome = F.coalesce("reason", "outcome")
    stored = [F.when(outcome == "inserted", F.col(c)).alias(c) for c in ("text", "created", "embedding", "task_id")]
    return tagged.select("seq", F.col("_sent_id").alias("id"), outcome.alias("outcome"), *stored)
