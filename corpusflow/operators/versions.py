"""Whole corpus versions: what changed between two, and a move to another content-id key."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions import payload as P
from corpusflow.functions import text as TX
from corpusflow.functions import vectors as V


def compare(before: DataFrame, after: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """One row per id in either version: ``id``, ``change`` and ``searchable`` (in the later one).

    ``change`` is ``added``, ``deleted``, ``updated`` (another text, time, vector or
    task; two nulls are equal) or ``unchanged``.
    """
    values = lambda rows, name: rows.select("id", F.struct("text", "created", "embedding", "task_id").alias(name))
    both = values(before, "old").join(values(after, "new"), "id", "full")
    same = F.lit(True)
    for column in ("text", "created", "embedding", "task_id"):
        same = same & F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted").when(same, "unchanged").otherwise("updated")
    searchable = F.coalesce(V.searchable("new.embedding", dim), F.lit(False))
    return both.select("id", change.alias("change"), searchable.alias("searchable"))


def rekey(corpus: DataFrame, key: str | bytes) -> DataFrame:
    """The corpus under the content ids of another key, with the ``old_ids`` each row stands for.

    Rows whose texts have equal ids become one: the earliest (then the one with the
    smallest old id) keeps its values, and the first vector among them fills a
    missing one.
    """
    order = F.struct("created", "old_id")
    rows = corpus.withColumnRenamed("id", "old_id").withColumn("id", TX.content_id("text", key))
    merged = rows.groupBy("id").agg(
        F.min_by(F.struct("text", "created", "task_id"), order).alias("first"),
        F.min_by("embedding", F.when(F.col("embedding").isNotNull(), order)).alias("embedding"),
        F.sort_array(F.collect_list("old_id")).alias("old_ids"),
    )
    return merged.select("id", "first.text", "first.created", "embedding", "first.task_id", "old_ids")


def repoint_payloads(tasks: DataFrame, renamed: DataFrame) -> DataFrame:
    """``tasks`` whose payloads name documents by their new ids; ``renamed`` has ``old_id`` and ``new_id``.

    Only ``id`` and ``meta.track_id`` of payloads that are JSON objects change.
    """

    @F.pandas_udf("string")
    def rewritten(payloads: pd.Series, ids: pd.Series, tracks: pd.Series) -> pd.Series:
        out = []
        for payload, new_id, track in zip(payloads, ids, tracks):
            content = json.loads(payload)
            if new_id is not None:
                content["id"] = new_id
            if track is not None:
                content["meta"]["track_id"] = track
            out.append(P.canonical_json(content))
        return pd.Series(out, dtype=object)

    named = tasks.select("id", "payload_ref", P.payload_details("payload_ref").alias("_p")).select("id", "payload_ref", "_p.doc_id", "_p.track_id")
    new = lambda old, name: renamed.select(F.col("old_id").alias(old), F.col("new_id").alias(name))
    named = named.join(new("doc_id", "_id"), "doc_id", "left").join(new("track_id", "_track"), "track_id", "left")
    changed = named.where("_id is not null or _track is not null").select("id", rewritten("payload_ref", "_id", "_track").alias("_payload"))
    return tasks.join(changed, "id", "left").withColumn("payload_ref", F.coalesce("_payload", "payload_ref")).select(*tasks.columns)
