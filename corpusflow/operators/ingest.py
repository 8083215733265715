"""Ingest of submitted texts under content ids, and reports over the intake.

Submissions carry an arrival number ``seq``; rows equal in ``seq`` are copies
of one delivery and count once. The first submission (smallest ``seq``) of a
content id that is not stored yet is inserted; every later one is a
duplicate. All per-id work is a ``groupBy`` (partially aggregated before the
shuffle), so an id submitted millions of times never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions import ids as I
from corpusflow.functions import payload as P
from corpusflow.functions import text as TX
from corpusflow.operators import corpus as C
from corpusflow.functions import times as TM


def distinct_submissions(texts: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed deliveries are identical rows, so a hash
    ``distinct`` (partially applied before the shuffle) removes them."""
    return texts.select("seq", "text", "received_at").distinct()


def with_content_ids(texts: DataFrame, key, text_col: str = "text", out: str = "id") -> DataFrame:
    """Add the content id of each text (null for null text)."""
    return texts.withColumn(out, TX.content_id(text_col, key))


def with_canonical(texts: DataFrame, text_col: str = "text", out: str = "canonical") -> DataFrame:
    return texts.withColumn(out, TX.canonical_text(text_col))


def flag_duplicates(submissions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per submission with text: ``stored`` (its id is stored) and ``repeat`` (a smaller seq has the id).

    Stored texts are not re-hashed: a stored row is found by its stored id.
    """
    subs = submissions.where(F.col("text").isNotNull())
    first = subs.groupBy("id").agg(F.min("seq").alias("_first"))
    stored = corpus.select("id", F.lit(True).alias("_stored")).distinct()
    return (
        subs.join(first, "id")
        .join(stored, "id", "left")
        .select(
            "seq",
            "id",
            F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
            (F.col("seq") > F.col("_first")).alias("repeat"),
        )
    )


def new_rows(winners: DataFrame, now: dt.datetime, handler: str = S.EMBED_HANDLER) -> DataFrame:
    """Corpus rows for inserted submissions: original text, ``created = now``, no vector,
    and a task id derived from the handler and the id (unique per row)."""
    return winners.select(
        "id",
        "text",
        TM.ntz_literal(now).alias("created"),
        F.lit(None).cast(S.VECTOR).alias("embedding"),
        I.derived_task_id(handler, F.col("id")).alias("task_id"),
    ).to(S.CORPUS)


def tag(submissions: DataFrame, corpus: DataFrame, now: dt.datetime) -> DataFrame:
    """Submissions (with content ids) tagged ``null_text``, ``inserted`` or ``duplicate``."""
    batch = submissions.select(
        "seq",
        "id",
        "text",
        TM.ntz_literal(now).alias("created"),
        F.lit(None).cast(S.VECTOR).alias("embedding"),
        F.lit(None).cast("string").alias("task_id"),
    )
    return C.tag_inserts(corpus, batch)


def ingest(
    submissions: DataFrame,
    corpus: DataFrame,
    now: dt.datetime,
    handler: str = S.EMBED_HANDLER,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest submissions that already carry content ids.

    Returns ``(outcomes[seq, id, outcome], new corpus rows, work items)``.
    Outcomes are ``null_text``, ``inserted`` or ``duplicate``; running again
    on the grown corpus turns every ``inserted`` into ``duplicate``.
    """
    tagged = tag(submissions, corpus, now)
    rows = new_rows(C.inserted_rows(tagged), now, handler)
    return tagged.select("seq", "id", "outcome"), rows, worklist(rows)


def worklist(corpus: DataFrame) -> DataFrame:
    """One embedding work item per row still without a vector.

    Rows with any vector (zero, wrong size, null elements) get none. The list is
    derived from the data, so deriving it again gives the same items, and a
    lost work item is repaired by the next derivation.
    """
    return corpus.where(F.col("embedding").isNull()).select("id", "task_id", P.work_item_payload("id").alias("payload"))


def outcomes_daily(submissions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per day of ``received_at``: submissions, null texts, distinct ids and ids new to the corpus.

    An id is new on the day of its first (smallest-seq) submission, if not stored.
    """
    subs = submissions.withColumn("day", F.to_date("received_at"))
    first = (
        subs.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("seq", "day")).alias("_first"))
        .join(corpus.select("id"), "id", "left_anti")
        .groupBy(F.col("_first")["day"].alias("day"))
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    daily = subs.groupBy("day").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("text").isNull()).alias("null_texts"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    return daily.join(first, "day", "left").select(
        "day",
        "submissions",
        "null_texts",
        "distinct_ids",
        F.coalesce(F.col("new_ids"), F.lit(0)).cast("long").alias("new_ids"),
    )


def duplicate_groups(submissions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Content ids submitted under at least two seqs, with variant count and first copy."""
    subs = submissions.where(F.col("text").isNotNull())
    groups = subs.groupBy("id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("text").alias("variants"),
        F.min(F.struct("seq", "text")).alias("_first"),
    )
    stored = corpus.select("id", F.lit(True).alias("_stored")).distinct()
    return (
        groups.where(F.col("submissions") >= 2)
        .join(stored, "id", "left")
        .select(
            "id",
            "submissions",
            "variants",
            F.col("_first")["seq"].alias("first_seq"),
            F.col("_first")["text"].alias("first_text"),
            F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
        )
    )


def hot_texts(submissions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most submissions, their share and the text of their first copy."""
    subs = submissions.where(F.col("text").isNotNull())
    total = subs.agg(F.count(F.lit(1)).alias("_total"))
    counts = subs.groupBy("id").agg(F.count(F.lit(1)).alias("submissions"), F.min(F.struct("seq", "text")).alias("_first"))
    top = counts.orderBy(F.col("submissions").desc(), F.col("id").asc()).limit(k)
    # ``top`` holds at most k rows and ``total`` one, so this window and join are bounded.
    return top.join(F.broadcast(total), F.lit(True)).select(
        F.row_number().over(Window.orderBy(F.col("submissions").desc(), F.col("id").asc())).alias("rank"),
        "id",
        "submissions",
        (F.col("submissions") / F.col("_total")).alias("share"),
        F.col("_first")["text"].alias("sample_text"),
    )


def approx_distinct_ids(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per day and overall (``day`` null).

    ``rollup`` shares one shuffle for both levels; each group keeps only a
    fixed-size sketch, so memory does not grow with the number of ids.
    """
    subs = submissions.where(F.col("text").isNotNull()).withColumn("day", F.to_date("received_at"))
    return subs.rollup("day").agg(F.approx_count_distinct("id", rsd).alias("distinct_ids"), F.grouping("day").alias("_g")).select(
        F.when(F.col("_g") == 1, F.lit(None).cast("date")).otherwise(F.col("day")).alias("day"), "distinct_ids"
    )


def stale_ids(corpus: DataFrame, key) -> DataFrame:
    """Stored rows whose id differs from the content id of their current text."""
    computed = corpus.select("id", TX.content_id("text", key).alias("computed_id"))
    stale = computed.where(~F.col("computed_id").eqNullSafe(F.col("id")))
    stored = corpus.select(F.col("id").alias("computed_id"), F.lit(True).alias("_also")).distinct()
    return stale.join(stored, "computed_id", "left").select(
        "id", "computed_id", F.coalesce(F.col("_also"), F.lit(False)).alias("also_stored")
    )
