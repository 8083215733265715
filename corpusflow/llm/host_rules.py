"""Quality rules for documents and their hosts.

Simple rules judge each document. The share of a host's documents that fail,
shrunk towards what is usual among hosts, then decides about the host as a
whole, so that a few bad pages don't condemn a small host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.documents import read
from corpusflow.sources import RunFolder

MIN_WORDS = 50
#: A document fails when more than this share of its words lies in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: A host is rejected when its shrunk failure rate reaches this. The rate estimates how
#: likely another document of the host fails; from one half on, failing is the rule there.
MAX_HOST_FAILURE_RATE = 0.5

_SPACES = "[ \\t\\n\\x0B\\f\\r]+"
_NOT_SYMBOLS = "[^#*$%&|<>]+"


def _windows(words: Column) -> Column:
    """A hash for each three consecutive words."""
    length = F.greatest(F.size(words) - 2, F.lit(0))
    first, second, third = (F.slice(words, k, length) for k in (1, 2, 3))
    pairs = F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))
    return F.zip_with(pairs, third, lambda a, b: F.xxhash64(a, b))


def _next(items: Column) -> Column:
    """``items`` without its first element."""
    return F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add the figures that the rules use to ``docs`` and drop ``text``.

    Words are separated by white space. ``word_chars``: characters in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in three-word windows
    found twice or more. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({
        "n_symbols": F.length(F.regexp_replace(text, _NOT_SYMBOLS, "")).cast("long"),
        "_lines": F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]")),
        "_words": F.filter(F.split(text, _SPACES, -1), lambda w: w != ""),
    }).drop("text")
    rows = rows.withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_lines": F.transform("_lines", lambda line: F.xxhash64(line)),
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": _windows(F.col("_words")),
    }).drop("_lines", "_words")
    numbered = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, numbered).otherwise(F.array())).drop("_windows")
    # Equal windows are neighbours now: keep the positions of both of each such pair.
    pairs = F.zip_with("_sorted", _next(F.col("_sorted")), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    rows = rows.withColumn("_starts", starts).drop("_sorted")
    # Each repeated window covers its words up to the next repeated window.
    covered = F.zip_with("_starts", _next(F.col("_starts")), lambda a, b: F.when(b.isNull(), 3).otherwise(F.least(F.lit(3), b - a)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, c: n + c)
    return rows.withColumn("n_repeat_words", total).drop("_starts")


def host_verdicts(docs: DataFrame, host: str, failed: str) -> DataFrame:
    """Shrunk failure rate of each host and whether the host is rejected.

    The prior is the beta distribution with the mean and variance of the rates
    of all hosts with at least two documents, so its strength comes from the
    corpus itself. Returns ``host``, ``host_documents``, ``host_failure_rate``
    and ``host_rejected``. A null host is a host of its own.
    """
    hosts = docs.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_documents"), F.count(F.when(F.col(failed), 1)).alias("n_failed")
    )
    rate = F.when(F.col("host_documents") > 1, F.col("n_failed") / F.col("host_documents"))
    usual = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"))
    prior = usual.select(
        F.coalesce("mean", F.lit(0.5)).alias("mean"),
        # Moments of a beta distribution; kept between one and a hundred documents.
        F.coalesce(F.least(F.lit(100.0), F.greatest(F.lit(1.0), F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("variance")) - 1)), F.lit(100.0)).alias("strength"),
    )
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("host_documents") + F.col("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "host_documents", shrunk.alias("host_failure_rate"), (shrunk >= MAX_HOST_FAILURE_RATE).alias("host_rejected")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures of every document, and whether it and its source pass."""
    counts = rule_counts(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    docs = RunFolder(spark, "quality_rules").write(counts.withColumn("base_failed", failed), "rule_counts")
    hosts = host_verdicts(docs, "source", "base_failed")
    return docs.join(hosts, docs["source"].eqNullSafe(hosts["host"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"),
        "host_failure_rate",
    )
