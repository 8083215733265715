"""Toxicity: abusive terms, misspelled ones included, weighed by their context.

The lexicon is learned from labelled documents as a trie of word beginnings and
looked up with a tolerance for misspelling. A mention counts by its context: in
a quotation it counts little, among other abuse it counts more.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.llm.documents import extended, held_out, map_texts, read, where_text, with_columns
from corpusflow.llm.lexicon_automaton import LexiconAutomaton
from corpusflow.sources import RunFolder

#: Labelled documents the model is learned from, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: A term has this many words in toxic documents, and this share of all its words is there.
MIN_TOXIC_WORDS = 5
MIN_TOXIC_SHARE = 0.5
#: A term is made longer while the longer form keeps this share of its words in toxic documents.
KEPT_EVIDENCE = 0.9
MIN_TERM_LENGTH, MAX_TERM_LENGTH = 4, 20
#: Terms of this length and more are also found misspelled.
MIN_FUZZY_LENGTH = 5
#: Size limit of the lexicon, which every executor holds; a warning tells when terms were left out.
MAX_TERMS = 500
THRESHOLD = 0.5

#: Weight of a mention inside quotation marks, and what each neighbour within the window adds.
QUOTED_WEIGHT, NEIGHBOUR_WEIGHT, WINDOW_WORDS = 0.3, 0.25, 10

#: Abuse beyond this adds nothing to a score.
MAX_ABUSE = 20.0

_NOT_LETTERS = r"[^\p{L}\p{M}\p{N}]+"


def learn_terms(labelled: DataFrame, max_terms: int = MAX_TERMS) -> dict[str, float]:
    """Word beginnings that mark the toxic rows of ``labelled`` (``text``, ``toxic``), with their weights.

    Spark counts the documents of every word and sums them over the beginnings
    of words. A beginning found mostly in toxic documents is followed down the
    trie as long as one continuation keeps nearly all of its evidence, so a
    fixed word is kept whole and a stem with many endings as the stem. The
    weight is the logarithm of how much more frequent a term is in toxic texts.
    Beyond ``max_terms`` the terms found in the fewest toxic texts are left out,
    with a warning.
    """
    n_rows = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), _NOT_LETTERS, -1))
    counted = labelled.select("toxic", F.explode(words).alias("word")).where(F.length("word") >= MIN_TERM_LENGTH)
    counted = counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    sizes = F.sequence(F.lit(MIN_TERM_LENGTH), F.least(F.length("word"), F.lit(MAX_TERM_LENGTH)))
    starts = counted.select("word", "toxic", "n", F.explode(sizes).alias("size"))
    starts = starts.groupBy(F.substring("word", F.lit(1), F.col("size")).alias("term"))
    starts = starts.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    marking = (F.col("toxic") >= MIN_TOXIC_WORDS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n"))
    rows = starts.where(marking).orderBy(F.desc("toxic"), "term").limit(max_terms * MAX_TERM_LENGTH + 1).collect()
    evidence = {r["term"]: (r["toxic"], r["n"] - r["toxic"]) for r in rows}
    continued = {}
    for term, (toxic, _) in evidence.items():
        if toxic >= KEPT_EVIDENCE * evidence.get(term[:-1], (np.inf,))[0]:
            continued[term[:-1]] = term
    weights = {}
    for term in evidence:
        if term[:-1] not in evidence:
            while term in continued:
                term = continued[term]
            toxic, other = evidence[term]
            weights[term] = float(np.log((toxic + 0.5) / (other + 0.5) * (n_rows.get(0, 0) + 1) / (n_rows.get(1, 0) + 1)))
    found = [(term, weight) for term, weight in weights.items() if weight > 0]
    if len(found) > max_terms or len(rows) > max_terms * MAX_TERM_LENGTH:
        warnings.warn(f"the toxicity lexicon is full: only the {max_terms} most frequent terms are kept", stacklevel=2)
    return dict(found[:max_terms])


def mention_weights(text: str, lexicon: LexiconAutomaton) -> tuple[float, float]:
    """Summed weight of a text's exact and of its misspelled mentions of lexicon terms."""
    starts, exact, near, chars = lexicon.match(text.lower())
    hits = np.flatnonzero(exact + near)
    if not len(hits):
        return 0.0, 0.0
    at = starts[hits]
    line = np.searchsorted(breaks := np.flatnonzero(chars == 10), at)
    line_start = np.concatenate([[0], breaks])[line]
    # Straight marks open and close in turn within a line; curved ones have sides.
    straight = np.concatenate([[0], np.cumsum(chars == 0x22)])
    sides = np.isin(chars, [0x201C, 0x201E, 0xAB]).astype(int) - np.isin(chars, [0x201D, 0xBB])
    sides = np.concatenate([[0], np.cumsum(sides)])
    quoted = ((straight[at] - straight[line_start]) % 2 == 1) | (sides[at] > sides[line_start])
    around = np.searchsorted(hits, hits + WINDOW_WORDS, side="right") - np.searchsorted(hits, hits - WINDOW_WORDS) - 1
    context = np.where(quoted, QUOTED_WEIGHT, 1 + NEIGHBOUR_WEIGHT * around)
    return float((exact[hits] * context).sum()), float((near[hits] * context).sum())


def with_mentions(docs: DataFrame, terms: dict[str, float]) -> DataFrame:
    """Add ``abuse`` and ``misspelled_abuse``, the weights of mentions in ``text``; null texts have none."""
    lexicon = docs.sparkSession.sparkContext.broadcast(LexiconAutomaton(terms, MIN_FUZZY_LENGTH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([mention_weights(t.as_py() or "", lexicon.value) for t in batch.column("text")]).reshape(-1, 2)
            yield with_columns(batch, {"abuse": pa.array(found[:, 0]), "misspelled_abuse": pa.array(found[:, 1])})

    return map_texts(docs, run, extended(docs.schema, ("abuse", T.DoubleType()), ("misspelled_abuse", T.DoubleType())))


def _bounded(name: str) -> Column:
    return F.least(F.col(name), F.lit(MAX_ABUSE))


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]
    #: Of a logistic regression: for exact mentions, misspelled mentions, and the constant.
    weights: tuple[float, float, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic; columns of that name are replaced."""
        a, b, c = self.weights
        score = 1 / (1 + F.exp(-(a * _bounded("abuse") + b * _bounded("misspelled_abuse") + c)))
        return with_mentions(docs, self.terms).withColumn("score", score).drop("abuse", "misspelled_abuse")


def fit(docs: DataFrame, labels: DataFrame, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Learn from up to ``TRAINING_DOCUMENTS`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Without any usable label every text gets the same score of one half or less.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    labelled = RunFolder(docs.sparkSession, "toxicity_model").write(labelled, "labelled")
    terms = learn_terms(labelled, max_terms)
    rows = with_mentions(labelled, terms).groupBy(_bounded("abuse"), _bounded("misspelled_abuse"), "toxic").count().collect()
    x = np.array([[r[0], r[1], 1.0] for r in rows]).reshape(-1, 3)
    y, n = np.array([r["toxic"] for r in rows], dtype=float), np.array([r["count"] for r in rows], dtype=float)
    w = np.zeros(3)
    ridge = np.diag([0.01, 0.01, 0.001])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        step = x.T @ (n * (p - y)) + ridge @ w
        w = w - np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, step)
    return ToxicityModel(terms, tuple(float(v) for v in w))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return model.score(docs).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic, columns unchanged."""
    model = fit(docs, labels)
    return where_text(docs, lambda rows: model.score(rows).where(F.col("score") < THRESHOLD))
