"""Quality classifier: regularised quadratic discriminant over text statistics.

Each class is a normal distribution over transformed statistics of a text, with
its covariance shrunk towards its diagonal. A text's score is the posterior
probability of the good class, from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.llm.documents import extended, held_out, map_texts, passes, read, with_columns
from corpusflow.llm.windows import NOT_SPACE, Words
from corpusflow.sources import RunFolder

STATISTICS = (
    "log_words", "word_length", "upper_share", "digit_share", "pipe_share", "symbol_share",
    "mark_share", "stop_share", "line_rate", "new_word_share", "repeat_share", "foreign_share",
)
SHRINKAGE = 0.1
#: Added to every variance, so that a statistic that never varies in a class stays usable.
FLOOR = 1e-3
THRESHOLD = 0.3

_CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": b"0123456789",
    "pipe": b"|",
    "symbol": b"#$%&*<>{}[]\\^~=_+@/",
    "mark": b"!?",
    "stop": b".,;:",
    "line": b"\n",
    "foreign": bytes(range(192, 256)),
}


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text: shares under a square root, counts under a logarithm."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    histogram = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=np.int32)
        table[list(members)] = 1
        histogram[name] = np.add.reduceat(table[raw], starts)
    histogram["line"] = histogram["line"] - 1
    words = Words(texts, NOT_SPACE)
    count = np.diff(words.first)
    hashes = words.hashes(1)
    new, repeated = np.zeros(len(texts)), np.zeros(len(texts))
    for d, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b > a:
            own = np.sort(hashes[a:b])
            new[d] = 1 + np.count_nonzero(own[1:] != own[:-1])
            repeated[d] = np.count_nonzero(hashes[a + 1 : b] == hashes[a : b - 1])
    size, n = np.maximum(sizes, 1), np.maximum(count, 1)
    letters = np.maximum(histogram["upper"] + histogram["lower"], 1)
    root = lambda x: np.sqrt(np.maximum(x, 0))
    return np.stack([
        np.log1p(count),
        np.log(size / n),
        root(histogram["upper"] / letters),
        root(histogram["digit"] / size),
        root(histogram["pipe"] / n),
        root(histogram["symbol"] / n),
        root(histogram["mark"] / n),
        root(histogram["stop"] / n),
        root(histogram["line"] / n),
        np.log(new / n + 0.01) / np.log(n + 2),
        root(repeated / n),
        root(histogram["foreign"] / size),
    ], axis=1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, an array of doubles, to ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for _, texts in passes(batch.column("text")) for row in statistics(texts)]
            yield with_columns(batch, {"statistics": pa.array(rows, pa.list_(pa.float64()))})

    return map_texts(docs, run, extended(docs.schema, ("statistics", T.ArrayType(T.DoubleType()))))


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offsets: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [
            offset - 0.5 * np.square((rows - mean) @ factor.T).sum(axis=1)
            for offset, mean, factor in zip(self.offsets, self.means, self.factors)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes of ``labelled`` (``label`` 0 or 1, ``statistics``).

    Spark sums the rows, their values and their products; only these sums, a few
    hundred numbers however many the rows, reach the driver. Rows without a
    label of 0 or 1 are left out. A class without rows gets the other's shape.
    """
    d = len(STATISTICS)
    value = [F.col("statistics")[i] for i in range(d)]
    sums = [F.count("*").alias("n")] + [F.sum(v).alias(f"s{i}") for i, v in enumerate(value)]
    sums += [F.sum(value[i] * value[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1)]
    found = {r["label"]: r for r in labelled.where("label in (0, 1)").groupBy("label").agg(*sums).collect()}
    total = sum(r["n"] for r in found.values())
    offsets, means, factors = [], [], []
    for label in (0, 1):
        row = found.get(label) or found.get(1 - label)
        n = row["n"] if row else 1
        mean = np.array([row[f"s{i}"] / n for i in range(d)]) if row else np.zeros(d)
        spread = np.eye(d)
        if row:
            for i in range(d):
                for j in range(i + 1):
                    spread[i, j] = spread[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
        spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + FLOOR * np.eye(d)
        factor = np.linalg.cholesky(spread)
        own = found[label]["n"] if label in found else 0
        offsets.append(np.log((own + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
        means.append(mean)
        factors.append(np.linalg.inv(factor))
    return Discriminant(np.array(offsets), np.array(means), np.array(factors))


def with_score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score`` to rows with ``statistics``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield with_columns(batch, {"score": pa.array(model.score(values))})

    return map_texts(rows, run, extended(rows.schema, ("score", T.DoubleType())))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = RunFolder(spark, "document_quality").write(with_statistics(docs).select("doc_id", "statistics"), "statistics")
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(rows.join(labels.where(~held_out(F.col("doc_id"))), "doc_id"))
    return with_score(rows, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
