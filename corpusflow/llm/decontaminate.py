"""Benchmark decontamination: find test passages inside training documents.

The benchmark's word windows form a hash set that every task holds. A task
hashes all word windows of its documents, looks them up and compares the bytes
of every hit, so that a hash collision never marks a clean document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.llm.documents import extended, map_texts, passes, read, where_text, with_columns
from corpusflow.llm.windows import LETTERS_AND_DIGITS, Words

WINDOW_WORDS = 13
#: Benchmark text held by a task at once. A larger benchmark is cut into blocks
#: of about this size, and the documents pass through one block after the other.
BLOCK_BYTES = 8_000_000
#: A document is contaminated when at least this share of its words is hit.
CONTAMINATED_SHARE = 1 / 20

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_COMPARED_AT_ONCE = 20_000


class BenchmarkWindows:
    """The distinct word windows of some benchmark items, by size and hash."""

    def __init__(self, items: list[tuple[str | None, str]], size: int = WINDOW_WORDS):
        words = Words([(text or "").encode() for _, text in items], LETTERS_AND_DIGITS)
        self.ids = sorted({name for name, _ in items if name is not None})
        number = {name: k for k, name in enumerate(self.ids)}
        self.buffer = words.buffer
        found: dict[tuple[int, bytes], set[int]] = {}
        where: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        hashes: dict[int, np.ndarray] = {}
        for (name, _), a, b in zip(items, words.first[:-1].tolist(), words.first[1:].tolist()):
            n = min(size, b - a)
            if n and n not in hashes:
                hashes[n] = words.hashes(n)
            for i in range(a, b - n + 1) if n else ():
                s, e = int(words.start[i]), int(words.end[i + n - 1])
                key = (n, self.buffer[s:e].tobytes())
                where.setdefault(key, (int(hashes[n][i]), s, e))
                found.setdefault(key, set()).update([number[name]] if name is not None else [])
        #: By window size: sorted hashes, byte ranges, and the items of each window.
        self.by_size = {}
        for n in hashes:
            rows = sorted((*where[key], key) for key in where if key[0] == n)
            self.by_size[n] = (
                np.array([r[0] for r in rows], dtype=np.uint64),
                np.array([r[1] for r in rows], dtype=np.int64),
                np.array([r[2] for r in rows], dtype=np.int64),
                [np.array(sorted(found[r[3]]), dtype=np.int64) for r in rows],
            )
        self.flags = {}
        for n, (values, *_) in self.by_size.items():
            self.flags[n] = np.zeros(1 << 20, dtype=bool)
            self.flags[n][(values >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window size: (size, first words of occurrences, their window numbers)."""
        for n, (values, starts, ends, _) in self.by_size.items():
            hashes = words.hashes(n)
            at = np.flatnonzero(self.flags[n][(hashes >> np.uint64(44)).astype(np.int64)])
            last = words.first[np.searchsorted(words.first, at, side="right")]
            at = at[at + n <= last]
            # Several windows may share a hash: try each of them.
            low, high = np.searchsorted(values, hashes[at]), np.searchsorted(values, hashes[at], side="right")
            while len(at := at[some := low < high]):
                low, high = low[some], high[some]
                same = _equal_ranges(words.buffer, words.start[at], words.end[at + n - 1], self.buffer, starts[low], ends[low])
                yield n, at[same], low[same]
                at, low, high = at[~same], low[~same] + 1, high[~same]


def _equal_ranges(a: np.ndarray, a0: np.ndarray, a1: np.ndarray, b: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> np.ndarray:
    """Whether ``a[a0:a1]`` equals ``b[b0:b1]``, for each row of the bounds."""
    same = (a1 - a0) == (b1 - b0)
    rows = np.flatnonzero(same)
    for k in range(0, len(rows), _COMPARED_AT_ONCE):
        part = rows[k : k + _COMPARED_AT_ONCE]
        size = a1[part] - a0[part]
        first = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(first, size)
        equal = a[np.repeat(a0[part], size) + step] == b[np.repeat(b0[part], size) + step]
        same[part] = np.logical_and.reduceat(equal, first)
    return same


def _marked(index: BenchmarkWindows, texts: list[bytes], spans: list, items: list) -> tuple[list, list, list]:
    words = Words(texts, LETTERS_AND_DIGITS)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    owners: list[set[str]] = [set(x or ()) for x in items]
    for d, known in enumerate(spans):
        for s in known or ():
            edge[words.first[d] + s["start"]] += 1
            edge[words.first[d] + s["end"]] -= 1
    for n, at, window in index.hits(words):
        np.add.at(edge, at, 1)
        np.add.at(edge, at + n, -1)
        docs = np.searchsorted(words.first, at, side="right") - 1
        for d, w in np.unique(np.stack([docs, window], axis=1), axis=0).tolist() if len(at) else ():
            owners[d].update(index.ids[k] for k in index.by_size[n][3][w])
    hit = np.cumsum(edge[:-1]) > 0
    out = [[] for _ in texts]
    if hit.any():
        padded = np.concatenate([[False], hit, [False]]).astype(np.int8)
        # A run that reaches into the next text is cut at the border.
        cuts = np.union1d(np.flatnonzero(np.diff(padded)), words.first)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if hit[a]:
                d = int(np.searchsorted(words.first, a, side="right")) - 1
                out[d].append({"start": a - int(words.first[d]), "end": b - int(words.first[d])})
    return np.diff(words.first).tolist(), out, [sorted(x) for x in owners]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of ``docs.text`` that belong to passages of ``benchmark``.

    Words are runs of letters and digits, A-Z in lower case. Adds ``n_words``,
    ``hit_spans`` (runs of hit words: first word, end exclusive) and
    ``hit_items`` (ids of the benchmark items found, as sorted strings). A null
    or empty text has no words; an empty benchmark hits nothing; an item without
    an id marks words but is not listed; repeated items count once. Columns of
    ``docs`` with the added names are replaced, all others stay.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    added = [("n_words", T.LongType()), ("hit_spans", _SPANS), ("hit_items", T.ArrayType(T.StringType()))]
    schema = extended(docs.schema, *added)
    out = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in added})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(BenchmarkWindows([(r["id"], r["text"]) for r in rows], size))
        out = map_texts(out, _marker(index), schema)
    return out


def _marker(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, items = batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()
            counts, all_spans, all_items = [], [], []
            for first, texts in passes(batch.column("text")):
                rows = slice(first, first + len(texts))
                n, s, i = _marked(index.value, texts, spans[rows], items[rows])
                counts += n
                all_spans += s
                all_items += i
            yield with_columns(batch, {
                "n_words": pa.array(counts, pa.int64()),
                "hit_spans": pa.array(all_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "hit_items": pa.array(all_items, pa.list_(pa.string())),
            })

    return run


def with_verdict(hits: DataFrame) -> DataFrame:
    """Add ``n_hit`` (hit words) and ``contaminated`` to the result of :func:`benchmark_hits`."""
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * int(1 / CONTAMINATED_SHARE) >= F.col("n_words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged."""
    return where_text(docs, lambda rows: with_verdict(benchmark_hits(rows, benchmark)).where(~F.col("contaminated")))


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items they come from."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    hits = with_verdict(benchmark_hits(docs, read(spark, tables_dir, "benchmark")))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_items",
        "hit_spans",
    )
