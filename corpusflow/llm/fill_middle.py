"""Fill-in-the-middle samples: texts cut at unit borders and rearranged, reversibly.

A wavelet matrix over the classes of a text's characters answers how many
characters of a class lie before a position. Summed over the classes that end a
unit, these ranks count unit borders, and bisection on the counts finds the
border after any number of units without listing them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.llm.documents import extended, map_texts, passes, read, with_columns

#: Classes of characters: everything else, white space, ends of sentences, line feeds.
OTHER, SPACE, STOP, LINE_FEED = range(4)
#: What ends a unit: a line feed, or also a full stop, question or exclamation mark.
UNITS = {"line": (LINE_FEED,), "sentence": (LINE_FEED, STOP)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_CLASSES = np.zeros(128, dtype=np.uint8)
_CLASSES[[9, 11, 12, 13, 32]] = SPACE
_CLASSES[[ord(c) for c in ".!?"]] = STOP
_CLASSES[10] = LINE_FEED


def character_classes(characters: np.ndarray) -> np.ndarray:
    """The class of each code point; those beyond ASCII are of the class for everything else."""
    return np.where(characters < 128, _CLASSES[np.minimum(characters, 127)], OTHER).astype(np.uint8)


class RankedBits:
    """Bits with the number of ones before any position, in a quarter byte per bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        below = self.words[np.minimum(word, len(self.words) - 1)] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """How often each value occurs before any position of a sequence.

    One row of bits per binary digit, highest first; each row is ordered by the
    digits above it, zeros before ones.
    """

    def __init__(self, values: np.ndarray, digits: int = 2):
        self.rows = []
        for digit in reversed(range(digits)):
            bits = (values >> digit) & 1
            self.rows.append((digit, RankedBits(bits), int(len(bits) - bits.sum(dtype=np.int64))))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, value: int, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for digit, bits, zeros in self.rows:
            ones_before_start, ones = bits.ones(start), bits.ones(position)
            if value >> digit & 1:
                start, position = zeros + ones_before_start, zeros + ones
            else:
                start, position = start - ones_before_start, position - ones
        return position - start


class UnitBorders:
    """Unit borders of several texts that lie one after the other; a unit ends behind its last character."""

    def __init__(self, characters: np.ndarray, bounds: np.ndarray, unit: str = "line"):
        self.matrix = WaveletMatrix(character_classes(characters))
        self.ends = UNITS[unit]
        self.first, self.last = bounds[:-1], bounds[1:]
        self.before = self._ended(self.first)
        ended = self._ended(self.last) - self.before
        # What follows the last border is a unit as well.
        rest = (self.last > self.first) & (self._ended(self.last) == self._ended(np.maximum(self.last - 1, self.first)))
        self.count = ended + rest

    def _ended(self, position: np.ndarray) -> np.ndarray:
        """Units that end before a position."""
        return sum(self.matrix.rank(value, position) for value in self.ends)

    def after(self, units: np.ndarray) -> np.ndarray:
        """For each text, the position behind its first ``units`` units, by bisection."""
        low, high = self.first.copy(), self.last.copy()
        while (open_texts := low < high).any():
            middle = (low + high) // 2
            enough = self._ended(middle) - self.before >= units
            high = np.where(open_texts & enough, middle, high)
            low = np.where(open_texts & ~enough, middle + 1, low)
        return low - self.first


def _choices(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the key and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def arrange(text: str, first: int, second: int, form: str) -> str:
    """``text`` with the part between the two cuts at its end."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if form == "spm" else text


def restore(output: str, form: str) -> str:
    """The text that was rearranged."""
    if form == "plain":
        return output
    between = SUFFIX if form == "psm" else PREFIX
    one, rest = output[len(PREFIX) :].split(between, 1)
    two, middle = rest.split(MIDDLE, 1)
    return one + middle + two if form == "psm" else two + middle + one


_ADDED = [
    ("n_units", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()),
    ("middle_chars", T.LongType()), ("output", T.StringType()),
]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Rearrange each text so that a model learns to fill in its middle.

    Two cuts at unit borders (``unit``: ``line`` or ``sentence``), chosen by a
    hash of ``seed`` and the row's ``key``, give prefix, middle and suffix, each
    of which may be empty. ``percent`` of the texts are rearranged, of these
    ``spm_percent`` with the suffix first; the others, empty texts and texts that
    contain a marker stay ``plain``. Adds ``n_units``, ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (code points; null if plain) and
    ``output``; ``restore`` gives the text back. A null text is an empty one.
    Keys are integers; rows with one key are cut by the same numbers, and a null
    key counts as an empty one. Columns with the added names are replaced, all others stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, raw in passes(batch.column("text")):
                part = batch.slice(at, len(raw))
                texts = [t.decode() for t in raw]
                bounds = np.cumsum([0] + [len(t) for t in texts])
                borders = UnitBorders(np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), bounds, unit)
                choices = np.array([_choices(k, seed) for k in part.column(key).cast(pa.int64()).to_pylist()], dtype=np.int64)
                cuts = np.sort(choices[:, :2] % (borders.count + 1)[:, None], axis=1)
                first, second = borders.after(cuts[:, 0]), borders.after(cuts[:, 1])
                marked = np.array([not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts])
                form = np.where(choices[:, 3] % 100 < spm_percent, "spm", "psm")
                plain = marked | (choices[:, 2] % 100 >= percent)
                form = np.where(plain, "plain", form).tolist()
                output = [arrange(*row) for row in zip(texts, first.tolist(), second.tolist(), form)]
                yield with_columns(part, {
                    "n_units": pa.array(borders.count), "form": pa.array(form), "prefix_chars": pa.array(first, mask=plain),
                    "middle_chars": pa.array(second - first, mask=plain), "output": pa.array(output),
                })

    return map_texts(docs, run, extended(docs.schema, *_ADDED))


def _restored_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = map(restore, batch.column("output").to_pylist(), batch.column("form").to_pylist())
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        yield with_columns(batch.drop_columns(["output"]), {"restored_sha256": digests})


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document was cut and rearranged by lines, with digests of the output and of the text restored from it."""
    rows = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text").withColumnRenamed("n_units", "n")
    rows = rows.withColumn("output_sha256", F.sha2(F.col("output").cast("binary"), 256))
    schema = extended(rows.drop("output").schema, ("restored_sha256", T.StringType()))
    return map_texts(rows, _restored_digests, schema)
