"""Token counts of document sections.

Each document is encoded once as a whole, because cutting a text first changes
its tokens at the cuts. The tokens' positions are then joined with the sections'
intervals, and a token that crosses a border goes to one section by a stated
rule, so the counts of the sections always add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corpusflow.llm.documents import extended, map_texts, read, with_columns

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
RULES = ("first", "last", "most")
#: White space of at least this length is cut out before a text is split: the
#: pattern steps back from its end and would run out of stack on much longer runs.
LONG_SPACE = 100_000
_SPACE = re.compile(r"[^\S\x1C-\x1F]+")


class Encoder:
    """A byte-level tokenizer that reports where its tokens end."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self.lengths[rank] = len(token)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``."""
        tokens, done = [], 0
        for space in _SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            # The last white space before a word is split off, the rest is merged as one.
            end = space.end() - (space.end() < len(text))
            if end - space.start() >= LONG_SPACE:
                tokens += self.encoding.encode_ordinary(text[done : space.start()])
                tokens += self.unsplit.encode_ordinary(text[space.start() : end])
                done = end
        return tokens + self.encoding.encode_ordinary(text[done:])

    def token_ends(self, text: str) -> np.ndarray:
        """Byte position after each token of ``text``."""
        return np.cumsum(self.lengths[np.array(self.encode(text), dtype=np.int64)])


@cache
def encoder(ranks: bytes) -> Encoder:
    """The tokenizer for a rank file's content, built once per Python worker."""
    return Encoder(ranks)


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens crossed a border.

    Section ``i`` covers the bytes from ``borders[i]`` to ``borders[i + 1]``.
    ``first`` gives a crossing token to the section of its first byte, ``last``
    to that of its last byte, ``most`` to the one that holds most of it (the
    earliest of equals).
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    low = np.searchsorted(borders, starts, side="right") - 1
    high = np.searchsorted(borders, ends - 1, side="right") - 1
    owner = high if rule == "last" else low.copy()
    crossing = np.flatnonzero(low != high)
    if rule == "most":
        for t in crossing.tolist():
            cuts = np.clip(borders[low[t] : high[t] + 2], starts[t], ends[t])
            owner[t] = low[t] + int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(borders) - 1), len(crossing)


def line_borders(text: bytes) -> np.ndarray:
    """Sections by line: each ends after its line feed, the last at the end of the text."""
    cuts = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return np.unique(np.concatenate([[0], cuts, [len(text)]]))


def field_borders(fields: list[str]) -> np.ndarray:
    """Sections of a text that was put together from ``fields``, in order; a field may be empty."""
    return np.cumsum([0] + [len(f.encode()) for f in fields])


def count_tokens(docs: DataFrame, ranks: bytes, rule: str = "first", borders=line_borders) -> DataFrame:
    """Add token counts per section of ``text`` to ``docs``.

    ``ranks`` is the content of a rank file (``<base64 token> <rank>`` lines).
    ``borders`` maps a UTF-8 text to its section borders. Adds ``n_tokens``,
    ``section_tokens`` (a count per section, adding up to ``n_tokens``) and
    ``n_crossing``. A null or empty text has no sections and no tokens. Columns
    with the added names are replaced, all others stay.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = [("n_tokens", T.LongType()), ("section_tokens", T.ArrayType(T.LongType())), ("n_crossing", T.LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            counts, sections, crossings = [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                if not text:
                    counts.append(0), sections.append([]), crossings.append(0)
                    continue
                ends = encode.token_ends(text)
                per_section, crossing = attribute(ends, borders(text.encode()), rule)
                counts.append(len(ends)), sections.append(per_section), crossings.append(crossing)
            yield with_columns(batch, {
                "n_tokens": pa.array(counts, pa.int64()),
                "section_tokens": pa.array(sections, pa.list_(pa.int64())),
                "n_crossing": pa.array(crossings, pa.int64()),
            })

    return map_texts(docs, run, extended(docs.schema, *added))


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, in all and line by line."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        ranks = file.read()
    return count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
