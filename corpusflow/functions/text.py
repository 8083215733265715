"""Canonical text and keyed content ids.

The canonical form is what makes two submissions "the same text":

1. CR LF and lone CR become LF;
2. Unicode NFC;
3. full case folding (``ß`` folds to ``ss``, final ``ς`` to ``σ``);
4. every run of white space (each character ``str.isspace`` accepts, such as
   NBSP, U+0085, U+001C to U+001F, U+2000 to U+200A, U+3000) becomes one space;
5. the ends are trimmed.

Spark has neither NFC nor full case folding, and Java's white-space classes
differ from Python's, so both run in Arrow-batched pandas UDFs. Executors must
share one Unicode version (Python's ``unicodedata``), or ids can drift.

The content id is the lowercase hex of a keyed BLAKE2b digest (16 bytes by
default) of the canonical text's UTF-8 bytes. A key is required: the same key
always gives the same ids, another key gives other ids.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.session import ship_package

# Python's \s on str patterns is exactly the set of characters str.isspace accepts.
_WHITESPACE_RUN = re.compile(r"\s+")


def _once(udf):
    """Keep Catalyst from copying the UDF call into pushed-down filters.

    The result is a pure function of the text, but marking the call
    non-deterministic stops the optimizer from evaluating the expensive
    Python function again for each filter or projection that mentions it.
    """
    return udf.asNondeterministic()


def canonicalize(text: str | None) -> str | None:
    """Canonical form of one text (None stays None)."""
    if text is None:
        return None
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    text = unicodedata.normalize("NFC", text).casefold()
    return _WHITESPACE_RUN.sub(" ", text).strip()


def parse_key(key: bytes | str | Iterable[int]) -> bytes:
    """Accept a key as bytes, hex text or a list of byte values; 1 to 64 bytes."""
    if isinstance(key, (bytes, bytearray)):
        raw = bytes(key)
    elif isinstance(key, str):
        raw = bytes.fromhex(key.strip())
    else:
        raw = bytes(int(b) for b in key)
    if not 1 <= len(raw) <= 64:
        raise ValueError("content-id key must be 1 to 64 bytes")
    return raw


def content_digest(text: str | None, key: bytes, digest_size: int = 16) -> str | None:
    """Content id of one text: hex of keyed BLAKE2b over its canonical UTF-8 bytes."""
    canon = canonicalize(text)
    if canon is None:
        return None
    data = canon.encode("utf-8", "surrogatepass")
    return hashlib.blake2b(data, key=key, digest_size=digest_size).hexdigest()


def canonical_text(col: Column | str) -> Column:
    """Column of canonical texts, computed in Arrow batches."""

    ship_package()

    def _canon(texts: pd.Series) -> pd.Series:
        return texts.map(canonicalize, na_action="ignore")

    return _once(F.pandas_udf(_canon, T.StringType()))(F.col(col) if isinstance(col, str) else col)


def content_id(col: Column | str, key: bytes | str | Iterable[int], digest_size: int = 16) -> Column:
    """Column of content ids (null for null text), computed in Arrow batches."""
    raw_key = parse_key(key)
    if not 1 <= digest_size <= 64:
        raise ValueError("digest_size must be 1 to 64")

    ship_package()

    def _cid(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: content_digest(t, raw_key, digest_size), na_action="ignore")

    return _once(F.pandas_udf(_cid, T.StringType()))(F.col(col) if isinstance(col, str) else col)
