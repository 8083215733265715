import base64
import os
import random

import pytest
import tiktoken

from corpusflow.llm import token_counts

# A made-up vocabulary: all bytes, and a few merges that cross line breaks.
MERGED = [b"\n\n", b"\n\n\n", b" a", b"ab", b" ab", b"  ", b"    ", b"\r\n", b"\r\n\r\n", "é".encode()]
TOKENS = [bytes([i]) for i in range(256)] + MERGED
RANKS = b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(TOKENS))


def plain_counts(text, rule):
    """Tokens per line and crossing tokens, from the line of every single byte."""
    if not text:
        return 0, [], 0
    encoding = tiktoken.Encoding("plain", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(TOKENS)}, special_tokens={})
    line_of, line = [], 0
    for byte in text.encode():
        line_of.append(line)
        line += byte == 10
    counts, crossing, at = [0] * (line_of[-1] + 1), 0, 0
    tokens = encoding.encode_ordinary(text)
    for token in tokens:
        lines = line_of[at : at + len(TOKENS[token])]
        at += len(lines)
        crossing += lines[0] != lines[-1]
        counts[{"first": lines[0], "last": lines[-1], "most": max(sorted(set(lines)), key=lines.count)}[rule]] += 1
    return len(tokens), counts, crossing


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_counts_equal_those_by_single_bytes(spark, rule):
    rng = random.Random(7)
    parts = ["a", "b", "ab", " ", "  ", "\n", "\n", "\r\n", "é", "𝒳", "1", "'s", "\0"]
    texts = [None, "", "\n", "\n\n\n", "a\n\n\nb", "a\r\n\r\nb"] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_tokens int")
    rows = token_counts.count_tokens(docs, RANKS, rule).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["section_tokens"], r["n_crossing"]) for r in rows] == [plain_counts(t, rule) for t in texts]
    assert {r["lang"] for r in rows} == {"kept"}
    assert all(sum(r["section_tokens"]) == r["n_tokens"] for r in rows)
    assert token_counts.count_tokens(docs.limit(0), RANKS, rule).count() == 0


def test_fields_of_one_text_share_its_tokens():
    fields = ["ab", "", " ab\n", "\n"]
    ends = token_counts.encoder(RANKS).token_ends("".join(fields))
    counts, crossing = token_counts.attribute(ends, token_counts.field_borders(fields), "first")
    assert (counts.tolist(), crossing) == ([1, 0, 2, 0], 1)


def test_long_white_space_is_cut_without_changing_tokens(monkeypatch):
    rng = random.Random(8)
    parts = ["a", "b1", "'s", " ", "  ", "\n", "\n\n\n", "\x1c", "\x85", " ", " ", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    encoder = token_counts.Encoder(RANKS)
    whole = [encoder.encode(t) for t in texts]
    monkeypatch.setattr(token_counts, "LONG_SPACE", 2)
    assert [encoder.encode(t) for t in texts] == whole


@pytest.mark.parametrize("text", ["\n" * 1_000_000, "a" + " " * 2_000_000 + "b", "ab" * 500_000, "#" * 1_000_000])
def test_very_long_texts_without_words_are_encoded(text):
    assert token_counts.encoder(RANKS).token_ends(text)[-1] == len(text)
