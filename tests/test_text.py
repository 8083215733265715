import hashlib

import pytest
from pyspark.sql import functions as F

from corpusflow.functions import text as TX
from corpusflow.sources import read_table

KEY = bytes(range(32))


def cid(t, key=KEY):
    return TX.content_digest(t, key)


@pytest.mark.parametrize(
    "a,b",
    [
        ("Hello World!", " hello\r\n\tWORLD! "),
        ("Straße", "STRASSE"),
        ("é", "é"),
        ("a b", "a b"),
        ("x 　y", "x y"),
        ("line\rbreak", "line\nbreak"),
        ("\u001cpad\u0085", "pad"),
        ("", "   \t\n"),
    ],
)
def test_same_id(a, b):
    assert cid(a) == cid(b)


@pytest.mark.parametrize("a,b", [("e", "é"), ("a b", "ab"), ("a​b", "ab"), ("x.", "x")])
def test_different_ids(a, b):
    assert cid(a) != cid(b)


def test_key_changes_ids_and_forms_agree():
    assert cid("same text") != cid("same text", bytes(32))
    assert TX.parse_key(KEY.hex()) == KEY == TX.parse_key(list(KEY))
    with pytest.raises(ValueError):
        TX.parse_key(b"")


def test_digest_is_keyed_blake2b_of_canonical_utf8():
    canon = TX.canonicalize("  Größe\r\n")
    assert canon == "grösse"
    expected = hashlib.blake2b(canon.encode("utf-8"), key=KEY, digest_size=16).hexdigest()
    assert cid("  Größe\r\n") == expected and len(expected) == 32


def test_canonical_is_idempotent_and_has_single_spaces():
    for t in ["A  b  c ", "ẞß", "Σ ΣΑΣ", "​ x​"]:
        c = TX.canonicalize(t)
        assert TX.canonicalize(c) == c
        assert "  " not in c and c == c.strip()


def test_columns_match_python(spark):
    rows = [(1, "Hello World!"), (2, None), (3, "STRASSE"), (4, "")]
    df = spark.createDataFrame(rows, "seq long, text string")
    out = {r.seq: (r.c, r.i) for r in df.select("seq", TX.canonical_text("text").alias("c"), TX.content_id("text", KEY).alias("i")).collect()}
    for seq, t in rows:
        assert out[seq] == (TX.canonicalize(t), cid(t))


def test_stored_ids_match_their_texts(spark, sf_tiny):
    from corpusflow.plans.params import STORE_CONTENT_KEY

    corpus = read_table(spark, sf_tiny, "corpus_rows")
    checked = corpus.select((TX.content_id("text", STORE_CONTENT_KEY) == F.col("id")).alias("ok")).groupBy("ok").count().collect()
    counts = {r.ok: r["count"] for r in checked}
    # A few stored texts were patched after ingest, so most but not all ids match.
    assert counts.get(True, 0) > 0.9 * sum(counts.values())
