import hashlib
import re

import numpy as np
import pytest

from corpusflow.llm import fill_middle as fim


def test_ranks_equal_counts():
    values = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix = fim.WaveletMatrix(values)
    places = np.arange(1001)
    for value in range(4):
        assert matrix.rank(value, places).tolist() == np.concatenate([[0], np.cumsum(values == value)]).tolist()


# Made-up texts: blank lines, line ends of other systems, characters beyond the basic plane, markers.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo\n", "a\r\nb\n\nc", "é𝒳\n漢字\n🙂 no end", "has <P> inside\nnext",
    "<S", "<\nS>\n<M\n>", "x" * 70_000 + "\n" + "y\n" * 500, "one\ntwo\n", "Is it? Yes. No!\nWell",
]


def by_pattern(key, text, pattern):
    text = text or ""
    units = re.findall(pattern, text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("sentence", r"[^\n.!?]*[\n.!?]|[^\n.!?]+")])
def test_cuts_equal_those_by_pattern(spark, unit, pattern):
    rows = [(i, text) for i, text in enumerate(TEXTS * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = fim.fill_in_middle(docs, unit=unit).collect()
    assert len(got) == len(rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert r["text"] == rows[r["doc_id"]][1]
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == by_pattern(r["doc_id"], r["text"], pattern)
        assert fim.restore(r["output"], r["form"]) == (r["text"] or "")


def test_share_of_plain_texts_and_odd_columns(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc", "kept", 1) for i in range(300)] + [(None, "a\nb", None, 2)], "doc_id long, text string, output string, _key long")
    got = fim.fill_in_middle(docs, percent=30, spm_percent=0)
    assert got.columns == ["doc_id", "text", "_key", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    forms = [r["form"] for r in got.collect()]
    assert set(forms) == {"plain", "psm"} and 60 < forms.count("psm") < 120
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_whole_documents(spark, sf_tiny):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    got = fim.fill_in_middle_digests(spark, sf_tiny).collect()
    assert len(got) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in got:
        *cut, output = by_pattern(r["doc_id"], texts[r["doc_id"]], r"[^\n]*\n|[^\n]+")
        assert [r["n"], r["form"], r["prefix_chars"], r["middle_chars"]] == cut
        assert (r["output_sha256"], r["restored_sha256"]) == (sha(output), sha(texts[r["doc_id"]] or ""))
