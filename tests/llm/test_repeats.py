import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpusflow.llm import repeats
from corpusflow.llm.repeats import repeated_passages, without_repeats


def brute(rows, length=400):
    texts = {key: (text or "").encode() for key, text in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for key, t in texts.items():
        removed = np.zeros(len(t) + 2, dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                removed[i + 1 : i + length + 1] = True
        spans = int((np.diff(removed.astype(int)) == 1).sum())
        kept = bytes(b for b, r in zip(t, removed[1:-1]) if not r)
        out[key] = (len(t), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def result(df):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in df.collect()}


@pytest.mark.parametrize("group_runs,group_bytes", [(repeats.GROUP_RUNS, repeats.GROUP_BYTES), (2, 3000)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, group_runs, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_RUNS", group_runs)
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    rng = np.random.default_rng(8)
    text = lambda n: "".join(rng.choice(list("abcdeé 𝒳\n"), n))
    a, b, c = text(1500), text(360), text(395)
    texts = [a, a, "x" + a[:700], a[300:690] + "y", text(50) + b + "z" + text(90), b + "z" + text(100), c, c, None, "", "ab" * 700, "q" * 399, "q" * 400]
    texts += ["r" * 401, "left " + a[100:900] + " right", "other " + a[101:899] + " end", a[:450] + a[:450], text(300) * 3]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(without_repeats(docs)) == brute(rows)
    assert without_repeats(docs.limit(0)).count() == 0


def test_stored_documents_equal_brute_force(spark, sf_tiny):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()]
    assert result(repeated_passages(spark, sf_tiny)) == brute(rows)


def test_strings_of_a_frequent_line_are_sent_once(monkeypatch):
    monkeypatch.setattr(repeats, "PORTION_STRINGS", 4000)
    rng = np.random.default_rng(3)
    text = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    line = text(450)
    texts = [text(60) + line + text(60) for _ in range(100)]
    rows = [{"id": i, "text": t, "runs": [{"start": 0, "n": len(t) - 399}]} for i, t in enumerate(texts)]
    schema = pa.schema([("part", pa.int64())] + [(name, pa.binary()) for name in ("strings", "ids", "starts", "counts")])
    seen = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    want = {(i, k) for i, t in enumerate(texts) for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1}
    sent = {}
    for parts in (1, 50):
        packed = [row for batch in repeats._packed_strings(parts)(iter([pa.RecordBatch.from_pylist(rows)])) for row in batch.to_pylist()]
        strings = [np.frombuffer(row["strings"], dtype=np.uint64) for row in packed if row["strings"]]
        sent[parts] = sum(map(len, strings))
        found = set()
        for part in range(parts):
            group = pa.RecordBatch.from_pylist([row for row in packed if row["part"] == part], schema=schema)
            for batch in repeats._repeated_strings(iter([group])):
                found |= {(r["id"], r["start"] + k) for r in batch.to_pylist() for k in range(r["n"])}
        assert found == want
    # 120 strings of each text are its own at most; the 51 of the line are sent once by each of five portions.
    assert sent[1] == sent[50] <= 100 * 120 + 5 * 51


def test_rows_may_share_a_key_or_have_none(spark):
    rng = np.random.default_rng(3)
    long, other = ("".join(rng.choice(list("abcde "), n)) for n in (900, 500))
    rows = [(1, long), (1, "short"), (None, long[200:]), (None, None), (2, other)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.columns[0] == "doc_id"
    want = [(1, 900, 700), (1, 5, 0), (None, 700, 700), (None, 0, 0), (2, 500, 0)]
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in got.collect()) == Counter(want)
