import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.llm.decontaminate import benchmark_hits, contamination_report, drop_contaminated, with_verdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[i : i + 13]), set()).update([str(name)] if name is not None else [])
    out = {}
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (x := tuple(w[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[x]
        out[key] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def sample_rows():
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 50, n))
    items = [(i, text(n)) for i, n in enumerate([40, 20, 13, 12, 5, 1, 30])] + [(7, None), (None, text(15)), (2, "Été, 3!"), (1, text(14)), (9, "..."), (3, "Été, 3!")]
    docs = [(i, text(n)) for i, n in enumerate(rng.integers(1, 300, 60))]
    for i, (_, item) in enumerate(items):
        docs.append((100 + i, f"{text(30)}; {(item or '').upper()} - {text(10 + 60 * i)}"))
        docs.append((200 + i, f"{text(30)} {' '.join((item or '').split()[:12])} {text(9)}"))
    return docs + [(300, None), (301, ""), (302, "?!"), (303, "ÉTÉ 3"), (304, "été 3")], items


@pytest.mark.parametrize("block_bytes", [1 << 23, 150])
def test_hits_equal_brute_force(spark, block_bytes):
    docs, items = sample_rows()
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_words", F.lit("clashing name"))
    got = with_verdict(benchmark_hits(rows, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["hit_items"], r["contaminated"]) for r in got.collect()}
    assert got == brute(docs, items)


def test_contaminated_documents_are_dropped_and_columns_kept(spark):
    docs, items = sample_rows()
    rows = spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, v in brute(docs, items).items() if not v[3]}
    assert drop_contaminated(rows, benchmark.limit(0)).count() == len(docs)
    assert drop_contaminated(rows.limit(0), benchmark).count() == 0


def test_report_on_stored_tables_equals_brute_force(spark, sf_tiny):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf_tiny}/{name}.parquet").select(*columns).collect()]
    want = brute(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    for r in contamination_report(spark, sf_tiny).collect():
        n_words, n_hit, items, verdict = want.pop(r["doc_id"])
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (n_words, n_hit, len(items), digest, verdict)
    assert not want
