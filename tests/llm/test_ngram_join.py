import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpusflow.llm import ngram_join
from corpusflow.llm.components import components
from corpusflow.llm.ngram_join import PrefixTree, distinct_texts, similar_groups


def brute_groups(rows, size, percent):
    sets = {}
    for key, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted([find(a), find(b)])
                root[y] = x
    return {key: (len(sets[key]), find(key)) for key in keys}


def near_copies(seed=5):
    """Random texts, copies with a few words changed, and texts around a shared passage."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "été", "ß"]
    words = lambda n: [vocabulary[i] for i in rng.integers(0, len(vocabulary), n)]
    passage, texts = words(60), []
    for length in (3, 9, 12, 25, 60, 200, 380, 420, 470, 900):
        base = words(length)
        texts.append(base)
        for changes in (0, 1, 1, 2, 3, 4, 6, 9, 14, 20, 30):
            copy = list(base)
            for at in rng.integers(0, length, changes):
                copy[at] = "changed" + str(rng.integers(0, 9))
            texts.append(copy if changes % 2 else copy + words(changes // 3))
    texts += [words(40) + passage + words(20) for _ in range(20)]
    # Texts that lie whole in one with a word more: 4 of 5 five-word shingles, 9 of 10 three-word shingles.
    for length in (9, 12):
        longer = words(length)
        texts += [longer, longer[:-1]]
    rows = [(i * 7 % 1009, " ".join(t)) for i, t in enumerate(texts)]
    odd = [None, "", " \n\t", "One", "one", "ONE two", "one\ttwo", "one two three", "a b c d e f g"]
    return rows + [(2000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("size,percent,block_bytes", [(3, 90, 1 << 24), (5, 80, 1 << 24), (3, 90, 5000), (2, 60, 20000)])
def test_groups_equal_brute_force(spark, size, percent, block_bytes):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = similar_groups(docs, size=size, percent=percent, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(rows, size, percent)
    assert len(got) == len(rows)


def test_one_text_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", 1), (3, "a b c d e f", 2), (9, "x y z", 3), (8, None, 4), (7, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = distinct_texts(docs)
    assert got.columns == docs.columns
    assert sorted(r["doc_id"] for r in got.collect()) == [3, 7, 8, 9]
    assert distinct_texts(docs.limit(0)).count() == 0


def test_rows_without_a_key_stay_and_repeated_rows_stay_once(spark):
    rows = [("a b c d e f", None), ("a b c d e f", None), (None, None), ("a b c d e f", 4), ("a b c d e f", 4), ("a b c d e f", 6), (None, 7), (None, 7), ("x y", 8)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    got = distinct_texts(docs)
    assert got.columns == docs.columns
    want = [("a b c d e f", None), ("a b c d e f", None), (None, None), ("a b c d e f", 4), (None, 7), ("x y", 8)]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_tree_search_finds_all_partners():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 500, 80)
    sets = [np.unique(np.concatenate([base[rng.random(80) < 0.93], rng.integers(0, 500, 3)])).astype(np.uint64) for _ in range(40)]
    tree = PrefixTree(sets)
    for i, a in enumerate(sets):
        want = [j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
        assert sorted(tree.partners(i, 80, np.ones(40, dtype=bool))) == want


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60), (61, None)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {50: 50, 51: 50, 52: 50}
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_partners_show_all_shingles_that_count():
    """What a set counts and a partner holds, the partner shows; no set lacks more than it may."""
    rng = np.random.default_rng(2)
    vocabulary = [f"v{i}" for i in range(5000)]
    show = ngram_join._shown_shingles(3, 90, 20)
    for length in (15, 60, 300, 2000):
        words = [vocabulary[i] for i in rng.integers(0, 5000, length)]
        texts = [words, words[: int(length * 0.95)], [*words[:-1], "changed"]]
        batch = pa.RecordBatch.from_pylist([{"id": i, "text": " ".join(t)} for i, t in enumerate(texts)])
        may_lack = next(ngram_join._names(3, 90, 20)(iter([batch]))).column("may_lack").to_pylist()
        shown = [next(show(iter([batch.slice(i, 1)]))).to_pylist() for i in range(3)]
        sets = [{tuple(t[k : k + 3]) for k in range(len(t) - 2)} for t in texts]
        for i in range(3):
            counted = {r["shingle"] for r in shown[i] if r["of"] % 2}
            assert len(counted) <= 60
            for j in (j for j in range(3) if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])):
                assert len(counted - {r["shingle"] for r in shown[j]}) <= may_lack[i]


def test_all_shingles_can_be_looked_at(spark):
    rows = near_copies(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_groups(docs, size=3, percent=90, exact=True).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(rows, 3, 90)
