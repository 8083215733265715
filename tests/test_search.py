import math
import random

import pytest
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.operators import search as SR

import datetime as dt

T0 = dt.datetime(2026, 3, 2)


def corpus_df(spark, vectors):
    return spark.createDataFrame([(i, "t", T0, v, None) for i, v in vectors], S.CORPUS)


def cos(a, b):
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return None
    return sum(x * y for x, y in zip(a, b)) / (na * nb)


def test_ranking_order(spark):
    corpus = corpus_df(spark, [("01", [1.0, 0.0, 0.0]), ("02", [0.0, 1.0, 0.0])])
    out = SR.topk(corpus, [0.9, 0.1, 0.0], k=2, dim=3).collect()
    assert [r.id for r in out] == ["01", "02"]
    assert [round(r.score, 6) for r in out] == [0.993884, 0.110432]


def test_search_edges(spark):
    corpus = corpus_df(
        spark,
        [("a", [1.0, 0.0, 0.0]), ("b", None), ("c", [0.0, 0.0, 0.0]), ("d", [1.0, 1.0]), ("e", [1.0, None, 0.0]), ("f", [0.0, 1.0, 0.0])],
    )
    assert SR.topk(corpus, [1.0, 0.0, 0.0], k=0, dim=3).count() == 0
    out = SR.topk(corpus, [1.0, 0.0, 0.0], k=10, dim=3).collect()
    assert [r.id for r in out] == ["a", "f", "c"] and out[-1].score is None
    with pytest.raises(ValueError):
        SR.topk(corpus, None, dim=3)
    with pytest.raises(ValueError):
        SR.topk(corpus, [1.0, 0.0], dim=3)
    untyped = SR.topk(corpus, [1.0, 0.0], k=10, dim=None).collect()
    assert [r.id for r in untyped] == ["d"]


def random_corpus(n, dim, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = [rnd.gauss(0, 1) for _ in range(dim)]
        if i % 17 == 0:
            v = [0.0] * dim
        if i % 23 == 0:
            v = v[: dim - 1]
        rows.append((f"d{i:05d}", v))
    # Exact copies make ties that only the id can break.
    rows.append(("d99998", rows[1][1]))
    rows.append(("d99999", rows[1][1]))
    return rows


def brute_force(rows, queries, k, dim):
    out = {}
    for qid, q in queries:
        scored = [(cos(q, v), i) for i, v in rows if v is not None and len(v) == dim]
        scored.sort(key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
        out[qid] = [i for _, i in scored[:k]]
    return out


def test_knn_matches_brute_force(spark):
    dim = 8
    rows = random_corpus(400, dim, 1)
    rnd = random.Random(2)
    queries = [(j, [rnd.gauss(0, 1) for _ in range(dim)]) for j in range(30)] + [(99, rows[1][1])]
    corpus = corpus_df(spark, rows).repartition(5)
    qdf = spark.createDataFrame(queries, "query_id long, embedding array<float>")
    got = {}
    for r in SR.knn(corpus, qdf, k=7, dim=dim, block_bytes=11 * 4 * dim).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id))
    want = brute_force([(i, [float(x) for x in v]) for i, v in rows], [(q, v) for q, v in queries], 7, dim)
    assert {q: [i for _, i in sorted(v)] for q, v in got.items()} == want


def test_ivf_probing_every_cell_equals_knn(spark):
    dim = 8
    rows = [r for r in random_corpus(300, dim, 4) if len(r[1]) == dim and any(r[1])]
    corpus = corpus_df(spark, rows)
    assignments, centroids = SR.build_ivf(corpus, dim=dim)
    cells = centroids.count()
    assert cells == math.ceil(math.sqrt(len(rows)))
    # Fixed point: every centroid is the mean of its cell, and each vector sits in its best cell.
    a = {r.id: r.cell for r in assignments.collect()}
    cents = {r.cell: r.centroid for r in centroids.collect()}
    units = {i: [x / math.sqrt(sum(y * y for y in v)) for x in v] for i, v in rows}
    for c, cent in cents.items():
        members = [units[i] for i, cc in a.items() if cc == c]
        assert members, "empty cell"
        mean = [sum(col) / len(members) for col in zip(*members)]
        assert max(abs(x - y) for x, y in zip(mean, cent)) < 1e-6
    for i, c in a.items():
        sims = {cc: cos(units[i], cent) for cc, cent in cents.items()}
        assert sims[c] >= max(sims.values()) - 1e-9
    rnd = random.Random(9)
    qdf = spark.createDataFrame([(j, [rnd.gauss(0, 1) for _ in range(dim)]) for j in range(20)], "query_id long, embedding array<float>")
    exact = sorted((r.query_id, r.rank, r.id) for r in SR.knn(corpus, qdf, k=5, dim=dim).collect())
    full = sorted((r.query_id, r.rank, r.id) for r in SR.ivf_search(assignments, centroids, qdf, k=5, n_probe=cells, dim=dim).collect())
    assert exact == full
    approx = SR.ivf_search(assignments, centroids, qdf, k=5, n_probe=max(1, cells // 3), dim=dim)
    recall = SR.recall_at_k(approx, SR.knn(corpus, qdf, k=5, dim=dim)).collect()[0].recall
    assert 0.0 < recall <= 1.0


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(21)
    dim = 6
    base = [[rnd.gauss(0, 1) for _ in range(dim)] for _ in range(60)]
    rows = []
    for i, v in enumerate(base):
        rows.append((f"b{i:03d}", v))
        if i % 4 == 0:
            rows.append((f"n{i:03d}", [x + rnd.gauss(0, 0.01) for x in v]))
        if i % 9 == 0:
            rows.append((f"x{i:03d}", list(v)))
    rows.append(("zero", [0.0] * dim))
    corpus = corpus_df(spark, rows)
    got = {(r.id_a, r.id_b) for r in SR.near_duplicates(corpus, 0.999, dim=dim, bucket_rows=5).collect()}
    want = set()
    for i, (a, va) in enumerate(rows):
        for b, vb in rows[i + 1 :]:
            s = cos(va, vb)
            if s is not None and s >= 0.999:
                want.add(tuple(sorted((a, b))))
    assert got == want and len(want) > 10


def test_knn_with_a_k_per_query(spark):
    dim = 5
    rows = random_corpus(150, dim, 31)
    rnd = random.Random(32)
    ks = [1, 3, 4, 9, 200]
    queries = [(j, [rnd.gauss(0, 1) for _ in range(dim)], ks[j % len(ks)]) for j in range(15)]
    corpus = corpus_df(spark, rows).repartition(3)
    qdf = spark.createDataFrame(queries, "query_id long, embedding array<float>, k int")
    got = {}
    for r in SR.knn(corpus, qdf, dim=dim, k_col="k").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id))
    fl = [(i, [float(x) for x in v]) for i, v in rows]
    for qid, v, k in queries:
        want = brute_force(fl, [(qid, v)], k, dim)[qid]
        assert [i for _, i in sorted(got[qid])] == want


def test_a_query_with_a_null_element_scores_null(spark):
    corpus = corpus_df(spark, [("b", [1.0, 0.0]), ("a", [0.0, 1.0]), ("c", [1.0, 1.0])])
    qdf = spark.createDataFrame([(1, [1.0, None]), (2, [1.0, 0.0])], "query_id long, embedding array<float>")
    got = sorted((r.query_id, r.rank, r.id, r.score) for r in SR.knn(corpus, qdf, k=2, dim=2).collect())
    assert got[:2] == [(1, 1, "a", None), (1, 2, "b", None)]
    assert [(r[2], round(r[3], 6)) for r in got[2:]] == [("b", 1.0), ("c", 0.707107)]


def test_index_of_few_or_no_vectors(spark):
    corpus = corpus_df(spark, [("a", [1.0, 0.0]), ("b", [0.0, 0.0]), ("c", [0.5, 1.0]), ("d", None), ("e", [0.0, 0.0])])
    queries = spark.createDataFrame([(1, [1.0, 0.1]), (2, [0.0, 1.0])], "query_id long, embedding array<float>")
    for rows in (corpus, corpus.where("id in ('b', 'd')"), corpus.limit(0)):
        assignments, centroids = SR.build_ivf(rows, dim=2, fixed_point=False)
        index = assignments.unionByName(SR.without_direction(rows, 2))
        hits = SR.ivf_search(index, centroids, queries, k=10, n_probe=100, dim=2)
        assert hits.orderBy("query_id", "rank").collect() == SR.knn(rows, queries, k=10, dim=2).orderBy("query_id", "rank").collect()
    assert SR.near_duplicates(corpus.limit(0), dim=2).count() == 0
