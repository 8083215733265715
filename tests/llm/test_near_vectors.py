import numpy as np
import pytest

from corpusflow.llm import near_vectors as N


def by_all_pairs(ids, vectors, least=0.95):
    """Per row the number of linked rows and the smallest id reachable."""
    v = np.array(vectors, dtype=np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= least
    np.fill_diagonal(linked, False)
    group = list(ids)
    while True:
        new = [min([group[i], *(group[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(ids))]
        if new == group:
            return {i: (int(n), g) for i, n, g in zip(ids, linked.sum(axis=1), group)}
        group = new


def result(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


@pytest.fixture(scope="module")
def clustered():
    """Made-up vectors: loose ones, pairs, a chain, a large dense group and many exact copies."""
    rng = np.random.default_rng(5)
    loose = rng.normal(size=(700, 16))
    pairs = loose[:200] + rng.normal(size=(200, 16)) * 0.1
    dense = rng.normal(size=16) + rng.normal(size=(500, 16)) * 0.05
    copies = np.repeat(loose[300:301], 150, axis=0) * 3.0
    vectors = np.concatenate([loose, pairs, dense, copies])
    return rng.permutation(len(vectors)) - 100, vectors


def test_links_equal_those_of_all_pairs(spark, clustered):
    ids, vectors = clustered
    docs = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>").repartition(5)
    assert result(N.near_vectors(docs)) == by_all_pairs([int(i) for i in ids], vectors)


def test_large_clusters_are_searched_in_parts(spark, clustered, monkeypatch):
    # Parts of 200 vectors: about twenty overlapping clusters; with two centroids each has many parts.
    monkeypatch.setattr(N, "PART_ROWS", 200)
    ids, vectors = clustered
    docs = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    expected = by_all_pairs([int(i) for i in ids], vectors)
    for most in (4096, 2):
        monkeypatch.setattr(N, "MAX_CLUSTERS", most)
        found = result(N.near_vectors(docs))
        assert found.keys() == expected.keys()
        assert all(found[i][0] <= expected[i][0] for i in found)
        assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in expected.values())


def test_odd_vectors_link_with_nothing(spark):
    nan = float("nan")
    rows = [
        (1, [1.0, 0.0], "a"), (2, [1.0, 0.1], "a"), (3, [0.0, 0.0], "b"), (4, [0.0, 0.0], "b"), (5, None, "c"), (6, None, "c"),
        (7, [nan, 1.0], "c"), (8, [None, 1.0], "c"), (9, [float("inf"), 1.0], "c"), (10, [1e200, 0.0], "d"), (11, [1e-200, 0.0], "d"),
        (12, [1.0], "e"), (13, [2.0], "e"), (None, [1.0, 0.0], "f"), (14, [], "g"), (15, [-1.0, 0.0], "h"),
    ]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit string")
    got = N.near_vectors(docs)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    groups = {1: 1, 2: 1, 10: 1, 11: 1, 12: 12, 13: 12}
    assert result(got) == {i: ({1: 3, 12: 1}.get(groups.get(i), 0), groups.get(i, i)) for i, *_ in rows}
    assert got.where("kept and n_links > 0").count() == 2
    assert N.near_vectors(docs.limit(0)).count() == 0


def test_recall_on_stored_embeddings(spark, sf_small):
    source = spark.read.parquet(f"{sf_small}/embeddings.parquet").toPandas()
    expected = by_all_pairs(source["vec_id"].tolist(), np.stack(source["embedding"]))
    assert result(N.near_copies_of_embeddings(spark, sf_small)) == expected
