import numpy as np
import pytest

from corpusflow.llm import whitening as W


def test_polynomial_equals_product_of_roots(spark):
    # A matrix with equal eigenvalues and a null space: 7, 7, 7, 3, 0.
    matrix = np.diag([7, 7, 7, 3, 0]).astype(object)
    polynomial = W.characteristic_polynomial(spark, matrix)
    assert polynomial == [int(round(c)) for c in np.poly([7, 7, 7, 3, 0])[::-1]]
    assert [W.roots_above(polynomial, x) for x in (-1, 0, 2, 3, 6, 7)] == [5, 4, 4, 3, 3, 0]
    assert W.largest_roots(polynomial, 8, 24) == [6, 6, 6, 2]


def test_polynomial_of_a_full_matrix(spark):
    a = np.random.default_rng(4).integers(-50, 50, (9, 30))
    matrix = (a @ a.T).astype(object)
    polynomial = W.characteristic_polynomial(spark, matrix)
    for x in (0, 1, -3, 1000):
        # By fraction-free elimination.
        m = [[int(x * (i == j)) - int(matrix[i, j]) for j in range(9)] for i in range(9)]
        sign, last = 1, 1
        for k in range(8):
            if m[k][k] == 0:
                swap = next(i for i in range(k + 1, 9) if m[i][k])
                m[k], m[swap], sign = m[swap], m[k], -sign
            for i in range(k + 1, 9):
                for j in range(k + 1, 9):
                    m[i][j] = (m[i][j] * m[k][k] - m[i][k] * m[k][j]) // last
            last = m[k][k]
        assert sum(c * x**k for k, c in enumerate(polynomial)) == sign * m[8][8]


def by_numpy(vectors, components=8):
    x = np.floor(1024 * np.asarray(vectors, dtype=np.float64))
    centred = x - x.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / len(x))
    e, u = e[::-1][:components], u[:, ::-1][:, :components]
    return centred @ u / np.sqrt(e), e / np.trace(centred.T @ centred / len(x))


def table(rows, n, components):
    out = np.full((n, components), np.nan)
    for r in rows:
        out[r["vec_id"], r["component"] - 1] = r["whitened"]
    return out


def test_whitened_vectors_equal_a_decomposition(spark, sf_tiny):
    source = spark.read.parquet(f"{sf_tiny}/embeddings.parquet").orderBy("vec_id").toPandas()
    got = W.whitened_embeddings(spark, sf_tiny).collect()
    expected, shares = by_numpy(np.stack(source["embedding"]))
    found = table([r for r in got], len(source), 8)
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-8
    assert {r["component"]: r["explained"] for r in got} == pytest.approx(dict(enumerate(shares, 1)), rel=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-9
    x = [[int(np.floor(1024 * float(c))) + W.OFFSET for c in v] for v in source["embedding"]]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviation = {int(k): sum((n * c - s) ** 2 for c, s in zip(row, sums)) for k, row in zip(source["vec_id"], x)}
    assert all(r["deviation"] == deviation[r["vec_id"]] and r["n"] == n for r in got)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Equal variance along two axes, none along the third.
    good = [(0, [1.0, 0.0, 5.0]), (1, [-1.0, 0.0, 5.0]), (2, [0.0, 1.0, 5.0]), (3, [0.0, -1.0, 5.0])]
    bad = [(4, None), (5, [nan, 0.0, 0.0]), (6, [inf, 0.0, 0.0]), (7, [1.0]), (8, []), (9, [1.0, None, 2.0])]
    schema = "vec_id long, embedding array<double>"
    got = W.whiten(spark.createDataFrame(good + bad, schema)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, c) for i in range(4) for c in (1, 2)]
    assert all(r["explained"] == pytest.approx(0.5) and r["identity_error"] < 1e-9 and r["n"] == 4 for r in got)
    assert W.whiten(spark.createDataFrame(bad[:3], schema)).count() == 0
    assert W.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], schema)).count() == 0


def test_entries_too_large_for_doubles_stay_exact(spark):
    rows = [(0, [3e15, 0.5]), (1, [-1e15, 1.5]), (2, [2e15 + 4, 0.25]), (3, [1e300, 0.0])]
    got = W.whiten(spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")).collect()
    x = [[int(1024 * c) for c in v] for _, v in rows[:3]]
    sums = [sum(column) for column in zip(*x)]
    expected = {i: sum((3 * c - s) ** 2 for c, s in zip(row, sums)) for i, row in enumerate(x)}
    assert {r["vec_id"]: int(r["deviation"] or 0) for r in got} == {i: d if d < 10**38 else 0 for i, d in expected.items()}
    assert W.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 8
