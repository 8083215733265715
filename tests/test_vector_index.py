import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusflow.functions.text import content_id
from corpusflow.operators import search as SR
from corpusflow.operators import vector_index as VI
from corpusflow.plans import corpus_jobs, search_jobs
from corpusflow.plans.params import STORE_CONTENT_KEY
from corpusflow.sources import RunFolder

DIM = 6


def ranked(df):
    return sorted((r.query_id, r.rank, r.id, r.score) for r in df.collect())


@pytest.fixture
def vectors():
    rng = np.random.default_rng(8)
    return {f"d{i:03d}": rng.normal(size=DIM).tolist() for i in range(300)}


def test_a_saved_index_follows_its_corpus(spark, vectors):
    rng = np.random.default_rng(9)
    table = lambda rows: spark.createDataFrame(list(rows.items()), "id string, embedding array<float>")
    queries = spark.createDataFrame([(i, rng.normal(size=DIM).tolist()) for i in range(12)], "query_id long, embedding array<float>")
    out = RunFolder(spark, "test_vector_index")
    saved = VI.create(out, table(vectors), dim=DIM)
    first = ranked(SR.knn(table(vectors), queries, k=7, dim=DIM))
    versions = [(saved, first)]
    # Vectors added, moved twice, zeroed, cleared and made too short.
    steps = [
        {"new": [1.0] * DIM, "d001": [2.0] * DIM, "d002": None, "d003": [1.0], "d004": [0.0] * DIM, "absent": None},
        {"d001": [-2.0] * DIM, "d002": [3.0] * DIM, "new": None, "d005": [1.0, None, 0.0, 0.0, 0.0, 0.0]},
        {},
    ]
    for number, changes in enumerate(steps):
        vectors = vectors | changes
        saved = VI.update(out, saved, table(changes) if changes else table({"x": None}).limit(0), f"index_{number}", dim=DIM)
        versions.append((saved, ranked(SR.knn(table(vectors), queries, k=7, dim=DIM))))
    versions.append((VI.compact(out, saved, "compacted"), versions[-1][1]))
    for version, expected in versions:
        assert ranked(SR.ivf_search(*VI.read(spark, version), queries, k=7, n_probe=1000, dim=DIM)) == expected
    current = {r.id for r in VI.read(spark, saved)[0].collect()}
    assert current == {i for i, v in vectors.items() if v and len(v) == DIM and None not in v}


def test_an_index_of_nothing_takes_documents(spark):
    out = RunFolder(spark, "test_vector_index")
    none = spark.createDataFrame([], "id string, embedding array<float>")
    saved = VI.update(out, VI.create(out, none, dim=2), spark.createDataFrame([("a", [1.0, 2.0])], none.schema), "filled", dim=2)
    queries = spark.createDataFrame([(1, [1.0, 2.0])], "query_id long, embedding array<float>")
    assert [(q, r, i) for q, r, i, _ in ranked(SR.ivf_search(*VI.read(spark, saved), queries, dim=2))] == [(1, 1, "a")]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_refreshed_index_answers_from_the_patched_corpus(spark, folder):
    patched = corpus_jobs.apply_patches(spark, folder)
    exact = ranked(SR.knn(patched, search_jobs.query_vectors(spark, folder), k=10))
    whole = ranked(search_jobs.refresh_search_index(spark, folder, n_probe=10**6))
    assert [r[:3] for r in whole] == [r[:3] for r in exact]
    near = ranked(search_jobs.refresh_search_index(spark, folder))
    found = {(q, i) for q, _, i, _ in near}
    assert len(found) == len(near)
    assert len(found & {(q, i) for q, _, i, _ in exact}) >= 0.9 * len(exact)


def test_known_items_rank_as_by_brute_force(spark, folder):
    vectors = {r["text"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embedder_vectors.parquet").collect() if r["embedding"] is not None}
    usable = lambda v: v is not None and len(v) == 64 and None not in v and any(v)
    stored = {}
    for r in spark.read.parquet(f"{folder}/corpus_rows.parquet").collect():
        v = r["embedding"] if r["embedding"] is not None else vectors.get(r["text"])
        stored[r["id"]] = np.array(v, dtype=np.float64) if usable(v) else None
    matrix = np.stack([v / np.linalg.norm(v) for v in stored.values() if v is not None])
    queries = spark.read.parquet(f"{folder}/query_texts.parquet").where("query is not null")
    expected = {}
    for r in queries.select("query_id", "query", content_id("query", STORE_CONTENT_KEY).alias("id")).collect():
        if r["id"] in stored:
            query, document = vectors.get(r["query"]), stored[r["id"]]
            if usable(query) and document is not None:
                q = np.array(query, dtype=np.float64) / np.linalg.norm(query)
                score = q @ document / np.linalg.norm(document)
                expected[r["query_id"]] = (r["id"], score, 1 + np.count_nonzero(matrix @ q > score + 1e-9))
            else:
                expected[r["query_id"]] = (r["id"], None, None)
    got = {r["query_id"]: (r["doc_id"], r["score"], r["rank"]) for r in search_jobs.known_item_ranks(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for query_id, (doc_id, score, rank) in got.items():
        assert (doc_id, rank) == (expected[query_id][0], expected[query_id][2])
        assert score == pytest.approx(expected[query_id][1], abs=1e-9) if score is not None else expected[query_id][1] is None


def test_higher_scores_count_over_all_blocks(spark, vectors):
    corpus = spark.createDataFrame(list(vectors.items()), "id string, embedding array<float>").repartition(4)
    query = [1.0, 0.5, 0.0, 0.0, 0.0, -1.0]
    queries = spark.createDataFrame([(i, query, s) for i, s in enumerate((-1.0, 0.0, 0.5, 2.0))], "query_id long, embedding array<float>, score double")
    got = {r["query_id"]: r["higher"] for r in SR.higher_scores(corpus, queries, DIM, block_bytes=7 * 4 * DIM).collect()}
    scores = [np.dot(query, v) / np.linalg.norm(query) / np.linalg.norm(np.float32(v)) for v in vectors.values()]
    assert got == {i: sum(x > s for x in scores) for i, s in enumerate((-1.0, 0.0, 0.5, 2.0))}


def _pair_of_blocks(documents, queries, wanted):
    lists = lambda x: pa.array([list(x)])
    return pa.RecordBatch.from_arrays(
        [lists(f"{i:06d}" for i in range(len(documents))), pa.array([documents.tobytes()]), lists(range(len(queries))), lists(map(float, wanted)), pa.array([queries.tobytes()])],
        names=["ids", "vectors", "query_ids", "values", "query_vectors"],
    )


def test_the_best_of_a_pair_of_blocks_are_exact():
    rng = np.random.default_rng(3)
    documents, queries = rng.normal(size=(3000, DIM)).astype(np.float32), rng.normal(size=(40, DIM)).astype(np.float32)
    # Closer together than single precision tells apart, equal, and without a direction.
    documents[:600] = queries[0] + rng.normal(size=(600, DIM)).astype(np.float32) * np.float32(1e-5)
    documents[600:900] = documents[0]
    documents[900:905] = 0
    queries[1] = 0
    wanted = [(1, 5, 10, 50, 3001)[i % 5] for i in range(40)]
    found = pa.Table.from_batches(SR._best(DIM)(iter([_pair_of_blocks(documents, queries, wanted)]))).to_pandas()
    a, b = documents.astype(np.float64), queries.astype(np.float64)
    for i, k in enumerate(wanted):
        lengths = np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("i,i->", b[i], b[i]))
        with np.errstate(invalid="ignore"):
            score = np.einsum("ij,ij->i", a, np.broadcast_to(b[i], a.shape)) / lengths
        got = found[found["query_id"] == i].sort_values(["score", "id"], ascending=[False, True], na_position="last").head(k)
        expected = np.sort(np.where(np.isnan(score), -2, score))[::-1][:k]
        assert len(got) == min(k, 3000) == got["id"].nunique()
        np.testing.assert_allclose(got["score"].fillna(-2), expected, atol=1e-14)
        np.testing.assert_allclose(got["score"].fillna(-2), np.where(np.isnan(score), -2, score)[got["id"].astype(int)], atol=1e-14)


def test_a_pair_of_full_blocks_needs_little_memory():
    rng = np.random.default_rng(4)
    documents, queries = rng.normal(size=(SR.BLOCK_BYTES // 256, 64)).astype(np.float32), rng.normal(size=(100, 64)).astype(np.float32)
    batch = _pair_of_blocks(documents, queries, [10] * 100)
    tracemalloc.start()
    try:
        assert sum(x.num_rows for x in SR._best(64)(iter([batch]))) == 1000
        assert tracemalloc.get_traced_memory()[1] < 8 * SR.BLOCK_BYTES
    finally:
        tracemalloc.stop()


def test_documents_are_packed_once_and_reach_a_worker_pair_by_pair(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    held = spark.conf.get(setting, None)
    spark.conf.unset(setting)
    size = 4 * DIM * 20
    monkeypatch.setattr(SR, "BLOCK_BYTES", size)
    vectors = F.array(*[(F.col("id") + i).cast("float") for i in range(DIM)]).alias("embedding")
    corpus = spark.range(100).coalesce(1).select(F.col("id").cast("string").alias("id"), vectors)
    queries = spark.range(20).select(F.col("id").alias("query_id"), F.lit(3).alias("value"), vectors)
    try:
        pairs = SR._grid(corpus, queries, DIM, size)
        assert "MapInArrow" not in pairs._jdf.queryExecution().executedPlan().toString()
        count = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
        batches = [r["n"] for r in pairs.mapInArrow(count, "n long").collect()]
        assert sum(batches) >= 5 * 4 and max(batches) == 1
    finally:
        spark.conf.unset(setting)
        if held is not None:
            spark.conf.set(setting, held)


def test_centroids_that_stay_are_not_sent_back():
    centroids = np.array([[1.0, 0.0], [0.0, 1.0], [0.6, 0.8]])
    stats = pa.table({"cell": pa.array([0, 1, 0], pa.int32()), "n": [1, 2, 1], "sums": [[1.0, 0.0], [1.0, 1.0], [1.0, 0.0]]})
    moved = SR._moved_centroids(SimpleNamespace(value=centroids))(stats).to_pylist()
    assert [(r["cell"], r["centroid"] and np.frombuffer(r["centroid"]).tolist()) for r in moved] == [(0, None), (1, [0.5, 0.5])]
