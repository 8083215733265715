"""Cosine search over the corpus: exact and approximate.

* :func:`topk` ranks the corpus against one query vector with built-in
  expressions; Spark cuts the top k per partition before merging
  (``TakeOrderedAndProject``), so only ``k`` rows per partition move.
* :func:`knn` ranks the corpus against a whole table of query vectors. Both are
  packed once into blocks of bounded size and Spark joins every corpus block with
  every query block; a pair of blocks is scored with one matrix product and only
  its partial top k per query leaves the task. A group-limited window then keeps
  the global top k per query. The corpus is never shuffled, query vectors never
  pass through the driver, and no query-by-document pair table is built.
* :func:`higher_scores` counts, by the same blocks, how many documents beat a
  given score.
* :func:`build_ivf` and :func:`ivf_search` are an inverted-file index (Jégou,
  Douze and Schmid, TPAMI 2011): k-means cells over unit vectors, vectors
  written partitioned by cell, and search that reads only the cells nearest to
  each query and re-ranks exactly with the same kernel.

Scores are cosine similarity in double precision; a zero vector scores null
and ranks after every scored row; ties are broken by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow import schema as S
from corpusflow.functions import vectors as V
from corpusflow.session import ship_package
from corpusflow.sources.store import checkpoint

# Bytes of the vectors in one block of documents; blocks of queries hold a quarter of it,
# since every block of documents meets all of them.
BLOCK_BYTES = 16 * 1024 * 1024
# Bytes that the centroids of an index may take; every task holds them.
MAX_CENTROID_BYTES = 256 * 1024 * 1024
# Scores computed per matrix product (rows x queries), to bound worker memory.
_CELLS_PER_PRODUCT = 2_000_000
# Pairs of vectors that are compared one by one at a time.
_PAIRS_AT_ONCE = 32_000

HITS = "query_id bigint, id string, score double, k int"


def rank_order() -> list[Column]:
    """Score descending with nulls last, then id ascending."""
    return [F.col("score").desc_nulls_last(), F.col("id").asc()]


def _empty_hits(spark) -> DataFrame:
    return spark.createDataFrame([], "query_id bigint, rank int, id string, score double")


def topk(
    corpus: DataFrame,
    query: Sequence[float] | None,
    k: int = 10,
    dim: int | None = S.DECLARED_DIM,
    where: Column | None = None,
) -> DataFrame:
    """Exact cosine top-k for one query vector: ``rank``, ``id``, ``score``.

    Only vectors of exactly the query's length with no null element are
    ranked (null and other sizes are skipped). With ``dim=None`` the length is
    taken from the query. ``where`` filters rows before ranking. ``k <= 0``
    gives no rows; a null query, or one whose size differs from ``dim``, is an
    error.
    """
    if query is None:
        raise ValueError("query vector is null")
    q = [float(x) for x in query]
    if dim is not None and len(q) != dim:
        raise ValueError(f"query vector has {len(q)} elements, expected {dim}")
    rows = corpus if where is None else corpus.where(where)
    scored = rows.where(V.well_formed("embedding", len(q))).select("id", V.cosine_to("embedding", q).alias("score"))
    # As in :func:`knn`, a score that is not a number is none and ranks last.
    scored = scored.withColumn("score", F.when(~F.isnan("score"), F.col("score")))
    if k <= 0:
        scored = scored.limit(0)
    top = scored.orderBy(*rank_order()).limit(max(k, 0))
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*rank_order())).alias("rank"), "id", "score")


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows; a null element is NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(len(vectors), -1)


def _packed(names: dict[str, str], block_bytes: int):
    """Pack consecutive rows of one ``cell`` into blocks: the named columns as lists, the vectors as bytes."""

    def block(rows: list[pa.RecordBatch], cell: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        own = table["cell"].to_numpy() == cell
        table = (table if own.all() else table.filter(pa.array(own))).combine_chunks().to_batches()[0]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table.column(name)) for name in names]
        vectors = _matrix(table.column("embedding"))
        # The matrix itself as one binary value, without a copy.
        packed = pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(np.array([0, vectors.nbytes], dtype=np.int32)), pa.py_buffer(vectors)])
        return pa.RecordBatch.from_arrays([pa.array([cell], pa.int32()), *lists, packed], names=["cell", *names.values(), "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            width = 4 * len(batch.column("embedding")[0]) if batch.num_rows else 1
            step = max(1, block_bytes // max(1, width))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                if held and size + len(part) * width > block_bytes:
                    yield from (block(held, cell) for cell in _cells(held))
                    held, size = [], 0
                held.append(part)
                size += len(part) * width
        if held:
            yield from (block(held, cell) for cell in _cells(held))

    return run


def _cells(rows: list[pa.RecordBatch]) -> list[int]:
    return np.unique(np.concatenate([r.column("cell").to_numpy() for r in rows])).tolist()


def _corpus_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    return rows.select("cell", "id", "embedding").mapInArrow(_packed({"id": "ids"}, block_bytes), "cell int, ids array<string>, vectors binary")


def _query_blocks(queries: DataFrame, by: str, block_bytes: int) -> DataFrame:
    """Written blocks of (``cell``, ``query_id``, ``value``, ``embedding``); ``value`` is a number for each query."""
    rows = queries.select("cell", "query_id", F.col("value").cast("double").alias("value"), "embedding").repartition(by)
    schema = "cell int, query_ids array<bigint>, `values` array<double>, vectors binary"
    blocks = rows.mapInArrow(_packed({"query_id": "query_ids", "value": "values"}, block_bytes), schema)
    return checkpoint(blocks.withColumnRenamed("vectors", "query_vectors"))


def _unit_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to unit length, in single precision, and which rows have a direction; the others become zero."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
    directed = np.isfinite(lengths) & (lengths > 0.0)
    units = np.zeros_like(vectors)
    np.divide(vectors, lengths[:, None], out=units, where=directed[:, None], casting="same_kind")
    return units, directed


def _cosines(a: np.ndarray, b: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
    """Cosines in double precision of the listed pairs of rows."""
    out = np.empty(len(rows_a))
    for first in range(0, len(out), _PAIRS_AT_ONCE):
        part = slice(first, first + _PAIRS_AT_ONCE)
        x, y = a[rows_a[part]].astype(np.float64), b[rows_b[part]].astype(np.float64)
        dot = lambda u, v: np.einsum("ij,ij->i", u, v)
        out[part] = dot(x, y) / (np.sqrt(dot(x, x)) * np.sqrt(dot(y, y)))
    return out


def _least_of_best(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a bound that at least ``k`` of its scores reach, close to its ``k``-th best."""
    width = scores.shape[1]
    groups = 16 * k
    if width > 2 * groups:
        # The k best of the groups' maxima are k different scores.
        whole = width // groups * groups
        scores = scores[:, :whole].reshape(len(scores), -1, groups).max(axis=1)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]


def _pairs(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For each pair of blocks: the documents' ids and vectors, the queries' ids, values and vectors."""
    for batch in batches:
        for row in range(batch.num_rows):
            side = lambda name: np.frombuffer(batch.column(name)[row].as_buffer(), dtype=np.float32).reshape(-1, dim)
            ids, query_ids, values = (batch.column(name)[row].values for name in ("ids", "query_ids", "values"))
            yield ids, side("vectors"), query_ids, values.to_numpy(), side("query_vectors")


def _best(dim: int):
    """Per pair of blocks the best documents of each query, as many as it wants.

    Single precision finds the documents that may be among them; only those are
    scored in double precision and ranked.
    """
    # Twice the largest error of a product of two unit vectors in single precision.
    margin = np.float32(2.5e-7 * (dim + 8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, documents, query_ids, wanted, queries in _pairs(batches, dim):
            by_id = pc.array_sort_indices(ids, null_placement="at_start").to_numpy().astype(np.int64)
            id_rank = np.empty(len(by_id), dtype=np.int64)
            id_rank[by_id] = np.arange(len(by_id))
            wanted = np.minimum(wanted, np.iinfo(np.int32).max).astype(np.int32)
            units, directed = _unit_rows(documents)
            query_units, asked = _unit_rows(queries)
            scored = np.flatnonzero(directed)
            units = (units if directed.all() else units[scored]).T
            undirected = by_id[~directed[by_id]]

            def hits(query: np.ndarray, document: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [query_ids.take(pa.array(query)), ids.take(pa.array(document)), pa.array(score, mask=np.isnan(score)), pa.array(wanted[query])],
                    names=["query_id", "id", "score", "k"],
                )

            # Queries that want about as many documents are ranked together.
            power = np.ceil(np.log2(np.maximum(wanted, 1))).astype(np.int64)
            for exponent in np.unique(power).tolist():
                k, same = 1 << exponent, np.flatnonzero(power == exponent)
                # Without a score, documents rank by id, after all that have one.
                for some, last in ((same[asked[same]], undirected[: max(0, k - len(scored))]), (same[~asked[same]], by_id[:k])):
                    for first in (steps := _row_steps(len(some) if len(last) else 0, len(last))):
                        part = some[first : first + steps.step]
                        yield hits(np.repeat(part, len(last)), np.tile(last, len(part)), np.full(len(part) * len(last), np.nan))
                same = same[asked[same]]
                for first in (steps := _row_steps(len(same) if len(scored) else 0, len(scored))):
                    part = same[first : first + steps.step]
                    scores = query_units[part] @ units
                    least = _least_of_best(scores, min(k, len(scored))) - margin
                    query, document = np.divmod(np.flatnonzero(scores >= least[:, None]), len(scored))
                    query, document = part[query], scored[document]
                    score = _cosines(queries, documents, query, document)
                    order = np.lexsort((id_rank[document], -score, query))
                    query, document, score = query[order], document[order], score[order]
                    keep = np.arange(len(query)) - np.searchsorted(query, query) < wanted[query]
                    yield hits(query[keep], document[keep], score[keep])

    return run


def final_topk(candidates: DataFrame, k: int, per_query: bool = False) -> DataFrame:
    """Global top k per query from partial candidates (a group-limited window).

    ``k`` is a literal bound, which lets Spark cut each partition to its top k
    per query before the shuffle (``WindowGroupLimit``); with ``per_query``
    each query then keeps only the ``k`` its candidates carry.
    """
    w = Window.partitionBy("query_id").orderBy(*rank_order())
    keep = F.col("rank") <= F.lit(k)
    if per_query:
        keep = keep & (F.col("rank") <= F.col("k"))
    return candidates.withColumn("rank", F.row_number().over(w)).where(keep).select("query_id", "rank", "id", "score")


def _send_single_pairs(spark: SparkSession) -> None:
    """Hand a Python worker one full pair of blocks at a time, not as many as fill Spark's usual batch.

    The batch size is a setting of the session; one that the session already has stays.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BLOCK_BYTES))


def _grid(corpus: DataFrame, queries: DataFrame, dim: int, block_bytes: int) -> DataFrame:
    """Every block of well-formed corpus vectors with every block of ``queries`` (``query_id``, ``value``, ``embedding``)."""
    ship_package(corpus.sparkSession)
    _send_single_pairs(corpus.sparkSession)
    everywhere = F.lit(0).alias("cell")
    documents = _corpus_blocks(corpus.where(V.well_formed("embedding", dim)).select(everywhere, "id", "embedding"), block_bytes)
    asked = queries.where(F.size("embedding") == dim).select(everywhere, "query_id", "value", "embedding")
    # Each block of documents is read again for every part of the queries, so it is packed once and written.
    documents = checkpoint(documents)
    # Executors fetch the written query blocks themselves; a broadcast would collect them first.
    return documents.drop("cell").crossJoin(_query_blocks(asked, "query_id", block_bytes // 4).drop("cell").hint("shuffle_replicate_nl"))


def knn(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    dim: int = S.DECLARED_DIM,
    k_col: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Exact cosine top-k for every query: ``query_id``, ``rank``, ``id``, ``score``.

    ``queries`` has ``query_id`` (unique) and a well-formed ``embedding``;
    with ``k_col`` each query's own k (positive) is read from that column.
    Ranked rows are corpus vectors of exactly ``dim`` elements with no null
    element; zero vectors rank last with a null score.
    """
    if k_col is None and k <= 0:
        return _empty_hits(corpus.sparkSession)
    asked = queries.select("query_id", F.col(k_col or "query_id").alias("value"), "embedding")
    bound = k
    if k_col:
        asked = checkpoint(asked)
        bound = asked.agg(F.max("value")).first()[0] or k
    else:
        asked = asked.withColumn("value", F.lit(k))
    candidates = _grid(corpus, asked, dim, block_bytes).mapInArrow(_best(dim), HITS)
    return final_topk(candidates, int(bound), per_query=k_col is not None)


def higher_scores(corpus: DataFrame, queries: DataFrame, dim: int = S.DECLARED_DIM, margin: float = 1e-9, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How many documents score higher for a query than a given ``score``: (``query_id``, ``higher``).

    ``queries`` has ``query_id``, ``embedding`` and ``score``; scores within
    ``margin`` count as equal. Only counts leave a task, whatever the rank.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, documents, query_ids, least, queries in _pairs(batches, dim):
            with np.errstate(divide="ignore", invalid="ignore"):
                documents, queries = (x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True) for x in (documents, queries))
            counts = np.zeros(len(queries), dtype=np.int64)
            for first in (steps := _row_steps(len(queries), len(documents))):
                part = slice(first, first + steps.step)
                counts[part] = np.count_nonzero(queries[part] @ documents.T > (least[part] + margin)[:, None], axis=1)
            yield pa.RecordBatch.from_arrays([query_ids, pa.array(counts)], names=["query_id", "higher"])

    pairs = _grid(corpus, queries.select("query_id", F.col("score").alias("value"), "embedding"), dim, block_bytes)
    return pairs.mapInArrow(run, "query_id bigint, higher bigint").groupBy("query_id").agg(F.sum("higher").alias("higher"))


# ---------------------------------------------------------------- IVF index


def unit_vectors(corpus: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Searchable vectors scaled to unit length: ``id``, ``embedding`` (as stored), ``unit`` (double)."""
    vecs = corpus.where(V.searchable("embedding", dim)).select("id", "embedding")
    n = V.norm("embedding")
    return vecs.select("id", "embedding", F.transform("embedding", lambda x: x.cast("double") / n).alias("unit"))


# Centroids that differ by no more than this in any element are the same.
_SAME_CENTROID = 1e-13
# Groups of cells whose sums are added up by one call each.
_CELL_GROUPS = 64

_STATS = T.StructType(
    [
        T.StructField("cell", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sums", T.ArrayType(T.DoubleType())),
        T.StructField("fit", T.DoubleType()),
    ]
)


def _row_steps(rows: int, cols: int) -> range:
    """Row offsets so that each (rows x cols) product holds a bounded number of cells."""
    step = max(1, _CELLS_PER_PRODUCT // max(1, cols))
    return range(0, rows, step)


def _assign(units: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most similar centroid per unit vector and that similarity, in bounded row chunks."""
    norms = np.linalg.norm(cents, axis=1)
    norms[norms == 0.0] = 1.0
    cu = (cents / norms[:, None]).T
    best = np.empty(len(units), dtype=np.int64)
    fit = np.empty(len(units), dtype=np.float64)
    step = max(1, _CELLS_PER_PRODUCT // max(1, cents.shape[0]))
    for start in range(0, len(units), step):
        sims = units[start : start + step] @ cu
        b = np.argmax(sims, axis=1)
        best[start : start + step] = b
        fit[start : start + step] = sims[np.arange(len(b)), b]
    return best, fit


def _lloyd_step(bc):
    """Per task: assign each unit vector to its nearest centroid and emit per-cell sums.

    Sums and counts accumulate over all Arrow batches of the task and leave it
    once, one row per cell present, so the shuffle does not grow with the
    number of batches. Also emits the task's worst-fitting vector (cell -1),
    a seed for cells that end up empty.
    """

    def run(batches):
        cents = bc.value
        sums = np.zeros_like(cents)
        counts = np.zeros(cents.shape[0], dtype=np.int64)
        worst_fit, worst_vec = None, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            units = np.stack(pdf["unit"].to_numpy()).astype(np.float64)
            best, fit = _assign(units, cents)
            order = np.argsort(best, kind="stable")
            present, starts = np.unique(best[order], return_index=True)
            sums[present] += np.add.reduceat(units[order], starts, axis=0)
            counts += np.bincount(best, minlength=cents.shape[0])
            i = int(np.argmin(fit))
            if worst_fit is None or fit[i] < worst_fit:
                worst_fit, worst_vec = float(fit[i]), units[i]
        if worst_vec is None:
            return
        cells = np.nonzero(counts)[0]
        yield pd.DataFrame(
            {
                "cell": np.append(cells, -1).astype(np.int32),
                "n": np.append(counts[cells], 0),
                "sums": [sums[c].tolist() for c in cells] + [worst_vec.tolist()],
                "fit": [None] * len(cells) + [worst_fit],
            }
        )

    return run


def _moved_centroids(bc):
    """Per group of cells: every cell with members, and the mean of its vectors if it is not the centroid already."""

    def run(stats: pa.Table) -> pa.Table:
        cell, n = stats["cell"].to_numpy(), stats["n"].to_numpy()
        order = np.argsort(cell, kind="stable")
        cells, starts = np.unique(cell[order], return_index=True)
        sums = stats["sums"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        means = np.add.reduceat(sums[order], starts, axis=0) / np.add.reduceat(n[order], starts)[:, None]
        moved = np.max(np.abs(means - bc.value[cells]), axis=1) > _SAME_CENTROID
        return pa.table({"cell": pa.array(cells, pa.int32()), "centroid": pa.array([m.tobytes() if x else None for m, x in zip(means, moved)], pa.binary())})

    return run


def nearest_cells(corpus: DataFrame, centroids: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """The searchable vectors of ``corpus``, each with the cell of its most similar centroid: (``id``, ``cell``, ``embedding``)."""
    rows = centroids.orderBy("cell").collect()
    shared = corpus.sparkSession.sparkContext.broadcast(np.array([r["centroid"] for r in rows], dtype=np.float64))
    units = unit_vectors(corpus, dim)
    return units.mapInPandas(_assign_kernel(shared), "id string, cell int, embedding array<float>")


def _assign_kernel(bc):
    def run(batches):
        cents = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            units = np.stack(pdf["unit"].to_numpy()).astype(np.float64)
            best, _ = _assign(units, cents)
            yield pd.DataFrame({"id": pdf["id"], "cell": best.astype(np.int32), "embedding": pdf["embedding"]})

    return run


def _first_centroids(units: DataFrame, cells: int, seed: int) -> np.ndarray:
    """Centroids that Spark's k-means finds for ``units``; rows of zeros where it finds fewer."""
    if cells == 1:
        return np.array([units.first()["unit"]])
    vectors = units.select(array_to_vector("unit").alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=30, seed=seed).fit(vectors)
    found = np.array(model.clusterCenters())
    return np.concatenate([found, np.zeros((cells - len(found), found.shape[1]))])


def build_ivf(
    corpus: DataFrame,
    dim: int = S.DECLARED_DIM,
    cells: int | None = None,
    max_iter: int | None = None,
    seed: int = 7,
    fixed_point: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Cluster unit vectors into cells (Lloyd's k-means with cosine assignment).

    Returns ``(assignments[id, cell, embedding], centroids[cell, centroid])``
    where each centroid is the mean of the unit vectors in its cell, each
    vector sits in the cell of its most similar centroid and no cell is empty
    (a fixed point). ``cells`` defaults to the ceiling of the square root of
    the vector count, as far as centroids stay below ``MAX_CENTROID_BYTES``.
    Spark's k-means gives the first centroids, then passes over all vectors
    polish them to the fixed point; only centroids and their sums meet the driver.
    With ``fixed_point=False`` the passes may stop early (``max_iter`` limits
    them, too); vectors are still assigned to their most similar final centroid. Without vectors there are no
    assignments and one all-zero centroid.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    units = checkpoint(unit_vectors(corpus, dim))
    n = units.count()
    if n == 0:
        no_direction = spark.createDataFrame([(0, [0.0] * dim)], "cell int, centroid array<double>")
        return units.select("id", F.lit(0).alias("cell"), "embedding"), no_direction
    C = min(n, cells or math.ceil(math.sqrt(n)), MAX_CENTROID_BYTES // (8 * dim))
    cents = _first_centroids(units, C, seed)
    stable = False
    for _ in count() if max_iter is None else range(max_iter):
        bc = spark.sparkContext.broadcast(cents)
        stats = units.select("unit").mapInPandas(_lloyd_step(bc), _STATS).persist()
        # Only centroids that still move come back, as bytes: late passes move few.
        members = stats.where(F.col("cell") >= 0).groupBy(F.pmod("cell", F.lit(_CELL_GROUPS))).applyInArrow(_moved_centroids(bc), "cell int, centroid binary").collect()
        new = cents.copy()
        filled = np.zeros(C, dtype=bool)
        for r in members:
            filled[r["cell"]] = True
            if r["centroid"] is not None:
                new[r["cell"]] = np.frombuffer(r["centroid"])
        empty = np.nonzero(~filled)[0]
        if len(empty):
            # Re-seed empty cells with the worst-fitting vectors (one per batch).
            worst = stats.where(F.col("cell") < 0).orderBy("fit").limit(len(empty)).collect()
            for i, c in enumerate(empty[: len(worst)]):
                new[c] = np.array(worst[i]["sums"], dtype=np.float64)
        stats.unpersist()
        bc.unpersist()
        done = len(empty) == 0 and np.array_equal(new, cents)
        cents = new
        if done:
            stable = True
            break
        if not fixed_point and len(empty) == 0:
            break
    if not stable and fixed_point:
        raise RuntimeError(f"k-means did not reach a fixed point in {max_iter} passes")
    bc = spark.sparkContext.broadcast(cents)
    assignments = units.mapInPandas(_assign_kernel(bc), "id string, cell int, embedding array<float>")
    centroids = spark.createDataFrame(
        [(int(i), [float(x) for x in cents[i]]) for i in range(C)], "cell int, centroid array<double>"
    )
    return assignments, centroids


def without_direction(corpus: DataFrame, dim: int = S.DECLARED_DIM) -> DataFrame:
    """Vectors that exact search ranks last with a null score: (``id``, ``cell``, ``embedding``).

    They have no nearest centroid. A search index holds them in cell 0, so that
    probing every cell ranks them too.
    """
    rest = V.well_formed("embedding", dim) & ~F.coalesce(V.searchable("embedding", dim), F.lit(False))
    return corpus.where(rest).select("id", F.lit(0).alias("cell"), "embedding")


def _probe_kernel(bc, n_probe: int):
    def run(batches):
        cents = bc.value
        norms = np.linalg.norm(cents, axis=1)
        norms[norms == 0.0] = 1.0
        cu = cents / norms[:, None]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            Q = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
            qn = np.linalg.norm(Q, axis=1)
            qn[qn == 0.0] = 1.0
            p = min(n_probe, cents.shape[0])
            cells = []
            steps = _row_steps(len(Q), cents.shape[0])
            for start in steps:
                end = start + steps.step
                sims = (Q[start:end] / qn[start:end, None]) @ cu.T
                top = np.argpartition(-sims, p - 1, axis=1)[:, :p]
                cells.extend(t.astype(np.int32).tolist() for t in top)
            yield pd.DataFrame({"query_id": pdf["query_id"], "embedding": pdf["embedding"], "cells": cells})

    return run


def ivf_search(
    index: DataFrame,
    centroids: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_probe: int = 8,
    dim: int = S.DECLARED_DIM,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Approximate cosine top-k per query from the ``n_probe`` nearest cells.

    ``index`` has ``id``, ``cell`` and ``embedding`` (ideally stored
    partitioned by cell, so unprobed cells are never read); scores are exact.
    Probing every cell gives exactly :func:`knn` on the indexed vectors.
    """
    spark = index.sparkSession
    if k <= 0:
        return _empty_hits(spark)
    ship_package(spark)
    _send_single_pairs(spark)
    cent_rows = centroids.orderBy("cell").collect()
    cents = np.array([r["centroid"] for r in cent_rows], dtype=np.float64)
    cbc = spark.sparkContext.broadcast(cents)
    probed = queries.select("query_id", "embedding").mapInPandas(
        _probe_kernel(cbc, n_probe), "query_id bigint, embedding array<float>, cells array<int>"
    )
    asked = probed.select(F.explode("cells").alias("cell"), "query_id", F.lit(k).alias("value"), "embedding")
    asked = _query_blocks(asked, "cell", block_bytes // 4)
    # At most one row per cell; as literals they keep Spark from reading other cells.
    wanted = [r["cell"] for r in asked.select("cell").distinct().collect()]
    documents = _corpus_blocks(index.where(F.col("cell").isin(wanted)), block_bytes)
    pairs = documents.join(asked.hint("shuffle_hash"), "cell").drop("cell")
    return final_topk(pairs.mapInArrow(_best(dim), HITS), k)


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Mean over queries of the share of exact ids also returned approximately."""
    hit = exact.select("query_id", "id").join(
        approx.select("query_id", "id", F.lit(1).alias("_hit")), ["query_id", "id"], "left"
    )
    per_query = hit.groupBy("query_id").agg((F.sum(F.coalesce("_hit", F.lit(0))) / F.count(F.lit(1))).alias("r"))
    return per_query.agg(F.count(F.lit(1)).alias("queries"), F.avg("r").alias("recall"))


def _probe_cells_kernel(bc, margin: float):
    """Per vector: every cell whose centroid angle is within ``margin`` of its best cell's."""

    def run(batches):
        cents = bc.value
        norms = np.linalg.norm(cents, axis=1)
        norms[norms == 0.0] = 1.0
        cu = cents / norms[:, None]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            units = np.stack(pdf["unit"].to_numpy()).astype(np.float64)
            ids = pdf["id"].to_numpy()
            steps = _row_steps(len(units), cents.shape[0])
            for start in steps:
                chunk = units[start : start + steps.step]
                ang = np.arccos(np.clip(chunk @ cu.T, -1.0, 1.0))
                bound = ang.min(axis=1)[:, None] + margin
                r, c = np.nonzero(ang <= bound)
                yield pd.DataFrame({"id": ids[start : start + steps.step][r], "cell": c.astype(np.int32)})

    return run


_PAIRS = T.StructType(
    [T.StructField("id_a", T.StringType()), T.StructField("id_b", T.StringType()), T.StructField("score", T.DoubleType())]
)


def _pair_block(threshold: float):
    """One grid block: probes x members of a cell, compared with one matrix product."""

    def run(probes: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if len(probes) == 0 or len(members) == 0:
            return pd.DataFrame({"id_a": [], "id_b": [], "score": []})
        a = np.stack(probes["_va"].to_numpy()).astype(np.float64)
        b = np.stack(members["_vb"].to_numpy()).astype(np.float64)
        na = np.linalg.norm(a, axis=1)
        nb = np.linalg.norm(b, axis=1)
        sc = (a @ b.T) / np.outer(na, nb)
        ida = probes["id_a"].to_numpy(dtype=object)
        idb = members["id_b"].to_numpy(dtype=object)
        r, c = np.nonzero(sc >= threshold)
        keep = ida[r] < idb[c]
        r, c = r[keep], c[keep]
        return pd.DataFrame({"id_a": ida[r], "id_b": idb[c], "score": sc[r, c]})

    return run


def near_duplicates(
    corpus: DataFrame,
    threshold: float = 0.999,
    dim: int = S.DECLARED_DIM,
    bucket_rows: int = 2_000,
    iterations: int = 10,
) -> DataFrame:
    """Unordered pairs of distinct rows whose cosine similarity is at least ``threshold``.

    Exact, without comparing all pairs: vectors are clustered into cells
    (:func:`build_ivf`). If cos(u, w) >= threshold the angle between them is
    at most d = acos(threshold), and by the triangle inequality on the sphere
    w's cell lies within 2d of u's best centroid angle. Each vector therefore
    probes only those cells and is compared with the members of each probed
    cell, keeping ``id_a < id_b`` so every pair is reported once.

    Each cell is cut into a grid of blocks with at most about ``bucket_rows``
    probes and members each: probes are replicated across the member chunks
    of their cell and members across its probe chunks, so a dense cell is
    spread over many tasks and every block is one bounded matrix product.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    assignments, centroids = build_ivf(corpus, dim, max_iter=iterations, fixed_point=False)
    members = checkpoint(assignments)
    cent_rows = centroids.orderBy("cell").collect()
    cents = np.array([r["centroid"] for r in cent_rows], dtype=np.float64)
    margin = 2.0 * math.acos(min(1.0, max(-1.0, threshold))) + 1e-9
    bc = spark.sparkContext.broadcast(cents)
    units = unit_vectors(corpus, dim).select("id", "unit")
    probes = checkpoint(units.mapInPandas(_probe_cells_kernel(bc, margin), "id string, cell int"))
    member_counts = members.groupBy("cell").agg(F.count(F.lit(1)).alias("_m"))
    probe_counts = probes.groupBy("cell").agg(F.count(F.lit(1)).alias("_p"))
    # One row per cell: the grid shape of every cell is a bounded table.
    grid = member_counts.join(probe_counts, "cell").select(
        "cell",
        F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(bucket_rows))).cast("int").alias("_mb"),
        F.greatest(F.lit(1), F.ceil(F.col("_p") / F.lit(bucket_rows))).cast("int").alias("_pb"),
    )
    m = members.join(F.broadcast(grid), "cell").select(
        "cell",
        F.pmod(F.xxhash64("id"), F.col("_mb")).cast("int").alias("_mchunk"),
        F.explode(F.sequence(F.lit(0), F.col("_pb") - 1)).alias("_pchunk"),
        F.col("id").alias("id_b"),
        F.col("embedding").alias("_vb"),
    )
    p = (
        probes.join(F.broadcast(grid), "cell")
        .join(members.select("id", F.col("embedding").alias("_va")), "id")
        .select(
            "cell",
            F.pmod(F.xxhash64("id", F.lit(1)), F.col("_pb")).cast("int").alias("_pchunk"),
            F.explode(F.sequence(F.lit(0), F.col("_mb") - 1)).alias("_mchunk"),
            F.col("id").alias("id_a"),
            "_va",
        )
    )
    keys = ["cell", "_pchunk", "_mchunk"]
    return p.groupBy(*keys).cogroup(m.groupBy(*keys)).applyInPandas(_pair_block(threshold), _PAIRS)
