"""Near copies among embeddings, found by searching a proximity graph.

Equal vectors count as one. Each vector joins the clusters of its nearest
centroids, so clusters overlap and near copies share one. Every cluster, cut into
parts of bounded size, builds its own graph; a vector's neighbours from all its
graphs are put together, and each vector then searches the parts of its clusters
for everything within range. Links are checked in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import proximity_graph
from corpusflow.llm.components import components
from corpusflow.llm.documents import read
from corpusflow.llm.whitening import usable_vectors
from corpusflow.session import ship_package
from corpusflow.sources import RunFolder

#: Clusters that each vector joins.
OVERLAP = 3
#: Vectors of one part of a cluster. A task holds one part and the queries of another.
PART_ROWS = 8192
#: Most centroids, which every task holds; beyond this clusters have more parts.
MAX_CLUSTERS = 4096
#: Vectors that centroids are fitted on. Every vector is indexed.
SAMPLE_ROWS = 50_000
#: Nodes a search keeps in view. A task compares this many of its queries with every vector of
#: the part, and searches again with twice the view while their mean recall is below the least.
BEAM, AUDITED, LEAST_RECALL = 24, 256, 0.99


def _centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """Unit centroids for ``count`` vectors, fitted on a bounded sample."""
    clusters = min(MAX_CLUSTERS, -(-OVERLAP * count // PART_ROWS))
    if clusters == 1:  # any direction will do
        return np.array([vectors.first()["unit"]], dtype=np.float32)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(count)) < SAMPLE_ROWS).select(array_to_vector("unit").alias("features"))
    model = KMeans(k=clusters, distanceMeasure="cosine", initMode="random", maxIter=10, seed=1).fit(sample)
    centers = np.array(model.clusterCenters())
    return (centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)).astype(np.float32)


def _matrix(column: pa.Array | pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _with_clusters(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sims = _matrix(batch.column("unit"), np.float32) @ centroids.T
                nearest = np.argsort(-sims, axis=1)[:, :OVERLAP]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.tolist(), pa.list_(pa.int32()))], names=[*batch.schema.names, "clusters"])

    return run


def _part_graph(group: pa.Table) -> pa.Table:
    """The neighbours of each vector among those of its part."""
    group = group.sort_by("id")
    ids = group["id"].to_numpy()
    graph = proximity_graph.build(_matrix(group["unit"], np.float32))
    return pa.table({"id": ids, "neighbours": pa.array([ids[near[near >= 0]].tolist() for near in graph], pa.list_(pa.int64()))})


def _local_graph(ids: np.ndarray, neighbours: pa.ChunkedArray) -> np.ndarray:
    """Neighbour lists as row numbers; those outside of this part are left out."""
    column = neighbours.combine_chunks()
    length = np.diff(column.offsets.to_numpy())
    near = column.flatten().to_numpy()
    row = np.repeat(np.arange(len(ids)), length)
    at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
    row, at = row[ids[at] == near], at[ids[at] == near]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    graph = np.full((len(ids), place.max(initial=0) + 1), -1)
    graph[row, place] = at
    return graph


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as (``a``, ``b``), at most one for each node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, side, least)
            np.minimum.at(new, root[side], least)
        new = new[new]
        if (new == root).all():
            linked = root != np.arange(len(nodes))
            return nodes[linked], nodes[root[linked]]
        root = new


def _searched(least: float):
    """Search one part of a cluster for the vectors of one part: their numbers of links, and links that connect them."""

    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        cluster = key[0].as_py()
        group = group.sort_by("id")
        role = group["role"].to_numpy()
        nodes, asking = (group.filter(pa.array(role != other)) for other in (1, 0))
        ids, query_ids = nodes["id"].to_numpy(), asking["id"].to_numpy()
        units, query_units = _matrix(nodes["unit"]), _matrix(asking["unit"])
        near, queries = units.astype(np.float32), query_units.astype(np.float32)
        graph = _local_graph(ids, nodes["neighbours"])
        audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
        expected = np.count_nonzero(query_units[audited] @ units.T >= least + 1e-12, axis=1)
        own = np.searchsorted(ids, query_ids)
        own = np.where(ids[np.minimum(own, len(ids) - 1)] == query_ids, own, -1)
        beam = BEAM
        while True:
            q, n = proximity_graph.within(near, graph, queries, own, least - 1e-5, beam)
            exact = np.concatenate([np.einsum("ij,ij->i", query_units[q[i : i + PART_ROWS]], units[n[i : i + PART_ROWS]]) for i in range(0, len(q), PART_ROWS)] or [np.zeros(0)])
            q, n = q[exact >= least], n[exact >= least]
            recall = np.bincount(q, minlength=len(queries))[audited] / np.maximum(expected, 1)
            if beam >= len(ids) or not expected.any() or recall[expected > 0].mean() >= LEAST_RECALL:
                break
            beam *= 2
        # A pair that shares several clusters counts in the first of them.
        q, n = (x[query_ids[q] != ids[n]] for x in (q, n))
        own, other = _matrix(asking["clusters"], np.int64)[q], _matrix(nodes["clusters"], np.int64)[n]
        shared = np.where((own[:, :, None] == other[:, None, :]).any(axis=2), own, np.iinfo(np.int64).max).min(axis=1)
        q, n = q[shared == cluster], n[shared == cluster]
        links = np.bincount(q, weights=nodes["copies"].to_numpy()[n], minlength=len(queries)).astype(np.int64)
        some = np.flatnonzero(links)
        a, b = _roots(query_ids[q], ids[n])
        none = lambda rows: pa.nulls(len(rows), pa.int64())
        return pa.table({
            "a": np.concatenate([query_ids[some], a]),
            "b": pa.chunked_array([none(some), pa.array(b, pa.int64())]),
            "links": pa.chunked_array([pa.array(links[some], pa.int64()), none(a)]),
        })

    return run


def _links(out: RunFolder, vectors: DataFrame, count: int, least: float) -> DataFrame:
    """For distinct unit vectors (``id``, ``unit``, ``copies``): rows with ``links`` of ``a``, or a link from ``a`` to ``b``."""
    schema = "id long, copies long, unit array<double>, clusters array<int>"
    vectors = vectors.select("id", "copies", "unit").mapInArrow(_with_clusters(_centroids(vectors, count)), schema)
    vectors = out.write(vectors, "clustered")
    member = vectors.select("*", F.explode("clusters").alias("cluster"))
    # At most MAX_CLUSTERS rows.
    parts = {r["cluster"]: -(-r["count"] // PART_ROWS) for r in member.groupBy("cluster").count().collect()}
    split = F.broadcast(out.spark.createDataFrame(list(parts.items()), "cluster int, parts int"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int").alias("own")
    graphs = member.join(split, "cluster").select("id", "unit", "cluster", own).groupBy("cluster", "own").applyInArrow(_part_graph, "id long, neighbours array<long>")
    merged = out.write(graphs, "graphs").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))

    # Roles: 0 is searched, 1 searches, 2 does both. Every part searches every part of its cluster.
    pair = lambda of, asking, role: F.struct(of.cast("int").alias("part"), asking.cast("int").alias("asking"), F.lit(role).alias("role"))
    same = lambda other: F.array(pair(F.col("own"), other, 2))
    both = lambda other: F.array(pair(F.col("own"), other, 0), pair(other, F.col("own"), 1))
    roles = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.when(other == F.col("own"), same(other)).otherwise(both(other))))
    nodes = vectors.join(merged, "id").select("*", F.explode("clusters").alias("cluster")).join(split, "cluster").select("*", own)
    nodes = nodes.select("id", "unit", "copies", "clusters", "neighbours", "cluster", F.inline(roles))
    return out.write(nodes.groupBy("cluster", "part", "asking").applyInArrow(_searched(least), "a long, b long, links long"), "links")


def near_vectors(rows: DataFrame, key: str = "vec_id", least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine similarity of ``least`` or more, and group what links connect.

    ``rows`` have an integer ``key`` and ``embedding``. Returns one row for each
    of them: ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest key reachable by links) and ``kept`` (whether that is the row's own).
    A vector that is null or zero, or holds a null, NaN or infinite entry, links
    with nothing, and neither does a row without a key. Vectors of another length
    than most link with their exact copies only. Rows that repeat a key are rows
    of their own and link as such. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    out = RunFolder(spark, "near_vectors")
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    # Scaled by the largest entry first, so that squares neither overflow nor vanish.
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    usable = usable_vectors(rows.where("id is not null")).withColumn("largest", largest).where("largest > 0")
    usable = usable.withColumn("scaled", F.transform("embedding", lambda x: x / F.col("largest")))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    usable = usable.withColumn("length", length).select("id", F.transform("scaled", lambda x: x / F.col("length")).alias("unit"))
    name = [F.xxhash64("unit").alias("h1"), F.xxhash64(F.lit(1), "unit").alias("h2")]
    names = out.write(usable.select("id", *name), "names")
    classes = usable.select("id", "unit", *name).groupBy("h1", "h2").agg(F.min_by("unit", "id").alias("unit"), F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = out.write(classes, "distinct_vectors")

    usual = classes.groupBy(F.size("unit").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    found = spark.createDataFrame([], "a long, b long, links long")
    if usual is not None and usual["count"] > 1:
        found = _links(out, classes.where(F.size("unit") == usual["dim"]), usual["count"], least)
    linked = components(found.where("b is not null").select("a", "b")).select(F.col("node").alias("class"), "component")
    counts = found.where("links is not null").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    groups = classes.select("h1", "h2", F.col("id").alias("class"), "copies").join(linked, "class", "left").join(counts, "class", "left")
    groups = names.join(groups, ["h1", "h2"]).groupBy("id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", "class")).alias("component_id")
    )
    result = rows.select("id").join(groups, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def near_copies_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine similarity of at least 0.95."""
    return near_vectors(read(spark, tables_dir, "embeddings"))
