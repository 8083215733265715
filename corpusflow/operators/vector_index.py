"""A saved index for approximate search that follows its corpus.

An index version is a small table of the parts it consists of: the centroids, the
vectors as first indexed, and one part for every later change. A change holds the
new vectors of the documents it touches, sorted into the cells of the saved
centroids, and the ids whose earlier vectors no longer count. So an update costs
as much as the change, not as the index, and older versions stay readable.
:func:`compact` folds the changes into one part again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.operators import search as SR
from corpusflow.session import ship_package
from corpusflow.sources import RunFolder

_VECTORS = "id string, embedding array<float>, cell int"


def _write_vectors(out: RunFolder, vectors: DataFrame, name: str) -> str:
    # Range partitions on (cell, id) keep tasks balanced and give about one file
    # per cell, while a very large cell still spreads over several tasks.
    parts = int(out.spark.conf.get("spark.sql.shuffle.partitions"))
    out.write(vectors.select("id", "embedding", "cell").repartitionByRange(parts, "cell", "id"), name, partition_by=["cell"])
    return out.sub(name)


def _write_version(out: RunFolder, name: str, parts: list[tuple[int, str, str]]) -> str:
    out.write(out.spark.createDataFrame(parts, "number int, kind string, path string").coalesce(1), name)
    return out.sub(name)


def _parts(spark: SparkSession, version: str, kind: str | None = None) -> list[tuple[int, str, str]]:
    return sorted(tuple(r) for r in spark.read.parquet(version).collect() if kind in (None, r["kind"]))


def create(out: RunFolder, corpus: DataFrame, name: str = "index", dim: int = S.DECLARED_DIM) -> str:
    """Index every well-formed vector of ``corpus``; returns the path of the version."""
    assignments, centroids = SR.build_ivf(corpus, dim, fixed_point=False)
    vectors = assignments.unionByName(SR.without_direction(corpus, dim))
    out.write(centroids, f"{name}_centroids")
    path = _write_vectors(out, vectors, f"{name}_vectors")
    return _write_version(out, name, [(0, "centroids", out.sub(f"{name}_centroids")), (0, "vectors", path)])


def update(out: RunFolder, version: str, changes: DataFrame, name: str, dim: int = S.DECLARED_DIM) -> str:
    """Bring a saved index in step with its corpus; returns the path of the new version.

    ``changes`` has one row for each document whose vector was set, replaced or
    cleared, or which was added or deleted: ``id`` and its ``embedding`` now. A
    null or malformed vector only takes the document out of the index.
    """
    spark = out.spark
    ship_package(spark)
    parts = _parts(spark, version)
    number = 1 + max(n for n, _, _ in parts)
    changes = out.write(changes.select("id", "embedding"), f"{name}_changes")
    assigned = SR.nearest_cells(changes, _centroids(spark, version), dim)
    path = _write_vectors(out, assigned.unionByName(SR.without_direction(changes, dim)), f"{name}_vectors")
    added = [(number, "vectors", path), (number, "changed", out.sub(f"{name}_changes"))]
    return _write_version(out, name, parts + added)


def _centroids(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.parquet(*[path for _, _, path in _parts(spark, version, "centroids")])


def read(spark: SparkSession, version: str) -> tuple[DataFrame, DataFrame]:
    """The current vectors (``id``, ``cell``, ``embedding``) and the centroids of a version, for :func:`search.ivf_search`."""
    load = lambda path, number: spark.read.schema(_VECTORS).parquet(path).withColumn("number", F.lit(number))
    vectors = changed = None
    for number, _, path in _parts(spark, version, "vectors"):
        part = load(path, number)
        vectors = part if vectors is None else vectors.union(part)
    for number, _, path in _parts(spark, version, "changed"):
        part = spark.read.parquet(path).select("id", F.lit(number).alias("since"))
        changed = part if changed is None else changed.union(part)
    if changed is not None:
        latest = changed.groupBy("id").agg(F.max("since").alias("since"))
        vectors = vectors.join(latest, "id", "left").where("since is null or number >= since")
    return vectors.select("id", "cell", "embedding"), _centroids(spark, version)


def compact(out: RunFolder, version: str, name: str) -> str:
    """The same index as one part, written anew."""
    vectors, _ = read(out.spark, version)
    path = _write_vectors(out, vectors, f"{name}_vectors")
    return _write_version(out, name, [*_parts(out.spark, version, "centroids"), (0, "vectors", path)])
