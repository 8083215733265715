"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.sources import RunFolder


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (``node``, ``component``).

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter. Nodes without any link are absent.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. A hub
    is only ever reduced by a minimum, so it is combined before each shuffle,
    and the number of steps grows with the logarithm of the longest chain. Each
    step's links are written as a table, so a lost executor costs one step and
    the next step reads few files at a time however many partitions wrote them.
    """
    out = RunFolder(links.sparkSession, "components")
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    # Every link leads from the larger node u to the smaller node v.
    links = out.write(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links_0")
    for step in count(1):
        least = _pairs(links, ("u", "v"), ("v", "u")).groupBy("x").agg(F.min("y").alias("y"))
        least = least.select(F.col("x").alias("v"), F.least("x", "y").alias("m"))
        large = links.join(least, "v").select("u", F.col("m").alias("v"))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        # A node's smaller neighbours, and the node itself, move to the smallest of them.
        moved = _pairs(large.join(smallest, "u"), ("u", "m"), ("v", "m")).where("x != y").distinct()
        links = out.write(moved.select(F.col("x").alias("u"), F.col("y").alias("v")), f"links_{step}")
        # Settled once each node has one link and that leads to a root.
        ends = _pairs(links.select("*", F.lit(1).alias("up"), F.lit(0).alias("down")), ("u", "up"), ("v", "down"))
        ends = ends.groupBy("x").agg(F.sum("y").alias("links"), F.min("y").alias("least"))
        if ends.where("links > 1 or links > 0 and least = 0").isEmpty():
            break
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _pairs(rows: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """For each row one pair (``x``, ``y``) for each of the named pairs of columns."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in columns])))
