"""Similarity join of texts on their word n-grams, and the groups it links.

Two texts are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold. The join is exact and works in steps that each shrink the
problem:

1. Texts with equal sets collapse into one *set*, named by its smallest id.
2. A set can only have a partner if most of its shingles occur in other sets
   too. This is counted on a bounded number of shingles per set, chosen by hash;
   for most texts of a corpus it ends here.
3. The remaining sets order their shingles by frequency, rarest first. Linked
   sets share one among the first few, so sets without such a shared shingle
   are never compared.
4. Sets connected by shared shingles form families. A family is cut into blocks
   of bounded size, and each pair of blocks is joined through a prefix tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.components import components
from corpusflow.llm.documents import map_texts, passes, read
from corpusflow.llm.windows import mixed, shingle_sets
from corpusflow.session import ship_package
from corpusflow.sources import RunFolder
from corpusflow.sources.store import checkpoint

#: Shingle bytes of one block of a family; a task holds two blocks.
BLOCK_BYTES = 16_000_000
#: Sets that a task may hold as a lookup table (about 50 bytes each);
#: more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000
#: Shingles by which a set is first judged, whatever its size.
LOOKED_AT = 64
#: Shingles per level of the prefix tree.
LEVEL_SHINGLES = 16


def _sampled_share(percent: int) -> float:
    """Share of a large set's shingles that step 3 looks at.

    A set may miss ``1 - threshold`` of its shingles in a partner. Looking at
    two and a half times as many leaves room to tell such sets from others.
    """
    return min(1.0, 2.5 * (100 - percent) / 100)


def _large_set(percent: int) -> int:
    """Size from which a set is looked at by a share only.

    From here on a hundred shingles are expected in the share, and the chance
    that it holds no more than a partner may miss is below one in ten billion.
    Smaller sets are looked at whole.
    """
    return int(100 / _sampled_share(percent))


def _hash_limit(wanted: float, size: int) -> np.uint64:
    """Hash up to which a set of ``size`` shingles is expected to have ``wanted`` of them."""
    return np.uint64(min(1.0, wanted / size) * (2**64 - 2048)) if wanted < size else np.uint64(2**64 - 1)


@cache
def _most_missing(looked_at: int, percent: int) -> int:
    """How many of ``looked_at`` random shingles of a set a partner may lack.

    More are missing with a chance below one in ten billion (Chernoff's bound).
    """
    expected = 1 - percent / 100
    for missing in range(int(looked_at * expected) + 1, looked_at):
        q = missing / looked_at
        if looked_at * (q * math.log(q / expected) + (1 - q) * math.log((1 - q) / (1 - expected))) > math.log(1e10):
            return missing
    return looked_at


def _names(size: int, percent: int, looked_at: int):
    """Per text its set's size, a 128-bit sum over the set that names it, and how many counted shingles may lack a partner."""

    def may_lack(own: np.ndarray) -> int:
        missing = len(own) * (100 - percent) // 100
        if len(own) <= looked_at:
            return missing
        return min(missing, _most_missing(int(np.count_nonzero(own <= _hash_limit(looked_at, len(own)))), percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in passes(batch.column("text")):
                sets = shingle_sets(texts, size)
                sums = np.array([[mixed(s, salt).sum(dtype=np.uint64) for salt in (1, 2)] for s in sets]).view(np.int64)
                columns = [batch.column("id").slice(first, len(texts)), pa.array([len(s) for s in sets]), pa.array(sums[:, 0]), pa.array(sums[:, 1])]
                columns.append(pa.array([may_lack(s) for s in sets], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "h1", "h2", "may_lack"])

    return run


def _looked_at(batches: Iterator[pa.RecordBatch], size: int, percent: int, large: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The shingles that step 3 looks at: equally long ids, views and shingles.

    A pair with a set below the large size is compared by all shingles, any
    other by a share of them; sets near that size have both views. A view is the
    set's first sum with the last bit telling which of the two it is. Shingles are
    48-bit hashes: two taken for one only let a set pass to the next step.
    """
    limit = np.uint64(_sampled_share(percent) * (2**64 - 2048))
    for batch in batches:
        for first, texts in passes(batch.column("text")):
            ids, views, shingles = [], [], []
            for key, own in zip(batch.column("id").slice(first, len(texts)).to_pylist(), shingle_sets(texts, size)):
                view = int(mixed(own, 1).sum(dtype=np.uint64).view(np.int64)) & -2
                if len(own) >= large:
                    ids.append(key), views.append(view), shingles.append(own[own <= limit])
                if 0 < percent * len(own) <= 100 * large:
                    ids.append(key), views.append(view + 1), shingles.append(mixed(own, 3))
            if ids:
                count = [len(x) for x in shingles]
                flat = (np.concatenate(shingles) >> np.uint64(16)).view(np.int64)
                yield np.repeat(np.array(ids), count), np.repeat(np.array(views), count), flat


def _looked_at_rows(size: int, percent: int, large: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _looked_at(batches, size, percent, large):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "view", "shingle"])

    return run


def _shown_shingles(size: int, percent: int, looked_at: int):
    """Shingles by which step 2 tells whether a set may have a partner: (``shingle``, ``of``).

    A set counts about ``looked_at`` of its shingles, those with the smallest
    hashes. It shows some more, so that all that a smaller or larger partner counts
    and it holds are shown as well. ``of`` names the set; its last bit tells
    whether the shingle counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in passes(batch.column("text")):
                shingles, names = [], []
                for own in shingle_sets(texts, size):
                    if len(own):
                        shown = own[own <= _hash_limit(100 * looked_at / percent, len(own))]
                        name = int(mixed(own, 1).sum(dtype=np.uint64).view(np.int64)) & -2
                        shingles.append(shown)
                        names.append(name + (shown <= _hash_limit(looked_at, len(own))))
                if shingles:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(names))], names=["shingle", "of"])

    return run


class PrefixTree:
    """Shingle sets stored by a common order of their shingles.

    Sets that begin alike share nodes, so a search counts the overlap with a
    shared beginning once. Nodes are kept level by level, each holding up to
    ``LEVEL_SHINGLES`` shingles.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        flat = np.concatenate(sets)
        _, token, count = np.unique(flat, return_inverse=True, return_counts=True)
        # Most frequent first: sets of one family then begin alike.
        rank = np.empty(len(count), dtype=np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        token = rank[token]
        bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.sets = [np.sort(token[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.inside = np.zeros(len(count) + 1, dtype=np.int32)
        #: Per level: parents, first shingle positions, shingles, fewest and most shingles below.
        self.levels = []
        self.node_of = []
        parent = np.zeros(len(sets), dtype=np.int64)
        rows = np.arange(len(sets))
        depth = 0
        while len(rows := rows[self.sizes[rows] > depth]):
            numbers: dict[tuple[int, bytes], int] = {}
            node = np.array([numbers.setdefault((int(parent[r]), self.sets[r][depth : depth + LEVEL_SHINGLES].tobytes()), len(numbers)) for r in rows])
            labels = [np.frombuffer(key[1], dtype=np.int64) for key in numbers]
            starts = np.cumsum([0] + [len(x) for x in labels])[:-1]
            most = np.zeros(len(numbers), dtype=np.int64)
            np.maximum.at(most, node, self.sizes[rows])
            least = np.full(len(numbers), np.iinfo(np.int64).max)
            np.minimum.at(least, node, self.sizes[rows])
            self.levels.append((np.array([key[0] for key in numbers]), starts, np.concatenate(labels), least, most))
            ends = self.sizes[rows] <= depth + LEVEL_SHINGLES
            self.node_of.append((node[ends], rows[ends]))
            parent[rows] = node
            depth += LEVEL_SHINGLES

    def partners(self, row: int, percent: int, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` sets (a flag for each) linked with set ``row``."""
        own = self.sets[row]
        size = len(own)
        self.inside[own] = 1
        shared = np.zeros(1, dtype=np.int64)
        alive = np.ones(1, dtype=bool)
        found = []
        for level, (parent, starts, labels, least, most) in enumerate(self.levels):
            nodes = np.flatnonzero(alive[parent])
            if not len(nodes):
                break
            if len(nodes) == len(parent):
                counts = np.add.reduceat(self.inside[labels], starts)
            else:
                stops = np.append(starts[1:], len(labels))[nodes]
                width = stops - starts[nodes]
                first = np.cumsum(width) - width
                at = np.arange(width.sum()) - np.repeat(first, width) + np.repeat(starts[nodes], width)
                counts = np.add.reduceat(self.inside[labels[at]], first)
            total = np.zeros(len(parent), dtype=np.int64)
            total[nodes] = shared[parent[nodes]] + counts
            # Even if all that remains were shared, would the similarity suffice?
            passed = (level + 1) * LEVEL_SHINGLES
            best = np.minimum(total + np.maximum(most - passed, 0), size)
            keep = np.zeros(len(parent), dtype=bool)
            keep[nodes] = 100 * best[nodes] >= percent * (size + np.maximum(least[nodes], best[nodes]) - best[nodes])
            node, rows = self.node_of[level]
            ready = keep[node] & wanted[rows]
            node, rows = node[ready], rows[ready]
            found.append(rows[100 * total[node] >= percent * (size + self.sizes[rows] - total[node])])
            shared, alive = total, keep
        self.inside[own] = 0
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the set from which its group was explored.

    Sets already in a group are no longer searched for, so a large group of near
    copies costs about one search per member over what is left.
    """
    tree = PrefixTree(sets)
    root = np.full(len(sets), -1)
    open_rows = np.ones(len(sets), dtype=bool)
    for start in range(len(sets)):
        if not open_rows[start]:
            continue
        open_rows[start] = False
        root[start] = start
        queue = [start]
        while queue:
            new = tree.partners(queue.pop(), percent, open_rows)
            open_rows[new] = False
            root[new] = start
            queue += new.tolist()
    return root


def _block_links(size: int, percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id", ignore_index=True)
        sets = []
        for _, texts in passes(pa.array(block["text"])):
            sets += shingle_sets(texts, size)
        root = _groups(sets, percent)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": block["id"][linked].to_numpy(), "b": block["id"].to_numpy()[root[linked]]})

    return run


def similar_groups(
    docs: DataFrame,
    key: str = "doc_id",
    size: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
    exact: bool = False,
) -> DataFrame:
    """Group texts by links of at least ``percent`` percent shingle similarity.

    Words are separated by white space, A-Z in lower case; a shingle is ``size``
    consecutive words. Returns one row per row of ``docs``: ``key``,
    ``n_shingles`` and ``component_id``, the smallest key reachable by links.
    A null, empty or blank text has no shingles and is linked with nothing; a
    text of fewer words is one shingle. Keys are integers and should be unique:
    rows that repeat a key are reported each with the smallest group of that key.
    Other columns are ignored. Larger sets are first judged by some of their
    shingles, which loses a link with a chance below one in a billion; ``exact``
    looks at all of them instead, at several times the cost.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = RunFolder(spark, "similar_groups")
    looked_at, large = (2**40, 2**40) if exact else (LOOKED_AT, _large_set(percent))
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    rows = out.write(map_texts(texts, _names(size, percent, looked_at), "id long, n_shingles long, h1 long, h2 long, may_lack long"), "set_names")
    name = ["h1", "h2", "n_shingles"]
    sets = out.write(rows.where("n_shingles > 0").groupBy(*name).agg(F.min("id").alias("set_id"), F.max("may_lack").alias("may_lack")), "sets")

    links = _shared_shingles(out, texts, sets, size, percent, looked_at, large)
    families = components(links)
    linked = components(_family_links(texts, rows, families, size, percent, block_bytes))
    grouped = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.select(*name, F.coalesce("component", "set_id").alias("component_id"))
    return (
        rows.select("id", *name)
        .join(grouped, name, "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def _lookup(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, and marked for broadcast if few enough."""
    rows = checkpoint(rows)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _shared_shingles(out: RunFolder, texts: DataFrame, sets: DataFrame, size: int, percent: int, looked_at: int, large: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every two sets which may be similar enough."""
    # Shingles shown by one set only can't be shared with a partner.
    shown = map_texts(texts, _shown_shingles(size, percent, looked_at), "shingle long, of long")
    alone = shown.groupBy("shingle").agg(F.min("of").alias("of"), F.max("of").alias("last")).where("of = last and of % 2 != 0")
    alone = alone.groupBy((F.col("of") - 1).alias("name")).agg(F.count("*").alias("n_alone"))
    # The closest partner of a set has one shingle more; in very small sets even that is too much.
    sets = sets.where(F.col("n_shingles") * 100 >= (F.col("n_shingles") + 1) * percent).withColumn("name", F.col("h1").bitwiseAND(F.lit(-2)))
    sets = sets.join(alone, "name", "left").where("coalesce(n_alone, 0) <= may_lack")
    views = F.array(F.when(F.col("n_shingles") >= large, F.col("name")), F.when(F.col("n_shingles") * percent <= 100 * large, F.col("name") + 1))
    missing = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    open_sets = _lookup(sets.select(F.col("set_id").alias("id"), missing.alias("missing"), F.explode(F.array_compact(views)).alias("view")))

    # Rarest first: linked sets share one of their first `missing + 1` shingles.
    open_texts = texts.join(open_sets.select("id").distinct(), "id", "left_semi")
    shingles = map_texts(open_texts, _looked_at_rows(size, percent, large), "id long, view long, shingle long")
    shingles = out.write(shingles.join(open_sets, ["id", "view"]), "open_shingles")
    frequency = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles left with one set come first and lead nowhere.
    place = F.row_number().over(Window.partitionBy("id", "view").orderBy("n", "shingle"))
    firsts = shingles.join(frequency, "shingle", "left").withColumn("place", place).where("place <= missing + 1 and n > 1")
    firsts = out.write(firsts.select("id", "shingle"), "first_shingles")
    hubs = firsts.groupBy("shingle").agg(F.min("id").alias("b"))
    return firsts.join(hubs, "shingle").select(F.col("id").alias("a"), "b")


def _family_links(texts: DataFrame, rows: DataFrame, families: DataFrame, size: int, percent: int, block_bytes: int) -> DataFrame:
    """Links between similar sets, a spanning star for each group found in a pair of blocks."""
    members = rows.select(F.col("id").alias("node"), "n_shingles").join(families, "node")
    blocks = members.groupBy("component").agg((F.floor(F.sum("n_shingles") * 8 / block_bytes) + 1).alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # Each block meets every block, itself included, in one task.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = _lookup(members.select(F.col("node").alias("id"), "component", "block", "blocks"))
    pairs = texts.join(cells, "id").select("*", other)
    pairs = pairs.select("id", "text", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return pairs.groupBy("component", "i", "j").applyInPandas(_block_links(size, percent), "a long, b long")


def distinct_texts(docs: DataFrame, key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row kept of each group of similar texts, the one with the smallest key.

    Columns are unchanged. Rows without words are all kept, and so are rows without
    a key, which can't be told apart. Of rows that repeat both key and text one is kept.
    """
    named = docs.where(F.col(key).isNotNull())
    groups = similar_groups(named, key, size, percent)
    kept = checkpoint(groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count("*").alias("_rows")))
    once, repeated = (kept.where(rows).select(key) for rows in ("_rows = 1", "_rows > 1"))
    out = docs.where(F.col(key).isNull()).unionByName(named.join(once, key, "left_semi"))
    if repeated.isEmpty():
        return out
    return out.unionByName(named.join(repeated, key, "left_semi").dropDuplicates([key, "text"]))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 percent equal three-word shingles."""
    return similar_groups(read(spark, tables_dir, "documents"), size=3, percent=90)
