"""Removing long passages that occur more than once, byte by byte.

A passage counts as repeated when a string of ``LENGTH`` bytes also starts
anywhere else. Comparing all such strings of a corpus would move every byte
hundreds of times, so they are grouped first: each takes the smallest hash among
its short grams as its anchor, equal strings have equal anchors, and neighbours
mostly share one. A run of strings with one anchor is compared as a whole; only
runs that share an anchor but differ are compared string by string. If an anchor
has very many such runs, only hashes of their strings are sent around.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.documents import map_texts, passes, read
from corpusflow.llm.windows import RangeHashes, mixed
from corpusflow.sources import RunFolder
from corpusflow.sources.store import checkpoint

#: Bytes of the strings that may not repeat, and of the grams that anchor them.
LENGTH, GRAM = 400, 32
#: Runs of one anchor, and bytes of all runs, that are compared in one group.
GROUP_RUNS, GROUP_BYTES = 20_000, 4_000_000
#: Strings of frequent anchors that a task reduces at a time, about 60 bytes each.
PORTION_STRINGS = 500_000
#: Documents whose runs a task may hold as a lookup table; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 200_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :])


def anchored_runs(text: bytes, length: int = LENGTH, gram: int = GRAM) -> list[tuple[int, int, int, int, bool]]:
    """Runs of neighbouring strings with one anchor: (start, count, anchor, name, anchor recurs).

    ``name`` is a hash of all bytes of the run.
    """
    if len(text) < length:
        return []
    hashes = RangeHashes(np.frombuffer(text, dtype=np.uint8))
    grams = hashes.all(gram)
    anchors = _smallest(grams, length - gram + 1)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.append(starts, len(anchors)))
    names = mixed(hashes.between(starts, starts + counts + length - 1), 5) ^ counts.astype(np.uint64)
    out = []
    for s, n, a, name in zip(starts.tolist(), counts.tolist(), anchors[starts], names.view(np.int64).tolist()):
        recurs = np.count_nonzero(grams[s : s + n + length - gram] == a) > 1
        out.append((s, n, int(a.view(np.int64)), name, bool(recurs)))
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("anchor", pa.int64()), ("name", pa.int64()), ("recurs", pa.bool_())])
    for batch in batches:
        for first, texts in passes(batch.column("text")):
            ids = batch.column("id").slice(first, len(texts)).to_pylist()
            rows = [(key, *run) for key, text in zip(ids, texts) for run in anchored_runs(text)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else [pa.array([], t) for t in schema.types], schema=schema)


def _run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs of each text."""
    for batch in batches:
        rows = [
            (key, r["start"], r["n"], r["anchor"], text.encode()[r["start"] : r["start"] + r["n"] + LENGTH - 1])
            for key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs")))
            for r in runs
        ]
        types = [pa.int64()] * 4 + [pa.binary()]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n", "anchor", "data"])


def _repeated_runs(group: pa.Table) -> pa.Table:
    """The strings found twice or more within a group of runs, as shorter runs."""
    n, start = group["n"].to_numpy(), group["start"].to_numpy()
    # Rows are numbered with a gap between them, so that no run reaches into the next.
    first = np.cumsum(np.concatenate([[0], n + 1]))
    strings, places = [], []
    for row, data in enumerate(group["data"].to_pylist()):
        strings.append(RangeHashes(np.frombuffer(data, dtype=np.uint8)).all(LENGTH))
        places.append(np.arange(n[row]) + first[row])
    strings, places = np.concatenate(strings), np.concatenate(places)
    _, which, count = np.unique(strings, return_inverse=True, return_counts=True)
    places = np.sort(places[count[which] > 1])
    heads = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    row = np.searchsorted(first, places[heads], side="right") - 1
    return pa.table({
        "id": group["id"].to_numpy()[row],
        "start": start[row] + places[heads] - first[row],
        "n": np.diff(np.append(heads, len(places))),
    })


def _as_runs(ids: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Single strings as runs of neighbours: ids, starts and counts."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(starts) != 1)])[: len(ids)])
    return [ids[heads], starts[heads], np.diff(np.append(heads, len(ids)))]


def _packed_strings(parts: int):
    """Hashes and places of the listed runs' strings, packed by ``part``.

    A string found twice or more in one portion is settled there: its places are
    passed on as runs (with ``counts``, without ``strings``), and a single entry
    with the start -1 tells the other portions of it.
    """

    def rows(portion: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        strings, ids, starts = (np.concatenate(x) for x in zip(*portion))
        _, first, which, count = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
        several = count[which] > 1
        found = _as_runs(ids[several], starts[several])
        starts[several] = -1
        # In the order of the texts, in which ids and starts compress well.
        first = np.sort(first)
        part = (strings[first] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, first = part[order], first[order]
        heads = np.flatnonzero(np.diff(part, prepend=-1))
        cuts = list(zip(heads, [*heads[1:], len(part)]))
        packed = [[x[first[a:b]].tobytes() for a, b in cuts] for x in (strings, ids, starts)]
        columns = [[*part[heads], part[0]], [*packed[0], None], [*packed[1], found[0].tobytes()], [*packed[2], found[1].tobytes()], [None] * len(cuts) + [found[2].tobytes()]]
        types = [pa.int64()] + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "strings", "ids", "starts", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, size = [], 0
        for batch in batches:
            for key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs"))):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                for r in runs:
                    start, n = r["start"], r["n"]
                    portion.append((RangeHashes(data[start : start + n + LENGTH - 1]).all(LENGTH), np.full(n, key), np.arange(start, start + n)))
                    size += n
                    if size >= PORTION_STRINGS:
                        yield rows(portion)
                        portion, size = [], 0
        if portion:
            yield rows(portion)

    return run


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of one part that are found twice or more, as runs."""
    table = lambda runs: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in runs], names=["id", "start", "n"])
    held = [(np.zeros(0, dtype=np.uint64), *[np.zeros(0, dtype=np.int64)] * 2)]
    for batch in batches:
        for strings, ids, starts, counts in zip(*(batch.column(c).to_pylist() for c in ("strings", "ids", "starts", "counts"))):
            ids, starts = np.frombuffer(ids, dtype=np.int64), np.frombuffer(starts, dtype=np.int64)
            if strings is None:
                yield table([ids, starts, np.frombuffer(counts, dtype=np.int64)])
            else:
                held.append((np.frombuffer(strings, dtype=np.uint64), ids, starts))
    strings, ids, starts = (np.concatenate(x) for x in zip(*held))
    _, which, count = np.unique(strings, return_inverse=True, return_counts=True)
    open_places = (count[which] > 1) & (starts >= 0)
    yield table(_as_runs(ids[open_places], starts[open_places]))


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs"))):
            text = (text or "").encode()
            edge = np.zeros(len(text) + 1, dtype=np.int64)
            for r in runs or ():
                edge[r["start"]] += 1
                edge[r["start"] + r["n"] + LENGTH - 1] -= 1
            removed = np.cumsum(edge[:-1]) > 0
            spans = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8))).reshape(-1, 2)
            kept = np.frombuffer(text, dtype=np.uint8)[~removed].tobytes()
            rows.append((key, len(text), int(removed.sum()), len(spans), kept, hashlib.sha256(kept).hexdigest()))
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        types = [pa.int64()] * 4 + [pa.binary(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def _joined(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = checkpoint(found)
    return texts.join(F.broadcast(found) if found.count() <= MAX_BROADCAST_ROWS else found, "id", how)


def without_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Cut every byte covered by a ``LENGTH``-byte string that also starts anywhere else.

    The same document counts as well, overlaps too, and strings are judged on
    the input. Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches), ``kept`` (the remaining bytes; a cut may fall inside a
    character) and ``kept_sha256``. A null text is an empty one. Keys are integers;
    rows without a key or with a repeated one are documents of their own. Strings
    are compared by 64-bit hashes within their anchor's group.
    """
    out = RunFolder(docs.sparkSession, "without_repeats")
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    if not texts.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        numbered = out.write(texts.select(F.col("id").alias("key"), "text", F.monotonically_increasing_id().alias("id")), "numbered")
        kept = _without_repeats(out, numbered.select("id", "text"))
        return numbered.select("id", F.col("key").alias(key)).join(kept, "id").drop("id")
    return _without_repeats(out, texts).withColumnRenamed("id", key)


def _without_repeats(out: RunFolder, texts: DataFrame) -> DataFrame:
    """:func:`without_repeats` for rows (``id``, ``text``) with unique ids."""
    runs = out.write(map_texts(texts, _runs, "id long, start long, n long, anchor long, name long, recurs boolean"), "runs")
    names = runs.groupBy("anchor", "name").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("first"), F.max("recurs").alias("recurs")
    )
    names = out.write(names, "distinct_runs")
    whole = runs.join(names.where("copies > 1").select("anchor", "name"), ["anchor", "name"], "left_semi").select("id", "start", "n")

    # Runs that differ but share an anchor, or in which it recurs, are compared
    # string by string: by their bytes, or by hashes if an anchor has too many for one task.
    n_bytes = F.sum(F.col("first.n") + LENGTH)
    shared = names.groupBy("anchor").agg(F.count("*").alias("n_runs"), F.max("recurs").alias("recurs"), n_bytes.alias("n_bytes"))
    frequent = (F.col("n_runs") > GROUP_RUNS) | (F.col("n_bytes") > 2 * LENGTH * GROUP_RUNS)
    shared = shared.where("n_runs > 1 or recurs").select("anchor", frequent.alias("frequent"))
    unsure = out.write(names.join(shared, "anchor").select("first.*", "anchor", "frequent"), "unsure_runs")
    sizes = dict(unsure.groupBy("frequent").agg(F.sum(F.col("n") + LENGTH)).collect())
    groups = {kind: int(sizes.get(kind, 0) // GROUP_BYTES) + 1 for kind in (False, True)}
    listed = unsure.where("not frequent").groupBy("id").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs"))
    rows = map_texts(_joined(texts, listed, "inner"), _run_bytes, "id long, start long, n long, anchor long, data binary")
    group = F.pmod(F.xxhash64("anchor"), F.lit(groups[False]))
    partly = rows.groupBy(group).applyInArrow(_repeated_runs, "id long, start long, n long")
    if True in sizes:
        listed = unsure.where("frequent").groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
        strings = map_texts(_joined(texts, listed, "inner"), _packed_strings(groups[True]), "part long, strings binary, ids binary, starts binary, counts binary")
        partly = partly.union(strings.groupBy("part").applyInArrow(_repeated_strings, "id long, start long, n long"))

    cut = whole.union(partly).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return map_texts(_joined(texts, cut, "left"), _remaining, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 400 bytes, and what remains without them."""
    return without_repeats(read(spark, tables_dir, "documents")).drop("kept")
