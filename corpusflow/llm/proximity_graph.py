"""A flat proximity graph over unit vectors, and range search in it.

Every node keeps a few neighbours chosen by robust pruning: of two candidates in
about one direction only the nearer stays, so edges lead both nearby and far
away. A search starts at the medoids of small groups of nodes (and at the query's
own node, if it has one), walks greedily towards the query, and then expands every
node within the wanted range until no new one turns up. Searches
run for many queries at once.
"""

from __future__ import annotations

import numpy as np

#: Neighbours a node keeps, and nearest candidates they are chosen from.
DEGREE, CANDIDATES = 24, 40
#: A candidate gives way to a kept neighbour that is this many times closer to it than the node is.
ALPHA = 1.2
#: Random nodes that others link to and gather around, as a multiple of the square root of the number of nodes.
PIVOTS = 4
#: Nodes that a search expands per step.
STEP = 4
#: Queries, and pairs of a query and a node, that are handled at once.
QUERIES, PAIRS = 512, 50_000


def _pivots(count: int) -> np.ndarray:
    return np.random.default_rng(count).permutation(count)[: int(PIVOTS * np.sqrt(count)) + 1]


def _pruned(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of each node's candidates, nearest first; -1 fills both."""
    sims = (vectors[candidates] @ vectors[nodes][:, :, None])[:, :, 0]
    sims[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
    order = np.argsort(-sims, axis=1)
    candidates, sims = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(sims, order, axis=1)
    others = vectors[candidates]
    alive = sims > -np.inf
    every = np.arange(len(nodes))
    kept = np.full((len(nodes), DEGREE), -1)
    for place in range(DEGREE):
        best = np.argmax(alive, axis=1)
        found = alive[every, best]
        if not found.any():
            break
        kept[found, place] = candidates[every, best][found]
        between = (others @ others[every, best][:, :, None])[:, :, 0]
        alive &= ALPHA**2 * (1 - between) > 1 - sims
        alive[every, best] = False
    return kept


def build(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each unit vector (float32 rows), -1 where there are fewer."""
    count = len(vectors)
    # Without far candidates a dense group would link to itself only and never be reached.
    pivots = _pivots(count)
    graph = np.full((count, DEGREE), -1)
    blocks = [np.arange(a, min(a + QUERIES, count)) for a in range(0, count, QUERIES)]
    for rows in blocks:
        sims = vectors[rows] @ vectors.T
        sims[np.arange(len(rows)), rows] = -np.inf
        near = np.argpartition(-sims, min(CANDIDATES, count - 1), axis=1)[:, :CANDIDATES]
        far = pivots[np.argpartition(-sims[:, pivots], min(8, len(pivots) - 1), axis=1)[:, :8]]
        graph[rows] = _pruned(vectors, rows, np.concatenate([near, far], axis=1))
    # Edges lead both ways: each node also keeps those that chose it, pruned if they are many.
    start, place = np.nonzero(graph >= 0)
    end = graph[start, place]
    order = np.argsort(end, kind="stable")
    start, end = start[order], end[order]
    rank = np.arange(len(end)) - np.searchsorted(end, end)
    back = np.full((count, DEGREE), -1)
    few = rank < DEGREE
    back[end[few], rank[few]] = start[few]
    for node in end[rank == DEGREE]:
        back[node] = _pruned(vectors, np.array([node]), start[None, slice(*np.searchsorted(end, [node, node + 1]))])[0]
    # Pruning may leave a node that nobody leads to. So each leads to the first of those
    # nearest to it, and each of these to the next.
    order = np.argsort(graph[:, 0], kind="stable")
    parent = graph[order, 0]
    first = np.diff(parent, prepend=-2) != 0
    family = np.full((count, 2), -1)
    family[parent[first], 0] = order[first]
    family[order[:-1][~first[1:]], 1] = order[1:][~first[1:]]
    return np.concatenate([graph, back, family], axis=1)


def medoids(vectors: np.ndarray) -> np.ndarray:
    """Of the nodes nearest to each pivot, the one closest to their mean direction."""
    nearest = np.argmax(vectors @ vectors[_pivots(len(vectors))].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    heads = np.flatnonzero(np.diff(nearest[order], prepend=-1))
    means = np.add.reduceat(vectors[order], heads, axis=0)
    group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
    closeness = np.einsum("ij,ij->i", vectors[order], means[group])
    return order[np.lexsort((-closeness, group))][heads]


def _greedy(vectors, graph, starts, own, queries, seen, beam, expand):
    """Walk towards each query; returns the pairs met whose similarity is at least ``expand``."""
    count = len(vectors)
    rows = np.arange(len(queries))
    ids = np.column_stack([np.tile(starts, (len(queries), 1)), np.where(np.isin(own, starts), count, own)])
    seen[rows[:, None], ids] = True
    sims = np.column_stack([queries @ vectors[starts].T, np.einsum("ij,ij->i", queries, vectors[np.minimum(own, count - 1)])])
    sims[ids == count] = -np.inf
    r, c = np.nonzero(sims >= expand)
    met = [(r, ids[r, c], sims[r, c])]
    best = np.argsort(-sims, axis=1)[:, :beam]
    ids, sims = (np.take_along_axis(x, best, axis=1) for x in (ids, sims))
    done = ids == count
    while len(rows):
        # The nearest nodes not expanded yet; the beam is sorted.
        open_nodes = np.argsort(done, axis=1, kind="stable")[:, :STEP]
        chosen = np.where(np.take_along_axis(done, open_nodes, axis=1), count, np.take_along_axis(ids, open_nodes, axis=1))
        np.put_along_axis(done, open_nodes, True, axis=1)
        new = np.sort(graph[chosen].reshape(len(rows), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = count
        new[seen[rows[:, None], new]] = count
        seen[rows[:, None], new] = True
        new_sims = (vectors[np.minimum(new, count - 1)] @ queries[rows][:, :, None])[:, :, 0]
        new_sims[new == count] = -np.inf
        r, c = np.nonzero(new_sims >= expand)
        met.append((rows[r], new[r, c], new_sims[r, c]))
        ids, sims = np.concatenate([ids, new], axis=1), np.concatenate([sims, new_sims], axis=1)
        done = np.concatenate([done, new == count], axis=1)
        best = np.argsort(-sims, axis=1)[:, :beam]
        ids, sims, done = (np.take_along_axis(x, best, axis=1) for x in (ids, sims, done))
        going = ~done.all(axis=1)
        rows, ids, sims, done = rows[going], ids[going], sims[going], done[going]
    return tuple(np.concatenate(x) for x in zip(*met))


def within(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a similarity of about ``least`` or more, as far as the search finds them.

    ``own`` is the node that each query itself is, or -1 if it is none. ``beam`` is the number of nodes that the walk keeps in view. Nodes somewhat
    out of range are expanded too, as they may lead to others within it.
    """
    count = len(vectors)
    expand = 1 - 1.5 * (1 - least)
    # Missing neighbours point to a row behind the last, which counts as seen.
    graph = np.concatenate([np.where(graph < 0, count, graph), np.full((1, graph.shape[1]), count)])
    starts = medoids(vectors)
    own = np.where(own < 0, count, own)
    found = []
    for first in range(0, len(queries), QUERIES):
        part = queries[first : first + QUERIES]
        seen = np.zeros((len(part), count + 1), dtype=bool)
        seen[:, count] = True
        waiting = [_greedy(vectors, graph, starts, own[first : first + QUERIES], part, seen, beam, expand)]
        while waiting:
            row, node, sim = waiting.pop()
            inside = sim >= least
            found.append((row[inside] + first, node[inside]))
            for a in range(0, len(row), PAIRS):
                near = graph[node[a : a + PAIRS]]
                of = np.repeat(row[a : a + PAIRS], near.shape[1])
                near = near.ravel()
                new = ~seen[of, near]
                pair = np.unique(of[new] * (count + 1) + near[new])
                of, near = pair // (count + 1), pair % (count + 1)
                seen[of, near] = True
                new_sims = np.concatenate([np.einsum("ij,ij->i", part[of[i : i + PAIRS]], vectors[near[i : i + PAIRS]]) for i in range(0, len(of), PAIRS)] or [np.zeros(0)])
                inside = new_sims >= expand
                if inside.any():
                    waiting.append((of[inside], near[inside], new_sims[inside]))
    row, node = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2
    return row, node
