"""Looking up many words at once in a lexicon that forgives one wrong letter.

The lexicon's trie is intersected with a Levenshtein automaton of distance one.
Both run in step over a word's letters, so the pairs of their states form one
deterministic table; following it costs one lookup per letter.
"""

from __future__ import annotations

import numpy as np

_LETTERS = np.array([chr(c).isalnum() for c in range(1 << 16)])
#: Written in place of letters, but only word characters between two others.
_MASKS = np.zeros(1 << 16, dtype=bool)
_MASKS[[ord(c) for c in "*@$#!"]] = True


class LexiconAutomaton:
    """Finds words that begin with a term, or are a term with one letter wrong, missing or extra."""

    def __init__(self, weights: dict[str, float], min_fuzzy_length: int):
        terms = sorted(t for t in weights if t)
        letters = sorted(set("".join(terms)))
        self.symbol = np.zeros(1 << 16, dtype=np.int64)
        for k, c in enumerate(letters):
            self.symbol[min(ord(c), 0xFFFF)] = k + 1
        children: list[dict[int, int]] = [{}]
        ends: dict[int, float] = {}
        # The longest term below a node tells whether errors are allowed on the way there.
        longest = [0]
        for term in terms:
            node = 0
            for c in term:
                longest[node] = max(longest[node], len(term))
                step = int(self.symbol[min(ord(c), 0xFFFF)])
                if step not in children[node]:
                    children.append({})
                    longest.append(0)
                    children[node][step] = len(children) - 1
                node = children[node][step]
            longest[node] = max(longest[node], len(term))
            ends[node] = weights[term]
        depth = {0: 0}
        for node, below in enumerate(children):
            for child in below.values():
                depth[child] = depth[node] + 1

        def closed(pairs: set[tuple[int, int]]) -> frozenset:
            """Add what is reached by a missing letter, and drop pairs that a better one covers."""
            pairs = pairs | {(c, 1) for node, e in pairs if e == 0 for c in children[node].values() if longest[c] >= min_fuzzy_length}
            return frozenset((node, e) for node, e in pairs if e == 0 or (node, 0) not in pairs)

        # State 0 is dead, state 1 the start.
        numbers = {frozenset(): 0, (first := closed({(0, 0)})): 1}
        order, rows = [frozenset(), first], []
        for state in order:
            row = []
            for step in range(len(letters) + 1):
                after = set()
                for node, e in state:
                    if step in children[node]:
                        after.add((children[node][step], e))
                    if e == 0 and longest[node] >= min_fuzzy_length:
                        after.add((node, 1))  # an extra letter
                        after.update((c, 1) for c in children[node].values() if longest[c] >= min_fuzzy_length)  # a wrong one
                after = closed(after) if after else frozenset()
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.table = np.array(rows, dtype=np.int32)
        heaviest = lambda nodes: max((ends[n] for n in nodes if n in ends), default=0.0)
        self.exact = np.array([heaviest(n for n, e in s if e == 0) for s in order])
        self.near = np.array([heaviest(n for n, _ in s if depth[n] >= min_fuzzy_length) for s in order])

    def match(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Look up the words of ``text``, which is in lower case.

        Returns each word's start, its weight as an exact and as a misspelled
        term (0 if it is none), and the text's characters as numbers.
        """
        chars = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32), 0xFFFF)
        word = _LETTERS[chars]
        if len(chars) > 2:
            word[1:-1] |= _MASKS[chars[1:-1]] & word[:-2] & word[2:]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
        starts, stops = edges[::2], edges[1::2]
        exact, near = np.zeros(len(starts)), np.zeros(len(starts))
        rows, at, state = np.arange(len(starts)), starts, np.ones(len(starts), dtype=np.int32)
        symbols = self.symbol[chars]
        while len(rows):
            state = self.table[state, symbols[at]]
            at = at + 1
            exact[rows] = np.maximum(exact[rows], self.exact[state])
            done = at == stops[rows]
            near[rows[done]] = self.near[state[done]]
            going = ~done & (state > 0)
            rows, at, state = rows[going], at[going], state[going]
        near[exact > 0] = 0
        return starts, exact, near, chars
