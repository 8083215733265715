"""Words and word windows of many texts at once, as positions in one byte buffer.

The texts are joined, lower-cased in ASCII and compacted so that every word is
followed by exactly one space. A window of consecutive words is then one byte
range, and its hash is the difference of two running sums.
"""

from __future__ import annotations

import numpy as np

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACES = np.ones(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = False
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[48:58] = _ALNUM[97:123] = _ALNUM[128:] = True

#: What belongs to a word once A-Z is lower case: all but white space, or ASCII
#: letters and digits with everything beyond ASCII.
NOT_SPACE, LETTERS_AND_DIGITS = _SPACES, _ALNUM

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20260901).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, 1 << 20)
        rows = np.ones((2, size), dtype=np.uint64)
        rows[0, 1:], rows[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(rows, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for each salt)."""
    x = x + np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHashes:
    """Hashes of any byte ranges of one buffer, each from two running sums."""

    def __init__(self, buffer: np.ndarray):
        self.size = len(buffer)
        self.powers = _powers_to(self.size + 1)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[buffer] * self.powers[0, : self.size], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.powers[1, start])

    def all(self, width: int) -> np.ndarray:
        """The hash of each ``width`` consecutive bytes."""
        last = self.size - width + 1
        return mixed((self.sums[width:] - self.sums[:last]) * self.powers[1, :last])


class Words:
    """The words of ``texts``: word ``i`` is ``buffer[start[i]:end[i]]``.

    ``first[d]`` is the number of the first word of text ``d``, and ``first[-1]``
    the number of all words.
    """

    def __init__(self, texts: list[bytes], inside: np.ndarray):
        raw = _FOLD[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        word = inside[raw]
        ends = word[:-1] & ~word[1:]
        keep = word.copy()
        keep[1:] |= ends
        self.buffer = raw[keep]
        stops = ~word[keep]
        self.buffer[stops] = 32
        self.end = np.flatnonzero(stops)
        self.start = np.concatenate([[0], self.end[:-1] + 1]) if len(self.end) else self.end
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(np.flatnonzero(ends), bounds)
        self._ranges: RangeHashes | None = None

    def __len__(self) -> int:
        return len(self.end)

    def hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; may reach into the next text."""
        if len(self) < size:
            return np.zeros(0, dtype=np.uint64)
        if self._ranges is None:
            self._ranges = RangeHashes(self.buffer)
        return self._ranges.between(self.start[: len(self) - size + 1], self.end[size - 1 :])


def shingle_sets(texts: list[bytes], size: int, inside: np.ndarray = NOT_SPACE) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle, and
    a text without words has none.
    """
    words = Words(texts, inside)
    hashes = words.hashes(size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            own = np.sort(hashes[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            # Salted by length, so that no short sequence equals a full shingle.
            part = Words([words.buffer[words.start[a] : words.end[b - 1]].tobytes()], inside)
            out.append(mixed(part.hashes(b - a), b - a))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
