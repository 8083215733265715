"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch are joined into one text and indexed by a suffix array.
Every piece of the vocabulary finds all its occurrences there with one binary
search. The occurrences, sorted by position, are the edges along which
neighbouring symbols may join; joining the best-scored edge of each word until
none is left gives the byte-pair encoding that the model defines.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from corpusflow.llm.documents import extended, map_texts, read, with_columns

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters that are matched against the vocabulary together.
INDEX_CHARS = 200_000
#: Words whose encoding a Python worker remembers. Beyond this it starts afresh, but keeps
#: the last such set at hand, so frequent words are not matched again.
REMEMBERED_WORDS = 100_000
#: A longer word is joined step by step from a heap, not along with the others.
LONG_WORD = 64


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model.

    The model must keep texts as they are (no normalisation), mark spaces at the
    beginning of words and fall back to bytes, as ``model`` is checked for.
    """

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in ids]
        self.byte_ids = {i: int(self.pieces[i][3:5], 16) for i in ids if source.is_byte(i)}
        self.bytes = {value: i for i, value in self.byte_ids.items()}
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        if len(self.bytes) != 256 or source.normalize("ﬁ  x") != f"{SPACE}ﬁ{SPACE}{SPACE}x":
            raise ValueError("the model must fall back to bytes and leave texts unchanged")
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces must not reach over the beginning of a word")
        # Rank 0 is the piece that joins first; equal scores keep the order of ids.
        plain.sort(key=lambda i: -source.get_score(i))
        self.ids = np.array(plain, dtype=np.int64)
        self.size = np.array([len(self.pieces[i]) for i in plain])
        self.longest = int(self.size.max())
        self.letters = np.zeros((len(plain), self.longest), dtype=np.uint32)
        for row, i in enumerate(plain):
            self.letters[row, : self.size[row]] = [ord(c) for c in self.pieces[i]]
        self.none = len(plain)
        self.text = [bytes([self.byte_ids[i]]) if i in self.byte_ids else self.pieces[i].replace(SPACE, " ").encode() for i in ids]
        #: Words with their piece ids, four bytes each.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    # ---- matching -------------------------------------------------------------------------

    def _suffixes(self, text: np.ndarray) -> np.ndarray:
        """Positions of ``text`` in the order of what follows, up to the longest piece."""
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
        step = 1
        while True:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:] + 1
            key = rank * (len(text) + 2) + after
            order = np.argsort(key)
            step *= 2
            if step >= self.longest:
                return order
            changed = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank[order] = changed

    def edges(self, text: np.ndarray) -> np.ndarray:
        """For each position and length, the rank of the piece that lies there, or ``none``."""
        order = self._suffixes(text)
        padded = np.concatenate([text, np.zeros(self.longest, dtype=text.dtype)])
        low, high = np.zeros(self.none, dtype=np.int64), np.full(self.none, len(text), dtype=np.int64)
        for depth in range(self.longest):
            # Within a range the letters at this depth are sorted: narrow it to the piece's.
            rows = np.flatnonzero((self.size > depth) & (low < high))
            wanted = self.letters[rows, depth]
            bounds = []
            for past in (False, True):
                a, b = low[rows].copy(), high[rows].copy()
                while (open_rows := a < b).any():
                    middle = (a + b) // 2
                    letter = padded[order[np.minimum(middle, len(text) - 1)] + depth]
                    right = open_rows & ((letter <= wanted) if past else (letter < wanted))
                    a = np.where(right, middle + 1, a)
                    b = np.where(open_rows & ~right, middle, b)
                bounds.append(a)
            low[rows], high[rows] = bounds
        count = high - low
        piece = np.repeat(np.arange(self.none), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        table = np.full((len(text) + 1, self.longest + 1), self.none, dtype=np.int32)
        table[order[place], self.size[piece]] = piece
        return table

    # ---- joining --------------------------------------------------------------------------

    def _join_long(self, table: np.ndarray, start: int, stop: int) -> list[int]:
        """Symbol starts of one long word."""
        after = {i: i + 1 for i in range(start, stop)}
        before = {i + 1: i for i in range(start, stop)}
        rank = lambda a, b: int(table[a, b - a]) if b - a <= self.longest else self.none
        heap = [(r, i, i + 1, i + 2) for i in range(start, stop - 1) if (r := rank(i, i + 2)) < self.none]
        heapq.heapify(heap)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after.get(a) != b or after.get(b) != c:
                continue  # one of the two symbols has joined another since
            after[a], before[c] = c, a
            del after[b], before[b]
            if c < stop and (r := rank(a, after[c])) < self.none:
                heapq.heappush(heap, (r, a, c, after[c]))
            if a > start and (r := rank(before[a], c)) < self.none:
                heapq.heappush(heap, (r, before[a], a, c))
        return sorted(after)

    def _join(self, table: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Where symbols start once nothing more can be joined; a flag for each position."""
        begins = np.zeros(len(table), dtype=bool)
        long = stops - starts > LONG_WORD
        for a, b in zip(starts[long].tolist(), stops[long].tolist()):
            begins[self._join_long(table, a, b)] = True
        size = (stops - starts)[~long]
        word = np.repeat(np.arange(len(size)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts[~long], size)
        end = np.repeat(stops[~long], size)
        while len(at):
            # Each symbol with its right neighbour: which piece would they be?
            follow = np.append(at[1:], 0)
            follow[np.append(word[1:] != word[:-1], True)] = -1
            until = np.append(follow[1:], -1)
            until = np.where((follow >= 0) & (until < 0), end, until)
            length = np.where(follow >= 0, until - at, 0)
            rank = np.where((length > 0) & (length <= self.longest), table[at, np.minimum(length, self.longest)], self.none)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, heads)
            widths = np.diff(np.append(heads, len(at)))
            is_best = np.flatnonzero((rank == np.repeat(best, widths)) & (rank < self.none))
            # The leftmost of equal ones joins.
            _, first = np.unique(word[is_best], return_index=True)
            joined = is_best[first]
            settled = np.repeat(best == self.none, widths)
            begins[at[settled]] = True
            keep = ~settled
            keep[joined + 1] = False
            at, word, end = at[keep], word[keep], end[keep]
        return begins

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` and remember them."""
        text = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        stops = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], stops[:-1] + 1])
        table = self.edges(text)
        begins = self._join(table, starts, stops)
        begins[stops] = True
        cuts = np.flatnonzero(begins)
        length = np.diff(np.append(cuts, len(text)))
        rank = table[cuts, np.minimum(length, self.longest)]
        ids = np.append(self.ids, -1)[rank].astype(np.int32)
        first, last = np.searchsorted(cuts, np.stack([starts, stops]))
        packed = ids.tobytes()
        self.known.update((word, packed[4 * a : 4 * b]) for word, a, b in zip(words, first.tolist(), last.tolist()))
        # Words with characters that are no piece: these become their bytes.
        missing = np.concatenate([[0], np.cumsum(ids < 0)])
        for row in np.flatnonzero(missing[last] > missing[first]).tolist():
            word, a, b = words[row], first[row], last[row]
            parts = [[i] if i >= 0 else [self.bytes[x] for x in word[c].encode()] for i, c in zip(ids[a:b].tolist(), (cuts[a:b] - starts[row]).tolist())]
            self.known[word] = np.array(list(chain.from_iterable(parts)), dtype=np.int32).tobytes()

    # ---- texts ----------------------------------------------------------------------------

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [_words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        group, size = [], 0
        for word in set(chain.from_iterable(split)).difference(self.known):
            if (found := self.older.get(word)) is not None:
                self.known[word] = found
                continue
            group.append(word)
            size += len(word) + 1
            if size > INDEX_CHARS:
                self._learn(group)
                group, size = [], 0
        if group:
            self._learn(group)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _words(text: str) -> list[str]:
    """``text`` cut before each run of spaces, with spaces written as the model does."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    words = text.split(" ")
    if "" not in words:
        return [SPACE + word for word in words]
    out, spaces = [], ""
    for word in words:
        spaces += SPACE
        if word:
            out.append(spaces + word)
            spaces = ""
    return out + [spaces] if spaces else out


@cache
def codec(model: bytes) -> PieceCodec:
    """The codec for a model file's content, built once per Python worker."""
    return PieceCodec(model)


def read_model(folder: str | None = None) -> bytes:
    """Content of the model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids``, the encoding of ``text``, and ``restored``, whether it decodes to the text.

    A null or empty text has no pieces. Texts are kept exactly, except that the
    character which stands for a space in pieces comes back as a space. Columns
    with the added names are replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = own.encode(texts)
                restored = [own.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, texts)]
                offsets = np.cumsum([0] + [len(i) for i in ids], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield with_columns(part, {"piece_ids": lists, "restored": pa.array(restored)})

    return map_texts(docs, run, extended(docs.schema, ("piece_ids", T.ArrayType(T.IntegerType())), ("restored", T.BooleanType())))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, each checked by decoding it again."""
    return with_pieces(read(spark, tables_dir, "documents").select("doc_id", "text"), read_model(tokenizer_dir)).drop("text")
