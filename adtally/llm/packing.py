"""Packing tokenised documents into windows of equal length.

Each task packs the documents it reads, so nothing is shuffled. A document longer than a
window first fills whole windows of its own. The rest of it goes where it leaves the sum of
squared counts smallest, counting the partly filled windows at each fill level: this keeps
many different gaps open, so that later documents find one that fits. At the end of a task
(or when too many windows are open) the open windows are joined and cut anew into full ones,
and the last tokens of a task are cut into windows whose lengths are powers of two. So no
window needs padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.common import text_or_empty

WINDOW = 4096
MOST_OPEN = 1024
MOST_WORDS = 500_000
BATCH_BYTES = 16 << 20
ID_BYTES = 4

# A piece: (document, start in it, token bytes, tokens of the document).
Piece = tuple[int, int, bytes, int]


class SumOfSquaresPacker:
    """Places pieces into windows; each finished window is a list of pieces."""

    def __init__(self, window: int = WINDOW, most_open: int = MOST_OPEN):
        self.window = window
        self.most_open = most_open
        self.levels = np.zeros(window + 1, dtype=np.int64)  # open windows at each fill level
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, doc: int, ids: bytes) -> Iterator[list[Piece]]:
        total = len(ids) // ID_BYTES
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield [(doc, start, ids[start * ID_BYTES : (start + self.window) * ID_BYTES], total)]
        if total > whole:
            yield from self._place((doc, whole, ids[whole * ID_BYTES :], total), total - whole)

    def _place(self, piece: Piece, size: int) -> Iterator[list[Piece]]:
        counts = self.levels[: self.window - size + 1]
        # Change of the sum of squares if the piece joins a window at each level. Level 0 is
        # a new window; a full window is no longer counted.
        change = 2 * self.levels[size : self.window + 1] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * counts[1:]
        usable = counts > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
            return
        self.levels[level + size] += 1
        self.open.setdefault(level + size, []).append(pieces)
        if self.levels.sum() > self.most_open:
            yield from self._close(last=False)

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _close(self, last: bool) -> Iterator[list[Piece]]:
        """Joins the open windows and cuts them anew, fullest first."""
        left: list[Piece] = []
        filled = 0
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                for piece in pieces:
                    left.append(piece)
                    filled += len(piece[2]) // ID_BYTES
                    while filled >= self.window:
                        done, left = _cut(left, self.window)
                        filled -= self.window
                        yield done
        self.open.clear()
        self.levels[:] = 0
        if last:
            while filled:
                size = 1 << (filled.bit_length() - 1)
                done, left = _cut(left, size)
                filled -= size
                yield done
        elif filled:
            self.levels[filled] = 1
            self.open[filled] = [left]

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._close(last=True)


def _cut(pieces: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` tokens of ``pieces``, and the rest."""
    for i, (doc, start, ids, total) in enumerate(pieces):
        here = len(ids) // ID_BYTES
        if here >= size:
            rest = [(doc, start + size, ids[size * ID_BYTES :], total)] if here > size else []
            return [*pieces[:i], (doc, start, ids[: size * ID_BYTES], total)], [*rest, *pieces[i + 1 :]]
        size -= here
    return pieces, []


class WordTokenizer(dict):
    """Token ids of whole texts as bytes, for tokenizers that split at white space and drop it.

    The ids of a text are then those of its words in a row, so each distinct word is
    tokenised once and remembered here (up to a limit, after which it starts afresh).

    Most new words are Latin letters and perhaps closing punctuation or symbols. If the tokenizer lowers
    letters, splits them from punctuation and works on bytes, the BPE model alone gives the
    same ids for them in a third of the time. Whether it does is tried on ``PROBES`` first.
    """

    CLOSING = ",.;:!?#*$%&|<>"
    PROBES = ["Hello,", "world", "ÄRGER!", "déjà", "señor?!", "x", "Wasser", "straße.", "Thanwhere;"]
    PROBES += [f"Word{mark}" for mark in CLOSING] + [f"word,{CLOSING}", "word***", "word.%%%"]

    def __init__(self, definition: str, end_id: int, most_words: int = MOST_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.end = array("I", [end_id]).tobytes()
        self.most_words = most_words
        # How byte-level models write a byte: printable ones as they are, others from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.letters = {byte: byte if byte in printable else next(others) for byte in range(256)}
        self.by_letters = True
        self.by_letters = all(self._by_letters(word) == self._in_full(word) for word in self.PROBES)
        self.clear()
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._by_letters(word) if self.by_letters else self._in_full(word)
        return ids

    def _in_full(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _by_letters(self, word: str) -> bytes:
        start = word.rstrip(self.CLOSING)
        lower = start.lower()
        # Letters up to U+0250 have one form only, so there is nothing to normalise.
        if not lower.isalpha() or len(lower) > 100 or not (lower.isascii() or max(lower) < "\u0250"):
            return self._in_full(word)
        ids = self.get(lower)
        if ids is None:
            symbols = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.letters)
            ids = self[lower] = array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()
        if len(start) == len(word):
            return ids
        closing = word[len(start) :]
        if closing not in self:
            self[closing] = self._in_full(closing)
        return ids + self[closing]

    def encode(self, text: str | None) -> bytes:
        if len(self) > self.most_words:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) + self.end


class SharedTokenizer:
    """A tokenizer to broadcast. Each Python worker loads it once, keeps it with the words it remembers
    from task to task, and frees it with the broadcast, when the worker turns to other work."""

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id

    @cached_property
    def tokenizer(self) -> WordTokenizer:
        return WordTokenizer(self.definition, self.end_id)


PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of the tokenised ``docs``, packed into sequences of at most ``window`` tokens.

    A document is its ids without special tokens, then ``end_id``; a null or empty text is
    the end id alone. Every id lies in exactly one piece. Columns: ``doc_id``, ``start`` (ids
    of the document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id``, and ``offset`` in the sequence, gapless from
    0. Sequences hold ``window`` ids, but for a few at the end of each task that hold a
    smaller power of two. Rows that repeat an id, or have none, are packed like any others. An
    empty table gives no pieces.

    ``tokenizer_path`` is a file for the ``tokenizers`` library that drops white space; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. The driver reads it.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(SharedTokenizer(file.read(), end_id))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return texts.mapInArrow(_packing_task(shared, window), PIECES)


def _packing_task(shared, window: int) -> Callable:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value.tokenizer
        packer = SumOfSquaresPacker(window)
        rows: list[tuple] = []
        size = 0
        sequence = TaskContext.get().partitionId() << 40

        def finished() -> Iterator[list[Piece]]:
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                for first in range(0, len(doc_ids), 1024):
                    texts = batch.column(1).slice(first, 1024).to_pylist()
                    for doc_id, text in zip(doc_ids[first : first + 1024], texts):
                        yield from packer.add(doc_id, tokenizer.encode(text))
            yield from packer.finish()

        for pieces in finished():
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // ID_BYTES
                rows.append((doc_id, start, length, ids, total, sequence, offset))
                offset += length
                size += len(ids)
            sequence += 1
            if size > BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    return pack


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, names=PIECES.names)
