"""How the tokens of two tokenizers correspond, in each text and over the whole corpus.

Both tokenizers cut the same bytes. Where both end a token, a group closes; two tokens that
share a byte are linked. How many documents link a pair of ids, corpus-wide, tells which id of
the second tokenizer is the usual counterpart of one of the first.

Texts are tokenised once and written down as ids. A very long text is first cut into byte
ranges, for each tokenizer where it never joins what lies left and right; the ranges are
tokenised in different tasks and their fragments joined as a tree (see ``token_fragments``).
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm import token_fragments as tf
from adtally.llm.common import staged, text_or_empty

LONG_TEXT = 1 << 20  # characters of a text that one task tokenises at once
FRAGMENTS_AT_ONCE = 8
TEXTS_AT_ONCE = 250
CHUNK_PAIRS = 2_000_000
MOST_PAIRS = 4_000_000  # pairs whose counts are broadcast at once: 16 bytes each

# How byte-level vocabularies split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places that no token spans: after a letter for the first tokenizer, before a lone blank for the second.
FIRST_CUT = re.compile(r"[A-Za-z][ ,.;:!?]")
SECOND_CUT = re.compile(r"\S \S")

ALIGNED = "doc_id long, a binary, b binary, steps binary"
MEASURED_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
MEASURED = " long, ".join(MEASURED_NAMES) + " string"


class TokenizerPair:
    """Loads two tokenizers from their files' contents and gives ids and token lengths."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        import sentencepiece
        import tiktoken

        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.first_bytes[number] = token
        self.second_bytes = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.lengths = [np.array([*map(len, table)], np.int64) for table in (self.first_bytes, self.second_bytes)]

    def _piece(self, number: int) -> bytes:
        if self.second.is_byte(number):
            return bytes([int(self.second.id_to_piece(number)[1:-1], 16)])
        return self.second.id_to_piece(number).replace("▁", " ").encode()

    def tokens(self, first: str, second: str, first_from: int = 0, second_from: int = 0) -> tf.Open | None:
        """Tokens of two stretches of one text; None if the bytes of the tokens are not the text's.

        The second starts with a blank, which its tokenizer adds by itself.
        """
        ids = self.first.encode_ordinary(first), self.second.encode(second[1:])
        for numbers, table, text in zip(ids, (self.first_bytes, self.second_bytes), (first, second)):
            if b"".join(map(table.__getitem__, numbers)) != text.encode():
                return None
        a, b = (np.array(numbers, np.int64) for numbers in ids)
        return tf.Open(a, first_from + np.cumsum(self.lengths[0][a]), b, second_from + np.cumsum(self.lengths[1][b]))


def byte_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE file of the ``tokenizers`` library, without special tokens.

    Fails unless ids follow the order of merges, which is what makes them ranks.
    """
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    vocabulary = definition["model"]["vocab"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in definition["model"]["merges"])
    merged = [vocabulary["".join(pair)] for pair in pairs]
    if definition["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"not a byte-level vocabulary in merge order: {path}")
    # These vocabularies write a printable byte as itself and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    as_byte = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in definition["added_tokens"]}
    return {bytes(as_byte[c] for c in token): number for token, number in vocabulary.items() if token not in special}


def _cut(size: int) -> Callable:
    """Long texts as ranges of about ``size`` characters, cut for each tokenizer where it can be."""

    def starts(text: str, cut: re.Pattern) -> list[int]:
        found = [0]
        for nominal in range(size, len(text), size):
            place = cut.search(text, nominal)
            # A later range may be empty: the one before it went on past its end.
            found.append(place.start() + 1 if place else len(text))
        return [*found, len(text)]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = f" {text.as_py()}"
                places = [starts(text, FIRST_CUT), starts(text, SECOND_CUT)]
                at = [0, 0]
                row += 1
                for no in range(len(places[0]) - 1):
                    parts = [text[side[no] : side[no + 1]] for side in places]
                    values = [[doc_id.as_py()], [row], [no], *([part] for part in parts), *([x] for x in at)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip(values, PIECE_TYPES)], names=PIECE_NAMES
                    )
                    at = [x + len(part.encode()) for x, part in zip(at, parts)]

    return cut


PIECE_NAMES = ["doc_id", "row", "no", "first", "second", "first_from", "second_from"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
PIECES = "doc_id long, row long, no long, first string, second string, first_from long, second_from long"
FRAGMENTS = "doc_id long, row long, no long, fragment binary"


def _fragments(shared) -> Callable:
    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*shared.value)
        for batch in batches:
            found = []
            for piece in batch.select(PIECE_NAMES[3:]).to_pylist():
                tokens = pair.tokens(**piece)
                found.append(pickle.dumps(tokens and tf.fragment(tokens)))
            columns = [batch.column(i) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], names=["doc_id", "row", "no", "fragment"])

    return tokenise


def _join_fragments(group: pd.DataFrame) -> pd.DataFrame:
    """Fragments that follow each other as one. Texts that a tokenizer changes have none."""
    group = group.sort_values("no")
    parts = [*map(pickle.loads, group["fragment"])]
    whole = None
    if all(part is not None for part in parts):
        whole = parts[0]
        for part in parts[1:]:
            whole = tf.joined(whole, part)
    first = group.iloc[:1]
    return first.assign(no=first["no"] // FRAGMENTS_AT_ONCE, fragment=[pickle.dumps(whole)])


def _rows(found: list[tuple[int | None, tf.Closed | None]], kind: type) -> pa.RecordBatch:
    nothing = tf.Closed(*[np.zeros(0, np.int64)] * 3)
    columns = [pa.array([doc_id for doc_id, _ in found], pa.int64())]
    for i, number in enumerate((kind, kind, np.uint8)):
        columns.append(pa.array([(tokens or nothing)[i].astype(number).tobytes() for _, tokens in found], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "a", "b", "steps"])


def _aligned_texts(shared, kind: type) -> Callable:
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, found = batch.slice(first, TEXTS_AT_ONCE), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    tokens = pair.tokens(f" {text}", f" {text}") if text else None
                    found.append((doc_id, tokens and tf.Closed(tokens.a, tokens.b, tf.steps_of(tokens.a_ends, tokens.b_ends))))
                yield _rows(found, kind)

    return align


def _whole_texts(kind: type) -> Callable:
    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, blob in zip(batch.column(0), batch.column(1)):
                found = pickle.loads(blob.as_py())
                yield _rows([(doc_id.as_py(), found and tf.whole_text(found))], kind)

    return close


def _aligned(texts: DataFrame, shared, kind: type, long_text: int) -> DataFrame:
    """Ids and steps of each text."""
    short = texts.where(F.length("text") <= long_text).mapInArrow(_aligned_texts(shared, kind), ALIGNED)
    pieces = texts.where(F.length("text") > long_text).mapInArrow(_cut(long_text), PIECES)
    pieces = staged(pieces.repartition("row", "no"), "text-ranges")
    ranges = pieces.select(F.max("no")).first()[0]
    if ranges is None:
        return short
    fragments = pieces.mapInArrow(_fragments(shared), FRAGMENTS)
    while ranges:
        together = fragments.groupBy("row", F.floor(F.col("no") / FRAGMENTS_AT_ONCE).alias("part"))
        fragments = together.applyInPandas(_join_fragments, FRAGMENTS)
        ranges //= FRAGMENTS_AT_ONCE
    return short.unionByName(fragments.select("doc_id", "fragment").mapInArrow(_whole_texts(kind), ALIGNED))


def _tokens(columns: Iterable, kind: type) -> tf.Closed:
    a, b, steps = columns
    return tf.Closed(np.frombuffer(a, kind), np.frombuffer(b, kind), np.frombuffer(steps, np.uint8))


def _pairs(tokens: tf.Closed) -> np.ndarray:
    """Each link as one number: the first id, then 32 bits of the second."""
    a, b = tf.links(tokens)
    return a.astype(np.int64) << 32 | b


def _documents_by_pair(aligned: DataFrame, kind: type) -> DataFrame:
    """``pair``, the number of ``documents`` that link it, and the ``highest`` number of its first id."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, documents = np.unique(np.concatenate(sets), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

        for batch in batches:
            for columns in zip(*(batch.column(i) for i in range(3))):
                sets.append(np.unique(_pairs(_tokens((x.as_buffer() for x in columns), kind))))
                size += len(sets[-1])
                if size > CHUNK_PAIRS:
                    yield counted()
                    sets, size = [], 0
        if size:
            yield counted()

    found = aligned.select("a", "b", "steps").mapInArrow(count, "pair long, documents long")
    found = found.groupBy("pair").agg(F.sum("documents").alias("documents"))
    of_id = Window.partitionBy(F.shiftright("pair", 32))
    return staged(found.withColumn("highest", F.max("documents").over(of_id)), "token-pairs")


def _link_sums(counts: DataFrame, kind: type) -> Callable:
    """Adds, for each text, what its links among ``counts`` sum up to and how many are their id's best."""
    table = counts.select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")).toArrow()
    pairs, documents, best = (table.column(i).to_numpy() for i in range(3))
    order = np.argsort(pairs)
    shared = counts.sparkSession.sparkContext.broadcast((pairs[order], documents[order], best[order]))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, sums = batch.slice(first, TEXTS_AT_ONCE), []
                for *text, n_best, count_sum in zip(*(part.column(i) for i in range(1, 6))):
                    mine = np.sort(_pairs(_tokens((x.as_buffer() for x in text), kind)))
                    at = np.minimum(np.searchsorted(known, mine), max(len(known) - 1, 0))
                    at = at[known[at] == mine] if len(known) else at[:0]
                    sums.append((n_best.as_py() + int(best[at].sum()), count_sum.as_py() + int(documents[at].sum())))
                columns = [*part.columns[:4], *(pa.array(column, pa.int64()) for column in zip(*sums))]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return add


def _measured(kind: type, ids: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of tokens, groups and links of each text, and its groups as text."""
    names = [np.array([f"{number}{end}" for number in range(ids)], object) for end in ",|;"]
    for batch in batches:
        rows = []
        for text in zip(*(batch.column(i) for i in range(1, 4))):
            tokens = _tokens((x.as_buffer() for x in text), kind)
            groups = int((tokens.steps == tf.BOTH).sum())
            rows.append((len(tokens.a), len(tokens.b), groups, len(tokens.steps), tf.group_text(tokens, names)))
        *numbers, texts = zip(*rows)
        columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in numbers), *batch.columns[4:], pa.array(texts)]
        yield pa.RecordBatch.from_arrays(columns, names=MEASURED_NAMES)


def align_tokens(
    docs: DataFrame,
    byte_tokenizer: str | None = None,
    piece_tokenizer: str | None = None,
    long_text: int = LONG_TEXT,
    most_pairs: int = MOST_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How the tokens of two tokenizers correspond in each row of ``docs``.

    The first tokenizer is a byte-level BPE file of the ``tokenizers`` library, the second a
    SentencePiece model that adds a blank in front; the first gets the same blank. By default they are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. The
    driver reads them.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair of ids is linked in as many documents as any pair with that first id), ``count_sum`` (documents
    that link the pair, added up over links) and ``groups``, ids as text: ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or whose tokens do not spell it, has no tokens: all numbers are
    0 and ``groups`` is empty. Repeated rows count as documents of their own. Texts of over
    ``long_text`` characters are tokenised in parts and joined again. Extra columns are dropped;
    an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks = byte_ranks(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"))
    with open(piece_tokenizer or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    sizes = [len(table) for table in TokenizerPair(ranks, model).lengths]
    kind = np.uint16 if max(sizes) <= 1 << 16 else np.uint32
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    aligned = staged(_aligned(texts, shared, kind, long_text), "aligned-tokens", "zstd")
    counts = _documents_by_pair(aligned, kind)
    # As a rule all counts fit one broadcast. If not, the texts are read once for each part of them.
    parts = max(1, -(-counts.count() // most_pairs))
    none = F.lit(0).cast("long")
    aligned = aligned.withColumns({"n_best": none, "count_sum": none})
    for part in range(parts):
        add = _link_sums(counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part), kind)
        if part < parts - 1:
            aligned = staged(aligned.mapInArrow(add, f"{ALIGNED}, n_best long, count_sum long"), "link-sums", "zstd")
    return aligned.mapInArrow(lambda batches: _measured(kind, max(sizes), add(batches)), MEASURED)
