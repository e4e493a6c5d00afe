"""Removing long passages that occur earlier in the corpus, byte for byte.

A passage counts from ``LENGTH`` bytes on. Every window of that length is represented by
its anchor, the 32-byte string in it with the smallest hash, so equal windows have equal
anchors at equal places. Anchors that occur once cannot lie in a repeat and are dropped;
the others meet, with the bytes around them, in the task of their hash, where the windows
are compared and all but the first of equal ones are marked. The surroundings of an anchor
that occurs very often would not fit one task, so there each window goes to the task of its
own hash.

What grows with the corpus is dealt out by hash and packed. Before it is sent, each task
keeps one of the surroundings that are equal, the first, so copies in their thousands shrink
to one for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.common import fresh_name, text_or_empty, with_results
from adtally.llm.packed_counts import repeated_hashes

LENGTH = 100
ANCHOR = 32
PLACES = LENGTH - ANCHOR + 1  # of an anchor in a window
CONTEXT = 2 * LENGTH - ANCHOR  # bytes of all windows around an anchor
FILTER_BITS = 1 << 27  # of the map of repeated anchors that is broadcast: 16 MB
CHUNK_BYTES = 8_000_000
COMPARED = 20_000  # anchors compared at a time; windows of one with more occurrences are dealt out singly

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every substring of ``length`` bytes along the last axis, built from halves."""
    parts, size, out, done = _BYTES[data], 1, None, 0
    while True:
        if length & size:
            count = data.shape[-1] - done - size + 1
            piece = parts[..., done : done + count]
            out = piece if out is None else out[..., :count] * _power(size) + piece
            done += size
        if size * 2 > length:
            return out
        parts = parts[..., :-size] * _power(size) + parts[..., size:]
        size *= 2


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :]) if width > size else values


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings that are the smallest of some window."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _mixed(string_hashes(np.frombuffer(raw, np.uint8), ANCHOR))
    smallest = _sliding(np.minimum, hashes, PLACES)
    # The largest of the smallest, over all windows that hold a string, is its own hash if it won one.
    around = np.concatenate([np.zeros(PLACES - 1, np.uint64), smallest, np.zeros(PLACES - 1, np.uint64)])
    places = np.flatnonzero(_sliding(np.maximum, around, PLACES) == hashes)
    return places, hashes[places]


def _filter_of(repeated: DataFrame) -> np.ndarray:
    """A bit for each repeated anchor. A full map lets more through, which costs time only."""
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    words = repeated.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {FILTER_BITS}) % 64 as int))")))
    table = words.toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return bits.view(np.uint64)


def _spans(places: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marked windows in a row as one span: index of the anchor, start and end."""
    padded = np.pad(marks, ((0, 0), (1, 1)))
    which, first = np.nonzero(padded[:, 1:-1] & ~padded[:, :-2])
    last = np.nonzero(padded[:, 1:-1] & ~padded[:, 2:])[1]
    start = places[which] - (PLACES - 1)
    return which, start + first, start + last + LENGTH


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each window around each anchor, together with its place there."""
    places = np.arange(PLACES, dtype=np.uint64) * np.uint64(_BASE)
    parts = [_mixed(string_hashes(data[i : i + 5000], LENGTH) + places) for i in range(0, len(data), 5000)]
    return np.concatenate(parts)


def _contexts(bits, frequent, ranges: int, key_bits: int) -> Callable:
    """Deals out the surroundings of repeated anchors. ``frequent`` holds the sorted first bits of
    anchors whose windows are dealt out singly."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bits.value
        found, size = [], 0

        def dealt() -> Iterator[pa.RecordBatch]:
            order, row, place, length, key, whole, data = (np.concatenate(part) for part in zip(*found))
            sort = np.lexsort((place, row, order))
            order, row, place, length, key, whole, data = (x[sort] for x in (order, row, place, length, key, whole, data))
            edge = np.minimum(place, PLACES) * 1000 + np.minimum(length - place, LENGTH)
            first = np.sort(np.unique(_mixed(whole * np.uint64(3) + edge.astype(np.uint64)), return_index=True)[1])
            later = np.ones(len(place), bool)
            later[first] = False
            which, start, end = _spans(place[later], _inside(place[later], length[later]))
            marks = [x.astype(np.int64).tobytes() for x in (row[later][which], start, end)]
            yield _parcel(int(row[0] % ranges), marks)
            often = np.isin(key[first] >> np.uint64(32 - key_bits), frequent.value)
            if often.any():
                yield from single_windows(*(x[first[often]] for x in (order, row, place, length, data)))
                first = first[~often]
            if not len(first):
                return
            number = (key[first] % np.uint64(ranges)).astype(np.int64)
            by = np.argsort(number, kind="stable")
            cuts = np.flatnonzero(np.diff(number[by])) + 1
            for part in np.split(first[by], cuts):
                blobs = [x[part].tobytes() for x in (key, order, row, place, length, data)]
                yield _parcel(int(key[part[0]] % np.uint64(ranges)), blobs)

        def single_windows(order, row, place, length, data) -> Iterator[pa.RecordBatch]:
            """The first of equal windows to the task of its hash; the others are marked at once."""
            marks = _inside(place, length)
            which, at = np.nonzero(marks)
            window, first = np.unique(_window_hashes(data)[marks], return_index=True)
            which, at = which[first], at[first]
            marks[which, at] = False
            later, start, end = _spans(place, marks)
            yield _parcel(int(row[0] % ranges), [x.astype(np.int64).tobytes() for x in (row[later], start, end)])
            number = (window % np.uint64(ranges)).astype(np.int64)
            by = np.lexsort((which, number))
            for part in np.split(by, np.flatnonzero(np.diff(number[by])) + 1):
                if len(part):
                    mine = which[part]
                    start = place[mine] - (PLACES - 1) + at[part]
                    yield _parcel(int(number[part[0]]), [x.tobytes() for x in (window[part], order[mine], row[mine], start)])

        for batch in batches:
            for order, row, text in zip(*(batch.column(i) for i in range(3))):
                raw = text.as_py().encode("utf-8", "surrogatepass")
                place, key = anchors(raw)
                bit = (key >> np.uint64(32 - key_bits)) % np.uint64(FILTER_BITS)
                known = (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
                place, key = place[known], key[known]
                if len(place):
                    padded = np.frombuffer(bytes(PLACES - 1) + raw + bytes(LENGTH), np.uint8)
                    data = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[place]
                    # Rows without an id come last.
                    order = np.iinfo(np.int64).max if order.as_py() is None else order.as_py()
                    same = [np.full(len(place), x, np.int64) for x in (order, row.as_py(), len(raw))]
                    whole = string_hashes(padded, CONTEXT)[place]
                    found.append((same[0], same[1], place, same[2], key, whole, data))
                    size += data.size
                if size > CHUNK_BYTES:
                    yield from dealt()
                    found, size = [], 0
        if found:
            yield from dealt()

    return find


def _inside(place: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which windows around each anchor lie in its text."""
    start = place[:, None] - (PLACES - 1) + np.arange(PLACES)
    return (start >= 0) & (start + LENGTH <= length[:, None])


def _parcel(number: int, blobs: list[bytes]) -> pa.RecordBatch:
    """Anchors to compare, or (four blobs) single windows, or (three) spans that are marked already."""
    return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([blobs], pa.list_(pa.binary()))], names=["range", "blobs"])


def _result(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["row", "start", "end"])


def _repeated_windows(parts: list) -> pa.RecordBatch:
    """All but the first of equal windows."""
    kinds = [np.uint64, np.int64, np.int64, np.int64]
    window, order, row, start = (np.concatenate([np.frombuffer(part[i], kind) for part in parts]) for i, kind in enumerate(kinds))
    sort = np.lexsort((start, row, order, window))
    later = sort[1:][window[sort[1:]] == window[sort[:-1]]]
    return _result(row[later], start[later], start[later] + LENGTH)


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks the windows that equal an earlier one with the same anchor."""

    def compare(found: list) -> Iterator[pa.RecordBatch]:
        if windows := [part for part in found if len(part) == 4]:
            yield _repeated_windows(windows)
        parts = [part for part in found if len(part) == 6]
        if not parts:
            return
        kinds = [np.uint64, np.int64, np.int64, np.int64, np.int64, np.uint8]
        columns = [np.concatenate([np.frombuffer(part[i], kind) for part in parts]) for i, kind in enumerate(kinds)]
        columns[5] = columns[5].reshape(-1, CONTEXT)
        sort = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
        key = columns[0][sort]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        ends = np.r_[starts[1:], len(key)]
        cut = 0
        for i, end in enumerate(ends):  # whole groups of anchors together
            if end - cut < COMPARED and i < len(ends) - 1:
                continue
            _, _, row, place, length, data = (x[sort[cut:end]] for x in columns)
            cut = end
            hashes, inside = string_hashes(data, LENGTH), _inside(place, length)
            marks = inside.copy()
            for at in range(PLACES):
                mine = np.flatnonzero(inside[:, at])
                marks[mine[np.unique(hashes[mine, at], return_index=True)[1]], at] = False
            which, start, stop = _spans(place, marks)
            yield _result(row[which], start, stop)

    current, parts = None, []
    for batch in batches:
        for number, blobs in zip(batch.column(0).to_pylist(), batch.column(1)):
            if len(blobs) == 3:
                yield _result(*(np.frombuffer(blob, np.int64) for blob in blobs.as_py()))
                continue
            if number != current and parts:
                yield from compare(parts)
                parts = []
            current = number
            parts.append(blobs.as_py())
    if parts:
        yield from compare(parts)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, lists in batches:
        rows = []
        for text, spans in zip(texts, lists):
            raw = text.encode("utf-8", "surrogatepass")
            removed = merged((span["start"], span["end"]) for span in (spans if spans is not None else ()))
            ends = [0, *(x for span in removed for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((len(raw), kept, [{"start": a, "end": b} for a, b in removed]))
        yield pd.DataFrame(rows, columns=["n_bytes", "kept", "removed"])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with what stays of its text once earlier passages are gone.

    A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a row
    with a smaller id, or before in the same text. Strings are judged on the input, and never
    cross texts. Added columns (an input column of the same name gives way): ``n_bytes`` (UTF-8
    bytes of the text), ``kept`` (the bytes that stay) and ``removed`` (array of ``start`` and
    ``end``, in bytes, end exclusive).

    A null text counts as empty. Rows without an id come after all others, and rows that share
    an id in the order they are read. An empty table gives an empty result. ``docs`` is read
    several times, and has to give its rows in the same order each time, as tables do.
    """
    names = ("row_number", "whole_text", "cut_text", "of_row", "repeated_spans")
    row, text, result, of_row, repeated_spans = (fresh_name(docs, name) for name in names)
    rows = docs.withColumns({row: F.monotonically_increasing_id(), text: text_or_empty(text_col)})
    context = docs.sparkSession.sparkContext
    repeated, key_bits = repeated_hashes(rows.select(text), lambda whole: anchors(whole.encode("utf-8", "surrogatepass"))[1])
    bits = context.broadcast(_filter_of(repeated.select(F.col("gram").alias("hash"))))
    often = repeated.where(F.col("count") > COMPARED).select("gram").toArrow().column(0).to_numpy()
    frequent = context.broadcast(np.sort(often).astype(np.uint64))

    ranges = max(8, docs.count() // 2000)
    dealt = rows.select(F.col(id_col).cast("long"), row, text).mapInArrow(
        _contexts(bits, frequent, ranges, key_bits), "range long, blobs array<binary>"
    )
    together = dealt.repartition(ranges, "range").sortWithinPartitions("range")
    spans = together.mapInArrow(_compared, "row long, start long, end long")
    spans = spans.groupBy(F.col("row").alias(of_row)).agg(F.collect_list(F.struct("start", "end")).alias(repeated_spans))
    out = rows.join(spans, F.col(row) == F.col(of_row), "left")
    cut = F.pandas_udf(_cut, "n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
    out = out.withColumn(result, cut(F.col(text), F.col(repeated_spans)))
    results = {name: F.col(f"{result}.{name}") for name in ("n_bytes", "kept", "removed")}
    return with_results(out, results).drop(row, text, of_row, repeated_spans, result)
