"""Counting hashes over a corpus without a row for each."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.llm.common import staged

CHUNK_HASHES = 2_000_000
SMALL_CHUNK = 500_000
MAP_BITS = 26
DOCS_PER_RANGE = 1000


def _ranges(texts: DataFrame) -> int:
    """How many first bits of a hash name its range: about one range for each thousand texts."""
    return max(6, int(texts.count() / DOCS_PER_RANGE).bit_length())


def _dealt(texts: DataFrame, hashes: Callable[[str], np.ndarray], bits: int, chunk: int) -> DataFrame:
    """The hashes of all texts by ``range``; of each, the 32 bits after the range's, packed."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0

        def dealt() -> pa.RecordBatch:
            grams = np.concatenate(sets).view(np.uint64)
            sets.clear()
            grams.sort()
            ranges = (grams >> np.uint64(64 - bits)).astype(np.int64)
            rest = (grams >> np.uint64(32 - bits)).astype(np.uint32)
            starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
            parts = [part.tobytes() for part in np.split(rest, starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(ranges[starts]), pa.array(parts, pa.binary())], names=["range", "part"])

        for batch in batches:
            for text in batch.column(0):
                sets.append(hashes(text.as_py()))
                size += len(sets[-1])
                if size > chunk:
                    yield dealt()
                    size = 0
        if size:
            yield dealt()

    return texts.mapInArrow(deal, "range long, part binary").repartition("range").sortWithinPartitions("range")


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each range: its number, what occurs there twice or more, and how often."""
    current, parts = None, []

    def repeated() -> tuple[int, np.ndarray, np.ndarray]:
        rest, counts = np.unique(np.concatenate(parts), return_counts=True)
        return current, rest[counts > 1], counts[counts > 1]

    for batch in batches:
        for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number != current and parts:
                yield repeated()
                parts = []
            current = number
            parts.append(np.frombuffer(part.as_buffer(), np.uint32).copy())
    if parts:
        yield repeated()


def repeated_hashes(texts: DataFrame, hashes: Callable[[str], np.ndarray]) -> tuple[DataFrame, int]:
    """``gram`` (a hash's first bits) and ``count`` for each hash that occurs twice or more, and how many bits.

    ``hashes`` gives the hashes of one text. They are dealt out by their first bits; of the
    others 32 are sent, packed, so the shuffle costs four bytes for each.
    """
    bits = _ranges(texts)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rest, counts in _counted(batches):
            grams = (number << 32) + rest.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], names=["gram", "count"])

    return staged(_dealt(texts, hashes, bits, CHUNK_HASHES).mapInArrow(count, "gram long, count long"), "repeated-grams"), bits


def frequency_map(texts: DataFrame, hashes: Callable[[str], np.ndarray]) -> np.ndarray:
    """How frequent hashes are, by their first bits: 0 if they occur once, 8 for each doubling.

    Hashes that share a place take the frequency of the most frequent one. There are 2**18 places for
    each thousand texts, up to 2**26 (64 MB); beyond that rare hashes are told apart less well.
    """
    bits = min(_ranges(texts), MAP_BITS)
    inside = min(MAP_BITS - bits, 18)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rest, counts in _counted(batches):
            places = np.zeros(1 << inside, np.uint8)
            levels = np.minimum(8 * np.log2(counts), 255).astype(np.uint8)
            np.maximum.at(places, rest >> np.uint32(32 - inside) if inside else np.zeros(len(rest), np.int64), levels)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([places.tobytes()], pa.binary())], names=["range", "places"])

    found = _dealt(texts, hashes, bits, SMALL_CHUNK).mapInArrow(count, "range long, places binary").toArrow()
    frequencies = np.zeros((1 << bits, 1 << inside), np.uint8)
    for number, places in zip(found.column(0).to_pylist(), found.column(1)):
        frequencies[number] = np.frombuffer(places.as_buffer(), np.uint8)
    return frequencies.reshape(-1)
