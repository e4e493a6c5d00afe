"""Finding passages of benchmark items in documents.

Each item is cut into windows of consecutive words. A window can only stand in a document that
holds all its shingles (a few words in a row), so it is enough to look for one of them: the one
that is rarest in the corpus. Where that shingle stands in a document, its place in the window says
where the window would start and end; what lies beyond the document is left out, and the words
between are compared with the windows themselves.

The windows of a benchmark are broadcast in parts of bounded size, so a large benchmark costs more
passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.common import fresh_name, staged, text_or_empty, with_results

WINDOW = 10
SHINGLE = 3
PART_BYTES = 4 << 20  # text of items whose windows are broadcast at once; an item is never divided

# Letters, digits and all bytes beyond ASCII are kept, in lower case for A to Z.
_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    found = np.full(max(len(hashes) - size + 1, 0), size, np.uint64)
    for place in range(size):
        found = (found ^ hashes[place : place + len(found)]) * _MIX
        found ^= found >> np.uint64(32)
    return found


class HashSet:
    """Sorted hashes behind a map of their first bits, which most others don't pass."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = max(10, (16 * len(self.hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.there = np.zeros(1 << bits, bool)
        self.there[self.hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a member, and which member."""
        places = np.flatnonzero(self.there[hashes >> self.shift])
        at = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        known = self.hashes[at] == hashes[places]
        return places[known], at[known]


class WindowIndex(NamedTuple):
    """Windows by their words, and where to look for them."""

    windows: dict[bytes, list[str]]  # a window and the items that hold it
    # For each size of shingle: the rarest shingles of windows; for each, from which entry on
    # ``spans`` says where windows with it start before it and how many words they have.
    rarest: dict[int, tuple[HashSet, np.ndarray, np.ndarray]]

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window, and the items of all windows found."""
        change, items = np.zeros(len(words) + 1, np.int64), set()
        hashes = word_hashes(words)
        for size, (known, first, spans) in self.rarest.items():
            places, which = known.find(shingle_hashes(hashes, size))
            entries = first[which + 1] - first[which]
            before = np.cumsum(entries) - entries
            entry = np.arange(entries.sum()) + np.repeat(first[which] - before, entries)
            starts = np.repeat(places, entries) - spans[entry, 0]
            ends = starts + spans[entry, 1]
            inside = (starts >= 0) & (ends <= len(words))
            for start, end in zip(starts[inside].tolist(), ends[inside].tolist()):
                found = self.windows.get(b" ".join(words[start:end]))
                if found is not None:
                    change[start] += 1
                    change[end] -= 1
                    items.update(found)
        return np.cumsum(change[:-1]) > 0, items


def _sizes(words: list[bytes]) -> tuple[int, int]:
    """Words of an item's windows and of their shingles."""
    window = min(WINDOW, len(words))
    return window, min(SHINGLE, window)


def _corpus_counts(texts: DataFrame, shingles: dict[int, HashSet]) -> dict[int, np.ndarray]:
    """How often each of the shingles stands in the corpus."""
    shared = texts.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(known.hashes), np.int64) for size, known in shared.value.items()}
        for batch in batches:
            for text in batch.column(0):
                hashes = word_hashes(plain_words(text.as_py()))
                for size, known in shared.value.items():
                    np.add.at(totals[size], known.find(shingle_hashes(hashes, size))[1], 1)
        for size, total in totals.items():
            at = np.flatnonzero(total)
            columns = [pa.array(np.full(len(at), size)), pa.array(at), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, names=["size", "shingle", "count"])

    found = texts.mapInArrow(count, "size long, shingle long, count long")
    table = found.groupBy("size", "shingle").agg(F.sum("count").alias("count")).toArrow()
    sizes, at, counts = (table.column(i).to_numpy() for i in range(3))
    totals = {size: np.zeros(len(known.hashes), np.int64) for size, known in shingles.items()}
    for size, total in totals.items():
        total[at[sizes == size]] = counts[sizes == size]
    return totals


def window_index(items: list[tuple[str, str]], texts: DataFrame) -> WindowIndex:
    """The windows of ``items`` (ids and texts) that may stand in ``texts``."""
    split = [(item, words) for item, text in items if (words := plain_words(text))]
    hashed = [shingle_hashes(word_hashes(words), _sizes(words)[1]) for _, words in split]
    by_size: dict[int, list[np.ndarray]] = {}
    for (_, words), hashes in zip(split, hashed):
        by_size.setdefault(_sizes(words)[1], []).append(hashes)
    shingles = {size: HashSet(np.concatenate(parts)) for size, parts in by_size.items()}
    counts = _corpus_counts(texts, shingles)

    windows: dict[bytes, list[str]] = {}
    entries: dict[int, set[tuple[int, int, int]]] = {size: set() for size in shingles}
    for (item, words), hashes in zip(split, hashed):
        window, size = _sizes(words)
        which = shingles[size].find(hashes)[1]
        # A row of counts for each window: of the shingles that it holds.
        inside = np.lib.stride_tricks.sliding_window_view(counts[size][which], window - size + 1)
        rarest = inside.argmin(axis=1)
        for start in np.flatnonzero(inside.min(axis=1)).tolist():
            place = int(rarest[start])
            holders = windows.setdefault(b" ".join(words[start : start + window]), [])
            if not holders or holders[-1] != item:
                holders.append(item)
            entries[size].add((int(which[start + place]), place, window))
    rarest = {}
    for size, found in entries.items():
        if found:
            table = np.array(sorted(found))
            used, first = np.unique(table[:, 0], return_index=True)
            # The hashes are sorted, so the entries of each follow each other in their order.
            rarest[size] = (HashSet(shingles[size].hashes[used]), np.append(first, len(table)), table[:, 1:])
    return WindowIndex(windows, rarest)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    part_bytes: int = PART_BYTES,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with the passages that it shares with ``benchmark``.

    A passage is a window of ten words in a row, or all words of a shorter item. Words are runs of
    letters, digits and characters beyond ASCII, in lower case for A to Z. Added columns (an
    input column of the same name gives way): ``n_words``; ``hits``, the stretches of words that lie in
    such a passage, as ``start`` and ``end`` (exclusive); ``n_hit``, the words in them; ``items``, the
    ids of the items as text, sorted; ``contaminated``.

    Texts without words, null or empty, are never hit, and items without words hit nothing. Items
    that repeat an id are one item; those without an id mark words but are not listed. Repeated
    documents get equal results. Long texts are taken whole. An empty table of either kind is fine.
    """
    names = [fresh_name(docs, name) for name in ("whole_text", "span_starts", "span_ends", "item_list", "found_spans")]
    text, starts, ends, listed, found = names
    none = F.array().cast("array<long>")
    out = docs.withColumns({text: text_or_empty(text_col), starts: none, ends: none, listed: F.array().cast("array<string>")})
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), text_or_empty(item_text_col).alias("text"))
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct()
        index = window_index([(row["item"], row["text"]) for row in mine.collect()], docs.select(text_or_empty(text_col)))
        result = F.pandas_udf(_search(docs.sparkSession.sparkContext.broadcast(index)), FOUND)(text, starts, ends)
        out = out.withColumn(found, result)
        items_found = F.array_union(listed, F.col(f"{found}.items"))
        results = {starts: F.col(f"{found}.starts"), ends: F.col(f"{found}.ends"), listed: items_found}
        out = out.withColumns(results)
        if part < parts - 1:
            out = staged(out.drop(found), "contamination")
    spans = F.transform(F.arrays_zip(starts, ends), lambda x: F.struct(x[starts].alias("start"), x[ends].alias("end")))
    lengths = F.zip_with(starts, ends, lambda start, end: end - start)
    results = {
        "n_words": F.col(f"{found}.n_words"),
        "hits": spans,
        "n_hit": F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length),
        "items": F.array_sort(listed),
        "contaminated": F.size(starts) > 0,
    }
    return with_results(out, results).drop(*names)


FOUND = "n_words long, starts array<long>, ends array<long>, items array<string>"


def _search(shared):
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for text, starts, ends in zip(*columns):
                words = plain_words(text)
                hit, items = shared.value.search(words)
                for start, end in zip(starts, ends):
                    hit[start:end] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
                rows.append((len(words), edges[::2], edges[1::2], [item for item in items if item is not None]))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return search
