"""Joining documents whose sets of word n-grams nearly agree (Jaccard similarity).

All sets are written in one global order, rare n-grams first. Two sets that are similar
enough then share an n-gram among the first few of both (their prefixes), so only prefixes
are shuffled, and documents meet at the n-grams of their prefixes.

Candidates are checked as in a prefix tree: the sets that meet one document are walked in
sorted order, which visits the tree of these sets depth first. Sets that begin alike share
the overlap counted so far, and a branch is left as soon as even a full match of what
remains could not reach the threshold.

A large group of near copies would make a pair of every two members. Its members are linked
first: at every n-gram each meets the member before it and the first one, which connects nearly
all of the group. After that only pairs between different components are candidates, all of
them, so no link between components is lost. Equal sets count as one from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.common import numbered, renamed_back, staged, text_or_empty
from adtally.llm.components import components
from adtally.llm.packed_counts import frequency_map

WORDS = 5
THRESHOLD = 80  # percent
BROADCAST_IDS = 2_000_000
MOST_CANDIDATES = 1000  # of one document that are checked in one task

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def gram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; of all words together if there are fewer."""
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    if not size:
        return np.zeros(0, np.int64)
    grams = np.full(len(hashes) - size + 1, size, np.uint64)
    for place in range(size):
        grams = (grams ^ hashes[place : place + len(grams)]) * _MIX[0]
        grams ^= grams >> np.uint64(29)
    grams = grams * _MIX[1]
    return np.unique((grams ^ (grams >> np.uint64(32))).view(np.int64))


def _global_order(texts: DataFrame, words: int):
    """How frequent n-grams are, by their first bits."""
    found = frequency_map(texts.select("text"), lambda text: gram_set(text, words))
    return texts.sparkSession.sparkContext.broadcast(found)


def in_order(grams: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """A sorted set in the global order: by frequency, then by hash."""
    bits = len(frequencies).bit_length() - 1
    return grams[np.argsort(frequencies[grams.view(np.uint64) >> np.uint64(64 - bits)], kind="stable")]


def _sets(texts: DataFrame, words: int, order, threshold: int, whole: bool) -> DataFrame:
    """For each text its set's size and key, and the set (or its prefix) in the global order."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sizes, keys, sets = [], [], []
                for text in part.column(1):
                    grams = gram_set(text.as_py(), words)
                    needed = -(-threshold * len(grams) // 100)
                    sizes.append(len(grams))
                    keys.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63))
                    grams = in_order(grams, order.value)
                    sets.append(grams if whole else grams[: len(grams) - needed + 1])
                ends = np.cumsum([0, *map(len, sets)])
                grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), grams]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "key", "grams"])

    return texts.mapInArrow(build, "id long, size long, key long, grams array<long>")


def similar_pairs(threshold: int) -> Callable:
    """Checks candidates: rows of one ``a`` lie together, its own set first, the others sorted.

    A document with very many candidates comes several times, each time with some of them.
    """

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe, mine = None, np.zeros(0, np.int64)
        path, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            links = []
            ids, others, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            for a, b, grams in zip(ids, others, sets):
                grams = np.asarray(grams.values)
                if a == b:
                    probe, mine = a, np.sort(grams)
                    path, shared = np.zeros(0, np.int64), np.zeros(1, np.int64)
                    continue
                assert a == probe
                needed = -(-threshold * (len(mine) + len(grams)) // (100 + threshold))
                # The part of the tree that this set shares with the last one was counted there.
                n = min(len(path), len(grams))
                differs = np.flatnonzero(path[:n] != grams[:n])
                depth = int(differs[0]) if len(differs) else n
                overlap = int(shared[depth])
                if overlap + min(len(grams) - depth, len(mine) - overlap) < needed:
                    path, shared = path[:depth], shared[: depth + 1]
                    continue
                at = np.minimum(np.searchsorted(mine, grams[depth:]), len(mine) - 1)
                shared = np.concatenate([shared[: depth + 1], overlap + np.cumsum(mine[at] == grams[depth:])])
                path = grams
                if shared[-1] >= needed:
                    links.append((a, b))
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return check


def _links(pairs: DataFrame, texts: DataFrame, words: int, order, threshold: int) -> DataFrame:
    """Those of the candidate ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = staged(_sets(texts.join(wanted, "id", "left_semi"), words, order, threshold, True).select("id", "grams"), "sets")
    # A large group of near copies has one first member, whose candidates are split between tasks.
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MOST_CANDIDATES).alias("parts")).where("parts > 1")
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("b"), F.col("parts"))).alias("part")
    pairs = pairs.join(parts, "a", "left").select("a", "b", part)
    others = pairs.join(sets, pairs["b"] == sets["id"]).select("a", "b", "grams", "part")
    own = pairs.select("a", "part").distinct().join(sets, F.col("a") == sets["id"]).select("a", F.col("a").alias("b"), "grams", "part")
    together = own.unionByName(others).repartition("a", "part")
    together = together.sortWithinPartitions("a", "part", F.col("a") != F.col("b"), "grams")
    return staged(together.mapInArrow(similar_pairs(threshold), "a long, b long"), "links")


def ngram_components(
    docs: DataFrame, words: int = WORDS, threshold: int = THRESHOLD, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``words``-word n-grams, in
    lower case for A to Z, is at least ``threshold`` percent. ``component_id`` is the smallest
    id reachable by links. Fewer words than that make one n-gram. A null or empty text has none
    and links with nothing, so its component is itself. Rows that repeat an id are one document
    if their texts are equal; if not, whichever text was read last may decide links of that id.
    A row without an id gets the component that its text belongs to. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    order = _global_order(texts, words)
    rows = staged(_sets(texts, words, order, threshold, False), "prefixes")
    # One document stands for all with an equal set.
    filled = rows.where("size > 0 and id is not null")
    classes = filled.groupBy("key", "size").agg(F.min_by("grams", "id").alias("grams"), F.min("id").alias("id"))

    def possible(x: str, y: str) -> Column:
        """Whether sizes, and what follows this n-gram in both sets, allow enough overlap."""
        sizes = [F.col(f"{side}.size") for side in (x, y)]
        rest = F.least(*(F.col(f"{side}.size") - F.col(f"{side}.place") for side in (x, y)))
        return (100 * F.least(*sizes) >= threshold * F.greatest(*sizes)) & (
            (100 + threshold) * rest >= threshold * (sizes[0] + sizes[1])
        )

    at_gram = Window.partitionBy("gram").orderBy("id")
    member = F.struct("id", "size", "place")
    meetings = staged(
        classes.select("id", "size", F.posexplode("grams").alias("place", "gram"))
        .select("*", F.lag(member).over(at_gram).alias("back"), F.first(member).over(at_gram).alias("first"),
                F.lead("id").over(at_gram).alias("next"))
        .where("back is not null or next is not null")
        .drop("next"),
        "meetings",
    )
    chain = meetings.select(member.alias("x"), F.explode(F.array("back", "first")).alias("y"))
    chain = chain.where(possible("x", "y") & (F.col("x.id") != F.col("y.id")))
    links = _links(chain.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), texts, words, order, threshold)
    labelled = meetings.join(components(links), F.col("id") == F.col("node"), "left")
    labelled = labelled.select("gram", "id", "size", "place", F.coalesce("root", "id").alias("label"))

    # Of two members with different labels at least one is not in the n-gram's main component.
    mixed = labelled.groupBy("gram").agg(F.mode("label", True).alias("main"), F.min("label").alias("l"), F.max("label").alias("h"))
    labelled = labelled.join(mixed.where("l <> h").select("gram", "main"), "gram")
    x, y = labelled.where("label <> main").alias("x"), labelled.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.label") != F.col("y.label"))
    across = x.join(y, apart & possible("x", "y"))
    more = _links(across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), texts, words, order, threshold)
    order.destroy()  # all that needs it is written

    roots = components(links.unionByName(more)).select(F.col("node").alias("id"), "root")
    found = classes.select("key", "size", "id").join(roots, "id", "left").select("key", "size", F.coalesce("root", "id").alias("root"))
    # A class is named after its smallest id, so the smallest name is the smallest id of all.
    return rows.join(found, ["key", "size"], "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = WORDS, threshold: int = THRESHOLD, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Rows without words stay, and so do rows without an id.
    """
    plain, names = numbered(docs)
    found = ngram_components(plain, words, threshold, names[id_col], names[text_col])
    dropped = staged(found.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    kept = plain.join(dropped, F.col(names[id_col]) == dropped["doc_id"], "left_anti")
    return renamed_back(kept, names)
