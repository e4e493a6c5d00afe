from __future__ import annotations

import random
import re

import pytest

from adtally.llm.decontamination import mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plainly_found(text, items):
    """Which words of a text lie in an item's window, and the items, by comparing at every word."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        mine = words_of(item_text)
        size = min(10, len(mine))
        windows = {tuple(mine[i : i + size]) for i in range(len(mine) - size + 1)} if size else set()
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit.update(range(start, start + size))
                found.add(item)
    return len(words), hit, sorted(item for item in found if item is not None)


@pytest.fixture(scope="module")
def corpus(odd_rows):
    """Invented items, and documents that hold them whole, in part, in other spelling or not at all."""
    rng = random.Random(9)
    prose = [text.split() for _, text, _ in odd_rows if text and len(text.split()) > 60]
    items = [(str(i), " ".join(words[5 : 5 + rng.randint(10, 40)])) for i, words in enumerate(prose[:12])]
    items += [("short", "Zwei Wörter"), ("one", "solo"), ("same", items[3][1]), ("none", "?!"), ("null", None), ("empty", "")]
    items += [("2", "another text under a number that was used before, long enough to have two windows"), (None, "nameless item")]
    items += [("again", "ha " * 14)]
    rows = [*odd_rows, (500, "So: ZWEI   wörter! Solo", "s0"), (501, "ha " * 40, "s0"), (502, "a nameless-item", "s0")]
    cut = items[0][1].split()
    rows += [(503, " ".join(["x", *cut[:9], "y"]), "s0"), (504, "*".join(cut[:10]).upper(), "s0")]
    rows += [(505, " ".join(f"{item[1]} and" for item in items if item[1]), "s0")]
    return rows, items


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_passages_equal_a_plain_search(make_docs, spark, corpus, part_bytes):
    rows, items = corpus
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = mark_contamination(make_docs(rows), benchmark, part_bytes=part_bytes).collect()
    assert len(found) == len(rows)
    for r in found:
        n_words, hit, names = plainly_found(r.text, items)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, len(hit), names), r.doc_id
        assert {i for span in r.hits for i in range(span.start, span.end)} == hit
        assert r.contaminated == bool(hit)
    assert sum(r.contaminated for r in found) > 10


def test_empty_tables_and_clashing_names(make_docs, spark):
    items = spark.createDataFrame([(1, "solo")], "item_id int, text string")
    assert mark_contamination(make_docs([]), items).count() == 0
    docs = spark.createDataFrame([(1, "so solo", "x", "y")], "doc_id long, text string, Hits string, whole_text string")
    row = mark_contamination(docs, items).first()
    assert row.whole_text == "y" and [tuple(span) for span in row.hits] == [(1, 2)] and row["items"] == ["1"]
    row = mark_contamination(docs, items.where("false")).first()
    assert row.hits == [] and not row.contaminated and row.n_words == 2
