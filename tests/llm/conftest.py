"""Small tables of odd rows that the tests of the corpus operations share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from ``(doc_id, text, source)``; it also has columns named like results."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", source, None if text is None else len(text), "mine", "mine") for i, text, source in rows], SCHEMA
        ).coalesce(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Invented prose with copies, near copies, shared passages, null, empty and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    base, passage = prose(200), prose(60)
    rows = [(i, prose(rng.randint(5, 300)), f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, base, "s0") for i in range(30)]
    near = base.split()
    rows += [(200 + i, " ".join([*near[:i], "edited", *near[i + 1 :]]), "s1") for i in range(25)]
    rows += [(300 + i, f"{prose(40)} {passage} {prose(40)}", None) for i in range(8)]
    rows += [(400, None, None), (401, "", "s1"), (402, " \t\n ", "s1"), (403, "Two\n\nwords", "s2"), (404, "two  words", "s2")]
    rows += [(405, prose(20_000), "s2"), (406, "é" * 300 + "😀" * 300, "s2"), (407, "a" * 5000, "s2")]
    return rows
