from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from adtally.llm.fill_in_middle import LineIndex, fill_in_middle, restored_text


def plainly_cut(doc_id, text):
    """The example of one text, from a list of its lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_cuts_and_can_be_undone(make_docs, odd_rows):
    rng = random.Random(1)
    many_lines = ["".join(rng.choices(["é", "a", " ", "\n", "😀", "<S"], k=n)) for n in (1, 5, 50, 9000, 60_000) for _ in range(4)]
    rows = [*odd_rows, *((500 + i, text, "s0") for i, text in enumerate(many_lines))]
    rows += [(600, "a\nb <M> c\nd", "s0"), (601, "\n", "s0"), (602, "\n\n\n", "s0"), (None, "one\ntwo\n", "s0")]
    found = fill_in_middle(make_docs(rows)).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    assert {"lang", "kept", "score"} < set(found.columns)
    results = found.collect()
    assert len(results) == len(rows)
    for r in results:
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly_cut(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert {r.form for r in results} == {"plain", "psm", "spm"}


def test_line_index_over_many_blocks():
    text = "".join(f"{'é' * (i % 7)}{i}\n" for i in range(500)) + "open end"
    index = LineIndex(text.encode(), block=16)
    lines = text.splitlines(keepends=True)
    assert index.lines == len(lines)
    for n in range(len(lines) + 1):
        start = "".join(lines[:n])
        assert index.end_of(n) == (len(start.encode()), len(start))


def test_shares_clashing_names_and_empty_tables(make_docs, spark):
    docs = make_docs([(i, "one\ntwo", "s0") for i in range(300)])
    forms = {r.form: r["count"] for r in fill_in_middle(docs, percent=50, spm_percent=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 100 < forms["psm"] < 200
    clashing = spark.createDataFrame([(1, "a\nb", "x", "y")], "doc_id long, text string, Form string, example string")
    row = fill_in_middle(clashing).first()
    assert row.example == "y" and row.form in ("psm", "spm") and "Form" not in row.asDict()
    assert fill_in_middle(make_docs([])).count() == 0
