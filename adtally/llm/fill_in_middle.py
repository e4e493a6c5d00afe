"""Turning texts into fill-in-the-middle training examples, cut between lines.

The bytes of a text are taken in blocks of equal size. A Fenwick tree over the blocks holds how
many lines end in each and how many characters start there. Descending the tree finds the block
of any cut in a few steps, with the characters before it; only that block is then searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.common import fresh_name, text_or_empty, with_results

BLOCK_BYTES = 4096
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 7

CUT = "n_lines long, form string, prefix_chars long, middle_chars long, output string"


class LineIndex:
    """Finds where each line of a text ends, in bytes and in characters."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self.data, self.block = np.frombuffer(text, np.uint8), block
        starts = np.arange(0, len(text), block)
        line_ends, characters = self.data == 10, (self.data & 0xC0) != 0x80
        sums = [np.add.reduceat(x, starts, dtype=np.int64).tolist() if len(starts) else [] for x in (line_ends, characters)]
        self.lines, self.characters = map(sum, sums)
        if text and not text.endswith(b"\n"):
            self.lines += 1
        self.tree = [[0, *x] for x in sums]
        for i in range(1, len(starts) + 1):
            above = i + (i & -i)
            if above <= len(starts):
                for tree in self.tree:
                    tree[above] += tree[i]

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and characters of the first ``line`` lines."""
        if line == 0:
            return 0, 0
        if line == self.lines:
            return len(self.data), self.characters
        ends, characters = self.tree
        at, left, before = 0, line, 0
        for step in (1 << i for i in reversed(range(len(ends).bit_length()))):
            if at + step < len(ends) and ends[at + step] < left:
                at += step
                left -= ends[at]
                before += characters[at]
        block = self.data[at * self.block : (at + 1) * self.block]
        end = int(np.flatnonzero(block == 10)[left - 1]) + 1
        return at * self.block + end, before + int(((block[:end] & 0xC0) != 0x80).sum())


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(text.cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(map(re.escape, markers)))
    order = {PSM: (1, 3, 2), SPM: (2, 3, 1)}
    psm, spm = (F.concat(*(F.get(parts, F.lit(i)) for i in order[name])) for name in (PSM, SPM))
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)


def fill_in_middle(
    docs: DataFrame,
    percent: int = 100,
    spm_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with its text as a fill-in-the-middle example.

    A text is cut twice between lines, into prefix, middle and suffix; each may be empty. Added
    columns (an input column of the same name gives way): ``n_lines``; ``form``; ``prefix_chars`` and
    ``middle_chars``; ``output``, which is prefix, suffix, middle (``psm``) or suffix, prefix, middle
    (``spm``), each after its marker. Of the texts, ``percent`` are cut, and ``spm_percent`` of these
    are ``spm``. The others are ``plain``: the text as it is, without character counts. So are empty
    and null texts and those that contain a marker. :func:`restored_text` gives the text back.

    The cuts depend on ``seed`` and the id alone, so rows that repeat an id are cut alike if their
    texts agree. A missing id counts as an empty one. Long texts cost a few copies of themselves
    in one task. An empty table gives an empty result.
    """

    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for text, *draws in zip(*columns):
                data = text.encode()
                index = LineIndex(data)
                if not text or draws[2] % 100 >= percent or any(marker in text for marker in markers):
                    rows.append((index.lines, PLAIN, None, None, text))
                    continue
                cuts = sorted(draw % (index.lines + 1) for draw in draws[:2])
                (a, before), (b, until) = map(index.end_of, cuts)
                prefix, suffix, middle = (f"{mark}{part.decode()}" for mark, part in zip(markers, (data[:a], data[b:], data[a:b])))
                form = SPM if draws[3] % 100 < spm_percent else PSM
                output = suffix + prefix + middle if form == SPM else prefix + suffix + middle
                rows.append((index.lines, form, before, until - before, output))
            table = pd.DataFrame(rows, columns=[field.split()[0] for field in CUT.split(", ")])
            yield table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    example = fresh_name(docs, "example")
    out = docs.withColumn(example, F.pandas_udf(cut, CUT)(text_or_empty(text_col), *_draws(id_col, seed)))
    names = ("n_lines", "form", "prefix_chars", "middle_chars", "output")
    return with_results(out, {name: F.col(f"{example}.{name}") for name in names}).drop(example)
