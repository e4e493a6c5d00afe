"""Quality rules from how well a text compresses.

Running text compresses to a narrow band of ratios that depends on its length. Repeated
phrases, tables of fillers and copied lines fall below the band; random strings, encoded
data and dumps of keys lie above it. The ratio is taken over the whole text, and over
fixed chunks that together cover it, so that a long stretch of either kind shows even in
a long text whose overall ratio is ordinary.

How far good and bad texts lie apart depends on the corpus, so the lower limits are fitted
to labelled texts for each length (:func:`fit_limits`). Without labels wide limits hold, which
only stop texts that no running text comes near.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.common import fresh_name, text_or_empty, with_results

LEVEL = 3
CHUNK = 4096
SYMBOLS = "#*$%&|<>"

# Bytes of text up to which a row holds, smallest and largest ratio (compressed / raw) of
# ordinary text, for want of labels. The lower limits lie about 15% under the smallest ratios
# measured on running text in English, German, French and Spanish; texts under 128 bytes are too
# short to tell.
BANDS = [
    (128, 0.0, 9.0),
    (256, 0.43, 1.10),
    (512, 0.44, 0.95),
    (1024, 0.42, 0.85),
    (2048, 0.39, 0.75),
    (4096, 0.38, 0.70),
    (8192, 0.36, 0.67),
    (16384, 0.35, 0.65),
    (float("inf"), 0.33, 0.65),
]
# A text is also rejected when more than this share of its chunks lies outside their band, or
# so many of them in a row: a stretch of over 12 KB, however long the rest is.
MOST_ODD_CHUNKS = 0.5
ODD_STRETCH = 4

STEPS = 2  # fitted limits for each doubling of the length
LEAST_LABELS = 5  # of either kind, to fit a limit
CHUNKS = -1  # stands for the step of chunks, which all have one length
PLACES = 4  # decimals of a ratio when limits are fitted, so that the corpus has few different ones

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, "
    "odd_chunks double, base_failed boolean, verdict string"
)


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(level=LEVEL)


def band_of(size: int) -> tuple[float, float]:
    return next((low, high) for most, low, high in BANDS if size < most or most == float("inf"))


def _step(size: int) -> int:
    return int(STEPS * np.log2(size))


@dataclass(frozen=True)
class Limits:
    """Smallest ratios of ordinary text: by step of length, and for chunks of longer texts."""

    by_step: dict[int, float] = field(default_factory=dict)
    chunk: float = 0.0

    def of_text(self, size: int) -> tuple[float, float]:
        low, high = band_of(size)
        return max(low, self.by_step.get(_step(size), 0.0)), high

    def of_chunk(self) -> tuple[float, float]:
        low, high = band_of(CHUNK - 1)
        return max(low, self.chunk), high


def _ratio(raw: bytes) -> float:
    return len(_compressor().compress(raw)) / len(raw)


def _chunk_ratios(raw: bytes) -> list[float]:
    """Of a text longer than a chunk. The last chunk ends with the text, so all have one length."""
    return [_ratio(raw[i : i + CHUNK]) for i in (*range(0, len(raw) - CHUNK, CHUNK), len(raw) - CHUNK)]


def _fitting_ratios(text: str) -> list[tuple[int, float]]:
    """What a text adds to the fit: its own ratio and those of its chunks, each with its step."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if word_counts_fail(len(words), repeated_words(words)):
        return []
    chunks = _chunk_ratios(raw) if len(raw) > CHUNK else []
    return [(_step(len(raw)), round(_ratio(raw), PLACES)), *((CHUNKS, round(ratio, PLACES)) for ratio in chunks)]


def _parting(counts: dict[float, list[int]]) -> float:
    """The limit with the fewest good texts below and bad ones above it, in the widest gap of such.

    ``counts`` holds the number of bad and of good texts of each ratio.
    """
    ratio = np.array(sorted(counts))
    bad, good = np.array([counts[r] for r in ratio]).T
    if min(good.sum(), bad.sum()) < LEAST_LABELS:
        return 0.0
    edges = np.r_[0.0, ratio, ratio[-1]]
    wrong = np.r_[0, np.cumsum(good)] + np.r_[np.cumsum(bad[::-1])[::-1], 0]
    gaps = np.diff(edges)
    wrong = np.where(gaps > 0, wrong, good.sum() + bad.sum() + 1)
    best = np.flatnonzero(wrong == wrong.min())
    if best[0] == 0:  # no limit is better than one that lets all pass
        return 0.0
    place = best[np.argmax(gaps[best])]
    return float(edges[place] + edges[place + 1]) / 2


def _limits(counted: Iterable[tuple[int, float, int, int]]) -> Limits:
    """Limits from rows of step, ratio, label and number of texts or chunks."""
    steps: dict[int, dict[float, list[int]]] = {}
    for step, ratio, label, count in counted:
        steps.setdefault(step, {}).setdefault(ratio, [0, 0])[bool(label)] += count
    by_step = {step: _parting(counts) for step, counts in steps.items()}
    return Limits(by_step, by_step.pop(CHUNKS, 0.0))


def fit_limits(sample: list[tuple[str, int]]) -> Limits:
    """Limits that part good texts (1) from bad ones (0) of about the same length.

    Texts that the word counts reject are left out. Lengths with few labels keep the wide
    limits; there the chunks of long texts decide, whose ratios do not depend on the length.
    """
    return _limits((step, ratio, label, 1) for text, label in sample for step, ratio in _fitting_ratios(text))


def fit_corpus_limits(
    docs: DataFrame, labels: DataFrame, label_col: str, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> Limits:
    """The limits of :func:`fit_limits` for all labelled texts outside ``held_out``.

    Each distinct text counts once, with the label of its largest id. ``held_out`` is a condition
    on the id. Only the number of texts of each length, ratio and label leaves the executors.
    """

    def ratios(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: [{"step": step, "ratio": ratio} for step, ratio in _fitting_ratios(text)])

    known = labels.where(F.col(label_col).isNotNull() & ~held_out)
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.where(F.col(text_col).isNotNull() & ~held_out).select(
        F.col(id_col).alias("id"),
        F.sha2(F.col(text_col).cast("binary"), 256).alias("digest"),
        F.pandas_udf(ratios, "array<struct<step: int, ratio: double>>")(text_col).alias("ratios"),
    )
    distinct = texts.join(known, "id").groupBy("digest").agg(
        F.max_by("label", F.struct("id", "label")).alias("label"), F.any_value("ratios").alias("ratios")
    )
    counted = distinct.select("label", F.inline("ratios")).groupBy("step", "ratio", "label").count()
    return _limits(counted.select("step", "ratio", "label", "count").collect())


def compression_verdict(raw: bytes, limits: Limits = Limits()) -> tuple[float, float, str]:
    """Ratio of the whole text, share of its chunks outside their band, and the verdict."""
    if not raw:
        return 0.0, 0.0, "ordinary"
    ratio = _ratio(raw)
    low, high = limits.of_text(len(raw))
    odd, stretch = 0.0, 0
    if len(raw) > CHUNK:
        chunk_low, chunk_high = limits.of_chunk()
        outside = [not chunk_low <= share <= chunk_high for share in _chunk_ratios(raw)]
        odd = sum(outside) / len(outside)
        stretch = max(len(list(run)) if is_odd else 0 for is_odd, run in groupby(outside))
    if ratio < low:
        return ratio, odd, "repetitive"
    if ratio > high:
        return ratio, odd, "incompressible"
    return ratio, odd, "odd chunks" if odd > MOST_ODD_CHUNKS or stretch >= ODD_STRETCH else "ordinary"


def word_counts_fail(n_words: int, n_repeat_words: int) -> bool:
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, each counted once."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_measures(text: str, limits: Limits = Limits()) -> tuple:
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # at ASCII white space only
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
        elif line.strip(" \t\n\v\f\r"):
            seen.add(line)
    repeats = repeated_words(words)
    failed = word_counts_fail(len(words), repeats)
    ratio, odd, verdict = compression_verdict(raw, limits)
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), len(text) - spaces, symbols, dup_lines, repeats, ratio, odd, failed, verdict


def compression_rules(docs: DataFrame, text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Every row of ``docs`` with counts over its whole text and whether to keep it.

    Added columns (an input column of the same name gives way): ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in repeated three-word windows), ``ratio``
    (compressed / raw bytes), ``odd_chunks`` (share of chunks outside their band),
    ``base_failed`` (fewer than 50 words, or over half of them in repeats), ``verdict``
    (``ordinary``, ``repetitive``, ``incompressible`` or ``odd chunks``) and ``kept``.

    A null text counts as empty, and an empty text has no words, so it is not kept. Each
    row is judged alone: repeated rows get the same result, other columns do not matter,
    and an empty table gives an empty result.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_measures(text, limits) for text in texts], columns=names)

    measured = fresh_name(docs, "measures")
    out = docs.withColumn(measured, F.pandas_udf(measure, RESULT)(text_or_empty(text_col)))
    results = {name: F.col(f"{measured}.{name}") for name in names}
    results["kept"] = ~results["base_failed"] & (results["verdict"] == "ordinary")
    return with_results(out, results).drop(measured)
