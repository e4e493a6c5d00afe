from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import ngram_join, repeats
from adtally.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from adtally.llm.ngram_join import drop_near_duplicates, gram_set, in_order, ngram_components
from adtally.llm.packed_counts import frequency_map
from adtally.llm.repeats import LENGTH, anchors, cut_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_groups_match_brute_force(make_docs, odd_rows):
    groups = defaultdict(list)
    for i, text, _ in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    found = exact_duplicates(make_docs(odd_rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want


def test_exact_copies_of_a_row_leave_one(make_docs):
    rows = [(1, "same", "a")] * 20 + [(None, "same", "a"), (None, "other", "a"), (None, "other", "a")]
    docs = make_docs(rows)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id, r.kept) for r in kept.collect()) == [("other", None, "mine"), ("same", 1, "mine")]
    assert drop_exact_duplicates(make_docs([])).count() == 0


def _components(rows, words, threshold):
    sets = {}
    for i, text, _ in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= threshold * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_ngram_components_match_brute_force(make_docs, odd_rows):
    found = ngram_components(make_docs(odd_rows), words=4, threshold=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(odd_rows, 4, 85)


def test_near_duplicates_leave_one_of_each_group(make_docs, odd_rows):
    want = {i for i, (_, root) in _components(odd_rows, 5, 80).items() if i == root}
    assert {r.doc_id for r in drop_near_duplicates(make_docs(odd_rows)).collect()} == want
    assert drop_near_duplicates(make_docs([])).count() == 0


def test_few_words_make_one_gram():
    assert len(gram_set("", 4)) == len(gram_set(None, 4)) == 0
    assert len(gram_set("One two", 4)) == 1
    assert gram_set("One two", 4)[0] == gram_set("one\ttwo", 4)[0] != gram_set("two one", 4)[0]


def test_equal_windows_have_equal_anchors():
    window = bytes(range(65, 65 + 26)) * 4
    first, second = b"x" * 57 + window, window + b"y" * 31
    assert set(anchors(first)[1]) & set(anchors(second)[1])
    assert not len(anchors(window[: LENGTH - 1])[0])


def test_no_task_gets_all_surroundings_of_a_frequent_anchor():
    # Random letters around one shared string, which holds an anchor.
    rng, shared = random.Random(4), "one string that stands in every row of this made-up table, " * 2
    texts = ["".join(rng.choices("abcdefgh", k=150)) + shared + "".join(rng.choices("abcdefgh", k=150)) for _ in range(300)]
    keys, counts = np.unique(np.concatenate([anchors(text.encode())[1] for text in texts]), return_counts=True)
    common = np.sort(keys[counts > 100] >> np.uint64(32 - 6))
    assert len(common)
    every = SimpleNamespace(value=np.full(repeats.FILTER_BITS // 64, ~np.uint64(0)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(range(300)), pa.array(texts)], names=["id", "row", "text"])
    rows = Counter()
    for parcel in repeats._contexts(every, SimpleNamespace(value=common), 50, 6)([batch]):
        for number, blobs in zip(*(parcel.column(i).to_pylist() for i in range(2))):
            if len(blobs) == 6:
                rows.update(np.frombuffer(blobs[0], np.uint64).tolist())
            if len(blobs) == 4:
                rows[number] += len(blobs[0]) // 8 // repeats.PLACES
    assert max(rows.values()) < 100


@pytest.mark.parametrize("compared", [repeats.COMPARED, 5])
def test_repeats_match_brute_force(make_docs, odd_rows, monkeypatch, compared):
    monkeypatch.setattr(repeats, "COMPARED", compared)  # at 5 the windows of many anchors go out singly
    seen, want = set(), {}
    for i, text, _ in sorted(odd_rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - LENGTH + 1):
            part = raw[start : start + LENGTH]
            if part in seen:
                gone[start : start + LENGTH] = b"\1" * LENGTH
            seen.add(part)
        want[i] = bytes(byte for byte, out in zip(raw, gone) if not out)
    found = {r.doc_id: r for r in cut_repeats(make_docs(odd_rows).drop("kept")).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == want
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in found.values())
    assert cut_repeats(make_docs([])).count() == 0


def test_candidates_of_one_document_are_split_between_tasks(make_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "MOST_CANDIDATES", 3)
    found = ngram_components(make_docs(odd_rows), words=4, threshold=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(odd_rows, 4, 85)


def test_every_repeated_gram_is_ordered_by_frequency(make_docs):
    """Invented texts: every 20 share 30 words, all share 12, and each has 40 of its own."""
    rng = random.Random(8)

    def words(n):
        return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]

    common, shared = words(12), [words(30) for _ in range(60)]
    rows = [(i, " ".join([*common, *shared[i % 60], *words(40)]), "s0") for i in range(1200)]
    frequencies = frequency_map(make_docs(rows).select("text"), lambda text: gram_set(text, 5))
    bits = len(frequencies).bit_length() - 1
    kinds = {"common": [common], "shared": shared}
    found = {name: np.concatenate([gram_set(" ".join(part), 5) for part in parts]) for name, parts in kinds.items()}
    levels = {name: frequencies[grams.view(np.uint64) >> np.uint64(64 - bits)] for name, grams in found.items()}
    assert levels["common"].min() == 81 and levels["shared"].min() == 34  # 8 * log2 of 1200 and of 20
    assert np.median(levels["shared"]) == 34
    for _, text, _ in rows[:50]:
        prefix = in_order(gram_set(text, 5), frequencies)[:16]
        assert len(set(prefix) & {*found["common"].tolist(), *found["shared"].tolist()}) <= 1
