from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from adtally.llm import token_fragments as tf
from adtally.llm.token_alignment import align_tokens


@pytest.fixture(scope="module")
def tokenise():
    """Ids and bytes of each token, from the tokenizers themselves; empty if they change the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    as_byte = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    def tokens(text):
        if not text:
            return [], []
        a = [(i, bytes(as_byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text)]
        same = all(b"".join(part for _, part in side) == f" {text}".encode() for side in (a, b))
        return (a, b) if same else ([], [])

    return tokens


def plainly_aligned(a, b):
    """Links and groups by comparing the byte range of each token with all others near it."""
    spans = []
    for side in (a, b):
        at, mine = 0, []
        for i, part in side:
            mine.append((i, at, at + len(part)))
            at += len(part)
        spans.append(mine)
    links, first = [], 0
    for i, start, end in spans[0]:
        while first < len(spans[1]) and spans[1][first][2] <= start:
            first += 1
        at = first
        while at < len(spans[1]) and spans[1][at][1] < end:
            links.append((i, spans[1][at][0]))
            at += 1
    ends = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
    groups, start = [], 0
    for end in ends:
        sides = (",".join(str(i) for i, s, e in mine if start <= s and e <= end) for mine in spans)
        groups.append("|".join(sides))
        start = end
    return links, groups


# 300 characters cut most texts into many ranges, some without a place to cut.
@pytest.mark.parametrize(("long_text", "most_pairs"), [(1 << 20, 1 << 20), (300, 4000)])
def test_alignment_equals_a_plain_comparison(make_docs, odd_rows, tokenise, long_text, most_pairs):
    rng = random.Random(2)
    rows = [(i, text if text is None or len(text) < 3000 else text[:3000], source) for i, text, source in odd_rows]
    rows += [(500, "<|endoftext|> is text; so is </s> and <0x41>", "s0"), (501, "It's  two\n\n blanks \t here ", "s0")]
    rows += [(502, "a block ▁ that is no blank", "s0"), (503, "x", "s0"), (504, " ", "s0")]
    rows += [(505 + i, "".join(rng.choices("ab., \né漢'\t1", k=700)), "s0") for i in range(5)]
    rows += [(None, "no id", "s0"), (503, "x", "s0")]
    expected, documents = defaultdict(list), Counter()
    for i, text, _ in rows:
        a, b = tokenise(text)
        links, groups = plainly_aligned(a, b)
        documents.update(set(links))
        expected[i, text or ""].append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = {}
    for (a, _), count in documents.items():
        best[a] = max(best.get(a, 0), count)

    plain = Counter()
    for (i, _), results in expected.items():
        for n_a, n_b, n_groups, links, groups in results:
            n_best = sum(documents[link] == best[link[0]] for link in links)
            plain[i, n_a, n_b, n_groups, len(links), n_best, sum(map(documents.__getitem__, links)), groups] += 1
    found = align_tokens(make_docs(rows), long_text=long_text, most_pairs=most_pairs)
    assert Counter(map(tuple, found.collect())) == plain


def test_fragments_join_in_any_grouping():
    rng = np.random.default_rng(4)
    for _ in range(200):
        ends = [np.unique(np.append(rng.integers(1, 60, rng.integers(1, 30)), 60)) for _ in range(2)]
        whole = tf.Open(ends[0] * 10, ends[0], ends[1] * 10 + 1, ends[1])
        cuts = [np.sort(rng.integers(0, len(side) + 1, 4)) for side in ends]
        # A later range never holds an end that lies before one of an earlier range of the other side.
        cuts[1] = np.searchsorted(ends[1], [ends[0][i - 1] if i else 0 for i in cuts[0]], "right")
        bounds = [[0, *side, len(end)] for side, end in zip(cuts, ends)]
        parts = [
            tf.fragment(tf.Open(*(x[a] for x in whole[:2]), *(x[b] for x in whole[2:])))
            for a, b in zip(*([slice(*pair) for pair in zip(side, side[1:])] for side in bounds))
        ]
        from_left = tf.whole_text(reduce(tf.joined, parts))
        from_right = tf.whole_text(reduce(lambda right, left: tf.joined(left, right), reversed(parts)))
        as_tree = tf.whole_text(tf.joined(tf.joined(parts[0], parts[1]), tf.joined(parts[2], tf.joined(*parts[3:]))))
        for found in (from_left, from_right, as_tree):
            assert np.array_equal(found.a, whole.a) and np.array_equal(found.b, whole.b)
            assert np.array_equal(found.steps, tf.steps_of(*ends))


def test_no_rows(make_docs):
    assert align_tokens(make_docs([])).count() == 0
