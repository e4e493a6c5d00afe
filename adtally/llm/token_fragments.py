"""Token boundaries of one text under two tokenizers, as fragments that join in any grouping.

A stretch of text gives a *fragment*: the tokens up to the first byte where both tokenizers end
one (open towards the left), closed groups, and the tokens after the last such byte (open
towards the right). Joining two fragments closes what lies open between them. The operation is
associative, so the fragments of a long text can be joined as a tree, in many tasks.

Closed tokens are kept as ids and *steps*: one number for each place where a token ends, 1 if
only the first tokenizer ends one there, 2 if only the second does, 3 if both do.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FIRST, SECOND, BOTH = 1, 2, 3


class Open(NamedTuple):
    """Tokens whose groups are not known yet: ids, and the byte of the text where each ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray


class Closed(NamedTuple):
    a: np.ndarray
    b: np.ndarray
    steps: np.ndarray


class Fragment(NamedTuple):
    head: Open
    body: Closed | None  # None: both tokenizers end nowhere together, so all is in the head
    tail: Open


def steps_of(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    if not len(a_ends) and not len(b_ends):
        return np.zeros(0, np.uint8)
    ends = [x for x in (a_ends, b_ends) if len(x)]
    start = min(int(x[0]) for x in ends)
    marks = np.zeros(max(int(x[-1]) for x in ends) - start + 1, np.uint8)
    marks[a_ends - start] = FIRST
    marks[b_ends - start] |= SECOND
    return marks[marks > 0]


def _part(x: Open, a: slice, b: slice) -> Open:
    return Open(x.a[a], x.a_ends[a], x.b[b], x.b_ends[b])


def _after(x: Open, y: Open) -> Open:
    return Open(*map(np.concatenate, zip(x, y)))


def _closed(x: Open) -> Closed:
    return Closed(x.a, x.b, steps_of(x.a_ends, x.b_ends))


def fragment(tokens: Open) -> Fragment:
    """The fragment of tokens that follow each other."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    nothing = _part(tokens, slice(0, 0), slice(0, 0))
    if not len(common):
        return Fragment(tokens, None, nothing)
    cuts = [[int(np.searchsorted(ends, end, "right")) for end in common[[0, -1]]] for ends in (tokens.a_ends, tokens.b_ends)]
    (a0, a1), (b0, b1) = cuts
    return Fragment(
        _part(tokens, slice(0, a0), slice(0, b0)),
        _closed(_part(tokens, slice(a0, a1), slice(b0, b1))),
        _part(tokens, slice(a1, None), slice(b1, None)),
    )


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of ``x`` and what follows it."""
    if x.body is None:
        middle = fragment(_after(x.head, y.head))
        if middle.body is None or y.body is None:
            return middle
        # The head of y ends where both end, so nothing of the middle stays open.
        return Fragment(middle.head, Closed(*map(np.concatenate, zip(middle.body, y.body))), y.tail)
    middle = fragment(_after(x.tail, y.head))
    if middle.body is None:
        return Fragment(x.head, x.body, middle.head)
    parts = [x.body, _closed(middle.head), middle.body, *([y.body] if y.body else [])]
    return Fragment(x.head, Closed(*map(np.concatenate, zip(*parts))), y.tail if y.body else middle.tail)


def whole_text(x: Fragment) -> Closed:
    """All tokens of a text: both tokenizers start at its first byte and end at its last."""
    parts = [_closed(x.head), *([x.body] if x.body else []), _closed(x.tail)]
    return Closed(*map(np.concatenate, zip(*parts)))


def links(tokens: Closed) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each pair of tokens that share a byte. Between two ends lies exactly one such pair."""
    places = []
    for ids, side in ((tokens.a, FIRST), (tokens.b, SECOND)):
        ended = (tokens.steps & side) > 0
        places.append(ids[np.cumsum(ended) - ended])
    return places[0], places[1]


def group_text(tokens: Closed, names: list[np.ndarray]) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``. ``names``: ids as text ending in ``,``, ``|`` and ``;``."""
    if not len(tokens.steps):
        return ""
    group = np.cumsum(tokens.steps == BOTH) - (tokens.steps == BOTH)
    of_a, of_b = (group[(tokens.steps & side) > 0] for side in (FIRST, SECOND))
    out = np.empty(len(of_a) + len(of_b), object)
    for ids, mine, others, side, last in ((tokens.a, of_a, of_b, "left", 1), (tokens.b, of_b, of_a, "right", 2)):
        text = names[0][ids]
        ends = np.append(mine[1:] != mine[:-1], True)
        text[ends] = names[last][ids[ends]]
        out[np.arange(len(mine)) + np.searchsorted(others, mine, side)] = text
    return "".join(out)[:-1]
