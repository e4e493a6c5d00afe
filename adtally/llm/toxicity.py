"""Toxicity from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: word beginnings that occur in toxic texts and
hardly ever in others. Its terms form a trie. A Levenshtein automaton walks the trie: it
tracks every trie node that the letters read so far can reach with few enough edits. The
sets of nodes become states of one automaton, built as words need them, so a word costs
one lookup per letter and most words end after a few.

What stands around a term decides what it counts. Inside quotation marks or after a
reporting word it counts little, near other terms or when addressed to someone it counts
more. A small logistic model turns these sums into one probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.common import fresh_name, numbered, renamed_back, text_or_empty, with_results

SAMPLE_ROWS = 6000
SHORTEST_STEM = 4
LONGEST_STEM = 16
MOST_TERMS = 2000
MOST_WORDS = 500_000

# Words to either side of a term that are looked at.
WINDOW = 8
# Words that report what somebody else said, and words that address the reader.
REPORTING = {
    "said", "says", "wrote", "writes", "called", "quote", "quoted", "quotes", "term", "word", "insult", "slur",
    "sagte", "schrieb", "nannte", "zitat", "wort", "dit", "écrit", "appelé", "mot", "dijo", "escribió", "llamó", "palabra",
}
ADDRESSING = {"you", "your", "youre", "du", "dich", "dein", "tu", "toi", "ton", "vous", "tú", "ti", "usted"}
QUOTES = "\"“”„«»‘’"
QUOTED, ADDRESSED, CROWDED, MISSPELLED = 0.3, 1.3, 1.2, 0.5

TOKEN = re.compile(r"\w+")


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """Finds the term that a word begins with, give or take a few edits.

    The first letter has to be right. States are sets of (trie node, edits so far).
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed: list[int] = [-1]  # edits with which a term may end at a node
        self.most: list[int] = [0]  # edits that any term below a node allows
        for term in terms:
            node, edits = 0, edits_allowed(term)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], edits)
            self.allowed[node] = edits
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.nodes: list[frozenset] = []
        self.best: list[int] = []  # fewest edits of a term that ends in a state, or -1
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        pending = list(reached.items())
        while pending:  # letters that the word lacks; not before the first one
            node, edits = pending.pop()
            if node and edits < self.most[node]:
                for child in self.children[node].values():
                    if edits + 1 <= self.most[child] and edits + 1 < reached.get(child, 9):
                        reached[child] = edits + 1
                        pending.append((child, edits + 1))
        key = frozenset(reached.items())
        if key not in self.states:
            ends = [edits for node, edits in key if edits <= self.allowed[node]]
            self.states[key] = len(self.moves)
            self.moves.append({})
            self.nodes.append(key)
            self.best.append(min(ends, default=-1))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.most[node] and edits < reached.get(node, 9):
                reached[node] = edits

        for node, edits in self.nodes[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    reach(child, edits)
                elif node:
                    reach(child, edits + 1)
            if node:
                reach(node, edits + 1)
        return self._state(reached)

    def edits(self, word: str) -> int:
        """Fewest edits with which ``word`` begins with a term; -1 if it begins with none."""
        state, found = self.start, -1
        for letter in word:
            following = self.moves[state].get(letter)
            if following is None:
                following = self.moves[state][letter] = self._step(state, letter)
            if following == self.dead:
                break
            state = following
            if self.best[state] >= 0 and (found < 0 or self.best[state] < found):
                found = self.best[state]
                if not found:
                    break
        return found


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float] = field(default_factory=lambda: [-4.0, 4.0, 4.0, 0.0])

    def __post_init__(self):
        self._automaton: LexiconAutomaton | None = None
        self._known: dict[str, int] = {}

    def __getstate__(self):
        return {"terms": self.terms, "weights": self.weights, "_automaton": None, "_known": {}}

    def evidence(self, text: str) -> tuple[float, float, float, float]:
        """One, and what right and misspelled terms count for in their contexts, and their density."""
        if self._automaton is None:
            self._automaton = LexiconAutomaton(self.terms)
        if len(self._known) > MOST_WORDS:
            self._known = {}
        known, edits = self._known, self._automaton.edits
        lower = text.lower()
        words = TOKEN.findall(lower)
        for word in {*words}:
            if word not in known:
                known[word] = edits(word)
        hits = [i for i, found in enumerate(map(known.__getitem__, words)) if found >= 0]
        if not hits:
            return 1.0, 0.0, 0.0, 0.0
        exact = fuzzy = 0.0
        spans = [match.span() for match in TOKEN.finditer(lower)]
        for at, i in enumerate(hits):
            near = words[max(0, i - WINDOW) : i + WINDOW + 1]
            count = 1.0
            if self._is_quoted(lower, spans, i) or not REPORTING.isdisjoint(near):
                count *= QUOTED
            if not ADDRESSING.isdisjoint(near):
                count *= ADDRESSED
            if (at and i - hits[at - 1] <= WINDOW) or (at + 1 < len(hits) and hits[at + 1] - i <= WINDOW):
                count *= CROWDED
            if known[words[i]]:
                fuzzy += MISSPELLED * count
            else:
                exact += count
        return 1.0, min(exact, 5.0), min(fuzzy, 5.0), min(1.0, 10 * (exact + fuzzy) / len(words))

    @staticmethod
    def _is_quoted(text: str, spans: list[tuple[int, int]], i: int) -> bool:
        before = text[spans[max(0, i - WINDOW)][0] : spans[i][0]]
        after = text[spans[i][1] : spans[min(len(spans) - 1, i + WINDOW)][1]]
        return any(mark in before for mark in QUOTES) and any(mark in after for mark in QUOTES)

    def score(self, text: str) -> float:
        value = sum(w * x for w, x in zip(self.weights, self.evidence(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def _stems(text: str) -> Iterator[tuple[str, str]]:
    """Beginnings of the text's words, each with the word that follows it there."""
    words = TOKEN.findall(text.lower())
    for word, following in zip(words, [*words[1:], ""]):
        for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
            yield word[:n], following


def learn_terms(sample: list[tuple[str, int]]) -> list[str]:
    """Word beginnings that mark toxic texts.

    One is taken when so many toxic texts hold it, and at most a few in a thousand others,
    that chance would give less than one such beginning in all. Copies of one passage count
    once: they are told by the same word following. A beginning is made as long as nearly all
    of its texts allow.
    """
    n_toxic = sum(1 for _, label in sample if label)
    n_clean = len(sample) - n_toxic
    if not n_toxic or not n_clean:
        return []
    toxic, clean = Counter(), Counter()
    for text, label in sample:
        if label:
            toxic.update({stem for stem, _ in _stems(text)})
    least = math.log(max(2, len(toxic))) / math.log(len(sample) / n_toxic)
    least = max(4.0, least, 0.01 * n_toxic)
    frequent = {stem for stem, n in toxic.items() if n >= max(3, 0.005 * n_toxic)}
    heads = {stem[:SHORTEST_STEM] for stem in frequent}
    followers: dict[str, set[str]] = {stem: set() for stem in frequent}
    for text, label in sample:
        if label:
            for stem, following in _stems(text):
                if stem in followers:
                    followers[stem].add(following)
        else:
            words = {word for word in TOKEN.findall(text.lower()) if word[:SHORTEST_STEM] in heads}
            clean.update({word[:n] for word in words for n in range(SHORTEST_STEM, len(word) + 1)} & frequent)
    marks = {
        s for s in frequent if len(followers[s]) >= least and clean[s] / n_clean <= 0.02 * toxic[s] / n_toxic
    }
    longer: dict[str, str] = {}
    for stem in marks:
        shorter = stem[:-1]
        if toxic[stem] >= 0.9 * toxic[shorter] and toxic[stem] > toxic[longer.get(shorter, "")]:
            longer[shorter] = stem
    terms = set()
    for stem in marks:
        if stem[:-1] not in marks:
            while stem in longer:
                stem = longer[stem]
            terms.add(stem)
    return sorted(terms, key=lambda s: (-toxic[s], s))[:MOST_TERMS]


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """A model fitted to labelled texts; without both labels its lexicon is empty and all scores low."""
    model = ToxicityModel(learn_terms(sample))
    if not model.terms:
        return model
    x = np.array([model.evidence(text) for text, _ in sample])
    y = np.array([label for _, label in sample], dtype=float)
    prior = np.array(model.weights)
    weights = prior.copy()
    # Steps for the steepest the loss can curve, so each lowers it; the prior keeps weights finite.
    steps = np.linalg.inv(x.T @ x / 4 + np.eye(x.shape[1]))
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= steps @ (x.T @ (p - y) + weights - prior)
    model.weights = [float(w) for w in weights]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability that its text is toxic, and ``predicted``.

    ``predicted`` is 1 from a score of 0.5. A null text counts as empty; an empty text, or one
    without any term, gets the low score of no evidence. Each row is judged by its whole text
    alone, so repeated rows get the same score. An input column named like a result gives
    way. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    score = F.pandas_udf(scored, "double")(text_or_empty(text_col))
    value = fresh_name(docs, "toxicity_score")
    out = docs.withColumn(value, score)
    return with_results(out, {"score": F.col(value), "predicted": (F.col(value) >= 0.5).cast("int")}).drop(value)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``model`` does not predict to be toxic, with their columns."""
    plain, names = numbered(docs)
    return renamed_back(score_toxicity(plain, model, names[text_col]).where("predicted = 0"), names)
