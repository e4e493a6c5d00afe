"""Text quality from a small convolutional network over bytes.

Learned filters slide over the bytes of the whole text. Each chunk of text, overlapping the
next by half, keeps the strongest response of each filter; the strongest and the mean chunk
then feed one logistic unit. Repetitive text shows as few different filters responding.

A filter over one-hot bytes is a table of weights by place and byte, so applying it means
looking up and adding rows. For scoring, places are joined in pairs, with one table for
each pair of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.common import fresh_name, text_or_empty, with_results

SAMPLE_ROWS = 4000
WIDTH = 8
STRIDE = 2
FILTERS = 24
HALF_CHUNK = 512
EPOCHS = 10
BATCH = 64
GROUP_BYTES = 1 << 18  # bytes scored at a time


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each padded with zeros to whole half chunks, and their numbers of these."""
    blocks = np.array([(len(text) + WIDTH) // HALF_CHUNK + 1 for text in texts])
    data = b"".join(text.ljust(n * HALF_CHUNK, b"\0") for text, n in zip(texts, blocks))
    return np.frombuffer(data + bytes(WIDTH), np.uint8), blocks


def _chunks(halves: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Response of each chunk (a half chunk and the next one of the same text), and where it came from."""
    last = np.cumsum(blocks) - 1
    following = np.arange(1, len(halves) + 1)
    following[last] = last
    later = halves[following] > halves
    return np.where(later, halves[following], halves), np.where(later, following[:, None], np.arange(len(halves))[:, None])


@dataclass
class ByteNetwork:
    filters: np.ndarray  # place, byte, filter
    bias: np.ndarray
    weights: np.ndarray  # of strongest chunks, of mean chunks, and a constant

    def pooled(self, halves: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chunks, origin = _chunks(halves, blocks)
        chunks = np.tanh(np.maximum(chunks + self.bias, 0))
        first = np.cumsum(blocks) - blocks
        strongest = np.maximum.reduceat(chunks, first)
        mean = np.add.reduceat(chunks, first) / blocks[:, None]
        return np.hstack([strongest, mean, np.ones((len(blocks), 1), np.float32)]), origin

    def pair_tables(self) -> list[np.ndarray]:
        tables = []
        for place in range(0, WIDTH, 2):
            # A pair read as a little-endian number: the second byte counts 256.
            table = self.filters[place + 1][:, None, :] + self.filters[place][None, :, :]
            tables.append(np.ascontiguousarray(table.reshape(65536, -1)))
        return tables

    def probabilities(self, texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
        out = np.zeros(len(texts))
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text) + HALF_CHUNK
            if size > GROUP_BYTES or i == len(texts) - 1:
                data, blocks = _laid_out(texts[start : i + 1])
                halves = np.concatenate([_halves_by_pairs(part, tables) for part in _parts(data)])
                features, _ = self.pooled(halves, blocks)
                out[start : i + 1] = _sigmoid(features @ self.weights)
                start, size = i + 1, 0
        return out


def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches of whole half chunks with the bytes that the last filter place reaches into."""
    for first in range(0, len(data) - WIDTH, GROUP_BYTES):
        yield data[first : min(first + GROUP_BYTES + WIDTH, len(data))]


def _halves_by_pairs(data: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    pairs = data[: len(data) // 2 * 2].view("<u2")
    steps = (len(data) - WIDTH) // STRIDE
    response = tables[0][pairs[:steps]]
    for shift, table in enumerate(tables[1:], 1):
        response += table[pairs[shift : shift + steps]]
    return response.reshape(-1, HALF_CHUNK // STRIDE, response.shape[1]).max(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Adam:
    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.steps = value, rate, 0
        self.mean, self.square = np.zeros_like(value), np.zeros_like(value)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        self.value -= self.rate * mean / (np.sqrt(square) + 1e-7)


def fit_quality(sample: list[tuple[str, int]], epochs: int = EPOCHS, seed: int = 0) -> ByteNetwork:
    """A network fitted to labelled whole texts, both labels weighing the same in all.

    Without any sample the network scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.zeros(2 * FILTERS + 1, np.float32),
    )
    network.filters[:, 0] = 0  # padding
    if not sample:
        return network
    texts = [text.encode("utf-8", "replace") for text, _ in sample]
    labels = np.array([label for _, label in sample], np.float32)
    rate = labels.mean()
    importance = np.where(labels == 1, 0.5 / max(rate, 1e-6), 0.5 / max(1 - rate, 1e-6)).astype(np.float32)
    parts = [_Adam(network.filters, 0.01), _Adam(network.bias, 0.01), _Adam(network.weights, 0.02)]
    epochs = max(epochs, min(100, epochs * 1500 // len(texts)))
    for epoch in range(epochs):
        for part in parts:
            part.rate *= 0.9 if epoch > epochs // 2 else 1
        # Texts of like length together, in batches in random order.
        order = np.argsort([len(text) * rng.uniform(0.8, 1.2) for text in texts])
        batches = [order[i : i + BATCH] for i in range(0, len(order), BATCH)]
        for i in rng.permutation(len(batches)):
            batch = batches[i]
            gradients = _gradients(network, [texts[j] for j in batch], labels[batch], importance[batch])
            for part, gradient in zip(parts, gradients):
                part.step(gradient)
            network.filters[:, 0] = 0
    return network


def _gradients(network: ByteNetwork, texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> tuple:
    data, blocks = _laid_out(texts)
    per_half = HALF_CHUNK // STRIDE
    steps = (len(data) - WIDTH) // STRIDE
    response = network.filters[0][data[: steps * STRIDE : STRIDE]]
    for place in range(1, WIDTH):
        response += network.filters[place][data[place : place + steps * STRIDE : STRIDE]]
    response = response.reshape(-1, per_half, FILTERS)
    where = response.argmax(axis=1)  # in each half chunk
    halves = np.take_along_axis(response, where[:, None, :], axis=1)[:, 0]
    features, origin = network.pooled(halves, blocks)

    error = ((_sigmoid(features @ network.weights) - labels) * importance / len(texts)).astype(np.float32)
    to_weights = features.T @ error + 1e-4 * network.weights
    text_of = np.repeat(np.arange(len(texts)), blocks)
    chunks = np.tanh(np.maximum(np.take_along_axis(halves, origin, axis=0) + network.bias, 0))
    to_chunks = (error / blocks)[text_of, None] * network.weights[FILTERS:-1]
    winners = chunks >= features[text_of, :FILTERS]
    to_chunks = to_chunks + winners * error[text_of, None] * network.weights[:FILTERS]
    to_chunks = to_chunks * (1 - chunks**2) * (chunks > 0)

    to_filters = np.zeros_like(network.filters)
    columns = np.broadcast_to(np.arange(FILTERS), origin.shape)
    at = (origin * per_half + where[origin, columns]) * STRIDE
    for place in range(WIDTH):
        np.add.at(to_filters[place], (data[at + place], columns), to_chunks)
    return to_filters, to_chunks.sum(axis=0), to_weights


def score_quality(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability of good quality, and ``predicted``.

    ``predicted`` is 1 from a score of 0.5. A null text counts as empty, which is scored like
    any other text. The whole text counts, and nothing but the text: repeated rows get the
    same score. An input column named like a result gives way. An empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = shared.value.pair_tables()
        for texts in batches:
            raw = [text.encode("utf-8", "replace") for text in texts]
            yield pd.Series(shared.value.probabilities(raw, tables), dtype="float64")

    score = F.pandas_udf(scored, "double")(text_or_empty(text_col))
    value = fresh_name(docs, "quality_score")
    out = docs.withColumn(value, score)
    return with_results(out, {"score": F.col(value), "predicted": (F.col(value) >= 0.5).cast("int")}).drop(value)
