"""Score the quality of whole documents with a small convolutional network over bytes, in numpy.

A text is covered by overlapping chunks, so that every run of bytes a filter can see lies in one of them.
In each chunk the strongest response of every filter counts; the maximum and the mean of these over all
chunks go into one logistic unit.  The network is trained on a bounded sample of labelled texts.

Null counts as an empty text, which gets the score of a chunk of padding.  Without labelled texts of two
kinds, every document scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import annotate, filter_rows
from tickforge.llm.samples import fold, labelled_texts
from tickforge.llm.words import ranges, text_bytes

CHUNK, WIDTH, STRIDE = 256, 8, 2
STEP = CHUNK - WIDTH + STRIDE
PADDING = 256
#: Labelled texts that the network is trained on at most.
TRAINING_ROWS = 3_000


@dataclass
class Network:
    codes: np.ndarray  # a short vector for each byte value and for padding
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray  # for the filters' maxima, then their means
    offset: np.ndarray

    @classmethod
    def untrained(cls, depth: int = 4, count: int = 16) -> Network:
        rng = np.random.default_rng(7)
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        return cls(draw(257, depth), draw(WIDTH * depth, count) / np.float32(np.sqrt(WIDTH * depth)), np.zeros(count, np.float32),
                   np.zeros(2 * count, np.float32), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.codes, self.filters, self.bias, self.weights, self.offset]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of each filter at each position of each chunk."""
        vectors = self.codes[chunks]
        depth = vectors.shape[2]
        count = (CHUNK - WIDTH) // STRIDE + 1
        seen = np.lib.stride_tricks.as_strided(
            vectors, (len(chunks), count, WIDTH * depth), (vectors.strides[0], STRIDE * vectors.strides[1], vectors.strides[2]))
        return (seen.reshape(-1, WIDTH * depth) @ self.filters).reshape(len(chunks), count, -1)

    def score(self, texts: pa.Array, block: int = 512) -> np.ndarray:
        """Probability of good quality for each text."""
        chunks, first = cut(texts)
        strongest = np.concatenate([self.responses(chunks[i:i + block]).max(axis=1) for i in range(0, len(chunks), block)])
        return sigmoid(self.pooled(strongest, first) @ self.weights + self.offset).astype(np.float64)

    def pooled(self, strongest: np.ndarray, first: np.ndarray) -> np.ndarray:
        active = np.maximum(strongest + self.bias, 0)
        counts = np.diff(np.append(first, len(active)))
        return np.hstack([np.maximum.reduceat(active, first), np.add.reduceat(active, first) / counts[:, None]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts as byte values, and the number of each text's first chunk."""
    data, offsets = text_bytes(texts)
    counts = np.maximum(1, -(-(np.diff(offsets) - CHUNK) // STEP) + 1)
    starts = np.repeat(offsets[:-1], counts) + STEP * ranges(np.zeros(len(counts), np.int64), counts)
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < np.repeat(offsets[1:], counts)[:, None]
    padded = np.append(data, np.uint8(0)).astype(np.int16)
    return np.where(inside, padded[np.minimum(at, len(data))], PADDING), np.cumsum(counts) - counts


def _gradients(net: Network, chunks: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss; only the strongest position of a filter in each chunk passes any on."""
    responses = net.responses(chunks)
    at = responses.argmax(axis=1)
    strongest = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
    pooled = net.pooled(strongest, first)
    error = (sigmoid(pooled @ net.weights + net.offset) - labels) / len(labels)
    counts = np.diff(np.append(first, len(chunks)))
    text_of = np.repeat(np.arange(len(labels)), counts)
    active = np.maximum(strongest + net.bias, 0)
    n = len(net.bias)
    top = active == pooled[text_of, :n]
    passed = error[text_of, None] * (top * net.weights[:n] + net.weights[n:] / counts[text_of, None]) * (active > 0)
    seen = chunks[np.arange(len(chunks))[:, None, None], STRIDE * at[:, :, None] + np.arange(WIDTH)]
    vectors = net.codes[seen].reshape(len(chunks), n, -1)
    filters = np.einsum("cf,cfk->kf", passed, vectors)
    to_codes = (passed[:, :, None] * net.filters.T).reshape(-1, net.codes.shape[1])
    codes = np.stack([np.bincount(seen.ravel(), to_codes[:, d], 257) for d in range(net.codes.shape[1])], axis=1)
    return [codes, filters, passed.sum(axis=0), pooled.T @ error, np.array([error.sum()])]


def train(texts: list[str], labels: list[int], epochs: int = 8, batch: int = 50, rate: float = 0.01) -> Network:
    """Fit a network by Adam; the rarer label counts as much in all as the other."""
    net = Network.untrained()
    truth = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        return net
    rng = np.random.default_rng(11)
    moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in net.parts()]
    groups = [np.flatnonzero(truth == 0), np.flatnonzero(truth == 1)]
    for step in range(1, epochs * (len(texts) // batch + 1) + 1):
        chosen = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        chunks, first = cut(pa.array([texts[i] for i in chosen], pa.string()))
        for part, (mean, square), slope in zip(net.parts(), moments, _gradients(net, chunks, first, truth[chosen])):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def fit(documents: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS) -> Network:
    """Train on at most ``rows`` labelled documents; ``labels`` holds ``doc_id`` and ``quality`` (1 is good)."""
    return train(*labelled_texts(documents, labels, "quality", rows))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; the third fold is held out to measure accuracy."""
    return labels.where(fold("doc_id", 3) != 1)


def remove_low_quality(documents: DataFrame, net: Network, least: float = 0.5) -> DataFrame:
    """``documents``, with all their columns, without those that score under ``least``."""
    return filter_rows(documents, lambda texts: net.score(texts) >= least)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a reader would call each document good, learned from the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    net = fit(documents, training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    scored = annotate(documents, lambda texts: [net.score(texts)], "score double", keys=["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
