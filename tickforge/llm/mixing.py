"""Sample documents so that the words of a corpus meet target shares by source, language and topic.

The corpus is summed up in cells, one for each combination of the three.  Iterative proportional fitting
scales the cells' words to each set of target shares in turn until all are met, as far as the words there
are suffice: no cell can give more than it has.  A cell's words divided by those it has is the probability
of each of its documents, and a hash of the id decides whether a document is taken, so runs agree.

Every source and every language has a target of its own, and null is a value like others.  The driver holds
the table of cells, one number and three names for each, but no documents.  A document without an id gets the draw of a null; rows that repeat
an id share their draw.  A cell without any words gives no documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import annotate, stored
from tickforge.llm.samples import sample_texts, sum_over_texts
from tickforge.llm.words import split_words

TOPICS, TOPIC_CELLS = 8, 256
#: Texts that the first topics are found in; they are then adjusted to all documents.
TOPIC_ROWS = 3_000
#: Vectors are added up as whole numbers of this fraction, so that the order of adding does not matter.
UNIT = 1 << 20
#: Tables of cells up to this size are sent to every task; documents are shuffled to larger ones.
BROADCAST_BYTES = 32 << 20
#: Share of the corpus's words to keep.
KEPT_SHARE = 0.7
#: Targets are the shares found, raised to this power: large sources, languages and topics give way to small ones.
FLATTENING = 0.7
DIMENSIONS = ("source", "lang", "topic")


def topic_vectors(texts: pa.Array) -> np.ndarray:
    """Hashed counts of each text's words, as square roots scaled to unit length."""
    words = split_words(texts, lower=True)
    cells = (words.hashes() % np.uint64(TOPIC_CELLS)).astype(np.int64) + TOPIC_CELLS * words.text_of
    counts = np.sqrt(np.bincount(cells, minlength=TOPIC_CELLS * len(texts)).reshape(-1, TOPIC_CELLS))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def learn_topics(texts: list[str], topics: int = TOPICS) -> np.ndarray:
    """Centres of ``topics`` clusters of texts, by k-means on a bounded sample."""
    if len(texts) < topics:
        return np.eye(1, TOPIC_CELLS)
    vectors = topic_vectors(pa.array(texts, pa.string()))
    centres = vectors[np.linspace(0, len(vectors) - 1, topics).astype(int)]
    for _ in range(15):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(topics)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def adjust_topics(documents: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move every centre to the mean of all documents that are nearest to it."""

    def totals(texts: pa.Array) -> np.ndarray:
        vectors = topic_vectors(texts)
        member = np.eye(len(centres))[(vectors @ centres.T).argmax(axis=1)]
        return (member.T @ np.round(vectors * UNIT)).astype(np.int64).ravel()

    sums = sum_over_texts(documents, totals, centres.size).reshape(centres.shape) / UNIT
    sums = np.where(sums.any(axis=1, keepdims=True), sums, centres)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def fit_cells(available: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], total: float, rounds: int = 200) -> np.ndarray:
    """Words to take from each cell, at most those ``available``, so that sums over ``places`` meet ``targets``.

    ``places`` tells for each dimension which of its values a cell belongs to; ``targets`` are shares of ``total``.
    """
    taken = available * min(1.0, total / max(available.sum(), 1e-9))
    for _ in range(rounds):
        before = taken
        for place, target in zip(places, targets):
            sums = np.bincount(place, taken, len(target))
            taken = np.minimum(available, taken * (total * target / np.maximum(sums, 1e-9))[place])
        if np.abs(taken - before).max(initial=0) <= 1e-6 * total:
            break
    # Where full cells leave a gap, the others share it.
    for _ in range(rounds):
        open_cells = taken < available
        gap = total - taken.sum()
        if gap <= 1e-6 * total or not taken[open_cells].sum():
            break
        taken = np.where(open_cells, np.minimum(available, taken * (1 + gap / taken[open_cells].sum())), taken)
    return taken


def flattened(sums: np.ndarray, power: float = FLATTENING) -> np.ndarray:
    shares = np.power(sums / max(sums.sum(), 1e-9), power, where=sums > 0, out=np.zeros(len(sums)))
    return shares / max(shares.sum(), 1e-9)


def draw(key: str, seed: int = 17) -> Column:
    """A repeatable random number from 0 to 1 for each id."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _cells(documents: DataFrame, columns: list[str], centres: np.ndarray) -> DataFrame:
    """``row``, a struct of ``columns``, with the source, language, topic and number of words of each document."""

    def run(texts: pa.Array) -> list:
        return [split_words(texts).per_text.astype(np.int64), (topic_vectors(texts) @ centres.T).argmax(axis=1).astype(np.int64)]

    named = documents.select(F.struct(*columns).alias("row"), F.col("source").cast("string").alias("source"),
                             F.col("lang").cast("string").alias("lang"), "text")
    return annotate(named, run, "n_words long, topic long", keys=["row", "source", "lang"])


def sample_mixture(documents: DataFrame, columns: list[str], *, key: str = "doc_id", targets: dict[str, dict] | None = None,
                   kept_share: float = KEPT_SHARE) -> DataFrame:
    """For each document ``row``, a struct of its ``columns``, its cell, ``n_words``, ``probability`` and ``taken``.

    ``targets`` may give shares by value for ``source``, ``lang`` and ``topic``; values that it leaves out get none, and
    a dimension that it leaves out follows from the others.  Without ``targets``, all three aim at the flattened shares
    of the corpus.  Where targets contradict each other, a later dimension prevails.
    """
    targets = targets or {}
    centres = learn_topics(sample_texts(documents.select("text", F.lit(1).alias("any")), "any", TOPIC_ROWS)[0])
    centres = adjust_topics(documents, centres)
    sums = _cells(documents, [key], centres).groupBy("source", "lang", "topic").agg(F.sum("n_words").alias("n"))
    cells = stored(sums, "mixture_cells").orderBy(*DIMENSIONS).toArrow()

    available = cells.column("n").to_numpy().astype(float)
    places, shares = [], []
    for dimension in DIMENSIONS:
        if targets and dimension not in targets:
            continue
        encoded = cells.column(dimension).combine_chunks().dictionary_encode(null_encoding="encode")
        values = encoded.dictionary.to_pylist()
        places.append(encoded.indices.to_numpy())
        found = np.bincount(places[-1], available, len(values))
        shares.append(np.array([targets[dimension].get(v, 0.0) for v in values], float) if dimension in targets else flattened(found))
    taken = fit_cells(available, places, shares, kept_share * available.sum())
    fitted = pa.table({**{f"to_{d}": cells.column(d) for d in DIMENSIONS}, "probability": taken / np.maximum(available, 1)})
    rates = documents.sparkSession.createDataFrame(fitted, "to_source string, to_lang string, to_topic long, probability double")
    same = [F.col(d).eqNullSafe(F.col(f"to_{d}")) for d in DIMENSIONS]
    rated = _cells(documents, list(dict.fromkeys([key, *columns])), centres).join(
        F.broadcast(rates) if fitted.nbytes <= BROADCAST_BYTES else rates, same, "left")
    return rated.select("row", *DIMENSIONS, "n_words", "probability", (draw(f"row.{key}") < F.col("probability")).alias("taken"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on so that no source, language or topic dominates, with their probabilities."""
    sampled = sample_mixture(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    return sampled.select("row.doc_id", *DIMENSIONS, "n_words", "probability", "taken")
