"""Identify the language of whole texts with character models.

One interpolated Kneser-Ney model per language is trained on a bounded sample of its labelled texts.  All
models share sorted arrays of n-gram hashes, each with one column of log probabilities per language, so
one search serves every language.  The language under which a text has the lowest cross-entropy per
character wins.

Texts are lower-cased, and everything but letters counts as a space.  Two figures are calibrated on
labelled texts that the models have not seen: how much a lead in cross-entropy is worth, which gives the
score, and how high the cross-entropy of a known language can be, beyond which ``accepted`` is false.
Null texts and texts without a letter are ``und`` with score 0, as is every text when nothing was learned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import annotate
from tickforge.llm.samples import fold, sample_each
from tickforge.llm.words import mix

ORDER = 5
DISCOUNT = 0.75
#: Labelled texts to learn from, shared evenly by all languages, of which each may have LEAST_ROWS; one in five calibrates.
TRAINING_ROWS, LEAST_ROWS = 2_500, 50
UNKNOWN = "und"
SPACE = 32


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts, each text after a run of spaces, and the offset of each text; no two spaces within a text."""
    lowered = [" " * (ORDER - 1) + (text or "").lower() + " " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    codes = np.where(letters()[codes], codes, SPACE)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    for i in range(ORDER - 1):
        keep[offsets[:-1] + i] = True
    keep[offsets[1:] - 1] = True  # so that a blank text has a character to predict
    kept = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep].astype(np.uint64), kept[offsets]


def grams(mixed: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` characters up to each of ``ends``."""
    out = np.full(len(ends), size, np.uint64)
    for i in range(size - 1, -1, -1):
        out = out * np.uint64(0x9E3779B97F4A7C15) + mixed[ends - i]
    return out


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


@dataclass
class LanguageModels:
    languages: list[str]
    grams: list[np.ndarray]  # sorted hashes of the n-grams of each order, from 1
    logs: list[np.ndarray]  # their log probability in each language
    contexts: list[np.ndarray]  # sorted hashes of the contexts of each order
    weights: list[np.ndarray]  # log weight that each context leaves to the next lower order
    floor: float  # log probability of an unseen character
    sharpness: float = 10.0
    highest: float = np.inf
    spread: float = 0.0

    @classmethod
    def train(cls, texts: list[str], languages: list[str]) -> LanguageModels:
        names = sorted(set(languages))
        counted = [_counts([t for t, name in zip(texts, languages) if name == one]) for one in names]
        alphabet = len(np.unique(np.concatenate([c[0][0] for c in counted]))) + 1
        model = cls(names, [], [], [], [], -float(np.log(alphabet)))
        for order in range(ORDER):
            tables = [c[order] for c in counted]
            hashes, first = np.unique(np.concatenate([t[0] for t in tables]), return_index=True)
            context, suffix = (np.concatenate([t[k] for t in tables])[first] for k in (2, 3))
            known = np.unique(context)
            if order:
                at, found = _find(model.grams[-1], suffix)
                lower = np.where(found[:, None], np.exp(model.logs[-1][at]), np.exp(model.floor))
            else:
                lower = np.full((len(hashes), len(names)), 1 / alphabet)
            logs, weights = np.empty(lower.shape, np.float32), np.zeros((len(known), len(names)), np.float32)
            for k, (own, counts, own_context, _) in enumerate(tables):
                places = np.searchsorted(known, own_context)
                totals = np.bincount(places, counts, len(known))
                left = np.where(totals > 0, DISCOUNT * np.bincount(places, minlength=len(known)) / np.maximum(totals, 1), 1.0)
                count = np.zeros(len(hashes))
                count[np.searchsorted(hashes, own)] = counts
                place = np.searchsorted(known, context)
                logs[:, k] = np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(totals[place], 1) + left[place] * lower[:, k])
                weights[:, k] = np.log(left)
            for values, new in zip((model.grams, model.logs, model.contexts, model.weights), (hashes, logs, known, weights)):
                values.append(new)
        return model

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean loss of each text's characters in each language, and the number of letters in each text."""
        codes, offsets = characters(texts)
        mixed = mix(codes + np.uint64(1))
        first = offsets[:-1] + ORDER - 1
        ends = np.flatnonzero(np.arange(len(codes)) >= np.repeat(first, np.diff(offsets)))
        total = np.zeros((len(ends), len(self.languages)), np.float32)
        left = np.arange(len(ends))
        for order in range(ORDER, 0, -1):
            at, found = _find(self.grams[order - 1], grams(mixed, ends[left], order))
            total[left[found]] += self.logs[order - 1][at[found]]
            left = left[~found]
            at, found = _find(self.contexts[order - 1], grams(mixed, ends[left] - 1, order - 1))
            total[left[found]] += self.weights[order - 1][at[found]]
        total[left] += self.floor
        counts = np.diff(offsets) - ORDER + 1
        losses = -np.add.reduceat(total, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        return losses, np.add.reduceat((codes != SPACE).astype(np.int64), offsets[:-1])

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Set the score's sharpness and the limits of acceptance from texts that were not trained on."""
        losses, n = self.cross_entropy(texts)
        truth = np.array([self.languages.index(x) if x in self.languages else -1 for x in languages])
        usable = (truth >= 0) & (n > 0)
        if not usable.any():
            return
        losses, n, truth = losses[usable], n[usable], truth[usable]
        rows = np.arange(len(truth))
        self.sharpness = min((1.0, 2.0, 5.0, 10.0, 20.0, 50.0),
                             key=lambda s: -np.log(self._shares(losses, s)[rows, truth] + 1e-9).mean())
        own = losses[rows, truth]
        self.highest = float(np.median(own))
        self.spread = float(np.quantile((own - self.highest) * np.sqrt(n), 0.999))

    @staticmethod
    def _shares(losses: np.ndarray, sharpness: float) -> np.ndarray:
        weights = np.exp(sharpness * (losses.min(axis=1, keepdims=True) - losses))
        return weights / weights.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and acceptance of each text."""
        losses, n = self.cross_entropy(texts)
        best = losses.argmin(axis=1)
        score = np.where(n > 0, self._shares(losses, self.sharpness).max(axis=1), 0.0)
        accepted = (n > 0) & (losses.min(axis=1) <= self.highest + self.spread / np.sqrt(np.maximum(n, 1)))
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, n)], score.astype(np.float64), accepted


def _counts(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: n-gram hashes, Kneser-Ney counts, and the hashes of each n-gram's context and suffix."""
    codes, offsets = characters(texts)
    mixed = mix(codes + np.uint64(1))
    ends = np.flatnonzero(np.arange(len(codes)) >= np.repeat(offsets[:-1] + ORDER - 1, np.diff(offsets)))
    out, below = [], None
    for order in range(ORDER, 0, -1):
        hashes, first, counts = np.unique(grams(mixed, ends, order), return_index=True, return_counts=True)
        at = ends[first]
        if below is not None:  # lower orders count the different characters that come before
            suffixes, counts = np.unique(below, return_counts=True)
        below = grams(mixed, at, order - 1)
        out.append((hashes, counts.astype(np.float64), grams(mixed, at - 1, order - 1), below))
    return out[::-1]


def fit(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModels | None:
    """Learn every language in column ``lang`` of ``documents`` from its share of ``rows`` texts; None if there are none."""
    texts, languages, ranks = sample_each(documents, "lang", rows, LEAST_ROWS)
    if not texts:
        return None
    # The first four texts of a language are always trained on, so that a rare one is learned too.
    trained = [i for i, rank in enumerate(ranks) if rank % 5]
    unseen = [i for i, rank in enumerate(ranks) if rank % 5 == 0] or trained[::5]
    model = LanguageModels.train([texts[i] for i in trained], [languages[i] for i in trained])
    model.calibrate([texts[i] for i in unseen], [languages[i] for i in unseen])
    return model


def identify_languages(documents: DataFrame, model: LanguageModels | None, key: str = "doc_id") -> DataFrame:
    """For each document ``lang_pred``, ``score`` (0 to 1) and ``accepted``."""

    def run(texts: pa.Array) -> list:
        if model is None:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)]
        return list(model.predict(texts.to_pylist()))

    return annotate(documents, run, "lang_pred string, score double, accepted boolean", keys=[key])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(fold("doc_id", 5) != 0))
    return identify_languages(documents, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")
