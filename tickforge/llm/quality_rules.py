"""Keep documents that pass simple rules and read more like trusted texts than like the raw corpus.

Byte 4-grams are hashed into a fixed number of cells.  Two multinomials over the cells are compared: one
counted over texts that are trusted, the other over the whole corpus.  A document's score is the mean
logarithm of their ratio over its n-grams.  The threshold lies below nearly all trusted texts, so the
same document always gets the same verdict.

Null and blank texts have no words and fail the rule on length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import annotate
from tickforge.llm.samples import count_cells, texts_of
from tickforge.llm.words import SPACES, covered, mix, split_words, sum_by_text, text_bytes, window_starts, windows

CELLS = 1 << 16
GRAM = 4
#: Share of trusted texts that may fall under the threshold.
TOLERANCE = 0.002
#: Imagined n-grams of neutral score; they keep short texts from extreme means.
NEUTRAL = 50

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
BLANKS = " \t\n\x0b\x0c\r"


def gram_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cell numbers of all byte n-grams, text by text, and the offset of each text's first one."""
    data, offsets = text_bytes(texts)
    counts = np.maximum(np.diff(offsets) - GRAM + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    if len(data) < GRAM:
        return np.zeros(0, np.int64), first
    packed = np.zeros(len(data) - GRAM + 1, np.uint32)
    for i in range(GRAM):
        packed = (packed << np.uint32(8)) | data[i:len(data) - GRAM + 1 + i]
    hashed = (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return hashed[window_starts(offsets, GRAM)].astype(np.int64), first


@dataclass
class TargetRatio:
    """Log ratio of the trusted and the raw multinomial for each cell, and the least mean that passes."""

    ratio: np.ndarray
    least: float

    def score(self, texts: pa.Array) -> np.ndarray:
        cells, first = gram_cells(texts)
        return sum_by_text(self.ratio[cells], first) / (np.diff(first) + NEUTRAL)


def fit(documents: DataFrame, trusted: DataFrame) -> TargetRatio:
    """Compare the texts of all ``trusted`` documents with those of all ``documents``; without any trusted, all pass.

    The threshold is a quantile of all trusted scores, rounded so that few different ones have to be counted.
    """
    target, raw = (count_cells(some, lambda part: gram_cells(part)[0], CELLS) + 0.5 for some in (trusted, documents))
    model = TargetRatio(np.log(target / target.sum()) - np.log(raw / raw.sum()), -np.inf)
    scores = annotate(trusted, lambda texts: [model.score(texts)], "score double", keys=[])
    least = scores.agg(F.percentile(F.round("score", 5), TOLERANCE)).first()[0]
    model.least = -np.inf if least is None else least
    return model


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """For each text: words, their characters, symbols, repeated lines, and words in repeated 3-word windows."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    characters = sum_by_text(STARTS_CHARACTER[data] & ~SPACES[data], offsets)
    symbols = sum_by_text(SYMBOLS[data], offsets)
    lines = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        if text and "\n" in text:
            filled = [line for line in text.split("\n") if line.strip(BLANKS)]
            lines[i] = len(filled) - len(set(filled))
    starts = window_starts(words.first, 3)
    keys = windows(words.hashes(), 3)[starts] + mix(words.text_of[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    inside = covered(starts[repeated], 3, int(words.first[-1]))
    return [words.per_text.astype(np.int64), characters, symbols, lines, sum_by_text(inside, words.first)]


def quality_verdicts(documents: DataFrame, model: TargetRatio, key: str = "doc_id") -> DataFrame:
    """For each document its statistics, the mean log ratio ``score``, ``base_failed`` and ``kept``."""

    def run(texts: pa.Array) -> list:
        statistics, score = text_statistics(texts), model.score(texts)
        n, repeated = statistics[0], statistics[4]
        failed = (n < 50) | (100 * repeated > 50 * n)
        return [*statistics, failed, ~failed & (score >= model.least), score]

    return annotate(documents, run, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                    "base_failed boolean, kept boolean, score double", keys=[key])


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0")
    return quality_verdicts(documents, fit(documents, texts_of(documents, good)))
