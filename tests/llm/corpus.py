"""Small document tables that the tests build: copies, edits, shared passages and odd rows, all made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "nu", "ré", "sü", "to", "vé") for b in ("ba", "de", "fi", "go", "hu", "", "ñ")]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(n)]


def rows(texts, **columns):
    """Document rows for texts, numbered from 0."""
    return [(i, t, columns.get("lang", "xx"), f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, a single word, a very long text, control characters and repeated rows."""
    rng = random.Random(5)
    return [None, "", " \n\t ", "word", "Word", " ".join(sentence(rng, 30_000)), "a\x00b\x0bc  d e f", "word",
            None, "ÀÉ 𝔘𝔫𝔦 ☃ ÀÉ 𝔘𝔫𝔦 ☃", "a b c a b c a b c\na b c a b c a b c\n\na b c a b c a b c"]


def table(spark, texts, clashing: bool = True):
    """A document table with extra columns that bear names which operators use for results."""
    frame = spark.createDataFrame(rows(texts), SCHEMA)
    if clashing:
        from pyspark.sql import functions as F

        for name in ("_text", "n_words", "score", "kept", "bucket", "items", "spans", "component_id"):
            frame = frame.withColumn(name, F.lit("extra"))
    return frame
