"""Group spelling variants: rare words that lie one edit away from a much more frequent word.

Comparing every pair of words would grow with the square of the vocabulary, so words are first reduced to a
small alphabet:

1. Every letter is hashed to one of a few symbols.  Words that differ by one inserted, deleted or replaced
   letter have reduced words that are equal or differ by one such edit themselves.
2. Each reduced word generates its one-edit neighbourhood, which is joined with the reduced vocabulary.  An
   insertion is a deletion seen from the other word, and a replacement also has two sides; each is generated
   from one side only, so every pair of words meets exactly once.
3. The pairs found are verified on the original strings.
4. A word's form is its most frequent near word, if that one is frequent enough.  Forms are followed to their
   root by pointer doubling; each step at least multiplies the count, so there are few.

Everything is counted over whole texts.  Only the vocabulary is joined, never the texts.  Null, empty and
blank texts have no words, and repeated rows count each time.  Texts without a frequent word give no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.sources.storage import saved

LETTERS = "a-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times as frequent as a word its form must be.
RATIO = 5
#: Symbols of the reduced alphabet.  More symbols make larger neighbourhoods, fewer let unlike words collide.
SYMBOLS = string.ascii_lowercase[:12]


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, for words that are long and frequent enough.

    A word is a longest run of letters, in lower case in the ASCII range.
    """
    lowered = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def reduced(word: Column) -> Column:
    """The word with every letter hashed to one of the symbols."""
    letters = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
    return F.translate(word, letters, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in letters))


def neighbourhood(word: Column) -> Column:
    """The reduced word itself, all its deletions, and all replacements of a symbol by a later one."""
    places = F.sequence(F.lit(1), F.length(word))
    before = lambda i: F.substring(word, F.lit(1), i - 1)
    after = lambda i: F.substring(word, i + 1, F.length(word))
    later = lambda i: F.filter(F.array(*map(F.lit, SYMBOLS)), lambda s: s > F.substring(word, i, F.lit(1)))
    replaced = F.transform(places, lambda i: F.transform(later(i), lambda s: F.concat(before(i), s, after(i))))
    return F.array_distinct(F.concat(F.array(word), F.transform(places, lambda i: F.concat(before(i), after(i))), F.flatten(replaced)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one edit, each once: ``word``, ``n``, ``near`` and ``near_n``."""
    small = vocabulary.select("word", "n", reduced(F.col("word")).alias("_reduced"))
    left = small.select("word", "n", "_reduced", F.explode(neighbourhood(F.col("_reduced"))).alias("_key"))
    right = small.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("_reduced").alias("_key"))
    # Words with the same reduced word would meet from both sides.
    once = (F.col("_key") != F.col("_reduced")) | (F.col("word") < F.col("near"))
    return left.join(right, "_key").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")


def follow(links: DataFrame) -> DataFrame:
    """For each ``word`` that has a ``form``: the last word that forms lead to, as ``root``.

    Each round doubles the distance that every link spans.
    """
    ways = saved(links.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = saved(ways.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                              F.col("_next").isNotNull().alias("_moved")), "spelling")
        ways = step.select("word", "root")
        if step.where("_moved").isEmpty():
            return ways


def spelling_variants(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every word of a vocabulary (``word``, ``n``) with the more frequent word that it is a variant of.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them, ties going to the
    smallest, if its count ``form_n`` is at least ``ratio`` times ``n``; else both are null.  ``root`` is where
    following forms ends: the word itself if it has none.
    """
    vocabulary = saved(vocabulary.select("word", "n"), "spelling")
    pairs = near_words(vocabulary)
    sides = F.array(F.struct("word", "n", "near", "near_n"),
                    F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("_less"), "near")))
    words = pairs.select(F.inline(sides)).unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("_best"))
    forms = F.when(-F.col("_best._less") >= ratio * F.col("n"), F.col("_best"))
    words = saved(words.withColumn("_best", forms).select(
        "word", F.col("_best.near").alias("form"), "n", "n_near", (-F.col("_best._less")).alias("form_n")), "spelling")
    roots = follow(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
