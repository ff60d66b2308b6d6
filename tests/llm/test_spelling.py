"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import odd_texts, table
from tickforge.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[first + (len(a) == len(b)):] == b[first + 1:]


def all_pairs(counts: dict[str, int], ratio: int) -> set[tuple]:
    form = {}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    counts = {}
    for stem in ["".join(rng.choice("abnéü") for _ in range(rng.randint(6, 9))) for _ in range(60)]:
        word, n = stem, 9_000_000
        while n >= 5 and len(word) >= 6:
            counts.setdefault(word, n + rng.randrange(2))
            place, letter = rng.randrange(len(word)), rng.choice("abnéüz")
            word = word[:place] + rng.choice(["", letter, letter + word[place]]) + word[place + 1:]
            n //= rng.choice([1, 5, 6, 30])
    counts |= {"aaaaaa": 7, "aaaaaaa": 35, "aaaaaaaa": 175, "mmmmmm": 9, "aaaaay": 7}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    out = {tuple(r) for r in spelling_variants(vocabulary).collect()}
    assert out == all_pairs(counts, 5)
    assert sum(w != root != form for w, form, root, *_ in out) > 5  # longer chains


def test_word_counts(spark):
    texts = [*odd_texts(), *["Straße STRASSE straße; naïveté×÷naïveté 'abcdef'ghijkl"] * 3, "ABCDEFÉ abcdefÉ"]
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) if len(w) >= 6)
    out = {r.word: r.n for r in count_words(table(spark, texts), min_count=2).collect()}
    assert out == {w: n for w, n in expected.items() if n >= 2}
    assert {"straße", "strasse", "naïveté×÷naïveté", "abcdefÉ"} <= set(out)


def test_no_words(spark):
    empty = count_words(table(spark, [None, "", "a b c"]))
    assert spelling_variants(empty).collect() == []
