"""Held-out accuracy and exact statistics of the models that score documents."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import odd_texts, sentence, table
from tickforge.llm import language_id, lm_scoring, quality_classifier, quality_rules, samples
from tickforge.llm.samples import texts_of


def noisy(rng, n):
    return " ".join(w.upper() + rng.choice(("!!", "###", "$$$")) for w in sentence(rng, n))


def test_languages_held_out(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language_id.document_languages(spark, sf001).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and len(held_out) > 100
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows) and np.mean([r.accepted for r in rows]) > 0.97


def test_rare_languages_are_learned_from_a_large_table(spark):
    rare = {f"r{k}": f"{chr(0x3b1 + k) * 3} {chr(0x3b2 + k) * 2}" for k in range(10)}
    rows = [(i, f"common words {i % 7 * 'a'}", "common") for i in range(12_000)] + [(20_000 + i, t, x) for i, (x, t) in enumerate(rare.items())]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([*rare.values(), "common words"])[0] == [*rare, "common"]


def test_languages_of_odd_texts(spark):
    model = language_id.LanguageModels.train(["the cat and the dog"] * 3 + ["le chat et le chien"] * 3, ["en"] * 3 + ["fr"] * 3)
    texts = [*odd_texts(), "12 34 !!", "THE DOG"]
    got = [r.lang_pred for r in language_id.identify_languages(table(spark, texts), model).orderBy("doc_id").collect()]
    assert [g == "und" for g in got] == [not any(c.isalpha() for c in t or "") for t in texts] and got[-1] == "en"
    losses, _ = model.cross_entropy(["the cat"])
    assert losses[0, 0] < losses[0, 1]
    assert {r.lang_pred for r in language_id.identify_languages(table(spark, texts), None).collect()} == {"und"}
    assert language_id.fit(table(spark, [None])) is None


def test_probabilities_sum_to_one():
    text = "abracadabra cabal"
    model = language_id.LanguageModels.train([text], ["xx"])
    alphabet = sorted(set(text)) + ["q"]  # one place for all unseen characters

    def total(words):
        """Loss of all characters of a text and of the space that ends it."""
        return model.cross_entropy([words])[0][0, 0] * (len(words) + 1)

    # A text's probability is that of its characters, so those of all texts of one length, ended, sum to
    # the chance that a space comes next; over two lengths they can't exceed what the first letters leave.
    one = sum(np.exp(-total(c)) for c in alphabet if c != " ")
    two = sum(np.exp(-total(c + d)) for c in alphabet for d in alphabet if " " not in (c, d))
    empty = np.exp(-total(""))
    assert 0 < one and 0 < two and empty + one + two <= 1 + 1e-6


def test_quality_held_out(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = quality_classifier.quality_scores(spark, sf001).collect()
    held_out = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(held_out) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in held_out]) > 0.93
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_network_sees_all_of_a_text_and_takes_odd_ones(spark):
    rng = random.Random(1)
    texts = [" ".join(sentence(rng, 60)) for _ in range(60)] + [noisy(rng, 60) for _ in range(60)]
    net = quality_classifier.train(texts, [1] * 60 + [0] * 60)
    long = " ".join(sentence(rng, 4000))
    clean, spoilt = net.score(pa.array([long, long + " " + noisy(rng, 3000)]))
    assert clean > 0.5 > spoilt
    # Scores don't depend on what else is in the batch.
    odd = odd_texts()
    alone = [net.score(pa.array([t], pa.string()))[0] for t in odd]
    assert np.allclose(net.score(pa.array(odd, pa.string())), alone, atol=1e-4)
    assert quality_classifier.remove_low_quality(table(spark, texts), net).count() == 60
    assert set(quality_classifier.train([], []).score(pa.array(["a", None]))) == {0.5}


def statistics(text):
    """Word statistics of a text, counted one by one."""
    split = lambda s: [w for w in re.split("[\x20\x09-\x0D]+", s) if w]
    words = split(text or "")
    windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if split(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_rule_statistics_match_brute_force(spark):
    rng = random.Random(2)
    texts = odd_texts() + [noisy(rng, 70), "a b\n" * 40, "\n".join([" ".join(sentence(rng, 8))] * 3 + ["\x0b", " a", "a"])]
    texts += [" ".join(sentence(rng, rng.randrange(200))) for _ in range(40)]
    trusted = table(spark, texts).where(f"doc_id >= {len(texts) - 40}")
    model = quality_rules.fit(table(spark, texts), trusted)
    for r in quality_rules.quality_verdicts(table(spark, texts), model).collect():
        n, *_, repeated = expected = statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.kept and r.base_failed)
        assert r.doc_id != len(odd_texts()) or not r.kept
    assert quality_rules.quality_verdicts(table(spark, []), quality_rules.fit(table(spark, []), table(spark, []))).count() == 0


def test_every_trusted_text_counts_for_the_threshold(spark):
    rng = random.Random(7)
    texts = [" ".join(sentence(rng, rng.randint(1, 9))) for _ in range(6_000)] + [noisy(rng, 9) for _ in range(500)]
    documents = table(spark, texts)
    trusted = texts_of(documents, spark.range(6_000).toDF("doc_id").unionByName(spark.range(10).toDF("doc_id")))
    model = quality_rules.fit(documents, trusted)
    cells = [quality_rules.gram_cells(pa.array(some))[0] for some in (texts[:6_000], texts)]
    target, raw = (np.bincount(c, minlength=quality_rules.CELLS) + 0.5 for c in cells)
    assert np.allclose(model.ratio, np.log(target / target.sum()) - np.log(raw / raw.sum()))
    assert model.least == pytest.approx(np.quantile(model.score(pa.array(texts[:6_000])), quality_rules.TOLERANCE), abs=2e-5)


def test_samples_hold_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(samples, "SAMPLE_BYTES", 400_000)
    texts = ["a" * 300_000, *["b" * 90_000] * 3, *["c"] * 50]
    got, _ = samples.sample_texts(table(spark, texts), "lang", 40)
    assert set(got) <= set(texts) and sum(map(len, got)) <= 400_000 and len(got) <= 40
    got, _, ranks = samples.sample_each(table(spark, texts), "lang", 40, 5)
    assert set(got) <= set(texts) and sorted(ranks) == list(range(1, len(got) + 1))


def test_language_model_losses(spark):
    rng = random.Random(3)
    good = [" ".join(sentence(rng, 50)) for _ in range(30)]
    texts = [*odd_texts(), *good, *(noisy(rng, 50) for _ in range(60))]
    trusted = spark.range(len(odd_texts()), len(odd_texts()) + 30).toDF("doc_id")
    rows = lm_scoring.cross_entropy_difference(table(spark, texts), trusted).orderBy("doc_id").collect()
    scores = [r.score for r in rows]
    assert all(r.score == pytest.approx(r.background_loss - r.target_loss) for r in rows)
    assert min(scores[len(odd_texts()):-60]) > max(scores[-60:])
    assert [r.score for r in rows if not r.n_words] == [0, 0, 0, 0]
    assert lm_scoring.cross_entropy_difference(table(spark, []), trusted).count() == 0
    assert {r.score for r in lm_scoring.cross_entropy_difference(table(spark, texts), trusted.limit(0)).collect()} == {0}


def test_language_models_sum_to_one():
    entries = lm_scoring.Entries.of(pa.array(["a b", "a c", "a a", "b a", "c a"]))
    every, target = np.ones(5, bool), np.array([True, True, False, True, False])
    both = lm_scoring.losses(entries, ~every, entries.counts(every), entries.counts(target))
    for loss in both:  # first words of the texts are a, a, a, b, c
        assert np.exp(-loss[[0, 6, 8]]).sum() == pytest.approx(1)


def test_language_models_count_every_trusted_text_and_pair(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(rng.randint(1, 9))) for _ in range(9_000)]
    counts = [collections.Counter(), collections.Counter()]
    for i, text in enumerate(texts):
        words = text.split()
        for count in counts[:2 if i < 7_000 else 1]:
            count.update([*words, *zip(words, words[1:])])
            count[None] += len(words)
    corpus, target = counts

    def brute(words):
        sums = [0.0, 0.0]
        for before, word in zip([None, *words], words):
            pair, scale = (before, word) if before else word, target[None] / corpus[None]
            single = corpus[word] / corpus[None]
            mixed = 0.9 * target[word] / target[None] + 0.1 * single
            sums[0] -= np.log((target[pair] + 20 * mixed) / (target[before] + 20))
            sums[1] -= np.log((corpus[pair] * scale + 20 * single) / (corpus[before] * scale + 20))
        return [s / len(words) for s in sums]

    frame = table(spark, texts)
    rows = lm_scoring.cross_entropy_difference(frame, frame.where("doc_id < 7000")).where("doc_id >= 7000").collect()
    assert len(rows) == 2_000
    assert np.allclose([[r.target_loss, r.background_loss] for r in rows], [brute(texts[r.doc_id].split()) for r in rows])
