import random
import re

import pytest

from tests.llm.corpus import odd_texts, sentence, table
from tickforge.llm import repeated_passages as rp


def expected(texts, size):
    """Kept words of each text, with every window compared by its words."""
    seen, out = set(), []
    for text in texts:
        words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
        removed = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                removed.update(range(i, i + size))
            seen.add(window)
        out.append((len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)))
    return out


@pytest.mark.parametrize("size, bucket_bytes", [(20, 8 << 20), (20, 2_000), (31, 5_000)])
def test_kept_words_match_brute_force(spark, monkeypatch, size, bucket_bytes):
    monkeypatch.setattr(rp, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(size)
    passages = [sentence(rng, n) for n in (19, 20, 21, 33, 60, 200)]
    texts = odd_texts() if bucket_bytes > 5_000 else [t for t in odd_texts() if len(t or "") < 1000]
    for _ in range(120):
        words = sentence(rng, rng.randrange(40))
        for passage in rng.sample(passages, rng.randrange(3)):
            cut = rng.randrange(5)
            words += passage[cut:] + sentence(rng, rng.randrange(30)) + passage[:rng.randrange(len(passage))]
        texts.append(rng.choice((" ", "\n", " \t ")).join(words))
    texts += [texts[-1]] * 3 + [" ".join(["again"] * 50)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in
           rp.remove_repeated_passages(table(spark, texts).repartition(5), window=size).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, size)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = " ".join(sentence(random.Random(4), 40))
    frame = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (5, text), (6, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in rp.remove_repeated_passages(frame).collect()), key=str)
    assert got == sorted([(None, 0), (None, 0), (3, 0), (3, 0), (5, 40), (6, 0)], key=str)
    assert rp.remove_repeated_passages(frame.limit(0)).count() == 0


def test_cover_has_every_difference():
    assert {(a - b) % rp.PERIOD for a in rp.COVER for b in rp.COVER} == set(range(rp.PERIOD))
