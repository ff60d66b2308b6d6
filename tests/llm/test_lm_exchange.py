import collections
import random

import numpy as np

from tests.llm.corpus import odd_texts, sentence, table
from tickforge.llm import lm_scoring


def test_scores_do_not_depend_on_the_levels_of_the_exchange(spark, monkeypatch):
    rng = random.Random(5)
    texts = [*odd_texts(), *(" ".join(sentence(rng, 30)) for _ in range(300))]
    frame, trusted = table(spark, texts), spark.range(50, 150).toDF("doc_id")

    def scores():
        return lm_scoring.cross_entropy_difference(frame, trusted).orderBy("doc_id").collect()

    assert lm_scoring.Exchange.between(lm_scoring.LEAST_BLOCKS).levels == 1
    expected = scores()
    monkeypatch.setattr(lm_scoring, "DIGIT_BITS", 2)
    assert lm_scoring.Exchange.between(lm_scoring.LEAST_BLOCKS).levels == 3
    assert scores() == expected


def test_rows_sent_by_a_block_are_bounded():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 200_000, np.uint64) * np.uint64(2))
    for blocks in (1, 64, 5_000, 125_000, 12_500_000):
        exchange = lm_scoring.Exchange.between(blocks)
        assert 1 << exchange.width * exchange.levels >= blocks
        for level in range(1, exchange.levels + 1):
            assert exchange.packs(blocks - 1, level, hashes, [hashes.astype(np.int64)] * 2).num_rows <= 128


def test_receivers_get_their_share_at_every_level():
    exchange = lm_scoring.Exchange.between(5_000)
    senders = collections.Counter()
    hashes = np.arange(1 << 6, dtype=np.uint64) << np.uint64(58)
    for block in range(5_000):
        senders.update(exchange.packs(block, 1, hashes, [hashes.astype(np.int64)] * 2).column("receiver").to_pylist())
    assert max(senders.values()) <= 1 << exchange.width
