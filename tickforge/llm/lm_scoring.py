"""Score documents by how much better a target language model predicts them than a background model.

Both are bigram models over words.  The target model is counted over all trusted documents, the background
model over every document of the corpus, then scaled to as many words as the target has, so that smoothing
weighs alike in both.  A word that the target lacks keeps a part of its background probability.  A trusted
document is scored without its own share in the target, so it has no lead over others of its kind.

Words and pairs are counted exactly, each under its own 64-bit hash.  Documents are dealt to blocks of bounded
size, and each block lists its distinct words and pairs once, with their counts.  The counts of all blocks are added up
by hash and the sums sent back.  So no task holds the whole model, and a common pair costs one number for each block.

Blocks do not send to every range of hashes directly, as the number of messages would grow with the square of the
corpus.  They exchange in levels: blocks and ranges are numbered with as many digits as there are levels, and each
level trades one digit of the block for one of the range, adding up what meets.  A sender has at most 128 receivers,
whatever the size of the corpus, and no receiver gets much more than a block's worth.

A document's losses are mean negative log probabilities of its words (in nats), and its score is background
loss minus target loss: the higher, the more it reads like the target.  Texts without words score 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.batches import stored
from tickforge.llm.words import split_words, sum_by_text, windows

#: Text in a block, and the fewest blocks, which spread a small corpus over many tasks.
BLOCK_BYTES, LEAST_BLOCKS = 8 << 20, 64
#: Blocks that a task works through, one after another, once there are more than LEAST_BLOCKS times as many.
BLOCKS_PER_TASK = 16
#: The most bits in a digit of the exchange: a sender has up to two to this power receivers.
DIGIT_BITS = 7
#: Weight of the single-word distribution against the counts of a pair.
SMOOTHING = 20.0
#: Share of the background in the target's single-word distribution.
BACKGROUND_SHARE = 0.1


@dataclass
class Entries:
    """Distinct words and pairs of some texts as sorted hashes, and the place there of each running word.

    The first entry, 0, is the empty history, which occurs once for each word.  It comes before the first word of a
    text, whose pair is the word alone.
    """

    hashes: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    first: np.ndarray  # number of each text's first word, and the number of all words

    @classmethod
    def of(cls, texts: pa.Array) -> Entries:
        words = split_words(texts, lower=True)
        single = words.hashes()
        starts = words.first[:-1][words.per_text > 0]
        pairs = np.concatenate([single[:1], windows(single, 2)])
        pairs[starts] = single[starts]
        hashes, places = np.unique(np.concatenate([np.zeros(1, np.uint64), single, pairs]), return_inverse=True)
        word, pair = places[1:len(single) + 1], places[len(single) + 1:]
        before = np.concatenate([[0], word[:-1]])[:len(word)]
        before[starts] = 0
        return cls(hashes, word, pair, before, words.first)

    def of_words(self, chosen: np.ndarray) -> np.ndarray:
        """For each word of ``chosen`` texts its flag."""
        return np.repeat(chosen, np.diff(self.first))

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each entry occurs in ``chosen`` texts (a flag for each text)."""
        words = self.of_words(chosen)
        places = np.concatenate([self.word[words], self.pair[words & (self.before > 0)]])
        counts = np.bincount(places, minlength=len(self.hashes))
        counts[0] = words.sum()
        return counts

    def own_counts(self, chosen: np.ndarray) -> list[np.ndarray]:
        """For each word's ``word``, ``pair``, ``before`` and the empty history: its count in the word's own text, if chosen."""
        words = np.flatnonzero(self.of_words(chosen))
        out = [np.zeros(len(self.word), np.int64) for _ in range(4)]
        if len(words):
            lengths = np.diff(self.first)
            text = np.repeat(np.arange(len(lengths)), lengths)[words] * len(self.hashes)
            followed = self.before[words] > 0
            known, counts = np.unique(np.concatenate([text + self.word[words], (text + self.pair[words])[followed]]), return_counts=True)
            out[3][words] = np.repeat(lengths, lengths)[words]
            for values, places in zip(out, (self.word, self.pair, self.before)):
                at = np.minimum(np.searchsorted(known, text + places[words]), len(known) - 1)
                values[words] = np.where(places[words] > 0, counts[at], out[3][words])
        return out


def losses(entries: Entries, trusted: np.ndarray, corpus: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Negative log probability of each word under the target and the background, from the counts of all entries in both."""
    own_word, own_pair, own_before, own_words = entries.own_counts(trusted)
    size = target[0] - own_words
    scale = size / max(1, corpus[0])
    single = corpus[entries.word] / max(1, corpus[0])
    background = (corpus[entries.pair] * scale + SMOOTHING * single) / (corpus[entries.before] * scale + SMOOTHING)
    found = (target[entries.word] - own_word) / np.maximum(size, 1)
    single = np.where(size > 0, (1 - BACKGROUND_SHARE) * found + BACKGROUND_SHARE * single, single)
    predicted = (target[entries.pair] - own_pair + SMOOTHING * single) / (target[entries.before] - own_before + SMOOTHING)
    return -np.log(predicted), -np.log(background)


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between ``cuts``, each compressed: most counts are small."""
    return pa.array([zlib.compress(values[a:b].tobytes(), 1) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(zlib.decompress(part) for part in column.to_pylist()), np.int64)


COUNTS = ("corpus", "target")
PACKS = "sender long, receiver long, hashes binary, corpus binary, target binary"
SUMS = "sender long, receiver long, corpus binary, target binary"


@dataclass(frozen=True)
class Exchange:
    """Adds up counts by hash over many blocks, in ``levels`` that each trade a digit of ``width`` bits."""

    levels: int
    width: int
    tasks: int

    @classmethod
    def between(cls, blocks: int) -> Exchange:
        bits = max(1, (blocks - 1).bit_length())
        levels = -(-bits // DIGIT_BITS)
        return cls(levels, -(-bits // levels), max(LEAST_BLOCKS, blocks // BLOCKS_PER_TASK))

    def packs(self, sender: int, level: int, hashes: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
        """What a sender passes on at a level: sorted hashes and their counts, one row for each receiver."""
        digits = (hashes >> np.uint64(64 - self.width * level)).astype(np.int64) & ((1 << self.width) - 1)
        found, first = np.unique(digits, return_index=True)
        cuts = np.append(first, len(hashes))
        place = self.width * (self.levels - level)
        receivers = (sender & ~(((1 << self.width) - 1) << place)) | (found << place)
        return pa.table({"sender": np.full(len(found), sender), "receiver": receivers,
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                         **{name: _packed(values, cuts) for name, values in zip(COUNTS, counts)}})

    def sums(self, packs: DataFrame) -> DataFrame:
        """For each pack of the first level the counts of its hashes over all blocks."""
        def passing_on(level: int) -> Callable[[pa.Table], pa.Table]:
            def pass_on(table: pa.Table) -> pa.Table:
                known, places, _ = _met(table)
                return self.packs(table.column("receiver")[0].as_py(), level, known, _added(table, known, places))

            return pass_on

        sent = [packs]
        for level in range(2, self.levels + 1):
            sent[-1] = stored(sent[-1], "word_counts").repartition(self.tasks, "receiver")  # read again on the way back
            sent.append(sent[-1].groupBy("receiver").applyInArrow(passing_on(level), PACKS))
        sent[-1] = sent[-1].repartition(self.tasks, "receiver")

        def add(table: pa.Table) -> pa.Table:
            known, places, cuts = _met(table)
            return _answers(table, places, cuts, _added(table, known, places))

        def answer(table: pa.Table, sums: pa.Table) -> pa.Table:
            _, places, cuts = _met(table)
            sums = sums.sort_by("receiver")
            return _answers(table, places, cuts, [_unpacked(sums.column(name)) for name in COUNTS])

        sums = sent.pop().groupBy("receiver").applyInArrow(add, SUMS)
        while sent:
            sums = sent.pop().groupBy("receiver").cogroup(sums.repartition(self.tasks, "sender").groupBy("sender")).applyInArrow(answer, SUMS)
        return sums.repartition(self.tasks, "sender")


def _met(packs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of the packs that met at a receiver, the place there of each one sent, and where packs begin."""
    hashes = packs.column("hashes").to_pylist()
    known, places = np.unique(np.frombuffer(b"".join(hashes), np.uint64), return_inverse=True)
    return known, places, np.cumsum([0, *(len(h) // 8 for h in hashes)])


def _added(packs: pa.Table, known: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    return [np.bincount(places, _unpacked(packs.column(name)), len(known)).astype(np.int64) for name in COUNTS]


def _answers(packs: pa.Table, places: np.ndarray, cuts: np.ndarray, totals: list[np.ndarray]) -> pa.Table:
    return pa.table({"sender": packs.column("sender"), "receiver": packs.column("receiver"),
                     **{name: _packed(total[places], cuts) for name, total in zip(COUNTS, totals)}})


def _documents(table: pa.Table, key: str) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Ids and texts of a block's documents, and whether each is trusted; rows that only name a trusted id are left out."""
    named = table.column("_trusted")
    good, table = table.filter(named).column(key), table.filter(pc.invert(named)).combine_chunks()
    ids, texts = (column.chunk(0) if column.num_chunks else pa.array([], column.type) for column in (table.column(key), table.column("_text")))
    return ids, texts, pc.is_in(ids, good.drop_null()).to_numpy(zero_copy_only=False)


def cross_entropy_difference(documents: DataFrame, trusted: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each document ``n_words``, its mean ``target_loss`` and ``background_loss``, and their difference ``score``.

    ``trusted`` holds the ids of the documents that make up the target, in its column ``key``.
    """
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // BLOCK_BYTES))
    exchange = Exchange.between(blocks)
    # Trusted ids travel as rows of their own to the block of their document, so texts are sent only once.
    rows = documents.select(key, F.col("text").cast("string").alias("_text"), F.lit(False).alias("_trusted")).unionByName(
        trusted.where(F.col(key).isNotNull()).select(F.col(key).cast(documents.schema[key].dataType), F.lit(None).cast("string").alias("_text"),
                                                     F.lit(True).alias("_trusted")))
    spread = F.xxhash64(key, F.when(F.col(key).isNull(), F.col("_text")))
    dealt = rows.select(F.pmod(spread, F.lit(blocks)).alias("_block"), key, "_text", "_trusted").repartition(exchange.tasks, "_block")

    def count(table: pa.Table) -> pa.Table:
        _, texts, chosen = _documents(table, key)
        entries = Entries.of(texts)
        return exchange.packs(table.column("_block")[0].as_py(), 1, entries.hashes, [entries.counts(np.ones(len(texts), bool)), entries.counts(chosen)])

    def score(table: pa.Table, sums: pa.Table) -> pa.Table:
        ids, texts, chosen = _documents(table, key)
        entries, sums = Entries.of(texts), sums.sort_by("receiver")
        n = np.diff(entries.first)
        both = losses(entries, chosen, _unpacked(sums.column("corpus")), _unpacked(sums.column("target")))
        target, background = (sum_by_text(loss, entries.first) / np.maximum(n, 1) for loss in both)
        return pa.table({key: ids, "n_words": n.astype(np.int64), "target_loss": target, "background_loss": background,
                         "score": background - target})

    summed = exchange.sums(dealt.groupBy("_block").applyInArrow(count, PACKS))
    fields = T._parse_datatype_string("n_words long, target_loss double, background_loss double, score double").fields
    return dealt.groupBy("_block").cogroup(summed.groupBy("sender")).applyInArrow(score, T.StructType([documents.schema[key], *fields]))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like documents labelled good and harmless than like the corpus."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0")
    return cross_entropy_difference(spark.read.parquet(f"{folder}/documents.parquet"), good)
