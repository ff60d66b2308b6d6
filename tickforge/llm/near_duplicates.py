"""Group documents whose sets of word shingles are nearly equal.

1. Each text gets a MinHash signature: the smallest of its shingle hashes under many hash functions.
   Runs of minima make band keys; of each minimum only two bits of its hash are kept beside them.
2. Equal texts collapse into one row.  Texts that share a band key are candidates, and those that hang
   together through candidates form a neighbourhood.
3. Within a neighbourhood, packed bits are compared by counting equal ones, corrected for bits that
   agree by chance.  Likely pairs, and all pairs of short texts, are confirmed on the full shingle sets.  Only the links that join
   two groups leave the task, never all pairs.  A large neighbourhood is cut into blocks of bounded size
   twice, at random, which joins nearly all copies of one text.  What is left are texts that share a band
   key with another group: those outside the largest group are compared with all others, block by block.
4. Connected components of the confirmed links are the groups.

With 40 bands of 6 minima, a pair of similarity 0.8 lacks a common band with probability 5e-6.

Words are split at white space and lower-cased in the ASCII range.  A text of fewer words than a shingle
has its whole sequence as the only shingle.  Null and blank texts have none and are linked with nothing,
nor are rows without an id; their group is their own id.  Rows that repeat an id are judged each by its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import annotate, stored
from tickforge.llm.components import connected_components
from tickforge.llm.words import Words, mix, ranges, split_words, window_starts, windows

BANDS, ROWS = 40, 6
#: Estimates come from BANDS * ROWS bit pairs; this is five standard errors at a similarity of 0.8.
MARGIN = 0.155
#: Texts of up to so many shingles are compared in full without an estimate, which strays further for small sets.
SHORT = 32
BLOCK_ROWS, BLOCK_BYTES = 4_000, 24 << 20

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and the offset of each text's first one."""
    single, n = words.hashes(), words.per_text
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(offsets[-1], np.uint64)
    long = n >= size
    out[ranges(offsets[:-1][long], counts[long])] = windows(single, size)[window_starts(words.first, size)]
    for short in range(1, size):
        texts = np.flatnonzero(n == short)
        if len(texts):
            out[offsets[texts]] = windows(single, short)[words.first[texts]]
    return out, offsets


def _text_hash(words: Words, seed: int) -> np.ndarray:
    """A hash of each text's whole sequence of words."""
    weights = mix(ranges(np.zeros(len(words.per_text), np.int64), words.per_text).astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes(seed) * (weights | np.uint64(1)), dtype=np.uint64)])
    return mix(sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)


def signatures(documents: DataFrame, key: str, size: int) -> DataFrame:
    """For each document: ``n_shingles``, a 128-bit hash of its words, its band keys, and packed bits of the minima."""

    def run(texts: pa.Array) -> list:
        words = split_words(texts, lower=True)
        hashes, offsets = shingles(words, size)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(offsets[:-1], offsets[1:])], np.int64)
        filled = np.flatnonzero(np.diff(offsets))
        low = hashes.astype(np.uint32)
        minima = np.zeros((len(texts), BANDS * ROWS), np.uint32)
        for k, (factor, mask) in enumerate(zip(_FACTORS, _MASKS)):
            if len(filled):
                minima[filled, k] = np.minimum.reduceat((low ^ mask) * factor, offsets[filled])
        keys = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, row::ROWS])
        # Low bits of the minima themselves agree for the same shingles under every function; mixed ones do not.
        mixed = mix(minima.astype(np.uint64))
        planes = [np.packbits(((mixed >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=1) for bit in (0, 1)]
        planes = np.hstack([np.pad(p.astype(np.uint8), ((0, 0), (0, -p.shape[1] % 8))) for p in planes])
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))
        return [distinct, _text_hash(words, 0), _text_hash(words, 1), bands, pa.array([p.tobytes() for p in planes], pa.binary())]

    return annotate(documents, run, "n_shingles long, hash_a long, hash_b long, bands array<long>, bits binary", keys=[key])


def estimated_similarity(bits: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Similarity of the packed signatures ``bits`` to ``one``: a quarter of unequal minima agree in two bits by chance."""
    unequal = bits ^ one
    half = bits.shape[1] // 2
    differ = np.bitwise_count(unequal[:, :half] | unequal[:, half:]).sum(axis=1)
    return 1 - differ / (BANDS * ROWS) * 4 / 3


def link_block(texts: pa.Array, bits: np.ndarray, side: np.ndarray, labels: np.ndarray, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the groups of one block; returns the rows that stand for a group joined to another, and a row of the latter.

    Texts of equal ``labels`` are one group from the start.  ``side`` is 0 or 1; where both occur, only texts of
    unlike sides are compared.
    """
    hashes, offsets = shingles(split_words(texts, lower=True), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    lengths = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(lengths) - lengths
    _, numbers = np.unique(np.concatenate(sets) if sets else hashes, return_inverse=True)
    marked = np.zeros(len(numbers) + 1, bool)
    _, first, label_of = np.unique(labels, return_index=True, return_inverse=True)
    group = first[label_of]
    sides = [np.flatnonzero(side == 0), np.flatnonzero(side == 1)]
    fewer, more = sorted(sides, key=len)
    least = percent / 100 - MARGIN
    for i in fewer if len(fewer) else range(len(texts) - 1):
        others = more if len(fewer) else np.arange(i + 1, len(texts))
        others = others[group[others] != group[i]]
        likely = estimated_similarity(bits[others], bits[i]) >= least
        others = others[likely | (np.maximum(lengths[others], lengths[i]) <= SHORT)]
        if not len(others):
            continue
        own = numbers[starts[i]:starts[i] + lengths[i]]
        marked[own] = True
        elements = marked[numbers[ranges(starts[others], lengths[others])]]
        common = np.add.reduceat(elements.astype(np.int64), np.cumsum(lengths[others]) - lengths[others])
        marked[own] = False
        linked = others[100 * common >= percent * (lengths[i] + lengths[others] - common)]
        if len(linked):
            joined = np.unique(np.append(group[linked], group[i]))
            group[np.isin(group, joined)] = joined[0]
    moved = first[group[first] != first]
    return moved, group[moved]


def _confirmed_links(blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all texts of one group, from rows ``part, left, right, side, label, id, bits, text``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
        texts = table.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        moved, to = link_block(texts, bits, table.column("side").to_numpy(), table.column("label").to_numpy(), size, percent)
        return pa.table({"a": ids[moved], "b": ids[to]})

    return blocks.groupBy("part", "left", "right").applyInArrow(run, "a long, b long")


def _blocks(rows: Column) -> Column:
    """How many blocks the texts for which ``rows`` is true need, at least one."""
    size = F.sum(F.when(rows, F.octet_length("text")).otherwise(0))
    return F.greatest(F.ceil(F.greatest(F.count_if(rows) / BLOCK_ROWS, size / BLOCK_BYTES)), F.lit(1)).cast("int")


def _random_blocks(members: DataFrame, sized: DataFrame) -> DataFrame:
    """Every text in one block of its neighbourhood, or, where there are several, in one of each of two random cuts."""
    cuts = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (members.join(sized, "component").withColumn("left", F.explode(cuts))
            .select(F.col("component").alias("part"), "left", F.pmod(F.xxhash64("id", "left"), "blocks").cast("int").alias("right"),
                    F.lit(0).alias("side"), F.col("id").alias("label"), "id", "bits", "text"))


def _open_blocks(members: DataFrame, sized: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of blocks that hold all candidates which lie in different groups of ``known``.

    Texts of the largest group of a neighbourhood meet only those of other groups, which are few among copies.
    """
    labels = known.select(F.col("node").alias("id"), F.col("component").alias("label"))
    members = (members.join(sized.where("blocks > 1").select("component"), "component").join(labels, "id", "left")
               .withColumn("label", F.coalesce("label", "id")))
    keyed = members.select("id", "label", F.explode("bands").alias("band"))
    mixed = keyed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    unsettled = keyed.join(mixed, "band", "left_semi").select("id").distinct()
    rows = stored(members.drop("bands").join(unsettled, "id", "left_semi"), "open_neighbourhoods")

    largest = (rows.groupBy("component", "label").agg(F.count("*").alias("n"))
               .groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("largest")))
    rows = rows.join(largest, "component").withColumn("main", F.col("label") == F.col("largest"))
    counts = rows.groupBy("component").agg(_blocks(F.col("main")).alias("mains"), _blocks(~F.col("main")).alias("rests"))
    # Blocks of the largest group have negative numbers and are not paired with each other.
    hashed, block, other = F.xxhash64("id"), F.col("block"), F.col("other")
    return (rows.join(counts, "component")
            .withColumn("block", F.when(F.col("main"), -1 - F.pmod(hashed, "mains")).otherwise(F.pmod(hashed, "rests")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.when(F.col("main"), 0).otherwise(-F.col("mains")), F.col("rests") - 1)))
            .select(F.col("component").alias("part"), F.least(block, other).alias("left"), F.greatest(block, other).alias("right"),
                    (block > other).cast("int").alias("side"), "label", "id", "bits", "text"))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each document: ``n_shingles`` and ``component_id``, the smallest id linked to it, itself included.

    Two documents are linked if they share at least ``percent`` of the distinct shingles that either has.
    """
    documents = documents.select(F.col(key).alias("id"), F.col("text").cast("string").alias("text"))
    signed = stored(signatures(documents, "id", shingle), "signatures")
    distinct = (signed.where("n_shingles > 0 and id is not null").groupBy("hash_a", "hash_b")
                .agg(F.min(F.struct("id", "bands", "bits")).alias("first")).select("hash_a", "hash_b", "first.*"))
    distinct = stored(distinct, "distinct_texts")

    keyed = distinct.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    near = connected_components(keyed.join(shared.select("band", "low"), "band").where("id > low")
                                .select(F.col("id").alias("a"), F.col("low").alias("b")))

    # The list of candidates grows with the corpus, so the texts are joined to it by a shuffle at any size.
    members = (documents.join(near.hint("merge"), documents.id == near.node).drop("node")
               .join(distinct.select("id", "bits", "bands"), "id"))
    members = stored(members, "neighbourhoods")
    sized = members.groupBy("component").agg(_blocks(F.lit(True)).alias("blocks"))
    known = connected_components(_confirmed_links(_random_blocks(members, sized), shingle, percent))
    rest = _confirmed_links(_open_blocks(members, sized, known), shingle, percent)
    groups = connected_components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))

    by_text = distinct.select("hash_a", "hash_b", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "hash_a", "hash_b", F.coalesce("component", "id").alias("component"))
    alone = (F.col("n_shingles") == 0) | F.col("id").isNull()
    return (signed.select("id", "n_shingles", "hash_a", "hash_b").join(by_text, ["hash_a", "hash_b"], "left")
            .select(F.col("id").alias(key), "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component_id")))


def remove_near_duplicates(documents: DataFrame, key: str = "doc_id", *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``documents``, with all their columns, without those that are near a document of smaller id."""
    groups = near_duplicate_groups(documents, key, shingle=shingle, percent=percent)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return documents.join(dropped, key, "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles; the smallest id of each group stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
