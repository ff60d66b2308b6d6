"""Find benchmark passages in training documents and remove them.

Benchmark texts are cut into windows of consecutive words, and the windows' hashes are broadcast.  One
scan of the documents looks up every window of theirs; each hit is compared word by word, so no result
rests on a hash.  A benchmark too large to broadcast at once is taken in parts, one scan for each, so
memory on the executors is bounded whatever its size.

Words are lower-cased runs of letters, digits and characters beyond ASCII.  Null and empty texts have no
words and are never hit.  Items without an id mark words as hit but are not listed.  Repeated items count
once, repeated documents each get their own row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import annotate, filter_rows, stored
from tickforge.llm.words import NOT_ALPHANUMERIC, Words, covered, split_words, window_starts, windows

WINDOW = 10
#: Benchmark text broadcast at once.
PART_BYTES = 32 << 20


@dataclass
class BenchmarkIndex:
    """Hashed word windows of benchmark items: sorted hashes of each window length, and what they stand for."""

    hashes: dict[int, np.ndarray]
    meaning: dict[int, list[tuple[bytes, tuple[str, ...]]]]  # the words, and the items that hold them

    @classmethod
    def build(cls, items: list[tuple[str | None, str | None]], window: int) -> BenchmarkIndex:
        words = split_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        found: dict[int, dict[bytes, set[str]]] = {}
        for number, (item, _) in enumerate(items):
            first, last = words.first[number], words.first[number + 1]
            size = min(window, last - first)
            for i in range(first, last - size + 1 if size else first):
                holders = found.setdefault(int(size), {}).setdefault(words.join(i, size), set())
                holders.update([item] if item is not None else [])
        index = cls({}, {})
        for size, meaning in found.items():
            hashes = windows(split_words(pa.array([b" ".join(meaning)], pa.binary()).cast(pa.string()),
                                         NOT_ALPHANUMERIC).hashes(), size)[::size]
            order = np.argsort(hashes)
            texts = list(meaning.items())
            index.hashes[size] = hashes[order]
            index.meaning[size] = [(texts[i][0], tuple(sorted(texts[i][1]))) for i in order]
        return index

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Whether each word lies in a benchmark window, and the items found in each text."""
        hit = np.zeros(words.first[-1], bool)
        items: list[set[str]] = [set() for _ in words.per_text]
        single = words.hashes()
        text_of = words.text_of
        for size, known in self.hashes.items():
            starts = window_starts(words.first, size)
            if not len(starts):
                continue
            hashes = windows(single, size)[starts]
            likely = np.zeros(1 << 16, bool)  # rules out most windows at the price of one look-up
            likely[known >> np.uint64(48)] = True
            near = np.flatnonzero(likely[hashes >> np.uint64(48)])
            at = np.searchsorted(known, hashes[near])
            same = known[np.minimum(at, len(known) - 1)] == hashes[near]
            confirmed = []
            for start, k in zip(starts[near[same]], at[same]):
                text, holders = self.meaning[size][k]
                if words.join(start, size) == text:
                    confirmed.append(start)
                    items[text_of[start]].update(holders)
            hit |= covered(np.array(confirmed, np.int64), size, len(hit))
        return hit, items


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """Cut a benchmark into parts of about ``part_bytes`` of text."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + int(total) // part_bytes
    return [benchmark.where(F.pmod(F.xxhash64("text"), F.lit(count)) == part) for part in range(count)]


def load_index(benchmark: DataFrame, window: int = WINDOW) -> BenchmarkIndex:
    """Bring one part of a benchmark to the driver and index it."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).collect()
    return BenchmarkIndex.build([tuple(row) for row in rows], window)


def find_hits(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", *,
              window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """For each document: ``n_words``, the hit word ranges ``spans`` (start, end), and the ``items`` found."""

    def scan(index: BenchmarkIndex) -> Callable[[pa.Array], list]:
        def run(texts: pa.Array) -> list:
            words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
            hit, items = index.find(words)
            spans = []
            for a, b in zip(words.first[:-1], words.first[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
                spans.append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
            return [words.per_text.astype(np.int64), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

        return run

    schema = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    parts = benchmark_parts(benchmark, part_bytes)
    if len(parts) == 1:
        return annotate(documents, scan(load_index(parts[0], window)), schema, keys=[key])
    # A row number ties the scans together, as ids may repeat.
    numbered = stored(documents.select(key, "text").withColumn("row", F.monotonically_increasing_id()), "benchmark_scan")
    found = None
    for part in parts:
        one = stored(annotate(numbered, scan(load_index(part, window)), schema, keys=["row", key]), "benchmark_scan")
        found = one if found is None else found.unionByName(one)
    # At most one row for each part and document meets here.
    merged = found.groupBy("row", key).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = F.aggregate("spans", F.expr("cast(array() as array<struct<start: long, end: long>>)"), _join_span)
    return merged.select(key, "n_words", joined.alias("spans"), "items")


def _join_span(spans, span):
    """Append a span to sorted disjoint ones, or widen the last of them."""
    last = F.element_at(spans, -1)
    wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    apart = (F.size(spans) == 0) | (F.try_element_at(spans, F.lit(-1))["end"] < span["start"])
    return F.when(apart, F.concat(spans, F.array(span))).otherwise(
        F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(wider)))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, *, window: int = WINDOW,
                        part_bytes: int = PART_BYTES) -> DataFrame:
    """``documents``, with all their columns, without those that hold a benchmark window."""
    def clean(index: BenchmarkIndex) -> Callable[[pa.Array], np.ndarray]:
        def run(texts: pa.Array) -> np.ndarray:
            words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
            hit, _ = index.find(words)
            return np.array([not hit[a:b].any() for a, b in zip(words.first[:-1], words.first[1:])], bool)

        return run

    parts = benchmark_parts(benchmark, part_bytes)
    for part in parts:
        documents = filter_rows(documents, clean(load_index(part, window)))
        if len(parts) > 1:
            documents = stored(documents, "decontaminated")
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of 10 words from the benchmark, how many words, and of how many items."""
    hits = find_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
