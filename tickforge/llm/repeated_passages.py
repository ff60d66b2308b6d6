"""Remove passages that an earlier document, or the same one, already has.

A passage is a window of consecutive words.  Comparing every window of a corpus would move several times
its size, so short anchors are compared first, and only at word positions whose remainder by PERIOD is in
COVER.  The differences between members of COVER give every remainder, so however two copies of a window
are shifted, both have an anchor at the same offset.  In three steps:

1. Find the anchors that occur more than once.
2. Extend: hash the full windows around them, and find those that occur earlier.
3. Remove every word that such a window covers.

Texts, anchors and windows are sent in packs, one for each task and bucket, and the number of buckets
follows the size of the corpus.  Before anything is sent, a task settles what repeats within its own
share, so a passage found everywhere sends one hash from each task, not one from each document.

Words are split at white space and compared unchanged, by 64-bit hashes.  Earlier means a smaller id, or
the same id and an earlier start.  Null and blank texts have no words.  Rows without an id stay whole and
remove nothing.  Rows that repeat an id count as versions of one document: a window at the same place is
not earlier, and a place removed in one of them is removed in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import slices
from tickforge.llm.words import covered, mix, ranges, split_words, text_bytes, window_starts, windows

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Text that one bucket holds on average, and that a task packs at once.
BUCKET_BYTES, PACK_BYTES = 4 << 20, 4 << 20

PLACES = "bucket long, hashes binary, ids binary, places binary"
TEXTS = "bucket long, rows binary, ids binary, sizes binary, texts binary"


def pack(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that occurs, with its values of every column as bytes."""
    order = np.argsort(buckets, kind="stable")
    keys, first = np.unique(buckets[order], return_index=True)
    bounds = np.append(first, len(buckets))
    packed = [pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer((bounds * column.itemsize).astype(np.int32)),
                                                            pa.py_buffer(np.ascontiguousarray(column[order]))]) for column in columns]
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *packed], names=["bucket", "hashes", "ids", "places"])


def unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def repeats(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the entries whose hash occurs more than once, and of the earliest entry of every hash.

    With ``later``, entries at the place of the earliest one are not among the former.
    """
    order = np.lexsort((places, ids, hashes))
    sorted_hashes = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    earliest = order[new]
    if later:
        of = earliest[np.cumsum(new) - 1]
        return order[(ids[order] != ids[of]) | (places[order] != places[of])], earliest
    again = ~new
    again[:-1] |= ~new[1:]
    return order[again], earliest


def settle(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, later: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packs of places to look up elsewhere, by hash, and of places already known to repeat, by document."""
    if not len(hashes):
        return
    known, earliest = repeats(hashes, ids, places, later)
    yield pack(hashes[earliest] % np.uint64(buckets), hashes[earliest], ids[earliest], places[earliest])
    if len(known):
        yield pack(bucket_of(ids[known], buckets) + buckets, np.zeros(len(known), np.uint64), ids[known], places[known])


def bucket_of(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64) + np.uint64(1)) % np.uint64(buckets)).astype(np.int64)


def _anchors(documents: DataFrame, window: int, buckets: int) -> DataFrame:
    size = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", PACK_BYTES):
            words = split_words(part.column("text"))
            starts = window_starts(words.first, size)
            text_of = words.text_of[starts]
            places = starts - words.first[text_of]
            chosen = np.isin(np.arange(PERIOD), COVER)[places % PERIOD] & (words.per_text[text_of] >= window)
            ids = part.column("id").to_numpy()
            yield from settle(windows(words.hashes(), size)[starts[chosen]], ids[text_of[chosen]], places[chosen].astype(np.int32), False, buckets)

    return documents.where("id is not null").mapInArrow(run, PLACES)


def _repeated(packs: DataFrame, later: bool, buckets: int) -> DataFrame:
    """Gather packs by hash; returns the repeated places, packed by document."""

    def run(table: pa.Table) -> pa.Table:
        ids, places = unpack(table, "ids", np.int64), unpack(table, "places", np.int32)
        if table.column("bucket")[0].as_py() < buckets:
            found, _ = repeats(unpack(table, "hashes", np.uint64), ids, places, later)
            ids, places = ids[found], places[found]
        return pa.Table.from_batches([pack(bucket_of(ids, buckets), np.zeros(len(ids), np.uint8), ids, places)])

    return packs.groupBy("bucket").applyInArrow(run, PLACES).select("bucket", "ids", "places")


def _packed_texts(documents: DataFrame, buckets: int) -> DataFrame:
    """Documents gathered by bucket of their id, compressed; those without one are spread by their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for part in slices(batches, "text", PACK_BYTES):
            has_id = pc.is_valid(part.column("id")).to_numpy(zero_copy_only=False)
            ids = pc.fill_null(part.column("id"), 0).to_numpy()
            to = np.where(has_id, bucket_of(ids, buckets), np.arange(len(ids)) % buckets)
            order = np.argsort(to, kind="stable")
            data, offsets = text_bytes(part.column("text").take(pa.array(order)))
            keys, first = np.unique(to[order], return_index=True)
            bounds = np.append(first, len(order))
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            texts = pa.array([packer.compress(data[offsets[a]:offsets[b]].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(keys), cut(has_id[order]), cut(ids[order]), cut(np.diff(offsets)), texts],
                                             names=["bucket", "rows", "ids", "sizes", "texts"])

    return documents.mapInArrow(run, TEXTS)


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Whether each document has an id, the ids, and the texts."""
    opener = zstandard.ZstdDecompressor()
    data = b"".join(opener.decompress(pack) if pack else b"" for pack in table.column("texts").to_pylist())
    offsets = np.concatenate([[0], np.cumsum(unpack(table, "sizes", np.int64))])
    texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return unpack(table, "rows", bool), unpack(table, "ids", np.int64), texts


def _places_in(table: pa.Table, has_id: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Word numbers, in a batch of texts, of the places that ``table`` lists by id."""
    wanted, places = unpack(table, "ids", np.int64), unpack(table, "places", np.int32)
    order = np.argsort(wanted, kind="stable")
    wanted, places = wanted[order], places[order]
    low, high = np.searchsorted(wanted, ids), np.searchsorted(wanted, ids, side="right")
    counts = np.where(has_id, high - low, 0)
    starts = places[ranges(low, counts)] + np.repeat(first[:-1], counts)
    return starts[starts < np.repeat(first[1:], counts)]  # versions of a document can be shorter


def _windows(texts: DataFrame, anchors: DataFrame, window: int, buckets: int) -> DataFrame:
    """Full windows that hold a repeated anchor."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        has_id, ids, column = _texts(left)
        words = split_words(column)
        near = np.zeros(words.first[-1] + 1, np.int64)
        at = _places_in(right, has_id, ids, words.first)
        np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
        np.subtract.at(near, at + 1, 1)
        starts = window_starts(words.first, window)
        starts = starts[np.cumsum(near)[starts] > 0]
        text_of = words.text_of[starts]
        starts, text_of = starts[has_id[text_of]], text_of[has_id[text_of]]
        packs = settle(windows(words.hashes(), window)[starts], ids[text_of], (starts - words.first[text_of]).astype(np.int32), True, buckets)
        names = ["bucket", "hashes", "ids", "places"]
        return pa.Table.from_batches(packs, pa.schema([(n, pa.binary() if i else pa.int64()) for i, n in enumerate(names)]))

    return texts.groupBy("bucket").cogroup(anchors.groupBy("bucket")).applyInArrow(run, PLACES)


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", *, window: int = WINDOW) -> DataFrame:
    """For each document: ``n_words``, ``n_removed``, and ``kept_text``, the kept words joined by single spaces.

    ``window`` is the number of words from which on a repeated passage is removed, at least PERIOD + 1.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD}")
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    buckets = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    texts = _packed_texts(documents, buckets)
    anchors = _repeated(_anchors(documents, window, buckets), False, buckets)
    earlier = _repeated(_windows(texts, anchors, window, buckets), True, buckets)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        has_id, ids, column = _texts(left)
        words = split_words(column)
        removed = covered(_places_in(right, has_id, ids, words.first), window, int(words.first[-1]) + window)[:words.first[-1]]
        kept = []
        data = words.data.tobytes()
        for text, a, b in zip(column, words.first[:-1], words.first[1:]):
            if removed[a:b].any():
                stay = np.flatnonzero(~removed[a:b]) + a
                kept.append(b" ".join([data[s:e] for s, e in zip(words.start[stay].tolist(), words.end[stay].tolist())]))
            else:
                kept.append(b" ".join(text.as_py().encode().split()) if b > a else b"")
        counts = np.array([np.count_nonzero(removed[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], np.int64)
        return pa.table({key: pa.array(ids, mask=~has_id), "n_words": words.per_text.astype(np.int64), "n_removed": counts,
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return texts.groupBy("bucket").cogroup(earlier.groupBy("bucket")).applyInArrow(
        run, f"`{key}` long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 20 words that occur earlier, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
