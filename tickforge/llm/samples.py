"""Bounded training samples and corpus-wide counts for the models of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.batches import slices, stored

#: Text that a training sample holds at most.  Texts are taken whole, long ones too, until it is reached.
SAMPLE_BYTES = 64 << 20
#: Ids that are sent to every task at most; beyond that, documents and ids are shuffled to each other.
BROADCAST_IDS = 2_000_000


def fold(key: str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for each id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def sample_texts(documents: DataFrame, value: str, rows: int) -> tuple[list[str], list]:
    """Up to ``rows`` whole texts of SAMPLE_BYTES in all, with ``value``, in a repeatable random order."""
    usable = documents.where(F.col("text").isNotNull() & F.col(value).isNotNull())
    # Only texts with a low hash are sent on to be sorted: about twice as many as needed, however large the table.
    share = min(1.0, (2 * rows + 100) / max(1, usable.count()))
    low = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) <= int(share * (1 << 40))
    order = [F.xxhash64("text"), F.col("text"), F.col(value)]
    taken = usable.where(low).select("text", value).orderBy(*order).limit(rows)
    size = F.sum(F.octet_length("text")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    taken = taken.withColumn("_size", size).where(F.col("_size") <= SAMPLE_BYTES).toArrow()
    return taken.column("text").to_pylist(), taken.column(value).to_pylist()


def sample_each(documents: DataFrame, value: str, rows: int, least: int, key: str = "doc_id") -> tuple[list[str], list, list[int]]:
    """Whole texts of every ``value``, the values, and each text's rank among those of its value, in a repeatable random order.

    The values share ``rows`` and SAMPLE_BYTES evenly, but each may have ``least`` texts.
    """
    usable = documents.where(F.col("text").isNotNull() & F.col(value).isNotNull()).select(
        "text", F.col(value).alias("_value"), F.xxhash64(key, "text").alias("_hash"))
    found = usable.groupBy("_value").agg(F.count("*").alias("n")).toArrow()
    each = max(least, rows // max(1, found.num_rows))
    counts = documents.sparkSession.createDataFrame(found, usable.select("_value", F.lit(0).cast("long").alias("n")).schema)
    # Only texts with a low hash are sent on to be ranked: about twice as many as needed for each value.
    low = F.pmod("_hash", F.lit(1 << 40)) <= F.lit(float(1 << 40)) * (2 * each + 100) / F.col("n")
    order = Window.partitionBy("_value").orderBy(F.pmod("_hash", F.lit(1 << 40)), "text")
    size = F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    fits = (F.col("rank") <= each) & ((F.col("_size") <= SAMPLE_BYTES // max(1, found.num_rows)) | (F.col("rank") == 1))
    taken = (usable.join(F.broadcast(counts), "_value").where(low).withColumn("rank", F.row_number().over(order)).withColumn("_size", size)
             .where(fits).orderBy("_hash", "text", "_value").select("text", "_value", "rank").toArrow())
    return tuple(taken.column(name).to_pylist() for name in ("text", "_value", "rank"))


def labelled_texts(documents: DataFrame, labels: DataFrame, value: str, rows: int) -> tuple[list[str], list]:
    """Texts and labels for at most ``rows`` labelled ids, chosen by a hash of the id."""
    chosen = (labels.where(F.col(value).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(value).alias("_value"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_value").limit(rows))
    joined = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `rows` ids
    return sample_texts(joined, "_value", rows)


def sum_over_texts(documents: DataFrame, totals: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """Sum of the ``size`` whole numbers that ``totals`` finds in each batch of texts, over all documents.

    Every task adds up its own share first; the sums, ``size`` numbers at most, reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for part in slices(batches, "text"):
            sums += totals(part.column("text"))
        seen = np.flatnonzero(sums)
        for start in range(0, len(seen), 100_000):
            some = seen[start:start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], names=["cell", "n"])

    partial = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "cell long, n long")
    found = partial.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return out


def count_cells(documents: DataFrame, cells: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """How often each number from 0 to ``size - 1`` occurs in ``cells(texts)`` over all documents."""
    return sum_over_texts(documents, lambda texts: np.bincount(cells(texts), minlength=size), size)


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """All documents whose id is among ``ids``, stored apart so that they are looked up once."""
    wanted = stored(ids.where("doc_id is not null").select("doc_id").distinct(), "wanted_ids")
    few = wanted.count() <= BROADCAST_IDS
    return stored(documents.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi"), "texts")
