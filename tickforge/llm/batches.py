"""Run numpy code over the text column of a DataFrame, batch by batch.

A batch function gets a string array and returns one array for each result column, aligned with
the texts.  Batches are cut to a few megabytes of text first, so that the temporary arrays of a
task stay small however long the texts are; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.sources.storage import saved

CHUNK_BYTES = 1 << 20

#: Steps that start from a stored copy run once and are not repeated when an executor is lost.
stored = saved

BatchFunction = Callable[[pa.Array], list]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text in ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths.astype(np.int64)) // size
        cuts = np.flatnonzero(np.diff(run)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def annotate(docs: DataFrame, function: BatchFunction, result: str, *, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` of every row of ``docs``, followed by the columns that ``function`` derives from its text.

    ``result`` declares those columns (``"n_words long, kept boolean"``).  Other columns of ``docs`` are
    not read, so their names cannot clash with the results.
    """
    source = docs.select(*keys, F.col(text).cast("string").alias("_text"))
    fields = T.StructType([*docs.select(*keys).schema.fields, *T._parse_datatype_string(result).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            columns = [part.column(name) for name in keys] + list(function(part.column("_text")))
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, (list, np.ndarray)) else c for c in columns],
                                             names=fields.names)

    return source.mapInArrow(run, fields)


def filter_rows(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose text ``keep`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield part.filter(pa.array(keep(part.column(text)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def replace_text(docs: DataFrame, change: Callable[[pa.Array], list], text: str = "text") -> DataFrame:
    """``docs`` with every text replaced by what ``change`` makes of it; other columns stay as they are."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            new = pa.array(change(part.column(text)), part.column(text).type)
            yield pa.RecordBatch.from_arrays([new if n == text else part.column(n) for n in names], names=names)

    return docs.mapInArrow(run, docs.schema)
