"""Structured Streaming ingest: drain landed messages into the append-only bronze table.

Each micro-batch is written to its own sub-folder ``ingest_batch=<tag>-<id>``
of the bronze table with an overwrite of exactly that folder, so a batch that
is replayed after a failure (same checkpointed offsets, same batch id)
replaces its own output instead of duplicating it.  Readers select the four
bronze columns and ignore the batch folder name.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators.reshape import to_bronze
from tickforge.sources.feed import BRONZE_COLUMNS
from tickforge.sources.messages import read_messages
from tickforge.sources.tables import overwrite_table, read_table


def batch_folder(location: str, tag: str, batch_id) -> str:
    return f"{location.rstrip('/')}/ingest_batch={tag}-{int(batch_id):012d}"


class BatchAppender:
    """``foreachBatch`` sink that appends each micro-batch idempotently to a table folder."""

    def __init__(self, location: str, tag: str):
        self.location = location
        self.tag = tag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(self.location, self.tag, batch_id))


def default_checkpoint(location: str, name: str = "ingest") -> str:
    """Checkpoint folder kept beside the table it feeds."""
    return f"{location.rstrip('/')}_checkpoints/{name}"


def checkpoint_tag(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def ingest(
    spark: SparkSession,
    source: str,
    bronze_location: str,
    checkpoint: str | None = None,
    now: _dt.datetime | None = None,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options,
) -> StreamingQuery:
    """Process every message waiting in ``source`` in one or more micro-batches, then stop.

    The bronze table is created on first use.  A later run with the same
    checkpoint appends only files it has not seen; a run with no new input
    appends nothing.  ``_ingested_at`` is the micro-batch's processing time
    (or ``now``).
    """
    checkpoint = checkpoint or default_checkpoint(bronze_location)
    rows = to_bronze(read_messages(spark, source, format, max_files_per_trigger, **options), now)
    query = (
        rows.writeStream.foreachBatch(BatchAppender(bronze_location, checkpoint_tag(checkpoint)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def seed_bronze(history: DataFrame, bronze_location: str, tag: str = "history") -> None:
    """Store already-landed bronze rows in a bronze table that the ingest stream appends to."""
    overwrite_table(history.select(*BRONZE_COLUMNS), f"{bronze_location.rstrip('/')}/ingest_batch={tag}")


def read_bronze_table(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, BRONZE_COLUMNS)
