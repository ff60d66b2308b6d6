"""Publish captured API responses as they arrive, each capture once.

The stream's checkpoint remembers which capture files were published, whatever time they carry, so late files are
not missed.  Every micro-batch writes its own message folder.  One that is repeated after a failure has the same
captures and message ids, and replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.timefn import utcnow
from tickforge.operators.reshape import tick_messages
from tickforge.plans.feed_jobs import SNAPSHOT_SCHEMA, TICK_OUTPUT
from tickforge.sources.snapshots import snapshot_to_ticks
from tickforge.streaming.ingest import batch_folder, checkpoint_tag


class CapturePublisher:
    """``foreachBatch`` function: store what is published, then write the messages from it."""

    def __init__(self, message_dir: str, record_dir: str, tag: str):
        self.message_dir, self.record_dir, self.tag = message_dir, record_dir, tag

    def __call__(self, captures: DataFrame, batch_id: int) -> None:
        record = batch_folder(self.record_dir, self.tag, batch_id)
        rows = tick_messages(snapshot_to_ticks(captures), ["snapshot_id", "asset", *TICK_OUTPUT], utcnow(), self.tag)
        rows.write.mode("overwrite").parquet(record)
        messages = captures.sparkSession.read.schema(rows.schema).parquet(record).select(
            F.col("message_id").alias("messageId"), "payload", "publishTimestampInMillis")
        messages.write.mode("overwrite").parquet(batch_folder(self.message_dir, self.tag, batch_id))


def publish_captures(
    spark: SparkSession, source: str, message_dir: str, record_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Publish the captures in all files of ``source`` that no earlier run with this checkpoint has published, then stop.

    Messages go to ``message_dir``, where the ingest stream reads them, and the published ticks to ``record_dir``.
    """
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(CapturePublisher(message_dir, record_dir, checkpoint_tag(checkpoint)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
