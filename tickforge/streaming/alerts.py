"""Streaming alerts for waiting messages whose payload is not a usable tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.payloads import with_payload_reason
from tickforge.sources.messages import read_messages


def payload_alerts(messages: DataFrame) -> DataFrame:
    """(messageId, reason, publishTimestampInMillis) for each failing message, once per id.

    Bytes that are not valid UTF-8 are 'malformed'.  Only failing messages
    enter the deduplication state, which keeps it to the bad fraction of the
    feed.
    """
    text = messages.select("messageId", "publishTimestampInMillis", F.col("payload").cast("string").alias("_text"))
    flagged = with_payload_reason(text, "_text", "reason", check_utf8=True)
    failing = flagged.where(F.col("reason").isNotNull()).select("messageId", "reason", "publishTimestampInMillis")
    return failing.dropDuplicates(["messageId"])


def run_alert_stream(spark: SparkSession, source: str, alert_location: str, checkpoint: str):
    """Drain ``source`` and append one alert per failing message id to the alert table, then stop."""
    alerts = payload_alerts(read_messages(spark, source))
    query = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(alert_location)
    )
    query.awaitTermination()
    return query
