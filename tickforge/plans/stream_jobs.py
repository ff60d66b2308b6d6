"""Runnable streaming jobs over a feed folder, each draining its input once and stopping."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.plans.bronze_jobs import RECENCY_MAX_AGE
from tickforge.plans.gold import read_gold
from tickforge.plans.gold_jobs import FIRST_RUN_CUTOFF, GOLD_CHECKS, landed_by
from tickforge.plans.pipeline import PipelineTables, run_pipeline
from tickforge.plans.silver import read_silver, refresh_silver
from tickforge.plans.gold import refresh_gold
from tickforge.plans.silver_jobs import SILVER_CHECKS
from tickforge.sources.feed import read_bronze, stream_path
from tickforge.sources.feed import MESSAGE_SCHEMA
from tickforge.sources.messages import read_messages
from tickforge.sources.storage import new_workspace
from tickforge.streaming.alerts import run_alert_stream
from tickforge.streaming.ingest import default_checkpoint, ingest, read_bronze_table, seed_bronze
from tickforge.streaming.upserts import GoldMaintainer, SilverMerger, run_merge_stream


def message_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the subscription files as a stream with the declared schema and land them unchanged."""
    base = new_workspace(spark, "message_stream_scan")
    query = (
        read_messages(spark, stream_path(folder, "queue_messages"))
        .writeStream.format("parquet")
        .option("checkpointLocation", base + "/checkpoint")
        .trigger(availableNow=True)
        .start(base + "/messages")
    )
    query.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(base + "/messages")


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the subscription backlog into a new append-only bronze table, then stop."""
    location = new_workspace(spark, "bronze_stream_ingest") + "/bronze"
    ingest(spark, stream_path(folder, "queue_messages"), location)
    return read_bronze_table(spark, location)


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep silver current from the bronze stream, merging every micro-batch."""
    base = new_workspace(spark, "stream_silver_upsert")
    run_merge_stream(spark, stream_path(folder, "bronze_prices"), base + "/checkpoint", SilverMerger(base + "/silver"))
    return read_silver(spark, base + "/silver")


def stream_gold_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily bars from the bronze stream; each message counts once."""
    base = new_workspace(spark, "stream_gold_bars")
    maintainer = GoldMaintainer(base + "/silver", base + "/gold")
    run_merge_stream(spark, stream_path(folder, "bronze_prices"), base + "/checkpoint", maintainer)
    return read_gold(spark, base + "/gold")


def stream_bad_payload_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per waiting message whose payload is not a usable tick, appended as messages stream in."""
    base = new_workspace(spark, "stream_bad_payload_alerts")
    run_alert_stream(spark, stream_path(folder, "queue_messages"), base + "/alerts", base + "/checkpoint")
    return spark.read.parquet(base + "/alerts").select("messageId", "reason", "publishTimestampInMillis")


def nightly_build(
    spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF, recency_minutes: int = 30
) -> DataFrame:
    """Run the nightly chain on top of tables built from the bronze landed by ``cutoff``.

    The stored bronze starts as the landed feed; the stage ``ingest`` appends
    the subscription backlog to it, and the recency clock is the newest
    landing plus ``recency_minutes``.
    """
    base = new_workspace(spark, "nightly_build")
    tables = PipelineTables(
        source=stream_path(folder, "queue_messages"),
        bronze=base + "/bronze",
        silver=base + "/silver",
        gold=base + "/gold",
        checkpoint=default_checkpoint(base + "/bronze"),
    )
    bronze = read_bronze(spark, folder)
    seed_bronze(bronze, tables.bronze)
    refresh_silver(spark, landed_by(bronze, cutoff), tables.silver, full=True)
    refresh_gold(spark, tables.silver, tables.gold, full=True)
    clock = F.col("newest") + F.make_dt_interval(mins=F.lit(recency_minutes))
    return run_pipeline(spark, tables, SILVER_CHECKS, GOLD_CHECKS, recency_max_age=RECENCY_MAX_AGE, recency_now=clock)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

QUEUE_ROWS_SQL = """
SELECT messageId, payload, publishTimestampInMillis FROM queue_messages
"""


def snapshot_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Captured API responses read as a file stream, one row per captured watch-list asset.

    The same scan as ``snapshot_scan`` (metric text exactly as written) in
    streaming form, so captures landing in a folder feed downstream steps
    continuously; drains what is there, then stops.
    """
    from tickforge.config import DEFAULT_CONFIG
    from tickforge.plans.feed_jobs import SNAPSHOT_SCHEMA
    from tickforge.sources.snapshots import read_snapshots

    base = new_workspace(spark, "snapshot_stream_scan")
    captures = spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(stream_path(folder, "api_snapshots"))
    query = (
        read_snapshots(captures, DEFAULT_CONFIG.assets, ("aud", "usd"))
        .writeStream.format("parquet")
        .option("checkpointLocation", base + "/checkpoint")
        .trigger(availableNow=True)
        .start(base + "/scanned")
    )
    query.awaitTermination()
    return spark.read.parquet(base + "/scanned").select("snapshot_id", "captured_at", "asset", "metrics")
