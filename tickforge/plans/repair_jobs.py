"""Runnable repairs: stale bars, faulty ticks, interrupted merges and quotes that were never delivered."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.payload import TICK_FIELDS, with_parsed_tick
from tickforge.functions.timefn import utcnow
from tickforge.operators.recovery import repaired_ticks, undelivered_quotes
from tickforge.plans.feed_jobs import TICK_OUTPUT, publish_ticks, read_captures
from tickforge.plans.gold import gold, read_gold, rebuild_dates, refresh_gold, repair_gold, write_gold
from tickforge.plans.gold_jobs import FIRST_RUN_CUTOFF, landed_by
from tickforge.plans.rollback import LANDED_ON, by_landing_date, withdraw_landings
from tickforge.plans.silver import (
    SILVER_COLUMNS, new_rows, read_silver, refresh_silver, silver, silver_from_ticks, with_trade_date, write_silver,
)
from tickforge.sources.feed import MESSAGE_SCHEMA, read_bronze, read_queue
from tickforge.sources.snapshots import snapshot_to_ticks
from tickforge.sources.storage import new_workspace, path_exists, saved
from tickforge.sources.tables import in_partitions, overwrite_table, stage_upsert, write_upsert

#: Landing time up to which the run that gets interrupted sees bronze rows.
INTERRUPTED_RUN_CUTOFF = _dt.datetime(2026, 4, 15, tzinfo=_dt.timezone.utc)


def gold_late_repair(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Refresh gold in two runs, then rebuild only the dates that late ticks left stale; ``repaired`` marks their bars."""
    base = new_workspace(spark, "gold_late_repair")
    silver_loc, gold_loc = base + "/silver", base + "/gold"
    bronze = read_bronze(spark, folder)
    refresh_silver(spark, landed_by(bronze, cutoff), silver_loc, full=True)
    refresh_gold(spark, silver_loc, gold_loc, full=True)
    refresh_silver(spark, bronze, silver_loc)
    refresh_gold(spark, silver_loc, gold_loc)
    dates = repair_gold(spark, silver_loc, gold_loc)
    return read_gold(spark, gold_loc).withColumn("repaired", F.coalesce(in_partitions(["trade_date"], dates), F.lit(False)))


def silver_crash_replay(
    spark: SparkSession,
    folder: str,
    cutoff: _dt.datetime = FIRST_RUN_CUTOFF,
    interrupted: _dt.datetime = INTERRUPTED_RUN_CUTOFF,
) -> DataFrame:
    """Stop a silver refresh after its merge is staged, and let the next refresh complete it.

    The second run stages its merge and goes no further, as if its process had
    been lost.  The third is an ordinary refresh: it finishes the staged merge,
    and only then reads the high-water mark.
    """
    location = new_workspace(spark, "silver_crash_replay") + "/silver"
    bronze = read_bronze(spark, folder)
    refresh_silver(spark, landed_by(bronze, cutoff), location, full=True)
    stage_upsert(new_rows(spark, landed_by(bronze, interrupted), location), location, ["primary_key"], ["trade_date"], check_unique=False)
    refresh_silver(spark, bronze, location)
    return read_silver(spark, location)


def bad_tick_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Repair ticks with quoted numbers, quote times in milli- or microseconds, or untidy asset names.

    The repaired rows are merged into stored silver, and the bars of every date
    that gains, loses or changes a tick are rebuilt.  Returns the repaired rows.
    """
    base = new_workspace(spark, "bad_tick_recovery")
    silver_loc, gold_loc = base + "/silver", base + "/gold"
    both = saved(repaired_ticks(read_bronze(spark, folder)), "repaired_ticks")
    version = lambda name: silver_from_ticks(both.select("message_id", "_ingested_at_utc", f"{name}.*"))
    write_silver(version("original"), silver_loc)
    write_gold(gold(read_silver(spark, silver_loc)), gold_loc)

    changed = ~F.col("original.asset").eqNullSafe(F.col("repaired.asset"))
    for field, _ in TICK_FIELDS[1:]:
        changed = changed | ~F.col(f"original.{field}").eqNullSafe(F.col(f"repaired.{field}"))
    old, new = (silver_from_ticks(both.where(changed).select("message_id", "_ingested_at_utc", f"{name}.*")) for name in ("original", "repaired"))
    values = ["asset", "event_time_aest", "price", "volume"]
    pairs = new.join(old.select("primary_key", *[F.col(c).alias(f"_old_{c}") for c in values]), "primary_key")
    unlike = F.lit(False)
    for column in values:
        unlike = unlike | ~F.col(column).eqNullSafe(F.col(f"_old_{column}"))
    repaired = saved(pairs.where(unlike).select(*SILVER_COLUMNS), "repaired_rows")
    dates = write_upsert(with_trade_date(repaired), silver_loc, ["primary_key"], ["trade_date"], check_unique=False)
    rebuild_dates(spark, silver_loc, gold_loc, dates)
    return repaired


def lost_quote_recovery(
    spark: SparkSession, folder: str, now: _dt.datetime | None = None, message_dir: str | None = None
) -> DataFrame:
    """Find captured quotes that no landed or waiting message carries, and publish a message for each of them.

    Messages that wait in ``message_dir`` already count as delivered, so a
    second run finds nothing new.
    """
    run = new_workspace(spark, "lost_quote_recovery")
    texts = read_bronze(spark, folder).select("raw_payload").unionByName(_texts(read_queue(spark, folder)))
    if message_dir and path_exists(spark, message_dir):
        texts = texts.unionByName(_texts(spark.read.schema(MESSAGE_SCHEMA).parquet(message_dir)))
    delivered = with_parsed_tick(texts, "raw_payload", []).select("parsed.data.asset", "parsed.data.source_timestamp")
    lost = undelivered_quotes(snapshot_to_ticks(read_captures(spark, folder)), delivered)
    columns = ["asset", "source_timestamp", *TICK_OUTPUT[:-1], "snapshot_id", "captured_at", "captures"]
    published = publish_ticks(lost, columns, run + "/published", message_dir or run + "/messages", now or utcnow())
    return published.select(*columns)


def _texts(messages: DataFrame) -> DataFrame:
    """Payloads of waiting messages as text; bytes that are not valid UTF-8 carry nothing."""
    text = F.col("payload").cast("string")
    return messages.where(F.is_valid_utf8(text)).select(text.alias("raw_payload"))


def bad_batch_rollback(
    spark: SparkSession,
    folder: str,
    first: _dt.datetime = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc),
    end: _dt.datetime = _dt.datetime(2026, 4, 2, tzinfo=_dt.timezone.utc),
) -> DataFrame:
    """Store all layers, then withdraw everything that landed from ``first`` to just before ``end``; returns the corrected bars."""
    base = new_workspace(spark, "bad_batch_rollback")
    bronze_loc, silver_loc, gold_loc = base + "/bronze", base + "/silver", base + "/gold"
    overwrite_table(by_landing_date(read_bronze(spark, folder)), bronze_loc, [LANDED_ON])
    write_silver(silver(spark.read.parquet(bronze_loc)), silver_loc)
    write_gold(gold(read_silver(spark, silver_loc)), gold_loc)
    withdraw_landings(spark, bronze_loc, silver_loc, gold_loc, base + "/withdrawn", first, end)
    return read_gold(spark, gold_loc)
