"""Runnable silver jobs over a feed folder: builds, refreshes, parsing steps and silver tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG
from tickforge.functions.payload import TICK_FIELDS, encode_json, with_parsed_tick
from tickforge.functions.timefn import audit_time, from_epoch, to_local, trade_date, valid_epoch_seconds
from tickforge.operators import quality as q
from tickforge.operators.dedup import dedup_latest
from tickforge.operators.incremental import after_high_water_mark
from tickforge.operators.stored_checks import check_changed
from tickforge.plans.gold_jobs import FIRST_RUN_CUTOFF, landed_by
from tickforge.plans.silver import (
    TICK_COLUMNS,
    latest_ticks,
    read_silver,
    refresh_silver,
    silver,
    unpivot_ticks,
    write_silver,
)
from tickforge.sources.feed import BRONZE_COLUMNS, read_bronze
from tickforge.sources.storage import new_workspace
from tickforge.sources.tables import progress_mark

SILVER_CHECKS = [
    q.unique("primary_key"),
    q.not_null("primary_key"),
    q.accepted_values("asset", DEFAULT_CONFIG.assets),
    q.between("price", DEFAULT_CONFIG.price_low, DEFAULT_CONFIG.price_high),
    q.accepted_values("currency", DEFAULT_CONFIG.currencies),
    q.not_null("event_time_aest"),
    q.not_null("_ingested_at_utc"),
]


def dedup_latest_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently landed bronze copy of each message id, all four columns unchanged."""
    return dedup_latest(read_bronze(spark, folder), ["message_id"], ["_ingested_at"], tie_break=["raw_payload"])


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row with its payload parsed into the typed tick struct."""
    return with_parsed_tick(read_bronze(spark, folder), "raw_payload", ["message_id", "_ingested_at"])


def flatten_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Tick fields of each message's latest copy, next to its landing time."""
    return latest_ticks(read_bronze(spark, folder)).select(*TICK_COLUMNS)


def currency_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message and currency, carrying that currency's price and volume."""
    return unpivot_ticks(latest_ticks(read_bronze(spark, folder)).drop("_ingested_at_utc"))


def concat_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Silver row keys: message id followed directly by currency."""
    return silver(read_bronze(spark, folder)).select("message_id", "currency", "primary_key")


def local_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid quote instant and its Melbourne wall-clock time."""
    ticks = latest_ticks(read_bronze(spark, folder)).where(valid_epoch_seconds("source_timestamp"))
    return ticks.select(
        "message_id",
        from_epoch("source_timestamp").alias("event_time_utc"),
        to_local("source_timestamp", DEFAULT_CONFIG.zone).alias("event_time_aest"),
    )


def trade_dates(spark: SparkSession, folder: str, offset: int = -1) -> DataFrame:
    """Melbourne trade date of each valid tick, and the date shifted by ``offset`` days."""
    local = local_event_time(spark, folder)
    return local.select(
        "message_id",
        trade_date("event_time_aest").alias("trade_date"),
        trade_date("event_time_aest", offset).alias("shifted_date"),
    )


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed tick encoded back to UTF-8 JSON bytes with explicit nulls."""
    ticks = latest_ticks(read_bronze(spark, folder))
    record = F.struct(*[F.col(n) for n, _ in TICK_FIELDS])
    return ticks.select("message_id", encode_json(record).alias("json"))


def audit_timestamp(spark: SparkSession, folder: str, now: _dt.datetime | None = None) -> DataFrame:
    """Silver keys stamped with the run's processing time (one value per run)."""
    return silver(read_bronze(spark, folder)).select("primary_key", audit_time(now).alias("_transformed_at_utc"))


def silver_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver table from all of bronze and store it."""
    location = new_workspace(spark, "silver_full_build") + "/silver"
    write_silver(silver(read_bronze(spark, folder)), location)
    return read_silver(spark, location)


def silver_incremental_refresh(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Run 1 builds silver from bronze landed by the cutoff; run 2 merges in later landings only."""
    location = new_workspace(spark, "silver_incremental_refresh") + "/silver"
    bronze = read_bronze(spark, folder)
    refresh_silver(spark, landed_by(bronze, cutoff), location, full=True)
    refresh_silver(spark, bronze, location)
    return read_silver(spark, location)


def high_water_mark_filter(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Bronze rows landed strictly after the newest landing time already in the stored silver."""
    location = new_workspace(spark, "high_water_mark_filter") + "/silver"
    bronze = read_bronze(spark, folder)
    write_silver(silver(landed_by(bronze, cutoff)), location)
    mark = progress_mark(spark, location, "_ingested_at_utc")
    return after_high_water_mark(bronze, "_ingested_at", mark).select(*BRONZE_COLUMNS)


def price_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows priced below 0 or above 500,000 (NaN fails, null passes)."""
    return q.check_between(silver(read_bronze(spark, folder)), "price", DEFAULT_CONFIG.price_low, DEFAULT_CONFIG.price_high)


def untimed_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with no Melbourne event time (bad payloads, smoke messages, bad epochs)."""
    return q.check_not_null(silver(read_bronze(spark, folder)), "event_time_aest")


def unknown_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver assets outside the watch list, with their row counts."""
    return q.check_accepted_values(silver(read_bronze(spark, folder)), "asset", DEFAULT_CONFIG.assets)


def silver_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver table's seven data tests on a stored full build and report failures per test."""
    location = new_workspace(spark, "silver_tests") + "/silver"
    write_silver(silver(read_bronze(spark, folder)), location)
    return q.run_checks(read_silver(spark, location), SILVER_CHECKS)


def silver_tests_after_refresh(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Test silver when it is first built, merge in later landings, then test only the trade dates that changed."""
    location = new_workspace(spark, "silver_tests_after_refresh") + "/silver"
    bronze = read_bronze(spark, folder)
    refresh_silver(spark, landed_by(bronze, cutoff), location, full=True)
    check_changed(spark, location, SILVER_CHECKS, "trade_date", key="primary_key")
    changed = refresh_silver(spark, bronze, location)
    return check_changed(spark, location, SILVER_CHECKS, "trade_date", changed, key="primary_key")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

LATEST_BRONZE_COPIES_SQL = """
SELECT message_id, raw_payload, source_published_at, _ingested_at
FROM bronze_prices
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY _ingested_at DESC, raw_payload DESC) = 1
"""

# The stored silver's newest landing time is the newest bronze landing at or
# before the first run's cutoff, since the newest row always survives the dedup.
AFTER_HIGH_WATER_MARK_SQL = """
SELECT message_id, raw_payload, source_published_at, _ingested_at
FROM bronze_prices
WHERE _ingested_at > (
  SELECT max(_ingested_at) FROM bronze_prices WHERE _ingested_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
"""
