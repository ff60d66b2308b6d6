"""Runnable gold jobs over a feed folder: full and incremental builds, bar variants, repairs.

Each job takes a Spark session and the folder holding the feed's tables,
stores its tables under the session's shared working folder and returns
the result as a DataFrame read back from storage or built lazily.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG
from tickforge.functions.keys import surrogate_key
from tickforge.functions.timefn import epoch_micros, instant_to_local, timestamp_literal, trade_date
from tickforge.operators import quality as q
from tickforge.operators.audits import gold_drift, missing_bar_days as find_missing_days
from tickforge.operators.bars import ohlc
from tickforge.operators.incremental import lookback_bound, within_lookback
from tickforge.plans.gold import backfill_gold, gold, read_gold, refresh_gold, write_gold
from tickforge.plans.silver import latest_ticks, parsed_bronze, refresh_silver, silver, silver_from_ticks
from tickforge.sources.feed import DAY_MICROS, LANDING_DAY, read_bronze, stored_by_landing_day
from tickforge.sources.storage import new_workspace
from tickforge.sources.tables import write_upsert

# Landing time that splits the feed into an earlier build and a later refresh.
FIRST_RUN_CUTOFF = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)

GOLD_CHECKS = [
    q.expression_is_true("daily_high >= daily_low"),
    q.unique("daily_summary_pk"),
    q.not_null("daily_summary_pk"),
    q.not_null("trade_date"),
    q.accepted_values("asset", DEFAULT_CONFIG.assets),
    q.accepted_values("currency", DEFAULT_CONFIG.currencies),
    q.not_null("daily_open"),
    q.not_null("daily_close"),
    q.between("tick_count", low=1),
]


def landed_by(bronze: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Bronze rows that had landed by ``cutoff`` (inclusive)."""
    return bronze.where(F.col("_ingested_at") <= timestamp_literal(cutoff))


def landed_after(bronze: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    return bronze.where(F.col("_ingested_at") > timestamp_literal(cutoff))


def gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lazy gold bars over all landed bronze (silver and gold in one plan, two shuffles)."""
    return gold(silver(read_bronze(spark, folder)))


def gold_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Roll all ticks up into daily bars per Melbourne trade date, asset and currency; store gold."""
    location = new_workspace(spark, "gold_full_build") + "/gold"
    write_gold(gold_rows(spark, folder), location)
    return read_gold(spark, location)


def daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily low, high and plain mean of tick price per trade date, asset and currency."""
    return gold_rows(spark, folder).select("trade_date", "asset", "currency", "daily_low", "daily_high", "daily_avg")


def daily_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open and close: price at the earliest and latest Melbourne time, ties by message id."""
    return gold_rows(spark, folder).select("trade_date", "asset", "currency", "daily_open", "daily_close")


def daily_peak_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Peak rolling 24-hour volume per trade date, asset and currency."""
    return gold_rows(spark, folder).select("trade_date", "asset", "currency", "peak_24h_volume")


def daily_tick_count(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks per trade date, asset and currency, null prices included."""
    return gold_rows(spark, folder).select("trade_date", "asset", "currency", "tick_count")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate key of every bar group: MD5 of date, asset and currency."""
    groups = silver(read_bronze(spark, folder)).select(
        trade_date("event_time_aest").alias("trade_date"), "asset", "currency"
    ).distinct()
    return groups.select("trade_date", "asset", "currency",
                         surrogate_key("trade_date", "asset", "currency").alias("daily_summary_pk"))


def gold_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gold table's nine data tests and report failures per test."""
    location = new_workspace(spark, "gold_tests") + "/gold"
    write_gold(gold_rows(spark, folder), location)
    return q.run_checks(read_gold(spark, location), GOLD_CHECKS)


def close_not_below_open(spark: SparkSession, folder: str) -> DataFrame:
    """Gold bars whose close is below their open (null passes)."""
    return q.check_expression(gold_rows(spark, folder), "daily_close >= daily_open")


def _first_run(spark: SparkSession, bronze: DataFrame, name: str, cutoff: _dt.datetime):
    """Build and store silver and gold from the bronze landed by ``cutoff``; return their locations."""
    base = new_workspace(spark, name)
    silver_loc, gold_loc = base + "/silver", base + "/gold"
    refresh_silver(spark, landed_by(bronze, cutoff), silver_loc, full=True)
    refresh_gold(spark, silver_loc, gold_loc, full=True)
    return silver_loc, gold_loc


def _two_runs(spark: SparkSession, bronze: DataFrame, name: str, cutoff: _dt.datetime) -> DataFrame:
    """Gold after a full build from the bronze landed by ``cutoff`` and an incremental refresh from all of it."""
    silver_loc, gold_loc = _first_run(spark, bronze, name, cutoff)
    refresh_silver(spark, bronze, silver_loc)
    refresh_gold(spark, silver_loc, gold_loc)
    return read_gold(spark, gold_loc)


def gold_incremental_refresh(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Run 1 builds from bronze landed by the cutoff; run 2 refreshes silver, then gold within the lookback."""
    return _two_runs(spark, read_bronze(spark, folder), "gold_incremental_refresh", cutoff)


def gold_drift_vs_full(spark: SparkSession, folder: str) -> DataFrame:
    """Bars where the incrementally refreshed gold differs from a full rebuild; payloads are parsed once for both."""
    bronze = parsed_bronze(read_bronze(spark, folder))
    return gold_drift(_two_runs(spark, bronze, "gold_drift_vs_full", FIRST_RUN_CUTOFF), gold(silver(bronze)))


def lookback_filter(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Silver ticks dated on or after the stored gold's latest trade date minus one day."""
    bronze = read_bronze(spark, folder)
    _, gold_loc = _first_run(spark, bronze, "lookback_filter", cutoff)
    bound = lookback_bound(read_gold(spark, gold_loc), "trade_date", DEFAULT_CONFIG.lookback_days)
    return within_lookback(silver(bronze), F.to_date("event_time_aest"), bound)


def table_upsert(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Merge bars computed from newer landings alone into stored bars of earlier landings."""
    location = new_workspace(spark, "table_upsert") + "/gold"
    bronze = read_bronze(spark, folder)
    write_gold(gold(silver(landed_by(bronze, cutoff))), location)
    updates = gold(silver(landed_after(bronze, cutoff)))
    write_upsert(updates, location, ["daily_summary_pk"], ["trade_date"], key_fixes_partition=True)
    return read_gold(spark, location)


def table_overwrite(spark: SparkSession, folder: str, cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Create a partitioned gold table from earlier landings, then replace it with a full build."""
    location = new_workspace(spark, "table_overwrite") + "/gold"
    bronze = read_bronze(spark, folder)
    write_gold(gold(silver(landed_by(bronze, cutoff))), location)
    write_gold(gold(silver(bronze)), location)
    return read_gold(spark, location)


def gold_backfill_range(
    spark: SparkSession,
    folder: str,
    first: _dt.date = _dt.date(2026, 3, 18),
    last: _dt.date = _dt.date(2026, 3, 22),
    cutoff: _dt.datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Recompute a range of trade dates from the whole silver table and merge them into stored gold."""
    location = new_workspace(spark, "gold_backfill_range") + "/gold"
    bronze = read_bronze(spark, folder)
    write_gold(gold(silver(landed_by(bronze, cutoff))), location)
    backfill_gold(spark, silver(bronze), location, first, last)
    return read_gold(spark, location)


def intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars per Melbourne wall-clock hour, asset and currency (the repeated hour merges)."""
    rows = silver(read_bronze(spark, folder)).where(F.col("event_time_aest").isNotNull())
    rows = rows.withColumn("bar_date", F.to_date("event_time_aest")).withColumn(
        "bar_hour", F.hour("event_time_aest").cast("int")
    )
    return ohlc(rows, ["bar_date", "bar_hour", "asset", "currency"], "event_time_aest")


def zone_daily_bars(spark: SparkSession, folder: str, zone: str = "America/New_York") -> DataFrame:
    """Daily bars with trade dates in another market zone; open and close follow the UTC instant."""
    ticks = latest_ticks(read_bronze(spark, folder))
    rows = silver_from_ticks(ticks, keep_epoch=True).where(F.col("event_time_aest").isNotNull())
    rows = rows.withColumn("event_time_utc", F.timestamp_seconds("source_timestamp"))
    rows = rows.withColumn("trade_date", F.to_date(instant_to_local("event_time_utc", zone)))
    return ohlc(rows, ["trade_date", "asset", "currency"], "event_time_utc")


def missing_bar_days(spark: SparkSession, folder: str) -> DataFrame:
    """Trade dates with no bar between a pair's first and last bar."""
    return find_missing_days(gold_rows(spark, folder))


def melbourne_run_instants(first: _dt.date, last: _dt.date, hour: int = 2, zone: str = "Australia/Melbourne"):
    """UTC instants of ``hour``:00 local time on each day from ``first`` to ``last``."""
    from zoneinfo import ZoneInfo

    tz = ZoneInfo(zone)
    out, day = [], first
    while day <= last:
        local = _dt.datetime(day.year, day.month, day.day, hour, tzinfo=tz)
        out.append(local.astimezone(_dt.timezone.utc))
        day += _dt.timedelta(days=1)
    return out


def daily_schedule_replay(
    spark: SparkSession,
    folder: str,
    first: _dt.date = _dt.date(2026, 3, 2),
    last: _dt.date = _dt.date(2026, 4, 27),
) -> DataFrame:
    """Replay the nightly refresh at 02:00 Melbourne time each day over the bronze visible then.

    The first run builds silver and gold in full; each later run applies the
    incremental silver refresh and then the incremental gold refresh to the
    stored tables.  Returns gold after the last run.  Bronze is stored by
    landing day first, so that a run reads only the days it is about.
    """
    base = new_workspace(spark, "daily_schedule_replay")
    silver_loc, gold_loc = base + "/silver", base + "/gold"
    bronze = stored_by_landing_day(read_bronze(spark, folder), base + "/bronze")
    for k, instant in enumerate(melbourne_run_instants(first, last)):
        visible = bronze.where((F.col(LANDING_DAY) <= epoch_micros(instant) // DAY_MICROS) & (F.col("_ingested_at") < timestamp_literal(instant)))
        refresh_silver(spark, visible, silver_loc, full=(k == 0))
        refresh_gold(spark, silver_loc, gold_loc, full=(k == 0))
    return read_gold(spark, gold_loc)
