"""Silver -> gold daily bars, full or incremental with a lookback for late ticks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG, FeedConfig
from tickforge.operators.audits import gold_drift
from tickforge.operators.bars import GOLD_COLUMNS, daily_bars
from tickforge.operators.incremental import lookback_bound, within_lookback
from tickforge.plans.silver import read_silver
from tickforge.sources.storage import saved, table_exists
from tickforge.sources.tables import in_partitions, overwrite_table, partition_values, resume_merges, write_upsert


def gold(silver_rows: DataFrame, config: FeedConfig = DEFAULT_CONFIG, now: _dt.datetime | None = None) -> DataFrame:
    """Silver rows -> daily open/high/low/close bars with surrogate key and audit time."""
    return daily_bars(silver_rows, config, now)


def write_gold(bars: DataFrame, location: str) -> None:
    """Create or replace the gold table, partitioned by trade date."""
    overwrite_table(bars.select(*GOLD_COLUMNS), location, ["trade_date"])


def read_gold(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location).select(*GOLD_COLUMNS)


def refresh_gold(
    spark: SparkSession,
    silver_location: str,
    gold_location: str,
    config: FeedConfig = DEFAULT_CONFIG,
    full: bool = False,
    now: _dt.datetime | None = None,
) -> list:
    """Rebuild gold, or recompute whole trade dates inside the lookback and merge them in.

    The bound is the latest stored trade date minus ``config.lookback_days``;
    only silver partitions on or after it are read, null dates excluded.
    Older bars keep their values.  With no dated bar stored, everything is
    recomputed.
    """
    resume_merges(spark, silver_location)
    resume_merges(spark, gold_location)
    if full or not table_exists(spark, gold_location):
        write_gold(gold(read_silver(spark, silver_location), config, now), gold_location)
        return []
    stored = spark.read.parquet(gold_location)
    bound = lookback_bound(stored, "trade_date", config.lookback_days)
    rows = within_lookback(read_silver(spark, silver_location, with_date=True), "trade_date", bound)
    bars = gold(rows.drop("trade_date"), config, now)
    # One bar per group key, so the update set is unique by construction.
    return write_upsert(bars, gold_location, ["daily_summary_pk"], ["trade_date"], key_fixes_partition=True, check_unique=False)


def backfill_gold(
    spark: SparkSession,
    silver_rows: DataFrame,
    gold_location: str,
    first: _dt.date,
    last: _dt.date,
    config: FeedConfig = DEFAULT_CONFIG,
    now: _dt.datetime | None = None,
) -> list:
    """Recompute the bars of trade dates ``first``..``last`` from silver and merge them into gold."""
    day = F.to_date("event_time_aest")
    rows = silver_rows.where(day.between(F.lit(first), F.lit(last)))
    return write_upsert(gold(rows, config, now), gold_location, ["daily_summary_pk"], ["trade_date"], key_fixes_partition=True, check_unique=False)


def replace_dates(spark: SparkSession, bars: DataFrame, gold_location: str, dates: list[list[str | None]]) -> None:
    """Replace all stored bars of the given trade dates by ``bars``; bars of other dates are not touched.

    ``dates`` are partition values as text, as :func:`write_upsert` returns them.
    """
    if not dates:
        return
    resume_merges(spark, gold_location)
    bars = saved(bars, "rebuilt_bars")
    stored = read_gold(spark, gold_location).where(in_partitions(["trade_date"], dates))
    lost = stored.join(bars.select("daily_summary_pk"), "daily_summary_pk", "left_anti")
    write_upsert(bars, gold_location, ["daily_summary_pk"], ["trade_date"], key_fixes_partition=True, check_unique=False, removed=lost)


def rebuild_dates(
    spark: SparkSession,
    silver_location: str,
    gold_location: str,
    dates: list[list[str | None]],
    config: FeedConfig = DEFAULT_CONFIG,
    now: _dt.datetime | None = None,
) -> None:
    """Compute all bars of the given trade dates again, reading only those partitions of silver."""
    rows = read_silver(spark, silver_location, with_date=True).where(in_partitions(["trade_date"], dates))
    replace_dates(spark, gold(rows.drop("trade_date"), config, now), gold_location, dates)


def repair_gold(
    spark: SparkSession,
    silver_location: str,
    gold_location: str,
    config: FeedConfig = DEFAULT_CONFIG,
    now: _dt.datetime | None = None,
) -> list[list[str | None]]:
    """Find the trade dates whose stored bars no longer match silver, and replace the bars of just those dates.

    Ticks that arrive after their date has left the lookback leave such bars
    behind.  Silver is rolled up once; the comparison and the repair work on
    bars.  Returns the repaired dates as text (none when gold is up to date).
    """
    resume_merges(spark, silver_location)
    resume_merges(spark, gold_location)
    bars = saved(gold(read_silver(spark, silver_location), config, now), "current_bars")
    dates = partition_values(gold_drift(read_gold(spark, gold_location), bars), ["trade_date"])
    replace_dates(spark, bars.where(in_partitions(["trade_date"], dates)), gold_location, dates)
    return dates
