"""Open/high/low/close bars as one grouped aggregation.

All measures run in a single ``groupBy().agg()``, so the ticks are shuffled
once and partially aggregated on the map side; a hot asset collapses to one
partial row per map task before the exchange.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG, FeedConfig
from tickforge.functions.keys import surrogate_key
from tickforge.functions.timefn import audit_time, trade_date

GOLD_COLUMNS = [
    "daily_summary_pk", "trade_date", "asset", "currency", "daily_open", "daily_high", "daily_low",
    "daily_close", "daily_avg", "peak_24h_volume", "tick_count", "_transformed_at_utc",
]

_DEFAULT_NAMES = {
    "open": "open", "high": "high", "low": "low", "close": "close",
    "avg": "avg", "peak_volume": "peak_volume", "tick_count": "tick_count",
}


def price_stats(price: str = "price") -> dict[str, Column]:
    """Low, high and plain (unweighted) mean of non-null prices; NaN ranks above every number."""
    return {"low": F.min(price), "high": F.max(price), "avg": F.avg(price)}


def open_close(price: str = "price", time: str = "event_time_aest", tie_break: str | None = "message_id"):
    """Price at the earliest and latest non-null time; ties go to the smallest / largest ``tie_break``.

    A null price on that tick stays null.  With ``tie_break=None`` ties are
    arbitrary but the aggregation can stay hash-based.
    """
    t = F.col(time)
    order = F.when(t.isNotNull(), F.struct(t, F.col(tie_break))) if tie_break else t
    return {"open": F.min_by(price, order), "close": F.max_by(price, order)}


def peak_volume(volume: str = "volume") -> dict[str, Column]:
    """Maximum of a rolling 24-hour volume (never summed)."""
    return {"peak_volume": F.max(volume)}


def tick_count(id_col: str = "message_id") -> dict[str, Column]:
    """Ticks with a non-null id, whatever their price."""
    return {"tick_count": F.count(id_col)}


def ohlc(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    price: str = "price",
    volume: str = "volume",
    id_col: str = "message_id",
    tie_break: str | None = "message_id",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Bars per ``keys``: open, high, low, close, avg, peak volume and tick count in one aggregation."""
    names = {**_DEFAULT_NAMES, **(names or {})}
    measures = {
        **open_close(price, time, tie_break),
        **price_stats(price),
        **peak_volume(volume),
        **tick_count(id_col),
    }
    return df.groupBy(*keys).agg(*[measures[k].alias(names[k]) for k in _DEFAULT_NAMES])


def daily_bars(
    silver: DataFrame,
    config: FeedConfig = DEFAULT_CONFIG,
    now: _dt.datetime | None = None,
    tie_break: str | None = "message_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Silver ticks -> gold daily bars per (trade_date, asset, currency), and per ``by`` if given.

    ``trade_date`` is the calendar date of the market wall clock
    ``event_time_aest``; null dates and assets form their own groups.  Adds
    the surrogate key and the audit time (one value per run).
    """
    names = {
        "open": "daily_open", "high": "daily_high", "low": "daily_low", "close": "daily_close",
        "avg": "daily_avg", "peak_volume": "peak_24h_volume",
    }
    with_date = silver.withColumn("trade_date", trade_date("event_time_aest"))
    bars = ohlc(with_date, [*by, "trade_date", "asset", "currency"], "event_time_aest", tie_break=tie_break, names=names)
    return bars.select(
        *by,
        surrogate_key("trade_date", "asset", "currency").alias("daily_summary_pk"),
        "trade_date", "asset", "currency", "daily_open", "daily_high", "daily_low", "daily_close",
        "daily_avg", "peak_24h_volume", "tick_count",
        audit_time(now).alias("_transformed_at_utc"),
    )
