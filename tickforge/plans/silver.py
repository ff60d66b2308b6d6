"""Bronze -> silver: latest copy per message, payload parsed, one row per currency.

Plan shape: the payload is parsed on every copy first, so the single shuffle
(on ``message_id``, for the latest-copy dedup) moves small typed rows instead
of raw JSON text; copies that share a landing time are identical, so
parsing before or after the dedup gives the same rows.  The unpivot is one
generator pass.  The stored table is partitioned by trade date, which the
gold lookback prunes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG, FeedConfig
from tickforge.functions.keys import concat_key
from tickforge.functions.payload import TICK_FIELDS
from tickforge.functions.timefn import to_local, trade_date
from tickforge.operators.dedup import dedup_latest
from tickforge.operators.incremental import after_high_water_mark
from tickforge.operators.reshape import currency_groups, parsed_ticks, unpivot_groups
from tickforge.sources.feed import DAY_MICROS, LANDING_DAY
from tickforge.sources.storage import saved, table_exists
from tickforge.sources.tables import overwrite_table, progress_mark, resume_merges, write_upsert

SILVER_COLUMNS = [
    "primary_key", "message_id", "_ingested_at_utc", "asset", "event_time_aest", "currency", "price", "volume",
]
TICK_COLUMNS = ["message_id", "_ingested_at_utc"] + [n for n, _ in TICK_FIELDS]


def parsed_bronze(bronze: DataFrame, config: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """A stored copy of all bronze rows with tick fields in place of the payload, for jobs that build silver more than once."""
    return saved(parsed_ticks(bronze, fields=config.tick_fields).withColumnRenamed("_ingested_at_utc", "_ingested_at"), "parsed_bronze")


def latest_ticks(bronze: DataFrame, config: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """One parsed tick per message id, from its most recently landed copy.

    ``bronze`` may have been parsed already, by :func:`parsed_bronze`.
    """
    if "raw_payload" in bronze.columns:
        ticks = parsed_ticks(bronze, fields=config.tick_fields)
    else:
        ticks = bronze.select("message_id", F.col("_ingested_at").alias("_ingested_at_utc"), *[n for n, _ in config.tick_fields])
    return dedup_latest(ticks, ["message_id"], ["_ingested_at_utc"], tie_break=[n for n, _ in config.tick_fields])


def unpivot_ticks(ticks: DataFrame, config: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wide ticks -> one row per currency (message_id, asset, source_timestamp, currency, price, volume)."""
    keep = [c for c in ticks.columns if c not in {config.price_field(x) for x in config.currencies}
            and c not in {config.volume_field(x) for x in config.currencies}]
    return unpivot_groups(ticks, keep, currency_groups(config), "currency", ["price", "volume"])


def silver_from_ticks(ticks: DataFrame, config: FeedConfig = DEFAULT_CONFIG, keep_epoch: bool = False,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Latest wide ticks -> silver rows (plus ``source_timestamp`` when ``keep_epoch``, and the columns ``keep``)."""
    long = unpivot_ticks(ticks, config)
    cols = [
        concat_key("message_id", "currency").alias("primary_key"),
        "message_id",
        "_ingested_at_utc",
        "asset",
        to_local("source_timestamp", config.zone).alias("event_time_aest"),
        "currency",
        "price",
        "volume",
    ]
    if keep_epoch:
        cols.append("source_timestamp")
    return long.select(*cols, *keep)


def silver(bronze: DataFrame, config: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze rows -> silver rows, one per distinct message and currency of ``config``."""
    return silver_from_ticks(latest_ticks(bronze, config), config)


def with_trade_date(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.withColumn("trade_date", trade_date("event_time_aest"))


def write_silver(silver_rows: DataFrame, location: str) -> None:
    """Create or replace the silver table, partitioned by trade date, with its record of progress."""
    overwrite_table(with_trade_date(silver_rows), location, ["trade_date"], progress="_ingested_at_utc")


def read_silver(spark: SparkSession, location: str, with_date: bool = False) -> DataFrame:
    df = spark.read.parquet(location)
    return df.select(*SILVER_COLUMNS, *(["trade_date"] if with_date else []))


def refresh_silver(
    spark: SparkSession, bronze: DataFrame, location: str, config: FeedConfig = DEFAULT_CONFIG, full: bool = False
) -> list:
    """Build silver in full, or merge in only the bronze rows landed after the stored high-water mark.

    The mark is the newest ``_ingested_at_utc`` in the stored table, which every
    build and refresh records; silver itself is not scanned for it.  Rows at or below it are not read (a full refresh recovers rows that landed late
    with an old landing time).  New rows are deduplicated among themselves
    and merged on ``primary_key``: a redelivered message replaces its rows.
    """
    resume_merges(spark, location)
    if full or not table_exists(spark, location):
        write_silver(silver(bronze, config), location)
        return []
    # One row per (message, currency) after the dedup, so keys are unique by construction.
    return write_upsert(new_rows(spark, bronze, location, config), location, ["primary_key"], ["trade_date"], check_unique=False,
                        progress="_ingested_at_utc")


def new_rows(spark: SparkSession, bronze: DataFrame, location: str, config: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver rows, with trade date, of the bronze landed after the newest row of the stored table.

    Of bronze that is stored by landing day, the days before that row's are not read.
    """
    mark = progress_mark(spark, location, "_ingested_at_utc")
    if mark is not None and LANDING_DAY in bronze.columns:
        bronze = bronze.where(F.col(LANDING_DAY) >= mark // DAY_MICROS)
    return with_trade_date(silver(after_high_water_mark(bronze, "_ingested_at", mark), config))
