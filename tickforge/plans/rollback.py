"""Withdraw what a faulty ingest period landed, as if it had never arrived."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG, FeedConfig
from tickforge.functions.keys import concat_key
from tickforge.functions.timefn import timestamp_literal
from tickforge.plans.silver import silver, with_trade_date
from tickforge.sources.feed import BRONZE_COLUMNS
from tickforge.sources.key_index import key_index
from tickforge.sources.storage import saved
from tickforge.sources.tables import resume_merges, write_upsert
from tickforge.streaming.upserts import GoldMaintainer

#: Column by which a bronze table is partitioned, so that a withdrawal rewrites only its own days.
LANDED_ON = "landed_on"


def by_landing_date(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their UTC landing date."""
    days = F.floor(F.unix_seconds("_ingested_at") / 86_400).cast("int")
    return bronze.select(*BRONZE_COLUMNS, F.date_from_unix_date(days).alias(LANDED_ON))


def withdraw_landings(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    gold_location: str,
    withdrawn_location: str,
    first: _dt.datetime,
    end: _dt.datetime,
    config: FeedConfig = DEFAULT_CONFIG,
) -> None:
    """Move the bronze rows landed from ``first`` to just before ``end`` to a table of their own, and correct silver and gold.

    A message that also landed at another time falls back to its latest copy from there; the others leave silver.
    Only bars whose figures change are written.  Bronze is partitioned by LANDED_ON.  It gives up its rows last: a
    withdrawal that stops part-way starts again from them, and one that is complete finds nothing more to do.
    """
    for location in (bronze_location, silver_location, gold_location):
        resume_merges(spark, location)
    bronze = spark.read.parquet(bronze_location)
    at = F.col("_ingested_at")
    period = (at >= timestamp_literal(first)) & (at < timestamp_literal(end))
    period = period & F.col(LANDED_ON).between(F.lit(first.date()), F.lit(end.date()))
    if bronze.where(period).isEmpty():
        return
    folder = f"{withdrawn_location.rstrip('/')}/period={first:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}"
    bronze.where(period).drop(LANDED_ON).write.mode("overwrite").parquet(folder)
    withdrawn = spark.read.parquet(folder)

    messages = withdrawn.select("message_id").distinct()
    left = bronze.where(~period).join(messages, "message_id", "left_semi")
    fallback = saved(with_trade_date(silver(left, config)), "withdrawal")
    currencies = F.explode(F.array(*map(F.lit, config.currencies))).alias("currency")
    keys = messages.select("message_id", currencies).select(concat_key("message_id", "currency").alias("primary_key"))
    maintainer = GoldMaintainer(silver_location, gold_location, config)
    maintainer.note_touched(fallback, keys)
    places = key_index(spark, silver_location, ["primary_key"], ["trade_date"]).places(keys)
    write_upsert(fallback, silver_location, ["primary_key"], ["trade_date"], check_unique=False, removed=places)
    maintainer.update_bars(spark)
    write_upsert(bronze.limit(0), bronze_location, ["message_id", "_ingested_at"], [LANDED_ON], key_fixes_partition=True,
                 check_unique=False, removed=bronze.where(period).select("message_id", "_ingested_at", LANDED_ON))
