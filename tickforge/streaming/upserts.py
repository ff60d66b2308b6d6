"""Streams that keep silver and gold current by merging every micro-batch.

No watermark is used: late ticks are never dropped.  Redelivered copies are
absorbed by the keyed merge (a stored row is replaced only by a row landed
at the same time or later), so batch boundaries do not change the final
tables, and a replayed batch merges to the same result.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickforge.config import DEFAULT_CONFIG, FeedConfig
from tickforge.functions.timefn import utcnow
from tickforge.plans.gold import gold
from tickforge.plans.silver import read_silver, silver, with_trade_date
from tickforge.sources.key_index import key_index
from tickforge.sources.messages import read_bronze_stream
from tickforge.sources.storage import delete_own_path, list_folders, path_exists, saved, table_exists, write_small_file
from tickforge.sources.tables import in_partitions, partition_values, resume_merges, write_upsert

GROUP_KEYS = ["trade_date", "asset", "currency"]
#: Column that tells when a bar was computed; it is no figure of the bar.
STAMP = "_transformed_at_utc"


def merge_silver_batch(batch: DataFrame, silver_location: str, config: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """Shape one bronze micro-batch as silver and merge it; returns the merged update rows."""
    updates = with_trade_date(silver(batch, config))
    write_upsert(updates, silver_location, ["primary_key"], ["trade_date"], keep_newer="_ingested_at_utc")
    return updates


class SilverMerger:
    """``foreachBatch`` function merging each bronze micro-batch into silver."""

    def __init__(self, silver_location: str, config: FeedConfig = DEFAULT_CONFIG):
        self.silver_location = silver_location
        self.config = config

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_silver_batch(batch, self.silver_location, self.config)


class GoldMaintainer:
    """``foreachBatch`` function: merge the batch into silver, then recompute the bars it touches.

    The touched bars are the (trade_date, asset, currency) groups of the new
    rows and of the stored rows they replace.  They are written to a journal
    before silver changes.  A run that stops between the two merges leaves its
    entry open, and the next batch of any run recomputes those bars too.

    Only the touched dates' silver partitions are read.  Bars whose figures
    changed are merged into gold with the batch's processing time, bars left
    without ticks are removed, and all others keep their time.
    """

    def __init__(self, silver_location: str, gold_location: str, config: FeedConfig = DEFAULT_CONFIG):
        self.silver_location = silver_location
        self.gold_location = gold_location
        self.config = config
        self.journal = f"{gold_location.rstrip('/')}_journal"
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = saved(with_trade_date(silver(batch, self.config)), "gold_stream")
        resume_merges(spark, self.silver_location)
        resume_merges(spark, self.gold_location)
        self.note_touched(updates)
        write_upsert(updates, self.silver_location, ["primary_key"], ["trade_date"], keep_newer="_ingested_at_utc")
        self.update_bars(spark)

    def note_touched(self, updates: DataFrame, keys: DataFrame | None = None) -> None:
        """Write a journal entry with the groups of the updates and of the stored rows that have one of their keys.

        ``keys`` holds the ``primary_key`` of all rows that will change, if some have no update but are removed.
        """
        spark = updates.sparkSession
        keys = updates if keys is None else keys
        groups = updates.select(*GROUP_KEYS)
        if table_exists(spark, self.silver_location):
            places = key_index(spark, self.silver_location, ["primary_key"], ["trade_date"]).places(keys)
            stored = read_silver(spark, self.silver_location, with_date=True).where(in_partitions(["trade_date"], partition_values(places, ["trade_date"])))
            groups = groups.unionByName(stored.join(keys.select("primary_key"), "primary_key", "left_semi").select(*GROUP_KEYS))
        entry = f"{self.journal}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        groups.distinct().write.parquet(entry)
        self.written.append(entry)

    def open_entries(self, spark: SparkSession) -> list[str]:
        """Complete journal entries whose bars have not been stored yet."""
        entries = [f"{self.journal}/{name}" for name in list_folders(spark, self.journal)]
        return [e for e in entries if path_exists(spark, e + "/_SUCCESS") and not path_exists(spark, e + "/_STORED")]

    def update_bars(self, spark: SparkSession) -> None:
        """Compute the bars of all open journal entries from silver, and merge the changed ones into gold."""
        entries = self.open_entries(spark)
        groups = spark.read.schema("trade_date date, asset string, currency string").parquet(*entries).distinct()
        in_dates = in_partitions(["trade_date"], partition_values(groups, ["trade_date"]))
        touched = lambda rows: rows.join(groups, [rows[k].eqNullSafe(groups[k]) for k in GROUP_KEYS], "left_semi")
        rows = touched(read_silver(spark, self.silver_location, with_date=True).where(in_dates))
        bars = gold(rows.drop("trade_date"), self.config, utcnow())
        gone = None
        if table_exists(spark, self.gold_location):
            bars = saved(bars, "gold_stream")
            stored_bars = touched(spark.read.parquet(self.gold_location).select(*bars.columns).where(in_dates))
            # A redelivery can move a bar's only tick to another date.
            gone = stored_bars.join(bars.select("daily_summary_pk"), "daily_summary_pk", "left_anti")
            figures = [c for c in bars.columns if c != STAMP]
            changed = bars.select(*figures).exceptAll(stored_bars.select(*figures)).select("daily_summary_pk")
            bars = bars.join(changed, "daily_summary_pk", "left_semi").select(*bars.columns)
        write_upsert(bars, self.gold_location, ["daily_summary_pk"], ["trade_date"], key_fixes_partition=True,
                     check_unique=False, removed=gone)
        for entry in entries:
            write_small_file(spark, entry + "/_STORED", "")
            if entry in self.written:  # those of earlier runs stay, marked
                delete_own_path(spark, entry)


def run_merge_stream(
    spark: SparkSession, source: str, checkpoint: str, function, max_files_per_trigger: int | None = 200
):
    """Drain a bronze file stream through a ``foreachBatch`` merge function, then stop."""
    rows = read_bronze_stream(spark, source, max_files_per_trigger)
    query = (
        rows.writeStream.foreachBatch(function)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
