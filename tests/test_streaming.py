"""Streams: ingest restart, merge streams over many micro-batches, alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same
from tickforge.operators.bars import GOLD_COLUMNS
from tickforge.plans.gold import read_gold
from tickforge.plans.silver import SILVER_COLUMNS, read_silver
from tickforge.sources.feed import MESSAGE_SCHEMA, read_bronze
from tickforge.streaming.ingest import default_checkpoint, ingest, read_bronze_table
from tickforge.streaming.upserts import GoldMaintainer, SilverMerger, run_merge_stream


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    source, bronze = scratch + "/source", scratch + "/bronze"
    checkpoint = default_checkpoint(bronze)
    # Message bodies made up for the test; one is not valid UTF-8.
    first = [("m1", b'{"data": {}}', 1772111752000), ("m1", b'{"data": {}}', 1772111752000),
             ("m2", b"\xff\xfe", 1772111753000)]
    _messages(spark, first).write.mode("append").parquet(source)
    ingest(spark, source, bronze, checkpoint)
    run1 = read_bronze_table(spark, bronze).collect()
    assert len(run1) == 3
    ingest(spark, source, bronze, checkpoint)
    assert read_bronze_table(spark, bronze).count() == 3
    _messages(spark, [("m3", b"{}", 1772111754000)]).write.mode("append").parquet(source)
    ingest(spark, source, bronze, checkpoint)
    rows = read_bronze_table(spark, bronze).collect()
    assert sorted(r.message_id for r in rows) == ["m1", "m1", "m2", "m3"]
    last = max(r._ingested_at for r in run1)
    assert [r for r in rows if r.message_id == "m3"][0]._ingested_at > last
    assert {r.source_published_at for r in rows if r.message_id == "m1"} == {dt.datetime(2026, 2, 26, 13, 15, 52)}


def _split_bronze(spark, folder, target, parts=6):
    """Land a small feed's bronze rows as several files, in landing order, for a multi-batch stream."""
    ranked = read_bronze(spark, folder).withColumn("_bucket", F.ntile(parts).over(Window.orderBy("_ingested_at")))
    for b in range(1, parts + 1):
        ranked.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.mode("append").parquet(target)


def test_merge_streams_match_full_builds(spark, sf0001, scratch):
    source = scratch + "/bronze_files"
    _split_bronze(spark, sf0001, source)
    rows = [r.asDict() for r in read_bronze(spark, sf0001).collect()]
    expected_silver = brute.silver(rows)
    expected_gold = brute.gold(expected_silver)
    silver_loc, gold_loc = scratch + "/silver", scratch + "/gold"
    run_merge_stream(spark, source, scratch + "/ck_silver", SilverMerger(silver_loc), max_files_per_trigger=1)
    got = [r.asDict() for r in read_silver(spark, silver_loc).collect()]
    assert_same(got, expected_silver, ["primary_key"], SILVER_COLUMNS)
    g_silver, g_gold = scratch + "/gsilver", scratch + "/ggold"
    run_merge_stream(spark, source, scratch + "/ck_gold", GoldMaintainer(g_silver, g_gold), max_files_per_trigger=2)
    got = [r.asDict() for r in read_gold(spark, g_gold).collect()]
    cols = [c for c in GOLD_COLUMNS if c != "_transformed_at_utc"]
    assert_same(got, expected_gold, ["trade_date", "asset", "currency"], cols)


def test_merge_stream_restart_gives_same_table(spark, sf0001, scratch):
    source = scratch + "/bronze_files"
    _split_bronze(spark, sf0001, source, parts=4)
    silver_loc, ck = scratch + "/silver", scratch + "/ck"
    query = run_merge_stream(spark, source, ck, SilverMerger(silver_loc), max_files_per_trigger=1)
    before = sorted(tuple(r) for r in read_silver(spark, silver_loc).collect())
    run_merge_stream(spark, source, ck, SilverMerger(silver_loc), max_files_per_trigger=1)
    after = sorted(tuple(r) for r in read_silver(spark, silver_loc).collect())
    assert before == after
    assert query.lastProgress is not None
