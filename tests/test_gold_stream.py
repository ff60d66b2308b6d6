"""Bars maintained batch by batch equal a full rebuild, on made-up ticks."""

from __future__ import annotations

import datetime as dt
import json

from tickforge.plans.gold import gold, read_gold
from tickforge.plans.silver import silver
from tickforge.streaming.upserts import GoldMaintainer


def _batch(spark, landed, *ticks):
    rows = [(key, json.dumps({"data": {"asset": asset, "price_aud": price, "price_usd": price, "volume_aud": 1.0, "volume_usd": 1.0,
                                       "source_timestamp": quoted}}), landed, landed) for key, asset, price, quoted in ticks]
    return spark.createDataFrame(rows, "message_id string, raw_payload string, source_published_at timestamp, _ingested_at timestamp")


def test_moved_and_repeated_ticks(spark, scratch):
    day = 86_400
    start = 20_600 * day
    first = _batch(spark, dt.datetime(2026, 6, 1), ("1", "bitcoin", 5.0, start), ("2", "bitcoin", 7.0, start + 60), ("3", "ethereum", 2.0, start + 2 * day))
    again = _batch(spark, dt.datetime(2026, 6, 2), ("1", "bitcoin", 5.0, start), ("2", "bitcoin", 7.0, start + 60))
    moved = _batch(spark, dt.datetime(2026, 6, 3), ("3", "ethereum", 2.0, start + 5 * day), ("4", "bitcoin", 9.0, start + 5 * day))
    maintain = GoldMaintainer(scratch + "/silver", scratch + "/gold")
    stamp = lambda: {r.daily_summary_pk: r._transformed_at_utc for r in read_gold(spark, scratch + "/gold").collect()}

    maintain(first, 0)
    before = stamp()
    maintain(again, 1)
    assert stamp() == before  # the same ticks once more change no bar

    maintain(moved, 2)
    figures = [c for c in read_gold(spark, scratch + "/gold").columns if c != "_transformed_at_utc"]
    rebuilt = gold(silver(first.unionByName(again).unionByName(moved)))
    assert sorted(read_gold(spark, scratch + "/gold").select(*figures).collect()) == sorted(rebuilt.select(*figures).collect())
