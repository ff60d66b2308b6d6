"""Repairs of stored tables and lost quotes, compared with brute force."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from tests import brute
from tests.compare import assert_same
from tickforge.functions.timefn import timestamp_literal
from tickforge.operators.bars import GOLD_COLUMNS
from tickforge.operators.recovery import repaired_ticks
from tickforge.plans import gold_jobs, repair_jobs
from tickforge.plans.gold import gold, read_gold, rebuild_dates, repair_gold, write_gold
from tickforge.plans.silver import SILVER_COLUMNS, read_silver, refresh_silver, silver, write_silver
from tickforge.sources.feed import BRONZE_SCHEMA, read_bronze
from tickforge.sources.tables import pending_merges

BAR = ["trade_date", "asset", "currency"]
FIGURES = [c for c in GOLD_COLUMNS if c != "_transformed_at_utc"]


def _bronze_rows(spark, folder):
    return [r.asDict() for r in read_bronze(spark, folder).collect()]


def test_late_repair_rebuilds_only_stale_dates(spark, sf0001):
    full = brute.gold(brute.silver(_bronze_rows(spark, sf0001)))
    stale = {r.trade_date for r in gold_jobs.gold_drift_vs_full(spark, sf0001).collect()}
    got = repair_jobs.gold_late_repair(spark, sf0001).collect()
    assert_same(got, full, BAR, FIGURES)
    assert stale and {r.trade_date for r in got if r.repaired} == stale
    assert all(r.repaired == (r.trade_date in stale) for r in got)
    stamps = {r._transformed_at_utc for r in got if r.repaired}
    assert len(stamps) == 1 and max(r._transformed_at_utc for r in got if not r.repaired) < min(stamps)


def test_second_repair_changes_nothing(spark, sf0001, scratch):
    silver_loc, gold_loc = scratch + "/silver", scratch + "/gold"
    bronze = read_bronze(spark, sf0001)
    write_silver(silver(bronze), silver_loc)
    # Old figures on every date, and bars of a date that silver no longer has.
    early = bronze.where(bronze._ingested_at <= timestamp_literal(gold_jobs.FIRST_RUN_CUTOFF))
    bars = gold(silver(early)).collect()
    extra = [(*("gone", dt.date(2020, 1, 1), "x", "AUD"), *[1.0] * 6, 1, bars[0]._transformed_at_utc)]
    write_gold(spark.createDataFrame([*map(tuple, bars), *extra], gold(silver(early)).schema), gold_loc)
    assert repair_gold(spark, silver_loc, gold_loc)
    first = sorted(map(tuple, read_gold(spark, gold_loc).collect()), key=repr)
    assert not any(r[1] == dt.date(2020, 1, 1) for r in first)
    assert repair_gold(spark, silver_loc, gold_loc) == []
    assert repr(sorted(map(tuple, read_gold(spark, gold_loc).collect()), key=repr)) == repr(first)


def test_interrupted_silver_refresh_is_completed(spark, sf0001):
    got = repair_jobs.silver_crash_replay(spark, sf0001).collect()
    assert_same(got, brute.silver(_bronze_rows(spark, sf0001)), ["primary_key"], SILVER_COLUMNS)


def test_refresh_after_interruption_leaves_nothing_pending(spark, sf0001, scratch):
    bronze = read_bronze(spark, sf0001)
    refresh_silver(spark, bronze.where(bronze._ingested_at <= timestamp_literal(gold_jobs.FIRST_RUN_CUTOFF)), scratch, full=True)
    repair_jobs.stage_upsert(repair_jobs.new_rows(spark, bronze, scratch), scratch, ["primary_key"], ["trade_date"], check_unique=False)
    assert len(pending_merges(spark, scratch)) == 1
    refresh_silver(spark, bronze, scratch)
    assert pending_merges(spark, scratch) == []
    before = sorted(map(tuple, read_silver(spark, scratch).collect()), key=repr)
    refresh_silver(spark, bronze, scratch)
    assert repr(sorted(map(tuple, read_silver(spark, scratch).collect()), key=repr)) == repr(before)


def _mended(raw):
    """Tick fields of a payload after the repairs, the slow way."""
    asset, *numbers, seconds = brute.parse(raw)
    try:
        data = json.loads(raw).get("data") or {}
    except (ValueError, AttributeError):
        data = {}
    for i, name in enumerate(("price_aud", "price_usd", "volume_aud", "volume_usd")):
        text = data.get(name) if isinstance(data, dict) else None
        if numbers[i] is None and isinstance(text, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII):
            numbers[i] = float(text)
    if seconds is not None:
        seconds = next((seconds // unit for unit in (1, 1000, 10**6) if brute.MIN_S <= seconds // unit <= brute.MAX_S), seconds)
    return None if asset is None else asset.strip(" ").lower(), *numbers, seconds


def test_bad_ticks_are_mended(spark, sf001):
    rows = _bronze_rows(spark, sf001)
    before = {r["primary_key"]: r for r in brute.silver(rows)}
    expected = []
    for mid, row in brute.latest_copies(rows).items():
        asset, pa, pu, va, vu, seconds = _mended(row["raw_payload"])
        for currency, price, volume in (("AUD", pa, va), ("USD", pu, vu)):
            new = {**before[mid + currency], "asset": asset, "event_time_aest": brute.melbourne(seconds), "price": price, "volume": volume}
            if repr(new) != repr(before[mid + currency]):
                expected.append(new)
    assert expected
    assert_same(repair_jobs.bad_tick_recovery(spark, sf001).collect(), expected, ["primary_key"], SILVER_COLUMNS)


@pytest.mark.parametrize("given, seconds", [
    (1_775_345_400, 1_775_345_400), (1_775_345_400_999, 1_775_345_400), (1_775_345_400_999_999, 1_775_345_400),
    (-62_135_596_800_001, -62_135_597), (9_223_372_036_854_775_807, 9_223_372_036_854_775_807), (-5, -5),
])
def test_quote_times_in_other_units(spark, given, seconds):
    when = dt.datetime(2026, 4, 5)
    raw = '{"data": {"asset": "  Gold Coin ", "price_aud": "1e2", "price_usd": "7 ", "source_timestamp": %d}}' % given
    row = repaired_ticks(spark.createDataFrame([("m", raw, when, when)], BRONZE_SCHEMA)).first()
    assert row.repaired.source_timestamp == seconds
    assert (row.repaired.asset, row.repaired.price_aud, row.repaired.price_usd) == ("gold coin", 100.0, None)


def test_rebuilt_dates_match_silver(spark, sf0001, scratch):
    write_silver(silver(read_bronze(spark, sf0001)), scratch + "/silver")
    write_gold(gold(read_silver(spark, scratch + "/silver")), scratch + "/gold")
    before = read_gold(spark, scratch + "/gold").collect()
    rebuild_dates(spark, scratch + "/silver", scratch + "/gold", [["2026-03-10"], [None]])
    after = read_gold(spark, scratch + "/gold").collect()
    assert_same(after, before, BAR, FIGURES)
    newer = {r.trade_date for r in after} - {r.trade_date for r in after if r._transformed_at_utc == before[0]._transformed_at_utc}
    assert newer <= {dt.date(2026, 3, 10), None}
