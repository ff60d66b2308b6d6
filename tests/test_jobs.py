"""Runnable jobs that no other test covers, each compared with brute force over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from tests import brute
from tests.compare import assert_same, same_value
from tickforge.operators.bars import GOLD_COLUMNS
from tickforge.plans import bronze_jobs, gold_jobs, silver_jobs, stream_jobs
from tickforge.plans.gold import gold
from tickforge.plans.silver import SILVER_COLUMNS, silver
from tickforge.sources.feed import BRONZE_SCHEMA, read_bronze

FIELDS = ["asset", "price_aud", "price_usd", "volume_aud", "volume_usd", "source_timestamp"]
BAR = ["trade_date", "asset", "currency"]


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return [r.asDict() for r in read_bronze(spark, sf0001).collect()]


@pytest.fixture(scope="module")
def silver_rows(rows):
    return brute.silver(rows)


@pytest.fixture(scope="module")
def bars(silver_rows):
    return brute.gold(silver_rows)


@pytest.mark.parametrize("job", ["daily_price_stats", "daily_open_close", "daily_peak_volume", "daily_tick_count", "surrogate_keys"])
def test_parts_of_daily_bars(spark, sf0001, bars, job):
    got = getattr(gold_jobs, job)(spark, sf0001)
    assert_same(got.collect(), bars, BAR, got.columns)


def test_parsed_payloads(spark, sf0001, rows):
    got = silver_jobs.json_parse(spark, sf0001).collect()
    assert len(got) == len(rows)
    expected = {(r["message_id"], r["_ingested_at"]): brute.parse(r["raw_payload"]) for r in rows}
    for r in got:
        parsed = tuple(r.parsed.data) if r.parsed and r.parsed.data else (None,) * 6
        assert all(map(same_value, parsed, expected[r.message_id, r._ingested_at]))


def test_latest_ticks_and_their_json(spark, sf0001, rows):
    ticks = [dict(zip(["message_id", "_ingested_at_utc", *FIELDS], (mid, r["_ingested_at"], *brute.parse(r["raw_payload"]))))
             for mid, r in brute.latest_copies(rows).items()]
    assert_same(silver_jobs.flatten_tick(spark, sf0001).collect(), ticks, ["message_id"], ["_ingested_at_utc", *FIELDS])
    encoded = [{"message_id": r.message_id, **json.loads(bytes(r.json))} for r in silver_jobs.json_encode(spark, sf0001).collect()]
    assert all(len(r) == 7 for r in encoded)
    assert_same(encoded, ticks, ["message_id"], FIELDS)
    pairs = [{"message_id": t["message_id"], "asset": t["asset"], "source_timestamp": t["source_timestamp"], "currency": c,
              "price": t[f"price_{c.lower()}"], "volume": t[f"volume_{c.lower()}"]} for t in ticks for c in ("AUD", "USD")]
    assert_same(silver_jobs.currency_unpivot(spark, sf0001).collect(), pairs, ["message_id", "currency"], list(pairs[0]))


def test_times_dates_and_keys(spark, sf0001, rows, silver_rows):
    local = {r["message_id"]: r["event_time_aest"] for r in silver_rows if r["event_time_aest"]}
    got = silver_jobs.local_event_time(spark, sf0001).collect()
    assert {r.message_id: r.event_time_aest for r in got} == local and len(got) == len(local)
    dates = silver_jobs.trade_dates(spark, sf0001).collect()
    assert {r.message_id: (r.trade_date, r.shifted_date) for r in dates} == {
        mid: (t.date(), t.date() - dt.timedelta(days=1)) for mid, t in local.items()}
    assert_same(silver_jobs.concat_keys(spark, sf0001).collect(), silver_rows, ["message_id", "currency"], ["primary_key"])
    stamped = silver_jobs.audit_timestamp(spark, sf0001).collect()
    assert {r.primary_key for r in stamped} == {r["primary_key"] for r in silver_rows}
    assert len({r._transformed_at_utc for r in stamped}) == 1


def test_row_checks(spark, sf0001, silver_rows, bars):
    outside = {r["primary_key"] for r in silver_rows if r["price"] is not None and not 0 <= r["price"] <= 500000}
    assert {r.primary_key for r in silver_jobs.price_out_of_range(spark, sf0001).collect()} == outside
    untimed = {r["primary_key"] for r in silver_rows if r["event_time_aest"] is None}
    assert {r.primary_key for r in silver_jobs.untimed_silver_rows(spark, sf0001).collect()} == untimed
    unknown = {r["asset"] for r in silver_rows} - {None, "bitcoin", "ethereum"}
    assert {r[0] for r in silver_jobs.unknown_assets(spark, sf0001).collect()} == unknown
    value = lambda x: math.inf if x is not None and math.isnan(x) else x
    falling = {r["daily_summary_pk"] for r in bars if r["daily_open"] is not None and r["daily_close"] is not None
               and value(r["daily_close"]) < value(r["daily_open"])}
    assert {r.daily_summary_pk for r in gold_jobs.close_not_below_open(spark, sf0001).collect()} == falling


def test_gold_report_counts(spark, sf0001, bars):
    known = {"asset": ("bitcoin", "ethereum"), "currency": ("AUD", "USD")}
    null = lambda c: sum(b[c] is None for b in bars)
    expected = {("not_null", c): null(c) for c in ("daily_summary_pk", "trade_date", "daily_open", "daily_close")}
    expected |= {("accepted_values", c): len({b[c] for b in bars} - {None, *values}) for c, values in known.items()}
    got = {(r["check"], r["column"]): r for r in gold_jobs.gold_tests(spark, sf0001).collect()}
    for key, failures in expected.items():
        assert got[key].failures == failures and got[key].status == ("fail" if failures else "pass"), key


def test_streams_match_full_builds(spark, sf0001, silver_rows, bars):
    assert_same(stream_jobs.stream_silver_upsert(spark, sf0001).collect(), silver_rows, ["primary_key"], SILVER_COLUMNS)
    figures = [c for c in GOLD_COLUMNS if c != "_transformed_at_utc"]
    assert_same(stream_jobs.stream_gold_bars(spark, sf0001).collect(), bars, BAR, figures)


def test_environment_label_of_digits_stays_text(spark, scratch):
    when = dt.datetime(2026, 4, 5)
    made = [(str(i), json.dumps({"metadata": {"environment": label}}), when, when) for i, label in enumerate(["007", "12"])]  # made-up labels
    spark.createDataFrame(made, BRONZE_SCHEMA).write.parquet(scratch + "/bronze_prices.parquet")
    assert {r.environment for r in bronze_jobs.environment_routing(spark, scratch).collect()} == {"007", "12"}
