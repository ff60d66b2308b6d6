"""Data tests on small made-up tables, and the silver and gold test reports on the feed."""

from __future__ import annotations

import datetime as dt

from tests import brute
from tickforge.operators import quality as q
from tickforge.plans import bronze_jobs, gold_jobs, silver_jobs
from tickforge.sources.feed import read_bronze


def test_row_and_value_checks(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("a", 500000.0), ("b", None), ("B", -0.01), (None, 500000.01), ("c", float("nan"))],
        "k string, v double",
    )
    assert [(r.value, r.n_records) for r in q.check_unique(df, "k").collect()] == [("a", 2)]
    assert q.check_not_null(df, "k").count() == 1
    bad_values = {(r.value, r.n_records) for r in q.check_accepted_values(df, "k", ["a", "b"]).collect()}
    assert bad_values == {("B", 1), ("c", 1)}
    out = {r.v for r in q.check_between(df, "v", 0, 500000).collect() if r.v == r.v}
    assert out == {-0.01, 500000.01}
    assert q.check_between(df, "v", 0, 500000).count() == 3  # NaN ranks above every number
    assert q.check_between(df, "v", low=0).count() == 1


def test_expression_check_null_and_nan(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1.0, 2.0), (2.0, 1.0), (None, 1.0), (nan, 1.0), (1.0, nan), (nan, nan)], "o double, c double"
    )
    failing = q.check_expression(df, "c >= o").collect()
    assert len(failing) == 2  # (2, 1) and open NaN with a number close


def test_recency_and_freshness(spark):
    newest = dt.datetime(2026, 4, 25, 21, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(newest,)], "t timestamp")
    grades = []
    for minutes in (30, 120, 780, 1500):
        now = newest + dt.timedelta(minutes=minutes)
        rec = q.recency(df, "t", dt.timedelta(hours=1), now).first().status
        fresh = q.freshness(df, "t", now=now).first()
        grades.append((rec, fresh.status, fresh.age_seconds))
    assert grades == [("pass", "pass", 1800), ("fail", "pass", 7200), ("fail", "warn", 46800), ("fail", "error", 90000)]
    empty = spark.createDataFrame([], "t timestamp")
    assert q.recency(empty, "t", dt.timedelta(hours=1)).first().status == "fail"
    assert q.freshness(empty, "t").first().status == "error"


def test_bronze_source_tests_offsets(spark, sf001):
    rows = {r.offset_minutes: (r.recency, r.freshness) for r in bronze_jobs.bronze_source_tests(spark, sf001).collect()}
    assert rows == {30: ("pass", "pass"), 120: ("fail", "pass"), 780: ("fail", "warn"), 1500: ("fail", "error")}


def test_silver_report_matches_brute_force(spark, sf001):
    silver = brute.silver([r.asDict() for r in read_bronze(spark, sf001).collect()])
    keys = [r["primary_key"] for r in silver if r["primary_key"] is not None]
    assets = {r["asset"] for r in silver if r["asset"] is not None and r["asset"] not in ("bitcoin", "ethereum")}
    price = sum(1 for r in silver if r["price"] is not None and (r["price"] != r["price"] or not 0 <= r["price"] <= 500000))
    expected = [
        ("unique", "primary_key", len(keys) - len(set(keys))),
        ("not_null", "primary_key", sum(r["primary_key"] is None for r in silver)),
        ("accepted_values", "asset", len(assets)),
        ("between", "price", price),
        ("accepted_values", "currency", 0),
        ("not_null", "event_time_aest", sum(r["event_time_aest"] is None for r in silver)),
        ("not_null", "_ingested_at_utc", 0),
    ]
    got = [(r.check, r.column, r.failures) for r in silver_jobs.silver_tests(spark, sf001).collect()]
    assert got == expected


def test_gold_report_has_nine_checks(spark, sf0001):
    report = gold_jobs.gold_tests(spark, sf0001).collect()
    assert [(r.check, r.column) for r in report] == [
        ("expression_is_true", "daily_high >= daily_low"), ("unique", "daily_summary_pk"),
        ("not_null", "daily_summary_pk"), ("not_null", "trade_date"), ("accepted_values", "asset"),
        ("accepted_values", "currency"), ("not_null", "daily_open"), ("not_null", "daily_close"),
        ("between", "tick_count"),
    ]
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in report)
