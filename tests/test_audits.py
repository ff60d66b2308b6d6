"""Feed audits compared with brute-force versions."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

from tests import brute
from tickforge.plans import bronze_jobs, gold_jobs
from tickforge.sources.feed import read_bronze, read_feed_table


def _rows(spark, folder):
    return [r.asDict() for r in read_bronze(spark, folder).collect()]


def test_redelivery_audit(spark, sf001):
    by_id = defaultdict(list)
    for r in _rows(spark, sf001):
        by_id[r["message_id"]].append(r["_ingested_at"])
    expected = {k: (len(v), len(set(v)), min(v), max(v)) for k, v in by_id.items() if len(v) >= 2}
    got = {r.message_id: (r.copies, r.batches, r.first_ingested_at, r.last_ingested_at)
           for r in bronze_jobs.redelivery_audit(spark, sf001).collect()}
    assert got == expected


def _latest_ticks(rows):
    out = []
    for mid, r in brute.latest_copies(rows).items():
        out.append((mid, r["_ingested_at"], *brute.parse(r["raw_payload"])))
    return out


def _nan_key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_repeated_quotes(spark, sf001):
    groups = defaultdict(list)
    for mid, _, asset, pa, pu, va, vu, ts in _latest_ticks(_rows(spark, sf001)):
        if asset is not None and ts is not None:
            groups[(asset, ts, *map(_nan_key, (pa, pu, va, vu)))].append(mid)
    expected = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {}
    for r in bronze_jobs.repeated_quote_audit(spark, sf001).collect():
        key = (r.asset, r.source_timestamp, *map(_nan_key, (r.price_aud, r.price_usd, r.volume_aud, r.volume_usd)))
        got[key] = (r.message_count, r.first_message_id, r.last_message_id)
    assert got == expected


def test_late_ticks(spark, sf001):
    expected = {}
    for mid, landed, asset, *_, ts in _latest_ticks(_rows(spark, sf001)):
        if ts is None or not brute.MIN_S <= ts <= brute.MAX_S:
            continue
        late = int((landed.replace(tzinfo=dt.timezone.utc).timestamp() - ts))
        if late > 86400:
            expected[mid] = (asset, brute.melbourne(ts).date(), late)
    got = {r.message_id: (r.asset, r.trade_date, r.lateness_seconds)
           for r in bronze_jobs.late_tick_audit(spark, sf001).collect()}
    assert got == expected


def test_smoke_round_trip(spark, sf001):
    arrivals = defaultdict(list)
    for r in _rows(spark, sf001):
        try:
            obj = json.loads(r["raw_payload"])
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("id"), str):
            arrivals[obj["id"]].append(r["_ingested_at"])
    expected = {}
    for p in read_feed_table(spark, sf001, "smoke_probes").collect():
        seen = arrivals.get(p.probe_id, [])
        first = min(seen) if seen else None
        status = "missing" if first is None else ("delivered" if first <= p.sent_at + dt.timedelta(hours=2) else "late")
        expected[p.probe_id] = (first, len(seen), status)
    got = {r.probe_id: (r.first_received_at, r.copies, r.status)
           for r in bronze_jobs.smoke_round_trip(spark, sf001).collect()}
    assert got == expected


def test_missing_bar_days(spark, sf001):
    gold = brute.gold(brute.silver(_rows(spark, sf001)))
    dates = defaultdict(set)
    for r in gold:
        if r["trade_date"] is not None and r["asset"] is not None:
            dates[(r["asset"], r["currency"])].add(r["trade_date"])
    expected = set()
    for (a, c), ds in dates.items():
        d = min(ds) + dt.timedelta(days=1)
        while d < max(ds):
            if d not in ds:
                expected.add((a, c, d))
            d += dt.timedelta(days=1)
    got = {(r.asset, r.currency, r.trade_date) for r in gold_jobs.missing_bar_days(spark, sf001).collect()}
    assert got == expected


def test_freshness_history(spark, sf001):
    landed = sorted({r["_ingested_at"] for r in _rows(spark, sf001)})
    got = bronze_jobs.freshness_history(spark, sf001).collect()
    assert len(got) == 1344
    for r in got[::97]:
        newest = max((t for t in landed if t <= r.as_of), default=None)
        assert r.newest == newest
        if newest is None:
            assert r.recency == "fail" and r.freshness == "error"
        else:
            age = int((r.as_of - newest).total_seconds())
            assert r.age_seconds == age
            assert r.recency == ("pass" if age <= 3600 else "fail")
            assert r.freshness == ("error" if age > 86400 else "warn" if age > 43200 else "pass")


def test_latency_quantiles_rank_bounds(spark, sf001):
    per_msg = {}
    for r in _rows(spark, sf001):
        ts = brute.parse(r["raw_payload"])[5]
        if ts is None or not brute.MIN_S <= ts <= brute.MAX_S:
            continue
        cur = per_msg.get(r["message_id"])
        per_msg[r["message_id"]] = (ts, min(r["_ingested_at"], cur[1]) if cur else r["_ingested_at"])
    by_day = defaultdict(list)
    for ts, first in per_msg.values():
        by_day[first.date()].append(first.replace(tzinfo=dt.timezone.utc).timestamp() - ts)
    got = bronze_jobs.ingest_latency_quantiles(spark, sf001).collect()
    assert {r.ingest_date: r.messages for r in got} == {d: len(v) for d, v in by_day.items()}
    for r in got:
        delays = by_day[r.ingest_date]
        n = len(delays)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(d <= v + 1e-6 for d in delays) / n >= q - 0.01
            assert sum(d < v - 1e-6 for d in delays) / n <= q + 0.01


def test_environment_routing_keeps_every_row(spark, sf001):
    rows = _rows(spark, sf001)
    expected = defaultdict(int)
    for r in rows:
        try:
            env = json.loads(r["raw_payload"])["metadata"]["environment"]
        except (ValueError, TypeError, KeyError):
            env = None
        expected[env if isinstance(env, str) and env else "unknown"] += 1
    got = defaultdict(int)
    for r in bronze_jobs.environment_routing(spark, sf001).collect():
        got[r.environment] += 1
    assert got == expected
