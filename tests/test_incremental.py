"""Incremental silver and gold refreshes compared with a brute-force model of both runs."""

from __future__ import annotations

import datetime as dt

from tests import brute
from tests.compare import assert_same, same_value
from tickforge.operators.bars import GOLD_COLUMNS
from tickforge.plans import gold_jobs, silver_jobs
from tickforge.plans.silver import SILVER_COLUMNS
from tickforge.sources.feed import read_bronze

CUTOFF = dt.datetime(2026, 4, 1)


def _two_runs(rows):
    first = [r for r in rows if r["_ingested_at"] <= CUTOFF]
    silver1 = {r["primary_key"]: r for r in brute.silver(first)}
    gold1 = {r["daily_summary_pk"]: r for r in brute.gold(list(silver1.values()))}
    mark = max(r["_ingested_at_utc"] for r in silver1.values())
    fresh = [r for r in rows if r["_ingested_at"] > mark]
    silver2 = dict(silver1)
    silver2.update({r["primary_key"]: r for r in brute.silver(fresh)})
    latest = max(r["trade_date"] for r in gold1.values() if r["trade_date"] is not None)
    bound = latest - dt.timedelta(days=1)
    recent = [r for r in silver2.values() if r["event_time_aest"] and r["event_time_aest"].date() >= bound]
    gold2 = dict(gold1)
    gold2.update({r["daily_summary_pk"]: r for r in brute.gold(recent)})
    return list(silver2.values()), list(gold2.values()), bound


def _naive(rows):
    return [{**r, "_ingested_at": r["_ingested_at"]} for r in rows]


def test_incremental_runs_match_brute_force(spark, sf001):
    rows = [r.asDict() for r in read_bronze(spark, sf001).collect()]
    silver2, gold2, _ = _two_runs(rows)
    got_silver = [r.asDict() for r in silver_jobs.silver_incremental_refresh(spark, sf001).collect()]
    assert_same(got_silver, silver2, ["primary_key"], SILVER_COLUMNS)
    assert_same(got_silver, brute.silver(rows), ["primary_key"], SILVER_COLUMNS)
    got_gold = [r.asDict() for r in gold_jobs.gold_incremental_refresh(spark, sf001).collect()]
    cols = [c for c in GOLD_COLUMNS if c != "_transformed_at_utc"]
    assert_same(got_gold, gold2, ["trade_date", "asset", "currency"], cols)


def test_drift_lists_stale_bars(spark, sf001):
    rows = [r.asDict() for r in read_bronze(spark, sf001).collect()]
    _, gold2, _ = _two_runs(rows)
    full = {(r["trade_date"], r["asset"], r["currency"]): r for r in brute.gold(brute.silver(rows))}
    inc = {(r["trade_date"], r["asset"], r["currency"]): r for r in gold2}
    drift = gold_jobs.gold_drift_vs_full(spark, sf001).collect()
    got = {(r.trade_date, r.asset, r.currency): r.drift for r in drift}
    assert {k for k, v in got.items() if v == "only_full"} == set(full) - set(inc)
    assert {k for k, v in got.items() if v == "only_incremental"} == set(inc) - set(full)
    for k, v in got.items():
        if v == "differs":
            assert inc[k]["tick_count"] != full[k]["tick_count"] or inc[k]["daily_avg"] != full[k]["daily_avg"] \
                or inc[k]["daily_close"] != full[k]["daily_close"] or inc[k]["daily_open"] != full[k]["daily_open"] \
                or inc[k]["daily_high"] != full[k]["daily_high"] or inc[k]["daily_low"] != full[k]["daily_low"] \
                or inc[k]["peak_24h_volume"] != full[k]["peak_24h_volume"]


def test_high_water_mark_and_lookback(spark, sf001):
    rows = [r.asDict() for r in read_bronze(spark, sf001).collect()]
    first = [r for r in rows if r["_ingested_at"] <= CUTOFF]
    mark = max(r["_ingested_at"] for r in first)
    assert gold_jobs  # imported for the lookback job below
    after = silver_jobs.high_water_mark_filter(spark, sf001).collect()
    assert len(after) == sum(1 for r in rows if r["_ingested_at"] > mark)
    _, _, bound = _two_runs(rows)
    silver_all = brute.silver(rows)
    kept = gold_jobs.lookback_filter(spark, sf001).collect()
    assert len(kept) == sum(1 for r in silver_all if r["event_time_aest"] and r["event_time_aest"].date() >= bound)


def test_upsert_and_backfill_jobs(spark, sf001):
    rows = [r.asDict() for r in read_bronze(spark, sf001).collect()]
    first = brute.gold(brute.silver([r for r in rows if r["_ingested_at"] <= CUTOFF]))
    later = brute.gold(brute.silver([r for r in rows if r["_ingested_at"] > CUTOFF]))
    merged = {r["daily_summary_pk"]: r for r in first}
    merged.update({r["daily_summary_pk"]: r for r in later})
    cols = [c for c in GOLD_COLUMNS if c != "_transformed_at_utc"]
    got = [r.asDict() for r in gold_jobs.table_upsert(spark, sf001).collect()]
    assert_same(got, list(merged.values()), ["daily_summary_pk"], cols)
    full_silver = brute.silver(rows)
    lo, hi = dt.date(2026, 3, 18), dt.date(2026, 3, 22)
    repaired = {r["daily_summary_pk"]: r for r in first}
    in_range = [r for r in full_silver if r["event_time_aest"] and lo <= r["event_time_aest"].date() <= hi]
    repaired.update({r["daily_summary_pk"]: r for r in brute.gold(in_range)})
    got = [r.asDict() for r in gold_jobs.gold_backfill_range(spark, sf001).collect()]
    assert_same(got, list(repaired.values()), ["daily_summary_pk"], cols)
    got = [r.asDict() for r in gold_jobs.table_overwrite(spark, sf001).collect()]
    assert_same(got, brute.gold(full_silver), ["daily_summary_pk"], cols)


def test_rerun_changes_nothing_but_audit_time(spark, sf0001, scratch):
    from tickforge.plans.gold import read_gold, refresh_gold
    from tickforge.plans.silver import read_silver, refresh_silver

    bronze = read_bronze(spark, sf0001)
    silver_loc, gold_loc = scratch + "/silver", scratch + "/gold"
    refresh_silver(spark, bronze, silver_loc, full=True)
    refresh_gold(spark, silver_loc, gold_loc, full=True)
    silver_before = sorted(tuple(r) for r in read_silver(spark, silver_loc).collect())
    gold_cols = [c for c in GOLD_COLUMNS if c != "_transformed_at_utc"]
    gold_before = sorted((tuple(r) for r in read_gold(spark, gold_loc).select(*gold_cols).collect()), key=repr)
    refresh_silver(spark, bronze, silver_loc)
    refresh_gold(spark, silver_loc, gold_loc)
    assert sorted(tuple(r) for r in read_silver(spark, silver_loc).collect()) == silver_before
    gold_after = sorted((tuple(r) for r in read_gold(spark, gold_loc).select(*gold_cols).collect()), key=repr)
    assert len(gold_after) == len(gold_before)
    assert all(all(same_value(x, y) for x, y in zip(a, b)) for a, b in zip(gold_after, gold_before))


def test_refresh_reads_only_new_landing_days(spark, sf0001, scratch):
    from tickforge.plans.gold_jobs import landed_by
    from tickforge.plans.silver import new_rows, refresh_silver
    from tickforge.sources.feed import stored_by_landing_day

    bronze = read_bronze(spark, sf0001)
    by_day = stored_by_landing_day(bronze, scratch + "/bronze")
    refresh_silver(spark, landed_by(by_day, CUTOFF.replace(tzinfo=dt.timezone.utc)), scratch + "/silver", full=True)
    fresh = new_rows(spark, by_day, scratch + "/silver")
    filters = fresh._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "_landing_day" in filters and ">=" in filters
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(by_day.select(*bronze.columns)) == rows(bronze)
    assert rows(fresh) == rows(new_rows(spark, bronze, scratch + "/silver"))


def test_silver_from_bronze_that_is_parsed_once(spark, odd):
    from tickforge.plans.silver import parsed_bronze, silver

    bronze = read_bronze(spark, odd)
    parsed = parsed_bronze(bronze)
    assert "from_json" not in silver(parsed)._jdf.queryExecution().optimizedPlan().toString()
    rows = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert rows(silver(parsed)) == rows(silver(bronze))
