"""Physical plan shape: pushed filters, pruned partitions, no Python on the hot path, shuffle count."""

from __future__ import annotations

import datetime as dt
from tickforge.plans.gold import gold
from tickforge.plans.silver import silver
from tickforge.sources.feed import read_bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_has_no_python_and_two_exchanges(spark, sf0001):
    plan = _plan(gold(silver(read_bronze(spark, sf0001))))
    assert "Python" not in plan and "ArrowEval" not in plan
    # One exchange for the dedup and one for the bars; raw payloads are never shuffled.
    assert "RoundRobin" not in plan
    assert plan.count("Exchange hashpartitioning(message_id") == 1
    assert plan.count("Exchange hashpartitioning(trade_date") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(gold(silver(read_bronze(spark, sf0001))))
    assert "ReadSchema: struct<message_id:string,raw_payload:string,_ingested_at:timestamp>" in plan


def test_building_a_plan_starts_no_job(spark, sf0001):
    bronze = read_bronze(spark, sf0001)
    spark.sparkContext.setJobGroup("plan-only", "build without running")
    gold(silver(bronze.groupBy(*bronze.columns).count().drop("count")))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    spark.sparkContext.setJobGroup("tests", "")
    assert not jobs
