"""The nightly chain: ingest, test bronze, refresh and test silver, refresh and test gold.

A stage runs only if every earlier test passed; nothing is rolled back, so
tables keep what completed stages wrote.  Only check reports (a few rows)
reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickforge.config import DEFAULT_CONFIG, FeedConfig
from tickforge.operators import quality as q
from tickforge.plans.gold import read_gold, refresh_gold
from tickforge.plans.silver import read_silver, refresh_silver
from tickforge.streaming.ingest import ingest, read_bronze_table

REPORT_SCHEMA = "stage string, check string, column string, failures bigint, status string"


@dataclass(frozen=True)
class PipelineTables:
    """Where the chain reads and writes: message source, bronze, silver and gold tables."""

    source: str
    bronze: str
    silver: str
    gold: str
    checkpoint: str | None = None


def _skipped(stage: str) -> tuple:
    return (stage, "-", "-", None, "skipped")


def _report(stage: str, checks: DataFrame) -> list[tuple]:
    return [(stage, r["check"], r["column"], r["failures"], r["status"]) for r in checks.collect()]


def run_pipeline(
    spark: SparkSession,
    tables: PipelineTables,
    silver_checks,
    gold_checks,
    config: FeedConfig = DEFAULT_CONFIG,
    recency_max_age: _dt.timedelta = _dt.timedelta(hours=1),
    recency_now=None,
) -> DataFrame:
    """Run the chain and return one report row per (stage, check).

    ``recency_now`` is the clock for the bronze recency test: a datetime, a
    Column over the aggregated ``newest`` landing time, or None for now.
    """
    rows: list[tuple] = []
    ingest(spark, tables.source, tables.bronze, tables.checkpoint)
    rows.append(("ingest", "ingest", "-", 0, "pass"))
    bronze = read_bronze_table(spark, tables.bronze)
    rec = q.recency(bronze, "_ingested_at", recency_max_age, now=recency_now).first()
    rows.append(("bronze_test", "recency", "_ingested_at", 0 if rec["status"] == "pass" else 1, rec["status"]))
    ok = rec["status"] == "pass"
    if ok:
        refresh_silver(spark, bronze, tables.silver, config)
        silver_rows = _report("silver", q.run_checks(read_silver(spark, tables.silver), silver_checks))
        rows += silver_rows
        ok = all(r[4] == "pass" for r in silver_rows)
    else:
        rows.append(_skipped("silver"))
    if ok:
        refresh_gold(spark, tables.silver, tables.gold, config)
        rows += _report("gold", q.run_checks(read_gold(spark, tables.gold), gold_checks))
    else:
        rows.append(_skipped("gold"))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
