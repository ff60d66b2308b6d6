"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tickforge.plans import bronze_jobs, silver_jobs, stream_jobs

CASES = [
    ("repeated_message_ids", bronze_jobs.repeated_message_ids, bronze_jobs.REPEATED_MESSAGE_IDS_SQL),
    ("redelivery_audit", bronze_jobs.redelivery_audit, bronze_jobs.REDELIVERED_MESSAGES_SQL),
    ("bronze_recency", bronze_jobs.bronze_recency, bronze_jobs.BRONZE_RECENCY_90_MINUTES_SQL),
    ("bronze_freshness", lambda s, f: bronze_jobs.bronze_freshness(s, f, 780), bronze_jobs.BRONZE_FRESHNESS_13_HOURS_SQL),
    ("bronze_source_tests", bronze_jobs.bronze_source_tests, bronze_jobs.BRONZE_SOURCE_TESTS_SQL),
    ("freshness_history", bronze_jobs.freshness_history, bronze_jobs.HOURLY_FRESHNESS_SQL),
    ("table_scan", bronze_jobs.table_scan, bronze_jobs.BRONZE_ROWS_SQL),
    ("smoke_round_trip", bronze_jobs.smoke_round_trip, bronze_jobs.PROBE_DELIVERY_SQL),
    ("dedup_latest", silver_jobs.dedup_latest_copies, silver_jobs.LATEST_BRONZE_COPIES_SQL),
    ("high_water_mark_filter", silver_jobs.high_water_mark_filter, silver_jobs.AFTER_HIGH_WATER_MARK_SQL),
    ("message_stream_scan", stream_jobs.message_stream_scan, stream_jobs.QUEUE_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("bronze_prices", "queue_messages", "api_snapshots", "smoke_probes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    cols, expected = _duck(sf001, sql)
    df = job(spark, sf001)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
