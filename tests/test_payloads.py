"""Bad-payload classification compared with a brute-force classifier."""

from __future__ import annotations

import pytest
from tests import brute
from tickforge.operators.payloads import with_payload_reason
from tickforge.plans import bronze_jobs
from tickforge.sources.feed import read_bronze, read_queue


@pytest.mark.parametrize("feed", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, data_dir, feed):
    folder = str(data_dir / feed)
    rows = [r.asDict() for r in read_bronze(spark, folder).collect()]
    expected = {}
    for mid, r in brute.latest_copies(rows).items():
        why = brute.reason(r["raw_payload"])
        if why:
            expected[mid] = (why, r["raw_payload"], r["_ingested_at"])
    got = {r.message_id: (r.reason, r.raw_payload, r._ingested_at)
           for r in bronze_jobs.bad_payload_quarantine(spark, folder).collect()}
    assert got == expected
    assert {v[0] for v in got.values()} <= {"malformed", "smoke_probe", "no_data", "bad_field"}


def test_reason_on_made_up_payloads(spark):
    # Payloads made up for the test, one per rule.
    cases = {
        "{bad": "malformed", "": "malformed", "[1]": "malformed", "NaN": "malformed",
        '{"smoke_test": null}': "smoke_probe", '{"x": 1}': "no_data", '{"data": [1]}': "no_data",
        '{"data": {"asset": "a", "price_aud": 1, "price_usd": 1, "volume_aud": 1, "volume_usd": 1, "source_timestamp": 1}}': None,
        '{"data": {"asset": "a", "price_aud": NaN, "price_usd": 1, "volume_aud": 1, "volume_usd": 1, "source_timestamp": 1}}': None,
        '{"data": {"asset": "a", "price_aud": "1", "price_usd": 1, "volume_aud": 1, "volume_usd": 1, "source_timestamp": 1}}': "bad_field",
        '{"data": {"asset": "a", "price_aud": 1, "price_usd": 1, "volume_aud": null, "volume_usd": 1, "source_timestamp": 1}}': "bad_field",
        '{"data": {"asset": "a", "price_aud": 1, "price_usd": 1, "volume_aud": 1, "volume_usd": 1, "source_timestamp": 1.5}}': "bad_field",
        '{"data": {"asset": "a", "price_aud": 1, "price_usd": 1, "volume_aud": 1, "volume_usd": 1, "source_timestamp": 1772681400000000}}': "bad_field",
        '{"data": {"asset": 5, "price_aud": 1, "price_usd": 1, "volume_aud": 1, "volume_usd": 1, "source_timestamp": 1}}': "bad_field",
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.reason for r in with_payload_reason(df, "raw").collect()}
    assert got == cases
    assert got == {k: brute.reason(k) for k in cases}


def test_stream_alerts_once_per_message(spark, sf001):
    queue = read_queue(spark, sf001)
    rows = queue.collect()
    expected = {}
    for r in rows:
        why = brute.reason(None, bytes(r.payload))
        if why:
            expected[r.messageId] = (why, r.publishTimestampInMillis)
    got = {r.messageId: (r.reason, r.publishTimestampInMillis)
           for r in bronze_jobs_alerts(spark, sf001)}
    assert got == expected


def bronze_jobs_alerts(spark, folder):
    from tickforge.plans.stream_jobs import stream_bad_payload_alerts

    out = stream_bad_payload_alerts(spark, folder).collect()
    assert len(out) == len({r.messageId for r in out})
    return out


def test_batch_summary_matches_brute_force(spark, sf001):
    rows = [r.asDict() for r in read_bronze(spark, sf001).collect()]
    first = {}
    for r in rows:
        first[r["message_id"]] = min(first.get(r["message_id"], r["_ingested_at"]), r["_ingested_at"])
    expected = {}
    for r in rows:
        n, ids, redo, bad, lo, hi = expected.get(r["_ingested_at"], (0, set(), 0, 0, None, None))
        pub = r["source_published_at"]
        expected[r["_ingested_at"]] = (
            n + 1, ids | {r["message_id"]}, redo + (r["_ingested_at"] > first[r["message_id"]]),
            bad + bool(brute.reason(r["raw_payload"])), min(lo, pub) if lo else pub, max(hi, pub) if hi else pub,
        )
    expected = {k: (n, len(ids), redo, bad, lo, hi) for k, (n, ids, redo, bad, lo, hi) in expected.items()}
    got = {r._ingested_at: (r.rows, r.distinct_messages, r.redelivered_rows, r.bad_rows, r.min_published_at,
                            r.max_published_at) for r in bronze_jobs.ingest_batch_summary(spark, sf001).collect()}
    assert got == expected
