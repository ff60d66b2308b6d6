"""Every reader of JSON text takes one whole object and nothing else.  All texts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickforge.functions.payload import is_json_object_text, with_parsed_tick
from tickforge.operators.payloads import with_payload_reason
from tickforge.operators.reconcile import probe_arrivals
from tickforge.operators.reshape import preview
from tickforge.plans.bronze_jobs import with_producer_environment

TICK = ('{"id": "p1", "metadata": {"environment": "prd", "ingested_at": "t"}, "data": {"asset": "bitcoin", "price_aud": 1.5, '
        '"price_usd": NaN, "volume_aud": 1, "volume_usd": 1, "source_timestamp": 1772681400.0}}')
BODY = '{"bitcoin": {"aud": 1, "usd": 1, "aud_24h_vol": 1, "usd_24h_vol": 1, "last_updated_at": 1772681400}}'


def broken(text: str) -> list[str]:
    return [text + " x", text + "]", text + "] x", text + text, text + "," + text, text + ',{"x":1}] x', text[:-1], "[" + text + "]",
            text + ',"end":1', text.replace('"', "'"), "'" + text, text + ",", "x" + text]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(str(i), t, dt.datetime(2026, 3, 1)) for i, t in enumerate([TICK, "\n " + TICK + " \t", *broken(TICK)])]
    return spark.createDataFrame(rows, "message_id string, raw_payload string, _ingested_at timestamp")


def ids(rows) -> list[int]:
    return sorted(int(r[0]) for r in rows.collect())


def test_payload_readers(payloads):
    parsed = with_parsed_tick(payloads, "raw_payload", ["message_id"]).where("parsed.data is not null")
    assert ids(parsed) == [0, 1]
    assert {r.parsed.data.source_timestamp for r in parsed.collect()} == {1772681400}  # a whole number however it is written
    assert ids(payloads.where(is_json_object_text(F.col("raw_payload")))) == [0, 1]
    reasons = with_payload_reason(payloads, "raw_payload")
    assert ids(reasons.where("reason is null")) == [0, 1]
    assert {r.reason for r in reasons.where("reason is not null").collect()} == {"malformed"}
    assert ids(with_producer_environment(payloads).where("environment = 'prd'")) == [0, 1]
    assert [r.copies for r in probe_arrivals(payloads).collect()] == [2]
    messages = payloads.selectExpr("message_id as messageId", "cast(raw_payload as binary) as payload", "1L as publishTimestampInMillis")
    assert ids(preview(messages).where("asset is not null")) == [0, 1]
