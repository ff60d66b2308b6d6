"""Column functions: epochs, wall clocks, trade dates, keys, payload parsing and encoding."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tickforge.functions.keys import concat_key, surrogate_key
from tickforge.functions.payload import PARSED_DDL, encode_json, with_parsed_tick
from tickforge.functions.timefn import from_epoch, iso_utc_text, timestamp_literal, to_local, trade_date


def _one(spark, expr_df):
    return expr_df.collect()


def test_publish_millis_to_instant(spark):
    row = spark.range(1).select(from_epoch(F.lit(1772111752000), "millis").alias("t")).first()
    assert row.t == dt.datetime(2026, 2, 26, 13, 15, 52)


def test_out_of_range_epochs_become_null(spark):
    df = spark.createDataFrame([(1772111752000000,), (1776539400000,), (-62135596801,), (None,)], "s bigint")
    rows = df.select(from_epoch("s").alias("t"), to_local("s", "Australia/Melbourne").alias("w")).collect()
    assert all(r.t is None and r.w is None for r in rows)


def test_melbourne_wall_clock_and_daylight_saving(spark):
    cases = {
        1772111752: dt.datetime(2026, 2, 27, 0, 15, 52),
        1775316600: dt.datetime(2026, 4, 5, 2, 30),
        1775320200: dt.datetime(2026, 4, 5, 2, 30),
        1791043140: dt.datetime(2026, 10, 4, 1, 59),
        1791043200: dt.datetime(2026, 10, 4, 3, 0),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s bigint")
    got = {r.s: r.w for r in df.select("s", to_local("s", "Australia/Melbourne").alias("w")).collect()}
    assert got == cases


def test_trade_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1772111752,)], "s bigint")
        row = df.select(trade_date(to_local("s", "Australia/Melbourne")).alias("d"),
                        trade_date(to_local("s", "Australia/Melbourne"), -1).alias("prev")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2026, 2, 27) and row.prev == dt.date(2026, 2, 26)


def test_keys(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 2, 27), "bitcoin", "AUD", "m1"), (None, None, "USD", None)],
        "d date, a string, c string, m string",
    )
    rows = df.select(surrogate_key("d", "a", "c").alias("pk"), concat_key("m", "c").alias("k")).collect()
    assert rows[0].pk == "c908eb404f8afd5b3b474427c570f2ea"
    assert rows[0].k == "m1AUD" and rows[1].k is None
    # Every null part is written as the placeholder before hashing.
    import hashlib
    expected = hashlib.md5(b"_dbt_utils_surrogate_key_null_-_dbt_utils_surrogate_key_null_-USD").hexdigest()
    assert rows[1].pk == expected


def test_iso_text_is_utc(spark):
    row = spark.range(1).select(
        iso_utc_text(timestamp_literal(dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc))).alias("t")
    ).first()
    assert row.t == "2026-05-01T00:00:00.000000+00:00"


# Payloads below are made up for the test.
PAYLOADS = [
    ('{"data": {"asset": "x", "price_aud": "1.5", "price_usd": 2, "volume_aud": NaN, "source_timestamp": 17}}',
     ("x", None, 2.0, "nan", None, 17)),
    ('{"data": {"asset": 12, "price_aud": 1.5, "source_timestamp": 17.5}}', (None, 1.5, None, None, None, None)),
    ('{"data": {"asset": " B", "source_timestamp": 99999999999999999999}}', (" B", None, None, None, None, None)),
    ('{"metadata": {"x": 1}, "note": "long", "data": {"asset": "y", "price_usd": 1e3, "extra": 1}}',
     ("y", None, 1000.0, None, None, None)),
]
BAD = ["{bad", "", "null", '"ok"', "[1, 2]", '{"data": ', '{"data": "text"}',
       '{"smoke_test": true, "id": "p"}', '{"metadata": {}, "data": {"asset": "a", "price_aud": 1.0, "volum']


def test_parse_tick_types_and_bad_input(spark):
    rows = [(p,) for p, _ in PAYLOADS] + [(b,) for b in BAD]
    df = spark.createDataFrame(rows, "raw string")
    out = with_parsed_tick(df, "raw", ["raw"]).collect()
    by_raw = {r.raw: r.parsed for r in out}
    for payload, expected in PAYLOADS:
        d = by_raw[payload].data
        got = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in d)
        assert got == expected, payload
    for b in BAD:
        p = by_raw[b]
        assert p is None or p.data is None, b


def test_encode_round_trip(spark):
    df = spark.createDataFrame(
        [("a", 1.5, float("nan"), None, 2.0, 17)],
        "asset string, price_aud double, price_usd double, volume_aud double, volume_usd double, source_timestamp bigint",
    )
    enc = df.select(encode_json(F.struct(*df.columns)).alias("j"))
    text = enc.select(F.col("j").cast("string").alias("t"))
    assert '"volume_aud":null' in text.first().t
    back = text.select(F.from_json("t", PARSED_DDL.replace("struct<data:", "").rstrip(">") + ">").alias("p"))
    r = back.first().p
    assert r.asset == "a" and r.price_aud == 1.5 and math.isnan(r.price_usd) and r.volume_aud is None
    assert r.source_timestamp == 17


def test_encoded_ticks_parse_back_with_their_types(spark):
    df = spark.createDataFrame(
        [("NaN", 1.5, float("nan"), None, float("inf"), 17), ('x","price_aud":"NaN"', float("-inf"), 1e10, 0.1, float("nan"), None)],
        "asset string, price_aud double, price_usd double, volume_aud double, volume_usd double, source_timestamp bigint",
    )
    texts = df.select(F.concat(F.lit('{"data":'), encode_json(F.struct(*df.columns)).cast("string"), F.lit("}")).alias("t"))
    back = with_parsed_tick(texts, "t", []).select("parsed.data.*")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_text_after_the_object_is_refused(spark):
    good = '{"data": {"asset": "x", "price_aud": NaN}}'
    texts = spark.createDataFrame([(good,), (good + " x",), (good + good,), (good + "," + good,), (" " + good + "\n",)], "t string")
    assert [r[0] for r in with_parsed_tick(texts, "t", []).select("parsed.data.asset").collect()] == ["x", None, None, None, "x"]
