"""Brute-force reference implementations in plain Python, for comparing with the Spark jobs.

Payloads are parsed with the standard json module (which accepts bare NaN)
and every rule is applied row by row, the slow and obvious way.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from zoneinfo import ZoneInfo

MIN_S, MAX_S = -62135596800, 253402300799
MELBOURNE = ZoneInfo("Australia/Melbourne")
NULL_PART = "_dbt_utils_surrogate_key_null_"


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def parse(raw):
    """(asset, price_aud, price_usd, volume_aud, volume_usd, source_timestamp) or all None."""
    try:
        obj = json.loads(raw)
    except (ValueError, TypeError):
        return (None,) * 6
    if not isinstance(obj, dict) or not isinstance(obj.get("data"), dict):
        return (None,) * 6
    d = obj["data"]
    asset = d.get("asset") if isinstance(d.get("asset"), str) else None
    ts = d.get("source_timestamp")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) and -(2**63) <= ts < 2**63 else None
    return (asset, _number(d.get("price_aud")), _number(d.get("price_usd")),
            _number(d.get("volume_aud")), _number(d.get("volume_usd")), ts)


def melbourne(ts):
    if ts is None or not (MIN_S <= ts <= MAX_S):
        return None
    utc = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=ts)
    return utc.astimezone(MELBOURNE).replace(tzinfo=None)


def latest_copies(bronze_rows):
    """bronze_rows: iterable of dicts with message_id, raw_payload, _ingested_at."""
    best = {}
    for r in bronze_rows:
        cur = best.get(r["message_id"])
        if cur is None or (r["_ingested_at"], r["raw_payload"]) > (cur["_ingested_at"], cur["raw_payload"]):
            best[r["message_id"]] = r
    return best


def silver(bronze_rows):
    out = []
    for mid, r in latest_copies(bronze_rows).items():
        asset, pa, pu, va, vu, ts = parse(r["raw_payload"])
        local = melbourne(ts)
        for cur, p, v in (("AUD", pa, va), ("USD", pu, vu)):
            out.append({
                "primary_key": None if mid is None else mid + cur, "message_id": mid,
                "_ingested_at_utc": r["_ingested_at"], "asset": asset, "event_time_aest": local,
                "currency": cur, "price": p, "volume": v,
            })
    return out


def _max(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return math.nan if any(math.isnan(v) for v in vals) else max(vals)


def _min(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    nums = [v for v in vals if not math.isnan(v)]
    return min(nums) if nums else math.nan


def gold(silver_rows):
    groups = {}
    for r in silver_rows:
        day = r["event_time_aest"].date() if r["event_time_aest"] else None
        groups.setdefault((day, r["asset"], r["currency"]), []).append(r)
    out = []
    for (day, asset, cur), rows in groups.items():
        prices = [r["price"] for r in rows]
        non_null = [p for p in prices if p is not None]
        timed = sorted((r for r in rows if r["event_time_aest"] is not None),
                       key=lambda r: (r["event_time_aest"], r["message_id"]))
        key = "-".join(NULL_PART if x is None else str(x) for x in (day, asset, cur))
        out.append({
            "daily_summary_pk": hashlib.md5(key.encode()).hexdigest(), "trade_date": day, "asset": asset,
            "currency": cur,
            "daily_open": timed[0]["price"] if timed else None,
            "daily_high": _max(prices), "daily_low": _min(prices),
            "daily_close": timed[-1]["price"] if timed else None,
            "daily_avg": (sum(non_null) / len(non_null)) if non_null else None,
            "peak_24h_volume": _max([r["volume"] for r in rows]),
            "tick_count": sum(1 for r in rows if r["message_id"] is not None),
        })
    return out


def reason(raw, check_utf8_bytes=None):
    """Failure reason of a payload text, or None when it is a usable tick."""
    if check_utf8_bytes is not None:
        try:
            raw = check_utf8_bytes.decode("utf-8")
        except UnicodeDecodeError:
            return "malformed"
    try:
        obj = json.loads(raw)
    except (ValueError, TypeError):
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if "smoke_test" in obj:
        return "smoke_probe"
    d = obj.get("data")
    if not isinstance(d, dict):
        return "no_data"
    if not isinstance(d.get("asset"), str):
        return "bad_field"
    for f in ("price_aud", "price_usd", "volume_aud", "volume_usd"):
        if _number(d.get(f)) is None:
            return "bad_field"
    ts = d.get("source_timestamp")
    if not isinstance(ts, int) or isinstance(ts, bool) or not (MIN_S <= ts <= MAX_S):
        return "bad_field"
    return None
