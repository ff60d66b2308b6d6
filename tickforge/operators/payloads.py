"""Classify payloads that cannot become a usable tick.

Reasons, first that applies:

* ``malformed``: not a JSON object (bare NaN counts as a number; bytes that
  are not valid UTF-8 count as malformed when they are checked);
* ``smoke_probe``: the object has a ``smoke_test`` key;
* ``no_data``: there is no object ``data``;
* ``bad_field``: ``data.asset`` missing or not a string, a price or volume
  field missing, null or not a number, or ``source_timestamp`` missing, not
  an integer, or outside years 1 to 9999 as epoch seconds.

Everything runs in the JVM on one parse per payload; the map parse that
separates malformed text from an object without ``data`` only runs for the
rare rows that need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.payload import (
    TICK_FIELDS,
    is_json_integer,
    is_json_number,
    is_json_object_text,
    is_json_string,
    with_tick_variants,
)
from tickforge.functions.timefn import valid_epoch_seconds

REASONS = ("malformed", "smoke_probe", "no_data", "bad_field")


def _bad_fields(data: Column) -> Column:
    bad = ~F.coalesce(is_json_string(data["asset"]), F.lit(False))
    for name, kind in TICK_FIELDS:
        if kind == "double":
            bad = bad | ~F.coalesce(is_json_number(data[name]), F.lit(False))
    ts = data["source_timestamp"]
    ts_ok = F.coalesce(is_json_integer(ts), F.lit(False))
    ts_val = F.try_variant_get(ts, "$", "bigint")
    ts_ok = ts_ok & F.coalesce(valid_epoch_seconds(ts_val), F.lit(False))
    return bad | ~ts_ok


def payload_reason(parsed: Column, raw: Column, valid_utf8: Column | None = None) -> Column:
    """Reason a payload is not a usable tick, or null when it is usable.

    ``parsed`` is the column added by :func:`with_tick_variants` for ``raw``.
    """
    data = parsed["data"]
    smoke = parsed["smoke_test"]
    has_object = data.isNotNull() | smoke.isNotNull()
    malformed = ~has_object & ~is_json_object_text(raw)
    reason = F.when(raw.isNull(), "malformed")
    if valid_utf8 is not None:
        reason = reason.when(~valid_utf8, "malformed")
    # A present key parses to a non-null variant, even when its JSON value is null.
    return (
        reason.when(malformed, "malformed")
        .when(smoke.isNotNull(), "smoke_probe")
        .when(data.isNull(), "no_data")
        .when(_bad_fields(data), "bad_field")
    )


def with_payload_reason(df: DataFrame, raw: str, name: str = "reason", check_utf8: bool = False) -> DataFrame:
    """Add the payload's failure reason (null when usable), parsing each payload once."""
    staged = with_tick_variants(df, F.col(raw), "_tick")
    valid = F.is_valid_utf8(F.col(raw)) if check_utf8 else None
    return staged.withColumn(name, payload_reason(F.col("_tick"), F.col(raw), valid)).drop("_tick")
