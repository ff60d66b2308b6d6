"""Recover ticks: mend fields that are wrong in a known way, and find quotes that were never delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.payload import TICK_FIELDS, json_string, typed_tick, with_tick_variants
from tickforge.functions.timefn import valid_epoch_seconds
from tickforge.operators.dedup import dedup_latest

JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def number_from_text(value: Column) -> Column:
    """The number that a JSON string spells in full, or null."""
    text = json_string(value)
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def seconds_from_epoch(value: Column) -> Column:
    """Epoch seconds from seconds, milliseconds or microseconds: the first unit that gives a year from 1 to 9999.

    Fractions are rounded down.  A value out of range in every unit stays as it is.
    """
    result = F.when(valid_epoch_seconds(value), value)
    for unit in (1_000, 1_000_000):
        whole = F.call_function("div", value, F.lit(unit)) - F.when(value % unit < 0, 1).otherwise(0)
        result = result.when(valid_epoch_seconds(whole), whole)
    return result.otherwise(value)


def repaired_ticks(bronze: DataFrame, fields=TICK_FIELDS) -> DataFrame:
    """The latest copy of each message as two tick structs, ``original`` and ``repaired``.

    Repairs: numbers given as text become numbers, quote times in milli- or
    microseconds become seconds, and assets lose surrounding spaces and capitals.
    Each payload is parsed once.
    """
    rows = bronze.select("message_id", F.col("_ingested_at").alias("_ingested_at_utc"), "raw_payload")
    parsed = with_tick_variants(rows, "raw_payload", fields=fields)
    data = F.col("_tick.data")
    texts = F.struct(*[number_from_text(data[n]).alias(n) for n, kind in fields if kind == "double"])
    typed = parsed.select("message_id", "_ingested_at_utc", typed_tick(data, fields).alias("original"), texts.alias("_texts"))

    def mended(name: str, kind: str) -> Column:
        value = F.col(f"original.{name}")
        if kind == "double":
            return F.coalesce(value, F.col(f"_texts.{name}"))
        return F.lower(F.trim(value)) if kind == "string" else seconds_from_epoch(value)

    both = typed.select("message_id", "_ingested_at_utc", "original", F.struct(*[mended(n, t).alias(n) for n, t in fields]).alias("repaired"))
    return dedup_latest(both, ["message_id"], ["_ingested_at_utc"], tie_break=["original", "repaired"])


def undelivered_quotes(quotes: DataFrame, delivered: DataFrame) -> DataFrame:
    """Captured ``quotes`` whose asset and quote time are not among those ``delivered``, one row for each.

    The other columns come from the earliest capture; ``captures`` counts the captures that hold the quote.
    """
    keys = ["asset", "source_timestamp"]
    others = [c for c in quotes.columns if c not in keys]
    grouped = quotes.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct("captured_at", "snapshot_id")).alias("first"),
        F.count_distinct("snapshot_id").alias("captures"))
    found = delivered.distinct()
    lost = grouped.join(found, [grouped[k].eqNullSafe(found[k]) for k in keys], "left_anti")
    return lost.select(*keys, "first.*", "captures")
