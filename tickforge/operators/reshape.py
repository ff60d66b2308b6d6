"""Projections and reshaping: bronze rows, flattening, unpivot, envelopes, previews."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG, FeedConfig
from tickforge.functions.payload import TICK_FIELDS, encode_json, json_double, json_string, parse_json_object, with_parsed_tick
from tickforge.functions.timefn import audit_time, epoch_micros, from_epoch, iso_utc_text


def to_bronze(messages: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Queue messages -> bronze rows, one per message with no filter.

    The payload is kept as unchecked text (a plain cast, which never fails on
    invalid UTF-8), the publish time is read as epoch milliseconds, and the
    ingest time is ``now`` or the processing time of the query or micro-batch.
    """
    return messages.select(
        F.col("messageId").alias("message_id"),
        F.col("payload").cast("string").alias("raw_payload"),
        from_epoch("publishTimestampInMillis", "millis").alias("source_published_at"),
        audit_time(now).alias("_ingested_at"),
    )


def unpivot_groups(
    df: DataFrame,
    keep: Sequence[str],
    groups: Sequence[tuple[str, Sequence[str]]],
    label: str,
    values: Sequence[str],
) -> DataFrame:
    """One row per input row and group: ``label`` = group name, ``values`` from its columns.

    Rows are kept even when every value is null.  Runs as one generator pass
    (no union of scans).
    """
    structs = [
        F.struct(F.lit(name).alias(label), *[F.col(c).alias(v) for c, v in zip(cols, values)])
        for name, cols in groups
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def currency_groups(config: FeedConfig = DEFAULT_CONFIG) -> list[tuple[str, list[str]]]:
    return [(c, [config.price_field(c), config.volume_field(c)]) for c in config.currencies]


def parsed_ticks(bronze: DataFrame, ingested_col: str = "_ingested_at", fields=TICK_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze rows with their payload parsed: message_id, _ingested_at_utc, the columns ``keep`` and the tick fields."""
    rows = bronze.select("message_id", F.col(ingested_col).alias("_ingested_at_utc"), *keep, "raw_payload")
    parsed = with_parsed_tick(rows, "raw_payload", ["message_id", "_ingested_at_utc", *keep], fields=fields)
    return parsed.select("message_id", "_ingested_at_utc", *keep, *[f"parsed.data.{n}" for n, _ in fields])


def envelope(
    ticks: DataFrame,
    keep: Sequence[str] = (),
    source: str = DEFAULT_CONFIG.source,
    environment: str = DEFAULT_CONFIG.environment,
    now: _dt.datetime | Column | None = None,
    fields=TICK_FIELDS,
) -> DataFrame:
    """Nest each tick under ``data`` and add source, ISO capture time and environment under ``metadata``."""
    stamp = now if isinstance(now, Column) else audit_time(now)
    metadata = F.struct(
        F.lit(source).alias("source"),
        iso_utc_text(stamp).alias("ingested_at"),
        F.lit(environment).alias("environment"),
    )
    data = F.struct(*[F.col(n).cast(t).alias(n) for n, t in fields])
    return ticks.select(*keep, metadata.alias("metadata"), data.alias("data"))


def tick_messages(ticks: DataFrame, keep: Sequence[str], now: _dt.datetime, tag: str) -> DataFrame:
    """One message per captured tick: ``keep``, then message_id, payload and publishTimestampInMillis.

    The id follows from ``tag`` and the (snapshot_id, asset) pair, so a repeated task writes the same messages.
    """
    return envelope(ticks, keep=keep, now=now).select(
        *keep,
        F.md5(F.concat_ws("|", F.lit(tag), F.col("snapshot_id").cast("string"), F.col("asset"))).alias("message_id"),
        encode_json(F.struct("metadata", "data")).alias("payload"),
        F.lit(epoch_micros(now) // 1000).alias("publishTimestampInMillis"),
    )


def preview(messages: DataFrame, n: int | None = None) -> DataFrame:
    """Decode waiting messages for a human: upper-case asset, formatted AUD price, producer time.

    Identical redelivered copies count once.  With ``n``, only the first ``n``
    messages by publish time (then id) are kept; the top-k runs per partition
    before a single merge, and only the kept ids are joined back to their
    payloads.
    """
    ids = messages.select("messageId", "publishTimestampInMillis").distinct()
    if n is not None:
        ids = ids.orderBy("publishTimestampInMillis", "messageId").limit(n)
        messages = messages.join(ids.select("messageId"), "messageId", "left_semi")
    one = messages.dropDuplicates(["messageId"])
    schema = "struct<metadata: struct<ingested_at: variant>, data: struct<asset: variant, price_aud: variant>>"
    staged = one.select(
        "messageId", "publishTimestampInMillis", parse_json_object(F.col("payload").cast("string"), schema).alias("_p")
    )
    fields = staged.select(
        "messageId",
        "publishTimestampInMillis",
        json_string(F.col("_p.data.asset")).alias("_asset"),
        json_double(F.col("_p.data.price_aud")).alias("_price"),
        json_string(F.col("_p.metadata.ingested_at")).alias("ingested_at"),
    )
    price = F.col("_price")
    finite = ~F.isnan(price) & (F.abs(price) < F.lit(float("inf")))
    return fields.select(
        "messageId",
        "publishTimestampInMillis",
        F.upper("_asset").alias("asset"),
        F.when(finite, F.format_number(price, 2)).alias("price_aud"),
        "ingested_at",
    )
