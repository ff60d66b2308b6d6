"""Runnable bronze jobs over a feed folder: source tests, audits, quarantine, routing, reconciliation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.payload import json_string, parse_json_object, with_parsed_tick
from tickforge.functions.timefn import valid_epoch_seconds
from tickforge.operators import audits
from tickforge.operators import quality as q
from tickforge.operators.dedup import dedup_latest
from tickforge.operators.payloads import with_payload_reason
from tickforge.operators.reconcile import probe_arrivals, reconcile
from tickforge.plans.silver import latest_ticks
from tickforge.sources.feed import BRONZE_COLUMNS, read_bronze, read_feed_table
from tickforge.sources.storage import new_workspace
from tickforge.sources.tables import TableCatalog, overwrite_table, read_table

RECENCY_MAX_AGE = _dt.timedelta(hours=1)
WARN_AFTER = _dt.timedelta(hours=12)
ERROR_AFTER = _dt.timedelta(hours=24)


def _after_newest(minutes: int):
    return F.col("newest") + F.make_dt_interval(mins=F.lit(minutes))


def repeated_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze message ids that occur in more than one row, with their row counts."""
    return q.check_unique(read_bronze(spark, folder), "message_id")


def bronze_recency(spark: SparkSession, folder: str, minutes_after_newest: int = 90) -> DataFrame:
    """Recency test of bronze landing times at a clock ``minutes_after_newest`` past the newest landing."""
    return q.recency(read_bronze(spark, folder), "_ingested_at", RECENCY_MAX_AGE, now=_after_newest(minutes_after_newest))


def bronze_freshness(spark: SparkSession, folder: str, minutes_after_newest: int = 780) -> DataFrame:
    """Freshness grade of bronze at a clock ``minutes_after_newest`` past the newest landing."""
    return q.freshness(read_bronze(spark, folder), "_ingested_at", WARN_AFTER, ERROR_AFTER,
                       now=_after_newest(minutes_after_newest))


def bronze_source_tests(spark: SparkSession, folder: str, offsets=(30, 120, 780, 1500)) -> DataFrame:
    """Recency and freshness of bronze evaluated at several clock offsets past the newest landing."""
    agg = read_bronze(spark, folder).agg(F.max("_ingested_at").alias("newest"))
    rows = agg.select("newest", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset_minutes"))
    now = F.col("newest") + F.make_dt_interval(mins=F.col("offset_minutes"))
    age = q.age_seconds(F.col("newest"), now)
    limit = now - F.make_dt_interval(secs=F.lit(RECENCY_MAX_AGE.total_seconds()))
    return rows.select(
        F.col("offset_minutes").cast("int"),
        F.col("newest").alias("newest_ingested_at"),
        age.alias("age_seconds"),
        F.when(F.col("newest") >= limit, "pass").otherwise("fail").alias("recency"),
        q.freshness_status(age, WARN_AFTER, ERROR_AFTER).alias("freshness"),
    )


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages landed more than once, with copies, batches and first and last landing."""
    return audits.redelivery_audit(read_bronze(spark, folder))


def quarantine(bronze: DataFrame) -> DataFrame:
    """Latest copy of each message whose payload is not a usable tick, with the reason.

    The payload text travels through the shuffle only for failing rows, so
    the dedup exchange stays small.
    """
    flagged = with_payload_reason(bronze.select("message_id", "_ingested_at", "raw_payload"), "raw_payload")
    rows = flagged.select(
        "message_id",
        "_ingested_at",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("raw_payload")).alias("raw_payload"),
    )
    latest = dedup_latest(rows, ["message_id"], ["_ingested_at"], tie_break=["reason", "raw_payload"])
    return latest.where(F.col("reason").isNotNull()).select("message_id", "reason", "raw_payload", "_ingested_at")


def bad_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside landed messages whose payload is not a usable tick, in their own table."""
    location = new_workspace(spark, "bad_payload_quarantine") + "/quarantine"
    overwrite_table(quarantine(read_bronze(spark, folder)), location)
    return read_table(spark, location, ["message_id", "reason", "raw_payload", "_ingested_at"])


def with_producer_environment(bronze: DataFrame) -> DataFrame:
    """Add ``environment``: ``metadata.environment`` when it is a non-empty string, else 'unknown'."""
    schema = "struct<metadata: struct<environment: variant>>"
    staged = bronze.withColumn("_p", parse_json_object(F.col("raw_payload"), schema))
    staged = staged.withColumn("_env", json_string(F.col("_p.metadata.environment"))).drop("_p")
    env = F.when(F.length("_env") > 0, F.col("_env")).otherwise(F.lit("unknown"))
    return staged.withColumn("environment", env).drop("_env")


def environment_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Split the shared feed into one bronze table per producer environment ('unknown' included).

    One pass: the rows are written partitioned by environment, so each
    environment's folder is its own table.
    """
    location = new_workspace(spark, "environment_routing") + "/bronze"
    routed = with_producer_environment(read_bronze(spark, folder))
    overwrite_table(routed, location, ["environment"])
    # With a declared schema, a label made of digits stays text.
    return spark.read.schema(routed.schema).parquet(location).select("environment", *BRONZE_COLUMNS)


def table_scan(spark: SparkSession, folder: str, name: str = "prd.bronze.bitcoin_prices") -> DataFrame:
    """Store bronze under a logical table name and read it back by that name."""
    catalog = TableCatalog(new_workspace(spark, "table_scan"))
    overwrite_table(read_bronze(spark, folder), catalog.location(name))
    return read_table(spark, catalog.location(name), BRONZE_COLUMNS)


def ingest_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing batch: rows, distinct messages, redeliveries, bad payloads and publish-time range."""
    return audits.ingest_batch_summary(read_bronze(spark, folder))


def freshness_history(
    spark: SparkSession,
    folder: str,
    start: _dt.datetime = _dt.datetime(2026, 3, 1, 1, tzinfo=_dt.timezone.utc),
    end: _dt.datetime = _dt.datetime(2026, 4, 26, 0, tzinfo=_dt.timezone.utc),
) -> DataFrame:
    """Bronze recency and freshness replayed hour by hour over the feed's span."""
    return audits.freshness_history(read_bronze(spark, folder), start, end)


def first_landings(bronze: DataFrame) -> DataFrame:
    """One row per message with a valid quote time: source_timestamp and first landing time."""
    parsed = with_parsed_tick(bronze, "raw_payload", ["message_id", "_ingested_at"])
    ts = F.col("parsed.data.source_timestamp")
    rows = parsed.select("message_id", "_ingested_at", F.when(valid_epoch_seconds(ts), ts).alias("source_timestamp"))
    per_message = rows.groupBy("message_id").agg(
        F.max("source_timestamp").alias("source_timestamp"), F.min("_ingested_at").alias("first_ingested_at")
    )
    return per_message.where(F.col("source_timestamp").isNotNull())


def ingest_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily percentiles of quote-to-landing delay, with exact message counts."""
    return audits.ingest_latency_quantiles(first_landings(read_bronze(spark, folder)))


def smoke_round_trip(spark: SparkSession, folder: str, timeout: _dt.timedelta = _dt.timedelta(hours=2)) -> DataFrame:
    """For every sent smoke probe: copies landed, first landing, and delivered, late or missing."""
    probes = read_feed_table(spark, folder, "smoke_probes").select("probe_id", "sent_at")
    return reconcile(probes, probe_arrivals(read_bronze(spark, folder)), "probe_id", "sent_at", timeout)


def repeated_quote_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The same quote published under different message ids."""
    return audits.repeated_quote_audit(latest_ticks(read_bronze(spark, folder)))


def late_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose kept copy landed more than a day after the quote time."""
    return audits.late_tick_audit(latest_ticks(read_bronze(spark, folder)))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

REPEATED_MESSAGE_IDS_SQL = """
SELECT message_id AS value, count(*) AS n_records
FROM bronze_prices
WHERE message_id IS NOT NULL
GROUP BY message_id
HAVING count(*) > 1
"""

REDELIVERED_MESSAGES_SQL = """
SELECT message_id,
       count(*) AS copies,
       count(DISTINCT _ingested_at) AS batches,
       min(_ingested_at) AS first_ingested_at,
       max(_ingested_at) AS last_ingested_at
FROM bronze_prices
GROUP BY message_id
HAVING count(*) >= 2
"""

BRONZE_RECENCY_90_MINUTES_SQL = """
WITH n AS (SELECT max(_ingested_at) AS newest FROM bronze_prices)
SELECT newest,
       newest + INTERVAL 90 MINUTE AS now,
       CASE WHEN newest >= newest + INTERVAL 90 MINUTE - INTERVAL 1 HOUR THEN 'pass' ELSE 'fail' END AS status
FROM n
"""

BRONZE_FRESHNESS_13_HOURS_SQL = """
WITH n AS (SELECT max(_ingested_at) AS newest FROM bronze_prices),
a AS (SELECT newest, (epoch_us(newest + INTERVAL 13 HOUR) - epoch_us(newest)) // 1000000 AS age_seconds FROM n)
SELECT newest, CAST(age_seconds AS BIGINT) AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

BRONZE_SOURCE_TESTS_SQL = """
WITH n AS (SELECT max(_ingested_at) AS newest FROM bronze_prices),
o AS (SELECT * FROM (VALUES (30), (120), (780), (1500)) t(offset_minutes)),
a AS (
  SELECT CAST(offset_minutes AS INTEGER) AS offset_minutes, newest AS newest_ingested_at,
         CAST(offset_minutes AS BIGINT) * 60 AS age_seconds
  FROM n, o
)
SELECT offset_minutes, newest_ingested_at, age_seconds,
       CASE WHEN age_seconds <= 3600 THEN 'pass' ELSE 'fail' END AS recency,
       CASE WHEN age_seconds > 86400 THEN 'error' WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS freshness
FROM a
"""

HOURLY_FRESHNESS_SQL = """
WITH hours AS (
  SELECT generate_series AS as_of
  FROM generate_series(TIMESTAMPTZ '2026-03-01 01:00:00+00', TIMESTAMPTZ '2026-04-26 00:00:00+00', INTERVAL 1 HOUR)
),
h AS (SELECT as_of, (SELECT max(_ingested_at) FROM bronze_prices b WHERE b._ingested_at <= hours.as_of) AS newest FROM hours)
SELECT as_of, newest,
       CAST((epoch_us(as_of) - epoch_us(newest)) // 1000000 AS BIGINT) AS age_seconds,
       CASE WHEN newest >= as_of - INTERVAL 1 HOUR THEN 'pass' ELSE 'fail' END AS recency,
       CASE WHEN newest IS NULL OR (epoch_us(as_of) - epoch_us(newest)) // 1000000 > 86400 THEN 'error'
            WHEN (epoch_us(as_of) - epoch_us(newest)) // 1000000 > 43200 THEN 'warn' ELSE 'pass' END AS freshness
FROM h
"""

BRONZE_ROWS_SQL = """
SELECT message_id, raw_payload, source_published_at, _ingested_at FROM bronze_prices
"""

PROBE_DELIVERY_SQL = """
WITH r AS (
  SELECT CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT'
              AND json_type(raw_payload, '$.id') = 'VARCHAR'
              THEN json_extract_string(raw_payload, '$.id') END AS id,
         _ingested_at
  FROM bronze_prices
),
a AS (SELECT id, count(*) AS copies, min(_ingested_at) AS first_received_at FROM r WHERE id IS NOT NULL GROUP BY id)
SELECT p.probe_id, p.sent_at, a.first_received_at, CAST(coalesce(a.copies, 0) AS BIGINT) AS copies,
       CASE WHEN a.first_received_at IS NULL THEN 'missing'
            WHEN a.first_received_at <= p.sent_at + INTERVAL 2 HOUR THEN 'delivered' ELSE 'late' END AS status
FROM smoke_probes p LEFT JOIN a ON a.id = p.probe_id
"""
