"""Delivery reconciliation: did each sent probe arrive, in time?"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.payload import json_string, parse_json_object


def probe_arrivals(bronze: DataFrame) -> DataFrame:
    """Landed rows whose payload is a JSON object with a string ``id``: (id, copies, first arrival).

    Unparseable rows and rows without a string id are ignored.  Grouped by
    id with map-side partial aggregation.
    """
    staged = bronze.select(parse_json_object(F.col("raw_payload"), "struct<id: variant>").alias("_p"), "_ingested_at")
    return (
        staged.select(json_string(F.col("_p.id")).alias("id"), "_ingested_at")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_ingested_at").alias("first_received_at"))
    )


def reconcile(
    sent: DataFrame,
    arrivals: DataFrame,
    key: str = "probe_id",
    sent_at: str = "sent_at",
    timeout: _dt.timedelta = _dt.timedelta(seconds=20),
) -> DataFrame:
    """One row per sent item: copies, first arrival and 'delivered', 'late' or 'missing'."""
    joined = sent.join(arrivals, sent[key] == arrivals["id"], "left")
    deadline = F.col(sent_at) + F.make_dt_interval(secs=F.lit(timeout.total_seconds()))
    status = (
        F.when(F.col("first_received_at").isNull(), "missing")
        .when(F.col("first_received_at") <= deadline, "delivered")
        .otherwise("late")
    )
    return joined.select(
        F.col(key),
        F.col(sent_at),
        "first_received_at",
        F.coalesce(F.col("copies"), F.lit(0)).cast("bigint").alias("copies"),
        status.alias("status"),
    )
