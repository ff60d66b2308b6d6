"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` values.

    ``tie_break`` columns (descending) make the survivor deterministic when
    copies share the ordering values.  Filtering on ``row_number() == 1`` lets
    Catalyst insert a group limit on both sides of the shuffle, so each map
    task already drops older copies before they are exchanged.
    """
    order = [F.col(c).desc() for c in (*order_by, *tie_break)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
