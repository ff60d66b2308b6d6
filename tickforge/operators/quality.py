"""Data tests over whole tables.

Row and value checks return their failing rows: no rows means a pass.
``run_checks`` reports a table's checks as (check, column, failures, status)
and computes all row-level and accepted-value checks in one aggregation pass;
each uniqueness check adds one grouped aggregation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.timefn import timestamp_literal


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row (value, n_records) per non-null value that occurs more than once."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row (value, n_records) per distinct non-null value outside ``values`` (exact match)."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _outside(c: Column, low, high) -> Column:
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return cond


def check_between(df: DataFrame, col: str, low=None, high=None) -> DataFrame:
    """Rows outside the inclusive, optional bounds; null passes and NaN ranks above every number."""
    return df.where(_outside(F.col(col), low, high))


def check_expression(df: DataFrame, expr) -> DataFrame:
    """Rows where the predicate is false; a null result passes."""
    pred = F.expr(expr) if isinstance(expr, str) else expr
    return df.where(~F.coalesce(pred, F.lit(True)))


def _now_col(now) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return timestamp_literal(now)


def recency(df: DataFrame, col: str, max_age: _dt.timedelta, now=None) -> DataFrame:
    """One row (newest, now, status): 'pass' if the newest value is at most ``max_age`` before now.

    ``now`` may be a datetime, a Column over the aggregated ``newest`` (for
    example ``newest + 90 minutes``) or None for the current time.  An empty
    table has a null newest and fails.
    """
    agg = df.agg(F.max(col).alias("newest"))
    agg = agg.withColumn("now", _now_col(now))
    limit = F.col("now") - F.make_dt_interval(secs=F.lit(max_age.total_seconds()))
    status = F.when(F.col("newest") >= limit, "pass").otherwise("fail")
    return agg.select("newest", "now", status.alias("status"))


def age_seconds(newest: Column, now: Column) -> Column:
    """Whole seconds from ``newest`` to ``now`` (truncated)."""
    return ((F.unix_micros(now) - F.unix_micros(newest)) / F.lit(1_000_000)).cast("bigint")


def freshness_status(age: Column, warn_after: _dt.timedelta, error_after: _dt.timedelta) -> Column:
    """'error' beyond ``error_after`` or with no rows, 'warn' beyond ``warn_after``, else 'pass'."""
    return (
        F.when(age.isNull(), "error")
        .when(age > F.lit(int(error_after.total_seconds())), "error")
        .when(age > F.lit(int(warn_after.total_seconds())), "warn")
        .otherwise("pass")
    )


def freshness(
    df: DataFrame,
    col: str,
    warn_after: _dt.timedelta = _dt.timedelta(hours=12),
    error_after: _dt.timedelta = _dt.timedelta(hours=24),
    now=None,
) -> DataFrame:
    """One row (newest, age_seconds, status) grading the age of the newest row."""
    agg = df.agg(F.max(col).alias("newest")).withColumn("_now", _now_col(now))
    age = age_seconds(F.col("newest"), F.col("_now"))
    return agg.select("newest", age.alias("age_seconds"), freshness_status(age, warn_after, error_after).alias("status"))


@dataclass(frozen=True)
class Check:
    """A declared data test: kind is not_null, unique, accepted_values, between or expression_is_true."""

    kind: str
    column: str
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    expr: str | None = None

    @property
    def label(self) -> str:
        return self.expr if self.kind == "expression_is_true" else self.column


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(column: str) -> Check:
    return Check("unique", column)


def accepted_values(column: str, values: Sequence) -> Check:
    return Check("accepted_values", column, values=tuple(values))


def between(column: str, low=None, high=None) -> Check:
    return Check("between", column, low=low, high=high)


def expression_is_true(expr: str) -> Check:
    return Check("expression_is_true", expr, expr=expr)


def failing(check: Check) -> Column:
    """Whether a row fails a check of rows or values."""
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "between":
        return _outside(F.col(check.column), check.low, check.high)
    if check.kind == "expression_is_true":
        return ~F.coalesce(F.expr(check.expr), F.lit(True))
    if check.kind == "accepted_values":
        return F.col(check.column).isNotNull() & ~F.col(check.column).isin(list(check.values))
    raise ValueError(check.kind)


def _failure_measure(check: Check) -> Column:
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(failing(check), F.col(check.column)))
    return F.count_if(failing(check))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Report (check, column, failures, status), one row per check, in the order given."""
    spark: SparkSession = df.sparkSession
    row_checks = [(i, c) for i, c in enumerate(checks) if c.kind != "unique"]
    parts: list[DataFrame] = []
    if row_checks:
        agg = df.agg(*[_failure_measure(c).alias(f"f{i}") for i, c in row_checks])
        stack = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("ord"), F.lit(c.kind).alias("check"), F.lit(c.label).alias("column"),
                        F.col(f"f{i}").cast("bigint").alias("failures"),
                    )
                    for i, c in row_checks
                ]
            )
        )
        parts.append(agg.select(stack))
    for i, c in enumerate(checks):
        if c.kind == "unique":
            n = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                n.select(F.lit(i).alias("ord"), F.lit(c.kind).alias("check"), F.lit(c.label).alias("column"),
                         F.col("failures").cast("bigint"))
            )
    if not parts:
        return spark.createDataFrame([], "check string, column string, failures bigint, status string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return out.orderBy("ord").select("check", "column", "failures", status.alias("status"))
