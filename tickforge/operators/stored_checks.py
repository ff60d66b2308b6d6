"""Data tests of a growing table that look only at the partitions that changed.

Each run tests the given partitions and appends what failed there, by check and value, to a hidden folder of the table.
The report adds up the latest results of every partition, so it equals ``run_checks`` over the whole table.  Replacing
the table removes its results too, and the next run tests everything.

A value can also repeat across partitions.  So each value of a unique column in a changed partition is looked up in the
others, and where it is found, the counts of all its partitions are stored.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.quality import Check, failing
from tickforge.sources.key_index import key_index
from tickforge.sources.storage import table_exists
from tickforge.sources.tables import in_partitions, partition_values

RESULTS = "_check_results"
#: Number that stands for "this partition was tested" among the numbers of the checks.
TESTED = -1


def _failures(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failing rows and values of all checks but uniqueness, counted by partition in one pass."""
    found = [F.when(failing(c), F.struct(F.lit(i).alias("ord"), (F.col(c.column).cast("string") if c.kind == "accepted_values"
                                                                 else F.lit(None).cast("string")).alias("value")))
             for i, c in enumerate(checks) if c.kind != "unique"]
    found.append(F.lit(None).cast("struct<ord: int, value: string>"))
    return rows.select("_part", F.inline(F.array_compact(F.array(*found)))).groupBy("ord", "_part", "value").agg(F.count(F.lit(1)).alias("n"))


def _repeated(spark: SparkSession, location: str, rows: DataFrame, column: str, partition: str, changed: list | None, indexed: bool) -> DataFrame:
    """Values of the changed partitions that occur more than once in the table, with their count in each partition."""
    rows = rows.where(F.col(column).isNotNull())
    looked_at = rows
    if changed is not None:
        here = rows.where(in_partitions([partition], changed))
        others = rows
        if indexed:
            places = key_index(spark, location, [column], [partition]).places(here)
            others = rows.where(in_partitions([partition], partition_values(places, [partition])))
        others = others.where(~in_partitions([partition], changed)).join(here.select(column), column, "left_semi")
        looked_at = here.select("_part", column).unionByName(others.select("_part", column))
    counts = looked_at.groupBy("_part", F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    by_value = counts.groupBy("value").agg(F.sum("n").alias("total"), F.collect_list(F.struct("_part", "n")).alias("places"))
    return by_value.where("total > 1").select("value", F.inline("places"))


def check_changed(spark: SparkSession, location: str, checks: Sequence[Check], partition: str,
                  changed: Sequence[Sequence[str | None]] | None = None, key: str | None = None) -> DataFrame:
    """Report (check, column, failures, status) on the table at ``location``, testing only ``changed`` partitions.

    ``changed`` lists partition values as text, as a merge returns them; None tests all, as does the first run.
    ``key`` is the column on which the table is merged, if any: its values are found through the index of stored
    keys.  Other unique columns are read in all partitions.  Always pass the same ``checks`` for a table.
    """
    location = location.rstrip("/")
    results = f"{location}/{RESULTS}"
    rows = spark.read.parquet(location).withColumn("_part", F.col(partition).cast("string"))
    changed = [list(value) for value in changed] if changed is not None and table_exists(spark, results) else None
    if changed is None or changed:
        tested = rows if changed is None else rows.where(in_partitions([partition], changed))
        parts = rows.select("_part").distinct() if changed is None else spark.createDataFrame(changed, "_part string")
        found = _failures(tested, checks).unionByName(
            parts.select(F.lit(TESTED).alias("ord"), "_part", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n")))
        for i, check in enumerate(checks):
            if check.kind == "unique":
                found = found.unionByName(_repeated(spark, location, rows, check.column, partition, changed, check.column == key)
                                          .select(F.lit(i).alias("ord"), "_part", "value", "n"))
        found.withColumn("run", F.lit(time.time_ns())).write.mode("append").parquet(results)
    return report(spark.read.parquet(results), checks)


def report(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The state of every check by the latest results of each partition."""
    last = results.where(F.col("ord") == TESTED).groupBy(F.col("_part").alias("_tested")).agg(F.max("run").alias("_last"))
    valid = results.join(last, F.col("_part").eqNullSafe(F.col("_tested"))).where("ord >= 0 and run >= _last")
    latest = valid.groupBy("ord", "_part", "value").agg(F.max_by("n", "run").alias("n"))
    by_value = latest.groupBy("ord", "value").agg(F.sum("n").alias("n"))
    kinds = results.sparkSession.createDataFrame([(i, c.kind, c.label) for i, c in enumerate(checks)], "ord int, check string, column string")
    counted = F.when(F.col("check") == "unique", (F.col("n") > 1).cast("long")).when(F.col("check") == "accepted_values", F.lit(1)).otherwise(F.col("n"))
    failures = F.coalesce(F.sum(F.when(F.col("n").isNotNull(), counted)), F.lit(0)).cast("long")
    summed = kinds.join(by_value, "ord", "left").groupBy("ord", "check", "column").agg(failures.alias("failures"))
    return summed.orderBy("ord").select("check", "column", "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
