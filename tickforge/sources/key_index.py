"""An index of stored keys: which partitions of a table may hold a key.

A merge has to find the stored rows that its updates replace.  Their partition may have changed, so every stored
key would have to be read and shuffled.  The index holds just the keys and partition values, bucketed by key: a
look-up shuffles the updates to the buckets and leaves the stored keys where they are.

It lies in a hidden folder of the table, so replacing the table removes it too.  Entries are added before a merge
changes the table and never taken back.  An outdated one costs a look at a partition in vain, but no row is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickforge.sources.storage import folder_bytes, list_folders, path_exists

PREFIX = "_keys-"
#: Size of the table for each bucket of the index, which is a small part of that.
TABLE_BYTES_PER_BUCKET, LEAST_BUCKETS = 4 << 30, 8


def _index_table(spark: SparkSession, location: str, schema, keys: Sequence[str], buckets: int) -> str:
    """The session's name for the index folder; tables defined over a folder keep no data elsewhere."""
    path = f"{location}/{PREFIX}{buckets}"
    name = f"tickforge_keys_{hashlib.sha1(path.encode()).hexdigest()[:20]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{k}`" for k in keys)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({by}) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    spark.catalog.refreshTable(name)
    return name


def key_index(spark: SparkSession, location: str, keys: Sequence[str], partition_by: Sequence[str]) -> KeyIndex:
    """The index of the table at ``location``, built from its rows if there is none."""
    location = location.rstrip("/")
    stored = spark.read.parquet(location).select(*dict.fromkeys([*keys, *partition_by]))
    found = [name for name in list_folders(spark, location) if name.startswith(PREFIX) and path_exists(spark, f"{location}/{name}/_SUCCESS")]
    buckets = int(found[0].removeprefix(PREFIX)) if found else max(LEAST_BUCKETS, folder_bytes(spark, location) // TABLE_BYTES_PER_BUCKET)
    index = KeyIndex(spark, _index_table(spark, location, stored.schema, keys, buckets), list(keys), buckets)
    if not found:
        index.add(stored)
    return index


class KeyIndex:
    def __init__(self, spark: SparkSession, table: str, keys: list[str], buckets: int):
        self.spark, self.table, self.keys, self.buckets = spark, table, keys, buckets

    def add(self, rows: DataFrame) -> None:
        """Note that the partitions of ``rows`` hold their keys."""
        columns = self.spark.table(self.table).columns
        rows.select(*columns).repartition(self.buckets, *self.keys).write.insertInto(self.table)

    def places(self, rows: DataFrame) -> DataFrame:
        """Entries of all keys that ``rows`` holds."""
        return self.spark.table(self.table).join(rows.select(*self.keys), self.keys, "left_semi")
