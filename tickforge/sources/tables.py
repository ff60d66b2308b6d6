"""Stored tables on Parquet: logical names, create-or-replace and keyed upsert.

Tables are Parquet folders.  A table is named ``environment.layer.table`` and
lives at ``<root>/<environment>/<layer>/<table>``.  ``write_upsert`` merges an
update set on a unique key, rewriting only the partitions the merge touches.
Their new files are written once, to a hidden folder of the table, and then
renamed over the old ones.  A merge that stops part-way can be finished later.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.incremental import high_water_mark
from tickforge.sources.key_index import key_index
from tickforge.sources.storage import (
    copy_file,
    data_files,
    delete_own_path,
    list_folders,
    path_exists,
    put_in_place,
    read_small_file,
    saved,
    table_exists,
    write_small_file,
)

LAYERS = ("bronze", "silver", "gold", "sandbox", "audit")
ENVIRONMENTS = ("dev", "test", "prd")

#: Hidden folder of a table for merges in progress, and its record of what has been merged.
MERGES, PROGRESS = "_merges", "_progress.json"
RENAMES_AT_ONCE = 16
#: With fewer updated keys than this for each bucket of the key index, they are held in memory and the stored keys need no sorting.
HASHED_KEYS_PER_BUCKET = 1_000_000


class DuplicateKeyError(ValueError):
    """An update set holds a key more than once."""


@dataclass(frozen=True)
class TableCatalog:
    """Maps logical names ``environment.layer.table`` to folders under ``root``."""

    root: str

    def location(self, name: str) -> str:
        parts = name.split(".")
        if len(parts) != 3 or not all(parts):
            raise ValueError(f"table name {name!r} must be environment.layer.table")
        env, layer, table = parts
        if env not in ENVIRONMENTS:
            raise ValueError(f"unknown environment {env!r}; expected one of {ENVIRONMENTS}")
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root.rstrip('/')}/{env}/{layer}/{table}"


def read_table(spark: SparkSession, location: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table; ``columns`` selects (and orders) the visible columns."""
    df = spark.read.parquet(location)
    return df.select(*columns) if columns else df


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task writes a file into every partition folder.  The
    rebalance hint lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so one busy trade date neither lands
    in a single task nor leaves thousands of tiny files.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, location: str, partition_by: Sequence[str] = (), progress: str | None = None) -> None:
    """Create or replace the table at ``location`` with the rows of ``df``.

    A full replace supersedes merges into the table that an earlier run left
    unfinished; their staged files go with the old table.  The largest value of
    the timestamp column ``progress`` is recorded, for :func:`progress_mark`.
    """
    df, seen = watched(df, progress)
    writer = clustered(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    if seen is not None:
        _record_progress(df.sparkSession, location, progress, seen.get["mark"])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null keys that occur more than once in ``df`` (a null key never matches, so it may repeat)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present).groupBy(*keys).count().where(F.col("count") > 1)


def require_unique_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    dup = duplicate_keys(updates, keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"update set repeats key {dup[0].asDict()}; nothing was written")


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert as a DataFrame: target rows whose key is updated are replaced whole."""
    updates = updates.select(*target.columns)
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)


def in_partitions(parts: Sequence[str], values: Sequence[Sequence[str | None]]) -> Column:
    """Predicate selecting the given partitions; values are compared as text, so any date a table holds will do."""
    cond = F.lit(False)
    if len(parts) == 1:
        known = [v[0] for v in values if v[0] is not None]
        cond = F.col(parts[0]).cast("string").isin(known) if known else cond
        return cond | F.col(parts[0]).isNull() if len(known) < len(values) else cond
    for row in values:
        term = F.lit(True)
        for name, value in zip(parts, row):
            term = term & F.col(name).cast("string").eqNullSafe(F.lit(value))
        cond = cond | term
    return cond


def partition_values(df: DataFrame, parts: Sequence[str]) -> list[list[str | None]]:
    """The distinct values of the partition columns, as text."""
    return [list(row) for row in df.select(*[F.col(p).cast("string").alias(p) for p in parts]).distinct().collect()]


def _escaped(spark: SparkSession, parts: Sequence[str], values: Sequence[str | None]) -> str:
    """Folder of a partition below its table."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return "/".join(escape(name, value) for name, value in zip(parts, values))


def pending_merges(spark: SparkSession, location: str) -> list[str]:
    """Folders of merges into ``location`` that were staged in full but never finished (oldest first)."""
    root = f"{location.rstrip('/')}/{MERGES}"
    folders = [f"{root}/{name}" for name in list_folders(spark, root)]
    return [f for f in folders if path_exists(spark, f + "/merge.json") and not path_exists(spark, f + "/_APPLIED")]


def resume_merges(spark: SparkSession, location: str) -> int:
    """Finish merges into ``location`` that an earlier run staged but did not complete.

    Call this before opening the table: finishing a merge replaces files.  Files
    that are already in place are left alone, so it does not matter how far the
    earlier run came.  Returns how many merges were resumed.
    """
    pending = pending_merges(spark, location)
    for folder in pending:
        _apply_merge(spark, location, folder)
    return len(pending)


def progress_mark(spark: SparkSession, location: str, column: str) -> int | None:
    """Largest value of the timestamp ``column`` that was merged into a table, as epoch microseconds.

    It is read from the record that full builds and merges leave; only a table without one is scanned.
    """
    record = json.loads(read_small_file(spark, f"{location.rstrip('/')}/{PROGRESS}") or "{}")
    return record[column] if column in record else high_water_mark(spark.read.parquet(location), column)


def _record_progress(spark: SparkSession, location: str, column: str, mark: int | None) -> None:
    """Raise the recorded mark; the record is replaced in one step."""
    path = f"{location.rstrip('/')}/{PROGRESS}"
    known = json.loads(read_small_file(spark, path) or "{}").get(column)
    write_small_file(spark, path + ".new", json.dumps({column: max((m for m in (known, mark) if m is not None), default=None)}))
    put_in_place(spark, path + ".new", path)


def watched(df: DataFrame, column: str | None) -> tuple[DataFrame, Observation | None]:
    """``df`` with an observation of the largest ``column`` among the rows that its first action processes."""
    if column is None:
        return df, None
    seen = Observation()
    return df.observe(seen, F.max(F.unix_micros(column)).alias("mark")), seen


def write_upsert(
    updates: DataFrame,
    location: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    keep_newer: str | None = None,
    key_fixes_partition: bool = False,
    check_unique: bool = True,
    removed: DataFrame | None = None,
    progress: str | None = None,
) -> list[list[str | None]]:
    """Merge ``updates`` into the table at ``location`` on the unique ``keys``, or create the table from them.

    Matched rows are replaced whole, new rows inserted, and nothing deleted but
    the stored rows that ``removed`` holds (none by default).  See
    :func:`stage_upsert` for the other parameters.  Updates that read the table
    itself must be built after calling :func:`resume_merges`.
    Returns the rewritten partition values as text.
    """
    spark = updates.sparkSession
    resume_merges(spark, location)
    if not table_exists(spark, location):
        if check_unique:
            updates = saved(updates, "first_rows")
            require_unique_keys(updates, keys)
        overwrite_table(updates, location, partition_by, progress)
        return []
    merge = stage_upsert(updates, location, keys, partition_by, keep_newer, key_fixes_partition, check_unique, removed, progress)
    if merge is None:
        return []
    _apply_merge(spark, location, merge.staging)
    delete_own_path(spark, merge.staging)
    return merge.affected


@dataclass(frozen=True)
class StagedMerge:
    """The new contents of a table's ``affected`` partitions, ready to replace the old ones."""

    staging: str
    affected: list[list[str | None]]


def stage_upsert(
    updates: DataFrame,
    location: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    keep_newer: str | None = None,
    key_fixes_partition: bool = False,
    check_unique: bool = True,
    removed: DataFrame | None = None,
    progress: str | None = None,
) -> StagedMerge | None:
    """Prepare a merge into an existing table without touching it; None if it would change nothing.

    The new contents of the affected partitions are staged in full, so from here
    on :func:`resume_merges` can complete the merge, whatever happens to this run.

    With ``keep_newer`` a stored row is kept when its value in that column is
    later than the update's.  An update set with a repeated key is refused.
    Only partitions that may hold updated or replaced rows are rewritten; a key
    that moves partition leaves no copy behind.  An index of the stored keys
    tells where they are; with ``key_fixes_partition`` (the partition columns
    are part of the key) it is not needed.  ``check_unique=False`` skips the
    duplicate-key check for update sets that are unique by construction (a
    grouped or deduplicated result).  The largest value of the timestamp column
    ``progress`` is recorded with the merge, for :func:`progress_mark`.
    """
    spark = updates.sparkSession
    keys, parts = list(keys), list(partition_by)
    location = location.rstrip("/")
    staging = f"{location}/{MERGES}/{time.time_ns():020d}-{uuid.uuid4().hex}"

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{staging}/{name}")
        return spark.read.schema(df.schema).parquet(f"{staging}/{name}")

    target = spark.read.parquet(location)
    updates, seen = watched(updates.select(*target.columns), progress)
    updates = staged(updates, "updates")
    if check_unique:
        require_unique_keys(updates, keys)
    touched = updates.select(*parts)
    if parts and not key_fixes_partition:
        index = key_index(spark, location, keys, parts)
        few = updates.count() <= HASHED_KEYS_PER_BUCKET * index.buckets
        touched = touched.unionByName(index.places(updates.hint("shuffle_hash") if few else updates).select(*parts))
    if removed is not None:
        removed = staged(removed.select(*dict.fromkeys([*keys, *parts])), "removed")
        touched = touched.unionByName(removed.select(*parts))
    affected = partition_values(touched, parts) if parts else [[]]
    if not affected:
        return None
    base = target.where(in_partitions(parts, affected)) if parts else target
    if keep_newer:
        stored = base.select(*keys, F.col(keep_newer).alias("_stored_at"))
        newer = F.col("_stored_at").isNull() | (F.col(keep_newer) >= F.col("_stored_at"))
        updates = staged(updates.join(stored, keys, "left").where(newer).select(*target.columns), "accepted")
    if parts and not key_fixes_partition:
        index.add(updates)
    if removed is not None:
        base = base.join(removed.select(*keys), keys, "left_anti").select(*target.columns)
    writer = clustered(merge_rows(base, updates, keys), parts).write
    (writer.partitionBy(*parts) if parts else writer).parquet(staging + "/contents")
    merge = {"files": _replacements(spark, location, staging, target.drop(*parts), [_escaped(spark, parts, v) for v in affected])}
    if seen is not None:
        merge["progress"] = [progress, seen.get["mark"]]
    write_small_file(spark, staging + "/merge.json.new", json.dumps(merge))
    put_in_place(spark, staging + "/merge.json.new", staging + "/merge.json")
    return StagedMerge(staging, affected if parts else [])


def _replacements(spark: SparkSession, location: str, staging: str, rows: DataFrame, folders: list[str]) -> list[tuple[str, str]]:
    """Which staged file takes the place of which stored one, by their paths below the staging folder and the table.

    Where a partition has fewer files than before, files without rows take the places that are left.
    """
    pairs, empty = [], None
    for folder in folders:
        new, old = (data_files(spark, f"{root}/{folder}".rstrip("/")) for root in (f"{staging}/contents", location))
        pairs += [(f"contents/{folder}/{n}", f"{folder}/{o}") for n, o in zip(new, old)]
        pairs += [(f"contents/{folder}/{n}", f"{folder}/{n}") for n in new[len(old):]]
        for o in old[len(new):]:
            if empty is None:
                rows.limit(0).write.parquet(staging + "/empty")
                empty = f"{staging}/empty/{data_files(spark, staging + '/empty')[0]}"
            copy = f"contents/{folder}/without-rows-{o}"
            copy_file(spark, empty, f"{staging}/{copy}")
            pairs.append((copy, f"{folder}/{o}"))
    return pairs


def _apply_merge(spark: SparkSession, location: str, staging: str) -> None:
    """Put the staged files of a merge in place; those that are gone from the staging folder already are."""
    merge = json.loads(read_small_file(spark, staging + "/merge.json"))

    def put(pair: tuple[str, str]) -> None:
        source, target = f"{staging}/{pair[0]}", f"{location.rstrip('/')}/{pair[1].lstrip('/')}"
        if path_exists(spark, source):
            put_in_place(spark, source, target)

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(put, merge["files"]))
    if "progress" in merge:
        _record_progress(spark, location, *merge["progress"])
    write_small_file(spark, staging + "/_APPLIED", "")
