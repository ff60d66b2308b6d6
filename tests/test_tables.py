"""Stored tables: logical names, overwrite and keyed upsert on Parquet."""

from __future__ import annotations

import datetime as dt

import pytest

from tickforge.sources import tables
from tickforge.sources.key_index import key_index
from tickforge.sources.tables import DuplicateKeyError, TableCatalog, overwrite_table, read_table, write_upsert


def test_catalog_names(scratch):
    cat = TableCatalog(scratch)
    assert cat.location("prd.bronze.bitcoin_prices").endswith("/prd/bronze/bitcoin_prices")
    with pytest.raises(ValueError):
        cat.location("bronze.bitcoin_prices")
    with pytest.raises(ValueError):
        cat.location("prd.unknown.x")


def _rows(spark, location):
    return sorted((r.k, r.v, str(r.p)) for r in read_table(spark, location).collect())


def test_upsert_replaces_inserts_and_keeps(spark, scratch):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    overwrite_table(spark.createDataFrame([("a", 1, d1), ("b", 2, d1), ("c", 3, d2)], schema), loc, ["p"])
    # "b" moves to another partition; its old copy must not survive.
    write_upsert(spark.createDataFrame([("a", 10, d1), ("b", 20, d2), ("d", 4, d2)], schema), loc, ["k"], ["p"])
    assert _rows(spark, loc) == [("a", 10, str(d1)), ("b", 20, str(d2)), ("c", 3, str(d2)), ("d", 4, str(d2))]


def test_upsert_empties_a_partition(spark, scratch):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    overwrite_table(spark.createDataFrame([("a", 1, d1), ("b", 2, d2)], schema), loc, ["p"])
    write_upsert(spark.createDataFrame([("a", 5, d2)], schema), loc, ["k"], ["p"])
    assert _rows(spark, loc) == [("a", 5, str(d2)), ("b", 2, str(d2))]


def test_upsert_refuses_duplicate_keys(spark, scratch):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    d1 = dt.date(2026, 3, 1)
    overwrite_table(spark.createDataFrame([("a", 1, d1)], schema), loc, ["p"])
    with pytest.raises(DuplicateKeyError):
        write_upsert(spark.createDataFrame([("x", 1, d1), ("x", 2, d1)], schema), loc, ["k"], ["p"])
    assert _rows(spark, loc) == [("a", 1, str(d1))]


def test_upsert_keep_newer(spark, scratch):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    d1 = dt.date(2026, 3, 1)
    overwrite_table(spark.createDataFrame([("a", 5, d1), ("b", 5, d1)], schema), loc, ["p"])
    write_upsert(spark.createDataFrame([("a", 4, d1), ("b", 6, d1)], schema), loc, ["k"], ["p"], keep_newer="v")
    assert _rows(spark, loc) == [("a", 5, str(d1)), ("b", 6, str(d1))]


def test_upsert_unpartitioned_and_first_write(spark, scratch):
    loc = scratch + "/u"
    schema = "k string, v int"
    write_upsert(spark.createDataFrame([("a", 1)], schema), loc, ["k"])
    write_upsert(spark.createDataFrame([("a", 2), ("b", 3)], schema), loc, ["k"])
    assert sorted(tuple(r) for r in read_table(spark, loc).collect()) == [("a", 2), ("b", 3)]


class Stopped(Exception):
    """Stands for the loss of the process."""


def _stop_merge(monkeypatch, when):
    """Make the next merge stop before, during or after the swap of its files."""
    apply, put = tables._apply_merge, tables.put_in_place
    moved = []

    def stopped_swap(spark, source, target):
        if "/contents/" in source or when == "after":
            moved.append(source)
        if len(moved) == 2 and when == "during":
            raise Stopped
        put(spark, source, target)

    def stopped_apply(*args):
        if when != "before":
            monkeypatch.setattr(tables, "write_small_file", None)  # nothing can be marked as finished
            with pytest.raises(TypeError) if when == "after" else pytest.raises(Stopped):
                apply(*args)
        raise Stopped

    real = tables.write_small_file
    monkeypatch.setattr(tables, "put_in_place", stopped_swap)
    monkeypatch.setattr(tables, "_apply_merge", stopped_apply)
    return lambda: [monkeypatch.setattr(tables, name, old) for name, old in (("_apply_merge", apply), ("put_in_place", put), ("write_small_file", real))]


@pytest.mark.parametrize("when", ["before", "during", "after"])
def test_interrupted_merge_is_finished_by_the_next(spark, scratch, monkeypatch, when):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    d1, d2, d3 = (dt.date(2026, 3, day) for day in (1, 2, 3))
    overwrite_table(spark.createDataFrame([("a", 1, d1), ("b", 2, d1), ("e", 5, d2), ("f", 6, d3)], schema), loc, ["p"])
    mend = _stop_merge(monkeypatch, when)
    with pytest.raises(Stopped):
        write_upsert(spark.createDataFrame([("a", 10, d1), ("c", 3, d2)], schema), loc, ["k"], ["p"])
    mend()
    assert len(tables.pending_merges(spark, loc)) == 1
    write_upsert(spark.createDataFrame([("b", 20, d1)], schema), loc, ["k"], ["p"])
    assert _rows(spark, loc) == [("a", 10, str(d1)), ("b", 20, str(d1)), ("c", 3, str(d2)), ("e", 5, str(d2)), ("f", 6, str(d3))]
    assert tables.pending_merges(spark, loc) == []


def test_full_replace_supersedes_unfinished_merge(spark, scratch, monkeypatch):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    d1 = dt.date(2026, 3, 1)
    overwrite_table(spark.createDataFrame([("a", 1, d1)], schema), loc, ["p"])
    mend = _stop_merge(monkeypatch, "before")
    with pytest.raises(Stopped):
        write_upsert(spark.createDataFrame([("a", 99, d1)], schema), loc, ["k"], ["p"])
    mend()
    overwrite_table(spark.createDataFrame([("a", 5, d1)], schema), loc, ["p"])
    write_upsert(spark.createDataFrame([("b", 6, d1)], schema), loc, ["k"], ["p"])
    assert _rows(spark, loc) == [("a", 5, str(d1)), ("b", 6, str(d1))]


def test_emptied_partition_leaves_other_files_alone(spark, scratch):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    d1, d2, d3 = (dt.date(2026, 3, day) for day in (1, 2, 3))
    overwrite_table(spark.createDataFrame([("a", 1, d1), ("b", 2, d2), ("c", 3, d3)], schema), loc, ["p"])
    files = lambda: {f for f in read_table(spark, loc).inputFiles() if str(d3) in f}
    before = files()
    write_upsert(spark.createDataFrame([("a", 5, d2)], schema), loc, ["k"], ["p"])
    assert _rows(spark, loc) == [("a", 5, str(d2)), ("b", 2, str(d2)), ("c", 3, str(d3))]
    assert files() == before


def test_merge_into_fewer_files_keeps_no_old_rows(spark, scratch):
    loc = scratch + "/t"
    rows = spark.range(40).selectExpr("cast(id as string) as k", "cast(id as int) as v", "date'2026-03-01' as p")
    rows.repartition(5).write.partitionBy("p").parquet(loc)
    write_upsert(spark.createDataFrame([("7", -7, dt.date(2026, 3, 1))], "k string, v int, p date"), loc, ["k"], ["p"])
    assert sorted(r.v for r in read_table(spark, loc).collect()) == sorted({*range(40), -7} - {7})


def test_moved_keys_are_found_by_later_merges(spark, scratch):
    loc = scratch + "/t"
    schema = "k string, v int, p date"
    days = [dt.date(2026, 3, day) for day in (1, 2, 3)]
    overwrite_table(spark.createDataFrame([("a", 0, days[0]), ("b", 0, days[0]), ("c", 0, None)], schema), loc, ["p"])
    for v, day in enumerate([days[1], None, days[2], days[0]], 1):
        write_upsert(spark.createDataFrame([("a", v, day), ("c", v, days[1])], schema), loc, ["k"], ["p"])
        assert _rows(spark, loc) == [("a", v, str(day)), ("b", 0, str(days[0])), ("c", v, str(days[1]))]


def test_key_look_up_shuffles_the_updates_only(spark, scratch):
    loc = scratch + "/t"
    overwrite_table(spark.range(100).selectExpr("cast(id as string) as k", "cast(id % 3 as int) as p"), loc, ["p"])
    index = key_index(spark, loc, ["k"], ["p"])
    found = index.places(spark.range(5).selectExpr("cast(id as string) as k").hint("shuffle_merge"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    stored, updates = plan.split("Range")[0].split("FileScan")
    assert "Bucketed: true" in updates and "Exchange" not in stored and updates.count("Exchange") == 1
    assert sorted(tuple(r) for r in found.collect()) == [(str(i), i % 3) for i in range(5)]


def test_progress_is_recorded_without_a_scan(spark, scratch, monkeypatch):
    loc = scratch + "/t"
    schema = "k string, at timestamp"
    day = lambda n: dt.datetime(2026, 3, n)
    mark = lambda: dt.datetime.fromtimestamp(tables.progress_mark(spark, loc, "at") / 1e6, dt.timezone.utc).day
    overwrite_table(spark.createDataFrame([("a", day(3)), ("b", day(5))], schema), loc)
    assert mark() == 5  # a table without a record is scanned
    overwrite_table(spark.createDataFrame([("a", day(3)), ("b", day(5))], schema), loc, progress="at")
    monkeypatch.setattr(tables, "high_water_mark", None)
    assert mark() == 5
    write_upsert(spark.createDataFrame([("b", day(4))], schema), loc, ["k"], progress="at")
    assert mark() == 5  # never lowered
    merge = tables.stage_upsert(spark.createDataFrame([("c", day(9))], schema), loc, ["k"], progress="at")
    assert merge and mark() == 5
    tables.resume_merges(spark, loc)
    assert mark() == 9 and read_table(spark, loc).count() == 3
