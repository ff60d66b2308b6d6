"""Silver and gold builds compared with a brute-force Python implementation on feed samples."""

from __future__ import annotations

import pytest

from tests import brute
from tests.compare import assert_same
from tickforge.operators.bars import GOLD_COLUMNS
from tickforge.plans import gold_jobs, silver_jobs
from tickforge.plans.silver import SILVER_COLUMNS
from tickforge.sources.feed import read_bronze


def _bronze_rows(spark, folder):
    return [r.asDict() for r in read_bronze(spark, folder).collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_dir):
    folder = str(data_dir / request.param)
    rows = _bronze_rows(spark, folder)
    expected_silver = brute.silver(rows)
    return folder, rows, expected_silver, brute.gold(expected_silver)


def test_silver_matches_brute_force(spark, feed):
    folder, _, expected, _ = feed
    actual = [r.asDict() for r in silver_jobs.silver_full_build(spark, folder).collect()]
    assert_same(actual, expected, ["primary_key"], SILVER_COLUMNS)


def test_gold_matches_brute_force(spark, feed):
    folder, _, _, expected = feed
    actual = [r.asDict() for r in gold_jobs.gold_full_build(spark, folder).collect()]
    cols = [c for c in GOLD_COLUMNS if c != "_transformed_at_utc"]
    assert_same(actual, expected, ["trade_date", "asset", "currency"], cols)


def test_gold_audit_time_is_one_value(spark, feed):
    folder = feed[0]
    assert gold_jobs.gold_full_build(spark, folder).select("_transformed_at_utc").distinct().count() == 1


def test_silver_has_two_rows_per_message(spark, feed):
    folder, rows, _, _ = feed
    distinct = len({r["message_id"] for r in rows})
    assert silver_jobs.silver_full_build(spark, folder).count() == 2 * distinct
