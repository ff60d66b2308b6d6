"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_cli_runs_a_job(spark, sf0001, tmp_path):
    out = tmp_path / "out"
    subprocess.run(
        [sys.executable, "-m", "tickforge", "plans.gold_jobs.daily_tick_count", sf0001, str(out)],
        cwd=ROOT, check=True, timeout=600, capture_output=True,
    )
    from tickforge.plans import gold_jobs

    assert spark.read.parquet(str(out)).count() == gold_jobs.daily_tick_count(spark, sf0001).count()
