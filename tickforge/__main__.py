"""Run one job from the command line and store its result as Parquet.

    python -m tickforge plans.gold_jobs.gold_full_build FEED_FOLDER OUTPUT_FOLDER

The job is named by its module path under ``tickforge`` and function name;
it is called with the session and the feed folder, and its result is
written to ``OUTPUT_FOLDER`` (replacing earlier contents).  Session settings
(master, ``spark.checkpoint.dir`` for the shared working folder, ...) come
from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function under tickforge, e.g. plans.gold_jobs.gold_full_build")
    parser.add_argument("folder", help="folder holding the feed tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tickforge.{module_name}"), func_name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickforge {func_name}").getOrCreate()
    job(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
