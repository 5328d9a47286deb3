"""Runs one job on a data folder: ``python -m plateful <module>.<job> <data_dir> [<out_dir>]``.

``<module>`` is one of the ``plateful.plans`` modules (reviews, baskets, text,
sentiment, recommender, approx, ingest, streams).  With ``<out_dir>`` the
result is written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import importlib
import sys


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3) or "." not in argv[0]:
        print(__doc__)
        return 2
    module_name, job_name = argv[0].rsplit(".", 1)
    job = getattr(importlib.import_module(f"plateful.plans.{module_name}"), job_name)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"plateful {argv[0]}").getOrCreate()
    result = job(spark, argv[1])
    if len(argv) == 3:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(40, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
