"""Run one job from the command line and save its result as Parquet.

    python -m flowlens messages.features_60s_job s3://bucket/netlog s3://bucket/out/features_60s
    spark-submit --py-files flowlens.zip flowlens/__main__.py raw_log.late_arrival_report_job ...

The job is ``<module>.<function>`` of ``flowlens.plans``; it reads the tables
under the dataset folder and its result is written to the output folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in flowlens.plans, e.g. messages.features_60s_job")
    parser.add_argument("root", help="dataset folder holding <table>.parquet")
    parser.add_argument("out", help="folder for the result (Parquet, overwritten)")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    module = importlib.import_module(f"flowlens.plans.{module_name}")
    job = getattr(module, func_name)
    spark = SparkSession.builder.appName(f"flowlens {args.job}").getOrCreate()
    job(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
