"""Run one job from the command line and print or save its result.

    python -m timeclerk JOB DATA_DIR [--show N] [--out PATH]

DATA_DIR holds the source tables as ``<name>.parquet``. Jobs that publish
data write under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from timeclerk.plans.catalog import JOBS


def main() -> None:
    p = argparse.ArgumentParser(prog="timeclerk", description="Run a timeclerk job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("data_dir")
    p.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    p.add_argument("--out", help="also write the result as Parquet to this new path")
    args = p.parse_args()
    spark = SparkSession.builder.appName(f"timeclerk-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
