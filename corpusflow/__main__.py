"""Run one job: ``python -m corpusflow JOB TABLES_DIR OUTPUT``.

Reads the store's tables from TABLES_DIR (one ``<table>.parquet`` each), runs
the job and writes its result to OUTPUT as Parquet. Outputs the job writes on
its own (new table versions, quarantines, work items) go under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from corpusflow.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corpusflow", description="Run one corpusflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"corpusflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
