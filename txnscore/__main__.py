"""Run one job by name: ``python -m txnscore <job> <base_dir> [--out PATH] [--show N]``.

The job is looked up by function name in the plans modules; its result is
written as Parquet to ``--out`` or printed. Session settings (master,
``spark.checkpoint.dir``, resources) come from spark-submit or the
environment, as for any Spark application; the web UI is not started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from txnscore.plans import feed, prediction_log, runs, stages, training, transactions

MODULES = (prediction_log, transactions, training, stages, runs, feed)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txnscore")
    parser.add_argument("job")
    parser.add_argument("base_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = (SparkSession.builder.appName(f"txnscore-{args.job}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    result = job(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
