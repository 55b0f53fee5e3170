"""Command line: run one job over a folder of stored tables.

    python -m trendlens pages_to_dashboard /data/snapshot --as-of 2024-03-30 --output /data/out
    spark-submit --master yarn -m trendlens ...   (or spark-submit trendlens/__main__.py ...)

Without ``--output`` the first rows are printed. Session settings (master, memory,
``spark.checkpoint.dir``) come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from trendlens.plans import jobs


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"] \
                and name != "fresh_warehouse":
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlens", description="Run a trendlens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding one parquet table per dataset")
    parser.add_argument("--as-of", dest="as_of", help="processing date (yyyy-MM-dd), for jobs that take one")
    parser.add_argument("--warehouse", help="folder of the standing warehouse, for jobs that update tables")
    parser.add_argument("--output", help="write the result here as parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"trendlens-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    if args.warehouse:
        if "warehouse" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} uses no warehouse")
        kwargs["warehouse"] = args.warehouse
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
