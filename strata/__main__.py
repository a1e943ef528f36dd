"""Run a warehouse job from the command line.

    python -m strata list
    python -m strata warehouse_run /data/extracts
    python -m strata top_brands /data/extracts --out /data/reports/top_brands

With ``--out`` the result is written as Parquet; otherwise its first rows are
shown. Session settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run a warehouse job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding the extract tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--root", help="folder that keeps the warehouse between runs (warehouse_run, warehouse_periodic_load)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    names = job_names()
    if args.job == "list":
        print("\n".join(names))
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"choose one of: {', '.join(names)}, and give a source folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} does not keep a warehouse")
    result = job(spark, args.source_dir, **({"root": args.root} if args.root else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
