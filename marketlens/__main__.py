"""Run one job from the command line.

    python -m marketlens market_tension /data/raw
    python -m marketlens load_warehouse /data/raw
    python -m marketlens reviewer_profiles /data/raw --out /data/out/reviewer_profiles

Without ``--out`` the result is printed; with it, the result is written as Parquet to a new
folder. On a cluster, ship the package to executors (for example with ``--py-files``) and
set ``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketlens import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_")
                  and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <source>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
