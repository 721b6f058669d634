"""Command line for scheduled runs.

    python -m funnelkit refresh --lines PATH --dest DIR   # upload held as a lines table
    python -m funnelkit refresh --csv-dir DIR --dest DIR  # upload as <table>.csv files
    python -m funnelkit star --raw DIR --dest DIR         # star schema from raw tables
    python -m funnelkit job NAME --data DIR [--out PATH]  # one named job
    python -m funnelkit compact --changelog DIR --keys K  # snapshot a stream's results
    python -m funnelkit list                              # names of the jobs

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment, as for any Spark application.  Results
are written as Parquet with ``--out``; without it a job prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from funnelkit.plans import jobs, refresh, star
from funnelkit.streaming import rollups


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn)
        and not name.startswith("_")
        and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelkit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load an upload, check it, build star and reports")
    src = r.add_mutually_exclusive_group(required=True)
    src.add_argument("--lines", help="Parquet table of file_name, line_number, line")
    src.add_argument("--csv-dir", help="folder holding the six <table>.csv files")
    r.add_argument("--dest", required=True, help="folder for raw, star, hub and report tables")
    s = sub.add_parser("star", help="build the star schema from raw tables")
    s.add_argument("--raw", required=True, help="folder holding the raw tables")
    s.add_argument("--dest", required=True)
    j = sub.add_parser("job", help="run one named job")
    j.add_argument("name", choices=job_names())
    j.add_argument("--data", required=True, help="folder holding the raw tables")
    j.add_argument("--out", help="write the result here as Parquet (replaced)")
    j.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    c = sub.add_parser("compact", help="snapshot the current rows of a streaming changelog")
    c.add_argument("--changelog", required=True, help="folder of the stream's epoch folders")
    c.add_argument("--keys", required=True, help="comma-separated key columns of the rows")
    sub.add_parser("list", help="print the job names")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = spark or SparkSession.builder.appName(f"funnelkit-{args.command}").getOrCreate()
    if args.command == "refresh":
        if args.lines:
            result = refresh.end_to_end_refresh(spark, spark.read.parquet(args.lines), args.dest)
        else:
            result = refresh.end_to_end_refresh_from_files(spark, args.csv_dir, args.dest)
        result.show(100, truncate=False)
    elif args.command == "compact":
        keys = [k.strip() for k in args.keys.split(",") if k.strip()]
        print(rollups.compact_changelog(spark, args.changelog, keys))
    elif args.command == "star":
        raw = star.read_raw_tables(spark, args.raw)
        star.build_star(spark, raw, args.dest).show(truncate=False)
    else:
        df = getattr(jobs, args.name)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
