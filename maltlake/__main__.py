"""Command line: run one job over a folder of tables.

    spark-submit --py-files maltlake.zip maltlake/__main__.py JOB TABLES_DIR [--out PATH] [--date D] [--show N]
    python -m maltlake JOB TABLES_DIR [--out PATH] [--date YYYY-MM-DD] [--show N]
    python -m maltlake --list

With ``--out`` the result is written there as Parquet (replacing it);
otherwise its row count and first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from maltlake import runs


def jobs() -> dict[str, object]:
    """Every job of :mod:`maltlake.runs` that takes (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ != runs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "tables_dir"] and "DataFrame" in str(sig.return_annotation):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="maltlake", description="Run one maltlake job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--date", help="snapshot day for jobs that take one")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"maltlake-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {}
    if args.date:
        if "date" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no date")
        kwargs["date"] = args.date
    df = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{df.count()} rows")
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
