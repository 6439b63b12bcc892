"""Jobs that publish to lasting paths, from page URLs or from existing files.

    python -m maltlake.publish urls URL_TABLE --date D --bronze PATH --silver PATH --gold PATH
    python -m maltlake.publish files BRONZE_TREE --silver PATH [--date D]
    python -m maltlake.publish silver FILE SILVER [--mode append]
    python -m maltlake.publish gold SILVER GOLD [--mode append]

Input is read and checked as a whole before anything published is replaced, so
a failed fetch or a broken file leaves the tables as they were.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.operators.history import DAY, silver_history
from maltlake.plans import layers
from maltlake.schema import BREWERIES, TableSpec
from maltlake.sources import api, bronze, storage


def _staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: the work is done once, and errors show here."""
    path = storage.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_from_urls(urls: DataFrame, date: dt.date | str, bronze_path: str, silver_path: str, gold_path: str,
                      spec: TableSpec = BREWERIES, *, timeout: float = 30.0, partitions: int | None = None) -> DataFrame:
    """Fetch every page of ``urls`` as the snapshot of ``date`` and publish bronze, silver and gold; returns gold.

    Bronze replaces that day only; silver and gold are replaced as a whole.  An
    HTTP error or a body that is not one JSON array fails the job first.
    """
    storage.require_paths(bronze_path=bronze_path, silver_path=silver_path, gold_path=gold_path)
    day = layers.as_date(date)
    spark = urls.sparkSession
    pages = _staged(api.fetch_responses(urls, day, timeout=timeout, partitions=partitions), "fetched")
    broken = pages.where(~api.is_json_array()).select("url").first()
    if broken:
        raise ValueError(f"the body of {broken.url} is not one JSON array")
    bronze.land_bronze(pages, bronze_path, day)
    layers.bronze_to_silver(layers.bronze_records(spark, bronze_path, day), silver_path, None, spec)
    return layers.silver_to_gold(spark, silver_path, gold_path, spec)


def _arrays(files: DataFrame) -> DataFrame:
    """``files`` as they are; a body that is not one JSON array fails the job when it is reached."""
    broken = F.raise_error(F.concat(F.lit("not one JSON array: "), F.col("path")))
    return files.withColumn("body", F.when(api.is_json_array(), F.col("body")).otherwise(broken))


def clean_file(spark: SparkSession, source: str, silver_path: str, mode: str = "replace", spec: TableSpec = BREWERIES) -> DataFrame:
    """Clean one day's JSON-array file (or a folder of them) into silver by location; returns silver.

    ``mode`` is ``replace`` (trim spaces, replace the table) or ``append`` (strip
    all white space, add to the table).  All input is read and checked first.
    """
    storage.require_paths(source=source, silver_path=silver_path)
    strip = _is_append(mode)
    if not storage.path_exists(spark, source):
        raise FileNotFoundError(f"no bronze file at {source}")
    files = spark.read.text(source, wholetext=True).select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"))
    records = _staged(api.explode_records(_arrays(files), ()), "file_records")
    return layers.bronze_to_silver(records, silver_path, None, spec, strip=strip, append=strip)


def count_silver(spark: SparkSession, silver_path: str, gold_path: str, mode: str = "replace", spec: TableSpec = BREWERIES) -> DataFrame:
    """Count existing silver into gold; returns gold.  In mode ``append``, groups with a NULL key are left out and gold is one sorted file."""
    plain = not _is_append(mode)
    return layers.silver_to_gold(spark, silver_path, gold_path, spec, drop_null_keys=not plain, single_file=not plain)


def _is_append(mode: str) -> bool:
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be replace or append, not {mode!r}")
    return mode == "append"


def bronze_files_to_silver(spark: SparkSession, bronze_tree: str, silver_path: str, date: dt.date | str | None = None,
                           spec: TableSpec = BREWERIES) -> DataFrame:
    """Clean a year/month/day tree of JSON-array files into silver by day and location; returns silver.

    With ``date`` only that day's files are read and only its folder is
    replaced, else the whole table.  A file that is not one JSON array fails the job.
    """
    storage.require_paths(bronze_tree=bronze_tree, silver_path=silver_path)
    day = None if date is None else layers.as_date(date)
    files = bronze.read_array_files(spark, bronze_tree)
    if day is not None:
        files = files.where(F.col("ingest_date") == F.lit(day))
    records = api.explode_records(_arrays(files), ("ingest_date",))
    silver = _staged(silver_history(records, spec), "dated_silver")
    if day is None:
        storage.write_partitioned(silver, silver_path, [DAY, *spec.partition_keys])
    else:
        storage.replace_day(silver, silver_path, day, keys=spec.partition_keys)
    schema = T.StructType([T.StructField(DAY, T.DateType()), *spec.silver_schema.fields])
    return storage.scan_partitioned(spark, silver_path, schema).select(*schema.fieldNames())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="maltlake.publish", description=__doc__.splitlines()[0])
    kinds = parser.add_subparsers(dest="kind", required=True)
    urls = kinds.add_parser("urls", help="fetch a Parquet table of page URLs (column url) and publish all layers")
    urls.add_argument("table")
    for name in ("--date", "--bronze", "--silver", "--gold"):
        urls.add_argument(name, required=True)
    files = kinds.add_parser("files", help="clean year/month/day folders of JSON-array files into dated silver")
    files.add_argument("tree")
    files.add_argument("--silver", required=True)
    files.add_argument("--date")
    for name, about in (("silver", "clean one day's JSON-array file into silver"), ("gold", "count existing silver into gold")):
        step = kinds.add_parser(name, help=about)
        step.add_argument("source")
        step.add_argument("target")
        step.add_argument("--mode", choices=("replace", "append"), default="replace")
    args = parser.parse_args(argv)
    if args.kind == "urls":
        storage.require_paths(table=args.table, bronze=args.bronze, silver=args.silver, gold=args.gold)
        layers.as_date(args.date)
    elif args.kind in ("silver", "gold"):
        storage.require_paths(source=args.source, target=args.target)
    spark = SparkSession.builder.appName(f"maltlake-publish-{args.kind}").getOrCreate()
    if args.kind == "urls":
        publish_from_urls(spark.read.parquet(args.table), args.date, args.bronze, args.silver, args.gold)
    elif args.kind in ("silver", "gold"):
        (clean_file if args.kind == "silver" else count_silver)(spark, args.source, args.target, args.mode)
    else:
        bronze_files_to_silver(spark, args.tree, args.silver, args.date)
    return 0


if __name__ == "__main__":
    sys.exit(main())
