"""The layer-to-layer jobs.

Each job validates its path arguments before any I/O, builds one declarative
plan and ends in one write.  The silver write replaces the whole table
(static overwrite); bronze landing replaces only the days it carries.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.operators.aggregate import count_by, count_by_non_null
from maltlake.operators.clean import clean_records
from maltlake.schema import BREWERIES, TableSpec
from maltlake.sources import api, bronze, storage

log = logging.getLogger(__name__)


def as_date(date: dt.date | str | None) -> dt.date:
    if date is None or (isinstance(date, str) and not date.strip()):
        raise ValueError("date must be given")
    return date if isinstance(date, dt.date) else dt.date.fromisoformat(str(date))


def clean_day(records: DataFrame, date: dt.date | str | None = None, spec: TableSpec = BREWERIES,
              *, strip: bool = False) -> DataFrame:
    """Silver rows of one day's raw records (all rows when ``date`` is None)."""
    if date is not None:
        records = records.where(F.col("ingest_date") == F.lit(as_date(date)))
    return clean_records(records, spec, strip=strip)


def bronze_to_silver(records: DataFrame, silver_path: str, date: dt.date | str | None = None,
                     spec: TableSpec = BREWERIES, *, strip: bool = False, append: bool = False) -> DataFrame:
    """Clean raw records into silver partitioned by location.

    Replaces the whole silver table, or with ``append`` adds files and deletes none.
    Returns nothing to collect: the silver table read back lazily.
    """
    storage.require_paths(silver_path=silver_path)
    try:
        silver = clean_day(records, date, spec, strip=strip)
        if append:
            storage.append_partitioned(silver, silver_path, spec.partition_keys)
        else:
            storage.write_partitioned(silver, silver_path, spec.partition_keys)
    except Exception:
        log.exception("bronze to silver failed for %s", silver_path)
        raise
    return storage.scan_partitioned(records.sparkSession, silver_path, spec.silver_schema)


def silver_to_gold(spark: SparkSession, silver_path: str, gold_path: str, spec: TableSpec = BREWERIES,
                   *, drop_null_keys: bool = False, single_file: bool = False) -> DataFrame:
    """Count silver rows per type and location and replace the gold table.

    Silver is read with its declared schema, so partition values keep their
    text and only the grouping columns are read from storage.  ``single_file``
    publishes one data file in key order; ``drop_null_keys`` leaves out groups
    with a NULL key.
    """
    storage.require_paths(silver_path=silver_path, gold_path=gold_path)
    if not storage.path_exists(spark, silver_path):
        raise FileNotFoundError(f"no silver table at {silver_path}; gold is left as it is")
    try:
        silver = storage.scan_partitioned(spark, silver_path, spec.silver_schema)
        gold = (count_by_non_null if drop_null_keys else count_by)(silver, spec.group_keys, spec.count_name)
        if single_file:
            storage.write_single_file(gold, gold_path, spec.group_keys)
        else:
            storage.write_table(gold, gold_path)
    except Exception:
        log.exception("silver to gold failed for %s", silver_path)
        raise
    return spark.read.parquet(gold_path)


def land_responses(api_pages: DataFrame, bronze_root: str, quarantine_root: str,
                   date: dt.date | str | None = None) -> None:
    """Land the chosen response of every page (of one day, or of all days) as bronze.

    Bodies that are not one JSON array go to the quarantine instead.  Only the
    days present are replaced.
    """
    storage.require_paths(bronze_root=bronze_root, quarantine_root=quarantine_root)
    day = None if date is None else as_date(date)
    if day is not None:
        api_pages = api_pages.where(F.col("ingest_date") == F.lit(day))
    usable, rejected = api.split_bodies(api.choose_responses(api_pages))
    bronze.land_bronze(usable, bronze_root, day)
    bronze.land_quarantine(rejected.select("response_id", "page", "fetched_at", "reason", "ingest_date"),
                           quarantine_root, day)


def bronze_records(spark: SparkSession, bronze_root: str, date: dt.date | str | None = None) -> DataFrame:
    """Raw records of the landed bronze (one day, or all), one row per array element."""
    docs = (bronze.read_bronze(spark, bronze_root) if date is None
            else bronze.read_bronze_snapshot(spark, bronze_root, as_date(date)))
    return api.explode_records(docs)


def daily_refresh(spark: SparkSession, api_pages: DataFrame, root: str, date: dt.date | str,
                  spec: TableSpec = BREWERIES, *, strip: bool = False, append: bool = False,
                  existing_silver: DataFrame | None = None) -> DataFrame:
    """The daily job: land day ``date`` raw, clean it into silver, publish gold.

    Layout under ``root``: ``bronze/ingest_date=D/``, ``quarantine/``,
    ``silver/COUNTRY=/STATE=/CITY=/`` and ``gold/``.  Rerunning a day leaves the
    same three tables.  The alternate mode (``strip`` and ``append``) strips all
    Unicode whitespace, appends to the existing silver (seeded once from
    ``existing_silver`` when the folder is new) and publishes gold as one
    sorted file without NULL-key groups.
    """
    storage.require_paths(root=root)
    day = as_date(date)
    root = root.rstrip("/")
    bronze_root, silver_path, gold_path = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    land_responses(api_pages, bronze_root, f"{root}/quarantine", day)
    records = bronze_records(spark, bronze_root, day)
    if append and existing_silver is not None and not storage.path_exists(spark, silver_path):
        storage.append_partitioned(existing_silver.select(*spec.silver_schema.fieldNames()),
                                   silver_path, spec.partition_keys)
    bronze_to_silver(records.withColumn("ingest_date", F.lit(day)), silver_path, None, spec,
                     strip=strip, append=append)
    return silver_to_gold(spark, silver_path, gold_path, spec, drop_null_keys=append, single_file=append)


def extract_to_bronze(api_pages: DataFrame, bronze_root: str, quarantine_root: str) -> DataFrame:
    """Land every day's chosen responses as dated bronze; returns bronze read back."""
    land_responses(api_pages, bronze_root, quarantine_root)
    return bronze.read_bronze(api_pages.sparkSession, bronze_root)


def gold_history_by_day(silver_days: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Gold per snapshot day from dated silver rows."""
    return count_by(silver_days, ["INGEST_DATE", *spec.group_keys], spec.count_name)


def backfill_daily_refresh(spark: SparkSession, api_pages: DataFrame, root: str,
                           spec: TableSpec = BREWERIES, *, days_per_step: int = 15,
                           redo: Sequence[dt.date | str] = ()) -> DataFrame:
    """Replay the daily job for every day of ``api_pages`` into a gold history.

    Days are processed in steps of ``days_per_step``; each step lands its days'
    bronze and writes their gold into ``gold_history/INGEST_DATE=D`` with
    dynamic partition overwrite, so a stopped backfill resumes with the days
    not yet written.  A redone day (``redo``) replaces only itself, and as a whole:
    without a usable page it ends up with no bronze and no gold.  A day is
    done when its gold folder exists; the list of days is one small aggregate.
    """
    storage.require_paths(root=root)
    root = root.rstrip("/")
    bronze_root, history = f"{root}/bronze", f"{root}/gold_history"
    wanted = sorted(r[0] for r in api_pages.select("ingest_date").distinct().collect())
    done = set(_written_days(spark, history))
    for day in sorted(done & {as_date(d) for d in redo}):
        land_responses(api_pages, bronze_root, f"{root}/quarantine", day)
        silver = clean_records(bronze_records(spark, bronze_root, day), spec).withColumn("INGEST_DATE", F.lit(day))
        storage.replace_day(gold_history_by_day(silver, spec), history, day)
    todo = [d for d in wanted if d not in done]
    for i in range(0, len(todo), max(1, days_per_step)):
        step = todo[i:i + days_per_step]
        pages = api_pages.where(F.col("ingest_date").isin(step))
        land_responses(pages, bronze_root, f"{root}/quarantine")
        records = bronze_records(spark, bronze_root).where(F.col("ingest_date").isin(step))
        silver = clean_records(records, spec, keep=["ingest_date"]).withColumnRenamed("ingest_date", "INGEST_DATE")
        gold = gold_history_by_day(silver, spec)
        storage.replace_partitions(gold, history, ["INGEST_DATE"])
    schema = T.StructType([T.StructField("INGEST_DATE", T.DateType())]
                          + [T.StructField(k, T.StringType()) for k in spec.group_keys]
                          + [T.StructField(spec.count_name, T.LongType())])
    if not storage.path_exists(spark, history):  # no day was ever given
        return spark.createDataFrame([], schema)
    return storage.scan_partitioned(spark, history, schema).select(*schema.fieldNames())


def _written_days(spark: SparkSession, history: str) -> list[dt.date]:
    """Days already present in a gold history folder (from folder names only)."""
    if not storage.path_exists(spark, history):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(history)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("INGEST_DATE="):
            try:
                days.append(dt.date.fromisoformat(name.split("=", 1)[1]))
            except ValueError:
                continue
    return days


def upsert_silver(spark: SparkSession, silver_path: str, feed: DataFrame, date: dt.date | str,
                  spec: TableSpec = BREWERIES) -> DataFrame:
    """Merge day ``date`` into the silver at ``silver_path`` by ID and write it back in place.

    The merged rows are checkpointed into the shared checkpoint folder before
    the old files are replaced, because a job cannot overwrite the files it is
    still reading.  Merging the same day twice leaves the same table.
    """
    from maltlake.operators.history import upsert_latest

    storage.require_paths(silver_path=silver_path)
    storage.checkpoint_dir(spark)
    current = storage.scan_partitioned(spark, silver_path, spec.silver_schema)
    merged = upsert_latest(current, feed, as_date(date), spec).checkpoint()
    storage.write_partitioned(merged, silver_path, spec.partition_keys)
    return storage.scan_partitioned(spark, silver_path, spec.silver_schema)


def write_silver_history(feed: DataFrame, root: str, date: dt.date | str | None = None,
                         spec: TableSpec = BREWERIES) -> None:
    """Dated silver under ``root/INGEST_DATE=D/COUNTRY=/STATE=/CITY=``.

    Without ``date`` every day of ``feed`` is written (days present are
    replaced); with ``date`` only that day is recomputed and its folder replaced
    as a whole, so no stale location of that day survives.
    """
    from maltlake.operators.history import silver_history

    storage.require_paths(root=root)
    if date is None:
        storage.replace_partitions(silver_history(feed, spec), root, ["INGEST_DATE", *spec.partition_keys], ordered=True)
        return
    day = as_date(date)
    rows = silver_history(feed.where(F.col("ingest_date") == F.lit(day)), spec)
    storage.replace_day(rows, root, day, keys=spec.partition_keys)


def write_gold_history(feed: DataFrame, root: str, date: dt.date | str | None = None,
                       spec: TableSpec = BREWERIES) -> None:
    """Daily gold under ``root/INGEST_DATE=D``; with ``date``, only that day is recomputed and replaced."""
    from maltlake.operators.history import gold_history

    storage.require_paths(root=root)
    if date is None:
        storage.replace_partitions(gold_history(feed, spec), root, ["INGEST_DATE"])
        return
    day = as_date(date)
    storage.replace_day(gold_history(feed.where(F.col("ingest_date") == F.lit(day)), spec), root, day)
