"""Load the project's tables from a folder of ``<name>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.schema import API_PAGES_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA


def _path(tables_dir: str, name: str) -> str:
    if not tables_dir:
        raise ValueError("tables_dir must not be empty")
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def brewery_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records as landed: one row per record per daily snapshot."""
    return spark.read.schema(FEED_SCHEMA).parquet(_path(tables_dir, "brewery_feed"))


def brewery_feed_path(tables_dir: str) -> str:
    return _path(tables_dir, "brewery_feed")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw API responses, one row per HTTP request."""
    return spark.read.schema(API_PAGES_SCHEMA).parquet(_path(tables_dir, "api_pages"))


def brewery_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current silver table, read with its declared types."""
    return spark.read.schema(SILVER_SCHEMA).parquet(_path(tables_dir, "brewery_current"))


def brewery_current_path(tables_dir: str) -> str:
    return _path(tables_dir, "brewery_current")
