"""Distinct breweries over any range of days, from one stored summary per day and country.

A summary is a sketch of the ids that were listed.  Sketches of several days can be
merged, so a range costs as many small rows as it has days and countries, however
many records were landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.functions.text import blank_to_null, clean_text
from maltlake.operators.clean import require_key
from maltlake.sources import storage

SUMMARY = T.StructType([T.StructField("COUNTRY", T.StringType()), T.StructField("IDS", T.BinaryType()), T.StructField("INGEST_DATE", T.DateType())])
#: Each sketch has 2 to the power of this many cells: a standard error of 0.8 %.
CELLS = 14


def daily_summaries(feed: DataFrame) -> DataFrame:
    """A sketch of the distinct valid ids per day and cleaned country; NULL is a country of its own."""
    rows = require_key(feed, "id").select("id", blank_to_null(clean_text("country")).alias("COUNTRY"), F.col("ingest_date").alias("INGEST_DATE"))
    return rows.groupBy("INGEST_DATE", "COUNTRY").agg(F.hll_sketch_agg("id", CELLS).alias("IDS"))


def store_summaries(feed: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Store the summaries of the days in ``feed``, replacing only theirs; with ``day`` exactly that day's, even if it is empty."""
    storage.require_paths(path=path)
    if day is None:
        storage.replace_partitions(daily_summaries(feed), path, ["INGEST_DATE"])
    else:
        storage.replace_day(daily_summaries(feed.where(F.col("ingest_date") == F.lit(day))), path, day)


def active_breweries(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """The estimated number of distinct breweries per country listed from ``FROM_DATE`` to ``TO_DATE``, both included."""
    days = ranges.select("FROM_DATE", "TO_DATE").distinct().withColumn("INGEST_DATE", F.explode(F.sequence("FROM_DATE", "TO_DATE")))
    stored = storage.scan_partitioned(spark, path, SUMMARY)
    return days.join(stored, "INGEST_DATE").groupBy("FROM_DATE", "TO_DATE", "COUNTRY").agg(
        F.hll_sketch_estimate(F.hll_union_agg("IDS")).cast("double").alias("ACTIVE_BREWERIES"))


def trailing_ranges(days: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For each ``ingest_date``, the ranges of so many calendar days that end with it."""
    to = F.col("ingest_date")
    return days.select("ingest_date").distinct().select(F.explode(F.array(*[F.date_sub(to, n - 1) for n in lengths])).alias("FROM_DATE"), to.alias("TO_DATE"))
