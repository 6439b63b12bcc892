"""Reports over the current silver table: gold at several location levels, rankings, shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.operators.clean import clean_records
from maltlake.schema import BREWERIES, COUNT_NAME, LOCATION_KEYS, TableSpec

LEVELS = {"country": ("COUNTRY",), "state": ("COUNTRY", "STATE"), "city": ("COUNTRY", "STATE", "CITY")}


def gold_by_location_level(current: DataFrame) -> DataFrame:
    """Counts per type at country, state and city level in one grouping-sets aggregate.

    ``grouping_id`` tells a rolled-up NULL from a stored one, so LEVEL is exact.
    """
    keys = ["BREWERY_TYPE", "COUNTRY", "STATE", "CITY"]
    grouped = current.groupingSets(
        [[F.col("BREWERY_TYPE"), F.col("COUNTRY")],
         [F.col("BREWERY_TYPE"), F.col("COUNTRY"), F.col("STATE")],
         [F.col("BREWERY_TYPE"), F.col("COUNTRY"), F.col("STATE"), F.col("CITY")]],
        *keys,
    ).agg(F.count(F.lit(1)).alias(COUNT_NAME), F.grouping_id(*keys).alias("_g"))
    level = F.when(F.col("_g") == 3, "country").when(F.col("_g") == 1, "state").otherwise("city")
    return grouped.select(level.alias("LEVEL"), *keys, COUNT_NAME)


def city_counts(current: DataFrame) -> DataFrame:
    return current.groupBy(*LOCATION_KEYS).agg(F.count(F.lit(1)).alias("ROWS"))


def top_cities_per_state(current: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` cities of each (country, state) by rows, ties at the boundary kept.

    The window runs over the per-city counts, one row per city.
    """
    counts = current.where(F.col("CITY").isNotNull()).groupBy(*LOCATION_KEYS).agg(
        F.count(F.lit(1)).alias("BREWERIES"))
    w = Window.partitionBy("COUNTRY", "STATE").orderBy(F.col("BREWERIES").desc())
    return counts.withColumn("RANK", F.rank().over(w).cast("int")).where(F.col("RANK") <= top)


def type_share_by_country(current: DataFrame) -> DataFrame:
    """Share of each brewery type within its country."""
    per_type = current.groupBy("COUNTRY", "BREWERY_TYPE").agg(F.count(F.lit(1)).alias("BREWERIES"))
    w = Window.partitionBy("COUNTRY")
    return per_type.withColumn("COUNTRY_TOTAL", F.sum("BREWERIES").over(w).cast("bigint")).withColumn(
        "SHARE", F.col("BREWERIES") / F.col("COUNTRY_TOTAL"))


def silver_partition_sizes(current: DataFrame) -> DataFrame:
    """Rows, share and size rank of every location partition.

    The rank is 1 + partitions with more rows, computed from the histogram of
    partition sizes (one row per distinct size), never by ordering all
    partitions in one task.
    """
    sizes = city_counts(current)
    hist = sizes.groupBy("ROWS").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.orderBy(F.col("ROWS").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("ROWS", (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("int").alias("RANK"))
    total = sizes.agg(F.sum("ROWS").alias("_total"))
    return (sizes.join(ranks, "ROWS").crossJoin(F.broadcast(total))
            .select(*LOCATION_KEYS, "ROWS", (F.col("ROWS") / F.col("_total")).alias("SHARE"), "RANK"))


def state_in_many_countries(current: DataFrame) -> DataFrame:
    """(STATE, COUNTRY) pairs for states found under at least two countries (NULL a country)."""
    pairs = current.where(F.col("STATE").isNotNull()).groupBy("STATE", "COUNTRY").agg(
        F.count(F.lit(1)).alias("ROWS"))
    w = Window.partitionBy("STATE")
    return pairs.withColumn("_countries", F.count(F.lit(1)).over(w)).where(F.col("_countries") >= 2).drop("_countries")


def silver_reconcile(current: DataFrame, feed: DataFrame, day: dt.date | str,
                     spec: TableSpec = BREWERIES) -> DataFrame:
    """Per location partition: rows in the current silver and in the cleaned day, and IDs in only one."""
    new = clean_records(feed.where(F.col("ingest_date") == F.lit(day).cast("date")), spec)
    both = (current.select(*LOCATION_KEYS, "ID", F.lit(1).alias("_cur"), F.lit(0).alias("_new"))
            .unionByName(new.select(*LOCATION_KEYS, "ID", F.lit(0).alias("_cur"), F.lit(1).alias("_new"))))
    per_id = both.groupBy(*LOCATION_KEYS, "ID").agg(F.sum("_cur").alias("_c"), F.sum("_new").alias("_n"))
    return per_id.groupBy(*LOCATION_KEYS).agg(
        F.sum("_c").cast("bigint").alias("ROWS_CURRENT"),
        F.sum("_n").cast("bigint").alias("ROWS_NEW"),
        F.count_if((F.col("_c") > 0) & (F.col("_n") == 0)).alias("IDS_ONLY_CURRENT"),
        F.count_if((F.col("_n") > 0) & (F.col("_c") == 0)).alias("IDS_ONLY_NEW"),
    )
