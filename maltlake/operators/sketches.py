"""Approximate summaries with stated error bounds, and random samples.

Spark's sketches aggregate per task before the shuffle: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``
for quantiles, so memory per group is fixed however hot the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.coords import usable_position
from maltlake.functions.text import blank_to_null, clean_text
from maltlake.operators.clean import clean_records
from maltlake.operators.quality import clean_location, valid_id
from maltlake.schema import BREWERIES, TableSpec


def approx_distinct_ids_by_state(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct IDs per cleaned (country, state); relative standard deviation ``rsd``."""
    return (feed.where(valid_id())
            .groupBy(blank_to_null(clean_text("country")).alias("COUNTRY"),
                     blank_to_null(clean_text("state")).alias("STATE"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("APPROX_DISTINCT_IDS")))


def approx_latitude_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """P10, P50 and P90 latitude per country; rank error about 1/``accuracy``."""
    q = F.percentile_approx("LATITUDE", [0.1, 0.5, 0.9], accuracy)
    return (current.where(usable_position()).groupBy("COUNTRY")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("N"))
            .select("COUNTRY", *[F.col("_q")[i].cast("float").alias(n) for i, n in enumerate(("P10", "P50", "P90"))], "N"))


def heavy_hitter_cities(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Cleaned cities holding at least ``share`` of all valid rows, with their row counts.

    Counts per city are combined per task before the shuffle, so the exact
    count costs no more than a sketch here and is well inside any error bound.
    """
    valid = feed.where(valid_id())
    per_city = valid.groupBy(*clean_location()).agg(F.count(F.lit(1)).alias("APPROX_ROWS"))
    total = valid.agg(F.count(F.lit(1)).alias("_t"))
    return (per_city.crossJoin(F.broadcast(total)).where(F.col("APPROX_ROWS") >= F.col("_t") * share)
            .drop("_t"))


def stratified_sample(feed: DataFrame, fraction: float = 0.01, seed: int = 42,
                      spec: TableSpec = BREWERIES) -> DataFrame:
    """Each valid cleaned row taken independently with probability ``fraction``, dated.

    Bernoulli sampling per row gives every country stratum its expected share
    without counting strata first.
    """
    hist = clean_records(feed, spec, keep=["ingest_date"]).withColumnRenamed("ingest_date", "INGEST_DATE")
    return hist.where(F.rand(seed) < fraction)
