"""Ready-to-run jobs over a folder holding the project's tables.

Each function takes a Spark session and the folder that holds
``brewery_feed.parquet``, ``api_pages.parquet`` and ``brewery_current.parquet``
and returns the job's result as a lazy DataFrame.  Jobs that publish tables
write them under a fresh folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Jobs that need a snapshot day use the latest day of their input unless one is
given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from maltlake.operators.clean import clean_records
from maltlake.operators import active, aggregate, classify, clean, dedup, geo, graph, history, nearest, quality, reports, sketches
from maltlake.plans import guarded, incremental, layers
from maltlake.schema import BREWERIES, RAW_FIELDS, RAW_RECORD_SCHEMA
from maltlake.sources import api, bronze, lookup, storage, tables


def latest_day(df: DataFrame, col: str = "ingest_date") -> dt.date | None:
    """The greatest snapshot day of a table: one aggregate, one value to the driver."""
    return df.agg(F.max(col)).first()[0]


def chosen_day(date: dt.date | str | None, df: DataFrame) -> dt.date | None:
    """``date``, or the latest day of ``df`` if it is None; an empty or malformed date is an error."""
    return latest_day(df) if date is None else layers.as_date(date)


def previous_day(df: DataFrame, day: dt.date, col: str = "ingest_date") -> dt.date | None:
    return df.where(F.col(col) < F.lit(day)).agg(F.max(col)).first()[0]


def latest_usable_day(spark: SparkSession, tables_dir: str) -> dt.date | None:
    """The latest day of the API responses with at least one page whose chosen body is usable."""
    usable, _ = api.split_bodies(api.choose_responses(tables.api_pages(spark, tables_dir)))
    return latest_day(usable)


# ---------------------------------------------------------------- layer jobs

def daily_refresh(spark: SparkSession, tables_dir: str, date: dt.date | str | None = None) -> DataFrame:
    """Land one day of API responses, rebuild silver and publish gold; returns gold."""
    pages = tables.api_pages(spark, tables_dir)
    day = chosen_day(date, pages)
    return layers.daily_refresh(spark, pages, storage.work_dir(spark, "daily_refresh"), day)


def daily_refresh_append_mode(spark: SparkSession, tables_dir: str,
                              date: dt.date | str | None = None) -> DataFrame:
    """The alternate daily job: strip whitespace, append to the current silver, one sorted gold file."""
    pages = tables.api_pages(spark, tables_dir)
    day = chosen_day(date, pages)
    current = tables.brewery_current(spark, tables_dir)
    gold = layers.daily_refresh(spark, pages, storage.work_dir(spark, "daily_refresh_append"), day,
                                strip=True, append=True, existing_silver=current)
    return gold


def extract_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's chosen responses as dated bronze; returns the landed pages."""
    root = storage.work_dir(spark, "extract_to_bronze")
    landed = layers.extract_to_bronze(tables.api_pages(spark, tables_dir), f"{root}/bronze", f"{root}/quarantine")
    return landed.select("ingest_date", "page", "response_id", "body")


def backfill_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily job for every day of the API responses into a dated gold history."""
    return layers.backfill_daily_refresh(spark, tables.api_pages(spark, tables_dir),
                                         storage.work_dir(spark, "backfill"))


def guarded_refresh(spark: SparkSession, tables_dir: str, least: float = 0.95) -> DataFrame:
    """Run the daily job for every day, holding back those with too few usable pages; returns what was served after each."""
    kept = guarded.GuardedTables(spark, storage.work_dir(spark, "guarded_refresh"), least)
    kept.refresh(tables.api_pages(spark, tables_dir))
    return kept.report()


def bronze_to_silver(spark: SparkSession, tables_dir: str, date: dt.date | str | None = None) -> DataFrame:
    """Clean one day of landed records into silver partitioned by location; returns silver."""
    feed = tables.brewery_feed(spark, tables_dir)
    day = chosen_day(date, feed)
    path = f"{storage.work_dir(spark, 'bronze_to_silver')}/silver"
    return layers.bronze_to_silver(feed, path, day).select(*BREWERIES.silver_schema.fieldNames())


def bronze_to_silver_strip_append(spark: SparkSession, tables_dir: str,
                                  date: dt.date | str | None = None) -> DataFrame:
    """Strip all whitespace, clean one day and append it to a copy of the current silver."""
    feed = tables.brewery_feed(spark, tables_dir)
    day = chosen_day(date, feed)
    path = f"{storage.work_dir(spark, 'silver_append')}/silver"
    storage.append_partitioned(tables.brewery_current(spark, tables_dir), path, BREWERIES.partition_keys)
    return layers.bronze_to_silver(feed, path, day, strip=True, append=True).select(
        *BREWERIES.silver_schema.fieldNames())


def silver_stringified_nulls(spark: SparkSession, tables_dir: str, date: dt.date | str | None = None) -> DataFrame:
    """Clean one day the stringify-first way: missing text becomes NONE, coordinates DOUBLE."""
    feed = tables.brewery_feed(spark, tables_dir)
    day = chosen_day(date, feed)
    return clean_records(feed.where(F.col("ingest_date") == F.lit(day)), BREWERIES, strip=True, null_text="None",
                         coordinate_type=T.DoubleType())


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the current silver per type and location and publish gold."""
    gold = f"{storage.work_dir(spark, 'silver_to_gold')}/gold"
    return layers.silver_to_gold(spark, tables.brewery_current_path(tables_dir), gold)


def silver_to_gold_sorted_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold without NULL-key groups, published as one file in key order."""
    gold = f"{storage.work_dir(spark, 'silver_to_gold_sorted')}/gold"
    return layers.silver_to_gold(spark, tables.brewery_current_path(tables_dir), gold,
                                 drop_null_keys=True, single_file=True)


def api_pages_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable raw response as bronze-shaped records with lineage.

    Responses whose body is not one JSON array are written to a quarantine
    table (with ``response_id`` and the reason) next to the run's outputs.
    """
    records, quarantine = api.api_pages_to_records(tables.api_pages(spark, tables_dir))
    storage.replace_partitions(quarantine, f"{storage.work_dir(spark, 'api_records')}/quarantine", ["ingest_date"])
    return records


def scan_location(spark: SparkSession, tables_dir: str, country: str | None = "FREELAND",
                  state: str | None = "WESTMARK", city: str | None = "PORT CALDER") -> DataFrame:
    """Silver rows of one country, state or city."""
    return storage.scan_location(spark, tables.brewery_current_path(tables_dir), BREWERIES.silver_schema,
                                 country, state, city)


def find_breweries(spark: SparkSession, tables_dir: str, ids: list[str | None] | None = None) -> DataFrame:
    """The current silver rows of given brewery ids (default: the least and the greatest), without reading the whole table."""
    current = tables.brewery_current(spark, tables_dir)
    path = f"{storage.work_dir(spark, 'find_breweries')}/silver"
    lookup.write_searchable(current, path)
    return lookup.find_breweries(spark, path, list(current.agg(F.min("ID"), F.max("ID")).first()) if ids is None else ids)


# ---------------------------------------------------------------- data quality of the landed feed

def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid rows, distinct ids, pages and fetch-time span per snapshot day."""
    return quality.daily_volume(tables.brewery_feed(spark, tables_dir))


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose valid row count departs sharply from the preceding week."""
    return quality.daily_volume_anomalies(tables.brewery_feed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed late into an earlier snapshot day, and how late."""
    return quality.late_arrivals(tables.brewery_feed(spark, tables_dir))


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page numbers absent from each day's snapshot below its last landed page."""
    return quality.missing_pages(tables.brewery_feed(spark, tables_dir))


def short_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API pages below each day's last page whose chosen body holds fewer than 50 records."""
    return quality.short_pages(tables.api_pages(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per snapshot day."""
    return quality.exact_duplicate_rows(tables.brewery_feed(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty, blank, padded and long values and distinct counts per raw field."""
    return quality.column_profile(tables.brewery_feed(spark, tables_dir))


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate spellings cleaning cannot turn into valid positions."""
    return quality.invalid_coordinates(tables.brewery_feed(spark, tables_dir))


def api_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types in each day's API records, to notice added, dropped or retyped fields."""
    return quality.api_field_drift(tables.api_pages(spark, tables_dir))


def malformed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day whose id is missing or not in the API's id format."""
    return quality.malformed_ids(tables.brewery_feed(spark, tables_dir))


def type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw brewery type spellings and what cleaning makes of them."""
    return quality.type_variants(tables.brewery_feed(spark, tables_dir))


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw city spellings that collapse into one cleaned location."""
    return quality.city_spelling_variants(tables.brewery_feed(spark, tables_dir))


def state_field_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose two cleaned state fields disagree."""
    return quality.state_field_mismatch(tables.brewery_feed(spark, tables_dir))


def phone_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw phone spellings as bare digits, usable or not."""
    return quality.phone_normalization(tables.brewery_feed(spark, tables_dir))


def postal_code_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postal codes split into five-digit code and extension."""
    return quality.postal_code_normalization(tables.brewery_feed(spark, tables_dir))


def api_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: API requests, successes, throttling, errors, retries and unusable bodies."""
    return quality.api_status_summary(tables.api_pages(spark, tables_dir))


def validate_records_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every landed record against the rules; quarantine failures, clean the rest.

    Writes ``quarantine`` (failing rows with their failed rules, by day) and
    ``silver`` (passing rows cleaned, by day) and returns failures per day and rule.
    """
    quality.check_required_columns(spark.read.parquet(tables.brewery_feed_path(tables_dir)))  # before a schema is declared
    root = storage.work_dir(spark, "validate_records")
    marked = quality.mark_rule_failures(tables.brewery_feed(spark, tables_dir))
    storage.replace_partitions(marked.where(F.size("failed_rules") > 0), f"{root}/quarantine", ["ingest_date"])
    passing = history.silver_history(marked.where(F.size("failed_rules") == 0).drop("failed_rules"))
    storage.replace_partitions(passing, f"{root}/silver", ["INGEST_DATE"])
    quarantined = storage.scan_partitioned(spark, f"{root}/quarantine", marked.schema)
    return quality.rule_failure_counts(quarantined)


def website_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries and rows per website host."""
    return quality.website_domains(tables.brewery_current(spark, tables_dir))


# ---------------------------------------------------------------- history over snapshots

def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts for every snapshot day, stored partitioned by day."""
    path = f"{storage.work_dir(spark, 'gold_history')}/gold_history"
    layers.write_gold_history(tables.brewery_feed(spark, tables_dir), path)
    schema = T.StructType([T.StructField("INGEST_DATE", T.DateType())]
                          + [T.StructField(k, T.StringType()) for k in BREWERIES.group_keys]
                          + [T.StructField(BREWERIES.count_name, T.LongType())])
    return storage.scan_partitioned(spark, path, schema).select(*schema.fieldNames())


def silver_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's cleaned records stamped with their day, stored by day and location."""
    path = f"{storage.work_dir(spark, 'silver_history')}/silver_history"
    layers.write_silver_history(tables.brewery_feed(spark, tables_dir), path)
    schema = T.StructType([T.StructField("INGEST_DATE", T.DateType())] + BREWERIES.silver_schema.fields)
    return storage.scan_partitioned(spark, path, schema).select(*schema.fieldNames())


def silver_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every brewery's cleaned record versions."""
    return history.silver_history_scd2(tables.brewery_feed(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str, day1: dt.date | str | None = None,
                  day2: dt.date | str | None = None) -> DataFrame:
    """Breweries added, removed or changed between two days (default: the last two feed days)."""
    feed = tables.brewery_feed(spark, tables_dir)
    d2 = chosen_day(day2, feed)
    d1 = previous_day(feed, d2) if day1 is None else layers.as_date(day1)
    return history.snapshot_diff(feed, d1, d2)


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries added, removed, changed and unchanged since the previous feed day."""
    return history.daily_change_counts(tables.brewery_feed(spark, tables_dir))


def latest_record_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest cleaned record of every brewery id."""
    return history.latest_record_per_id(tables.brewery_feed(spark, tables_dir))


def brewery_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, days present, rows and versions per brewery id."""
    return history.brewery_lifetime(tables.brewery_feed(spark, tables_dir))


def conflicting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carrying different records on the same day."""
    return history.conflicting_ids(tables.brewery_feed(spark, tables_dir))


def field_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned fields that change between a brewery's consecutive listed days, with counts."""
    return history.field_change_counts(tables.brewery_feed(spark, tables_dir))


def brewery_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries whose cleaned location changed between consecutive listed days."""
    return history.brewery_moves(tables.brewery_feed(spark, tables_dir))


def type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between brewery types on consecutive listed days."""
    return history.type_transitions(tables.brewery_feed(spark, tables_dir))


def active_breweries(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Estimated breweries listed per country in ranges of days (default: the 7 and the 30 days up to each feed day)."""
    path = f"{storage.work_dir(spark, 'active_breweries')}/summaries"
    feed = tables.brewery_feed(spark, tables_dir)
    active.store_summaries(feed, path)
    return active.active_breweries(spark, path, active.trailing_ranges(feed) if ranges is None else ranges)


def gold_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of gold counts from each feed day to the next."""
    return history.gold_day_over_day(tables.brewery_feed(spark, tables_dir))


def vanished_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current silver ids the latest snapshot no longer lists."""
    return history.vanished_breweries(tables.brewery_current(spark, tables_dir), tables.brewery_feed(spark, tables_dir))


def incremental_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every feed day into the current silver, bringing gold up to date from each day's changes; returns gold."""
    kept = incremental.IncrementalTables(spark, storage.work_dir(spark, "incremental_gold"))
    kept.begin(tables.brewery_current(spark, tables_dir))
    return kept.gold(kept.merge_all(tables.brewery_feed(spark, tables_dir)))


def silver_upsert_latest(spark: SparkSession, tables_dir: str, date: dt.date | str | None = None) -> DataFrame:
    """Merge the latest day's cleaned records into a copy of the current silver by id; returns it."""
    feed = tables.brewery_feed(spark, tables_dir)
    day = chosen_day(date, feed)
    path = f"{storage.work_dir(spark, 'silver_upsert')}/silver"
    storage.write_partitioned(tables.brewery_current(spark, tables_dir), path, BREWERIES.partition_keys)
    return layers.upsert_silver(spark, path, feed, day)


def silver_reconcile(spark: SparkSession, tables_dir: str, date: dt.date | str | None = None) -> DataFrame:
    """Per location: current silver against the cleaned day (default: latest feed day)."""
    feed = tables.brewery_feed(spark, tables_dir)
    day = chosen_day(date, feed)
    return reports.silver_reconcile(tables.brewery_current(spark, tables_dir), feed, day)


# ---------------------------------------------------------------- reports over the current silver

def gold_by_location_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per type by country, by state and by city."""
    return reports.gold_by_location_level(tables.brewery_current(spark, tables_dir))


def top_cities_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest cities of each state, ties kept."""
    return reports.top_cities_per_state(tables.brewery_current(spark, tables_dir))


def type_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each brewery type within each country."""
    return reports.type_share_by_country(tables.brewery_current(spark, tables_dir))


def silver_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share and rank of each location partition."""
    return reports.silver_partition_sizes(tables.brewery_current(spark, tables_dir))


def state_in_many_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State names found under more than one country."""
    return reports.state_in_many_countries(tables.brewery_current(spark, tables_dir))


# ---------------------------------------------------------------- positions

def city_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median position of each city."""
    return geo.city_centroids(tables.brewery_current(spark, tables_dir))


def coordinate_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing positions filled with the city median."""
    return geo.coordinate_imputation(tables.brewery_current(spark, tables_dir))


def location_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing countries, states and cities filled from the nearest known city."""
    return geo.location_imputation(tables.brewery_current(spark, tables_dir))


def geo_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries over 100 km from their city's median position."""
    return geo.geo_outliers(tables.brewery_current(spark, tables_dir))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per one-degree cell."""
    return geo.geo_grid_density(tables.brewery_current(spark, tables_dir))


def position_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each country's breweries with a usable position."""
    return geo.position_coverage(tables.brewery_current(spark, tables_dir))


def nearby_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of breweries within 100 metres."""
    return geo.nearby_breweries(tables.brewery_current(spark, tables_dir))


def nearest_breweries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five nearest other breweries of every brewery, however far away."""
    return nearest.nearest_breweries(tables.brewery_current(spark, tables_dir), k)


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brewery positions grouped into regional clusters."""
    return geo.location_clusters(tables.brewery_current(spark, tables_dir))


# ---------------------------------------------------------------- duplicates

def duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids sharing a normalised name at one location."""
    return dedup.duplicate_candidates(tables.brewery_current(spark, tables_dir))


def master_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged record per brewery, for a directory without duplicates."""
    return dedup.master_breweries(tables.brewery_current(spark, tables_dir))


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids linked transitively by shared phone or website."""
    return graph.duplicate_clusters(tables.brewery_current(spark, tables_dir))


def fuzzy_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id pairs in one location with nearly equal names."""
    return dedup.fuzzy_duplicate_names(tables.brewery_current(spark, tables_dir))


# ---------------------------------------------------------------- sketches, samples, models

def approx_distinct_ids_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct breweries per country and state."""
    return sketches.approx_distinct_ids_by_state(tables.brewery_feed(spark, tables_dir))


def approx_latitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated latitude percentiles per country."""
    return sketches.approx_latitude_quantiles(tables.brewery_current(spark, tables_dir))


def heavy_hitter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding at least one percent of valid landed records."""
    return sketches.heavy_hitter_cities(tables.brewery_feed(spark, tables_dir))


def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent sample of cleaned records from every country."""
    return sketches.stratified_sample(tables.brewery_feed(spark, tables_dir))


def brewery_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted brewery type for every id, learned from names."""
    return classify.brewery_type_classifier(tables.brewery_feed(spark, tables_dir))


def all_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed records and records parsed from raw API pages in one table."""
    feed = tables.brewery_feed(spark, tables_dir).withColumn("SOURCE", F.lit("feed"))
    pages = tables.api_pages(spark, tables_dir)
    chosen = api.choose_responses(pages)
    usable, _ = api.split_bodies(chosen)
    parsed = api.explode_records(usable, ("response_id", "ingest_date", "page", "fetched_at")).withColumn(
        "SOURCE", F.lit("api"))
    out = storage.union_by_name(feed, parsed)
    return out.select("SOURCE", "response_id", "ingest_date", "fetched_at", "page", *RAW_FIELDS)


# ---------------------------------------------------------------- single operators over the tables

def upper_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed with upper-cased column names."""
    return clean.upper_column_names(tables.brewery_feed(spark, tables_dir))


def fill_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed with NULL coordinates filled with 0.0 (still text)."""
    return clean.fill_numeric(tables.brewery_feed(spark, tables_dir), {"longitude": 0.0, "latitude": 0.0})


def fill_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed with NULL text fields filled with UNKNOWN."""
    return clean.fill_text(tables.brewery_feed(spark, tables_dir), BREWERIES.text)


def require_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose id is neither NULL nor ''."""
    return clean.require_key(tables.brewery_feed(spark, tables_dir), "id")


def cast_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed with coordinates cast to FLOAT (unparseable text becomes NULL)."""
    return clean.cast_schema(tables.brewery_feed(spark, tables_dir), {"longitude": "float", "latitude": "float"})


def restore_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current silver read without a schema, then given its declared types back."""
    raw = spark.read.parquet(tables.brewery_current_path(tables_dir))
    return clean.restore_schema(raw, BREWERIES.silver_schema)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of the current silver with its count named NUMBER_OF_BREWERIES."""
    counts = tables.brewery_current(spark, tables_dir).groupBy(*BREWERIES.group_keys).count()
    return clean.rename_columns(counts, {"count": BREWERIES.count_name})


def trim_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed's text fields trimmed of U+0020 only."""
    return clean.trim_spaces_columns(tables.brewery_feed(spark, tables_dir), BREWERIES.text)


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed's text fields stripped of all Unicode whitespace."""
    return clean.strip_whitespace_columns(tables.brewery_feed(spark, tables_dir), BREWERIES.text)


def upper_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed's text fields upper-cased (full Unicode mapping)."""
    return clean.upper_values(tables.brewery_feed(spark, tables_dir), BREWERIES.text)


def stringify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed with every field as text and NULL as the word None."""
    feed = tables.brewery_feed(spark, tables_dir)
    return clean.stringify(feed, feed.columns, "None")


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the current silver per type and location, NULL a group."""
    return aggregate.count_by(tables.brewery_current(spark, tables_dir))


def count_by_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the current silver per type and location, NULL-key rows left out."""
    return aggregate.count_by_non_null(tables.brewery_current(spark, tables_dir))


def order_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of the current silver in ascending key order."""
    return aggregate.order_by_keys(aggregate.count_by(tables.brewery_current(spark, tables_dir)))


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current silver and every cleaned row of the feed, aligned by name."""
    new = clean_records(tables.brewery_feed(spark, tables_dir), BREWERIES, keep=["ingest_date"])
    return storage.union_by_name(tables.brewery_current(spark, tables_dir), new)


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every chosen usable API page as dated bronze; returns bronze read back."""
    root = storage.work_dir(spark, "land_bronze")
    usable, _ = api.split_bodies(api.choose_responses(tables.api_pages(spark, tables_dir)))
    bronze.land_bronze(usable, f"{root}/bronze")
    return bronze.read_bronze(spark, f"{root}/bronze")


def read_bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all days, then read back only the latest usable day (pruned to its folder)."""
    root = storage.work_dir(spark, "bronze_snapshot")
    usable, _ = api.split_bodies(api.choose_responses(tables.api_pages(spark, tables_dir)))
    bronze.land_bronze(usable, f"{root}/bronze")
    return bronze.read_bronze_snapshot(spark, f"{root}/bronze", latest_day(usable))


def scan_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all usable API pages, stored as files of JSON arrays and scanned: one row per array element."""
    path = f"{storage.work_dir(spark, 'scan_json')}/pages"
    usable, _ = api.split_bodies(api.choose_responses(tables.api_pages(spark, tables_dir)))
    usable.select(F.regexp_replace("body", "[\\r\\n]+", " ")).write.text(path)
    return bronze.scan_json(spark, path, RAW_RECORD_SCHEMA)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current silver rewritten partitioned by location; returns it read back."""
    path = f"{storage.work_dir(spark, 'write_partitioned')}/silver"
    storage.write_partitioned(tables.brewery_current(spark, tables_dir), path, BREWERIES.partition_keys)
    return storage.scan_partitioned(spark, path, BREWERIES.silver_schema)


def append_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current silver appended twice under the location layout; every row appears twice."""
    path = f"{storage.work_dir(spark, 'append_partitioned')}/silver"
    for _ in range(2):
        storage.append_partitioned(tables.brewery_current(spark, tables_dir), path, BREWERIES.partition_keys)
    return storage.scan_partitioned(spark, path, BREWERIES.silver_schema)


def scan_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current silver written by location and scanned back with its declared schema."""
    return write_partitioned(spark, tables_dir)


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of the current silver written as an unpartitioned table; returns it read back."""
    path = f"{storage.work_dir(spark, 'write_table')}/gold"
    storage.write_table(aggregate.count_by(tables.brewery_current(spark, tables_dir)), path)
    return spark.read.parquet(path)


def write_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of the current silver written as one data file in key order; returns it read back."""
    path = f"{storage.work_dir(spark, 'write_single_file')}/gold"
    storage.write_single_file(aggregate.count_by(tables.brewery_current(spark, tables_dir)), path,
                              BREWERIES.group_keys)
    return spark.read.parquet(path)
