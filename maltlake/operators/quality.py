"""Data-quality reports over the landed feed and the raw API responses.

All reports are grouped aggregates over one scan.  Distinct counts run as
Spark's distinct aggregation (partial aggregation on the value, shuffled by
the value's hash), so a hot day or column never lands its values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.coords import is_decimal_numeral
from maltlake.functions.text import WHITESPACE_CLASS, blank_to_null, clean_text, digits_only, is_blank
from maltlake.schema import BREWERY_TYPES, RAW_FIELDS

ID_FORMAT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
COORDINATE_RANGES = {"longitude": 180.0, "latitude": 90.0}
# Raw fields that must exist before records can be cleaned.
REQUIRED_FIELDS = RAW_FIELDS


def valid_id(key: str = "id") -> Column:
    """The key is neither NULL nor ''."""
    return F.col(key).isNotNull() & (F.col(key) != "")


def clean_location(prefix: str = "") -> list[Column]:
    """COUNTRY, STATE, CITY cleaned from raw fields, '' as NULL."""
    return [blank_to_null(clean_text(f"{prefix}{c}")).alias(c.upper()) for c in ("country", "state", "city")]


def daily_volume(feed: DataFrame) -> DataFrame:
    """Rows, valid rows, distinct ids, pages and fetch-time span per snapshot day."""
    valid = valid_id()
    return feed.groupBy(F.col("ingest_date").alias("INGEST_DATE")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(valid).alias("VALID_ROWS"),
        F.count_distinct(F.when(valid, F.col("id"))).alias("DISTINCT_IDS"),
        F.count_distinct("page").alias("PAGES"),
        F.min("fetched_at").alias("FIRST_FETCHED_AT"),
        F.max("fetched_at").alias("LAST_FETCHED_AT"),
    )


def valid_rows_per_day(feed: DataFrame) -> DataFrame:
    return feed.groupBy(F.col("ingest_date").alias("INGEST_DATE")).agg(
        F.count_if(valid_id()).alias("VALID_ROWS"))


def daily_volume_anomalies(feed: DataFrame, window_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose valid row count departs from the preceding ``window_days`` feed days by > threshold sigma.

    The window runs over one row per day (the number of days is bounded by the
    calendar, not by the data), so an unpartitioned window is cheap here.
    """
    from pyspark.sql import Window

    per_day = valid_rows_per_day(feed)
    w = Window.orderBy("INGEST_DATE").rowsBetween(-window_days, -1)
    stats = per_day.select(
        "INGEST_DATE", "VALID_ROWS",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("VALID_ROWS").over(w).alias("MEAN"),
        F.stddev_pop("VALID_ROWS").over(w).alias("STDDEV"),
    ).where(F.col("_n") >= window_days)
    z = F.when(F.col("STDDEV") != 0, (F.col("VALID_ROWS") - F.col("MEAN")) / F.col("STDDEV"))
    return stats.select(
        "INGEST_DATE", F.col("VALID_ROWS").cast("bigint").alias("VALID_ROWS"), "MEAN", "STDDEV",
        z.alias("Z"), F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("ANOMALY"),
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per day, rows whose fetch date is after their snapshot day, and the worst delay."""
    late = feed.where(F.to_date("fetched_at") > F.col("ingest_date"))
    return late.groupBy(F.col("ingest_date").alias("INGEST_DATE")).agg(
        F.count(F.lit(1)).alias("LATE_ROWS"),
        F.count_distinct("page").alias("LATE_PAGES"),
        F.max("fetched_at").alias("_last"),
    ).select(
        "INGEST_DATE", "LATE_ROWS", "LATE_PAGES",
        F.timestamp_diff("SECOND", F.col("INGEST_DATE").cast("timestamp_ntz"), F.col("_last"))
        .cast("bigint").alias("MAX_DELAY_SECONDS"),
    )


def missing_pages(feed: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Page numbers absent between 1 and each day's last landed page.

    The candidate pages are generated in chunks of ``chunk`` numbers, one row
    per chunk first, so a day with millions of pages is spread over many tasks
    instead of exploding one huge array in one task.
    """
    present = feed.select(F.col("ingest_date").alias("INGEST_DATE"), F.col("page").alias("PAGE")).distinct()
    last = present.groupBy("INGEST_DATE").agg(F.max("PAGE").alias("_m")).where(F.col("_m") >= 1)
    chunks = last.select(
        "INGEST_DATE", "_m",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk).cast("int"))).alias("_c"),
    ).repartition("INGEST_DATE", "_c")
    candidates = chunks.select(
        "INGEST_DATE",
        F.explode(F.sequence(F.col("_c") * chunk + 1, F.least(F.col("_m"), (F.col("_c") + 1) * chunk))).alias("PAGE"),
    )
    return candidates.join(present, ["INGEST_DATE", "PAGE"], "left_anti").select(
        "INGEST_DATE", F.col("PAGE").cast("int").alias("PAGE"))


def exact_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows over all columns (NULL equal to NULL), extra copies, repeated rows."""
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(F.col("ingest_date").alias("INGEST_DATE")).agg(
        F.sum("_n").cast("bigint").alias("ROWS"),
        F.count(F.lit(1)).alias("DISTINCT_ROWS"),
        F.count_if(F.col("_n") > 1).alias("REPEATED_ROWS"),
    ).select("INGEST_DATE", "ROWS", "DISTINCT_ROWS",
             (F.col("ROWS") - F.col("DISTINCT_ROWS")).alias("EXTRA_COPIES"), "REPEATED_ROWS")


def column_profile(feed: DataFrame, fields: Sequence[str] = RAW_FIELDS, long_after: int = 255) -> DataFrame:
    """Missing, empty, blank, padded and long values and distinct counts per raw field.

    The counts come from one aggregate over the scan (one partial row per task,
    no shuffle of values).  Only the exact distinct counts unpivot the fields
    into (name, value) pairs, which Spark de-duplicates per task and shuffles
    by the value's hash.  Padding is tested on the first and last character
    only, never by scanning whole values.
    """
    def stats(c: str) -> list[Column]:
        v = F.col(c)
        edge = F.concat(F.substring(v, 1, 1), F.substring(v, -1, 1))
        return [
            F.count_if(v.isNull()).alias(f"{c}|NULLS"),
            F.count_if(v == "").alias(f"{c}|EMPTY"),
            F.count_if(is_blank(v)).alias(f"{c}|BLANK"),
            F.count_if((F.char_length(v) > 0) & edge.rlike(WHITESPACE_CLASS)).alias(f"{c}|PADDED"),
            F.count_if(F.char_length(v) > long_after).alias(f"{c}|LONG"),
            F.max(F.char_length(v)).alias(f"{c}|MAX_LENGTH"),
        ]

    wide = feed.agg(*[x for c in fields for x in stats(c)])
    per_field = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), *[F.col(f"`{c}|{m}`").alias(m) for m in
                                                   ("NULLS", "EMPTY", "BLANK", "PADDED", "LONG", "MAX_LENGTH")])
        for c in fields])).alias("_s")).select("_s.*")
    distinct = (feed.select(*fields).unpivot([], list(fields), "COLUMN_NAME", "v")
                .where(F.col("v").isNotNull()).groupBy("COLUMN_NAME")
                .agg(F.count_distinct("v").alias("DISTINCT_VALUES")))
    return per_field.join(distinct, "COLUMN_NAME", "left").select(
        "COLUMN_NAME", *[F.col(m).cast("bigint").alias(m) for m in ("NULLS", "EMPTY", "BLANK", "PADDED", "LONG")],
        F.col("MAX_LENGTH").cast("int").alias("MAX_LENGTH"),
        F.coalesce(F.col("DISTINCT_VALUES"), F.lit(0)).cast("bigint").alias("DISTINCT_VALUES"))


def coordinate_problem(raw: Column, limit: float) -> Column:
    """'not_a_number', 'out_of_range' or NULL for a raw coordinate text."""
    value = raw.try_cast("double")
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(~is_decimal_numeral(raw), F.lit("not_a_number"))
        .when(F.abs(value) > limit, F.lit("out_of_range"))
    )


def invalid_coordinates(feed: DataFrame) -> DataFrame:
    """Coordinate spellings that cleaning cannot turn into valid positions, with counts."""
    parts = [
        feed.select(F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("RAW_VALUE"),
                    coordinate_problem(F.col(c), limit).alias("PROBLEM"))
        for c, limit in COORDINATE_RANGES.items()
    ]
    both = parts[0].unionByName(parts[1])
    return (both.where(F.col("PROBLEM").isNotNull())
            .groupBy("COLUMN_NAME", "RAW_VALUE", "PROBLEM").agg(F.count(F.lit(1)).alias("ROWS")))


def malformed_ids(feed: DataFrame) -> DataFrame:
    """Per day, rows whose id is NULL, empty, blank, or any other text not in the API's id format."""
    i = F.col("id")
    problem = (
        F.when(i.isNull(), "null").when(i == "", "empty").when(is_blank(i), "blank")
        .when(~i.rlike(ID_FORMAT), "malformed")
    )
    return (feed.select(F.col("ingest_date").alias("INGEST_DATE"), problem.alias("PROBLEM"))
            .where(F.col("PROBLEM").isNotNull())
            .groupBy("INGEST_DATE", "PROBLEM").agg(F.count(F.lit(1)).alias("ROWS")))


def type_variants(feed: DataFrame) -> DataFrame:
    """Every raw brewery type spelling with its cleaned value and count."""
    return (feed.groupBy(F.col("brewery_type").alias("RAW_TYPE")).agg(F.count(F.lit(1)).alias("ROWS"))
            .select("RAW_TYPE", clean_text("RAW_TYPE").alias("CLEANED"), "ROWS"))


def city_spelling_variants(feed: DataFrame) -> DataFrame:
    """Raw city spellings under each cleaned location that has at least two of them."""
    from pyspark.sql import Window

    per_spelling = (feed.where(valid_id())
                    .groupBy(*clean_location(), F.col("city").alias("RAW_CITY"))
                    .agg(F.count(F.lit(1)).alias("ROWS")))
    w = Window.partitionBy("COUNTRY", "STATE", "CITY")
    return (per_spelling.withColumn("_spellings", F.count(F.lit(1)).over(w))
            .where(F.col("_spellings") >= 2).drop("_spellings"))


def state_field_mismatch(feed: DataFrame) -> DataFrame:
    """Cleaned (state, state_province) pairs that disagree, with counts."""
    pairs = feed.where(valid_id()).select(clean_text("state").alias("STATE"),
                                          clean_text("state_province").alias("STATE_PROVINCE"))
    return (pairs.where(F.col("STATE") != F.col("STATE_PROVINCE"))
            .groupBy("STATE", "STATE_PROVINCE").agg(F.count(F.lit(1)).alias("ROWS")))


def phone_normalization(feed: DataFrame, digits: int = 10) -> DataFrame:
    """Raw phone spellings, their bare digits and whether they make a usable number."""
    per_raw = (feed.where(F.col("phone").isNotNull())
               .groupBy(F.col("phone").alias("RAW_PHONE")).agg(F.count(F.lit(1)).alias("ROWS")))
    d = digits_only("RAW_PHONE")
    return per_raw.select("RAW_PHONE", d.alias("DIGITS"), (F.length(d) == digits).alias("VALID"), "ROWS")


def postal_code_normalization(feed: DataFrame) -> DataFrame:
    """Raw postal codes split into a five-digit code and an optional four-digit extension."""
    per_raw = (feed.where(F.col("postal_code").isNotNull())
               .groupBy(F.col("postal_code").alias("RAW_POSTAL_CODE")).agg(F.count(F.lit(1)).alias("ROWS")))
    t = F.trim("RAW_POSTAL_CODE")
    zip5 = F.when(t.rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.substring(t, 1, 5))
    plus4 = F.when(t.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.substring(t, 7, 4))
    return per_raw.select("RAW_POSTAL_CODE", zip5.alias("ZIP5"), plus4.alias("PLUS4"), "ROWS")


def api_status_summary(api_pages: DataFrame) -> DataFrame:
    """Per day: requests, successes, throttling, server errors, retried pages, pages without
    success, and pages whose chosen body is not one JSON array."""
    from maltlake.sources.api import is_json_array

    s = F.col("status")
    per_page = api_pages.groupBy("ingest_date", "page").agg(
        F.count(F.lit(1)).alias("_requests"),
        F.count_if(s == 200).alias("_ok"),
        F.count_if(s == 429).alias("_throttled"),
        F.count_if(s.between(500, 599)).alias("_errors"),
        F.max_by(F.when(s == 200, F.col("body")),
                 F.when(s == 200, F.struct("fetched_at", "response_id"))).alias("_body"),
    )
    return per_page.groupBy(F.col("ingest_date").alias("INGEST_DATE")).agg(
        F.sum("_requests").cast("bigint").alias("REQUESTS"),
        F.sum("_ok").cast("bigint").alias("OK"),
        F.sum("_throttled").cast("bigint").alias("THROTTLED"),
        F.sum("_errors").cast("bigint").alias("SERVER_ERRORS"),
        F.count_if(F.col("_requests") > 1).alias("RETRIED_PAGES"),
        F.count_if(F.col("_ok") == 0).alias("PAGES_WITHOUT_OK"),
        F.count_if((F.col("_ok") > 0) & ~F.coalesce(is_json_array("_body"), F.lit(False))).alias("INVALID_BODIES"),
    )


def failed_rules(brewery_types: Sequence[str] = BREWERY_TYPES) -> Column:
    """The names of the data-quality rules a raw feed row fails, as an array."""
    def bad_coordinate(c: str, limit: float) -> Column:
        raw = F.col(c)
        return raw.isNotNull() & (~is_decimal_numeral(raw) | (F.abs(raw.try_cast("double")) > limit))

    rules = {
        "MISSING_ID": ~valid_id(),
        "BAD_COORDINATE": F.coalesce(bad_coordinate("longitude", 180.0) | bad_coordinate("latitude", 90.0),
                                     F.lit(False)),
        "UNKNOWN_TYPE": ~clean_text("brewery_type").isin(*brewery_types),
    }
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                    lambda r: r.isNotNull())


def check_required_columns(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {missing}")


def mark_rule_failures(feed: DataFrame) -> DataFrame:
    """The feed with a ``failed_rules`` array column (empty when the row passes)."""
    check_required_columns(feed)
    return feed.withColumn("failed_rules", failed_rules())


def rule_failure_counts(marked: DataFrame) -> DataFrame:
    """Rows failing each rule per day (a row may fail several rules)."""
    return (marked.where(F.size("failed_rules") > 0)
            .select(F.col("ingest_date").alias("INGEST_DATE"), F.explode("failed_rules").alias("RULE"))
            .groupBy("INGEST_DATE", "RULE").agg(F.count(F.lit(1)).alias("FAILED_ROWS")))


def website_host(url: Column) -> Column:
    """Lower-cased host of an HTTP(S) URL without one leading 'www.'; NULL for other forms."""
    host = F.lower(F.regexp_extract(url, r"^(?i)https?://([^/?#:]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(url.rlike(r"^(?i)https?://") & (url != "UNKNOWN"), F.nullif(host, F.lit("")))


def website_domains(current: DataFrame) -> DataFrame:
    """Breweries and rows per website host."""
    return (current.select("ID", website_host(F.col("WEBSITE_URL")).alias("HOST"))
            .where(F.col("HOST").isNotNull())
            .groupBy("HOST").agg(F.count_distinct("ID").alias("BREWERIES"), F.count(F.lit(1)).alias("ROWS")))



def short_pages(api_pages: DataFrame, per_page: int = 50) -> DataFrame:
    """Pages below a day's last requested page whose chosen body holds fewer than ``per_page`` records.

    A full API page carries ``per_page`` records; only a day's last page may
    be shorter, so a short page earlier in the day means records were lost
    upstream.  The chosen body is the latest status-200 response of the page;
    bodies that are not one JSON array are reported by the status summary.
    """
    from maltlake.sources.api import body_elements, choose_responses, split_bodies

    usable, _ = split_bodies(choose_responses(api_pages))
    per = usable.select(F.col("ingest_date").alias("INGEST_DATE"), F.col("page").alias("PAGE"),
                        F.size(body_elements("body")).cast("bigint").alias("RECORDS"))
    last = api_pages.groupBy(F.col("ingest_date").alias("INGEST_DATE")).agg(F.max("page").alias("_last"))
    return (per.join(last, "INGEST_DATE").where((F.col("PAGE") < F.col("_last")) & (F.col("RECORDS") < per_page))
            .select("INGEST_DATE", "PAGE", "RECORDS"))


def api_field_drift(api_pages: DataFrame) -> DataFrame:
    """Records per day, field and JSON type in the chosen usable responses, unknown fields included.

    For the fields silver needs, the type ``missing`` counts the records that lack them.
    """
    from maltlake.sources.api import body_elements, choose_responses

    # As variants, objects differ from texts that look like them.  Bodies that repeat a field of an object are no
    # variants: their elements are parsed one by one, and the field's last value counts.
    typed = F.transform(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>"), lambda e: F.when(
        F.schema_of_variant(e).startswith("OBJECT"), F.try_variant_get(e, "$", "map<string,variant>")))
    repeated = F.transform("elements", lambda e: F.from_json(e, "map<string,variant>"))
    records = (choose_responses(api_pages).withColumn("elements", body_elements("body")).where(F.col("elements").isNotNull())
               .select("ingest_date", F.explode(F.coalesce(typed, repeated)).alias("fields"))
               .where(F.col("fields").isNotNull()).withColumn("entries", F.map_entries("fields")))
    needed = F.array(*[F.lit(f) for f in RAW_FIELDS])
    absent = F.transform(F.array_except(needed, F.map_keys("fields")),
                         lambda f: F.struct(f.alias("FIELD"), F.lit("missing").alias("TYPE")))
    last = F.filter("entries", lambda e, i: ~F.exists(F.slice("entries", i + 2, F.size("entries")), lambda later: later["key"] == e["key"]))
    present = F.transform(last, lambda e: F.struct(
        e["key"].alias("FIELD"), F.regexp_extract(F.schema_of_variant(e["value"]), "^[A-Z]+", 0).alias("TYPE")))
    names = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null", "missing": "missing"}
    kind = F.coalesce(*[F.when(F.col("TYPE") == t, F.lit(name)) for t, name in names.items()], F.lit("number"))
    return (records.select(F.col("ingest_date").alias("INGEST_DATE"), F.inline(F.concat(present, absent)))
            .groupBy("INGEST_DATE", "FIELD", kind.alias("JSON_TYPE")).agg(F.count(F.lit(1)).alias("RECORDS")))
