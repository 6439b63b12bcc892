"""Raw API responses: choosing one response per page, parsing bodies, fetching over HTTP.

A response body is usable when it parses as one JSON array.  Each element is a
record of 16 text fields (a JSON number keeps its literal text, a
missing field is NULL, extra fields are ignored).  Bodies that are not one JSON
array are quarantined with their ``response_id`` instead of silently becoming
empty or all-NULL rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.schema import RAW_FIELDS, RAW_RECORD_SCHEMA

LINEAGE = ("response_id", "ingest_date", "page")

# What precedes the next JSON number (white space, punctuation, literals and whole strings), and the number.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,\]}])"
#: Encloses numbers while they are parsed as strings; a private-use character.
_MARK = "\uE000"


def body_elements(body: str | Column = "body") -> Column:
    """The body's top-level array elements as JSON text; NULL unless the body is one JSON array."""
    b = F.col(body) if isinstance(body, str) else body
    # Within brackets of its own the body must be the only element: Spark's parser ignores what follows an array.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<array<string>>", strict)
    return F.when(F.size(whole) == 1, whole[0])


def _mark_numbers(body: Column) -> Column:
    """The body with every number as a marked string: Spark's parser would spell 41.50 as 41.5."""
    return F.regexp_replace(body, _UP_TO_NUMBER + _NUMBER, f'$1"{_MARK}$2{_MARK}"')


def _unmark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{_MARK}([0-9.eE+-]+){_MARK}"?', "$1")


def is_json_array(body: str | Column = "body") -> Column:
    return body_elements(body).isNotNull()


def choose_responses(api_pages: DataFrame, keys: tuple[str, ...] = ("ingest_date", "page")) -> DataFrame:
    """Per page, the status-200 response with the latest ``fetched_at`` (ties: larger ``response_id``).

    A grouped ``max_by`` keeps one candidate per page and task before the
    shuffle, so retries never travel twice.
    """
    order = F.struct("fetched_at", "response_id")
    others = [c for c in api_pages.columns if c not in keys]
    return (
        api_pages.where(F.col("status") == 200)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*others), order).alias("r"))
        .select(*keys, "r.*")
    )


def split_bodies(chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined): rows whose body is one JSON array, and the rest with a reason."""
    marked = chosen.withColumn("_elements", body_elements("body"))
    usable = marked.where(F.col("_elements").isNotNull()).drop("_elements")
    quarantined = (
        marked.where(F.col("_elements").isNull())
        .drop("_elements")
        .withColumn(
            "reason",
            F.when(F.col("body").isNull(), F.lit("no body")).otherwise(F.lit("not one JSON array")),
        )
    )
    return usable, quarantined


def explode_records(bodies: DataFrame, lineage: tuple[str, ...] = LINEAGE) -> DataFrame:
    """One row per array element of every usable body, with lineage and the 16 raw fields.

    Bodies that are not one JSON array contribute nothing (quarantine them with
    :func:`split_bodies`).  Repeated elements stay; ``[]`` gives no rows.
    """
    keep = [c for c in lineage if c in bodies.columns]
    return (
        bodies.select(*keep, F.explode(body_elements(_mark_numbers(F.col("body")))).alias("_element"))
        .select(*keep, F.from_json("_element", RAW_RECORD_SCHEMA).alias("_r"))
        .select(*keep, *[_unmark_numbers(F.col("_r")[f]).alias(f) for f in RAW_FIELDS])
    )


def api_pages_to_records(api_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from raw responses: latest status-200 body per page, exploded."""
    usable, quarantined = split_bodies(choose_responses(api_pages))
    return explode_records(usable), quarantined.select("response_id", "ingest_date", "page", "reason")


def fetch_json(requests_df: DataFrame, url_col: str = "url", *, timeout: float = 30.0,
               partitions: int | None = None) -> DataFrame:
    """GET every URL on the executors and return ``url, status, fetched_at, body``.

    Fails the job on an HTTP error or a body that is not JSON.  The number of
    partitions bounds the number of concurrent requests.  Only GET is issued,
    so a task retried by Spark repeats a read, never a write.
    """
    df = requests_df.select(F.col(url_col).cast("string").alias("url"))
    if partitions:
        df = df.repartition(partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime as dt
        import json
        import urllib.request

        for batch in batches:
            for url in batch["url"]:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    status = getattr(resp, "status", None) or 200
                    if status >= 400:
                        raise RuntimeError(f"HTTP {status} for {url}")
                    text = resp.read().decode("utf-8")
                json.loads(text)
                # One body at a time, so that a task never holds more than one.
                yield pd.DataFrame([(url, int(status), dt.datetime.now(), text)], columns=["url", "status", "fetched_at", "body"])

    return df.mapInPandas(fetch, "url string, status int, fetched_at timestamp_ntz, body string")


def fetch_responses(requests_df: DataFrame, date, url_col: str = "url", *, timeout: float = 30.0,
                    partitions: int | None = None) -> DataFrame:
    """Fetch a day's page URLs into the raw-response layout the daily job reads.

    The page number comes from the URL's ``page=N`` query parameter (or a
    ``pageN`` path segment; NULL without either); ``response_id`` is a hash of URL and fetch time.
    """
    fetched = fetch_json(requests_df, url_col, timeout=timeout, partitions=partitions)
    page = F.coalesce(F.regexp_extract("url", r"[?&]page=(\d+)", 1), F.lit(""))
    page = F.when(page != "", page).otherwise(F.regexp_extract("url", r"page(\d+)", 1))
    return fetched.select(
        F.xxhash64("url", "fetched_at").alias("response_id"),
        F.lit(date).cast("date").alias("ingest_date"),
        "url",
        page.try_cast("int").alias("page"),
        "status",
        F.lit("application/json").alias("content_type"),
        "fetched_at",
        "body",
    )
