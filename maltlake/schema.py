"""Column layouts of the brewery tables and the spec that parameterises the jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 16 fields of one API record, in the order the API documents them.
RAW_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)

# Raw text fields that cleaning trims, upper-cases and fills (all but id and coordinates).
TEXT_FIELDS = tuple(f for f in RAW_FIELDS if f not in ("id", "longitude", "latitude"))

COORDINATE_FIELDS = ("longitude", "latitude")

# Silver column order: the 13 non-partition columns, then the partition keys.
LOCATION_KEYS = ("COUNTRY", "STATE", "CITY")
SILVER_COLUMNS = (
    "ID", "NAME", "BREWERY_TYPE", "ADDRESS_1", "ADDRESS_2", "ADDRESS_3",
    "STATE_PROVINCE", "POSTAL_CODE", "LONGITUDE", "LATITUDE", "PHONE",
    "WEBSITE_URL", "STREET", "COUNTRY", "STATE", "CITY",
)
# A brewery's record: every silver column but the key.
RECORD_COLUMNS = tuple(c for c in SILVER_COLUMNS if c != "ID")

GOLD_KEYS = ("BREWERY_TYPE", "COUNTRY", "STATE", "CITY")
COUNT_NAME = "NUMBER_OF_BREWERIES"

# The brewery type codes the API uses, upper-cased as silver stores them.
BREWERY_TYPES = (
    "MICRO", "NANO", "REGIONAL", "BREWPUB", "LARGE", "PLANNING", "BAR",
    "CONTRACT", "PROPRIETOR", "CLOSED",
)

RAW_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("page", T.IntegerType()),
    ]
    + list(RAW_RECORD_SCHEMA.fields)
)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def silver_schema(coordinate_type: T.DataType = T.FloatType()) -> T.StructType:
    """The declared silver schema; coordinates are FLOAT unless asked otherwise."""
    return T.StructType(
        [
            T.StructField(c, coordinate_type if c in ("LONGITUDE", "LATITUDE") else T.StringType())
            for c in SILVER_COLUMNS
        ]
    )


SILVER_SCHEMA = silver_schema()


@dataclass(frozen=True)
class TableSpec:
    """Everything the cleaning and counting jobs would otherwise hard-code.

    key: raw key field; rows whose key is NULL or '' are dropped.
    text: raw text fields that are cleaned and upper-cased.
    coordinates: raw numeric-text fields filled with 0.0 when NULL, then cast.
    coordinate_type: Spark type of the cast coordinates.
    partition_keys: silver partition columns, in directory order.
    group_keys: gold grouping columns.
    count_name: name of the gold count.
    fill_text: replacement for NULL text.
    """

    key: str = "id"
    text: tuple[str, ...] = TEXT_FIELDS
    coordinates: tuple[str, ...] = COORDINATE_FIELDS
    coordinate_type: T.DataType = field(default_factory=T.FloatType)
    partition_keys: tuple[str, ...] = LOCATION_KEYS
    group_keys: tuple[str, ...] = GOLD_KEYS
    count_name: str = COUNT_NAME
    fill_text: str = "UNKNOWN"

    @property
    def silver_schema(self) -> T.StructType:
        return silver_schema(self.coordinate_type)


BREWERIES = TableSpec()
