"""Cleaning rules on hand-made edge cases (all rows are made up for the test)."""

import json

import pytest
from pyspark.sql import functions as F

from maltlake.functions import clean_text, parse_coordinate, strip_whitespace, trim_spaces
from maltlake.operators import clean
from maltlake.operators.aggregate import count_by
from maltlake.plans import layers
from maltlake.schema import RAW_RECORD_SCHEMA
from maltlake.sources import storage

EDGE_RECORDS = [
    {"id": "a-1", "name": "  Hill Top ", "brewery_type": "micro", "address_1": "1 Main St", "address_2": None,
     "city": "New Town", "state_province": "North", "postal_code": "01234", "country": "Freeland",
     "longitude": "-97.5", "latitude": "35.25", "phone": "0550100", "website_url": "http://example.com/Ab",
     "state": "North", "street": "1 Main St"},
    {"id": "a-2", "brewery_type": " Micro ", "country": "FREELAND", "state": " north", "city": "new town "},
    {"id": "a-2", "brewery_type": " Micro ", "country": "FREELAND", "state": " north", "city": "new town "},
    {"id": None, "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "New Town"},
    {"id": "", "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "New Town"},
    {"id": " ", "brewery_type": "large", "country": "Freeland", "state": "North", "city": "New Town"},
    {"id": "a-7"},
    {"id": "a-8", "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "   ", "latitude": "n/a"},
    {"id": "a-9", "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "a/b=c", "latitude": "12.5"},
    {"id": "a-10", "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "Großbach"},
    {"id": "a-11", "brewery_type": "\tmicro", "country": "Freeland", "state": "North", "city": "New Town"},
    {"id": "a-12", "brewery_type": "", "country": "Freeland", "state": "North", "city": "New Town"},
]

EXPECTED_GOLD = {
    ("MICRO", "FREELAND", "NORTH", "NEW TOWN", 3),
    ("LARGE", "FREELAND", "NORTH", "NEW TOWN", 1),
    ("UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", 1),
    ("MICRO", "FREELAND", "NORTH", None, 1),
    ("MICRO", "FREELAND", "NORTH", "A/B=C", 1),
    ("MICRO", "FREELAND", "NORTH", "GROSSBACH", 1),
    ("\tMICRO", "FREELAND", "NORTH", "NEW TOWN", 1),
    ("", "FREELAND", "NORTH", "NEW TOWN", 1),
}


@pytest.fixture()
def edge(spark):
    rows = [tuple(r.get(f) for f in RAW_RECORD_SCHEMA.fieldNames()) for r in EDGE_RECORDS]
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)


def test_edge_snapshot_through_storage_gives_expected_gold(spark, edge, scratch):
    silver = layers.bronze_to_silver(edge, f"{scratch}/silver")
    assert silver.count() == 10
    gold = layers.silver_to_gold(spark, f"{scratch}/silver", f"{scratch}/gold")
    assert {tuple(r) for r in gold.collect()} == EXPECTED_GOLD
    row1 = silver.where(F.col("ID") == "a-1").first()
    assert row1.NAME == "HILL TOP" and row1.ADDRESS_2 == "UNKNOWN" and row1.POSTAL_CODE == "01234"
    assert row1.WEBSITE_URL == "HTTP://EXAMPLE.COM/AB" and row1.LATITUDE == 35.25
    a8 = silver.where(F.col("ID") == "a-8").first()
    assert a8.CITY is None and a8.LATITUDE is None and a8.LONGITUDE == 0.0
    assert silver.where(F.col("ID") == " ").count() == 1


def test_strip_mode_merges_tab_padded_type(edge):
    out = clean.clean_records(edge, strip=True)
    assert out.where(F.col("BREWERY_TYPE") == "\tMICRO").count() == 0
    assert out.where(F.col("BREWERY_TYPE") == "MICRO").count() == 7


def test_text_functions(spark):
    df = spark.createDataFrame([(" a\t ",), (" b ",), ("straße",), (None,), ("",)], "x string")
    got = df.select(trim_spaces("x").alias("t"), strip_whitespace("x").alias("s"), clean_text("x").alias("c")).collect()
    assert got[0].t == "a\t" and got[0].s == "a" and got[0].c == "A\t"
    assert got[1].t == " b " and got[1].s == "b"
    assert got[2].c == "STRASSE"
    assert got[3].c == "UNKNOWN" and got[4].c == ""


def test_parse_coordinate(spark):
    vals = [(None,), ("0",), ("-97.46818222",), ("12,5",), ("n/a",), ("",), ("1e2",), ("+3.5",), (" 4",), ("200",)]
    df = spark.createDataFrame(vals, "x string")
    got = [r[0] for r in df.select(parse_coordinate("x")).collect()]
    assert got[0] == 0.0 and got[1] == 0.0
    assert got[2] == pytest.approx(-97.46818222, abs=1e-5)
    assert got[3] is None and got[4] is None and got[5] is None and got[8] is None
    assert got[6] == 100.0 and got[7] == 3.5 and got[9] == 200.0


def test_upper_column_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "a int, A_ int").toDF("a", "A")
    with pytest.raises(ValueError):
        clean.upper_column_names(df)


def test_cleaning_is_idempotent_on_text(spark, edge):
    once = clean.clean_records(edge)
    text = [c for c in once.columns if c not in ("ID", "LONGITUDE", "LATITUDE")]
    again = once.select(*[clean_text(c, fill=None).alias(c) if c in text else F.col(c) for c in once.columns])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_count_by_sums_to_rows(spark, data_dir):
    from maltlake.sources import tables

    cur = tables.brewery_current(spark, f"{data_dir}/sf0.001")
    gold = count_by(cur)
    assert gold.agg(F.sum("NUMBER_OF_BREWERIES")).first()[0] == cur.count()


def test_jobs_reject_empty_paths(spark, edge):
    with pytest.raises(ValueError):
        layers.bronze_to_silver(edge, "")
    with pytest.raises(ValueError):
        layers.silver_to_gold(spark, " ", "x")
    with pytest.raises(ValueError):
        storage.write_table(edge, "")
    with pytest.raises(ValueError):
        layers.daily_refresh(spark, edge, "/nonexistent-root", None)
