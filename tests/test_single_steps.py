"""The silver and gold steps on their own, and single operators on values that tell right from wrong (made-up records)."""

import datetime as dt
import glob
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from maltlake import publish, runs
from maltlake.operators import clean, quality
from maltlake.plans import layers
from maltlake.schema import API_PAGES_SCHEMA, GOLD_KEYS
from maltlake.sources import storage, tables

RECORDS = [{"id": "a", "brewery_type": " micro ", "country": "F", "state": "W", "city": "\tArden", "phone": 1E5, "latitude": 41.5},
           {"id": "b", "brewery_type": "bar", "country": "F", "state": "W", "city": " "}, {"id": ""}, {"name": "x"}]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_steps_run_alone_from_the_command_line(spark, scratch, mode):
    source = Path(f"{scratch}/day.json")
    source.write_text(json.dumps(RECORDS, indent=1).replace("100000.0", "1E5"))
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"
    for _ in range(2):
        assert publish.main(["silver", str(source), silver, "--mode", mode]) == 0
    assert publish.main(["gold", silver, gold, "--mode", mode]) == 0
    rows = storage.scan_partitioned(spark, silver, runs.BREWERIES.silver_schema).collect()
    assert {r.PHONE for r in rows if r.ID == "a"} == {"1E5"}
    counts = {tuple(r) for r in spark.read.parquet(gold).collect()}
    if mode == "replace":
        assert len(rows) == 2 and counts == {("MICRO", "F", "W", "\tARDEN", 1), ("BAR", "F", "W", None, 1)}
    else:
        assert len(rows) == 4 and counts == {("MICRO", "F", "W", "ARDEN", 2)} and len(glob.glob(f"{gold}/*.parquet")) == 1
    source.write_text("[{")  # a broken or absent source leaves the target as it was
    for bad in (source, f"{scratch}/none.json"):
        with pytest.raises((PySparkException, FileNotFoundError)):
            publish.clean_file(spark, str(bad), silver, mode)
    assert Counter(storage.scan_partitioned(spark, silver, runs.BREWERIES.silver_schema).collect()) == Counter(rows)
    with pytest.raises(FileNotFoundError):
        publish.count_silver(spark, f"{scratch}/none", gold, mode)
    with pytest.raises(ValueError):
        publish.main(["silver", " ", silver])


def _page(spark, body, day=dt.date(2025, 1, 1)):
    return spark.createDataFrame([(1, day, "u", 1, 200, None, dt.datetime(2025, 1, 1), body)], API_PAGES_SCHEMA)


def test_field_report_counts_objects_only_and_every_one(spark):
    mixed = _page(spark, '[{"id":"a"}, "{\\"id\\":\\"z\\"}", 5, null, {}]')
    assert {(r.FIELD, r.JSON_TYPE): r.RECORDS for r in quality.api_field_drift(mixed).where("FIELD = 'id'").collect()} == {
        ("id", "string"): 1, ("id", "missing"): 1}
    repeated = _page(spark, '[{"id":"a","id":7},{"id":null}]')
    assert {(r.FIELD, r.JSON_TYPE): r.RECORDS for r in quality.api_field_drift(repeated).where("FIELD = 'id'").collect()} == {
        ("id", "number"): 1, ("id", "null"): 1}


def test_a_day_given_as_text_is_redone(spark, scratch):
    day = dt.date(2025, 1, 1)
    layers.backfill_daily_refresh(spark, _page(spark, '[{"id":"a"}]'), scratch)
    redone = layers.backfill_daily_refresh(spark, _page(spark, '[{"id":"a"},{"id":"b"}]'), scratch, redo=[str(day)])
    assert [r.NUMBER_OF_BREWERIES for r in redone.collect()] == [2]


def test_missing_silver_is_an_error(spark, data_dir, scratch):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.001")
    for read in (lambda: storage.scan_location(spark, f"{scratch}/typo", runs.BREWERIES.silver_schema, "F"),
                 lambda: layers.upsert_silver(spark, f"{scratch}/typo", feed, "2025-01-01")):
        with pytest.raises(FileNotFoundError):
            read()


def test_restored_types_differ_from_guessed_ones(spark, scratch):
    silver = spark.createDataFrame([("a", "12", 1.5), ("b", "7", None)], "ID string, CITY string, LATITUDE float")
    silver.withColumn("LATITUDE", F.col("LATITUDE").cast("double")).write.partitionBy("CITY").parquet(f"{scratch}/t")
    guessed = spark.read.parquet(f"{scratch}/t")
    assert dict(guessed.dtypes)["CITY"] == "int"
    restored = clean.restore_schema(guessed, silver.schema).select(silver.columns)
    assert restored.dtypes == silver.dtypes and sorted(restored.collect()) == sorted(silver.collect())
    silver.withColumn("CITY", F.lit("007")).write.partitionBy("CITY").parquet(f"{scratch}/padded")
    declared = storage.scan_partitioned(spark, f"{scratch}/padded", silver.schema)  # only a declared schema keeps leading zeros
    assert {r.CITY for r in clean.restore_schema(declared, silver.schema).collect()} == {"007"}


def test_gold_comes_in_key_order(spark, data_dir):
    rows = [tuple(r) for r in runs.order_by_keys(spark, f"{data_dir}/odd").select(*GOLD_KEYS).collect()]
    order = [tuple((v is not None, (v or "").encode()) for v in r) for r in rows]
    assert order == sorted(order) and len(rows) > 10


def test_cast_and_stringified_fields(spark, data_dir):
    folder = f"{data_dir}/odd"
    feed = tables.brewery_feed(spark, folder)
    cast = runs.cast_schema(spark, folder)
    assert {dict(cast.dtypes)[c] for c in ("longitude", "latitude")} == {"float"}
    raw = [r.latitude for r in feed.collect()]

    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    assert cast.where("latitude is null").count() == sum(number(t) is None for t in raw) > sum(t is None for t in raw) > 0
    text = runs.stringify(spark, folder)
    assert {t for c, t in text.dtypes if c in ("latitude", "name", "page")} == {"string"}
    assert text.where("latitude = 'None'").count() == sum(t is None for t in raw)
