"""Dated silver and gold: recomputing one day replaces that day only, as a whole."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from maltlake.operators import quality
from maltlake.plans import layers
from maltlake.sources import tables


def _days(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("INGEST_DATE").distinct().collect()}


def test_recomputing_a_day_replaces_only_that_day(spark, data_dir, scratch):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.01")
    days = sorted(r[0] for r in feed.select("ingest_date").distinct().collect())[:3]
    feed = feed.where(F.col("ingest_date").isin(days))
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"
    layers.write_silver_history(feed, silver)
    layers.write_gold_history(feed, gold)
    before = spark.read.parquet(silver).where(F.col("INGEST_DATE") != days[1]).count()
    # recompute the middle day from a feed that has lost most of its rows
    shrunk = feed.where((F.col("ingest_date") != days[1]) | (F.col("page") == 1))
    layers.write_silver_history(shrunk, silver, days[1])
    layers.write_gold_history(shrunk, gold, days[1])
    after = spark.read.parquet(silver)
    assert after.where(F.col("INGEST_DATE") != days[1]).count() == before
    want = shrunk.where((F.col("ingest_date") == days[1]) & F.col("id").isNotNull() & (F.col("id") != "")).count()
    assert after.where(F.col("INGEST_DATE") == days[1]).count() == want
    g = spark.read.parquet(gold).where(F.col("INGEST_DATE") == days[1])
    assert g.agg(F.sum("NUMBER_OF_BREWERIES")).first()[0] == want
    assert {str(d) for d in _days(spark, gold)} == {str(d) for d in days}


def test_recomputing_an_empty_day_empties_it(spark, data_dir, scratch):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.01")
    day = feed.agg(F.min("ingest_date")).first()[0]
    one = feed.where(F.col("ingest_date") == day)
    layers.write_gold_history(one, f"{scratch}/gold")
    layers.write_gold_history(one.where(F.lit(False)), f"{scratch}/gold", day)
    assert spark.read.parquet(f"{scratch}/gold").count() == 0


def test_validation_fails_when_a_required_column_is_absent(spark, data_dir):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.001").drop("latitude")
    with pytest.raises(ValueError):
        quality.mark_rule_failures(feed)


def test_layer_jobs_reject_empty_dates(spark, data_dir, scratch):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ValueError):
        layers.write_gold_history(feed, f"{scratch}/g", " ")


def test_empty_feed_gives_empty_histories(spark, data_dir, scratch):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.001").where(F.lit(False))
    layers.write_gold_history(feed, f"{scratch}/gold")
    from maltlake.sources import storage

    out = storage.scan_partitioned(spark, f"{scratch}/gold", spark.createDataFrame([], "INGEST_DATE date, n long").schema)
    assert out.count() == 0
    pages = tables.api_pages(spark, f"{data_dir}/sf0.001").where(F.lit(False))
    assert layers.backfill_daily_refresh(spark, pages, f"{scratch}/lake").count() == 0


def test_history_keeps_one_file_for_each_small_folder(spark, data_dir, scratch):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.001").repartition(8)
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10k")  # as if the feed were far larger than one task's share
    try:
        layers.write_silver_history(feed, f"{scratch}/silver")
    finally:
        spark.conf.set(setting, before)
    folders = [str(f.parent) for f in Path(f"{scratch}/silver").rglob("*.parquet")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(set(folders)) > 50 and len(folders) < len(set(folders)) + tasks
