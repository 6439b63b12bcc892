"""Daily jobs: reruns, resumable backfill, plan shape at the scan."""

import datetime as dt

from pyspark.sql import functions as F

from maltlake import oracles, runs
from maltlake.plans import layers
from maltlake.sources import storage, tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_refresh_rerun_leaves_same_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    pages = tables.api_pages(spark, folder)
    day = runs.latest_usable_day(spark, folder)
    first = _rows(layers.daily_refresh(spark, pages, scratch, day))
    silver1 = _rows(spark.read.parquet(f"{scratch}/silver"))
    second = _rows(layers.daily_refresh(spark, pages, scratch, day))
    assert first == second and first
    assert silver1 == _rows(spark.read.parquet(f"{scratch}/silver"))
    other = day - dt.timedelta(days=1)
    layers.daily_refresh(spark, pages, scratch, other)
    days = {r[0] for r in spark.read.json(f"{scratch}/bronze").select("ingest_date").distinct().collect()}
    assert {str(day), str(other)} <= {str(d) for d in days}


def test_backfill_resumes_and_redoes(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    pages = tables.api_pages(spark, folder)
    days = sorted(r[0] for r in pages.select("ingest_date").distinct().collect())
    layers.backfill_daily_refresh(spark, pages.where(F.col("ingest_date").isin(days[:10])), scratch)
    full = _rows(layers.backfill_daily_refresh(spark, pages, scratch))
    cols, want = oracles.run_reference(oracles.reference_sql()["backfill_daily_refresh"], folder)
    ok, msg = oracles.same_rows(full, want)
    assert ok, msg
    redone = layers.backfill_daily_refresh(spark, pages, scratch, redo=[days[3]])
    assert _rows(redone) == full


def test_upsert_twice_is_stable(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    feed = tables.brewery_feed(spark, folder)
    path = f"{scratch}/silver"
    storage.write_partitioned(tables.brewery_current(spark, folder), path, ["COUNTRY", "STATE", "CITY"])
    day = runs.latest_day(feed)
    once = _rows(layers.upsert_silver(spark, path, feed, day))
    twice = _rows(layers.upsert_silver(spark, path, feed, day))
    assert once == twice


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    feed = tables.brewery_feed(spark, folder)
    from maltlake.operators.clean import clean_records
    plan = clean_records(feed.where(F.col("ingest_date") == F.lit(dt.date(2025, 2, 1))))._jdf \
        .queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(ingest_date,2025-02-01)" in pushed and "Not(EqualTo(id,))" in pushed
    cur = tables.brewery_current(spark, folder)
    from maltlake.operators.aggregate import count_by
    p = count_by(cur)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<BREWERY_TYPE:string,COUNTRY:string,STATE:string,CITY:string>" in p


def test_pair_searches_never_plan_all_pairs(spark, data_dir):
    from maltlake.operators import dedup, geo, graph

    cur = tables.brewery_current(spark, f"{data_dir}/sf0.01")
    for df in (geo.nearby_breweries(cur), dedup.fuzzy_duplicate_names(cur), dedup.duplicate_candidates(cur),
               graph.contact_edges(cur)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
