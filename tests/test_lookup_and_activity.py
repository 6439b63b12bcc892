"""Looking up breweries by id, and counting the active ones from stored summaries."""

import datetime as dt
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from maltlake import runs
from maltlake.operators import active
from maltlake.schema import FEED_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from maltlake.sources import lookup, storage, tables


def _rows_read(df):
    """Rows that the scan passes on: those of the row groups that had to be read."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookups_skip_row_groups_without_the_ids(spark, scratch):
    rnd = random.Random(1)
    ids = [str(uuid.UUID(int=rnd.getrandbits(128))) for _ in range(8000)]
    rows = [(i, *"n" * 7, 1.0, 2.0, *"p" * 3, "A", "B", str(n % 8)) for n, i in enumerate(ids)]
    table = spark.createDataFrame(rows, SILVER_SCHEMA)
    lookup.write_searchable(table, f"{scratch}/with")
    plain = table.write.option("parquet.enable.dictionary", "false").partitionBy("COUNTRY", "STATE", "CITY")
    plain.parquet(f"{scratch}/without")
    asked = [ids[5], ids[13], None, ids[5], "unknown"]  # both in the same city
    found = lookup.find_breweries(spark, f"{scratch}/with", asked)
    scanned = lookup.find_breweries(spark, f"{scratch}/without", asked)
    assert sorted(found.collect()) == sorted(scanned.collect()) and found.count() == 2
    assert _rows_read(found) <= 2000 < 8000 == _rows_read(scanned)


def test_lookups_equal_a_plain_filter(spark, data_dir, scratch):
    current = tables.brewery_current(spark, f"{data_dir}/odd")
    lookup.write_searchable(current, f"{scratch}/silver")
    ids = [r.ID for r in current.select("ID").distinct().limit(40).collect()] + [" ", "", None]
    want = current.where(F.col("ID").isin([i for i in ids if i is not None])).withColumns(
        {c: F.when(F.col(c) != "", F.col(c)) for c in ("COUNTRY", "STATE", "CITY")}).select(*SILVER_COLUMNS)
    assert Counter(lookup.find_breweries(spark, f"{scratch}/silver", ids).collect()) == Counter(want.collect())
    assert lookup.find_breweries(spark, f"{scratch}/silver", []).count() == 0
    with pytest.raises(ValueError):
        lookup.find_breweries(spark, "", ids)
    with pytest.raises(FileNotFoundError):
        lookup.find_breweries(spark, f"{scratch}/none", ids)


def test_active_breweries_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    feed = tables.brewery_feed(spark, folder).where("id != ''").select(
        "id", "ingest_date", F.nullif(F.coalesce(F.upper(F.trim("country")), F.lit("UNKNOWN")), F.lit("")).alias("COUNTRY"))
    ranges = active.trailing_ranges(feed)
    exact = feed.join(ranges, F.col("ingest_date").between(F.col("FROM_DATE"), F.col("TO_DATE"))).groupBy(
        "FROM_DATE", "TO_DATE", "COUNTRY").agg(F.count_distinct("id").alias("n"))
    want = {tuple(r)[:3]: r.n for r in exact.collect()}
    got = {tuple(r)[:3]: r.ACTIVE_BREWERIES for r in runs.active_breweries(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - n) <= 0.05 * n + 1 for k, n in want.items())


def test_a_redone_day_changes_only_its_own_summaries(spark, scratch):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]

    def feed(*rows):
        return spark.createDataFrame([(day, None, 1, i, *[None] * 8, country, *[None] * 6) for day, i, country in rows], FEED_SCHEMA)

    active.store_summaries(feed(*[(d, i, " a ") for d in days for i in ("x", "y", "", None)]), scratch)
    ranges = spark.createDataFrame([(days[0], days[2]), (days[1], days[1])], "FROM_DATE date, TO_DATE date")
    count = lambda: sorted((str(r.FROM_DATE), r.COUNTRY, round(r.ACTIVE_BREWERIES)) for r in active.active_breweries(spark, scratch, ranges).collect())
    assert count() == [("2025-01-01", "A", 2), ("2025-01-02", "A", 2)]
    active.store_summaries(feed((days[1], "z", "b")), scratch, days[1])
    assert count() == [("2025-01-01", "A", 2), ("2025-01-01", "B", 1), ("2025-01-02", "B", 1)]
    assert storage.scan_partitioned(spark, scratch, active.SUMMARY).count() == 3
