"""Late, redone, cut off and missing inputs end in rows or errors, never in silence; all rows are made up."""

import datetime as dt

import pytest

from maltlake import runs
from maltlake.plans import layers
from maltlake.sources import api, storage
from maltlake.streaming import jobs

SCHEMA = "response_id long, ingest_date date, url string, page int, status int, content_type string, fetched_at timestamp_ntz, body string"


def _pages(spark, rows):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, d, "u", p, 200, "json", at + dt.timedelta(minutes=i), b) for i, d, p, b in rows], SCHEMA)


def _day(n):
    return dt.date(2025, 1, n)


def test_late_streamed_page_is_kept(spark, scratch):
    for n, day in enumerate([20, 21, 5]):
        _pages(spark, [(n, _day(day), 1, f'[{{"id":"d{day}"}}]')]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.stream_api_pages_to_records(jobs.read_api_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out/records").collect()) == ["d20", "d21", "d5"]


def test_missing_silver_leaves_gold_alone(spark, data_dir, scratch):
    gold = layers.silver_to_gold(spark, f"{data_dir}/sf0.001/brewery_current.parquet", f"{scratch}/gold").count()
    with pytest.raises(FileNotFoundError):
        layers.silver_to_gold(spark, f"{scratch}/mistyped", f"{scratch}/gold")
    assert spark.read.parquet(f"{scratch}/gold").count() == gold > 0


@pytest.mark.parametrize("body, usable", [
    ('[{"id":"a"}]', True), ('[\n  {"id": "a"}\n]', True), ("[]", True), (" [] ", True), ('[{"id":"a"}] trailing', False),
    ('[{"id":"a"}][{"id":"b"}]', False), ("[{'id':'a'}]", False), ('{"id":"a"}', False), ('[{"id":"a"', False), ("", False), (None, False)])
def test_only_one_whole_array_is_a_body(spark, body, usable):
    good, bad = api.split_bodies(_pages(spark, [(1, _day(1), 1, body)]))
    assert (good.count(), bad.count()) == ((1, 0) if usable else (0, 1))


def test_append_mode_takes_the_existing_silver_once(spark, data_dir, scratch):
    current = spark.read.parquet(f"{data_dir}/sf0.001/brewery_current.parquet")
    pages = _pages(spark, [(1, _day(1), 1, '[{"id":"a"}]'), (2, _day(2), 1, '[{"id":"b"}]')])
    for day in (1, 2):
        layers.daily_refresh(spark, pages, scratch, _day(day), strip=True, append=True, existing_silver=current)
    assert storage.scan_partitioned(spark, f"{scratch}/silver").count() == current.count() + 2


@pytest.mark.parametrize("job", [runs.daily_refresh, runs.bronze_to_silver, runs.bronze_to_silver_strip_append,
                                 runs.daily_refresh_append_mode, runs.silver_stringified_nulls])
def test_empty_date_is_an_error(spark, data_dir, job):
    with pytest.raises(ValueError):
        job(spark, f"{data_dir}/sf0.001", date="")


def test_absent_column_fails_the_validation(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/brewery_feed.parquet").drop("country").write.parquet(f"{scratch}/brewery_feed.parquet")
    with pytest.raises(ValueError, match="country"):
        runs.validate_records_quarantine(spark, scratch)


def test_scanned_arrays_give_one_row_per_record_with_literal_numbers(spark, scratch):
    _pages(spark, [(1, _day(1), 1, '[{"id":"a",\n"latitude":41.50},{"id":"b"}]')]).write.parquet(f"{scratch}/api_pages.parquet")
    assert sorted((r.id, r.latitude) for r in runs.scan_json(spark, scratch).collect()) == [("a", "41.50"), ("b", None)]
