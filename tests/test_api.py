"""Parsing raw API responses; every body below is made up for the test."""

import json

import pytest

from maltlake.sources import api

SCHEMA = "response_id long, ingest_date date, page int, status int, fetched_at timestamp_ntz, body string"


def _pages(spark, rows):
    import datetime as dt
    t = dt.datetime(2025, 1, 1, 0, 0, 1)
    d = dt.date(2025, 1, 1)
    return spark.createDataFrame([(i, d, p, s, t + dt.timedelta(seconds=sec), b) for i, p, s, sec, b in rows], SCHEMA)


ONE_LINE = '[{"id":"a","latitude":41.5,"longitude":"-1","tags":["x"]},{"id":"b","name":null}]'
PRETTY = json.dumps(json.loads(ONE_LINE), indent=2)


def test_bodies_parse_and_quarantine(spark):
    pages = _pages(spark, [
        (1, 1, 200, 0, ONE_LINE), (2, 2, 200, 0, PRETTY), (3, 3, 200, 0, "[]"),
        (4, 4, 200, 0, '[{"id":"c"'), (5, 5, 200, 0, '{"id":"d"}'), (6, 6, 503, 0, "<html></html>"),
        (7, 7, 200, 0, None),
    ])
    records, quarantine = api.api_pages_to_records(pages)
    got = sorted((r.page, r.id, r.latitude, r.longitude, r.name) for r in records.collect())
    assert got == [(1, "a", "41.5", "-1", None), (1, "b", None, None, None),
                   (2, "a", "41.5", "-1", None), (2, "b", None, None, None)]
    assert sorted(r.response_id for r in quarantine.collect()) == [4, 5, 7]


def test_latest_response_per_page_wins(spark):
    pages = _pages(spark, [
        (1, 1, 200, 0, '[{"id":"old"}]'), (2, 1, 200, 5, '[{"id":"new"}]'), (3, 1, 200, 5, '[{"id":"tie"}]'),
        (4, 1, 429, 9, None),
    ])
    records, _ = api.api_pages_to_records(pages)
    assert [(r.response_id, r.id) for r in records.collect()] == [(3, "tie")]


def test_fetch_json_reads_urls_and_fails_on_bad_body(spark, scratch):
    good = f"{scratch}/page1.json"
    with open(good, "w") as fh:
        fh.write(ONE_LINE)
    reqs = spark.createDataFrame([(f"file://{good}",)], "url string")
    out = api.fetch_json(reqs, partitions=1).collect()
    assert len(out) == 1 and json.loads(out[0].body)[0]["id"] == "a"
    bad = f"{scratch}/page2.json"
    with open(bad, "w") as fh:
        fh.write("<html>not json</html>")
    with pytest.raises(Exception):
        api.fetch_json(spark.createDataFrame([(f"file://{bad}",)], "url string")).collect()
    with pytest.raises(Exception):
        api.fetch_json(spark.createDataFrame([(f"file://{scratch}/missing.json",)], "url string")).collect()


def test_daily_refresh_from_fetched_urls(spark, scratch):
    import datetime as dt

    from maltlake.plans import layers

    # made-up API pages for the test
    pages = [
        [{"id": "a", "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "Town"},
         {"id": "b", "brewery_type": "large", "country": "Freeland", "state": "North", "city": "Town"}],
        [{"id": "c", "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "Town"},
         {"id": "", "brewery_type": "micro", "country": "Freeland", "state": "North", "city": "Town"}],
    ]
    urls = []
    for i, body in enumerate(pages, start=1):
        path = f"{scratch}/page{i}.json"
        with open(path, "w") as fh:
            fh.write(json.dumps(body, indent=1))
        urls.append((f"file://{path}",))
    day = dt.date(2025, 3, 2)
    responses = api.fetch_responses(spark.createDataFrame(urls, "url string"), day, partitions=2)
    gold = layers.daily_refresh(spark, responses, f"{scratch}/lake", day)
    assert sorted(map(tuple, gold.collect())) == [("LARGE", "FREELAND", "NORTH", "TOWN", 1),
                                                  ("MICRO", "FREELAND", "NORTH", "TOWN", 2)]
    landed = spark.read.json(f"{scratch}/lake/bronze")
    assert sorted(r.page for r in landed.collect()) == [1, 2]


def test_numbers_keep_their_literal_text(spark):
    body = r'''[{"id": "a 1, \"2.50\", 3", "latitude": 41.50, "longitude":-97.46818222000001234567 , "phone": 1E5, "name": {"x": [1.0, "2"]}},
               {"id": 7, "city": null, "page": 0.10}]'''
    bodies = spark.createDataFrame([(1, body), (2, "[1.2.3]"), (3, "[{1:2}]"), (4, "[{}] 5"), (5, "[{}],5"), (6, "[01]")], "response_id long, body string")
    got = {r["id"]: r for r in api.explode_records(bodies).collect()}
    first = got['a 1, "2.50", 3']
    assert (first["latitude"], first["longitude"], first["phone"]) == ("41.50", "-97.46818222000001234567", "1E5")
    assert first["name"] == '{"x":[1.0,"2"]}'
    assert set(got) == {first["id"], "7"} and got["7"]["city"] is None
