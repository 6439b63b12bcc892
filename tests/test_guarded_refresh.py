"""Incomplete days are held back, and readers see the last good tables until a day is published whole."""

import datetime as dt
import json

import pytest

from maltlake.plans import guarded

PAGES = "response_id long, ingest_date date, url string, page int, status int, content_type string, fetched_at timestamp_ntz, body string"


def _responses(spark, rows):
    """Made-up responses: (day of January, page, ids or None for a server error)."""
    made = []
    for i, (day, page, ids) in enumerate(rows):
        body = "<html>" if ids is None else json.dumps([{"id": x, "name": "Made Up", "country": "X", "state": "Y", "city": "Z"} for x in ids])
        made.append((i, dt.date(2025, 1, day), f"u{page}", page, 503 if ids is None else 200, None, dt.datetime(2025, 1, day, 1, 0, i), body))
    return spark.createDataFrame(made, PAGES)


def _report(tables):
    return [(r.INGEST_DATE.day, r.PAGES, r.USABLE_PAGES, r.PUBLISHED, r.SERVED_DATE and r.SERVED_DATE.day, r.BREWERIES)
            for r in sorted(tables.report().collect())]


def test_the_last_good_day_is_served(spark, scratch, monkeypatch):
    tables = guarded.GuardedTables(spark, scratch, least=0.6)
    rows = [(1, 1, None), (2, 1, ["a", "b", ""]), (2, 2, ["a", None]), (3, 1, ["c"]), (3, 2, None), (4, 1, [])]
    assert tables.silver().count() == tables.gold().count() == 0
    tables.refresh(_responses(spark, rows[:5]))
    first = [(1, 1, 0, False, None, None), (2, 2, 2, True, 2, 3), (3, 2, 1, False, 2, 3)]
    assert _report(tables) == first
    assert sorted(r.ID for r in tables.silver().collect()) == ["a", "a", "b"]
    assert [r.NUMBER_OF_BREWERIES for r in tables.gold().collect()] == [3]

    late = _responses(spark, [*rows[:5], (3, 2, ["d"])])
    with monkeypatch.context() as patch:  # stops with silver written and gold not
        patch.setattr(guarded.layers, "gold_history_by_day", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.refresh(late)
    assert _report(tables) == first and tables.silver().count() == 3
    tables.refresh(late)
    assert _report(tables) == [*first[:2], (3, 2, 2, True, 3, 2)]
    assert sorted(r.ID for r in tables.silver().collect()) == ["c", "d"]

    tables.refresh(_responses(spark, rows[5:]))  # a whole day without records replaces the tables too
    assert _report(tables)[-1] == (4, 1, 1, True, 4, 0)
    assert tables.silver().count() == tables.gold().count() == 0
