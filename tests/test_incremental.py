"""Gold from each day's changes equals a recount of silver, after every day and after a stop."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from maltlake.operators.aggregate import count_by
from maltlake.operators.clean import clean_records
from maltlake.plans import incremental
from maltlake.schema import LOCATION_KEYS
from maltlake.sources import tables


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_gold_equals_a_recount_after_every_day(spark, data_dir, scratch, monkeypatch):
    feed = tables.brewery_feed(spark, f"{data_dir}/odd")
    days = sorted(r[0] for r in feed.select("ingest_date").distinct().collect())[:5]
    feed = feed.where(F.col("ingest_date").isin(days))
    current = tables.brewery_current(spark, f"{data_dir}/odd")
    kept = incremental.IncrementalTables(spark, scratch)
    kept.begin(current)

    merge = incremental.changed_counts
    monkeypatch.setattr(incremental, "changed_counts", lambda gold, changes, spec: 1 / 0 if len(calls) == 3 else calls.append(1) or merge(gold, changes, spec))
    calls = []
    with pytest.raises(ZeroDivisionError):  # stops on the fourth day, with its silver written and its gold not
        kept.merge_all(feed)
    monkeypatch.undo()
    assert [kept._done(d) for d in days] == [True] * 3 + [False] * 2
    assert kept.merge_all(feed) == days[-1]

    silver = {}
    for row in current.withColumns({k: F.when(F.col(k) != "", F.col(k)) for k in LOCATION_KEYS}).collect():
        silver.setdefault(row.ID, set()).add(tuple(row))
    for day in days:
        listed = {}
        for row in clean_records(feed.where(F.col("ingest_date") == F.lit(day))).collect():
            listed.setdefault(row.ID, set()).add(tuple(row))
        silver |= listed
        assert _rows(kept.silver(day)) == Counter(r for rows in silver.values() for r in rows)
        assert _rows(kept.gold(day)) == _rows(count_by(kept.silver(day)))
    before = _rows(kept.silver(days[-1])), _rows(kept.gold(days[-1]))
    kept.merge_all(feed, redo_from=days[-1])
    assert (_rows(kept.silver(days[-1])), _rows(kept.gold(days[-1]))) == before


def test_only_changed_rows_are_counted(spark):
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", None)], "ID string, X int")
    day = spark.createDataFrame([("a", 2), ("a", 2), ("a", 9), ("c", None), ("d", 4)], "ID string, X int")
    got = {(r.ID, r.X): r.CHANGE for r in incremental.merge_changes(old, day).collect()}
    assert got == {("a", 1): -1, ("a", 2): 0, ("a", 9): 1, ("b", 3): 0, ("c", None): 0, ("d", 4): 1}


def test_a_merge_shuffles_the_tables_once(spark):
    old = spark.range(100).selectExpr("cast(id AS string) AS ID", "id AS X")
    plan = incremental.merge_changes(old, old.where("X > 50"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastExchange" not in plan
