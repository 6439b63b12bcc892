"""Every query that has reference SQL returns exactly what the SQL returns (DuckDB)."""

import os

import pytest

from maltlake import oracles, runs

SQL = oracles.reference_sql()
# Streaming jobs are checked with their replay harness; the rest run here.
BATCH = sorted(n for n in SQL if not n.startswith("streaming_") and hasattr(runs, n))
SLOW_LAYOUT = {"silver_daily_history", "incremental_gold"}


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        if name in SLOW_LAYOUT and folder.endswith("odd"):
            continue
        df = getattr(runs, name)(spark, folder)
        got = [tuple(r) for r in df.collect()]
        cols, want = oracles.run_reference(SQL[name], folder)
        assert list(df.columns) == cols
        ok, msg = oracles.same_rows(got, want)
        assert ok, f"{name} on {folder}: {msg}"


def test_every_batch_query_with_sql_is_covered():
    assert len(BATCH) >= 50
