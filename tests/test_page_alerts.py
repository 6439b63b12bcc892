"""Alerts on pages without a usable response, over made-up responses that arrive in several batches."""

import datetime as dt

from maltlake.schema import API_PAGES_SCHEMA
from maltlake.streaming import alerts, jobs

DAY, START = dt.date(2025, 1, 5), dt.datetime(2025, 1, 5)


def _land(spark, folder, responses):
    """(minute, page, status, body) each, as one file."""
    first = int(responses[0][0] * 100)
    rows = [(first + i, DAY, "u", page, status, None, START + dt.timedelta(minutes=minute), body)
            for i, (minute, page, status, body) in enumerate(responses)]
    spark.createDataFrame(rows, API_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, root):
    alerts.stream_page_alerts(jobs.read_api_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/ck").awaitTermination()
    return sorted((r.PAGE, (r.FAILED_AT - START).seconds // 60, r.ATTEMPTS, r.LAST_STATUS) for r in spark.read.parquet(f"{root}/out").collect())


def test_alerts_come_when_retries_end_and_survive_a_restart(spark, scratch):
    _land(spark, f"{scratch}/in", [(0, 1, 503, None), (0, 2, 503, None), (1, 3, 200, "[]"), (2, 4, 200, "[1"), (5, 1, 429, None), (6, 3, 503, None)])
    _land(spark, f"{scratch}/in", [(7, 2, 200, "[{}]"), (15, 1, 200, "{}"), (15.5, 1, 200, "[]"), (16, 5, 503, None)])
    assert _run(spark, scratch) == []  # page 1 ended at minute 15, but its responses may be a minute late
    _land(spark, f"{scratch}/in", [(17.5, 4, 503, None), (20, 6, 200, "[]")])
    assert _run(spark, scratch) == [(1, 0, 3, 200), (4, 2, 1, 200)]
    _land(spark, f"{scratch}/in", [(40, 1, 503, None), (41, 7, 503, None)])
    raised = _run(spark, scratch)
    assert raised == [(1, 0, 3, 200), (4, 2, 1, 200), (5, 16, 1, 503)]  # page 1 is not reported again
    final = alerts.page_alerts_result(spark, f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r.PAGE for r in final.collect()) == [1, 4, 5, 7]
