"""Alerts on API pages that still have no usable response once their retries are used up.

A page's retries end a fixed time after its first unusable response.  Each page keeps a
small state with a timer on event time, which goes off as soon as the
stream's watermark has passed that end; the alert does not wait for other
pages or for the stream to stop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from maltlake.sources import api
from maltlake.streaming.jobs import _start, drained_groups, instant_to_ntz, ntz_to_instant

ALERT = "INGEST_DATE date, PAGE int, FAILED_AT timestamp_ntz, ATTEMPTS long, LAST_STATUS int"
#: Times are whole microseconds.  ``failed`` is 0 until a response fails; ``settled`` pages raise no alert (any more).
STATE = "failed long, attempts long, latest long, latest_id long, status int, settled boolean"


def _follow(retry_micros: int):
    """Take in a page's new responses in order of time; an alert is one row, given when the timer has gone off."""
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        failed, attempts, latest, latest_id, status, settled = state.get if state.exists else (0, 0, 0, 0, 0, False)
        rows = pd.concat(batches).sort_values(["at", "response_id"]) if not state.hasTimedOut else pd.DataFrame()
        for r in rows.itertuples():
            if settled or (failed and r.at > failed + retry_micros):
                break  # later responses change nothing
            attempts, settled, failed = attempts + 1, bool(r.usable), min(failed or int(r.at), int(r.at))
            if (r.at, r.response_id) > (latest, latest_id):
                latest, latest_id, status = int(r.at), int(r.response_id), int(r.status)
        due = (failed + retry_micros) // 1000 + 1
        over = not settled and (state.hasTimedOut or due <= state.getCurrentWatermarkMs())
        state.update((failed, attempts, latest, latest_id, status, settled or over))
        if over:
            yield pd.DataFrame([(*key, failed, attempts, status)], columns=["day", "page", "failed", "attempts", "status"])
        elif not settled:
            state.setTimeoutTimestamp(due)
    return follow


def _alerts(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("day").alias("INGEST_DATE"), F.col("page").alias("PAGE"),
                        instant_to_ntz(F.timestamp_micros("failed")).alias("FAILED_AT"), F.col("attempts").alias("ATTEMPTS"),
                        F.col("status").alias("LAST_STATUS"))


def stream_page_alerts(responses: DataFrame, path: str, checkpoint: str, *, retry_minutes: int = 15, lateness: str = "1 minute",
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write an alert for every page without a usable response up to ``retry_minutes`` after its first unusable one.

    A response is usable when its status is 200 and its body is one JSON array.
    Responses must arrive in order of ``fetched_at``, up to ``lateness``; later ones are
    ignored.  A usable response after the end of the retries withdraws nothing, and no page
    raises a second alert, since a small state row stays for every page.
    """
    usable = F.coalesce((F.col("status") == 200) & api.is_json_array(), F.lit(False))
    rows = responses.select(F.col("ingest_date").alias("day"), "page", "response_id", "status", usable.alias("usable"),
                            ntz_to_instant(F.col("fetched_at")).alias("fetched"))
    timed = rows.withWatermark("fetched", lateness).withColumn("at", F.unix_micros("fetched"))
    found = timed.groupBy("day", "page").applyInPandasWithState(
        _follow(retry_minutes * 60_000_000), "day date, page int, failed long, attempts long, status int", STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return _start(_alerts(found).writeStream.format("parquet").outputMode("append").option("path", path), checkpoint, available_now,
                  processing_time)


def page_alerts_result(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """All alerts of a stream that has ended: those raised, and the pages whose timers no later response could set off."""
    raised = spark.read.schema(ALERT).parquet(path)
    waiting = drained_groups(spark, checkpoint).where("not groupState.settled").select("day", "page", "groupState.*")
    return raised.unionByName(_alerts(waiting))
