"""Streaming jobs over landed records or raw API responses arriving as files.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarted on the same checkpoint neither loses nor repeats an input row:

* file sinks are exactly-once through their commit log;
* ``foreachBatch`` sinks write each micro-batch to its own ``epoch=N`` folder
  with overwrite, so a replayed batch replaces its own earlier attempt.

Event-time jobs drop nothing they promise to count: a watermark only closes a
day or hour once rows for it can no longer arrive.  Groups still open when a
bounded input is drained are read from the query's state store
(:func:`drained_groups`), so the final result is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from maltlake.operators.clean import clean_records
from maltlake.operators.quality import valid_id
from maltlake.schema import API_PAGES_SCHEMA, BREWERIES, COUNT_NAME, FEED_SCHEMA, GOLD_KEYS
from maltlake.sources import api



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(c: Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the UTC instant watermarks need, independent of the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), c))


def instant_to_ntz(c: Column) -> Column:
    """The inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())


def day_instant(c: Column) -> Column:
    """Midnight UTC starting a DATE, as an instant."""
    return F.timestamp_seconds(F.unix_date(c).cast("bigint") * 86400)


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files as a stream; without ``files_per_batch``, all files that landed since the last batch make the next."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed feed records arriving as Parquet files in ``source`` (oldest files first)."""
    return _file_stream(spark, source, FEED_SCHEMA, files_per_batch)


def read_api_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw API responses arriving as Parquet files in ``source``."""
    return _file_stream(spark, source, API_PAGES_SCHEMA, files_per_batch)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _epoch_writer(path: str, partition_by: Sequence[str] = ()):
    """A foreachBatch function writing each micro-batch to ``path/epoch=N``, replacing a retried batch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path.rstrip('/')}/epoch={epoch_id}")
    return write


def stream_bronze_to_silver(records: DataFrame, silver_path: str, checkpoint: str, *,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Clean records as they arrive and append them to silver partitioned by INGEST_DATE."""
    silver = clean_records(records, BREWERIES, keep=["ingest_date"]).withColumnRenamed("ingest_date", "INGEST_DATE")
    writer = (silver.writeStream.format("parquet").outputMode("append").option("path", silver_path)
              .partitionBy("INGEST_DATE"))
    return _start(writer, checkpoint, available_now, processing_time)


def stream_gold_counts(records: DataFrame, gold_path: str, checkpoint: str, *,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Running counts per type and location; the complete table is republished after every batch.

    The number of groups is bounded by types times locations, so complete
    output stays small however many rows stream in.
    """
    counts = (clean_records(records, BREWERIES).groupBy(*GOLD_KEYS)
              .agg(F.count(F.lit(1)).alias(COUNT_NAME)))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_epoch_writer(gold_path))
    return _start(writer, checkpoint, available_now, processing_time)


def latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The table as published by the newest micro-batch of an epoch-partitioned sink."""
    df = spark.read.parquet(path)
    last = df.agg(F.max("epoch").alias("_e"))
    return df.join(F.broadcast(last), F.col("epoch") == F.col("_e")).drop("epoch", "_e")


def stream_gold_by_day(records: DataFrame, gold_path: str, checkpoint: str, *, lateness_days: int = 7,
                       reland_days: int = 4, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Daily gold counts, each day published once no more of its rows can arrive.

    Rows are at most ``lateness_days`` behind the greatest fetch time seen, and
    a day's pages are re-landed at most ``reland_days`` after it, so a day D
    is complete once the stream has seen days past D + lateness + reland + 1.
    The watermark runs on the snapshot day itself, the grouping key.
    """
    delay = lateness_days + reland_days + 1
    silver = clean_records(records, BREWERIES, keep=["ingest_date"]).withColumn(
        "_day", day_instant(F.col("ingest_date")))
    counts = (silver.withWatermark("_day", f"{delay} days").groupBy("_day", *GOLD_KEYS)
              .agg(F.count(F.lit(1)).alias(COUNT_NAME)))
    out = counts.select(F.to_date(instant_to_ntz(F.col("_day"))).alias("INGEST_DATE"), *GOLD_KEYS, COUNT_NAME)
    writer = (out.writeStream.format("parquet").outputMode("append").option("path", gold_path)
              .partitionBy("INGEST_DATE"))
    return _start(writer, checkpoint, available_now, processing_time)


def stream_hourly_arrivals(records: DataFrame, path: str, checkpoint: str, *, lateness: str = "7 days",
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Rows per clock hour of fetch time, page and id validity, closed by a watermark.

    The grain keeps (ingest_date, page) so that pages per hour are counted
    exactly afterwards, and validity as a key so that each group carries one
    count; :func:`hourly_totals` rolls it up.
    """
    rows = records.withColumn("_fetched", ntz_to_instant(F.col("fetched_at")))
    per_page = (rows.withWatermark("_fetched", lateness)
                .groupBy(F.window("_fetched", "1 hour").alias("_w"), "ingest_date", "page",
                         valid_id().alias("VALID"))
                .agg(F.count(F.lit(1)).alias("ROWS")))
    out = per_page.select(instant_to_ntz(F.col("_w.start")).alias("WINDOW_START"), "ingest_date", "page",
                          "VALID", "ROWS")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", path)
    return _start(writer, checkpoint, available_now, processing_time)


def hourly_totals(per_page: DataFrame) -> DataFrame:
    return per_page.groupBy("WINDOW_START").agg(
        F.sum("ROWS").cast("bigint").alias("ROWS"),
        F.coalesce(F.sum(F.when(F.col("VALID"), F.col("ROWS"))), F.lit(0)).cast("bigint").alias("VALID_ROWS"),
        F.count_distinct("ingest_date", "page").alias("PAGES"))


def stream_first_seen(records: DataFrame, path: str, checkpoint: str, *, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Per valid id: first snapshot day, first fetch time and rows so far.

    Update mode publishes only the ids a batch touched, into that batch's
    epoch folder; :func:`latest_per_key` reads the newest version of each id.
    """
    per_id = (records.where(valid_id()).groupBy(F.col("id").alias("ID"))
              .agg(F.min("ingest_date").alias("FIRST_INGEST_DATE"), F.min("fetched_at").alias("FIRST_FETCHED_AT"),
                   F.count(F.lit(1)).alias("ROWS")))
    writer = per_id.writeStream.outputMode("update").foreachBatch(_epoch_writer(path))
    return _start(writer, checkpoint, available_now, processing_time)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest version of every key in an epoch-partitioned update log."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in (*keys, "epoch")]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def stream_api_pages_to_records(responses: DataFrame, path: str, checkpoint: str, *,
                                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Parse status-200 responses into records as they arrive, one response per page.

    Retries of a page are dropped by day and page number, however late they come; the
    state holds one small row per page, so no late page is lost.
    Each batch writes ``records`` and ``quarantine`` under its own epoch folder.
    """
    ok = responses.where(F.col("status") == 200).dropDuplicates(["ingest_date", "page"])
    base = path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # both outputs must see the same response of a page
        usable, rejected = api.split_bodies(batch)
        api.explode_records(usable).write.mode("overwrite").parquet(f"{base}/records/epoch={epoch_id}")
        (rejected.select("response_id", "ingest_date", "page", "reason").write.mode("overwrite")
         .parquet(f"{base}/quarantine/epoch={epoch_id}"))
        batch.unpersist()

    writer = ok.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


def drained_groups(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """Groups still held in a streaming aggregation's state (key fields, then value fields).

    Used once a bounded input is fully drained, to add the groups whose
    watermark has not closed yet to the finalized output.
    """
    st = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return st.select("key.*", "value.*")


def gold_by_day_result(spark: SparkSession, gold_path: str, checkpoint: str) -> DataFrame:
    """Daily gold of a drained stream: finalized days from the sink plus days still open in state."""
    final = spark.read.parquet(gold_path).select("INGEST_DATE", *GOLD_KEYS, COUNT_NAME)
    open_days = drained_groups(spark, checkpoint).toDF("_day", *GOLD_KEYS, COUNT_NAME)
    open_days = open_days.select(F.to_date(instant_to_ntz(F.col("_day"))).alias("INGEST_DATE"), *GOLD_KEYS,
                                 F.col(COUNT_NAME).cast("bigint").alias(COUNT_NAME))
    return final.select(F.col("INGEST_DATE").cast("date").alias("INGEST_DATE"), *GOLD_KEYS, COUNT_NAME) \
        .unionByName(open_days)


def hourly_arrivals_result(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Hourly totals of a drained stream: closed hours from the sink plus hours still open in state."""
    closed = spark.read.parquet(path).select("WINDOW_START", "ingest_date", "page", "VALID", "ROWS")
    st = drained_groups(spark, checkpoint).toDF("_w", "ingest_date", "page", "VALID", "ROWS")
    open_hours = st.select(instant_to_ntz(F.col("_w.start")).alias("WINDOW_START"), "ingest_date", "page",
                           "VALID", "ROWS")
    return hourly_totals(closed.unionByName(open_hours))


__all__ = [
    "read_feed_stream", "read_api_stream", "stream_bronze_to_silver", "stream_gold_counts", "latest_epoch",
    "stream_gold_by_day", "stream_hourly_arrivals", "hourly_totals", "stream_first_seen", "latest_per_key",
    "stream_api_pages_to_records", "drained_groups", "gold_by_day_result", "hourly_arrivals_result",
]
