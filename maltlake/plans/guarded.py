"""The daily refresh behind a completeness check: a day with too few usable pages is held back.

Readers keep the silver and gold of the last good day meanwhile.  Every run
writes its tables into a folder of its own, and one small file appended to
``decisions`` publishes them.  A run that stops before that changes nothing for
readers, and one that starts again leaves no part of the first in sight.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.operators.clean import clean_records
from maltlake.plans import layers
from maltlake.schema import BREWERIES, TableSpec
from maltlake.sources import bronze, storage

DECISIONS = ("INGEST_DATE date, PAGES long, USABLE_PAGES long, PUBLISHED boolean, BREWERIES long, "
             "RUN string, DECIDED_AT timestamp")


class GuardedTables:
    """Silver and gold under ``root``, published day by day if ``least`` of the day's pages are usable.

    Layout: ``bronze`` and ``quarantine`` for every day, ``decisions``, and
    ``runs/<run>/silver/INGEST_DATE=/COUNTRY=/STATE=/CITY=`` and
    ``runs/<run>/gold/INGEST_DATE=`` for published days only.
    """

    def __init__(self, spark: SparkSession, root: str, least: float = 0.95, spec: TableSpec = BREWERIES):
        storage.require_paths(root=root)
        self.spark, self.root, self.least, self.spec = spark, root.rstrip("/"), least, spec

    def refresh(self, api_pages: DataFrame) -> None:
        """Land every day of ``api_pages`` and publish the complete ones.

        Published days are left alone.  Days held back earlier are judged again,
        as late responses may have completed them.
        """
        known = {r.INGEST_DATE: r.PUBLISHED for r in self.decisions().select("INGEST_DATE", "PUBLISHED").collect()}
        days = sorted(r[0] for r in api_pages.select("ingest_date").distinct().collect())
        days = [d for d in days if not known.get(d)]
        if not days:
            return
        new = [d for d in days if d not in known]
        if new:
            self._land(api_pages.where(F.col("ingest_date").isin(new)))
        for day in (d for d in days if d in known):
            self._land(api_pages, day)
        self._publish(api_pages.where(F.col("ingest_date").isin(days)), days)

    def _land(self, api_pages: DataFrame, day: dt.date | None = None) -> None:
        layers.land_responses(api_pages, f"{self.root}/bronze", f"{self.root}/quarantine", day)

    def _publish(self, api_pages: DataFrame, days: list[dt.date]) -> None:
        run = uuid.uuid4().hex[:12]
        landed = bronze.read_bronze(self.spark, f"{self.root}/bronze").where(F.col("ingest_date").isin(days))
        usable = landed.groupBy(F.col("ingest_date").alias("_day")).agg(F.count(F.lit(1)).alias("usable"))
        asked = api_pages.groupBy("ingest_date").agg(F.count_distinct("page").alias("PAGES"))
        judged = asked.join(usable, F.col("ingest_date") == F.col("_day"), "left").select(
            F.col("ingest_date").alias("INGEST_DATE"), "PAGES", F.coalesce("usable", F.lit(0)).alias("USABLE_PAGES"))
        verdicts = judged.withColumn("PUBLISHED", F.col("USABLE_PAGES") / F.col("PAGES") >= F.lit(self.least)).collect()
        complete = [r.INGEST_DATE for r in verdicts if r.PUBLISHED]
        counts = self._write(run, complete) if complete else {}
        now = dt.datetime.now()
        rows = [(*r, counts.get(r.INGEST_DATE, 0) if r.PUBLISHED else None, run, now) for r in verdicts]
        self.spark.createDataFrame(rows, DECISIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/decisions")

    def _write(self, run: str, days: list[dt.date]) -> dict[dt.date, int]:
        """Write silver and gold of ``days``; returns the number of breweries in each day's gold."""
        silver_path, gold_path = f"{self.root}/runs/{run}/silver", f"{self.root}/runs/{run}/gold"
        records = layers.bronze_records(self.spark, f"{self.root}/bronze").where(F.col("ingest_date").isin(days))
        silver = clean_records(records, self.spec, keep=["ingest_date"]).withColumnRenamed("ingest_date", "INGEST_DATE")
        storage.write_partitioned(silver, silver_path, ["INGEST_DATE", *self.spec.partition_keys])
        silver = storage.scan_partitioned(self.spark, silver_path, self._dated(self.spec.silver_schema))
        storage.write_partitioned(layers.gold_history_by_day(silver, self.spec), gold_path, ["INGEST_DATE"])
        gold = storage.scan_partitioned(self.spark, gold_path, self._dated(self._gold_schema))
        return dict(gold.groupBy("INGEST_DATE").agg(F.sum(self.spec.count_name)).collect())

    @staticmethod
    def _dated(schema: T.StructType) -> T.StructType:
        return T.StructType([T.StructField("INGEST_DATE", T.DateType()), *schema.fields])

    @property
    def _gold_schema(self) -> T.StructType:
        return T.StructType([*[T.StructField(k, T.StringType()) for k in self.spec.group_keys], T.StructField(self.spec.count_name, T.LongType())])

    def decisions(self) -> DataFrame:
        """The last decision on every day."""
        path = f"{self.root}/decisions"
        if not storage.path_exists(self.spark, path):
            return self.spark.createDataFrame([], DECISIONS)
        rows = self.spark.read.schema(DECISIONS).parquet(path)
        return rows.groupBy("INGEST_DATE").agg(F.max_by(F.struct(*rows.columns[1:]), "DECIDED_AT").alias("last")).select("INGEST_DATE", "last.*")

    def report(self) -> DataFrame:
        """Per day: its pages, whether it was published, and which day readers saw after it, with the breweries in that gold."""
        served = F.when(F.col("PUBLISHED"), F.struct(F.col("INGEST_DATE").alias("day"), "BREWERIES"))
        last = F.last(served, ignorenulls=True).over(Window.orderBy("INGEST_DATE"))  # one row a day
        return self.decisions().withColumn("served", last).select(
            "INGEST_DATE", "PAGES", "USABLE_PAGES", "PUBLISHED", F.col("served.day").alias("SERVED_DATE"), F.col("served.BREWERIES").alias("BREWERIES"))

    def silver(self) -> DataFrame:
        """Silver of the latest published day."""
        return self._served("silver", self.spec.silver_schema)

    def gold(self) -> DataFrame:
        """Gold of the latest published day."""
        return self._served("gold", self._gold_schema)

    def _served(self, table: str, schema: T.StructType) -> DataFrame:
        last = self.decisions().where("PUBLISHED").orderBy(F.desc("INGEST_DATE")).first()
        if last is None:
            return self.spark.createDataFrame([], schema)
        rows = storage.scan_partitioned(self.spark, f"{self.root}/runs/{last.RUN}/{table}", self._dated(schema))
        return rows.where(F.col("INGEST_DATE") == F.lit(last.INGEST_DATE)).select(*schema.fieldNames())
