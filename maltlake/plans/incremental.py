"""Silver and gold kept up to date day by day, each day's gold from that day's changes.

A day's merge writes silver once, with the change that every row underwent: kept (0),
added (1) or removed (-1).  Rows that are not removed are the silver of that day.  Only the
added and removed ones are counted, and their signed counts are added to the gold of the
day before.  A day is done when its gold is whole.  Each day starts from the
tables of the day before and replaces only its own, so a repeated merge counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.functions.text import blank_to_null
from maltlake.operators.clean import clean_records
from maltlake.plans.layers import as_date
from maltlake.schema import BREWERIES, TableSpec
from maltlake.sources import storage

START = "start"


def merge_changes(silver: DataFrame, day: DataFrame, key: str = "ID") -> DataFrame:
    """The distinct rows of both tables with their ``CHANGE``: a key listed in ``day`` keeps exactly the rows it has there."""
    columns = silver.columns
    both = silver.withColumn("_new", F.lit(False)).unionByName(day.select(*columns).withColumn("_new", F.lit(True)))
    # Equal rows share their key, so the one shuffle that brings a key's rows together serves both steps.
    listed = both.withColumn("_replaced", F.bool_or("_new").over(Window.partitionBy(key)))
    rows = listed.groupBy(*columns).agg(F.bool_or(~F.col("_new")).alias("_old"), *[F.bool_or(c).alias(c) for c in ("_new", "_replaced")])
    change = F.when(~F.col("_old"), 1).when(F.col("_new") | ~F.col("_replaced"), 0).otherwise(-1)
    return rows.select(*columns, change.alias("CHANGE"))


def changed_counts(gold: DataFrame, changes: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """``gold`` with the added rows counted in and the removed ones counted out; groups without rows disappear."""
    signed = changes.where("CHANGE != 0").groupBy(*spec.group_keys).agg(F.sum("CHANGE").alias(spec.count_name))
    counts = gold.unionByName(signed).groupBy(*spec.group_keys).agg(F.sum(spec.count_name).cast("long").alias(spec.count_name))
    return counts.where(F.col(spec.count_name) != 0)


class IncrementalTables:
    """Silver and gold under ``root``, one version a day; the first comes from a ``start`` table without repeated rows.

    A day's silver is about as large as the records landed that day, so keep as
    many days as of those.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = BREWERIES):
        storage.require_paths(root=root)
        self.spark, self.root, self.spec = spark, root.rstrip("/"), spec

    def _path(self, table: str, day: dt.date | str) -> str:
        return f"{self.root}/{table}/{day}"

    def begin(self, start: DataFrame) -> None:
        """Write the tables that the first day is merged into, unless that is done."""
        if self._done(START):
            return
        places = {k: blank_to_null(k) for k in self.spec.partition_keys}
        rows = start.withColumns(places).select(*self.spec.silver_schema.fieldNames()).distinct()
        self._write(rows.withColumn("CHANGE", F.lit(1)), None, START)

    def _done(self, day: dt.date | str) -> bool:
        return storage.path_exists(self.spark, f"{self._path('gold', day)}/_SUCCESS")

    def _write(self, rows: DataFrame, gold: DataFrame | None, day: dt.date | str) -> None:
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy("CHANGE").parquet(self._path("silver", day))
        counts = self.spark.createDataFrame([], self.gold_schema) if gold is None else gold
        changed_counts(counts, self._rows(day), self.spec).write.mode("overwrite").parquet(self._path("gold", day))

    @property
    def gold_schema(self) -> T.StructType:
        return T.StructType([*[T.StructField(k, T.StringType()) for k in self.spec.group_keys], T.StructField(self.spec.count_name, T.LongType())])

    def _rows(self, day: dt.date | str) -> DataFrame:
        schema = T.StructType([*self.spec.silver_schema.fields, T.StructField("CHANGE", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self._path("silver", day))

    def silver(self, day: dt.date | str) -> DataFrame:
        return self._rows(day).where("CHANGE >= 0").drop("CHANGE")

    def gold(self, day: dt.date | str) -> DataFrame:
        return self.spark.read.schema(self.gold_schema).parquet(self._path("gold", day))

    def merge(self, feed: DataFrame, day: dt.date | str, before: dt.date | str) -> None:
        """Merge the records that ``feed`` landed on ``day`` into the tables of the day ``before``."""
        records = clean_records(feed.where(F.col("ingest_date") == F.lit(as_date(day))), self.spec)
        self._write(merge_changes(self.silver(before), records, self.spec.key.upper()), self.gold(before), day)

    def merge_all(self, feed: DataFrame, redo_from: dt.date | str | None = None) -> dt.date | str:
        """Merge every day of ``feed`` not yet done, in order, and those from ``redo_from`` on again; returns the last day."""
        before: dt.date | str = START
        for (day,) in feed.select("ingest_date").distinct().orderBy("ingest_date").collect():
            if not self._done(day) or (redo_from is not None and day >= as_date(redo_from)):
                self.merge(feed, day, before)
            before = day
        return before
