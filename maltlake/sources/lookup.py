"""Rows of given breweries from a table that is partitioned by location, not by brewery.

Parquet files can carry a Bloom filter per row group.  It tells for
nearly every row group without the wanted id that it need not be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.schema import BREWERIES, LOCATION_KEYS, TableSpec
from maltlake.sources import storage


def write_searchable(df: DataFrame, path: str, keys: Sequence[str] = LOCATION_KEYS, column: str = "ID", most_ids: int = 1_000_000) -> None:
    """Replace the table at ``path`` by ``df``, with a Bloom filter on ``column`` for up to ``most_ids`` values a row group."""
    storage.require_paths(path=path)
    (storage.rebalanced(df, keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", str(most_ids))
     .option("parquet.bloom.filter.adaptive.enabled", "true").partitionBy(*keys).parquet(path))


def one_of(column: str, values: Iterable[str | None]) -> Column:
    """Whether ``column`` is one of the values, as single comparisons: a longer list would reach the files as a mere range."""
    tests = [F.col(column) == F.lit(v) for v in sorted({v for v in values if v is not None})]
    while len(tests) > 1:  # in pairs, so that the condition stays shallow
        tests = [reduce(lambda a, b: a | b, tests[i:i + 2]) for i in range(0, len(tests), 2)]
    return tests[0] if tests else F.lit(False)


def find_breweries(spark: SparkSession, path: str, ids: Iterable[str | None], spec: TableSpec = BREWERIES) -> DataFrame:
    """The silver rows whose ``ID`` is exactly one of ``ids``, wherever they lie; NULL, repeated and unknown ids add none."""
    return storage.scan_partitioned(spark, path, spec.silver_schema).where(one_of(spec.key.upper(), ids)).select(*spec.silver_schema.fieldNames())
