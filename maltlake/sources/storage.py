"""Parquet storage for silver and gold.

Silver is partitioned by location.  Before a partitioned write the rows are
rebalanced on the partition keys: adaptive execution then splits a hot
partition (one city may hold a tenth of all rows) over several tasks and files,
while a small partition lands in one file instead of one file per task (or in a
few, if it shares a shuffle partition with a hot one).  A write with many small folders costs time per file, not per byte, so
small inputs are kept on all cores instead of being merged into one writer task
(:func:`spread_writers`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_paths(**paths: str | None) -> None:
    """Reject empty path arguments before any I/O."""
    for name, value in paths.items():
        if value is None or not str(value).strip():
            raise ValueError(f"{name} must be a non-empty path")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the session's shared checkpoint folder.

    The folder is ``spark.checkpoint.dir`` (shared storage on a cluster); it is
    never a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/maltlake/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)


def rebalanced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` rebalanced on ``keys`` for a partitioned write (see the module notes)."""
    return df.hint("rebalance", *keys) if keys else df


def in_key_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt to tasks in the order of ``keys``, for a write with very many folders.

    Each task then writes neighbouring folders: it makes their parent folders once, which are moved into
    the table as a whole.  A folder gets one file, and a large one a file for each task that its rows fill.
    """
    return df.repartitionByRange(*keys, F.xxhash64(*df.columns))


@contextmanager
def spread_writers(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution keep small writer tasks for the writes run inside."""
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4k")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned by ``keys``."""
    require_paths(path=path)
    writer = rebalanced(df, keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
    with spread_writers(df.sparkSession):
        writer.partitionBy(*keys).parquet(path)


def append_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Add files under the partition layout; no existing file is deleted."""
    require_paths(path=path)
    with spread_writers(df.sparkSession):
        rebalanced(df, keys).write.mode("append").partitionBy(*keys).parquet(path)


def replace_partitions(df: DataFrame, path: str, keys: Sequence[str], *, ordered: bool = False) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    A new table has none to replace, so its folders are not exchanged one by one.  ``ordered`` suits many
    small folders (:func:`in_key_order`).
    """
    require_paths(path=path)
    rows = in_key_order(df, keys) if ordered else rebalanced(df, keys)
    mode = "dynamic" if path_exists(df.sparkSession, path) else "static"
    with spread_writers(df.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*keys).parquet(path)


def replace_day(df: DataFrame, root: str, day, day_col: str = "INGEST_DATE",
                keys: Sequence[str] = ()) -> None:
    """Replace exactly one day's folder ``root/<day_col>=<day>`` with ``df`` (rows of that day).

    The day folder is overwritten as a whole, so partitions of that day that no
    longer occur (a city gone from the snapshot) disappear, and an empty
    ``df`` empties the day.  Other days are untouched.
    """
    require_paths(root=root)
    out = df.drop(day_col) if day_col in df.columns else df
    target = f"{root.rstrip('/')}/{day_col}={day}"
    writer = rebalanced(out, keys).write.mode("overwrite")
    if keys:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*keys)
    with spread_writers(df.sparkSession):
        writer.parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def scan_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet tree; ``key=value`` folders come back as columns.

    With a schema, partition values keep their text ('007' and '7' stay distinct)
    and an empty table reads as zero rows.  A missing path is an error: it may
    be mistyped.  Stray non-Parquet files are ignored.
    """
    require_paths(path=path)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def location_filter(country: str | None, state: str | None = None, city: str | None = None,
                    keys: Sequence[str] = ("COUNTRY", "STATE", "CITY")) -> Column:
    """Equality on the given location values; a NULL value matches nothing."""
    cond = F.col(keys[0]) == F.lit(country)
    if state is not None:
        cond = cond & (F.col(keys[1]) == F.lit(state))
    if city is not None:
        cond = cond & (F.col(keys[2]) == F.lit(city))
    return cond


def scan_location(spark: SparkSession, path: str, schema: T.StructType | None,
                  country: str | None, state: str | None = None, city: str | None = None) -> DataFrame:
    """Read one country, state or city; the filter prunes partition folders."""
    return scan_partitioned(spark, path, schema).where(location_filter(country, state, city))


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned Parquet folder."""
    require_paths(path=path)
    df.write.mode("overwrite").parquet(path)


def write_single_file(df: DataFrame, path: str, order_by: Iterable[str] = ()) -> None:
    """Overwrite ``path`` with exactly one data file, rows in ``order_by`` order.

    Meant for an already aggregated result; the distributed aggregate runs first
    and only its output is gathered into one task.
    """
    require_paths(path=path)
    keys = list(order_by)
    out = df.repartition(1)
    if keys:
        out = out.sortWithinPartitions(*keys)
    out.write.mode("overwrite").parquet(path)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """UNION ALL aligned by column name; columns missing on one side are NULL."""
    if not dfs:
        raise ValueError("union_by_name needs at least one DataFrame")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
