"""Merge the small files that repeated appends leave in a partitioned Parquet table.

A plain Parquet table has no transactions, so a journal guards the exchange of
files.  Merged files are first written aside, under ``_compaction`` in the
table's folder, which readers skip.  Once the journal names both the merged files and those
they replace, the merged ones move into the table, and then the old ones move out.  A
run that stops before the journal has changed nothing.  One that stops after it can leave rows
readable twice, never lost, until the next run completes the exchange.

Old files are never deleted: they stay in ``_compaction/<step>/old``, to be expired like other outdated data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from urllib.parse import urlsplit
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.schema import LOCATION_KEYS
from maltlake.sources.storage import path_exists, require_paths

FOLDER = "_compaction"
JOURNAL = "source string, target string, merged boolean"


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file below ``path`` with its folder and size; no file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")))
    return files.withColumn("folder", F.regexp_extract("file", "^(.*)/[^/]*$", 1))


def merge_plan(files: DataFrame, file_bytes: int) -> DataFrame:
    """The files to merge: those of one ``folder`` and ``part`` become one file of about ``file_bytes`` at most."""
    order = Window.partitionBy("folder").orderBy("file")
    part = F.floor((F.sum("bytes").over(order) - 1) / file_bytes)
    together = Window.partitionBy("folder", "part")
    return (files.withColumn("part", part).withColumn("files", F.count(F.lit(1)).over(together))
            .where(F.col("files") > 1).select("folder", "part", "file", "bytes"))


def compact(spark: SparkSession, path: str, keys: Sequence[str] = LOCATION_KEYS, file_bytes: int = 128 << 20,
            step_files: int = 10_000) -> int:
    """Merge the small files of every partition of the table at ``path``; returns how many files were replaced.

    Rows, repeats included, and partition values stay as they are.  A partition
    ends up with one file, or several if it holds more than ``file_bytes``.
    About ``step_files`` files are exchanged at a time, so that a stopped run has kept most of its
    work; the next one first completes what was begun.  Files that are appended meanwhile are left alone.
    """
    require_paths(path=path)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    complete_exchanges(spark, path)
    plan = merge_plan(data_files(spark, path), file_bytes).orderBy("folder", "part").toLocalIterator()
    replaced, schema = 0, None
    for step in _steps(plan, step_files):
        schema = schema or _schema(spark, path, keys)
        _merge(spark, path, schema, keys, step, file_bytes)
        replaced += len(step)
    return replaced


def _steps(plan: Iterator[T.Row], step_files: int) -> Iterator[list[T.Row]]:
    """The planned files in lists of about ``step_files``; files that are merged together stay together."""
    step: list[T.Row] = []
    for row in plan:
        if len(step) >= step_files and (row.folder, row.part) != (step[-1].folder, step[-1].part):
            yield step
            step = []
        step.append(row)
    if step:
        yield step


def _schema(spark: SparkSession, path: str, keys: Sequence[str]) -> T.StructType:
    """Every column of any file, and the partition values as the text that their folders spell."""
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    return T.StructType([T.StructField(f.name, T.StringType()) if f.name in keys else f for f in found])


def _merge(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], step: list[T.Row], file_bytes: int) -> None:
    """Write the merged files of one step aside, note the exchange in a journal and carry it out."""
    aside = f"{path.rstrip('/')}/{FOLDER}/{uuid.uuid4().hex}"
    names = [r.file for r in step]
    rows = spark.read.schema(schema).parquet(path).withColumn("_file", F.col("_metadata.file_path")).where(F.col("_file").isin(names))
    # At most one row per file of the step, so small enough to send to every task.
    parts = F.broadcast(spark.createDataFrame([(r.file, r.folder, r.part) for r in step], "_file string, _folder string, _part long"))
    writers = max(spark.sparkContext.defaultParallelism, sum(r.bytes for r in step) // file_bytes + 1)
    together = rows.join(parts, "_file").repartition(writers, "_folder", "_part").drop("_file", "_folder", "_part")
    together.write.partitionBy(*keys).parquet(f"{aside}/new")
    before, after = rows.count(), spark.read.schema(schema).parquet(f"{aside}/new").count()
    if before != after:
        raise RuntimeError(f"{after} rows were merged instead of {before}; the table at {path} is left as it is")
    new = [r.file for r in data_files(spark, f"{aside}/new").select("file").toLocalIterator()]
    table, merged, old = (urlsplit(_address(spark, p)).path for p in (path, f"{aside}/new", f"{aside}/old"))
    moves = [(f, _beneath(f, merged, table), True) for f in new] + [(f, _beneath(f, table, old), False) for f in names]
    spark.createDataFrame(moves, JOURNAL).coalesce(1).write.json(f"{aside}/journal")
    _exchange(spark, aside)


def complete_exchanges(spark: SparkSession, path: str) -> None:
    """Carry out what the journals of stopped runs still ask for."""
    root = f"{path.rstrip('/')}/{FOLDER}"
    fs, folder = _located(spark, _address(spark, root))
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        aside = f"{root}/{status.getPath().getName()}"
        if path_exists(spark, f"{aside}/journal/_SUCCESS") and not path_exists(spark, f"{aside}/exchanged"):
            _exchange(spark, aside)


def _exchange(spark: SparkSession, aside: str) -> None:
    """Move a journal's merged files into the table, then the files they replace out of it; moves already made are skipped."""
    moves = spark.read.schema(JOURNAL).json(f"{aside}/journal").collect()
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda folder: _make_folder(spark, folder), {m.target.rpartition("/")[0] for m in moves}))
        for merged in (True, False):
            list(pool.map(lambda m: _move(spark, m.source, m.target), [m for m in moves if m.merged == merged]))
    fs, mark = _located(spark, _address(spark, f"{aside}/exchanged"))
    fs.create(mark).close()


def _make_folder(spark: SparkSession, address: str) -> None:
    fs, folder = _located(spark, address)
    fs.mkdirs(folder)


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Move one file into a folder that exists.  Every call to the file system counts here, as a table can have very many files."""
    (fs, old), new = _located(spark, source), _hadoop_path(spark.sparkContext._jvm, target)
    if not fs.exists(old) and fs.exists(new):
        return
    if not fs.rename(old, new):
        raise OSError(f"{source} could not be moved to {target}")


def _beneath(file: str, folder: str, other: str) -> str:
    """The address that ``file`` of ``folder`` gets in the folder ``other`` of the same file system."""
    place = urlsplit(file).path
    if not place.startswith(f"{folder}/"):
        raise ValueError(f"{file} is not in {folder}")
    return f"{file[:-len(place)]}{other}{place[len(folder):]}"


def _address(spark: SparkSession, path: str) -> str:
    """``path`` in full, with its scheme and escapes."""
    given = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return given.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(given).toUri().toString()


@lru_cache(maxsize=1)
def _path_classes(jvm) -> tuple:
    """Hadoop's ``Path`` and Java's ``URI``, looked up once: each part of their names costs a call to the JVM."""
    return jvm.org.apache.hadoop.fs.Path, jvm.java.net.URI


def _hadoop_path(jvm, address: str):
    path, uri = _path_classes(jvm)
    return path(uri(address))


def _located(spark: SparkSession, address: str):
    """The file system and path of an address."""
    path = _hadoop_path(spark.sparkContext._jvm, address)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def with_file_counts(table: DataFrame, keys: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """The rows of a table read from files, with the number of data files in each row's partition as ``FILES``."""
    rows = table.withColumn("_folder", F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1))
    files = (table.select(F.col("_metadata.file_path").alias("file")).distinct()
             .groupBy(F.regexp_extract("file", "^(.*)/[^/]*$", 1).alias("_folder")).agg(F.count(F.lit(1)).cast("int").alias("FILES")))
    return rows.join(files, "_folder").select(*table.columns, "FILES")
