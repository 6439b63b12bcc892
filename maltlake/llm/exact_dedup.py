"""Exact deduplication against a persistent index of content digests.

The index is a table bucketed and sorted by digest.  A batch of documents is
reduced to one row per digest first, so a text with millions of copies is one
row from then on; a sort-merge anti-join against the index finds the digests
that are new, and those are appended.  The index side of the join is never
shuffled.  Only digests and ids move between tasks, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.llm.common import ascii_lower, settle


def _index(spark: SparkSession, name: str, like: DataFrame, buckets: int) -> DataFrame:
    if not spark.catalog.tableExists(name):
        _append(like.limit(0), name, buckets)
    return spark.table(name)


def _append(rows: DataFrame, name: str, buckets: int) -> None:
    """One file per bucket: the rows are dealt out by the table's own bucketing first."""
    (rows.repartition(buckets, "digest").write.format("parquet").mode("append")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(name))


def deduplicate(docs: DataFrame, index_table: str, key: str = "doc_id", text: str = "text",
                buckets: int | None = None) -> DataFrame:
    """Decide for every row of ``docs`` whether its text stays, and record new texts in the index.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty.  Of equal texts in one batch the row with the largest ``key`` stays
    (a NULL key is the smallest); a text already in the index keeps its earlier
    row.  Running a batch again gives the same answer, as its own rows
    are then found in the index.  Rows that repeat the staying key and text
    all point at it; ``copy`` numbers them, and only the first is kept.

    Returns ``key``, ``keep_id``, ``group_size`` (rows of the batch with that
    text), ``kept`` and ``text_sha256``, one row per row of ``docs``.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = settle(docs.select(F.col(key).alias("id"), F.unhex(F.sha2(ascii_lower(F.col(text)), 256)).alias("digest"))
                  .groupBy("digest", "id").agg(F.count(F.lit(1)).alias("rows")), "digests")
    groups = rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("rows").alias("group_size"))
    first = groups.select("digest", "keep_id")
    index = _index(spark, index_table, first, buckets)
    _append(first.join(index.hint("merge"), "digest", "left_anti"), index_table, buckets)
    spark.catalog.refreshTable(index_table)
    stays = spark.table(index_table).hint("merge").join(groups.select("digest", "group_size"), "digest")
    # Two runs that append a digest at once leave two rows for it, which are read as one.
    stays = stays.groupBy("digest", "group_size").agg(F.max("keep_id").alias("keep_id"))
    return _decisions(rows, settle(stays, "stays"), key)


def _decisions(rows: DataFrame, stays: DataFrame, key: str) -> DataFrame:
    """Back to one row per document; both sides are shuffled, so a hot digest can be split."""
    every = rows.join(stays, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return every.select(
        F.col("id").alias(key), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "copy")
