"""Counting operators for the gold layer.

Counts are a grouped ``count(*)``: Spark aggregates each task's rows before the
shuffle, so a hot group (one country holds most rows) costs one partial row
per task, never a skewed reduce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.schema import COUNT_NAME, GOLD_KEYS


def count_by(df: DataFrame, keys: Sequence[str] = GOLD_KEYS, name: str = COUNT_NAME) -> DataFrame:
    """COUNT(*) per key; NULL is a group, repeated rows count each time."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_non_null(df: DataFrame, keys: Sequence[str] = GOLD_KEYS, name: str = COUNT_NAME) -> DataFrame:
    """The same count, leaving out rows with a NULL in any key."""
    return count_by(df.dropna(subset=list(keys)), keys, name)


def order_by_keys(df: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Ascending by the keys (text in byte order)."""
    return df.orderBy(*keys)


def daily_counts(silver_history: DataFrame, keys: Sequence[str] = GOLD_KEYS,
                 day: str = "INGEST_DATE", name: str = COUNT_NAME) -> DataFrame:
    """Gold for every day at once: rows per day and key."""
    return count_by(silver_history, [day, *keys], name)
