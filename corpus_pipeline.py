"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes what the stage before it kept, written as Parquet and read
again, so that a failed run loses one stage at most.  Documents may have any
further columns, whatever their names: stages carry them along unread.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.llm import decontaminate, exact_dedup, language, mixing, near_dedup
from maltlake.llm.common import ascii_lower, settle, table
from maltlake.llm.queries import with_quality


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; the others hold no letter.

    If no text is labelled, there is no language to know, and every text with a letter stays.
    """
    rows = _numbered(docs)
    model = language.fit(rows, "_row")
    if not model.languages:
        return docs.where(F.rlike("text", F.lit("\\p{L}")))
    found = language.identify(rows, model, "_row").where(F.col("lang_pred") != language.UNKNOWN)
    return _with(rows, found.select("_row"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    decided = exact_dedup.deduplicate(docs, f"digests_{uuid.uuid4().hex[:12]}")
    own = settle(decided.where(F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") <= 2)), "kept_copies")
    kept = own.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept"))
    rows = _numbered(docs).withColumn("_digest", F.sha2(ascii_lower(F.col("text")), 256))
    found = rows.join(kept, (F.col("_digest") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    if not own.where("copy = 2").isEmpty():  # rows that repeat both the id and the text
        found = found.dropDuplicates(["_digest"])
    return found.select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with 80 % of common five-word shingles: the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_dedup.near_duplicates(rows, "_row").select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("first"))
    return _with(rows, first.select("first._row"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(_numbered(docs), table(spark, sf_dir, "benchmark"), key="_row").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is read, with ``epoch`` counting from 1 (in place of a column of that name)."""
    mixed = mixing.mix(with_quality(spark, sf_dir, _numbered(docs)), mixing.word_count(F.col("text")), "_row", weight=F.col("quality"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "epoch"]
    return mixed.where("times > 0").select(*own, F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch"))


def _numbered(docs: DataFrame) -> DataFrame:
    """What the stages read of every document, the document itself as ``doc``, and ``_row``, a number from id and text.

    Ids may be missing or repeated, and rows are read several times.  Within
    ``doc``, no column of the documents can clash with one that a stage adds.
    """
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", "text", "lang", "source", F.xxhash64("doc_id", "text").alias("_row"))


def _with(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered documents whose number is in ``kept``."""
    return rows.join(kept.distinct(), "_row", "left_semi").select("doc.*")


STAGES = [
    ("languages", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
