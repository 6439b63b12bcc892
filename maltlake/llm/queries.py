"""The corpus operators applied to a folder of tables, each as ``fn(spark, tables_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.llm import (decontaminate, exact_dedup, language, lexical_search, mixing, near_dedup, repeats, token_counts,
                          toxicity, vector_search)
from maltlake.llm.common import settle, table
from maltlake.sources.storage import work_dir


def exact_duplicates(spark: SparkSession, tables_dir: str, index_table: str | None = None) -> DataFrame:
    """For every document, which document of its exact text stays; the index starts empty unless named."""
    index = index_table or f"digests_{uuid.uuid4().hex[:12]}"
    return exact_dedup.deduplicate(table(spark, tables_dir, "documents"), index)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 5, 2, 1 takes.

    Documents labelled as good are twice as likely to be taken early.
    """
    docs = table(spark, tables_dir, "documents")
    sized = settle(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.mix(with_quality(spark, tables_dir, sized), F.col("size"), weight=F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def with_quality(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    good = table(spark, tables_dir, "labels").where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    return docs.join(good, F.col("doc_id") == F.col("_good"), "left").withColumn(
        "quality", F.when(F.col("_good").isNotNull(), 2.0).otherwise(1.0)).drop("_good")


def token_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, cache: str | None = None,
                 limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``; the cache starts empty unless named."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        spec = file.read()
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), spec, cache or work_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, at 80 % of common four-word shingles."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), size=4, percent=80)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; one in five is held out of the training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    # Labels grow with the documents, so they are merged with them at every size and never broadcast.
    known = docs.where(~_held_out(5, 0)).join(table(spark, tables_dir, "labels").select("doc_id", "toxic").hint("merge"), "doc_id")
    scored = toxicity.fit(known).score(docs)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and its passages; one document in three is held out of the training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.fit(docs.where(~_held_out(3, 1))))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score", "spans")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold half of a benchmark item or more, each with the item."""
    return decontaminate.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_for_items(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` documents that match the words of every benchmark item best."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k)


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every twentieth vector, among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vector_search.build_graphs(vectors, most=k), vectors.where("vec_id % 20 = 0"), k)
