"""Token counts of texts, kept in a cache keyed by content and tokenizer.

A cache row holds the digest of a text, the digest of the tokenizer's file and
the count.  A run looks its digests up, encodes one document of each digest
that is missing, and appends those counts.  A changed tokenizer file has
another digest, so old counts are never mistaken for its own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.llm.common import settle, slices
from maltlake.sources.storage import path_exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
#: Places where a byte-level BPE always starts a new piece: a single space or line end between two words.
BETWEEN_WORDS = re.compile(r"(?<=[\w.,;:!?|])(?=[ \n]\w)")
#: Counts of pieces that a task remembers at most; beyond it starts afresh.
REMEMBERED = 1_500_000
#: Characters of the longest piece that is remembered.
LONGEST = 64


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without added special tokens.

    ``spec`` is the content of a ``tokenizers`` JSON file or a
    ``sentencepiece`` model.  Byte-level BPE merges never cross the borders of
    its pieces, so for such a tokenizer the count of a text is the sum over
    its pieces and repeated pieces are encoded once.  Texts that contain an
    added token's string go to the library whole, as do all texts of other
    tokenizers.
    """

    def __init__(self, spec: bytes):
        self.seen: dict[str, int] = {}
        self.special: re.Pattern | None = None
        if spec[:1] != b"{":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=spec)
            self.encode = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            self.by_piece = False
            return
        from tokenizers import Tokenizer

        model, about = Tokenizer.from_str(spec.decode()), json.loads(spec)
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        cut = about.get("pre_tokenizer") or {}
        self.by_piece = (about["model"]["type"] == "BPE" and about.get("normalizer") is None
                         and cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space")
                         and cut.get("use_regex", True))
        if added := [re.escape(x["content"]) for x in about.get("added_tokens", [])]:
            self.special = re.compile("|".join(added))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_piece:
            return self.encode(texts)
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        split = [[x] if self.special and self.special.search(x) else BETWEEN_WORDS.split(x) for x in texts]
        new = list({x for pieces in split for x in pieces}.difference(self.seen))
        self.seen.update(zip(new, self.encode(new), strict=True))
        counts = [sum(map(self.seen.__getitem__, pieces)) for pieces in split]
        for piece in new:  # text without spaces is one piece, of any length, and hardly ever comes again
            if len(piece) > LONGEST:
                del self.seen[piece]
        return counts


@lru_cache(maxsize=2)
def _counter(spec: bytes) -> TokenCounter:
    return TokenCounter(spec)


def _count_batches(spec):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for part in slices(batches, "text"):
            n = counter.count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(n, pa.int64())], ["digest", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer: bytes, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts of every row of ``docs``, through the cache folder ``cache``.

    ``tokenizer`` is the content of the tokenizer's file.  NULL text counts
    as empty, which has no tokens.  Rows that repeat a text or a whole row
    get the same count; a NULL key is an id like any other.  Two runs that
    append the same digest at once leave repeated cache rows, which are read as one.

    Returns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer).hexdigest()
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("id"), whole.alias("text"))
    rows = settle(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                               F.unhex(F.sha2("text", 256)).alias("digest")), "text_digests")
    wanted = rows.groupBy("digest").agg(F.min("id").alias("id"))
    if path_exists(spark, cache):
        wanted = wanted.join(read_cache(spark, cache, version), "digest", "left_anti")
    wanted = settle(wanted, "missing_digests")
    spec = spark.sparkContext.broadcast(tokenizer)
    encoded = _texts_of(texts, wanted).mapInArrow(_count_batches(spec), "digest binary, n_tokens long")
    encoded.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    counts = read_cache(spark, cache, version)
    return rows.join(counts, "digest").select(F.col("id").alias(key), "n_bytes", "n_tokens")


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text for each wanted digest, found by id; a repeated id is told apart by its digest."""
    found = texts.join(wanted.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")))
    return found.where(F.unhex(F.sha2("text", 256)) == F.col("digest")).select("digest", "text")


def read_cache(spark, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens) stored for one tokenizer version."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
