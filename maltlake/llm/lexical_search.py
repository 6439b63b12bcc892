"""Ranked search by the terms that items share with documents, one term at a time.

The index keeps, per document, the searched terms that it holds and how often.
Every task searches its own documents.  It takes an item's terms from the
rarest to the most frequent and adds what each is worth to the accumulators of
the documents that hold it.  Once all remaining terms together cannot lift a new
document to the k-th best score so far, no accumulator is created any
more; those that exist are still brought up to date exactly.  So each task
finds its true best documents, and Spark merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from maltlake.llm.common import settle, slices
from maltlake.llm.word_hashes import words

#: Pairs of an item and a term that are searched at once; more items are searched block by block.
BLOCK_TERMS = 2_000_000
#: Postings that a task looks at together.
BLOCK_POSTINGS = 1_000_000


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        term, first = words(part.column("text"), letters_only=True)
        item = np.repeat(np.arange(part.num_rows), np.diff(first))
        yield pa.RecordBatch.from_arrays([part.column("item").take(pa.array(item)), pa.array(term.view(np.int64))], ["item", "term"])


def _postings(shared):
    """Per document: its length in terms, and its searched terms with their frequencies."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value[0]
        for part in slices(batches, "text"):
            term, first = words(part.column("text"), letters_only=True)
            doc = np.repeat(np.arange(part.num_rows), np.diff(first))
            at = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
            known = vocabulary[at] == term
            pair, times = np.unique(doc[known] * len(vocabulary) + at[known], return_counts=True)
            offsets = np.searchsorted(pair, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(offsets, pa.array((pair % len(vocabulary)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))], ["id", "length", "terms", "times"])
    return index


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents every term occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        seen = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(total))
        seen[:len(total)] += total
        total = seen
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "docs"])


class Postings:
    """The postings of some documents, by term, with what each adds to a score."""

    def __init__(self, length: np.ndarray, offsets: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 weight: np.ndarray, docs: int, total: int):
        doc = np.repeat(np.arange(len(length)), np.diff(offsets))
        norm = 50 + (50 * length * docs) // max(total, 1)
        times = times.astype(np.int64)
        gain = weight[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * norm[doc]))
        order = np.argsort(terms, kind="stable")
        self.size, self.doc, self.gain = len(length), doc[order], gain[order]
        self.start = np.searchsorted(terms[order], np.arange(len(weight) + 1))
        self.most = np.zeros(len(weight), np.int64)
        held = np.flatnonzero(np.diff(self.start))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.start[held])

    def scores(self, terms: np.ndarray, k: int, least: int) -> np.ndarray:
        """The score of every document that can be among the best ``k``, by terms given rarest first.

        ``least`` is a score that ``k`` documents are already known to reach.  A
        document without an accumulator scores 0.
        """
        score = np.zeros(self.size, np.int64)
        terms = terms[self.most[terms] > 0]
        rest = np.append(np.cumsum(self.most[terms][::-1])[::-1][1:], 0)
        creating = True
        for term, left in zip(terms, rest):
            part = slice(self.start[term], self.start[term + 1])
            doc, gain = self.doc[part], self.gain[part]
            if not creating:
                held = score[doc] > 0
                doc, gain = doc[held], gain[held]
            score[doc] += gain
            if creating:
                reached = np.partition(score, -k)[-k] if self.size >= k else 0
                creating = left >= max(reached, least)
        return score


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        terms, times = batch.column("terms"), batch.column("times")
        bounds = np.append(0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False)))
        flat = terms.flatten().to_numpy(), times.flatten().to_numpy()
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BLOCK_POSTINGS, side="right")) - 1)
            part = slice(bounds[start], bounds[end])
            yield (batch.column("id")[start:end], batch.column("length")[start:end].to_numpy(),
                   bounds[start:end + 1] - bounds[start], flat[0][part], flat[1][part])
            start = end


def _search(shared, weights, docs: int, total: int, k: int):
    """Every item's best ``k`` documents among those of a task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, items, first, item_terms = shared.value
        weight = weights.value
        rarest = [item_terms[a:b][np.lexsort((item_terms[a:b], -weight[item_terms[a:b]]))] for a, b in zip(first[:-1], first[1:])]
        # Per item: scores, whether the id is missing, and ids, best first.
        best = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * len(rarest)
        for ids, length, offsets, terms, times in _blocks(batches):
            postings = Postings(length, offsets, terms, times, weight, docs, total)
            unnamed, ids = np.asarray(ids.is_null()), ids.fill_null(0).to_numpy()
            for i, own in enumerate(rarest):
                least = int(best[i][0][-1]) if len(best[i][0]) == k else 0
                score = postings.scores(own, k, least)
                found = np.flatnonzero(score >= max(least, 1))
                if len(found) > k:
                    found = found[score[found] >= np.partition(score[found], -k)[-k]]
                merged = [np.append(a, b) for a, b in zip(best[i], (score[found], unnamed[found], ids[found]))]
                order = np.lexsort((merged[2], merged[1], -merged[0]))[:k]
                best[i] = tuple(a[order] for a in merged)
        for i, (score, unnamed, ids) in enumerate(best):
            if len(score):
                yield pa.RecordBatch.from_arrays([items.take(pa.array(np.full(len(score), i))), pa.array(ids, mask=unnamed), pa.array(score)],
                                                 ["item", "id", "score"])
    return search


def search(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for every item: ``item_key``, ``rank`` (from 1), ``key``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A term is worth more the fewer documents hold it, and a document gains
    less from every further occurrence and from its own length.  Only scores
    above 0 count; equal scores are ranked by ascending ``key``, a whole
    number, with NULL last.

    Rows of one ``item_key`` (NULL too) form one item with the terms of all of them.
    Repeated documents are ranked each.  NULL and empty texts hold no
    term, so they find nothing and are not found.  Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    item_type, id_type = asked.schema["item"].dataType, docs.schema[key].dataType
    terms = settle(asked.mapInArrow(_item_terms, f"item {item_type.simpleString()}, term long").distinct(), "item_terms")
    blocks = terms.count() // (BLOCK_TERMS // 2) + 1  # dealt by hash, so filled to half on average
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for i in range(blocks):
        part = _search_block(rows, terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i), k, to_arrow_type(item_type))
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_key), "rank", F.col("id").cast(id_type).alias(key), "score")


def _search_block(rows: DataFrame, terms: DataFrame, k: int, item_type: pa.DataType) -> DataFrame:
    """The best documents of every task for the items of one block of terms."""
    spark = rows.sparkSession
    pairs = terms.toArrow()
    item = pairs["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    vocabulary, term = np.unique(pairs["term"].to_numpy().view(np.uint64), return_inverse=True)
    out = f"item {terms.schema['item'].dataType.simpleString()}, id long, score long"
    if not len(vocabulary):
        return spark.createDataFrame([], out)
    number = item.indices.to_numpy()
    first = np.searchsorted(np.sort(number), np.arange(len(item.dictionary) + 1))
    shared = spark.sparkContext.broadcast((vocabulary, item.dictionary.cast(item_type), first, term[np.argsort(number, kind="stable")]))
    index = settle(rows.mapInArrow(_postings(shared), "id long, length long, terms array<int>, times array<int>"), "postings")
    docs, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = index.select("terms").mapInArrow(_document_counts, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    weight = np.zeros(len(vocabulary), np.int64)
    weight[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in held["docs"].to_pylist()]
    weights = spark.sparkContext.broadcast(weight)
    return settle(index.mapInArrow(_search(shared, weights, docs, total, k), out), "best_documents")
