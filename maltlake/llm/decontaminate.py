"""Find documents that hold benchmark items, reordered passages included.

Greedy string tiling (Wise, 1993): an item's words are covered with
the longest matches that occur in the document, longest first, no word twice.
The share of the item that ends up covered tells a leak, in whatever order
its passages appear.

Shared five-word seeds find the documents and items to compare.  Items are
dealt into blocks of bounded size; each block is sent to all tasks and every document is
looked at once per block, so texts never move however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from maltlake.llm.common import settle, slices
from maltlake.llm.word_hashes import shingles, words

SEED = 5
#: Bytes of item texts in a block, the only data that is broadcast.
BLOCK_BYTES = 16 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))  # shifts a run's hash back to the start


class Rolling:
    """Karp-Rabin hashes of all runs of free tokens, of any size, modulo 2 ** 64."""

    def __init__(self, tokens: np.ndarray):
        self.free = np.ones(len(tokens), bool)
        power, self.back = (np.cumprod(np.append(np.uint64(1), np.full(len(tokens), x))) for x in (_BASE, _INVERSE))
        self.total = np.append(np.uint64(0), np.cumsum(tokens * power[:-1]))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of ``size`` free tokens start, and their hashes."""
        taken = np.append(0, np.cumsum(~self.free))
        at = np.flatnonzero(taken[size:] == taken[:len(taken) - size])
        return at, (self.total[at + size] - self.total[at]) * self.back[at]


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED, longest: int | None = None) -> list[tuple[int, int, int]]:
    """Greedy tiling of ``item`` by ``text``: (start in item, start in text, tokens), longest first.

    If a match has some size, parts of it match at every smaller one.  So the
    longest size that matches is found by halving, and sizes without a match are never tried in turn.
    Of equally long matches the first in the item goes first, to the first free place in the text.
    No match is longer than ``longest``, if that is known.
    """
    item, text = np.asarray(item, np.uint64), np.asarray(text, np.uint64)
    ours, theirs, found = Rolling(item), Rolling(text), []
    most = min(len(item), len(text), longest or len(item))
    while most >= least:
        low, size = least - 1, most
        while low < most:
            if np.isin(ours.runs(size)[1], theirs.runs(size)[1]).any():
                low = size
            else:
                most = size - 1
            size = (low + most + 1) // 2
        if most < least:
            break
        places: dict[int, list[int]] = {}
        (starts, values), (others, hashes) = ours.runs(most), theirs.runs(most)
        wanted = np.isin(hashes, values)
        for at, value in zip(others[wanted][::-1].tolist(), hashes[wanted][::-1].tolist()):
            places.setdefault(value, []).append(at)
        wanted = np.isin(values, hashes)
        for at, value in zip(starts[wanted].tolist(), values[wanted].tolist()):
            rest = places[value]
            while rest and ours.free[at:at + most].all():
                other = rest.pop()  # a place that is taken now stays taken
                if theirs.free[other:other + most].all() and (item[at:at + most] == text[other:other + most]).all():
                    ours.free[at:at + most] = theirs.free[other:other + most] = False
                    found.append((at, other, most))
        most -= 1
    return found


class Items:
    """A block of items, prepared for looking up seeds."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.word, self.first = words(pa.array(texts, pa.string()), letters_only=True)
        seed, offsets = shingles(self.word, self.first, SEED)
        item = np.repeat(np.arange(len(ids)), np.diff(offsets))
        whole = np.diff(self.first)[item] >= SEED
        order = np.argsort(seed[whole], kind="stable")
        self.seed, self.item = seed[whole][order], item[whole][order]
        self.place = (np.arange(len(seed)) - offsets[item])[whole][order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.seed >> np.uint64(44)).astype(np.int64)] = True

    def tokens(self, i: int) -> np.ndarray:
        return self.word[self.first[i]:self.first[i + 1]]

    def compare(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, coverage, tiles, longest tile) of pairs that reach ``coverage``."""
        word, first = words(texts, letters_only=True)
        seed, offsets = shingles(word, first, SEED)
        hit = np.flatnonzero(self.maybe[(seed >> np.uint64(44)).astype(np.int64)])
        lo, hi = (np.searchsorted(self.seed, seed[hit], side) for side in ("left", "right"))
        hit, lo, n = hit[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
        if not len(hit):
            return
        text = np.searchsorted(offsets, hit, side="right") - 1
        match = np.repeat(np.arange(len(hit)), n)
        entry = lo[match] + np.arange(len(match)) - (np.cumsum(n) - n)[match]
        pairs = np.stack([text[match], self.item[entry]], axis=1)
        order = np.lexsort((self.place[entry], pairs[:, 1], pairs[:, 0]))
        cuts = np.flatnonzero(np.append(True, (np.diff(pairs[order], axis=0) != 0).any(axis=1)))
        for group in np.split(order, cuts[1:]):
            t, i = pairs[group[0]]
            item, covered = self.tokens(i), np.zeros(self.first[i + 1] - self.first[i] + 1, np.int64)
            places = np.unique(self.place[entry[group]])
            np.add.at(covered, places, 1)
            np.add.at(covered, places + SEED, -1)
            if (np.cumsum(covered)[:-1] > 0).sum() < coverage * len(item):  # tiles cover no more than seeds do
                continue
            at = np.unique((hit[match[group]] - offsets[t])[:, None] + np.arange(SEED))
            gaps = np.flatnonzero(np.diff(at) > 1) + 1  # words without a seed are in no tile; a number stands for them
            near = np.insert(word[first[t] + at], gaps, gaps.astype(np.uint64))
            row = np.split(places, np.flatnonzero(np.diff(places) > 1) + 1)  # a match has a seed at each of its places
            found = tiles(item, near, longest=max(map(len, row)) + SEED - 1)
            share = sum(x[2] for x in found) / len(item)
            if share >= coverage:
                yield int(t), int(i), share, len(found), max(x[2] for x in found)


FOUND = "coverage double, tiles int, longest int"


def leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5, key: str = "doc_id", text: str = "text",
          item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item whose words it covers to ``coverage`` or more.

    Words are runs of letters and digits, A-Z lower-cased; other ASCII
    characters only separate them.  Only matches of five words or more count,
    so items with fewer words, NULL and empty texts match nothing.  Repeated
    rows give repeated pairs.

    Returns ``key``, ``item_key``, ``coverage``, ``tiles`` and ``longest`` (words in the longest tile).
    """
    spark = docs.sparkSession
    held = settle(items.groupBy(F.col(item_key).alias("item"), F.col(item_text).alias("text")).agg(F.count(F.lit(1)).alias("rows")), "items")
    total = held.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // (BLOCK_BYTES // 2) + 1  # dealt by hash, so filled to half on average
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type, item_type = rows.schema["id"].dataType, held.schema["item"].dataType
    out = None
    for i in range(blocks):
        block = held.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()
        shared = spark.sparkContext.broadcast(([r["item"] for r in block], [r["text"] for r in block], [r["rows"] for r in block]))
        part = rows.mapInArrow(_look(shared, coverage, to_arrow_type(item_type)), f"id {id_type.simpleString()}, item {item_type.simpleString()}, {FOUND}, rows long")
        part = part.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows")
        if blocks > 1:  # one block at a time is held in memory
            part = settle(part, "leaks")
            shared.destroy()
        out = part if out is None else out.unionByName(part)
    return out.withColumnsRenamed({"id": key, "item": item_key})


def _look(shared, coverage: float, item_type: pa.DataType):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, item_texts, rows = shared.value
        items = Items(ids, item_texts)
        for part in slices(batches, "text"):
            found = list(items.compare(part.column("text"), coverage))
            t, i, share, n, longest = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(t, pa.int64())), pa.array([items.ids[x] for x in i], item_type),
                 pa.array(share, pa.float64()), pa.array(n, pa.int32()), pa.array(longest, pa.int32()),
                 pa.array([rows[x] for x in i], pa.int64())],
                ["id", "item", "coverage", "tiles", "longest", "rows"])
    return look


def without_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; rows without a key stay."""
    found = leaks(docs, items, coverage, key).select(F.col(key).alias("_leaked")).distinct()
    return docs.join(found, F.col(key) == F.col("_leaked"), "left_anti")
