"""Near-duplicate groups: banded MinHash, odd sketches, and a check on full shingle sets.

A document is its set of distinct word shingles.  Two documents are linked when
the sets' Jaccard similarity reaches the threshold; a group is whatever links connect.

1. Documents with equal sets become one class, so copies cost nothing more.
2. Each class has MinHash samples.  Runs of samples (bands) put similar classes
   into common buckets; the samples are also folded into a parity bitmap, an odd
   sketch (Mitzenmacher, Pagh and Pham, WWW 2014), whose XOR estimates high
   similarities closely.
3. Every class is compared with one centre of each bucket, and its most similar
   centres are confirmed on the full sets.  This joins a large group of near copies
   with a few comparisons for each of its members.
4. Buckets that still hold several groups are compared across the groups, in
   blocks of bounded size.  Pairs that the sketches let through are confirmed
   there, each in one block however many buckets it shares, and a block returns
   only the links that join its groups.  No candidate is capped or skipped.

With 40 bands of 5 samples, a pair at similarity 0.8 shares no bucket once in
ten million pairs; more similar pairs are missed less often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.llm.common import settle, slices
from maltlake.llm.word_hashes import mix, shingles, words
from maltlake.operators.graph import connected_components

BANDS, ROWS = 40, 5
SKETCH_BITS = 1024
#: Similarity by which an estimate may fall short of the threshold: five standard deviations at 200 samples.
MARGIN = 0.15
#: Most similar centres of a class that are confirmed first.
CENTRES = 2
#: Members of a bucket that one task compares with as many others.
BLOCK = 512
#: Pairs of a block whose sketches are compared at once (a block has at least a row against all others at once).
PAIRS = 8192
#: Bits of a sort key that number the texts of a slice (4,096 at most); the others identify the shingle.
TEXT_BITS = np.uint64(12)

_RNG = np.random.default_rng(7)
_FACTOR = _RNG.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def distinct_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Sorted keys (text number, shingle) of every text's distinct shingles."""
    hashes, offsets = shingles(*words(texts), size)
    number = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    keys = np.sort((number << (np.uint64(64) - TEXT_BITS)) | (hashes >> TEXT_BITS))
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def per_text(keys: np.ndarray, texts: int) -> np.ndarray:
    """Offsets of each text's keys (``texts + 1``)."""
    starts = np.arange(texts, dtype=np.uint64) << (np.uint64(64) - TEXT_BITS)
    return np.append(np.searchsorted(keys, starts), len(keys))


def signatures(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: set size, set digest, band keys (texts x BANDS) and odd sketch (texts x bytes)."""
    keys = distinct_shingles(texts, size)
    offsets = per_text(keys, len(texts))
    count = np.diff(offsets)
    some, starts = np.flatnonzero(count), offsets[:-1][count > 0]
    digest = np.zeros(len(texts), np.uint64)
    low = np.zeros((len(texts), BANDS * ROWS), np.uint32)
    if len(some):
        value = mix(keys << TEXT_BITS)
        digest[some] = np.add.reduceat(mix(value), starts)
        short = (value >> np.uint64(32)).astype(np.uint32)
        for i in range(BANDS * ROWS):
            low[some, i] = np.minimum.reduceat(short * _FACTOR[i] + _SHIFT[i], starts)
    band = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + low[:, i::ROWS])
    place = mix(low.astype(np.uint64) + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    cell = place.astype(np.int64) + np.arange(len(texts))[:, None] * SKETCH_BITS
    odd = np.bincount(cell.ravel(), minlength=len(texts) * SKETCH_BITS) & 1
    return count, digest, band, np.packbits(odd.astype(np.uint8).reshape(len(texts), SKETCH_BITS), axis=1)


def similarity(differing: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from the number of differing sketch bits."""
    share = np.minimum(2 * differing / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS / 2 * np.log(1 - share) / (2 * BANDS * ROWS)


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            count, digest, band, sketch = signatures(part.column("text"), size)
            n = part.num_rows
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(count, pa.int64()), pa.array(digest.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(band.view(np.int64).ravel())),
                pa.array([x.tobytes() for x in sketch], pa.binary())], ["id", "n", "digest", "bands", "sketch"])
    return sign


def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(x), np.uint64).reshape(len(x), -1) for x in (a, b))
    return pd.Series(similarity(np.bitwise_count(left ^ right).sum(axis=1)))


def _across_groups(size: int, percent: int):
    def compare(members: pa.Table) -> pa.Table:
        """Links that join different groups in one block of a bucket, confirmed on the full sets.

        Similar texts share many buckets.  A pair is compared in the least bucket that both are in, and
        there in one block only.
        """
        ids, n, group, own = (members.column(c).to_numpy() for c in ("id", "n", "group", "own"))
        bucket, x, y = (members.column(c)[0].as_py() for c in ("bucket", "x", "y"))
        buckets = [set(b) for b in members.column("buckets").to_pylist()]
        sketch = np.frombuffer(b"".join(members.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        left, right, near, every = [], [], [], np.arange(len(ids))
        step = max(1, PAIRS // len(ids))
        for start in range(0, len(ids), step):
            i = every[start:start + step, None]
            apart = (i < every) & (group[i] != group) & ((own[i] != own) | (x == y))
            i, j = np.nonzero(apart & (np.minimum(n[i], n) * 100 >= percent * np.maximum(n[i], n)))
            i += start
            close = similarity(np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1))
            keep = np.array([k for k in np.flatnonzero(close >= percent / 100 - MARGIN)
                             if min(buckets[i[k]] & buckets[j[k]]) == bucket], np.int64)
            left.append(i[keep])
            right.append(j[keep])
            near.append(close[keep])
        left, right, near = (np.concatenate(x) for x in (left, right, near))
        if not len(left):
            return pa.table([pa.array([], pa.int64())] * 2, ["a", "b"])
        asked = np.unique(np.append(left, right))
        texts = members.column("text").take(pa.array(asked)).combine_chunks()
        keys = distinct_shingles(texts, size)
        offsets, place = per_text(keys, len(asked)), dict(zip(asked.tolist(), range(len(asked))))
        joined, links = {}, []

        def root(x: int) -> int:
            while joined.get(x, x) != x:
                x = joined[x]
            return x

        for k in np.argsort(-near, kind="stable"):
            i, j = int(left[k]), int(right[k])
            a, b = root(int(group[i])), root(int(group[j]))
            if a != b:
                sets = [keys[offsets[place[x]]:offsets[place[x] + 1]] << TEXT_BITS for x in (i, j)]
                common = len(np.intersect1d(*sets, assume_unique=True))
                if 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common):
                    joined[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
    return compare


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs whose full shingle sets reach the threshold, in whole numbers."""
        for part in slices(batches, "text_a", 4 << 20):
            left, right = (distinct_shingles(part.column(c), size) for c in ("text_a", "text_b"))
            both = np.intersect1d(left, right, assume_unique=True)
            a, b, common = (np.diff(per_text(x, part.num_rows)) for x in (left, right, both))
            linked = pa.array(100 * common >= percent * (a + b - common))
            yield part.select(["a", "b"]).filter(linked)
    return confirm


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked; a centre with many partners is split by adaptive execution."""
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(size, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are ``percent`` % similar or more.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer than ``size`` words has one shingle, the whole of it.  NULL texts
    and texts without words have none and are linked with nothing.  Rows
    without a key are linked with nothing either.  Rows that repeat a key are one
    document: they stay or go together.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key of the
    group) and ``kept`` (whether that is the row's own), one row per row of ``docs``.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = settle(texts.mapInArrow(_sign(size), "id long, n long, digest long, bands array<long>, sketch binary"), "signatures")
    usable = signed.where("n > 0 and id is not null")
    classes = settle(usable.groupBy("digest", "n").agg(
        F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"), F.min_by("sketch", "id").alias("sketch")), "classes")
    links = _links(classes, texts, size, percent)
    groups = _groups(links)
    of_class = classes.select("digest", "n", "id").join(groups, "id", "left").select(
        "digest", "n", F.coalesce("group", "id").alias("component"))
    rows = signed.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "digest")
    of_class = of_class.select(F.col("digest").alias("_d"), F.col("n").alias("_n"), "component")
    out = rows.join(of_class, (F.col("digest") == F.col("_d")) & (F.col("n_shingles") == F.col("_n")), "left")
    component = F.when(F.col(key).isNotNull(), F.coalesce("component", key))
    return out.select(key, "n_shingles", component.alias("component_id"), F.col(key).eqNullSafe(component).alias("kept"))


def _groups(links: DataFrame) -> DataFrame:
    """(id, group): the smallest id that links connect each linked id with."""
    nodes = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v"))).select(
        F.col("node").cast("long").alias("id"), "root")
    least = nodes.groupBy("root").agg(F.min("id").alias("group"))
    return settle(nodes.join(least, "root").select("id", "group"), "groups")


def _links(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links that connect every two classes which any chain of links connects."""
    slim = classes.select("id", "n", "sketch")
    each = classes.select("id", F.explode("bands").alias("bucket"))
    # Every bucket picks its own centre, so a member of a large group meets many of them.
    centre = F.min(F.struct(F.xxhash64("id", "bucket").alias("rank"), F.col("id").alias("centre")))
    buckets = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), centre.alias("c")).where("members > 1")
    shared = settle(each.join(buckets.select("bucket", "members", "c.centre"), "bucket"), "buckets")
    near = F.pandas_udf(_estimate, "double")

    pairs = shared.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    seen = (pairs.join(slim.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("s_a")), "a")
            .join(slim.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("s_b")), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .select("a", "b", near("s_a", "s_b").alias("near")).where(F.col("near") >= percent / 100 - MARGIN))
    order = F.sort_array(F.collect_list(F.struct("near", "b")), asc=False)
    best = seen.groupBy("a").agg(F.slice(order, 1, CENTRES).alias("best")).select("a", F.explode("best.b").alias("b"))

    held = settle(texts.join(shared.select("id").distinct(), "id", "left_semi"), "shared_texts")
    first = settle(confirmed(best, held, size, percent), "first_links")

    grouped = settle(shared.join(_groups(first), "id", "left").select(
        "bucket", "members", "id", F.coalesce("group", "id").alias("group")), "grouped")
    # Similar texts share many bands: of buckets with the same members, one is enough.
    mixed = grouped.groupBy("bucket", "members").agg(
        F.min("group").alias("lo"), F.max("group").alias("hi"), F.bit_xor(F.xxhash64("id")).alias("who")).where("lo != hi")
    mixed = mixed.groupBy("members", "who").agg(F.min("bucket").alias("bucket")).select("bucket")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    places = grouped.join(mixed, "bucket").groupBy("id", "group").agg(F.collect_list(F.struct("bucket", "members")).alias("places"))
    dealt = (places.join(slim, "id").join(held, "id")
             .select("id", "n", "group", "sketch", "text", F.col("places.bucket").alias("buckets"), F.inline("places"))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own",
                     "id", "n", "group", "sketch", "text", "buckets"))
    across = dealt.groupBy("bucket", "x", "y").applyInArrow(_across_groups(size, percent), "a long, b long")
    return first.unionByName(settle(across.distinct(), "second_links"))
