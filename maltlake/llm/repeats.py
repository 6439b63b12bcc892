"""Remove passages that already occurred, by refining buckets of a sparse suffix array.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier in the corpus.  Sorting every suffix would need many times the corpus
on disk, so the buckets are refined in steps that only carry on what is still open:

1. Every window of ``length`` bytes is named after the least q-gram hash inside
   it, so equal windows have equal names however they are surrounded.  Neighbouring
   windows with one name form a run, one for about every 35 bytes.  The
   names are the initial q-gram buckets.
2. A bucket is refined by the identifiers of what follows at later offsets, up to the
   end of the run's last window.  A run equal to an earlier one is repeated as a
   whole; a run alone in its bucket is not repeated at all.
3. Only runs that share a bucket but differ somewhere, such as those at the edges of
   a copied passage, are refined to single windows, and runs in text that
   repeats itself within a few bytes, as their own windows may be equal.

Identifiers of longer strings are built from those of their halves.  They have 64 bits:
among ten billion open windows, about two or three pairs collide.

Tasks exchange packed arrays, one for each slice of texts and bucket.  A slice
settles its own repeats first and sends a bounded number of runs for any
one name.  Single windows are dealt by their identifiers, and a slice sends equal ones once.
What is settled goes to the part that holds its document, so a passage in a
third of all documents loads no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.llm.common import free_shuffles, settle, slices
from maltlake.llm.word_hashes import mix, text_bytes

#: Runs of one name with different texts that a slice sends; more are left to the window step, which is exact too.
CONTEXTS = 16
OPEN, REPEATED, MIXED, PERIODIC = 0, 1, 2, 3
RUN = np.dtype([("name", "<u8"), ("whole", "<u8"), ("id", "<i8"), ("at", "<i4"), ("n", "u1"), ("state", "u1")])
WINDOW = np.dtype([("mark", "<u8"), ("id", "<i8"), ("at", "<i4")])
SPAN = np.dtype([("id", "<i8"), ("at", "<i4"), ("n", "u1"), ("state", "u1")])
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of two parts."""
    x = (left ^ (left >> np.uint64(32))) * _K1 + right
    x ^= x >> np.uint64(29)
    x *= _K2
    return x


def identifiers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """At every byte: the identifier of the q-gram there and of the ``length`` bytes there, and q.

    Strings that run past the end of ``data`` get identifiers of no meaning.
    """
    padded = np.concatenate([data, np.zeros(2 * length + 16, np.uint8)])
    size, gram, q = 8, None, 8
    ids = np.ndarray(len(padded) - 8, np.dtype("<u8"), padded, strides=(1,)) * _K1
    while True:
        if size * 3 <= length or gram is None:
            gram, q = ids, size
        if size * 2 > length:
            break
        ids = _join(ids[:-size], ids[size:])
        size *= 2
    whole = _join(ids[:len(data)], ids[length - size:length - size + len(data)])
    return gram, whole, q


def least_grams(gram: np.ndarray, size: int, reach: int) -> np.ndarray:
    """At each of the first ``size`` places, the least scrambled identifier of ``reach`` q-grams from there."""
    least, width = gram * _K2, 1
    least ^= least >> np.uint64(31)
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:size], least[reach - width:reach - width + size])


def periodic(gram: np.ndarray, size: int, reach: int, most: int) -> np.ndarray | None:
    """Running count of windows that may equal another one less than ``most`` bytes away; None if there is none.

    Two such windows have equal q-grams at ``reach`` neighbouring places, so
    looking at one place in ``reach`` finds them all.
    """
    at = np.arange(0, size, reach)
    hit = np.zeros(len(at), bool)
    for shift in range(1, most):
        hit |= gram[at] == gram[at + shift]
    if not hit.any():
        return None
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(at[hit] - reach, 0), 1)
    np.add.at(change, np.minimum(at[hit] + most, size), -1)
    return np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))


def runs(texts: pa.Array, ids: np.ndarray, length: int) -> np.ndarray:
    """The runs of windows of all texts (dtype RUN); windows never cross texts."""
    data, offsets = text_bytes(texts)
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    if not windows.sum():
        return np.zeros(0, RUN)
    gram, whole, q = identifiers(data, length)
    reach = length - q + 1
    least = least_grams(gram, len(data), reach)
    first = np.cumsum(windows) - windows
    text = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(windows.sum()) - first[text]
    byte = offsets[text] + place
    name = least[byte]
    new = np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))
    start = np.flatnonzero(new)
    since = np.arange(len(name)) - np.repeat(start, np.diff(np.append(start, len(name))))
    most = min(reach, 255)
    start = np.flatnonzero(since % most == 0)  # only periodic text is cut here; the first and last window of a run cover all of it
    n = np.diff(np.append(start, len(name)))
    out = np.zeros(len(start), RUN)
    out["name"], out["id"], out["at"], out["n"] = name[start], ids[text[start]], place[start], n
    out["whole"] = _join(whole[byte[start]], whole[byte[start + n - 1]] + n.astype(np.uint64))
    if (count := periodic(gram, len(data), reach, most)) is not None:
        out["state"][count[byte[start] + n] > count[byte[start]]] = PERIODIC
    return out


def refine(found: np.ndarray, contexts: int | None = None) -> np.ndarray:
    """Set the state of open runs by those of the same name among ``found``.

    With ``contexts`` (inside one slice) single runs stay open, as do that many
    different runs of a name.
    """
    if not len(found):
        return found
    order = np.argsort(found["name"], kind="stable")
    name = found["name"][order]
    same = np.append(False, name[1:] == name[:-1])
    some = order[same | np.append(same[1:], False)]
    some = some[np.lexsort((found["at"][some], found["id"][some], found["whole"][some], found["name"][some]))]
    r = found[some]
    if not len(r):
        return found
    new_name = np.append(True, r["name"][1:] != r["name"][:-1])
    new_whole = new_name | np.append(True, r["whole"][1:] != r["whole"][:-1])
    first = np.flatnonzero(new_whole)[np.cumsum(new_whole) - 1]
    later = (r["id"] != r["id"][first]) | (r["at"] != r["at"][first])
    of_name = np.cumsum(new_name) - 1
    nth = np.cumsum(new_whole) - np.cumsum(new_whole)[np.flatnonzero(new_name)][of_name]
    several = np.maximum.reduceat(nth, np.flatnonzero(new_name))[of_name] > 0
    state = np.where(later, REPEATED, np.where(several & (nth >= (contexts or 0)), MIXED, r["state"]))
    found["state"][some] = state
    return found


def pack(rows: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its records; bytes of equal weight lie together, so leading zeros compress."""
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(rows) else np.zeros(0, np.int64)
    parts = [x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in np.split(rows, cuts[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([pa.array(bucket[cuts], pa.int32()), pa.array(parts, pa.binary())], ["bucket", "packed"])


def unpack(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(dtype.itemsize, -1).T.reshape(-1).view(dtype) for x in packed.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(values.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _spans(found: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Settled runs, packed for the tasks that hold their texts."""
    out = np.zeros(len(found), SPAN)
    for field in SPAN.names:
        out[field] = found[field]
    return pack(out, (out["id"] % buckets).astype(np.int32))


PACKED = "bucket int, packed binary"
#: Bytes of text whose identifiers are worked out at once: small enough for a processor's cache.
SLICE = 1 << 20
#: Windows of mixed runs that one task compares.
PART_WINDOWS = 1 << 19


def _find_runs(length: int, buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 8 << 20):
            found = np.concatenate([runs(x.column("text"), x.column("id").to_numpy(), length) for x in slices([part], "text", SLICE)])
            found = refine(found, CONTEXTS)
            known = np.isin(found["state"], (REPEATED, MIXED))
            bucket = np.where(known, found["id"] % buckets, _bucket(found["name"], buckets)).astype(np.int32)
            found["name"][known] = found["whole"][known] = 0
            yield pack(found, bucket)
    return find


def _settle_runs(buckets: int):
    def refined(group: pa.Table) -> pa.Table:
        found = unpack(group.column("packed"), RUN)
        asked = np.isin(found["state"], (OPEN, PERIODIC))
        both = np.concatenate([found[~asked], refine(found[asked])])
        both["state"][both["state"] == PERIODIC] = MIXED
        settled = both[both["state"] != OPEN]
        spans = _spans(settled, buckets)
        windows = np.zeros(spans.num_rows, np.int64)
        windows[:1] = settled["n"][settled["state"] == MIXED].sum()
        return pa.Table.from_batches([spans]).append_column("windows", pa.array(windows))
    return refined


def _positions(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The span that each window of ``spans`` belongs to, and its place in the text."""
    n = spans["n"].astype(np.int64)
    span = np.repeat(np.arange(len(spans)), n)
    return span, spans["at"][span] + np.arange(len(span)) - (np.cumsum(n) - n)[span]


def _equal(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are the first with their identifier, and which have an earlier one elsewhere."""
    order = np.argsort(windows["mark"], kind="stable")
    mark = windows["mark"][order]
    same = np.append(False, mark[1:] == mark[:-1])[:len(mark)]
    some = order[same | np.append(same[1:], False)[:len(mark)]]
    some = some[np.lexsort((windows["at"][some], windows["id"][some], windows["mark"][some]))]
    w = windows[some]
    new = np.append(True, w["mark"][1:] != w["mark"][:-1])[:len(w)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    leads, later = np.ones(len(windows), bool), np.zeros(len(windows), bool)
    leads[some] = new
    later[some] = (w["id"] != w["id"][first]) | (w["at"] != w["at"][first])
    return leads, later


def _repeated(windows: np.ndarray) -> np.ndarray:
    """Windows as repeated spans."""
    out = np.zeros(len(windows), SPAN)
    out["id"], out["at"], out["n"], out["state"] = windows["id"], windows["at"], 1, REPEATED
    return _merged(out)


def _open_windows(length: int, buckets: int, parts: int | None = None):
    def opened(texts: pa.Table, spans: pa.Table) -> pa.Table:
        """The windows of mixed runs: the first of equal ones in a slice, dealt by identifier, and the others as settled spans."""
        found = unpack(spans.column("packed"), SPAN)
        found = np.sort(found[found["state"] == MIXED], order=["id", "at"])
        sent = [pa.table([pa.array([], pa.int32()), pa.array([], pa.binary()), pa.array([], pa.binary())], ["bucket", "packed", "settled"])]
        for part in slices(texts.to_batches(), "text", SLICE):
            data, offsets = text_bytes(part.column("text"))
            ids = part.column("id").to_numpy()
            lo, hi = (np.searchsorted(found["id"], ids, side) for side in ("left", "right"))
            text = np.repeat(np.arange(len(ids)), hi - lo)
            mine = found[lo[text] + np.arange(len(text)) - (np.cumsum(hi - lo) - (hi - lo))[text]]
            fits = mine["at"] + mine["n"] + length - 1 <= np.diff(offsets)[text]  # another text may share the key
            text, mine = text[fits], mine[fits]
            if not len(mine):
                continue
            span, at = _positions(mine)
            windows = np.zeros(len(at), WINDOW)
            windows["mark"] = identifiers(data, length)[1][offsets[text[span]] + at]
            windows["id"], windows["at"] = mine["id"][span], at
            leads, later = _equal(windows)
            asked = pack(windows[leads], _bucket(windows["mark"][leads], parts or buckets))
            settled = _spans(_repeated(windows[later]), buckets)
            for batch, column in ((asked, 1), (settled, 2)):
                columns = [batch.column("bucket"), *[pa.nulls(batch.num_rows, pa.binary())] * 2]
                columns[column] = batch.column("packed")
                sent.append(pa.table(columns, ["bucket", "packed", "settled"]))
        return pa.concat_tables(sent)
    return opened


def _settle_windows(buckets: int):
    def refined(group: pa.Table) -> pa.Table:
        """Windows that an earlier one equals, with those settled before."""
        windows = unpack(group.column("packed").drop_null(), WINDOW)
        settled = unpack(group.column("settled").drop_null(), SPAN)
        return pa.Table.from_batches([_spans(np.concatenate([settled, _repeated(windows[_equal(windows)[1]])]), buckets)])
    return refined


def _merged(spans: np.ndarray) -> np.ndarray:
    """Single windows joined into spans of up to 255 neighbours."""
    spans = np.sort(spans, order=["id", "at"])
    new = np.append(True, (spans["id"][1:] != spans["id"][:-1]) | (spans["at"][1:] != spans["at"][:-1] + 1))[:len(spans)]
    start = np.flatnonzero(new)
    since = np.arange(len(spans)) - np.repeat(start, np.diff(np.append(start, len(spans))))
    start = np.flatnonzero(since % 255 == 0)
    out = spans[start]
    out["n"] = np.diff(np.append(start, len(spans)))
    return out


def _cut(length: int):
    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        """What is left of every text, with how much went."""
        found = unpack(spans.column("packed"), SPAN)
        found = np.sort(found[found["state"] == REPEATED], order=["id", "at"])
        rows = {"row": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for part in texts.to_batches():
            data, offsets = text_bytes(part.column("text"))
            ids = part.column("id").to_numpy()
            lo, hi = (np.searchsorted(found["id"], ids, side) for side in ("left", "right"))
            for i in range(len(ids)):
                text, mine = data[offsets[i]:offsets[i + 1]], found[lo[i]:hi[i]]
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, np.minimum(mine["at"], len(text)), 1)
                np.add.at(change, np.minimum(mine["at"] + mine["n"] + length - 1, len(text)), -1)
                gone = np.cumsum(change[:-1]) > 0
                rows["n_bytes"].append(len(text))
                rows["n_removed"].append(int(gone.sum()))
                rows["n_spans"].append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(text) else 0)
                rows["kept"].append(text[~gone].tobytes())
            rows["row"] += part.column("row").to_pylist()
        return pa.table([pa.array(rows["row"], pa.int64()), *[pa.array(rows[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")],
                         pa.array(rows["kept"], pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                   buckets: int | None = None) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Texts are UTF-8 bytes (NULL is empty); strings never cross texts.  Earlier
    means a smaller ``key``, or the same text and an earlier start; overlaps
    count.  Strings are judged on the input, not on what is left of it.  A
    NULL key is the smallest.  Rows that repeat a key are one document: they are
    never repeats of each other.  ``length`` is 24 at least.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, which may split a character), one row per row of ``docs``.
    ``buckets`` sets how many parts the work is dealt into; a part should hold 50 MB of text at most.
    """
    if length < 24:
        raise ValueError("length must be 24 at least")
    spark = docs.sparkSession
    buckets = (buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))) | 1  # odd: ids often share factors of two
    least = F.lit(-(2**63))
    texts = docs.select(F.col(key).cast("long").alias("row"), F.coalesce(F.col(key).cast("long"), least).alias("id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = texts.select("id", "text").mapInArrow(_find_runs(length, buckets), PACKED)
    spans = settle(found.groupBy("bucket").applyInArrow(_settle_runs(buckets), f"{PACKED}, windows long"), "runs")
    # Every part of windows answers every part of texts, so there are no more of them than their number needs.
    parts = (spans.agg(F.sum("windows")).first()[0] or 0) // PART_WINDOWS + 1
    spans = spans.drop("windows")
    free_shuffles(spark)

    dealt = texts.withColumn("bucket", F.pmod("id", F.lit(buckets)).cast("int")).groupBy("bucket")
    opened = dealt.cogroup(spans.groupBy("bucket")).applyInArrow(_open_windows(length, buckets, parts), f"{PACKED}, settled binary")
    more = settle(opened.groupBy("bucket").applyInArrow(_settle_windows(buckets), PACKED), "windows")
    free_shuffles(spark)

    result = dealt.cogroup(spans.unionByName(more).groupBy("bucket")).applyInArrow(
        _cut(length), "row long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("row", key)
