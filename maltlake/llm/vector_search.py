"""Approximate nearest vectors by inner product, over small-world graphs.

Distinct vectors are dealt evenly to shards.  Each shard is one hierarchical
navigable small-world graph: all nodes are linked in layer 0, ever fewer
in the layers above, and a search walks down from the top.  Nodes are numbered from the
top layer down, so a layer is a prefix of the nodes, and its links are one flat
array with a row of neighbour numbers per node.  A search asks every shard, and
Spark merges the answers.

Vectors get one more component that brings all of a shard to the same length.
Largest inner product and least distance then agree, whatever the vectors' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.llm.common import settle

#: Links of a node in layer 0; half as many in the layers above.
LINKS = 32
#: Nodes that are inserted or searched for together.
BATCH = 1024
#: Bytes of query vectors that are sent to the tasks at once.
QUERY_BYTES = 32 << 20

GRAPH = "dims int, ids array<array<bigint>>, vectors binary, layers array<binary>"


def walk(vectors: np.ndarray, links: np.ndarray, query: np.ndarray, entry: np.ndarray, width: int,
         steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for every query, best first, and their inner products; -1 where there are fewer.

    Each round follows the links of the ``steps`` nearest nodes not yet followed,
    until those of all ``width`` nodes are.
    """
    ids = np.full((len(query), width), -1)
    near = np.full((len(query), width), -np.inf, np.float32)
    start = entry[:, :width]
    ids[:, :start.shape[1]] = start
    near[:, :start.shape[1]] = np.where(start >= 0, np.einsum("qd,qed->qe", query, vectors[start]), -np.inf)
    followed = ids < 0
    seen = np.zeros((len(query), len(links) + 1), bool)  # the last place stands for -1
    seen[np.arange(len(query))[:, None], ids] = True
    active = np.arange(len(query))
    while len(active):
        pick = np.argsort(followed[active], axis=1, kind="stable")[:, :steps]
        row = active[:, None]
        source = np.where(followed[row, pick], -1, ids[row, pick])
        followed[row, pick] = True
        found = np.where(source[:, :, None] >= 0, links[source], -1).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[row, found]] = -1
        seen[row, found] = True
        seen[:, -1] = True
        at = np.nonzero(found >= 0)
        gain = np.full(found.shape, -np.inf, np.float32)
        gain[at] = np.einsum("nd,nd->n", query[active[at[0]]], vectors[found[at]])
        all_near = np.concatenate([near[active], gain], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        near[active] = np.take_along_axis(all_near, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], found], axis=1), order, 1)
        open_ = np.concatenate([followed[active], found < 0], axis=1)
        followed[active] = np.take_along_axis(open_, order, 1)
        active = active[~followed[active].all(axis=1)]
    return ids, near


def choose(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of every row's candidates as links, -1 where there are fewer.

    A candidate that is nearer to a chosen one than to the node itself waits
    until the others have found a place, so that links lead in all directions.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[ids]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        nearest = np.where(chosen[:, :j], between[:, j, :j], -np.inf).max(axis=1, initial=-np.inf)
        chosen[:, j] = (ids[:, j] >= 0) & (nearest < near[:, j])
    waiting = np.where(ids < 0, 2, ~chosen)
    return np.take_along_axis(ids, np.argsort(waiting, axis=1, kind="stable")[:, :most], 1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Add the links from the nodes that the nodes ``new`` point at."""
    most = links.shape[1]
    source, target = np.repeat(new, most), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target, near = source[order], target[order], near[order]
    node, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    kept = place < most
    incoming = np.full((len(node), most), -1)
    incoming[np.repeat(np.arange(len(node)), count)[kept], place[kept]] = source[kept]
    for part in np.array_split(np.arange(len(node)), len(node) // BATCH + 1):
        held = links[node[part]]
        more = np.where((incoming[part][:, :, None] == held[:, None, :]).any(axis=2), -1, incoming[part])
        both = np.concatenate([held, more], axis=1)
        value = np.where(both >= 0, np.einsum("nd,ncd->nc", vectors[node[part]], vectors[both]), -np.inf)
        links[node[part]] = choose(vectors, both, value.astype(np.float32), most)


def build(vectors: np.ndarray, width: int = 64) -> list[np.ndarray]:
    """The links of every layer, the top layer first, for vectors of one length in random order."""
    sizes = [len(vectors)]
    while sizes[0] > BATCH:
        sizes.insert(0, sizes[0] // (LINKS // 2))
    layers: list[np.ndarray] = []
    for size in sizes:
        links = np.full((size, LINKS if size == sizes[-1] else LINKS // 2), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(BATCH, max(done, 256))))
            among = vectors[new] @ vectors[new].T
            np.fill_diagonal(among, -np.inf)
            nearest = np.argsort(-among, axis=1, kind="stable")[:, :width // 2]
            ids, near = new[nearest], np.take_along_axis(among, nearest, 1)
            ids = np.where(np.isfinite(near), ids, -1)
            if done:
                entry = descend(vectors, layers, vectors[new]) if layers else np.zeros((len(new), 1), int)
                old = walk(vectors, links[:done], vectors[new], entry[:, :1] % done, width)
                ids, near = np.concatenate([ids, old[0]], axis=1), np.concatenate([near, old[1]], axis=1)
            links[new] = _padded(choose(vectors, ids, near, links.shape[1]), links.shape[1])
            _link_back(vectors, links, new)
            done = int(new[-1]) + 1
        layers.append(links)
    return layers


def _padded(links: np.ndarray, most: int) -> np.ndarray:
    return np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)


def descend(vectors: np.ndarray, layers: list[np.ndarray], query: np.ndarray) -> np.ndarray:
    """Where to enter the layer below ``layers``: the nearest nodes found in the lowest of them."""
    entry = np.zeros((len(query), 1), int)
    for links in layers:
        entry = walk(vectors, links, query, entry, 8)[0]
    return entry


def levelled(vectors: np.ndarray) -> np.ndarray:
    """The vectors as float32 with one more component, which makes all of them equally long."""
    scaled = vectors / np.abs(vectors).max()
    length = np.einsum("nd,nd->n", scaled, scaled)
    return np.column_stack([scaled, np.sqrt(np.maximum(length.max() - length, 0))]).astype(np.float32)


def _build_shard(table: pa.Table) -> pa.Table:
    table = table.take(pa.array(np.random.default_rng(1).permutation(table.num_rows))) if table.num_rows else table
    column = table["vector"].combine_chunks()
    vectors = column.flatten().to_numpy().reshape(table.num_rows, -1)
    layers = build(levelled(vectors.astype(np.float64)))
    row = {"dims": [vectors.shape[1]], "vectors": [vectors.tobytes()], "layers": [[x.astype(np.int32).tobytes() for x in layers]]}
    ids = pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))
    return pa.table({"dims": pa.array(row["dims"], pa.int32()), "ids": ids, "vectors": pa.array(row["vectors"], pa.binary()),
                     "layers": pa.array(row["layers"], pa.list_(pa.binary()))})


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: not NULL, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_graphs(table: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 20,
                 shard_rows: int = 20_000) -> DataFrame:
    """The graphs over all usable vectors of ``table``, one row per shard of about ``shard_rows`` distinct vectors.

    Equal vectors are one node, with its ``most`` + 1 smallest ids: no search
    for up to ``most`` vectors can return more of them.  Rows without an id
    or a usable vector take no part.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & usable("vector"))
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("_n", F.dense_rank().over(first)).where(F.col("_n") <= most + 1)
    nodes = settle(few.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "nodes")
    shards = nodes.count() // shard_rows + 1
    dealt = nodes.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))
    return settle(dealt.applyInArrow(_build_shard, GRAPH), "graphs")


def _ask(shared, dtype: np.dtype, k: int, width: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for graph in batch.to_pylist():
                asked = shared.value.get(graph["dims"])
                if asked is None:
                    continue
                vectors = np.frombuffer(graph["vectors"], dtype).reshape(-1, graph["dims"]).astype(np.float64)
                level = levelled(vectors)
                layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS if x is graph["layers"][-1] else LINKS // 2) for x in graph["layers"]]
                ids, first = np.concatenate(graph["ids"]), np.append(0, np.cumsum([len(x) for x in graph["ids"]]))
                for start in range(0, len(asked[0]), BATCH):
                    names, query = asked[0][start:start + BATCH], asked[1][start:start + BATCH].astype(np.float64)
                    flat = np.column_stack([query / np.abs(query).max(axis=1, keepdims=True), np.zeros(len(query))]).astype(np.float32)
                    entry = descend(level, layers[:-1], flat)
                    near = walk(level, layers[-1], flat, entry, width)[0]
                    yield _answers(names, query, near, vectors, ids, first, k)
    return ask


def _answers(names: np.ndarray, query: np.ndarray, near: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
             first: np.ndarray, k: int) -> pa.RecordBatch:
    """The best ``k`` ids among the nodes found for every query, the query's own left out, by their exact inner product."""
    row, place = np.nonzero(near >= 0)
    node = near[row, place]
    score = np.einsum("nd,nd->n", query[row], vectors[node])
    count = first[node + 1] - first[node]
    each = np.repeat(np.arange(len(node)), count)
    found = ids[first[node][each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)]
    row, score = row[each], score[each]
    other = found != names[row]
    row, score, found = row[other], score[other], found[other]
    order = np.lexsort((found, -score, row))
    row, score, found = row[order], score[order], found[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.RecordBatch.from_arrays([pa.array(names[row[best]]), pa.array(found[best]), pa.array(score[best])], ["query_id", "id", "score"])


def nearest(graphs: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            width: int = 200) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``queries``: ``query_id``, ``rank`` (from 1), ``key``, ``score``.

    ``score`` is the inner product in double precision, and equal scores are
    ranked by ascending id.  A vector with the query's own id is left out, and so
    are vectors with another number of components.  ``width`` nodes are kept in view
    during a search; more find more of the true nearest.  ``graphs`` must have been
    built from vectors of the same type for at least ``k``.  Repeated rows count
    once; queries without an id or a usable vector have no answer.
    """
    spark = graphs.sparkSession
    asked = settle(queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
                   .where(F.col("id").isNotNull() & usable("vector")).distinct(), "queries")
    components = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
    wide = asked.schema["vector"].dataType.elementType == T.DoubleType()
    blocks = components * (8 if wide else 4) // (QUERY_BYTES // 2) + 1  # dealt by hash, so filled to half on average
    found = None
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow()
        sizes = pa.compute.list_value_length(block["vector"]).to_numpy()
        parts = {int(d): block.filter(pa.array(sizes == d)) for d in np.unique(sizes)}
        shared = spark.sparkContext.broadcast({d: (p["id"].to_numpy(), p["vector"].combine_chunks().flatten().to_numpy().reshape(-1, d))
                                               for d, p in parts.items()})
        part = settle(graphs.mapInArrow(_ask(shared, np.dtype("f8" if wide else "f4"), k, width), "query_id long, id long, score double"), "nearest")
        shared.destroy()
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
