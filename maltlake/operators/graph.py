"""Connected components of a large graph as iterated DataFrame jobs.

Breweries are linked through shared contact keys (a phone number, a website).
Rather than pairing every two breweries of a key, which is quadratic in a
popular key, each brewery is joined to its key nodes: a bipartite graph with
one edge per (brewery, key).  Components come from the alternating
large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014), which converges in a logarithmic number of
rounds however long the chains.  Each round's edges are checkpointed into the
session's shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.text import digits_only
from maltlake.sources.storage import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    j = directed.join(m, "u")
    return (j.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(j.select(F.col("u").alias("u"), F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, root) for every node of an undirected edge list ``u, v`` of strings.

    The root is the least node of the component.  Stops when a round changes
    no edge (both edge sets are distinct, so one full outer join finds any
    difference); the only driver-side values are one count per round.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    cur = edges.select(F.col("u").cast("string"), F.col("v").cast("string")).where(
        F.col("u") != F.col("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(cur)).checkpoint()
        changed = (cur.withColumn("_old", F.lit(True))
                   .join(nxt.withColumn("_new", F.lit(True)), ["u", "v"], "full_outer")
                   .where(F.col("_old").isNull() | F.col("_new").isNull()).limit(1).count())
        cur = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    roots = cur.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
    roots = roots.groupBy("node").agg(F.min("root").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def contact_edges(current: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Edges between brewery nodes ('I' + ID) and contact-key nodes ('P' + digits, 'W' + website)."""
    phone = digits_only(F.col("PHONE"))
    by_phone = current.select(F.concat(F.lit("I"), "ID").alias("u"), F.concat(F.lit("P"), phone).alias("v")).where(
        F.length(phone) >= min_phone_digits)
    by_site = current.where(F.col("WEBSITE_URL").isNotNull() & (F.col("WEBSITE_URL") != "UNKNOWN")).select(
        F.concat(F.lit("I"), "ID").alias("u"), F.concat(F.lit("W"), "WEBSITE_URL").alias("v"))
    return by_phone.unionByName(by_site).where(F.col("u").isNotNull()).distinct()


def duplicate_clusters(current: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Breweries linked transitively through a shared phone number or website, per cluster.

    CLUSTER_ID is the least ID of the cluster (byte order); only clusters of at
    least two IDs are returned.
    """
    comps = connected_components(contact_edges(current, min_phone_digits))
    ids = comps.where(F.col("node").startswith("I")).select(F.expr("substring(node, 2)").alias("ID"), "root")
    per = ids.groupBy("root").agg(F.min("ID").alias("CLUSTER_ID"), F.count(F.lit(1)).alias("CLUSTER_SIZE"))
    return ids.join(per, "root").where(F.col("CLUSTER_SIZE") >= 2).select("ID", "CLUSTER_ID", "CLUSTER_SIZE")
