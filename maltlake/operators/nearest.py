"""The nearest other breweries of every brewery, however far away.

Positions lie on the unit sphere, inside a cube that is cut into ever smaller cells.  The
search goes from large cells to small ones, for all positions at once.  At each size, the
counts of the cells in view bound how far the wanted neighbours can be, and cells
that start farther away are dropped.  So each position keeps a few cells in view, in a crowded city
as on an island, and only the positions in its last cells are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.coords import haversine_km, usable_position
from maltlake.operators.geo import _unit_vector
from maltlake.sources.storage import checkpoint_dir

#: The cube's edges are halved so many times, down to cells of 12 metres; positions of equal FLOATs are one.
DEPTH = 20
STEP = 2
AXES = ("x", "y", "z")
PLACE = ["LATITUDE", "LONGITUDE"]


def _cell(halvings: int) -> Column:
    """The number of the cell that holds a position, at a given size; positions carry their smallest cell per axis."""
    parts = [F.shiftright(F.floor(a).cast("long"), DEPTH - halvings) for a in AXES]
    return parts[0] * (1 << 42) + parts[1] * (1 << 21) + parts[2]


def _from(corner: str, size: int, far: bool) -> Column:
    """The least or greatest distance from a position to a cell, in edges of the smallest cells."""
    total = F.lit(0.0)
    for i, a in enumerate(AXES):
        low = F.col(corner)[i] * size - F.col(a)
        high = -low - size
        total = total + F.pow(F.greatest(F.abs(low), F.abs(high)) if far else F.greatest(low, high, F.lit(0.0)), F.lit(2))
    return F.sqrt(total)


def nearest_breweries(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other IDs of every ID with a usable position (all others, if there are fewer).

    The distance of two IDs is the least between any of their positions; equal
    distances are ranked by ``NEAR_ID`` in byte order.  The result equals a comparison of all pairs.
    """
    listed = current.where(usable_position()).select("ID", *PLACE).distinct()
    edge = (1 << DEPTH) - 1
    at = [((v + 1) / 2 * edge).alias(a) for a, v in zip(AXES, _unit_vector(F.col("LATITUDE"), F.col("LONGITUDE")))]
    # Of a crowded position, only the first IDs can be neighbours: k of them, the asking ID, and up to k found nearer elsewhere.
    first = listed.withColumn("_n", F.row_number().over(Window.partitionBy(*PLACE).orderBy("ID"))).where(F.col("_n") <= 2 * k + 1)
    # An ID with several positions counts at one of them, so that no bound relies on it twice.
    home = listed.groupBy("ID").agg(F.min(F.struct(*PLACE)).alias("_home")).groupBy("_home").agg(F.count(F.lit(1)).alias("_ids"))
    points = first.groupBy(*PLACE).agg(F.collect_list("ID").alias("_near")).join(home, F.struct(*PLACE) == F.col("_home"), "left").select(
        *PLACE, "_near", F.coalesce("_ids", F.lit(0)).alias("_ids"), *at)
    checkpoint_dir(current.sparkSession)
    points = points.checkpoint()  # read once for every size of cells

    view = points.select(*PLACE, *AXES, F.lit(0).cast("long").alias("_cell"))
    of_position = Window.partitionBy(*PLACE)
    for halvings in range(STEP, DEPTH + 1, STEP):
        size = 1 << (DEPTH - halvings)
        cells = points.groupBy(_cell(halvings).alias("_inner"), (_cell(halvings - STEP) if halvings > STEP else F.lit(0).cast("long")).alias("_cell")).agg(
            F.sum("_ids").alias("_held"), F.first(F.array(*[F.floor(F.floor(a) / size) for a in AXES])).alias("_corner"))
        seen = view.join(cells, "_cell").withColumns({"_least": _from("_corner", size, False), "_most": _from("_corner", size, True)})
        within = F.sum("_held").over(of_position.orderBy("_most").rowsBetween(Window.unboundedPreceding, 0))
        bound = F.min(F.when(F.col("_within") > k, F.col("_most"))).over(of_position)
        seen = seen.withColumn("_within", within).withColumn("_bound", bound)
        view = seen.where(F.col("_bound").isNull() | (F.col("_least") <= F.col("_bound") + 1e-6)).select(*PLACE, *AXES, F.col("_inner").alias("_cell"))

    others = points.select(_cell(DEPTH).alias("_cell"), F.col("LATITUDE").alias("_lat"), F.col("LONGITUDE").alias("_lon"), F.explode("_near").alias("NEAR_ID"))
    km = haversine_km(F.col("LATITUDE"), F.col("LONGITUDE"), F.col("_lat"), F.col("_lon"))
    pairs = view.join(others, "_cell").groupBy(*PLACE, "NEAR_ID").agg(F.min(km).alias("DISTANCE_KM"))
    rank = F.row_number().over(of_position.orderBy("DISTANCE_KM", "NEAR_ID"))
    near = pairs.withColumn("_rank", rank).where(F.col("_rank") <= k + 1)  # one of them may be the asking ID
    found = listed.join(near, PLACE).where(F.col("ID") != F.col("NEAR_ID")).groupBy("ID", "NEAR_ID").agg(F.min("DISTANCE_KM").alias("DISTANCE_KM"))
    ranked = found.withColumn("NEAR_RANK", F.row_number().over(Window.partitionBy("ID").orderBy("DISTANCE_KM", "NEAR_ID")))
    return ranked.where(F.col("NEAR_RANK") <= k).select("ID", "NEAR_RANK", "NEAR_ID", "DISTANCE_KM")
