"""Positions: city medians, imputation, outliers, density grid, nearby pairs, regional clusters.

Medians are Spark's exact ``median`` aggregate, which combines per-task value
counts before the shuffle.  The nearby-pair search buckets unit-sphere
positions into a grid whose cells are at least as wide as the search radius,
so candidate pairs come only from neighbouring cells: the work follows the
number of close pairs, not the square of a city's size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.coords import EARTH_RADIUS_KM, haversine_km, usable_position
from maltlake.functions.text import PADDED_PATTERN
from maltlake.schema import LOCATION_KEYS, SILVER_COLUMNS


def usable(current: DataFrame) -> DataFrame:
    return current.where(usable_position())


def city_centroids(current: DataFrame) -> DataFrame:
    """Median latitude and longitude (double precision) of each city's usable rows."""
    return usable(current).groupBy(*LOCATION_KEYS).agg(
        F.median(F.col("LATITUDE").cast("double")).alias("MEDIAN_LATITUDE"),
        F.median(F.col("LONGITUDE").cast("double")).alias("MEDIAN_LONGITUDE"),
        F.count(F.lit(1)).alias("POSITIONS"),
    )


def _join_city(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Attach each row's city median; NULL location values match NULL."""
    c = centroids.select(*[F.col(k).alias(f"_c_{k}") for k in LOCATION_KEYS], "MEDIAN_LATITUDE", "MEDIAN_LONGITUDE")
    cond = [df[k].eqNullSafe(c[f"_c_{k}"]) for k in LOCATION_KEYS]
    return df.join(c, cond, "left").drop(*[f"_c_{k}" for k in LOCATION_KEYS])


def coordinate_imputation(current: DataFrame) -> DataFrame:
    """Rows without a usable position take their city's median position (as FLOAT)."""
    joined = _join_city(current, city_centroids(current))
    imputed = ~usable_position() & F.col("MEDIAN_LATITUDE").isNotNull()
    return joined.select(
        *[c for c in SILVER_COLUMNS if c not in ("LATITUDE", "LONGITUDE")],
        F.when(imputed, F.col("MEDIAN_LONGITUDE").cast("float")).otherwise(F.col("LONGITUDE")).alias("LONGITUDE"),
        F.when(imputed, F.col("MEDIAN_LATITUDE").cast("float")).otherwise(F.col("LATITUDE")).alias("LATITUDE"),
        imputed.alias("IMPUTED"),
    ).select(*SILVER_COLUMNS, "IMPUTED")


def location_imputation(current: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Fill missing countries, states and cities from the nearest known city within ``max_km``.

    A part is missing when NULL, empty or UNKNOWN; the parts that are present must
    equal the city's.  Known cities have all parts, without padding, and a median
    position.  Distinct positions are matched with the cities of their own and
    the neighbouring grid cells, so the work follows the cities nearby.
    """
    def missing(c: str | Column) -> Column:
        part = F.col(c) if isinstance(c, str) else c
        return F.coalesce(part.isin("", "UNKNOWN"), F.lit(True))

    chord = 2 * math.sin(max_km / (2 * EARTH_RADIUS_KM)) * 1.001
    cells = ["_x", "_y", "_z"]
    known = city_centroids(current).select(
        *[F.col(k).alias(f"_{k}") for k in LOCATION_KEYS], "MEDIAN_LATITUDE", "MEDIAN_LONGITUDE")
    for k in LOCATION_KEYS:
        known = known.where(~missing(f"_{k}") & ~F.col(f"_{k}").rlike(PADDED_PATTERN))
    for name, v in zip(cells, _unit_vector(F.col("MEDIAN_LATITUDE"), F.col("MEDIAN_LONGITUDE"))):
        home = F.floor(v / chord)
        known = known.withColumn(name, F.explode(F.array(home - 1, home, home + 1)))

    place = [*LOCATION_KEYS, "LATITUDE", "LONGITUDE"]
    some_missing = missing("COUNTRY") | missing("STATE") | missing("CITY")
    asked = usable(current).where(some_missing).select(*place).distinct()
    asked = asked.select("*", *[F.floor(v / chord).alias(n) for n, v in
                                zip(cells, _unit_vector(F.col("LATITUDE"), F.col("LONGITUDE")))])
    near = asked.join(known, cells)
    for k in LOCATION_KEYS:
        near = near.where(missing(k) | (F.col(k) == F.col(f"_{k}")))
    km = haversine_km(F.col("LATITUDE"), F.col("LONGITUDE"), F.col("MEDIAN_LATITUDE"), F.col("MEDIAN_LONGITUDE"))
    nearest = (near.withColumn("_km", km).where(F.col("_km") <= max_km).groupBy(*place)
               .agg(F.min(F.struct("_km", *[f"_{k}" for k in LOCATION_KEYS])).alias("_city"))
               .select(*[F.col(c).alias(f"_at_{c}") for c in place], "_city"))
    rows = current.join(nearest, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in place], "left")
    filled = F.col("_city").isNotNull()
    return rows.select(*[F.when(filled, F.col("_city")[f"_{c}"]).otherwise(F.col(c)).alias(c) if c in LOCATION_KEYS
                         else F.col(c) for c in SILVER_COLUMNS], filled.alias("FILLED"))


def geo_outliers(current: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Usable rows farther than ``max_km`` from their city's median position."""
    rows = usable(current)
    joined = _join_city(rows, city_centroids(current))
    dist = haversine_km(F.col("LATITUDE"), F.col("LONGITUDE"), F.col("MEDIAN_LATITUDE"), F.col("MEDIAN_LONGITUDE"))
    return (joined.withColumn("DISTANCE_KM", dist).where(F.col("DISTANCE_KM") > max_km)
            .select("ID", *LOCATION_KEYS, "LATITUDE", "LONGITUDE", "DISTANCE_KM"))


def geo_grid_density(current: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Distinct breweries and rows per grid cell of ``cell_degrees``."""
    lat = F.floor(F.col("LATITUDE") / cell_degrees).cast("int")
    lon = F.floor(F.col("LONGITUDE") / cell_degrees).cast("int")
    return usable(current).groupBy(lat.alias("CELL_LAT"), lon.alias("CELL_LON")).agg(
        F.count_distinct("ID").alias("BREWERIES"), F.count(F.lit(1)).alias("ROWS"))


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    p, l = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def nearby_breweries(current: DataFrame, max_km: float = 0.1) -> DataFrame:
    """Pairs of distinct IDs with usable positions at most ``max_km`` apart, with the least distance.

    Positions become unit vectors; a pair within ``max_km`` differs by at most
    the chord ``t`` in every coordinate.  Cells are ``4t`` wide: each position
    sits in its home cell on one side of the join and, on the other side, in
    its home cell plus the neighbour cells it lies within ``t`` of (3.4 cells
    on average).  The exact haversine distance then filters the candidates.
    Pairs across cities count; pairs are found however crowded a city is.
    """
    chord = 2 * math.sin(max_km / (2 * EARTH_RADIUS_KM)) * 1.001
    cell = 4 * chord
    pos = usable(current).select("ID", "LATITUDE", "LONGITUDE").distinct()
    xyz = _unit_vector(F.col("LATITUDE"), F.col("LONGITUDE"))
    pos = pos.select("ID", "LATITUDE", "LONGITUDE", *[(v / cell).alias(f"_u{i}") for i, v in enumerate(xyz)])
    home = pos.select("*", *[F.floor(F.col(f"_u{i}")).alias(f"_h{i}") for i in range(3)])

    def reach(i: int) -> Column:
        u, h = F.col(f"_u{i}"), F.col(f"_h{i}")
        frac = u - h
        near = F.array(h)
        near = F.when(frac < chord / cell, F.array_union(near, F.array(h - 1))).otherwise(near)
        return F.when(frac > 1 - chord / cell, F.array_union(near, F.array(h + 1))).otherwise(near)

    probe = home
    for i in range(3):
        probe = probe.withColumn(f"_c{i}", F.explode(reach(i)))
    a = home.select(F.col("ID").alias("ID_A"), F.col("LATITUDE").alias("_lat_a"), F.col("LONGITUDE").alias("_lon_a"),
                    *[F.col(f"_h{i}").alias(f"_k{i}") for i in range(3)])
    b = probe.select(F.col("ID").alias("ID_B"), F.col("LATITUDE").alias("_lat_b"), F.col("LONGITUDE").alias("_lon_b"),
                     *[F.col(f"_c{i}").alias(f"_k{i}") for i in range(3)])
    cand = a.join(b, ["_k0", "_k1", "_k2"]).where(F.col("ID_A") < F.col("ID_B"))
    dist = haversine_km(F.col("_lat_a"), F.col("_lon_a"), F.col("_lat_b"), F.col("_lon_b"))
    return (cand.withColumn("DISTANCE_KM", dist).where(F.col("DISTANCE_KM") <= max_km)
            .groupBy("ID_A", "ID_B").agg(F.min("DISTANCE_KM").alias("DISTANCE_KM")))


def location_clusters(current: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign every usable position to one of ``k`` regional clusters (k-means on the unit sphere).

    Spark ML's distributed k-means runs on 3-D unit vectors, so distances do
    not break at the antimeridian.  Returns one row per usable row with its
    CLUSTER and the cluster centre as latitude and longitude.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rows = usable(current).select("ID", *LOCATION_KEYS, "LATITUDE", "LONGITUDE")
    xyz = _unit_vector(F.col("LATITUDE"), F.col("LONGITUDE"))
    feats = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_f").transform(
        rows.select("*", *[v.alias(n) for v, n in zip(xyz, ("_x", "_y", "_z"))]))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_f", predictionCol="CLUSTER").fit(feats)
    spark = current.sparkSession
    centres = spark.createDataFrame(
        [(i, float(math.degrees(math.atan2(c[2], math.hypot(c[0], c[1])))),
          float(math.degrees(math.atan2(c[1], c[0])))) for i, c in enumerate(model.clusterCenters())],
        "CLUSTER int, CENTRE_LATITUDE double, CENTRE_LONGITUDE double")
    out = model.transform(feats).select("ID", *LOCATION_KEYS, "LATITUDE", "LONGITUDE", F.col("CLUSTER").cast("int"))
    return out.join(F.broadcast(centres), "CLUSTER").select(
        "ID", *LOCATION_KEYS, "LATITUDE", "LONGITUDE", "CLUSTER", "CENTRE_LATITUDE", "CENTRE_LONGITUDE")


def position_coverage(current: DataFrame) -> DataFrame:
    """Per country (NULL a value): rows, rows with a usable position, and their share.

    Placeholder (0.0, 0.0), missing and out-of-range positions are not usable;
    the share tells how far the geography reports can be trusted per country.
    """
    return current.groupBy("COUNTRY").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.coalesce(usable_position(), F.lit(False))).alias("USABLE_ROWS"),
    ).withColumn("SHARE", F.col("USABLE_ROWS") / F.col("ROWS"))
