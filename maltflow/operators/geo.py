"""Geographic operators over brewery points: density, centroids, outliers,
close pairs, nearest neighbours and k-means clusters.

Proximity searches never compare all pairs.  Points are placed in a grid of
cubes in 3-D space (kilometres on the sphere), and a point is only compared
with points of its own and the 26 neighbouring cubes.  A pair closer than the
cube edge along the surface is also closer than the edge in a straight line,
so it always lies in neighbouring cubes: the grid finds every such pair, at
the poles and across the antimeridian too.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltflow.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz
from maltflow.operators.sequence import exact_median

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def chord_km(arc_km: float) -> float:
    """Straight-line length of a surface arc."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def _with_cell(points: DataFrame, edge_km: float) -> DataFrame:
    x, y, z = unit_xyz("latitude", "longitude")
    e = F.lit(edge_km)
    return points.withColumn(
        "_cell", F.struct(F.floor(x / e).alias("x"), F.floor(y / e).alias("y"), F.floor(z / e).alias("z"))
    )


def _neighbour_cells(points: DataFrame, edge_km: float) -> DataFrame:
    """Each point once per cube in its 3 x 3 x 3 neighbourhood."""
    cells = _with_cell(points, edge_km)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    return cells.select(
        "*", F.explode(offsets).alias("_o")
    ).withColumn(
        "_cell",
        F.struct(
            (F.col("_cell.x") + F.col("_o.a")).alias("x"),
            (F.col("_cell.y") + F.col("_o.b")).alias("y"),
            (F.col("_cell.z") + F.col("_o.c")).alias("z"),
        ),
    ).drop("_o")


def grid_density(points: DataFrame) -> DataFrame:
    """Points per one-degree latitude by longitude cell."""
    return points.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("breweries"))


def centroids(points: DataFrame, key: str = "state") -> DataFrame:
    return points.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("breweries"), F.avg("latitude").alias("mean_lat"), F.avg("longitude").alias("mean_lon")
    )


def outliers(points: DataFrame, key: str = "state", degrees: float = 5.0) -> DataFrame:
    """Points further than ``degrees`` in latitude or longitude from their group's median.

    The medians are exact and computed without holding a group in one task."""
    pts = points.where(F.col(key).isNotNull())
    medians = exact_median(pts, key, "latitude", "median_lat").join(exact_median(pts, key, "longitude", "median_lon"), key)
    joined = pts.join(medians, key)
    far = (F.abs(F.col("latitude") - F.col("median_lat")) > degrees) | (
        F.abs(F.col("longitude") - F.col("median_lon")) > degrees
    )
    return joined.where(far).select("id", key, "latitude", "longitude", "median_lat", "median_lon")


def pairs_within(points: DataFrame, km: float) -> DataFrame:
    """All unordered pairs of distinct ids within ``km`` along the surface."""
    edge = max(chord_km(km), 1e-6)
    base = points.select("id", "latitude", "longitude")
    left = _with_cell(base, edge).alias("l")
    right = _neighbour_cells(base, edge).alias("r")
    joined = left.join(right, F.col("l._cell") == F.col("r._cell"))
    d = haversine_km("l.latitude", "l.longitude", "r.latitude", "r.longitude")
    return joined.where(F.col("l.id") < F.col("r.id")).select(
        F.col("l.id").alias("id_a"), F.col("r.id").alias("id_b"), d.alias("distance_km")
    ).where(F.col("distance_km") <= km)


def typical_spacing_km(points: DataFrame) -> float:
    """Rough distance between neighbouring points: one-degree cells (about 111 km
    across) divided by the square root of the points per occupied cell."""
    stats = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(F.struct(F.floor("latitude"), F.floor("longitude"))).alias("cells"),
    ).first()
    if not stats["n"]:
        return 1.0
    return 111.2 / math.sqrt(stats["n"] / max(stats["cells"], 1))


def nearest_neighbours(points: DataFrame, first_edge_km: float | None = None, growth: float = 8.0,
                       among: DataFrame | None = None) -> DataFrame:
    """For every point, the nearest other point (ties to the smaller id) and the distance.

    With ``among`` the nearest is taken from those points instead; a point
    without any gets no row.
    The first cube edge is the points' typical spacing unless given; rounds grow it.  A point is settled in a round when its best
    candidate is no further (in a straight line) than the edge: any closer
    point would then lie in a neighbouring cube and would have been seen.
    Unsettled points go on to the next round; the last round's cubes span
    the whole sphere, so every point is settled exactly."""
    pending = points.select("id", "latitude", "longitude")
    base = pending if among is None else among.select("id", "latitude", "longitude")
    settled = []
    edge = first_edge_km or min(max(typical_spacing_km(base), 0.5), 1000.0)
    while True:
        last = edge >= 2 * EARTH_RADIUS_KM
        q = _neighbour_cells(pending, edge).alias("q")
        c = _with_cell(base, edge).alias("c")
        pairs = q.join(c, F.col("q._cell") == F.col("c._cell")).where(F.col("q.id") != F.col("c.id"))
        d = haversine_km("q.latitude", "q.longitude", "c.latitude", "c.longitude")
        best = pairs.groupBy(F.col("q.id").alias("id")).agg(
            F.min(F.struct(d.alias("distance_km"), F.col("c.id").alias("nearest_id"))).alias("_b")
        ).select("id", F.col("_b.nearest_id").alias("nearest_id"), F.col("_b.distance_km").alias("distance_km"))
        chord = F.lit(2 * EARTH_RADIUS_KM) * F.sin(F.least(F.col("distance_km") / F.lit(2 * EARTH_RADIUS_KM), F.lit(math.pi / 2)))
        best = best.withColumn("_ok", F.lit(True) if last else chord <= F.lit(edge)).checkpoint()
        settled.append(best.where("_ok").drop("_ok"))
        if last:
            break
        pending = pending.join(best.where("_ok").select("id"), "id", "left_anti")
        if pending.isEmpty():
            break
        edge *= growth
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def _assign(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest center (squared planar distance in degrees)."""
    d = F.array(*[
        F.pow(F.col("latitude") - F.lit(a), 2) + F.pow(F.col("longitude") - F.lit(b), 2) for a, b in centers
    ])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans_fixed_point(points: DataFrame, k: int = 12, seed: int = 7, max_rounds: int = 10_000) -> DataFrame:
    """Lloyd's k-means on (latitude, longitude) run to an exact fixed point.

    Starting centers come from Spark ML's k-means (k-means|| seeding); Lloyd
    rounds then continue until no point changes cluster, so every center is
    the mean of its points and every point sits at its nearest center.  Each
    round is one pass over the points and brings back only k small rows."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = points.select("id", "latitude", "longitude").checkpoint()
    if pts.select("latitude", "longitude").distinct().limit(k).count() < k:
        raise ValueError(f"k-means needs at least {k} distinct points")
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="_v").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=20).fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    previous = None
    for _ in range(max_rounds):
        cluster = _assign(centers)
        moved = (cluster != _assign(previous)) if previous is not None else F.lit(True)
        stats = (
            pts.select("latitude", "longitude", cluster.alias("cluster"), moved.alias("_moved"))
            .groupBy("cluster")
            .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"), F.count_if("_moved").alias("moved"))
            .collect()
        )
        means = {r["cluster"]: (r["lat"], r["lon"]) for r in stats}
        if previous is not None and len(means) == k and sum(r["moved"] for r in stats) == 0:
            # No point changed cluster: the centers are the means of their points.
            break
        new_centers = [means.get(i) for i in range(k)]
        if any(c is None for c in new_centers):
            # Reseed an empty cluster with the point furthest from its center.
            far = pts.select(
                "latitude", "longitude",
                F.array_min(F.array(*[F.pow(F.col("latitude") - F.lit(a), 2) + F.pow(F.col("longitude") - F.lit(b), 2)
                                      for a, b in centers])).alias("_m"),
            ).orderBy(F.desc("_m")).first()
            empty = [i for i, c in enumerate(new_centers) if c is None]
            new_centers[empty[0]] = (far["latitude"], far["longitude"])
            for i in empty[1:]:
                new_centers[i] = centers[i]
            previous = None
        else:
            previous = centers
        centers = new_centers
    else:
        raise RuntimeError("k-means did not reach a fixed point")
    lat = F.array(*[F.lit(a) for a, _ in centers])
    lon = F.array(*[F.lit(b) for _, b in centers])
    return pts.select("id", _assign(centers).alias("cluster")).select(
        "id", "cluster", lat[F.col("cluster")].alias("center_lat"), lon[F.col("cluster")].alias("center_lon")
    )
