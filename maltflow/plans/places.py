"""Geography and entity jobs over the active breweries of the newest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltflow.functions.geo import usable_coordinates
from maltflow.functions.text import city_key, name_key, national_phone, normal_type, state_key, web_host
from maltflow.operators import entity, geo
from maltflow.operators.clean import blank_to_null
from maltflow.operators.snapshot import active_breweries, latest_rows
from maltflow.sources.tables import brewery_feed


def _active(spark: SparkSession, root: str, *cols) -> DataFrame:
    feed = brewery_feed(spark, root).select("id", "run_id", "fetched_at", "page", *cols)
    return active_breweries(feed)


def _located(spark: SparkSession, root: str, *cols) -> DataFrame:
    """Active breweries with usable coordinates."""
    return _active(spark, root, "latitude", "longitude", *cols).where(usable_coordinates())


def geo_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Active breweries per one-degree latitude by longitude cell."""
    return geo.grid_density(_located(spark, root))


def state_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean position and number of located active breweries per state."""
    return geo.centroids(_located(spark, root, "state"), "state")


def coordinate_outliers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Active breweries more than five degrees from their state's median position."""
    return geo.outliers(_located(spark, root, "state"), "state", 5.0)


def nearby_brewery_pairs(spark: SparkSession, root: str, km: float = 1.0) -> DataFrame:
    """All pairs of active breweries within one kilometre of each other."""
    return geo.pairs_within(_located(spark, root), km)


def nearest_brewery(spark: SparkSession, root: str) -> DataFrame:
    """For every located active brewery, its nearest other brewery and the distance."""
    return geo.nearest_neighbours(_located(spark, root))


def geo_kmeans_clusters(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """Twelve geographic clusters of the located active breweries (a k-means fixed point)."""
    return geo.kmeans_fixed_point(_located(spark, root), k=k)


_LOCATED_SQL = """
WITH latest AS (SELECT * FROM brewery_feed WHERE run_id = (SELECT max(run_id) FROM brewery_feed)),
active AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC) rn FROM latest)
  WHERE rn = 1
), located AS (
  SELECT * FROM active
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
)
"""

GEO_GRID_DENSITY_SQL = _LOCATED_SQL + """
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS breweries
FROM located GROUP BY 1, 2
"""

STATE_CENTROIDS_SQL = _LOCATED_SQL + """
SELECT state, CAST(count(*) AS BIGINT) AS breweries, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon
FROM located WHERE state IS NOT NULL GROUP BY state
"""

COORDINATE_OUTLIERS_BY_STATE_SQL = _LOCATED_SQL + """
, med AS (
  SELECT state, median(latitude) AS median_lat, median(longitude) AS median_lon
  FROM located WHERE state IS NOT NULL GROUP BY state
)
SELECT id, state, latitude, longitude, median_lat, median_lon
FROM located JOIN med USING (state)
WHERE abs(latitude - median_lat) > 5 OR abs(longitude - median_lon) > 5
"""

_HAVERSINE = """2 * 6371.0088 * asin(sqrt(least(1.0,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

NEARBY_BREWERY_PAIRS_SQL = _LOCATED_SQL + f"""
SELECT a.id AS id_a, b.id AS id_b, {_HAVERSINE} AS distance_km
FROM located a JOIN located b ON a.id < b.id
WHERE {_HAVERSINE} <= 1.0
"""

NEAREST_BREWERY_SQL = _LOCATED_SQL + f"""
SELECT id, nearest_id, distance_km FROM (
  SELECT a.id AS id, b.id AS nearest_id, {_HAVERSINE} AS distance_km,
         row_number() OVER (PARTITION BY a.id ORDER BY {_HAVERSINE}, b.id) AS rn
  FROM located a JOIN located b ON a.id <> b.id
) WHERE rn = 1
"""


def duplicate_name_city_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Active breweries listed under several ids with the same name and city."""
    keyed = _active(spark, root, "name", "city").select(
        name_key("name").alias("name_key"), city_key("city").alias("city_key"), "id"
    )
    usable = keyed.where((F.col("name_key") != "") & F.col("city_key").isNotNull())
    return entity.shared_key_groups(usable, ["name_key", "city_key"]).select("name_key", "city_key", "id", "group_size")


def fuzzy_duplicate_breweries(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of active breweries in the same state with nearly the same name
    (Jaccard index of name trigrams at least 0.8)."""
    keyed = _active(spark, root, "name", "state").select(
        "id", name_key("name").alias("_name"), state_key("state").alias("_state")
    )
    records = keyed.where(F.col("_state").isNotNull() & F.col("_name").isNotNull()).select(
        "id", "_state", trigrams_of("_name")
    )
    return entity.similar_pairs(records, "_state", "_grams", 4, 5)


def trigrams_of(col: str) -> F.Column:
    return entity.trigrams(col).alias("_grams")


def shared_contact_components(spark: SparkSession, root: str) -> DataFrame:
    """Active breweries linked, directly or through others, by a shared phone or web host."""
    active = _active(spark, root, "phone", "website_url")
    keys = active.select(
        "id",
        F.concat(F.lit("phone:"), national_phone("phone")).alias("_p"),
        F.concat(F.lit("host:"), web_host("website_url")).alias("_h"),
    )
    edges = keys.select("id", F.explode(F.array("_p", "_h")).alias("key")).where(F.col("key").isNotNull())
    comps = entity.connected_components(edges)
    return comps.where(F.col("size") >= 2)


def brewery_type_imputation(spark: SparkSession, root: str) -> DataFrame:
    """A predicted type for each active brewery whose type is missing, learnt from
    the active breweries whose type is known (naive Bayes over name words)."""
    active = _active(spark, root, "name", "brewery_type").withColumn("normal_type", normal_type("brewery_type"))
    labelled = active.where(F.col("normal_type") != "unknown")
    model = entity.fit_type_model(labelled)
    unknown = active.where(F.col("normal_type") == "unknown")
    return entity.predict_types(model, unknown).select("id", "predicted_type")


def missing_state_recovery(spark: SparkSession, root: str) -> DataFrame:
    """A state for every brewery whose current row has none: its province, else the state of the nearest brewery."""
    current = latest_rows(
        brewery_feed(spark, root).select("id", "state", "state_province", "latitude", "longitude", "run_id", "fetched_at", "page"),
        ["id"], ["run_id", "fetched_at", "page"])
    has_state, province = F.coalesce(F.col("state") != "", F.lit(False)), blank_to_null("state_province")
    missing = current.where(~has_state).select("id", province.alias("_province"), "latitude", "longitude").checkpoint()
    known = current.where(has_state).select("id", "state", "latitude", "longitude").checkpoint()
    lost = missing.where(F.col("_province").isNull() & usable_coordinates())
    nearest = geo.nearest_neighbours(lost, among=known.where(usable_coordinates()))
    found = nearest.join(known.select(F.col("id").alias("nearest_id"), "state"), "nearest_id").select("id", "state")
    source = F.when(F.col("_province").isNotNull(), "state_province").when(F.col("state").isNotNull(), "nearest").otherwise("none")
    return missing.join(found, "id", "left").select("id", F.coalesce("_province", "state").alias("recovered_state"), source.alias("source"))


MISSING_STATE_RECOVERY_SQL = f"""
WITH current_rows AS (
  SELECT *, coalesce(state, '') <> '' AS has_state,
         latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS usable
  FROM brewery_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, fetched_at DESC, page DESC) = 1
), nearest AS (
  SELECT a.id, b.state FROM current_rows a JOIN current_rows b ON b.has_state AND b.usable
  WHERE NOT a.has_state AND a.usable AND coalesce(a.state_province, '') = ''
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY {_HAVERSINE}, b.id) = 1
)
SELECT c.id, coalesce(nullif(c.state_province, ''), n.state) AS recovered_state,
       CASE WHEN c.state_province <> '' THEN 'state_province' WHEN n.state IS NOT NULL THEN 'nearest' ELSE 'none' END AS source
FROM current_rows c LEFT JOIN nearest n ON c.id = n.id WHERE NOT c.has_state
"""
