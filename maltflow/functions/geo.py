"""Coordinate expressions: validity, great-circle distance, points in space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltflow.functions.columns import as_column

# Mean Earth radius in kilometres used for all distances.
EARTH_RADIUS_KM = 6371.0088


def usable_coordinates(lat="latitude", lon="longitude") -> Column:
    """Both present, within [-90, 90] and [-180, 180], and not both zero."""
    lat, lon = as_column(lat), as_column(lon)
    return (
        lat.isNotNull() & lon.isNotNull()
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )


def coordinate_class(lat="latitude", lon="longitude") -> Column:
    """'missing', 'zero', 'out_of_range' or 'valid', checked in that order."""
    lat, lon = as_column(lat), as_column(lon)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
        .otherwise(F.lit("valid"))
    )


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(as_column(lat1)), F.radians(as_column(lat2))
    dp = p2 - p1
    dl = F.radians(as_column(lon2)) - F.radians(as_column(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_xyz(lat="latitude", lon="longitude"):
    """Cartesian coordinates, in kilometres, of a point on the sphere."""
    p, l = F.radians(as_column(lat)), F.radians(as_column(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
