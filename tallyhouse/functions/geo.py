"""Geospatial expressions on a spherical Earth. Positions are ``lat``/``lon`` structs in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0


def valid_position(lat_col: str, lon_col: str) -> Column:
    """Return a position struct, or null if it is missing, out of range or the (0, 0) placeholder."""
    lat, lon = col(lat_col), col(lon_col)
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))


def distance_km(a: Column, b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is accurate at short range."""
    lat_term = F.pow(sin(radians(b["lat"] - a["lat"]) / 2), 2)
    lon_term = F.pow(sin(radians(b["lon"] - a["lon"]) / 2), 2)
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(position: Column) -> list[Column]:
    """Convert to Earth-centred Cartesian coordinates, avoiding pole and antimeridian edge cases."""
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    unit_vector = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    return [EARTH_RADIUS_KM * component for component in unit_vector]
