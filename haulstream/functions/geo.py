"""Distances on a spherical Earth. A point is a ``struct<lat, lon>`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def valid_position_or_null(lat: Column, lon: Column) -> Column:
    """Return a GPS point, or null if either coordinate is null, zero (no signal) or out of range."""
    is_valid = (lat != 0) & (lon != 0) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return F.when(is_valid, F.struct(lat.alias("lat"), lon.alias("lon")))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km, or null if either point is null."""
    sin_half_dlat = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(start["lat"]))
        * F.cos(F.radians(end["lat"]))
        * sin_half_dlon**2
    )
    central_angle = 2 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_KM * central_angle)


def cartesian_km(point: Column) -> dict[str, Column]:
    """Convert a point to geocentric x, y and z, which are continuous across the poles and the antimeridian."""
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
