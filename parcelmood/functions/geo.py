"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the great-circle distance in km between two points given in degrees, or null if any input is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    # Floating-point error can push the value outside [0, 1] near the poles and antipode. The clamp ignores nulls.
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    has_coordinates = (lat_a + lng_a + lat_b + lng_b).isNotNull()
    return F.when(has_coordinates, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))
