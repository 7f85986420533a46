"""Distances between a cardholder's home and the merchant."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.12


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; the inner term is clamped to 1 (null
    stays null: ``least`` would skip a null argument)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2) - F.radians(lat1)
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def planar_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Equirectangular distance at 111.12 km per degree."""
    dlat = lat1 - lat2
    dlon = (lon1 - lon2) * F.cos(F.radians((lat1 + lat2) / 2))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def planar_km_literal(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """A literal flat-earth variant, kept for comparison with earlier figures.

    It halves the sum of squares instead of taking its root and applies the
    cosine of the mean longitude to the latitude difference.
    """
    dlat = (lat1 - lat2) * F.cos(F.radians((lon1 + lon2) / 2))
    dlon = lon1 - lon2
    return F.lit(KM_PER_DEGREE) * (dlat * dlat + dlon * dlon) / 2
