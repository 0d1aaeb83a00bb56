"""Great-circle distance as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackspark.spec import EARTH_RADIUS_KM


def wrap_longitude(lon: Column) -> Column:
    """The longitude, or difference of two, moved by whole turns into [-180, 180)."""
    return lon - 360 * F.floor((lon + 180) / 360)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km by the haversine formula.

    The inner term is clamped to [0, 1] so rounding cannot leave the domain of asin or sqrt;
    NULL and NaN inputs pass through as NULL and NaN.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    clamped = F.when(F.isnan(a), a).when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(clamped))
