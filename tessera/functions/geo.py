"""Great-circle distance and grid cells for proximity joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The inner term is clamped to 1 before ``asin`` so rounding can never turn
    antipodal points into NaN.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = F.radians(_c(lat2) - _c(lat1))
    dlmb = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    return 2 * F.lit(radius_km) * F.asin(F.when(root > 1, F.lit(1.0)).otherwise(root))


def unit_vector(lat, lon) -> list[Column]:
    """The point on the unit sphere at a latitude and longitude in degrees."""
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    return [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]


def lat_band_height_deg(radius_km: float, earth_km: float = EARTH_RADIUS_KM) -> float:
    """Height in degrees of a latitude band at least ``radius_km`` tall."""
    return math.degrees(radius_km / earth_km) * 1.0001


def lat_band(lat, band_deg: float) -> Column:
    return F.floor((_c(lat) + 90.0) / F.lit(band_deg)).cast("long")


def lon_cells_in_band(band: Column, band_deg: float, radius_km: float,
                      earth_km: float = EARTH_RADIUS_KM) -> Column:
    """Number of longitude cells in a band, each at least ``radius_km`` wide.

    Widths are taken at the most poleward latitude a neighbouring point can
    have (band edge plus one band), so two points within the radius are never
    more than one cell apart in either band's grid; near the poles a band is
    one cell.
    """
    lo = band * F.lit(band_deg) - 90.0
    hi = lo + F.lit(band_deg)
    worst = F.least(F.greatest(F.abs(lo), F.abs(hi)) + F.lit(band_deg), F.lit(90.0))
    ang = F.lit(radius_km / earth_km)
    cos_w = F.cos(F.radians(worst))
    # longitude span of the radius at the worst latitude: asin(sin(d/R) / cos(lat))
    ratio = F.sin(ang) / cos_w
    span = F.when((cos_w <= 0) | (ratio >= 1), F.lit(360.0)).otherwise(F.degrees(F.asin(ratio)) * 1.0001)
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) / span)).cast("long")


def lon_cell(lon, cells: Column) -> Column:
    frac = (_c(lon) + 180.0) / 360.0
    return F.pmod(F.floor(frac * cells).cast("long"), cells)
