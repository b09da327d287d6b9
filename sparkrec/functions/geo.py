"""Geographic column builders: distances, Earth-centred coordinates and
Web Mercator pixels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius for distances: the WGS-84 equatorial radius in metres.
EARTH_RADIUS_M = 6378137.0

# Web Mercator tile size in pixels at zoom 0.
TILE_SIZE = 256


def haversine_m(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M
) -> Column:
    """Great-circle distance in metres by the haversine formula."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def unit_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates of a point on the unit sphere."""
    p = F.radians(lat)
    lam = F.radians(lon)
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def mercator_pixel(lat: Column, lon: Column, zoom: Column) -> tuple[Column, Column]:
    """Web Mercator pixel position of a point at a zoom level.

    The projection has no finite y at latitude +-90; such a point gets a
    null y instead of failing the job."""
    scale = F.lit(float(TILE_SIZE)) * F.pow(F.lit(2.0), zoom.cast("double"))
    s = F.sin(F.radians(lat))
    x = (lon + F.lit(180.0)) / F.lit(360.0) * scale
    ratio = F.try_divide(F.lit(1.0) + s, F.lit(1.0) - s)
    y = (F.lit(0.5) - F.log(F.when(ratio > 0, ratio)) / F.lit(4.0 * math.pi)) * scale
    return x, y


def corners(min_lat: Column, max_lat: Column, min_lon: Column, max_lon: Column) -> Column:
    """Box corners in the order NE, SE, SW, NW as ``array<struct<lat, lon>>``."""
    def point(lat: Column, lon: Column) -> Column:
        return F.struct(lat.alias("lat"), lon.alias("lon"))

    return F.array(
        point(max_lat, max_lon), point(min_lat, max_lon),
        point(min_lat, min_lon), point(max_lat, min_lon),
    )
