"""Spherical Lambert conformal conic projection of the weather grid.

One standard parallel at 50 degrees north, central meridian 8 degrees east,
origin at (8E, 50N), sphere radius 6,371,229 m; no false easting or northing.
Both directions are closed-form column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Projection constants of the weather grid.
RADIUS_M = 6371229.0
PHI0_DEG = 50.0
LON0_DEG = 8.0

_PHI0 = math.radians(PHI0_DEG)
N = math.sin(_PHI0)
F_CONST = math.cos(_PHI0) * math.tan(math.pi / 4 + _PHI0 / 2) ** N / N
RHO0 = RADIUS_M * F_CONST / math.tan(math.pi / 4 + _PHI0 / 2) ** N


def _c(v):
    return v if isinstance(v, Column) else F.col(v)


def project(lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """Longitude/latitude in degrees to grid metres (x, y)."""
    rho = F.lit(RADIUS_M * F_CONST) / F.pow(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2), F.lit(N))
    theta = F.lit(N) * F.radians(_c(lon) - F.lit(LON0_DEG))
    return rho * F.sin(theta), F.lit(RHO0) - rho * F.cos(theta)


def unproject(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Grid metres (x, y) to longitude/latitude in degrees (inverse of :func:`project`)."""
    dy = F.lit(RHO0) - _c(y)
    rho = F.sqrt(_c(x) * _c(x) + dy * dy)
    theta = F.atan2(_c(x), dy)
    lon = F.lit(LON0_DEG) + F.degrees(theta / F.lit(N))
    lat = F.degrees(F.lit(2.0) * F.atan(F.pow(F.lit(RADIUS_M * F_CONST) / rho, F.lit(1.0 / N)))
                    - F.lit(math.pi / 2))
    return lon, lat


def project_point(lon: float, lat: float) -> tuple[float, float]:
    """Plain-Python forward projection, for tests and small lookups."""
    rho = RADIUS_M * F_CONST / math.tan(math.pi / 4 + math.radians(lat) / 2) ** N
    theta = N * math.radians(lon - LON0_DEG)
    return rho * math.sin(theta), RHO0 - rho * math.cos(theta)
