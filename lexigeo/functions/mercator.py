"""Web Mercator pixel projection, as tiled web maps place points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_SIZE = 256
MAX_MERCATOR_LAT = 85.0511287798  # latitude limit of the square Web Mercator world


def world_size(zoom: int) -> float:
    return float(TILE_SIZE * 2 ** zoom)


def map_x(lon: Column, zoom: int) -> Column:
    """World pixels east of the map's edge, not rounded."""
    return F.lit(world_size(zoom)) * (lon + 180.0) / 360.0


def map_y(lat: Column, zoom: int) -> Column:
    """World pixels south of the map's edge, not rounded; latitudes are clamped to the Mercator limit."""
    clamped = F.least(F.greatest(lat, F.lit(-MAX_MERCATOR_LAT)), F.lit(MAX_MERCATOR_LAT))
    merc = F.log(F.tan(F.lit(math.pi / 4) + clamped * F.lit(math.pi / 360)))
    return F.lit(world_size(zoom)) * (0.5 - merc / F.lit(2 * math.pi))


def pixel_x(lon: Column, zoom: int) -> Column:
    """Whole world-pixel column of a longitude."""
    return F.floor(map_x(lon, zoom) + 0.5)


def pixel_y(lat: Column, zoom: int) -> Column:
    """Whole world-pixel row of a latitude."""
    return F.floor(map_y(lat, zoom) + 0.5)


def place_on_map(lat: float, lon: float, zoom: int) -> tuple[float, float]:
    """World pixels (x, y) of a single point, not rounded."""
    lat = min(max(lat, -MAX_MERCATOR_LAT), MAX_MERCATOR_LAT)
    merc = math.log(math.tan(math.pi / 4 + lat * math.pi / 360))
    return world_size(zoom) * (lon + 180) / 360, world_size(zoom) * (0.5 - merc / (2 * math.pi))


def place_on_earth(x: float, y: float, zoom: int) -> tuple[float, float]:
    """(lat, lon) of world pixels."""
    lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y / world_size(zoom)))))
    return lat, x / world_size(zoom) * 360 - 180
