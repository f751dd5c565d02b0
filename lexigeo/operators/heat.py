"""Heat-map aggregation: Web Mercator pixels, square bins and drawing intensity.

Bins are anchored at pixel (0, 0) of the world, not at a viewer's screen, so
the grid of a zoom level is the same for every viewer and every row order.
Counts are carried as weights, never expanded into points.  Bin centres are
rounded weighted means computed in integer arithmetic, so they do not depend
on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from lexigeo.functions.geohash import cells_covering
from lexigeo.functions.mercator import map_x, map_y, pixel_x, pixel_y, place_on_earth, place_on_map


@dataclass(frozen=True)
class View:
    """The pixels of a map section on screen, with a margin from which heat still shines in."""

    left: int
    top: int
    width: int
    height: int
    zoom: int
    margin: int

    @classmethod
    def around(cls, lat: float, lon: float, zoom: int, width: int = 1280, height: int = 720, radius: int = 100,
               blur: int = 15) -> View:
        x, y = place_on_map(lat, lon, zoom)
        return cls(math.floor(x - width / 2 + 0.5), math.floor(y - height / 2 + 0.5), width, height, zoom, radius + blur)

    @classmethod
    def between(cls, south: float, west: float, north: float, east: float, zoom: int, radius: int = 100, blur: int = 15) -> View:
        """The section from one corner to the other."""
        left, top = (math.floor(v + 0.5) for v in place_on_map(north, west, zoom))
        right, bottom = (math.floor(v + 0.5) for v in place_on_map(south, east, zoom))
        return cls(left, top, right - left, bottom - top, zoom, radius + blur)

    def holds(self, px: Column, py: Column) -> Column:
        return (px.between(self.left - self.margin, self.left + self.width + self.margin)
                & py.between(self.top - self.margin, self.top + self.height + self.margin))

    def cells(self, at_most: int = 32) -> list[str]:
        """Geohash cells that cover the section: any point in it has a cell beginning with one of them."""
        far = self.margin + 1  # pixels are rounded
        north, west = place_on_earth(self.left - far, self.top - far, self.zoom)
        south, east = place_on_earth(self.left + self.width + far, self.top + self.height + far, self.zoom)
        return cells_covering(south, west, north, east, at_most)


def within_cells(rows: DataFrame, areas: Sequence[str], cell: str = "cell") -> DataFrame:
    """The rows whose cell lies in one of the areas, which all have the same length.

    A plain predicate on the cell, so it reaches the scan or the rows that cells are counted from.
    """
    return rows.where(F.substring(cell, 1, len(areas[0])).isin(list(areas)))


def project_points(points: DataFrame, zoom: int = 10, view: View | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Whole world pixels (px, py) of each point at a zoom level, or at a view's and only those that it holds."""
    zoom = view.zoom if view else zoom
    df = points.select(*keep, pixel_x(F.col("lon"), zoom).alias("px"), pixel_y(F.col("lat"), zoom).alias("py"))
    return df.where(view.holds(F.col("px"), F.col("py"))) if view else df


def heat_grid(points: DataFrame, radius: int = 100, blur: int = 15, weight: str | None = None,
              keys: Sequence[str] = ()) -> DataFrame:
    """Bin pixels into squares of side (radius + blur) / 2 with total weight and weighted centre."""
    side = (radius + blur) / 2.0
    w = F.col(weight) if weight else F.lit(1).cast("long")
    integral = weight is None or isinstance(points.schema[weight].dataType, (IntegralType,)) or (
        isinstance(points.schema[weight].dataType, DecimalType) and points.schema[weight].dataType.scale == 0)
    binned = points.select(*keys, F.floor(F.col("px") / side).cast("long").alias("gx"),
                           F.floor(F.col("py") / side).cast("long").alias("gy"),
                           F.col("px").cast("long").alias("px"), F.col("py").cast("long").alias("py"),
                           (w.cast("long") if integral else w.cast("double")).alias("__w"))
    sums = binned.groupBy(*keys, "gx", "gy").agg(
        F.sum("__w").alias("__sw"), F.sum(F.col("px") * F.col("__w")).alias("__sx"),
        F.sum(F.col("py") * F.col("__w")).alias("__sy"))
    if integral:
        x = F.expr("(2 * __sx + __sw) div (2 * __sw)")
        y = F.expr("(2 * __sy + __sw) div (2 * __sw)")
    else:
        x = F.floor(F.col("__sx") / F.col("__sw") + 0.5)
        y = F.floor(F.col("__sy") / F.col("__sw") + 0.5)
    return sums.filter(F.col("__sw") > 0).select(
        *keys, "gx", "gy", x.cast("long").alias("x"), y.cast("long").alias("y"),
        F.col("__sw").cast("double").alias("weight"))


def zoom_factor(zoom: int, max_zoom: int = 19) -> float:
    """2^-k with k = max_zoom - zoom clamped to [0, 12]."""
    k = min(max(max_zoom - zoom, 0), 12)
    return 2.0 ** -k


def heat_intensity(grid: DataFrame, zoom: int = 10, max_zoom: int = 19, cap: float = 1.0,
                   min_opacity: float = 0.05, keys: Sequence[str] = (), keep_weight: bool = True) -> DataFrame:
    """Scale bin weights for the zoom level, cap them, and derive the drawing opacity.

    With a ``zoom`` column among the keys, each bin has its own level.
    """
    levels = range(max_zoom + 1)
    factor = (F.get(F.array(*[F.lit(zoom_factor(z, max_zoom)) for z in levels]), F.least("zoom", F.lit(max_zoom)))
              if "zoom" in keys else F.lit(zoom_factor(zoom, max_zoom)))
    intensity = F.least(F.col("weight") * factor, F.lit(float(cap)))
    out = grid.withColumn("intensity", intensity).withColumn(
        "opacity", F.greatest(F.col("intensity") / F.lit(float(cap)), F.lit(float(min_opacity))))
    cols = [*keys, "gx", "gy", "x", "y"] + (["weight"] if keep_weight else []) + ["intensity", "opacity"]
    return out.select(*cols)


def heat_map(weighted: DataFrame, zoom: int = 10, radius: int = 100, blur: int = 15, max_zoom: int = 19,
             cap: float = 1.0, min_opacity: float = 0.05, weight: str = "n", view: View | None = None) -> DataFrame:
    """Heat map of weighted points (lat, lon, n): projection, binning and intensity.

    With a ``view``, its zoom level counts, and only points in or near its section.
    """
    zoom = view.zoom if view else zoom
    points = project_points(weighted, zoom, view, keep=(weight,))
    grid = heat_grid(points, radius=radius, blur=blur, weight=weight)
    return heat_intensity(grid, zoom=zoom, max_zoom=max_zoom, cap=cap, min_opacity=min_opacity)


def heat_layers(points: DataFrame, zooms: Sequence[int] = range(20), radius: int = 100, blur: int = 15,
                max_zoom: int = 19, cap: float = 1.0, min_opacity: float = 0.05) -> DataFrame:
    """The heat map of points (lat, lon) at every zoom level, from one scan.

    Points are first counted by half pixel of the deepest level, which tells their pixels at all others; only
    those counts are then binned once per level.
    """
    deepest = max(zooms)
    places = points.groupBy(F.floor(map_x(F.col("lon"), deepest + 1)).alias("x"), F.floor(map_y(F.col("lat"), deepest + 1)).alias("y")
                            ).agg(F.count(F.lit(1)).alias("n"))
    levels = places.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    pixel = "shiftright(shiftright({}, {} - zoom) + 1, 1) AS p{}"
    grid = heat_grid(levels.selectExpr("zoom", "n", *(pixel.format(c, deepest, c) for c in "xy")), radius, blur, "n", ("zoom",))
    return heat_intensity(grid, max_zoom=max_zoom, cap=cap, min_opacity=min_opacity, keys=("zoom",))
