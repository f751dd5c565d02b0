"""Geotagging, cell centres, coordinate and cell validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigeo.functions.geohash import CELL_PATTERN, is_valid_cell, valid_coordinates, with_cell_centre, with_geohash

ON_INVALID = ("drop", "flag", "raise")


def check_coordinates(df: DataFrame, on_invalid: str = "flag", lat: str = "lat", lon: str = "lon",
                      flag: str = "ok") -> DataFrame:
    """Validate lat in [-90, 90] and lon in [-180, 180] (ends included, not NaN).

    ``flag`` adds a boolean column, ``drop`` keeps only valid rows and
    ``raise`` fails the job on the first invalid row.
    """
    ok = F.coalesce(valid_coordinates(F.col(lat), F.col(lon)), F.lit(False))
    if on_invalid == "flag":
        return df.withColumn(flag, ok)
    if on_invalid == "drop":
        return df.filter(ok)
    if on_invalid == "raise":
        msg = F.concat(F.lit("invalid coordinates: "), F.coalesce(F.col(lat).cast("string"), F.lit("null")),
                       F.lit(", "), F.coalesce(F.col(lon).cast("string"), F.lit("null")))
        return df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(msg)))
    raise ValueError(f"on_invalid must be one of {ON_INVALID}")


def check_cells(df: DataFrame, on_invalid: str = "flag", cell: str = "cell", flag: str = "valid") -> DataFrame:
    """Validate geohash cell strings (non-empty, lower-case geohash alphabet)."""
    ok = is_valid_cell(F.col(cell))
    if on_invalid == "flag":
        return df.withColumn(flag, ok)
    if on_invalid == "drop":
        return df.filter(ok)
    if on_invalid == "raise":
        msg = F.concat(F.lit("invalid geohash cell: "), F.coalesce(F.col(cell), F.lit("null")))
        return df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(msg)))
    raise ValueError(f"on_invalid must be one of {ON_INVALID}")


def require_cells(cells: Iterable[str]) -> list[str]:
    """Validate a user-supplied cell list before it narrows a query."""
    import re

    pattern = re.compile(CELL_PATTERN.replace(r"\z", r"\Z"))
    out = list(cells)
    bad = [c for c in out if not isinstance(c, str) or not pattern.match(c)]
    if bad:
        raise ValueError(f"invalid geohash cells: {bad[:5]}")
    return out


def geotag(df: DataFrame, precision: int = 12, lat: str = "lat", lon: str = "lon", out: str = "cell") -> DataFrame:
    """Add each row's geohash cell; rows with invalid coordinates get null."""
    return with_geohash(df, lat=lat, lon=lon, precision=precision, out=out)


def cell_centres(cells: DataFrame, cell: str = "cell") -> DataFrame:
    """Add each cell's centre as (lat, lon)."""
    return with_cell_centre(cells, cell=cell)


def validate_cell_strings(candidates: DataFrame, col: str = "candidate") -> DataFrame:
    return candidates.select(col, is_valid_cell(F.col(col)).alias("valid"))
