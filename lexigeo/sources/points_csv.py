"""Headerless ``lat,lon`` points CSV, as the heat-map page reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A field must read wholly as a decimal number (optional exponent), blanks trimmed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number_text(x: Column) -> Column:
    """Decimal spelling that reads back to the same double ('nan' for NaN)."""
    return F.when(F.isnan(x), F.lit("nan")).otherwise(x.cast("string"))


def point_line(lat: Column, lon: Column) -> Column:
    return F.concat(_number_text(lat), F.lit(","), _number_text(lon))


def write_points(points: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``lat,lon`` line per row, latitude first."""
    points.select(point_line(F.col("lat"), F.col("lon")).alias("value")).write.mode("overwrite").text(path)


def parse_point_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Keep lines of exactly two finite decimal fields; (lat, lon) as doubles."""
    fields = F.split(F.col(col), ",")
    a, b = F.trim(F.get(fields, 0)), F.trim(F.get(fields, 1))
    ok = ((F.trim(F.col(col)) != "") & (F.size(fields) == 2) & a.rlike(DECIMAL_PATTERN) & b.rlike(DECIMAL_PATTERN))
    kept = lines.filter(F.coalesce(ok, F.lit(False))).select(a.cast("double").alias("lat"),
                                                            b.cast("double").alias("lon"))
    finite = ~F.isnan("lat") & ~F.isnan("lon") & (F.abs("lat") != float("inf")) & (F.abs("lon") != float("inf"))
    return kept.filter(finite)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read a points CSV folder or file: blank and malformed lines are dropped."""
    return parse_point_lines(spark.read.text(path))
