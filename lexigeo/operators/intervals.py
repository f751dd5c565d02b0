"""Sets of log positions kept as ranges: a log partition without gaps is one row, however long it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets that are compared in one group, so that no task sees a whole log partition.
BLOCK = 4096
RANGE = ["log_partition", "first_offset", "last_offset"]


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same positions as the fewest ranges: overlapping and adjoining ones become one."""
    before = Window.partitionBy("log_partition").orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(False))
    starts = ranges.withColumn("starts", apart.cast("int"))
    so_far = Window.partitionBy("log_partition").orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, 0)
    return starts.withColumn("piece", F.sum("starts").over(so_far)).groupBy("log_partition", "piece").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).select(*RANGE)


def position_ranges(positions: DataFrame) -> DataFrame:
    """The log positions of rows as merged ranges; repeated ones count once, and rows without a position are left out.

    Runs of consecutive offsets are found block by block, and only those runs are merged per log partition.
    """
    distinct = positions.select("log_partition", "log_offset").dropna().distinct().withColumn("block", _block("log_offset"))
    place = F.row_number().over(Window.partitionBy("log_partition", "block").orderBy("log_offset"))
    runs = distinct.withColumn("run", F.col("log_offset") - place).groupBy("log_partition", "block", "run").agg(
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"))
    return merge_ranges(runs.select(*RANGE))


def _match_ranges(rows: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join of rows with the ranges that hold their log position.

    Ranges are cut to the stretch of the log that the rows span, and then into blocks, so that this is an equi-join.
    """
    spans = rows.groupBy("log_partition").agg(F.min("log_offset").alias("low"), F.max("log_offset").alias("high"))
    near = ranges.join(spans, "log_partition").where("last_offset >= low AND first_offset <= high").select(
        F.col("log_partition").alias("__partition"), F.greatest("first_offset", "low").alias("__first"),
        F.least("last_offset", "high").alias("__last"))
    blocks = near.withColumn("__block", F.explode(F.sequence(_block("__first"), _block("__last"))))
    inside = [F.col("log_partition") == F.col("__partition"), _block("log_offset") == F.col("__block"),
              F.col("log_offset").between(F.col("__first"), F.col("__last"))]
    return rows.join(blocks, inside, how)


def outside_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows whose log position lies in none of the ranges."""
    return _match_ranges(rows, ranges, "left_anti")


def inside_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows whose log position lies in one of the ranges."""
    return _match_ranges(rows, ranges, "left_semi")


def missing_ranges(ranges: DataFrame) -> DataFrame:
    """The gaps between merged ranges of each log partition."""
    following = F.lead("first_offset").over(Window.partitionBy("log_partition").orderBy("first_offset"))
    gaps = ranges.select("log_partition", (F.col("last_offset") + 1).alias("first_offset"), (following - 1).alias("last_offset"))
    return gaps.where("last_offset IS NOT NULL")
