"""Questions answered from a count store: timelines, totals, maps and points.

A store is either the exact cube ``(word, cell, minute, n)`` or a sketch with
its cell registry (see :mod:`lexigeo.operators.sketch`).  Query words are
normalised like post text, so ``The`` and ``the`` give one answer.  Word and
minute filters are plain column predicates, so they reach the cube's parquet
scan (partition pruning on the day, row-group skipping on the word).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigeo.functions.text import normalise_word
from lexigeo.functions.timefmt import minute_floor, minute_label, ts_literal
from lexigeo.operators.cube import count_key_col
from lexigeo.operators.geo import cell_centres, require_cells
from lexigeo.operators.ordering import number_rows

# Rows generated per chunk when a count is expanded into repeated points.
EXPAND_CHUNK = 4096


def query_word(word: str, normalize: bool = True) -> Column:
    """The query word as a (constant-folded) column, normalised unless asked not to."""
    return normalise_word(F.lit(word)) if normalize else F.lit(word)


def minute_count(start, end) -> int:
    s, e = minute_floor(start), minute_floor(end)
    return int((e - s) / timedelta(minutes=1)) + 1 if e >= s else 0


def minute_spine(spark: SparkSession, start, end) -> DataFrame:
    """Every minute from start to end, both included; no rows for a reversed range."""
    s = minute_floor(start)
    n = minute_count(start, end)
    return spark.range(n).select(F.timestamp_seconds(F.lit(int(s.timestamp())) + F.col("id") * 60)
                                 .alias("minute"))


def _in_range(cube: DataFrame, word: Column, start, end) -> DataFrame:
    s, e = minute_floor(start), minute_floor(end)
    return cube.filter((F.col("word") == word) & F.col("minute").between(ts_literal(s), ts_literal(e)))


def _narrow_to_cells(df: DataFrame, cells) -> DataFrame:
    if cells is None:
        return df
    if isinstance(cells, DataFrame):
        listed = cells.select(F.col("cell")).filter(
            F.when(F.col("cell").rlike(r"^[0-9b-hjkmnp-z]+\z"), F.lit(True))
             .otherwise(F.raise_error(F.concat(F.lit("invalid geohash cell: "), F.coalesce(F.col("cell"), F.lit("null"))))))
        return df.join(listed.distinct(), "cell", "left_semi")
    return df.filter(F.col("cell").isin(require_cells(cells)))


def word_timeline(cube: DataFrame, word: str, start, end, cells: Iterable[str] | DataFrame | None = None,
                  normalize: bool = True) -> DataFrame:
    """Occurrences of a word in each minute of [start, end], zeros included, ascending.

    Summed over all cells, or only over ``cells`` (a list of geohash strings
    or a DataFrame with a ``cell`` column), which are validated first.
    """
    spark = cube.sparkSession
    sel = _narrow_to_cells(_in_range(cube, query_word(word, normalize), start, end), cells)
    counts = sel.groupBy("minute").agg(F.sum("n").alias("__n"))
    return (minute_spine(spark, start, end).join(counts, "minute", "left")
            .select("minute", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("minute"))


def word_total(cube: DataFrame, word: str, start, end, normalize: bool = True) -> DataFrame:
    """One row: the normalised word and its total over [start, end]; 0 when absent."""
    w = query_word(word, normalize)
    return (_in_range(cube, w, start, end).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
            .select(w.alias("word"), "n"))


def probe_grid(registry: DataFrame, word: str, start, end, normalize: bool = True) -> DataFrame:
    """Every (cell, minute) a sketch-backed range query looks up, with its count key.

    Generated per registry cell by exploding the minute sequence, so no join is
    involved; a reversed range gives no rows.
    """
    s, e = minute_floor(start), minute_floor(end)
    w = query_word(word, normalize)
    cells = registry.select("cell").filter(F.col("cell").isNotNull()).distinct()
    if e < s:
        cells = cells.filter(F.lit(False))
        minutes = F.array().cast("array<timestamp>")
    else:
        minutes = F.sequence(ts_literal(s), ts_literal(e), F.expr("INTERVAL 1 MINUTE"))
    grid = cells.select(w.alias("word"), "cell", F.explode(minutes).alias("minute"))
    return grid.select("word", "cell", "minute", count_key_col().alias("count_key"))


def word_cell_counts(cube: DataFrame, registry: DataFrame, word: str, start, end,
                     normalize: bool = True) -> DataFrame:
    """Count of the word in every registry cell and minute of the range, with cell centres."""
    grid = probe_grid(registry, word, start, end, normalize)
    counts = (_in_range(cube, query_word(word, normalize), start, end)
              .groupBy("cell", "minute").agg(F.sum("n").alias("__n")))
    rows = grid.join(counts, ["cell", "minute"], "left").select(
        "cell", "minute", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("n"))
    return cell_centres(rows).select("cell", "lat", "lon", "minute", "n")


def word_map(cube: DataFrame, word: str, minute, normalize: bool = True) -> DataFrame:
    """Cells where the word was used in one minute, with centre and count; zeros give no row."""
    m = minute_floor(minute)
    sel = _in_range(cube, query_word(word, normalize), m, m)
    counts = sel.groupBy("cell").agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") > 0)
    return cell_centres(counts).select("cell", "lat", "lon", "n")


def top_cells(cube: DataFrame, word: str, start, end, normalize: bool = True) -> DataFrame:
    """Cells with uses of the word in [start, end], numbered by count, equal counts by cell.

    However many cells there are, no task numbers them all.
    """
    used = _in_range(cube, query_word(word, normalize), start, end).groupBy("cell").agg(F.sum("n").cast("long").alias("n"))
    return cell_centres(number_rows(used, [F.desc("n"), F.asc("cell")], "place_no")).select("place_no", "cell", "lat", "lon", "n")


def expand_points(weighted: DataFrame, n: str = "n") -> DataFrame:
    """Repeat each (lat, lon) n times, as a points export needs.

    A large count is first split into chunks that are spread over a fixed
    number of tasks (which adaptive execution does not coalesce), so a hot
    cell never expands inside a single task or a single huge array.
    """
    pos = weighted.filter(F.col(n) > 0).select("lat", "lon", F.col(n).cast("long").alias("__n"))
    chunks = pos.select("lat", "lon", "__n", F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("__n") - 1) / EXPAND_CHUNK).cast("long"))).alias("__chunk"))
    width = int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(width, "lat", "lon", "__chunk")
    size = F.least(F.lit(EXPAND_CHUNK).cast("long"), F.col("__n") - F.col("__chunk") * EXPAND_CHUNK)
    return chunks.select("lat", "lon", F.explode(F.array_repeat(F.lit(1), size.cast("int"))).alias("__one")) \
                 .select("lat", "lon")


def timeline_summary(timeline: DataFrame, word: str, start, end, normalize: bool = True) -> DataFrame:
    """One chart row: range labels, word, total and aligned minute labels and counts.

    The timeline holds one row per minute of the requested range, so the
    collected arrays are bounded by the range the caller asked for.
    """
    s, e = minute_floor(start), minute_floor(end)
    pts = timeline.agg(F.sort_array(F.collect_list(F.struct("minute", "n"))).alias("__pts"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"))
    return pts.select(
        F.lit(s.strftime("%Y-%m-%d-%H-%M")).alias("start_label"),
        F.lit(e.strftime("%Y-%m-%d-%H-%M")).alias("end_label"),
        query_word(word, normalize).alias("word"),
        "total",
        F.transform("__pts", lambda p: minute_label(p["minute"])).alias("labels"),
        F.transform("__pts", lambda p: p["n"].cast("long")).alias("counts"))


def merge_results(*results: DataFrame) -> DataFrame:
    """Distinct union of the rows of successive query results."""
    if not results:
        raise ValueError("merge_results needs at least one result")
    return reduce(lambda a, b: a.unionByName(b), results).distinct()
