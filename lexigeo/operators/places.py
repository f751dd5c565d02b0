"""Places where people gather: posts linked by density, at any size of table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigeo.sources.tables import written

EARTH_RADIUS = 6_371_000.0
REACH = 100.0
LEAST_POSTS = 5
LEAST_SHARE = 1000  # a dense post has one in so many of all posts near it
#: Cells of level 0 are a little wider than the reach; each level halves them, down to millimetres.
LEVELS = 16
WIDTH = 1.15
#: Cells are halved until no more pairs of coordinates than this are left to compare one by one.
COMPARED_AT_ONCE = 100_000


def _cell(level: int) -> Column:
    return F.struct(*[F.shiftright(f"at.{axis}", LEVELS - level).alias(axis) for axis in "xyz"])


def _with_cells_around(cells: DataFrame, steps: int) -> DataFrame:
    """Each row with every cell ``a`` that is up to ``steps`` away from its cell ``b`` along each axis."""
    for axis in "xyz":
        cells = cells.withColumn(axis, F.explode(F.sequence(F.col(f"b.{axis}") - steps, F.col(f"b.{axis}") + steps)))
    return cells.withColumn("a", F.struct("x", "y", "z")).drop("x", "y", "z")


def _cells(spots: DataFrame, level: int) -> DataFrame:
    return spots.groupBy(_cell(level - 1).alias("parent"), _cell(level).alias("cell")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("spots"))


def _within_reach(pairs: DataFrame, level: int) -> DataFrame:
    """The pairs of cells ``a, b`` that may hold points near each other; ``near`` where all their points are."""
    steps = [F.abs(F.col(f"a.{axis}") - F.col(f"b.{axis}")) for axis in "xyz"]
    least = sum(F.greatest(s - 1, F.lit(0)) * F.greatest(s - 1, F.lit(0)) for s in steps)
    most = sum((s + 1) * (s + 1) for s in steps)
    reach = (2**level / WIDTH) ** 2
    return pairs.where(least <= reach * (1 + 1e-6)).withColumn("near", most <= reach * (1 - 1e-6))


def _halved(pairs: DataFrame, cells: DataFrame, level: int) -> DataFrame:
    """The pairs of smaller cells inside pairs of cells, with what these hold."""
    def side(name):
        return cells.select(F.col("parent").alias(name), F.col("cell").alias(f"{name}_cell"),
                            F.col("n").alias(f"{name}_n"), F.col("spots").alias(f"{name}_spots"))

    inside = pairs.join(side("a"), "a").join(side("b"), "b").drop("a", "b")
    return _within_reach(inside.withColumnsRenamed({"a_cell": "a", "b_cell": "b"}), level)


def _spot_pairs(pairs: DataFrame, spots: DataFrame, level: int, reach: float) -> DataFrame:
    """The spots of each pair of cells that are near each other on the sphere."""
    def side(name):
        return spots.select(_cell(level).alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("lat", "lon", "n")])

    def half_chord(x, y):
        sine = F.sin((F.radians(x) - F.radians(y)) / 2)
        return sine * sine

    apart = half_chord("a_lat", "b_lat") + F.cos(F.radians("a_lat")) * F.cos(F.radians("b_lat")) * half_chord("a_lon", "b_lon")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(apart <= math.sin(reach / EARTH_RADIUS / 2) ** 2)


def locate_spots(posts: DataFrame, reach: float = REACH) -> DataFrame:
    """``lat, lon, n, at``: every pair of coordinates, its posts, and where it lies in space in the finest cells.

    Cells are cubes around the globe, so that poles and the date line need no rules of their own.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    scale = EARTH_RADIUS / (WIDTH * reach) * 2**LEVELS
    return posts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "at", F.struct(*[F.floor((v + 1) * scale).alias(axis) for axis, v in axes.items()]))


def dense_spots(spots: DataFrame, least: int, reach: float = REACH) -> DataFrame:
    """The spots with at least ``least`` posts within ``reach`` metres, their own included.

    Cells around which there are fewer posts drop out at once. Pairs of the others count whole where all their
    points are near each other, not at all where none are, and are halved in between, but only for cells
    that these counts leave open. So a crowded venue is never compared post by post.
    """
    cells = spots.groupBy(_cell(0).alias("b")).agg(F.sum("n").alias("n"))
    around = written(_with_cells_around(cells, 1), "cells-around")
    crowded = around.groupBy("a").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("a")
    pairs = written(around.join(crowded, "a").select("a", "b", F.lit(0).cast("long").alias("sure")), "crowded-cells")
    spots = written(spots.withColumn("b", _cell(0)).join(pairs.select("b").distinct(), "b", "left_semi").drop("b"), "crowded-spots")
    found = spots.limit(0)
    for level in range(1, LEVELS + 1):
        halved = written(_halved(pairs, _cells(spots, level), level), "halved-cells")
        counts = halved.groupBy("a").agg(
            (F.max("sure") + F.sum(F.when(F.col("near"), F.col("b_n")).otherwise(0))).alias("sure"),
            F.sum(F.when(F.col("near"), 0).otherwise(F.col("b_n"))).alias("open"),
            (F.max("a_spots") * F.sum(F.when(F.col("near"), 0).otherwise(F.col("b_spots")))).alias("work"))
        counts = written(counts.where(F.col("sure") + F.col("open") >= least), "cell-counts")
        whole = counts.where(F.col("sure") >= least).select("a")
        found = found.union(spots.withColumn("a", _cell(level)).join(whole, "a", "left_semi").select(spots.columns))

        left = halved.where("not near").select("a", "b").join(counts.where(F.col("sure") < least), "a")
        small = F.lit(level == LEVELS) | (F.col("work") <= COMPARED_AT_ONCE)
        single = _spot_pairs(left.where(small), spots, level, reach).groupBy(
            F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon")).agg((F.max("sure") + F.sum("b_n")).alias("posts"))
        single = single.where(F.col("posts") >= least)
        found = found.union(spots.join(single, ["lat", "lon"], "left_semi").select(spots.columns))
        pairs = left.where(~small).select("a", "b", "sure")
        if counts.where((F.col("sure") < least) & ~small).isEmpty():
            break
    return written(found, "dense-spots")


def _linked_homes(spots: DataFrame, reach: float) -> DataFrame:
    """Pairs of cells of level 1 that hold spots near each other, each pair in one direction."""
    homes = spots.select(_cell(1).alias("b")).distinct()
    pairs = _with_cells_around(homes, 2).where("a < b").join(homes.withColumnRenamed("b", "a"), "a")
    pairs = _within_reach(pairs, 1).select("a", "b", F.struct("a", "b").alias("link"))
    found = pairs.select("link").limit(0)
    for level in range(2, LEVELS + 1):
        halved = written(_halved(pairs, _cells(spots, level), level), "halved-homes")
        links = written(halved.groupBy("link").agg(
            F.bool_or("near").alias("sure"), F.sum(F.col("a_spots") * F.col("b_spots")).alias("work")), "home-links")
        found = found.union(links.where("sure").select("link"))

        left = halved.select("link", "a", "b").join(links.where("not sure"), "link")
        small = F.lit(level == LEVELS) | (F.col("work") <= COMPARED_AT_ONCE)
        found = found.union(_spot_pairs(left.where(small), spots, level, reach).select("link").distinct())
        pairs = left.where(~small).select("a", "b", "link")
        if links.where(~F.col("sure") & ~small).isEmpty():
            break
    return found.select("link.a", "link.b")


def _chained(homes: DataFrame, links: DataFrame) -> DataFrame:
    """``home, place``: the smallest cell that a chain of links reaches from each."""
    both = written(links.union(links.select("b", "a")).toDF("home", "other"), "links")
    places = written(homes.select("home", F.col("home").alias("place")), "places")
    while True:
        beside = both.join(places.toDF("other", "reached"), "other").groupBy("home").agg(F.min("reached").alias("reached"))
        nearer = places.join(beside, "home", "left").select(
            "home", F.col("place").alias("before"), F.least("place", "reached").alias("place"))
        further = nearer.select(F.col("home").alias("place"), F.col("place").alias("further"))
        after = written(nearer.join(further, "place").select("home", "before", F.col("further").alias("place")), "places")
        places = after.select("home", "place")
        if after.where("before <> place").isEmpty():
            return places


def busy_places(posts: DataFrame, reach: float = REACH, least_posts: int = LEAST_POSTS, least_share: int = LEAST_SHARE) -> DataFrame:
    """(place_id, posts, people, lat, lon): the places where posts lie densely.

    ``posts`` has one row ``post_id, user_id, lat, lon`` per post, with valid coordinates. A post is dense when at
    least ``least_posts`` posts, and one in ``least_share`` of all, lie within ``reach`` metres, itself included.
    Dense posts within reach of each other share a place, also through a chain of others; the remaining posts
    have none. A place is named by its smallest post id and lies at the mean of its posts' coordinates.

    Dense posts of one small cell always belong together, so only cells are chained. As each needs its share
    of all posts nearby, their number has a fixed limit, however many posts there are.
    """
    posts = written(posts.select("post_id", "user_id", "lat", "lon"), "located-posts")
    dense = dense_spots(locate_spots(posts, reach), max(least_posts, -(-posts.count() // least_share)), reach)
    dense = dense.withColumn("home", _cell(1))
    places = _chained(dense.select("home").distinct(), _linked_homes(dense, reach))
    spots = written(dense.join(places, "home").select("lat", "lon", "place"), "placed-spots")
    return posts.join(spots, ["lat", "lon"]).groupBy("place").agg(
        F.min("post_id").alias("place_id"), F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("people"),
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).drop("place")
