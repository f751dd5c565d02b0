"""Posts as fetched: search, location filling and the producer's message encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigeo.functions.timefmt import ts_literal

POINT_PREFIX = " { 'type': 'Point', 'coordinates': ["
POINT_SUFFIX = "]}"
TIMESTAMP_OUT_FORMAT = "yyyy-MM-dd HH:mm:ss"
UTC_OFFSET = "+00:00"


def search_posts(posts: DataFrame, term: str | None = "#", lang: str | None = None, since=None) -> DataFrame:
    """Posts whose text contains ``term`` (case-sensitive), in ``lang``, created at or after ``since``."""
    cond = F.lit(True)
    if term is not None:
        cond = cond & F.col("text").contains(term)
    if lang is not None:
        cond = cond & (F.col("lang") == F.lit(lang))
    if since is not None:
        cond = cond & (F.col("ts") >= ts_literal(since))
    return posts.filter(F.coalesce(cond, F.lit(False)))


def missing_location(posts: DataFrame) -> DataFrame:
    """Posts without coordinates (lat or lon null; NaN is a value)."""
    return posts.filter(F.col("lat").isNull() | F.col("lon").isNull())


def place_slot(post_id: Column, n_places: int) -> Column:
    """Deterministic place slot: first 8 hex digits of md5(post_id) mod the number of places."""
    h = F.conv(F.substring(F.md5(post_id.cast("string")), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(n_places)).cast("long")


def _places_side(places: DataFrame, carry=()) -> DataFrame:
    return places.select(F.col("slot").cast("long").alias("__slot"), F.col("lat").alias("__plat"),
                         F.col("lon").alias("__plon"), *carry)


def fill_missing_locations(posts: DataFrame, places: DataFrame, n_places: int | None = None,
                           carry=()) -> DataFrame:
    """Give each post without coordinates the place of its slot and mark it imputed.

    Other rows keep their own lat and lon (even invalid ones) with a null slot.
    ``n_places`` is the number of places rows; it is counted when not given.
    ``carry`` names further places columns to bring along (null for rows that
    keep their own location).
    """
    if n_places is None:
        n_places = places.count()
    if n_places <= 0:
        raise ValueError("the places list is empty")
    missing = F.col("lat").isNull() | F.col("lon").isNull()
    tagged = posts.withColumn("slot", F.when(missing, place_slot(F.col("post_id"), n_places)))
    # Posts with a place of their own get keys that match none, so a shuffle spreads them.
    key = F.coalesce("slot", -1 - F.pmod(F.xxhash64("post_id"), F.lit(1 << 20)))
    joined = tagged.join(_places_side(places, carry), key == F.col("__slot"), "left")
    return (joined.withColumn("imputed", F.col("slot").isNotNull())
            .withColumn("lat", F.when(F.col("imputed"), F.col("__plat")).otherwise(F.col("lat")))
            .withColumn("lon", F.when(F.col("imputed"), F.col("__plon")).otherwise(F.col("lon")))
            .drop("__slot", "__plat", "__plon"))


def point_text(lat: Column, lon: Column) -> Column:
    """The producer's nested point text, latitude first, with single quotes."""
    return F.concat(F.lit(POINT_PREFIX), lat.cast("string"), F.lit(", "), lon.cast("string"), F.lit(POINT_SUFFIX))


def message_value(user_id: Column, ts: Column, lat: Column, lon: Column, text: Column,
                  ascii_only: bool = True) -> Column:
    """The producer's JSON message: id, timestamp, coordinates and text, all strings.

    With ``ascii_only`` non-ASCII characters are written as ``\\uXXXX`` escapes,
    as the producer writes them.
    """
    body = F.struct(user_id.cast("string").alias("id"),
                    F.concat(F.date_format(ts, TIMESTAMP_OUT_FORMAT), F.lit(UTC_OFFSET)).alias("timestamp"),
                    point_text(lat, lon).alias("coordinates"),
                    text.alias("text"))
    opts = {"writeNonAsciiCharacterAsCodePoint": "true"} if ascii_only else {}
    return F.to_json(body, opts)


def encode_posts(posts: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Serialise located posts (lat and lon non-null) as producer messages."""
    located = posts.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.select("post_id", message_value(F.col("user_id"), F.col("ts"), F.col("lat"), F.col("lon"),
                                                   F.col("text"), ascii_only).alias("value"))


def produce_messages(posts: DataFrame, places: DataFrame, term: str | None = None, lang: str | None = None,
                     n_places: int | None = None, ascii_only: bool = True) -> DataFrame:
    """Messages for fetched posts without coordinates, each with its assigned place.

    When ``term`` or ``lang`` is given the posts are first narrowed as the
    producer's search does.  Every such row, re-fetched repeats included, gives
    one message.
    """
    if term is not None or lang is not None:
        posts = search_posts(posts, term=term, lang=lang)
    filled = fill_missing_locations(missing_location(posts), places, n_places)
    return filled.select("post_id", "slot", message_value(F.col("user_id"), F.col("ts"), F.col("lat"),
                                                          F.col("lon"), F.col("text"), ascii_only).alias("value"))
