"""The word cube: occurrences per (word, geohash cell, minute).

Posts and messages are geotagged once per row, before their text is exploded
into words, so the geohash arithmetic never repeats per word.  The count is a
hash aggregate with map-side partial aggregation, so a hot key (the busiest
word at the busiest venue in the busiest minute) is pre-summed in every map
task and crosses the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigeo.functions.timefmt import minute_label, minute_of
from lexigeo.functions.geohash import compute_once, geohash
from lexigeo.operators.geo import check_coordinates, geotag
from lexigeo.operators.messages import (POSITION, classify_messages, dedupe_replayed_messages,
                                        valid_messages)
from lexigeo.operators.posts import fill_missing_locations
from lexigeo.operators.words import explode_words
from lexigeo.functions.text import compat_word_array

CUBE_KEY = ["word", "cell", "minute"]


def word_cube(tokens: DataFrame) -> DataFrame:
    """Count occurrences per (word, cell, minute) from one row per occurrence."""
    return tokens.groupBy(*CUBE_KEY).agg(F.count(F.lit(1)).alias("n"))


def message_tokens(parsed: DataFrame, precision: int = 12) -> DataFrame:
    """(word, cell, minute) per word occurrence of valid parsed messages."""
    tagged = geotag(parsed, precision=precision).withColumn("minute", minute_of(F.col("ts")))
    return explode_words(tagged, text="text", keep=("cell", "minute"))


def message_word_cube(messages: DataFrame, precision: int = 12) -> DataFrame:
    """The exact cube of a message log: each log position once, valid messages only.

    Every delivery is counted, and what replayed ones add is taken off again.  Uses are thus summed in the
    tasks that read them; besides those sums, only log positions cross the shuffle, and only replayed
    messages are read twice.  A question about few words is answered sooner by :func:`message_word_uses`.
    """
    copies = messages.groupBy(*[F.col(c).alias(f"__{c}") for c in POSITION]).agg((1 - F.count(F.lit(1))).alias("weight"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in POSITION]
    replayed = messages.join(copies.where("weight < 0"), same).select(*messages.columns, "weight").distinct()
    weighted = messages.withColumn("weight", F.lit(1).cast("long")).unionByName(replayed)
    parsed = classify_messages(weighted).where("reason is null").select("lat", "lon", "ts", "text", "weight")
    tagged = geotag(parsed, precision=precision).withColumn("minute", minute_of(F.col("ts")))
    uses = explode_words(tagged, text="text", keep=("cell", "minute", "weight"))
    return uses.groupBy(*CUBE_KEY).agg(F.sum("weight").alias("n")).where("n > 0")


def message_word_uses(messages: DataFrame, asked: DataFrame | None = None, precision: int = 12) -> DataFrame:
    """The same counts, for questions about few words: those of ``asked``, or those that a later filter keeps.

    ``asked`` holds words, or words with minutes.
    Filters on words and minutes apply where messages are read.  What crosses the shuffle is one small row per
    remaining use, among which replayed deliveries are removed.
    """
    parsed = valid_messages(classify_messages(messages))
    tagged = geotag(parsed, precision=precision).withColumn("minute", minute_of(F.col("ts")))
    uses = explode_words(tagged, text="text", keep=(*POSITION, "cell", "minute"), with_place=True)
    if asked is not None:
        uses = uses.join(asked.distinct(), asked.columns, "left_semi")
    return word_cube(uses.distinct())


def compat_word_cube(messages: DataFrame, precision: int = 12) -> DataFrame:
    """The cube with the original comma-splitting word extraction, for comparison runs."""
    deduped = dedupe_replayed_messages(messages)
    classified = classify_messages(deduped).filter(F.col("reason").isNull())
    tagged = geotag(classified, precision=precision).withColumn("minute", minute_of(F.col("ts")))
    tokens = tagged.select("cell", "minute", F.explode(compat_word_array(F.col("value"))).alias("word"))
    return word_cube(tokens)


def located_posts(posts: DataFrame, places: DataFrame, n_places: int | None = None,
                  precision: int = 12) -> DataFrame:
    """Every posts row with its location filled, valid coordinates only, geotagged.

    The places list is geotagged once, on the broadcast side of the fill, so
    only posts that carry their own coordinates are geotagged row by row.
    """
    tagged_places = geotag(places, precision=precision, out="__place_cell")
    filled = fill_missing_locations(posts, tagged_places, n_places, carry=("__place_cell",))
    valid = check_coordinates(filled, on_invalid="drop")
    cell = F.when(F.col("imputed"), F.col("__place_cell")).otherwise(geohash("lat", "lon", precision))
    return valid.withColumn("cell", cell).drop("__place_cell")


def post_word_cube(posts: DataFrame, places: DataFrame, n_places: int | None = None,
                   precision: int = 12) -> DataFrame:
    """The cube over posts directly: every row counts (a re-fetched post twice)."""
    tagged = located_posts(posts.select("post_id", "ts", "text", "lat", "lon"), places, n_places, precision)
    tagged = tagged.withColumn("minute", minute_of(F.col("ts")))
    return word_cube(explode_words(tagged, text="text", keep=("cell", "minute")))


def distinct_cells(located: DataFrame, cell: str = "cell") -> DataFrame:
    """Distinct cells of located rows (validated upstream), including rows whose text yields no words."""
    return located.select(cell).distinct()


def message_cells(messages: DataFrame, precision: int = 12) -> DataFrame:
    """The cell registry of a message log: the cell of every valid message (a replayed one adds none)."""
    parsed = valid_messages(classify_messages(messages))
    return distinct_cells(geotag(parsed.select("lat", "lon"), precision=precision))


def count_keys(cube: DataFrame) -> DataFrame:
    """The display and hashing key word_cell_yyyy-MM-dd-HH-mm of every cube entry."""
    return cube.select(*CUBE_KEY, count_key_col().alias("count_key"))


def count_key_col(word: str = "word", cell: str = "cell", minute: str = "minute"):
    return F.concat_ws("_", F.col(word), F.col(cell), minute_label(F.col(minute)))


def coarse_cell_counts(cube: DataFrame, precision: int = 6) -> DataFrame:
    """Roll the cube up to coarser cells: a geohash prefix is the cell containing it."""
    return (cube.withColumn("area", F.substring(F.col("cell"), 1, precision))
            .groupBy("word", "area", "minute").agg(F.sum("n").cast("long").alias("n")))


__all__ = ["CUBE_KEY", "POSITION", "word_cube", "message_tokens", "message_word_cube", "message_word_uses", "compat_word_cube",
           "located_posts", "post_word_cube", "distinct_cells", "message_cells", "count_keys",
           "coarse_cell_counts", "count_key_col"]
