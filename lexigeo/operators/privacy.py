"""Where words are used, shown only in areas where enough people used them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigeo.operators.geo import cell_centres
from lexigeo.sources.tables import written

LEAST_PEOPLE = 5


def anonymous_word_map(uses: DataFrame, least_people: int = LEAST_PEOPLE, precision: int = 12) -> DataFrame:
    """(word, area, lat, lon, people, n): every use in the smallest area where enough people share the word.

    ``uses`` has one row ``word, user_id, cell`` per use.  Uses of a word by fewer than ``least_people`` in a cell
    move on to the area one character shorter, together with those of its other cells, and so on; what is left at the
    end is not shown.  A use without a user counts, but adds no person.

    A group that moves on has fewer than ``least_people`` users by definition, so it carries their short list, and
    later areas merge at most 32 such lists.  Groups that are shown pass through unchanged, which makes all lengths one pass.
    """
    enough = F.col("people") >= least_people
    by_user = written(uses.groupBy("word", F.substring("cell", 1, precision).alias("area"), "user_id").agg(
        F.count(F.lit(1)).alias("n")), "word-users-by-cell")
    groups = written(by_user.groupBy("word", "area").agg(F.count("user_id").alias("people"), F.sum("n").alias("n")), "words-by-cell")
    few = by_user.join(groups.where(~enough), ["word", "area"], "left_semi").groupBy("word", "area").agg(
        F.collect_list("user_id").alias("users"))
    rows = groups.join(few, ["word", "area"], "left")
    for length in range(precision - 1, 0, -1):
        area = F.when(enough, F.col("area")).otherwise(F.substring("area", 1, length))
        merged = rows.groupBy("word", area.alias("area")).agg(
            F.max(F.when(enough, F.col("people"))).alias("shown"), F.sum("n").alias("n"),
            F.array_distinct(F.flatten(F.collect_list("users"))).alias("users"))
        rows = merged.select("word", "area", "n", F.coalesce("shown", F.size("users")).cast("long").alias("people"), "users")
        rows = rows.withColumn("users", F.when(~enough, F.col("users")))
    return cell_centres(rows.where(enough), cell="area").select("word", "area", "lat", "lon", "people", "n")
