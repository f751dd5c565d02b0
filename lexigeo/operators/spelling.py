"""Known words that are spelt almost like a given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2


def corrections(asked: DataFrame, known: DataFrame, top: int = 5, most_edits: int = MOST_EDITS) -> DataFrame:
    """(word, suggestion_no, suggestion, distance, n): the known words nearest to every asked word that is not known.

    ``known`` has one row ``word, n`` per word.  A known word is cut into one piece more than there may be edits, so
    one piece stays whole and is found in the asked word, moved by at most as many letters.  Words that share
    such a piece are compared; no others can be near enough.  Nearer words come first, then those used more.
    """
    pieces = most_edits + 1
    cuts = F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("piece")
    start = F.floor(F.col("piece") * F.col("size") / pieces).cast("int")
    length = F.floor((F.col("piece") + 1) * F.col("size") / pieces).cast("int") - start
    held = known.select(F.col("word").alias("suggestion"), "n", F.length("word").alias("size")).select("*", cuts).select(
        "suggestion", "n", "size", "piece", F.substring("suggestion", start + 1, length).alias("text"))

    unknown = asked.select("word").distinct().join(known, "word", "left_anti")
    sizes = F.sequence(F.greatest(F.length("word") - most_edits, F.lit(1)), F.length("word") + most_edits)
    tried = unknown.select("word", F.explode(sizes).alias("size")).select("*", cuts).select(
        "*", length.alias("length"), F.explode(F.sequence(start - most_edits, start + most_edits)).alias("at"))
    tried = tried.where((F.col("at") >= 0) & (F.col("at") + F.col("length") <= F.length("word"))).select(
        "word", "size", "piece", F.substring("word", F.col("at") + 1, F.col("length")).alias("text")).distinct()

    pairs = tried.join(held, ["size", "piece", "text"]).select("word", "suggestion", "n").distinct()
    near = pairs.withColumn("distance", F.levenshtein("word", "suggestion", most_edits)).where("distance > 0")
    order = Window.partitionBy("word").orderBy("distance", F.desc("n"), "suggestion")
    return near.withColumn("suggestion_no", F.row_number().over(order)).where(F.col("suggestion_no") <= top).select(
        "word", "suggestion_no", "suggestion", "distance", "n")
