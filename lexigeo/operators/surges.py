"""Where and when a word suddenly surged among several people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigeo.operators.insights import ANY, word_set
from lexigeo.sources.tables import written

QUARTER = 15  # minutes between the starts of windows
AREA_LENGTHS = (5, 6, 7)
SPANS = (15, 60, 180)
LEAST_PEOPLE = 3


def window_counts(posts: DataFrame, least_people: int = LEAST_PEOPLE, lengths: Sequence[int] = AREA_LENGTHS,
                  spans: Sequence[int] = SPANS) -> DataFrame:
    """(word, area, minutes, start, n, people): posts and people that use each word in each window with enough people.

    ``posts`` has ``user_id, cell, quarter, word, n``.  A window covers an area and a span of minutes; ``start`` counts
    quarter hours.  A person is counted at their first use in a window, which is one after their previous use ended
    before it.  So uses of a quarter hour add up over people, by how long the person had been ``away``, before they
    are dealt to windows; a word that too few people use in an area has no windows there.
    """
    longest = max(spans) // QUARTER
    areas = F.explode(F.array(*[F.substring("cell", 1, k) for k in lengths])).alias("area")
    uses = posts.select("word", "user_id", "quarter", "n", areas).groupBy("word", "area", "user_id", "quarter").agg(F.sum("n").alias("n"))
    before = F.lag("quarter").over(Window.partitionBy("word", "area", "user_id").orderBy("quarter"))
    away = F.when(F.col("user_id").isNull(), 0).otherwise(F.least(F.col("quarter") - F.col("before"), F.lit(longest)))
    quarters = uses.withColumn("before", before).groupBy("word", "area", "quarter", away.alias("away")).agg(
        F.sum("n").alias("n"), F.count("user_id").alias("people"),
        F.count_if(F.col("before").isNull() & F.col("user_id").isNotNull()).alias("new"))
    # A fixed number of tasks: sized by what they read, few tasks would hold the many windows of all their rows.
    width = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = F.sum("new").over(Window.partitionBy("word", "area"))
    quarters = quarters.repartition(width, "word", "area").withColumn("known", known).where(F.col("known") >= least_people)
    windows = quarters.withColumn("minutes", F.explode(F.array(*map(F.lit, spans)))).withColumn(
        "start", F.explode(F.sequence(F.col("quarter") - (F.col("minutes") / QUARTER).cast("long") + 1, F.col("quarter"))))
    first = F.when(F.col("quarter") - F.col("start") < F.col("away"), F.col("people")).otherwise(0)
    return windows.groupBy("word", "area", "minutes", "start").agg(
        F.sum("n").alias("n"), F.sum(first).alias("people")).where(F.col("people") >= least_people)


def local_events(posts: DataFrame, least_people: int = LEAST_PEOPLE) -> DataFrame:
    """(word, area, start, minutes, people, n, score): the window in which each word exceeds its expected use most.

    ``posts`` has one row ``user_id, ts, text, cell`` per post.  A word is expected in a window as often as in all
    posts; the score is the log-likelihood of what is there against that.  Ties go to the smaller area, the shorter
    span, the earlier start and the alphabetically first area.
    """
    quarter = F.floor(F.unix_seconds("ts") / (QUARTER * 60)).alias("quarter")
    uses = posts.select("user_id", "cell", quarter, F.explode(word_set(F.col("text"))).alias("word"))
    uses = written(uses.groupBy("user_id", "cell", "quarter", "word").agg(F.count(F.lit(1)).alias("n")), "words-by-quarter")
    totals = written(uses.groupBy("word").agg(F.sum("n").alias("w")), "word-posts")
    counts = written(window_counts(uses.where("quarter is not null"), least_people), "word-windows")
    everyone = counts.where(F.col("word") == ANY).select("area", "minutes", "start", F.col("n").alias("b"))
    rows = counts.where(F.col("word") != ANY).join(everyone, ["area", "minutes", "start"])
    rows = rows.join(totals, "word").withColumn("p", totals.where(F.col("word") == ANY).select("w").scalar()).where(
        "cast(n as decimal(19, 0)) * p > cast(w as decimal(19, 0)) * b")
    n, w = F.col("n"), F.col("w")
    expected = w.cast("double") * F.col("b") / F.col("p")
    score = n * F.log(n / expected) + F.when(w > n, (w - n) * F.log((w - n) / (w - expected))).otherwise(0.0)
    best = rows.withColumn("score", score).groupBy("word").agg(F.min(F.struct(
        -F.round("score", 6), -F.length("area"), "minutes", "start", "area", "people", "n", "score")).alias("best"))
    return best.select("word", "best.area", F.timestamp_seconds(F.col("best.start") * QUARTER * 60).alias("start"),
                       "best.minutes", "best.people", "best.n", "best.score")
