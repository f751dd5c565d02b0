"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lexigeo.llm.distribute import stored
from lexigeo.operators.ordering import number_rows
from lexigeo.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 4
SHARD_WORDS = 4_000_000
SHARD_DOCUMENTS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words the mix should take from each source.

    The input has one row ``source, source_size`` per source.  Sources by name
    (null last) weigh ``weights``, repeating, and share the words of all.  A
    source gives at most ``most_repeats`` times its words; what it cannot give is
    shared among the others by weight.  The common level of words per unit of
    weight only rises while sources drop out at their limits, so a few sums over
    all sources find it, and any number of sources will do.

    Adds ``source_no``, numbered from 1, and ``target``.
    """
    ranked = stored(number_rows(sources, [F.asc_nulls_last("source")], "source_no").withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") - 1).cast("int") % len(weights) + 1)
    ).withColumn("most", F.col("source_size") * most_repeats), "source-weights")
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        left, weight = ranked.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
                                  F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or left / weight <= level:
            break
        level = left / weight
    return ranked.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))).drop("weight", "most")


def apportion(claims: DataFrame, keys: list[str], seats: int) -> DataFrame:
    """Deal ``seats`` among the rows by Sainte-Lague: each seat goes to the highest quotient ``claim / (2 k + 1)`` left.

    A row that has ``k`` seats competes for the next with that quotient; ties go
    to the smaller keys, which must be unique and not null.  Rounding claims with
    a divisor that surely gives out too few seats, and with one that surely gives
    out enough, settles all but a few seats per row.  Only the quotients between
    are ranked.  Rows without a positive claim get none.  Adds ``seats``.
    """
    total, rows = claims.where("claim > 0").agg(F.coalesce(F.sum("claim"), F.lit(0.0)), F.count(F.lit(1))).first()
    if not rows or seats <= 0:
        return claims.withColumn("seats", F.lit(0).cast("long"))
    share = F.greatest(F.col("claim"), F.lit(0.0)) / F.lit(total)
    sure = F.greatest(F.floor(share * max(seats - rows / 2, 0) - 0.5), F.lit(0))
    most = F.when(F.col("claim") > 0, F.ceil(share * (seats + rows / 2) + 0.5)).otherwise(0)
    settled = stored(claims.withColumn("sure", sure).withColumn("most", most), "claims")
    rivals = settled.where("most > sure").select(*keys, "claim", F.explode(F.sequence("sure", F.col("most") - 1)).alias("k"))
    ranked = number_rows(rivals.withColumn("quotient", F.col("claim") / (2 * F.col("k") + 1)),
                         [F.desc("quotient"), *keys, F.col("k")], "place")
    open_seats = seats - settled.agg(F.sum("sure")).first()[0]
    won = ranked.where(F.col("place") <= open_seats).groupBy(*keys).agg(F.count(F.lit(1)).alias("won"))
    return settled.join(won, keys, "left").withColumn(
        "seats", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "most", "won")


def mix_documents(documents: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0, *,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix with the given source weights takes, repeats counted.

    The mix has as many blocks of ``BLOCK_WORDS`` words as the documents.  Every
    source is dealt by a hash of the document id into shards of bounded size, each
    of which claims its part of the source's target.  The shards of all sources
    compete for the blocks (:func:`apportion`).  The blocks of a shard lie end to
    end over its documents in a seeded order, so each shard selects its quota
    alone: the first blocks, beginning anew when it has given all.

    Returns per input row ``id, source, size, source_size, target, taken``.  A
    null or blank text has size 0 and gives nothing; a null source is a source of its own.
    """
    sizes = stored(documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = source_targets(sources, weights, most_repeats).withColumn("shards", F.greatest(
        F.ceil(F.col("source_size") / SHARD_WORDS), F.ceil(F.col("documents") / SHARD_DOCUMENTS)))
    sources = stored(sources.withColumnRenamed("source", "of").drop("documents"), "source-targets")
    dealt = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("shard")), F.col("shards"))).drop("of", "shards")

    keys = ["source_no", "shard"]
    claims = dealt.where("size > 0").groupBy(*keys).agg(
        F.sum("size").alias("shard_size"), (F.first("target") * F.sum("size") / F.first("source_size")).alias("claim"))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    quotas = apportion(claims, keys, round(words / BLOCK_WORDS)).select(*keys, "shard_size", F.least(
        F.col("seats") * BLOCK_WORDS, F.col("shard_size") * most_repeats).alias("quota"))

    seeded = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    passes, rest = F.floor(F.col("quota") / F.col("shard_size")), F.col("quota") % F.col("shard_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (
        dealt.join(quotas, keys, "left").withColumn("before", F.sum("size").over(seeded) - F.col("size"))
        .select(F.col("doc_id").alias(id_col), "source", "size", "source_size", "target",
                F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"))
    )


def take_mixture(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document's row as often as the mix takes it, rounded to whole documents.

    Rows that repeat a document id count together.  Columns stay as they are.
    """
    taken = mix_documents(documents, **options).groupBy(F.col("doc_id").alias("id")).agg(
        F.round(F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))).cast("int").alias("copies"))
    rows = documents.select(F.struct("*").alias("row"))
    mixed = rows.join(taken.where("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("id")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark, data_dir):
    """What each document gives to a mix in which sources weigh 1, 2 and 3 in turn."""
    return mix_documents(read_table(spark, data_dir, "documents")).drop("source")
