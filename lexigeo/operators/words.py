"""Post text to word occurrences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigeo.functions.text import (MIN_WORD_LENGTH, WHITESPACE_CLASS, clean_text, compat_word_array,
                                    post_word_array, strip_affixes)


def clean_post_text(posts: DataFrame, key: Sequence[str] = ("post_id",), text: str = "text") -> DataFrame:
    """Lower-case ASCII letters and delete all but a-z and white space."""
    return posts.select(*key, clean_text(F.col(text)).alias("cleaned"))


def strip_word_affixes(cleaned: DataFrame, key: Sequence[str] = ("post_id",), col: str = "cleaned") -> DataFrame:
    """Delete ly, ed, ing and ness wherever they occur, once."""
    return cleaned.select(*key, strip_affixes(F.col(col)).alias("stripped"))


def explode_words(df: DataFrame, text: str = "text", keep: Sequence[str] = (),
                  min_length: int = MIN_WORD_LENGTH, with_place: bool = False) -> DataFrame:
    """One row per kept word occurrence of ``text``, carrying the ``keep`` columns.

    Repeats count and there is no stop-word list.  ``place`` tells occurrences of one text apart.  Short
    pieces are dropped after the text is split, which Spark compiles, unlike a filter on the list.
    """
    pieces = F.split(strip_affixes(clean_text(F.col(text))), WHITESPACE_CLASS + "+")
    words = F.posexplode(pieces).alias("place", "word") if with_place else F.explode(pieces).alias("word")
    return df.select(*keep, words).where(F.length("word") >= min_length)


def post_words(posts: DataFrame, key: Sequence[str] = ("post_id",), text: str = "text") -> DataFrame:
    """(key, pos, word) for every kept word of every post, numbered from 1 in text order."""
    words = F.posexplode(post_word_array(F.col(text))).alias("pos", "word")
    return posts.select(*key, words).withColumn("pos", (F.col("pos") + 1).cast("int"))


def compat_message_words(messages: DataFrame) -> DataFrame:
    """Words exactly as the comma-splitting extractor read them from raw message JSON."""
    return (messages.filter(F.col("value").isNotNull())
            .select("log_partition", "log_offset", F.posexplode(compat_word_array(F.col("value"))).alias("pos", "word"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))
