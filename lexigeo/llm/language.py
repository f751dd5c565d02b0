"""Language identification that weighs text, declared language and what is known of the address."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexigeo.llm.distribute import stored
from lexigeo.llm.wordhash import text_slices
from lexigeo.sources.tables import read_table

CELLS = 1 << 16
#: On about how many labelled documents of each language the text model is fitted, or all if there are fewer.
SAMPLE = 4000
#: Neighbouring trigrams overlap, so a text counts as at most so many independent ones.
MOST_EVIDENCE = 60
#: How often a declared language is right, and how many documents a host needs to outweigh what stands above it.
DECLARED_RIGHT = 0.9
HOST_WEIGHT = 20.0
OTHER = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
_FOLD[9:14] = 32


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the texts, and where each text's begin (those across texts are left out)."""
    b = _FOLD[data]
    if len(b) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    cell = ((b[:-2] * 40503 + b[1:-1]) * 40503 + b[2:]) * np.uint32(2654435761) >> np.uint32(16)
    whole = np.ones(len(cell), dtype=bool)
    for back in (1, 2):
        cut = offsets[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(cell))]] = False
    total = np.concatenate([[0], np.cumsum(whole)])
    return cell[whole].astype(np.int64), total[np.minimum(offsets, len(cell))]


def _trigram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("language").to_pylist()
        for at, n, data, offsets in text_slices(batch.column("text")):
            cells, start = _trigrams(data, offsets)
            named = np.array(languages[at : at + n], dtype=object)
            owner = np.repeat(np.arange(n), np.diff(start))
            for language in set(named):
                count = np.bincount(cells[named[owner] == language], minlength=CELLS)
                seen = np.flatnonzero(count)
                yield pa.record_batch({"language": pa.array([language] * len(seen), pa.string()),
                                       "cell": seen, "n": count[seen]})


def _main_language(tag: str) -> Column:
    """The language of a tag without script or region: ``en`` for ``en-US``, null if it names none."""
    return F.nullif(F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1), F.lit(""))


def language_codes(spark: SparkSession) -> set[str]:
    """Codes of languages: the two-letter ones of ISO 639, and those for which Java has locale data."""
    locale = spark.sparkContext._jvm.java.util.Locale
    return {*locale.getISOLanguages(), *(x.getLanguage() for x in locale.getAvailableLocales())} - {""}


def fit_text_model(labelled: DataFrame, sample: int = SAMPLE, languages: Collection[str] | None = None) -> pd.DataFrame:
    """Log probability of each trigram cell (rows) in each language (columns).

    Every one of ``languages`` (:func:`language_codes` unless given) that a row of ``id, language, text`` declares
    has a column, however rare it is; other labels, such as the name of an encoding, count as none.  A language is fitted on about ``sample`` of its rows: those whose hashes lie below the share
    of all hashes that gives so many, and at least the smallest.  The column ``und`` stands
    for text in none of the languages: any cell is as likely as any other.
    """
    rows = labelled.withColumn("language", _main_language("language")).where(
        F.col("language").isin(sorted(languages or language_codes(labelled.sparkSession))) & (F.length("text") > 0)).withColumn("place", F.xxhash64("id", "text"))
    share = F.lit(float(sample)) / F.col("n")
    bounds = rows.groupBy("language").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("least")).select(
        "language", F.when(share < 1, F.greatest("least", ((share - 0.5) * 2.0**64).cast("long"))).alias("last"))
    rows = rows.join(F.broadcast(bounds), "language").where("last is null or place <= last")
    counts = rows.select("language", "text").mapInArrow(_trigram_counts, "language string, cell long, n long")
    counts = counts.groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    table = counts.pivot(index="cell", columns="language", values="n").reindex(range(CELLS)).fillna(0.0) + 0.05
    table = np.log(table / table.sum())
    table[OTHER] = -np.log(CELLS)
    return table


def _text_evidence(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.ascontiguousarray(model.value.T, dtype=np.float32)
        for batch in batches:
            for at, n, data, offsets in text_slices(batch.column("text")):
                cells, start = _trigrams(data, offsets)
                count = np.diff(start)
                total = np.zeros((n, len(table)))
                for k, column in enumerate(table):
                    sums = np.concatenate([[0.0], np.cumsum(column[cells], dtype=np.float64)])
                    total[:, k] = sums[start[1:]] - sums[start[:-1]]
                total *= (np.minimum(count, MOST_EVIDENCE) / np.maximum(count, 1))[:, None]
                flat = pa.ListArray.from_arrays(np.arange(0, total.size + 1, len(table), dtype=np.int32), total.ravel())
                rest = {c: batch.column(c).slice(at, n) for c in ("id", "declared", "host")}
                yield pa.record_batch(rest | {"evidence": flat})

    return run


def _best(scores: Column, languages: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in languages]), F.array_position(scores, F.array_max(scores)).cast("int"))


def identify_languages(rows: DataFrame, model: pd.DataFrame) -> DataFrame:
    """The most probable language of each row of ``id, text, declared, host``.

    Bayes' rule joins three kinds of evidence: how likely each language makes the
    text, the declared language (right nine times in ten), and how common the language is
    at the address.  The last is counted over all rows from what their texts alone
    say, for the host, its last label (the address suffix) and all rows, each
    smoothed by the one above it.

    Returns ``id, language, probability``; ``und`` is text in none of the known
    languages.  An empty or null text leaves the decision to the other evidence, a null or
    unknown declaration and a null host say nothing.
    """
    languages = list(model.columns)
    table = rows.sparkSession.sparkContext.broadcast(model.to_numpy(np.float32))
    seen = stored(rows.select("id", "text", _main_language("declared").alias("declared"), F.lower("host").alias("host")).mapInArrow(
        _text_evidence(table), "id long, declared string, host string, evidence array<double>"), "text-evidence")

    votes = seen.where(F.array_max("evidence") < 0).groupBy("host", _best(F.col("evidence"), languages).alias("language")).agg(
        F.count(F.lit(1)).alias("n"))
    count = lambda language: F.coalesce(F.sum(F.when(F.col("language") == language, F.col("n"))), F.lit(0)).cast("double")
    counted = F.array(*[count(x) for x in languages])
    suffix = F.substring_index("host", ".", -1)
    share = lambda own, above: F.transform(own, lambda n, i: (n + HOST_WEIGHT * F.get(above, i)) / (
        F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + HOST_WEIGHT))
    by_host = votes.groupBy("host").agg(counted.alias("own")).withColumn("suffix", suffix)
    overall = votes.agg(counted.alias("all_own"))
    even = F.array(*[F.lit(1.0 / len(languages)) for _ in languages])
    by_suffix = (votes.groupBy(suffix.alias("suffix")).agg(counted.alias("own")).join(F.broadcast(overall))
                 .select("suffix", share(F.col("own"), share(F.col("all_own"), even)).alias("above")))
    # Stored first: Spark can then split the rows of a host that holds very many.
    prior = stored(by_host.join(by_suffix, "suffix").select("host", share(F.col("own"), F.col("above")).alias("prior")), "host-priors")

    known = F.array(*[F.lit(x) for x in languages])
    right, wrong = np.log(DECLARED_RIGHT), np.log((1 - DECLARED_RIGHT) / max(1, len(languages) - 1))
    said = F.when(F.array_contains(known, F.col("declared")), F.transform(
        known, lambda x: F.when(x == F.col("declared"), right).otherwise(wrong)))
    scores = F.transform("evidence", lambda e, i: e + F.coalesce(F.get(said, i), F.lit(0.0))
                         + F.log(F.coalesce(F.get("prior", i), F.lit(1.0))))
    odds = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - F.array_max("scores")))
    return seen.join(prior, "host", "left").withColumn("scores", scores).select(
        "id", _best(F.col("scores"), languages).alias("language"), (1 / odds).alias("probability"))


def document_languages(documents: DataFrame) -> DataFrame:
    """Language of each document: its source stands for the host, its ``lang`` for the declaration.

    The text model is fitted on a bounded sample of the same documents in each declared language.  ``kept`` is false
    for text in none of the languages; if no document declares one, all are kept.
    """
    model = fit_text_model(documents.select(F.col("doc_id").alias("id"), F.col("lang").alias("language"), "text"))
    found = identify_languages(documents.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")), model)
    return found.select(F.col("id").alias("doc_id"), "language", "probability", ((F.col("language") != OTHER) | F.lit(len(model.columns) == 1)).alias("kept"))


def languages_of_documents(spark, data_dir):
    """Language, its probability and whether to keep it, for every document."""
    return document_languages(read_table(spark, data_dir, "documents"))


def languages_of_pages(spark, data_dir):
    """Language of every web page from its text, the ``lang`` of its markup and its host.

    The text model is fitted on the labelled documents.
    """
    documents = read_table(spark, data_dir, "documents")
    model = fit_text_model(documents.select(F.col("doc_id").alias("id"), F.col("lang").alias("language"), "text"))
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("url", r"://([^/?#:]*)", 1), F.lit("")).alias("host"))
    return identify_languages(pages, model).withColumnRenamed("id", "page_id")
