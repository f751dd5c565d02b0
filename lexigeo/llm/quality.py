"""Quality of texts: a regularised quadratic discriminant over statistics of each whole text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigeo.llm.distribute import stored
from lexigeo.llm.wordhash import hash_words, text_slices
from lexigeo.sources.tables import read_table

#: What :func:`text_statistics` measures, in order.
STATISTICS = ("words", "word_length", "capitals", "symbols", "marks", "digits", "sentence_words", "line_words",
              "repeated_neighbours", "repeated_words", "heaviest_word", "short_words")
#: Words or characters without any property that are added to each text's shares.
UNSEEN = 10
#: Share of each class covariance that is replaced by the covariance within both classes.
TO_POOLED = 0.05
#: Share of the result that is replaced by its own diagonal.
TO_DIAGONAL = 0.05
#: Least variance of a statistic; all of them are scaled to a range of about 1.
LEAST_VARIANCE = 1e-4
#: Score from which a text counts as good.
GOOD = 0.7


def _bytes(chars: str) -> np.ndarray:
    mask = np.zeros(256, dtype=bool)
    mask[list(chars.encode())] = True
    return mask


_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _bytes("abcdefghijklmnopqrstuvwxyz")
_SYMBOLS = _bytes("#$%&*+/<=>@\\^_`{|}~[]")
_MARKS = _bytes("!?")
_DIGITS = _bytes("0123456789")
_STOPS = _bytes(".!?")
_LINES = _bytes("\n")


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for every text of a string column.

    Shares are turned into angles and counts into logarithms, which brings their distributions close to
    normal.  Every share counts :data:`UNSEEN` more words or characters without the property, so that chance says
    little in short texts.  A null text is empty; an empty text has no words, and its shares are 0.
    """
    out = np.zeros((len(column), len(STATISTICS)))
    for at, count, data, offsets in text_slices(column):
        words = hash_words(data, offsets)
        n = np.diff(words.row_start).astype(float)
        row = np.repeat(np.arange(count), np.diff(words.row_start))

        def of_bytes(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask[data]), offsets))

        def of_words(mask: np.ndarray) -> np.ndarray:
            return np.bincount(row[mask], minlength=count)

        length = words.end - words.start
        solid = np.bincount(row, length, minlength=count)
        key = np.lexsort((words.hash, row))
        fresh = np.ones(len(key), dtype=bool)
        fresh[1:] = (words.hash[key][1:] != words.hash[key][:-1]) | (row[key][1:] != row[key][:-1])
        runs = np.diff(np.append(np.flatnonzero(fresh), len(key)))
        heaviest = np.zeros(count)
        np.maximum.at(heaviest, row[key][fresh], runs)
        again = np.zeros(len(row), dtype=bool)
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1])
        angle = lambda part, whole: np.arcsin(np.sqrt(part / (whole + UNSEEN)))
        out[at : at + count] = np.column_stack([
            np.log1p(n) / 10,
            np.log1p(solid / np.maximum(n, 1)) / 3,
            angle(of_bytes(_CAPITALS), of_bytes(_LETTERS)),
            angle(of_bytes(_SYMBOLS), solid),
            angle(of_bytes(_MARKS), solid),
            angle(of_bytes(_DIGITS), solid),
            np.log1p(n / (of_bytes(_STOPS) + 1)) / 5,
            np.log1p(n / (of_bytes(_LINES) + 1)) / 5,
            angle(of_words(again), n),
            angle(n - np.bincount(row[key][fresh], minlength=count), n),
            angle(np.maximum(heaviest - 1, 0), n),
            angle(of_words(length <= 2), n),
        ])
    return out


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_statistics(batch["text"])
        width = len(STATISTICS)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * width), values.ravel())
        yield pa.record_batch({"id": batch["id"], "statistics": lists})


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log-determinants of the two classes, poor and good, and the log-odds of good."""

    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability-like score from 0 to 1 of each row of statistics.

        The statistics overlap in what they tell, so the difference of the two log-densities is divided by
        the square root of their number before the prior odds are added.
        """
        z = np.einsum("cij,cnj->cni", self.whiteners, x[None] - self.means[:, None])
        density = -0.5 * (np.einsum("cni,cni->cn", z, z) + self.log_dets[:, None])
        odds = (density[1] - density[0]) / np.sqrt(x.shape[1]) + self.prior
        return 0.5 * (1 + np.tanh(odds / 2))


def fit_quality(statistics: DataFrame) -> QualityModel | None:
    """The discriminant of rows ``(good, statistics)``; none unless both classes have rows.

    All rows count.  Sums of products are aggregated in Spark around the common means, so that nothing but
    one row per class reaches the driver.
    """
    d = len(STATISTICS)
    x = [F.get("statistics", i) for i in range(d)]
    centre = statistics.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in x]).first()
    centred = statistics.select("good", F.array(*[c - m for c, m in zip(x, centre)]).alias("x"))
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = centred.groupBy("good").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.get("x", i)) for i in range(d)]).alias("first"),
        F.array(*[F.sum(F.get("x", i) * F.get("x", j)) for i, j in pairs]).alias("second")).orderBy("good").collect()
    if len(sums) < 2:
        return None
    n = np.array([r["n"] for r in sums], dtype=float)
    means = np.array([r["first"] for r in sums]) / n[:, None]
    own = np.zeros((2, d, d))
    i, j = np.array(pairs).T
    own[:, i, j] = own[:, j, i] = np.array([r["second"] for r in sums]) / n[:, None]
    own -= np.einsum("ci,cj->cij", means, means)
    pooled = np.einsum("c,cij->ij", n, own) / n.sum()
    shrunk = (1 - TO_POOLED) * own + TO_POOLED * pooled
    diagonal = np.einsum("cii->ci", shrunk)
    shrunk = (1 - TO_DIAGONAL) * shrunk + np.eye(d) * (TO_DIAGONAL * diagonal + LEAST_VARIANCE)[:, None]
    factors = np.linalg.cholesky(shrunk)
    log_dets = 2 * np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    return QualityModel(means + np.array(centre), np.linalg.inv(factors), log_dets, float(np.log(n[1] / n[0])))


def _score(model: QualityModel | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch({"id": batch["id"], "score": model.scores(x) if model and len(x) else np.full(len(x), 0.5)})

    return run


def measure_texts(texts: DataFrame) -> DataFrame:
    """``(id, statistics)`` of every row ``(id, text)``."""
    return texts.select("id", "text").mapInArrow(_measure, f"id {texts.schema['id'].dataType.simpleString()}, statistics array<double>")


def score_quality(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row ``(id, text)`` by a discriminant learnt from ``labels`` ``(id, good)``.

    Returns one row ``(id, score)`` per input row, repeated rows and rows without an id included.  A null
    text is scored like an empty one.  An id labelled both ways, or without a label, teaches nothing; without
    labelled texts of both kinds every score is 0.5.
    """
    measured = stored(measure_texts(texts), "text-statistics")
    clear = stored(labels.where("id is not null and good is not null").groupBy("id").agg(
        F.min("good").alias("good"), F.max("good").alias("_most")).where("good = _most").drop("_most"), "text-labels")
    model = fit_quality(measured.join(clear, "id").select("good", "statistics"))
    return measured.mapInArrow(_score(model), f"id {texts.schema['id'].dataType.simpleString()}, score double")


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document as ``labels.quality`` marks it, with a quarter of the ids held out from learning.

    ``held_out`` tells which: crc32 of the id as text leaves 2 when divided by 4.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = labels.where(~held_out).select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    scored = score_quality(documents.select(F.col("doc_id").alias("id"), "text"), known)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def quality_of_documents(spark, data_dir):
    """Quality score of every document, learnt from the labelled ones."""
    return document_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
