"""Whitening of embeddings: exact covariances by polarisation, eigenvectors, and projections of unit variance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigeo.llm.distribute import stored
from lexigeo.llm.vectors import list_matrix
from lexigeo.sources.tables import read_table

#: Steps per unit to which components are rounded down, so that all sums are exact.
STEPS = 256
#: Components at or beyond this size are no embedding's; with it, sums over a trillion vectors fit a decimal.
TOO_LARGE = float(1 << 32)
_ROWS_AT_ONCE = 4096
_EXACT = 1 << 62


def whole_steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, x)`` with the components of every usable vector as whole steps."""
    v = F.col(vector_col)
    usable = F.size(v).cast("int") > 0
    usable &= F.forall(v, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < TOO_LARGE), F.lit(False)))
    return vectors.where(usable).select(
        F.col(id_col).alias("id"), F.transform(v, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def _summed(rows: DataFrame, width: int, sums) -> list[int]:
    """Exact totals over all rows of the ``width`` whole numbers that ``sums`` gives for a block of vectors.

    A task returns one row per number, and Spark adds them up, so the driver gets ``width`` rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                total += sums(list_matrix(pa.chunked_array([batch["x"].slice(at, _ROWS_AT_ONCE)]), np.int64))
        yield pa.record_batch({"place": np.arange(width), "total": pa.array(map(Decimal, total), pa.decimal128(38, 0))})

    parts = rows.select("x").mapInArrow(run, "place long, total decimal(38,0)")
    found = {r["place"]: int(r["total"]) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return [found.get(i, 0) for i in range(width)]


def _exactly(x: np.ndarray, largest: int) -> np.ndarray:
    """The matrix as it is if no sum of squares up to ``largest`` can overflow, else with unbounded integers."""
    return x if largest ** 2 * x.size < _EXACT else x.astype(object)


def covariance(rows: DataFrame, n: int, totals: list[int]) -> np.ndarray:
    """Covariance of ``n`` rows of whole numbers with the given totals, divisor ``n``, correctly rounded.

    Squares of every dimension and of every sum of two dimensions are added up around the rounded means; half
    of what the variance of a sum exceeds those of its parts is their covariance.  All of it is exact
    until the last division.
    """
    d = len(totals)
    centre = np.array([(2 * s + n) // (2 * n) for s in totals])
    starts = np.cumsum([0, *range(d, 0, -1)])

    def squares(x: np.ndarray) -> np.ndarray:
        c = x - centre
        c = _exactly(c, 2 * int(np.abs(c).max(initial=0)))
        out = np.empty(starts[-1], dtype=object)
        for i in range(d):
            out[starts[i]] = int((c[:, i] ** 2).sum())
            out[starts[i] + 1 : starts[i + 1]] = ((c[:, i, None] + c[:, i + 1 :]) ** 2).sum(axis=0)
        return out

    sums = _summed(rows, int(starts[-1]), squares)
    left = [s - n * int(c) for s, c in zip(totals, centre)]
    own = [n * sums[starts[i]] - left[i] ** 2 for i in range(d)]
    out = np.diag([v / n**2 for v in own])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * sums[starts[i] + j - i] - (left[i] + left[j]) ** 2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return out


@dataclass(frozen=True)
class Whitener:
    """Sums of ``n`` distinct vectors, and the first eigenvectors and eigenvalues of their covariance."""

    n: int
    totals: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Projections on the components, each with variance 1; 0 on a component without variance."""
        scale = np.where(self.values > 0, 1 / np.sqrt(np.where(self.values > 0, self.values, 1)), 0)
        return (x - np.array([s / self.n for s in self.totals])) @ (self.vectors * scale)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of ``(n x - total) ** 2``; none where it exceeds 64 bits."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.totals))
        if largest ** 2 * x.shape[1] < _EXACT:
            return ((self.n * x - np.array(self.totals)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - np.array(self.totals, dtype=object)) ** 2).sum(axis=1)
        return [v if v < 1 << 63 else None for v in exact]


def fit_whitener(distinct: DataFrame, width: int, components: int) -> Whitener:
    """The whitener of rows ``x`` of ``width`` whole numbers, of which there is at least one."""
    n, *totals = _summed(distinct, width + 1, lambda x: np.array([len(x), *x.sum(axis=0).tolist()], dtype=object))
    v = covariance(distinct, n, totals)
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = np.trace(v)
    values = np.where(values > trace * 1e-13, values, 0)
    return Whitener(n, totals, vectors, values, values / trace if trace else values)


def _identity_error(distinct: DataFrame, model: Whitener) -> float:
    """Largest entry by which the covariance of the whitened distinct vectors misses the identity."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"w": pa.array(list(model.whiten(list_matrix(pa.chunked_array([batch["x"]]), np.int64))))})

    alive = np.flatnonzero(model.values)
    if not len(alive):
        return 0.0
    white = distinct.select("x").mapInArrow(run, "w array<double>")
    pairs = [(int(a), int(b)) for a in alive for b in alive if a <= b]
    of = white.agg(*[F.covar_pop(F.get("w", a), F.get("w", b)) for a, b in pairs]).first()
    return max(abs(c - (a == b)) for c, (a, b) in zip(of, pairs))


def whiten_embeddings(vectors: DataFrame, components: int = 4, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the first principal components, scaled to variance 1.

    Components are rounded down to 1/256 first.  Means and covariances are those of the distinct vectors, so
    copies do not pull them.  Returns one row per vector and component: the id, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (exact squared distance from the mean, times ``n`` squared; null beyond
    64 bits), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.

    Vectors that are null or empty, hold a null, non-finite or absurdly large component, or differ in length from
    most distinct vectors have no rows.  Rows that repeat an id or have none are vectors of their own.  A component without variance
    gives 0 everywhere and is left out of ``identity_error``.
    """
    rows = whole_steps(vectors, id_col, vector_col)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    out = (f"{id_col} {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
           "explained double, identity_error double")
    if usual is None:
        return vectors.sparkSession.createDataFrame([], out)
    same = F.size("x") == usual["width"]
    distinct = distinct.where(same)
    model = fit_whitener(distinct, usual["width"], components)
    error = _identity_error(distinct, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            if batch.num_rows:
                x = list_matrix(pa.chunked_array([batch["x"]]), np.int64)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.record_batch({
                    id_col: batch["id"].take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(each), model.n), "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                    "whitened": model.whiten(x).ravel(), "explained": np.tile(model.explained, len(x)),
                    "identity_error": np.full(len(each), error)})

    return rows.where(same).mapInArrow(run, out)


def whitened_embeddings(spark, data_dir):
    """Every embedding on its table's first four principal components, with variance 1 on each."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"))
