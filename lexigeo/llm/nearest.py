"""Exact top-k search: multi-resolution segment statistics bound every score before it is computed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lexigeo.llm.distribute import by_group, stream_groups
from lexigeo.llm.vectors import list_matrix
from lexigeo.sources.tables import read_table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 4096
SEGMENTS = (4, 16)
_EXACT = 2.0**52


def segment_features(x: np.ndarray, segments: int) -> np.ndarray:
    """Per segment, mean and deviation scaled so that a plain product of two rows bounds their inner product.

    Within a segment of n components, x.y = n * mean_x * mean_y + dev_x.dev_y
    and the second term is at most |dev_x| * |dev_y|.  The squared distance of two
    rows is |x|^2 + |y|^2 - 2 x.y, so this upper bound on the score is the usual
    lower bound on the distance.
    """
    out = []
    for part in np.array_split(x, min(segments, x.shape[1]), axis=1):
        mean = part.mean(axis=1)
        out += [mean * np.sqrt(part.shape[1]), np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1))]
    return np.stack(out, axis=1)


def top_scores(q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best candidates of each query as ``(query row, candidate row, score)``; ties go to the smaller id.

    ``c_ids`` is ascending.  The best coarse bounds are scored first; the k-th
    score found is the bar that the bounds of all others must reach, coarse to fine.
    """
    whole = np.sqrt((q**2).sum(axis=1).max() * (c**2).sum(axis=1).max()) < _EXACT
    slack = 1e-9 * (1 + np.sqrt((q**2).sum(axis=1))[:, None] * np.sqrt((c**2).sum(axis=1)))
    other = q_ids[:, None] != c_ids

    def score(i, j):
        if whole:
            return np.einsum("ij,ij->i", q[i], c[j]).astype(np.int64)
        return np.einsum("ij,ij->i", q[i].astype(np.int64), c[j].astype(np.int64))

    levels = [(segment_features(q, s), segment_features(c, s)) for s in SEGMENTS]
    bound = levels[0][0] @ levels[0][1].T + slack
    bound[~other] = -np.inf
    bar = np.full(len(q), -np.inf)
    if len(c) > k + 1:
        first = np.argpartition(-bound, k, axis=1)[:, :k]
        rows = np.repeat(np.arange(len(q)), k)
        bar = score(rows, first.ravel()).reshape(-1, k).min(axis=1).astype(np.float64)
        bar[~np.isfinite(np.take_along_axis(bound, first, 1)).all(axis=1)] = -np.inf
    i, j = np.nonzero(other & (bound >= bar[:, None]))
    found = []
    for at in range(0, len(i), 1 << 17):
        a, b = i[at : at + (1 << 17)], j[at : at + (1 << 17)]
        for fq, fc in levels[1:]:
            near = np.einsum("ij,ij->i", fq[a], fc[b]) + slack[a, b] >= bar[a]
            a, b = a[near], b[near]
        s = score(a, b)
        near = s >= bar[a]
        found.append((a[near], b[near], s[near]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    a, b, s = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((b, -s, a))
    a, b, s = a[order], b[order], s[order]
    top = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[top], b[top], s[top]


def _search(k: int):
    keys = ["length", "q_block", "c_block"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in stream_groups(batches, keys):
            asks = tile["asks"].to_numpy(zero_copy_only=False).astype(bool)
            ids = tile["id"].to_numpy()
            if asks.all() or not asks.any():
                continue
            x = np.floor(list_matrix(tile["vector"]) * 256)
            c = np.flatnonzero(~asks)
            c = c[np.argsort(ids[c], kind="stable")]
            for at in range(0, int(asks.sum()), 256):
                q = np.flatnonzero(asks)[at : at + 256]
                a, b, s = top_scores(x[q], ids[q], x[c], ids[c], k)
                yield pa.record_batch({"query_id": ids[q][a], "vec_id": ids[c][b], "score": s})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, *, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with every other vector.

    Components count as ``floor(256 * x)``.  Queries and candidates meet in
    tiles of bounded blocks; each tile hands on at most ``k`` rows per query, and
    the last ranking is over those.  Returns ``query_id, rank, vec_id, score``,
    ties to the smaller id; fewer rows when there are fewer candidates.  Vectors
    that are null, empty or hold null or non-finite components take no part, nor do
    those without an id, and vectors of different lengths are not compared.  A query row that
    repeats asks once; every row of another id is a candidate.
    """
    v = F.col(vector_col)
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), v.alias("vector"), F.size(v).alias("length"),
                                        is_query.alias("asks"))
    counts = rows.groupBy("length").agg(
        F.ceil(F.count_if("asks") / QUERY_BLOCK).cast("int").alias("q_blocks"),
        F.ceil(F.count(F.lit(1)) / CANDIDATE_BLOCK).cast("int").alias("c_blocks")).where("q_blocks > 0")
    rows = rows.join(counts, "length")
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = rows.where("asks").distinct().withColumn("q_block", spread("q_blocks", 3)).withColumn("c_block", every("c_blocks"))
    offered = (rows.withColumn("asks", F.lit(False)).withColumn("c_block", spread("c_blocks", 5))
               .withColumn("q_block", every("q_blocks")))
    cols = ["length", "q_block", "c_block", "asks", "id", "vector"]
    best = by_group(asked.select(cols).union(offered.select(cols)), cols[:3]).mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, data_dir):
    """The five best matches of every fiftieth embedding among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
