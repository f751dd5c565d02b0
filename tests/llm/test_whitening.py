"""Whitened vectors against a plain computation with numpy and whole numbers, on small made-up tables."""

import math
import random

import numpy as np
import pytest

from lexigeo.llm.whitening import whiten_embeddings

VECTOR = "vec_id long, embedding array<float>, n string, component string"


def check(spark, rows):
    got = whiten_embeddings(spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTOR)).collect()
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows
            if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    distinct = sorted({tuple(x) for _, x in kept})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    values, vectors = np.linalg.eigh(np.cov(np.array(distinct).T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert len(got) == 4 * len(kept)
    want = sorted((str(i), c + 1, sum((n * a - s) ** 2 for a, s in zip(x, sums)),
                   round(abs(float((np.array(x) - np.array(sums) / n) @ vectors[:, c] / values[c] ** 0.5)), 6))
                  for i, x in kept for c in range(4))
    assert sorted((str(r.vec_id), r.component, r.deviation, round(abs(r.whitened), 6)) for r in got) == want
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_against_plain_numbers(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.3, 1 / (d + 1)) for d in range(6)]) for i in range(80)]
    odd = [(None, rows[0][1]), (5, rows[5][1]), (5, rows[6][1]), (90, None), (91, []), (92, [1.0] * 5), (93, [1.0, None] * 3),
           (94, [float("nan")] * 6), (95, [float("inf")] * 6), *[(200 + i, rows[1][1]) for i in range(300)]]
    check(spark, rows + odd)


def test_large_components_stay_exact(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.randrange(1 << 22)) * 64 for _ in range(6)]) for i in range(40)]
    got = whiten_embeddings(spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTOR)).collect()
    assert len(got) == 160 and max(r.identity_error for r in got) < 1e-9
    assert all(r.deviation is None for r in got)


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], "x", "y") for i in range(3)], VECTOR)
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in whiten_embeddings(same).collect()} == {(1, 0, 0, 0, 0)}
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x", "y") for i in range(5)], VECTOR)
    got = {(r.component, round(r.explained, 6)) for r in whiten_embeddings(line).collect()}
    assert got == {(1, 1.0), (2, 0.0)}
    assert whiten_embeddings(spark.createDataFrame([], VECTOR)).collect() == []
