"""Ranges of log positions, and numbers and running values over a total order, against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from lexigeo.operators import intervals
from lexigeo.operators.intervals import merge_ranges, missing_ranges, outside_ranges, position_ranges
from lexigeo.operators.ordering import accumulate, number_rows

RANGES = "log_partition int, first_offset long, last_offset long"


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_a_log_without_gaps_is_one_range(spark):
    log = spark.range(20_000).select(F.lit(3).alias("log_partition"), F.col("id").alias("log_offset"))
    assert rows_of(position_ranges(log.union(log.limit(500)))) == [(3, 0, 19_999)]


@pytest.mark.parametrize("block", [4, 4096])
def test_sets_of_positions(spark, monkeypatch, block):
    monkeypatch.setattr(intervals, "BLOCK", block)
    rng = random.Random(2)
    first = {(rng.randrange(3), rng.randrange(60)) for _ in range(70)}
    later = {(rng.randrange(4), rng.randrange(90)) for _ in range(80)}
    frame = lambda rows: spark.createDataFrame(sorted(rows), "log_partition int, log_offset long")
    ranges = rows_of(position_ranges(frame(first)))
    assert {(p, o) for p, a, b in ranges for o in range(a, b + 1)} == first
    assert all(not (p == q and b + 1 >= c) for (p, _, b), (q, c, _) in zip(ranges, ranges[1:]))
    kept = spark.createDataFrame(ranges, RANGES)
    assert set(rows_of(outside_ranges(frame(later), kept))) == later - first
    both = rows_of(merge_ranges(kept.union(position_ranges(frame(later)))))
    assert {(p, o) for p, a, b in both for o in range(a, b + 1)} == first | later
    gaps = {(p, o) for p, a, b in rows_of(missing_ranges(kept)) for o in range(a, b + 1)}
    ends = {p: [o for q, o in first if q == p] for p, _ in first}
    assert gaps == {(p, o) for p, at in ends.items() for o in range(min(at), max(at))} - first


def test_rows_without_a_position_are_never_counted_before(spark):
    rows = spark.createDataFrame([(None, 1), (1, None), (1, 1)], "log_partition int, log_offset long")
    assert rows_of(position_ranges(rows)) == [(1, 1, 1)]
    assert outside_ranges(rows, position_ranges(rows)).count() == 2


def test_numbers_over_all_rows(spark):
    rng = random.Random(3)
    values = [(rng.randrange(20), i) for i in range(500)]
    got = number_rows(spark.createDataFrame(values, "n int, id int"), [F.desc("n"), F.asc("id")], "place").collect()
    want = sorted(values, key=lambda v: (-v[0], v[1]))
    assert [(r.n, r.id) for r in sorted(got, key=lambda r: r.place)] == want and {r.place for r in got} == set(range(1, 501))


@pytest.mark.parametrize("how,inclusive", [("sum", True), ("max", True), ("max", False)])
def test_running_values(spark, how, inclusive):
    rng = random.Random(4)
    rows = [("hot" if i % 3 else f"k{i % 7}", rng.randrange(40), rng.choice([None, 1, 5, 9]), i) for i in range(400)]
    frame = spark.createDataFrame(rows, "key string, at long, n long, id int")
    got = {r.id: r.seen for r in accumulate(frame, ["key"], "at", "n", "seen", how, inclusive).collect()}
    for key, at, _, i in rows:
        before = [n for k, a, n, _ in rows if k == key and (a < at or inclusive and a == at) and n is not None]
        assert got[i] == ((sum if how == "sum" else max)(before) if before else None)
