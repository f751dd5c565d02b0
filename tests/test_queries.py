import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexigeo.operators.queries import (expand_points, merge_results, minute_spine, probe_grid, timeline_summary,
                                       word_cell_counts, word_map, word_timeline, word_total)

CUBE = "word string, cell string, minute timestamp, n long"
A, B = "u10j72zc7ds5", "gcpvpjzunvq3"


def t(h, m, day=14):
    return dt.datetime(2025, 6, day, h, m)


@pytest.fixture()
def cube(spark):
    rows = [("the", A, t(23, 59, 13), 2), ("the", B, t(23, 59, 13), 1), ("the", A, t(0, 5), 4),
            ("the", A, t(1, 0), 9), ("runn", A, t(0, 5), 1), ("you", B, t(0, 5), 3)]
    return spark.createDataFrame(rows, CUBE)


def test_timeline_zeros_midnight_and_order(cube):
    rows = word_timeline(cube, "The", "2025-06-13 23:58", "2025-06-14 00:06").collect()
    assert [r.minute for r in rows] == [t(23, 58, 13) + dt.timedelta(minutes=i) for i in range(9)]
    assert [r.n for r in rows] == [0, 3, 0, 0, 0, 0, 0, 4, 0]


def test_timeline_forms(cube):
    assert word_timeline(cube, "the", "2025-06-14 00:06", "2025-06-14 00:05").count() == 0
    one = word_timeline(cube, "the", "2025-06-14 00:05", "2025-06-14 00:05").collect()
    assert [(r.minute, r.n) for r in one] == [(t(0, 5), 4)]
    assert word_timeline(cube, "Running", "2025-06-14 00:05", "2025-06-14 00:05").first().n == 1
    assert word_timeline(cube, "Running", "2025-06-14 00:05", "2025-06-14 00:05", normalize=False).first().n == 0
    assert [r.n for r in word_timeline(cube, "zzz", "2025-06-14 00:04", "2025-06-14 00:05").collect()] == [0, 0]


def test_timeline_in_cells(spark, cube):
    rows = word_timeline(cube, "the", "2025-06-13 23:59", "2025-06-13 23:59", cells=[B]).collect()
    assert rows[0].n == 1
    cells = spark.createDataFrame([(B,), ("s00000000000",)], "cell string")
    assert word_timeline(cube, "the", "2025-06-13 23:59", "2025-06-13 23:59", cells=cells).first().n == 1
    with pytest.raises(ValueError):
        word_timeline(cube, "the", "2025-06-13 23:59", "2025-06-13 23:59", cells=["Bad"])


def test_total_sums_timeline(cube):
    tl = word_timeline(cube, "the", "2025-06-13 23:00", "2025-06-14 02:00")
    total = word_total(cube, "the", "2025-06-13 23:00", "2025-06-14 02:00").first()
    assert total.word == "the" and total.n == sum(r.n for r in tl.collect()) == 16
    assert word_total(cube, "nothing", "2025-06-13 23:00", "2025-06-14 02:00").first().n == 0


def test_empty_store(spark):
    empty = spark.createDataFrame([], CUBE)
    assert [r.n for r in word_timeline(empty, "the", "2025-06-14 00:00", "2025-06-14 00:02").collect()] == [0, 0, 0]
    assert word_total(empty, "the", "2025-06-14 00:00", "2025-06-14 00:02").first().n == 0


def test_map_and_points(cube):
    m = word_map(cube, "the", "2025-06-13 23:59").collect()
    assert sorted((r.cell, r.n) for r in m) == [(B, 1), (A, 2)][::-1] or sorted((r.cell, r.n) for r in m) == sorted([(A, 2), (B, 1)])
    pts = expand_points(word_map(cube, "the", "2025-06-13 23:59"))
    assert pts.count() == 3
    regrouped = {(r.lat, r.lon): r["count"] for r in pts.groupBy("lat", "lon").count().collect()}
    assert sorted(regrouped.values()) == [1, 2]


def test_expand_large_counts(spark):
    df = spark.createDataFrame([(1.0, 2.0, 10000), (3.0, 4.0, 0), (5.0, 6.0, 4096)], "lat double, lon double, n long")
    out = expand_points(df)
    assert out.count() == 14096
    assert out.filter("lat = 3.0").count() == 0


def test_grid_and_cell_counts(spark, cube):
    registry = spark.createDataFrame([(A,), (B,)], "cell string")
    grid = probe_grid(registry, "The", "2025-06-13 23:59", "2025-06-14 00:01")
    assert grid.count() == 6
    key = grid.filter(F.col("cell") == A).orderBy("minute").first().count_key
    assert key == f"the_{A}_2025-06-13-23-59"
    assert probe_grid(registry, "the", "2025-06-14 00:01", "2025-06-13 23:59").count() == 0
    wc = word_cell_counts(cube, registry, "the", "2025-06-13 23:59", "2025-06-14 00:05")
    assert wc.count() == 2 * 7
    per_minute = {r.minute: r.s for r in wc.groupBy("minute").agg(F.sum("n").alias("s")).collect()}
    tl = {r.minute: r.n for r in word_timeline(cube, "the", "2025-06-13 23:59", "2025-06-14 00:05").collect()}
    assert per_minute == tl


def test_summary(cube):
    tl = word_timeline(cube, "the", "2025-06-13 23:58", "2025-06-14 00:06")
    s = timeline_summary(tl, "The", "2025-06-13 23:58", "2025-06-14 00:06").collect()
    assert len(s) == 1
    r = s[0]
    assert (r.start_label, r.end_label, r.word, r.total) == ("2025-06-13-23-58", "2025-06-14-00-06", "the", 7)
    assert r.labels[0] == "2025-06-13-23-58" and r.labels[-1] == "2025-06-14-00-06" and len(r.labels) == 9
    assert r.counts == [0, 3, 0, 0, 0, 0, 0, 4, 0]


def test_merge_results(spark):
    a = spark.createDataFrame([(t(0, 0), 1), (t(0, 1), 2)], "minute timestamp, n long")
    b = spark.createDataFrame([(t(0, 1), 2), (t(0, 1), 5)], "minute timestamp, n long")
    got = sorted((r.minute, r.n) for r in merge_results(a, b).collect())
    assert got == [(t(0, 0), 1), (t(0, 1), 2), (t(0, 1), 5)]


def test_spine(spark):
    assert minute_spine(spark, "2025-06-14 00:00:59", "2025-06-14 00:02").count() == 3
    assert minute_spine(spark, "2025-06-14 00:02", "2025-06-14 00:00").count() == 0
