"""Reports on word use, on small hand-made rows."""
from datetime import datetime, timedelta

import pyarrow as pa
from lexigeo.operators.geo import geotag
from lexigeo.operators.surges import window_counts

NOON = datetime(2025, 6, 14, 12)


def test_cells_longer_than_twelve_characters(spark):
    points = [(90.0, 180.0, "z" * 16), (-90.0, -180.0, "0" * 16), (0.0, 0.0, "s" + "0" * 15), (42.6, -5.6, "ezs42e44yx9675pd")]
    df = spark.createDataFrame(points, "lat double, lon double, want string")
    assert all(r.cell == r.want for r in geotag(df, precision=16).collect())
    longer = geotag(df, precision=30).collect()
    assert all(len(r.cell) == 30 and r.cell.startswith(r.want) for r in longer)


def test_invalid_points_have_no_long_cell(spark):
    df = spark.createDataFrame([(91.0, 0.0), (float("nan"), 0.0), (None, 1.0)], "lat double, lon double")
    assert [r.cell for r in geotag(df, precision=16).collect()] == [None] * 3


def test_words_of_few_people_have_no_windows(spark):
    rows = [(u, "u0qj0000", 40 + u, "fair", 1) for u in (1, 2, 3)] + [(1, "u0qj0000", q, "mine", 2) for q in range(40, 60)]
    posts = spark.createDataFrame(rows, "user_id long, cell string, quarter long, word string, n long")
    got = window_counts(posts, 3, lengths=(5,), spans=(15, 60)).collect()
    assert {(r.word, r.minutes, r.start, r.n, r.people) for r in got} == {("fair", 60, 40, 3, 3), ("fair", 60, 41, 3, 3)}
