import random

import pytest
from pyspark.sql import functions as F

from lexigeo.operators.geo import cell_centres, check_cells, check_coordinates, geotag, require_cells

# Producer locations with their cells and cell centres (digit for digit), and point counts.
GOLDEN = [
    (51.605284, -0.174721, "gcpvs42y8dnt", 51.60528394393623, -0.17472093924880028),
    (51.603441, -0.253957, "gcpvd4p5f6eg", 51.60344093106687, -0.2539570815861225),
    (51.529235, 0.104454, "u10j4ks59cwe", 51.52923493646085, 0.10445410385727882),
    (51.5522, 0.153621, "u10j72zc7ds5", 51.55220001004636, 0.15362100675702095),
    (51.54511, 0.165546, "u10j5z8818bj", 51.54510992579162, 0.16554610803723335),
    (51.537106, 0.077044, "u10j1y017kbh", 51.53710604645312, 0.07704393938183784),
    (51.48758, -0.139138, "gcpuuv48vue4", 51.48758006282151, -0.1391380839049816),
    (51.535612, 0.079154, "u10j1vc8sqms", 51.53561205603182, 0.07915416732430458),
    (51.592176, -0.212927, "gcpve0hfnqwj", 51.59217598848045, -0.21292699500918388),
    (51.488704, 0.046034, "u10hcj1x2wj7", 51.48870407603681, 0.046033915132284164),
    (51.536207, -0.033004, "gcpvpjzunvq3", 51.53620700351894, -0.03300407901406288),
    (51.3475, -0.196499, "gcpu5e8bv5z8", 51.34750002063811, -0.19649913534522057),
]

EDGES = [
    (57.64911, 10.40744, 11, "u4pruydqqvj"),
    (42.6, -5.6, 5, "ezs42"),
    (0.0, 0.0, 12, "s00000000000"),
    (90.0, 180.0, 12, "zzzzzzzzzzzz"),
    (-90.0, -180.0, 12, "000000000000"),
    (-1e-20, -1e-20, 12, "7zzzzzzzzzzz"),
]


def test_golden_cells_and_centres(spark):
    df = spark.createDataFrame([(a, b) for a, b, *_ in GOLDEN], "lat double, lon double")
    got = geotag(df).collect()
    assert [r.cell for r in got] == [g[2] for g in GOLDEN]
    centres = cell_centres(spark.createDataFrame([(g[2],) for g in GOLDEN], "cell string")).collect()
    assert [(r.lat, r.lon) for r in centres] == [(g[3], g[4]) for g in GOLDEN]


@pytest.mark.parametrize("lat,lon,precision,cell", EDGES)
def test_edge_cells(spark, lat, lon, precision, cell):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert geotag(df, precision=precision).first().cell == cell


def test_invalid_points_get_no_cell(spark):
    df = spark.createDataFrame([(90.1, 0.0), (0.0, -180.1), (float("nan"), 0.0), (None, 1.0)], "lat double, lon double")
    assert [r.cell for r in geotag(df).collect()] == [None] * 4
    with pytest.raises(ValueError):
        geotag(df, precision=0)


def test_prefix_and_round_trip(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)] + [(47.39681, 8.477766)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for p in (1, 5, 6, 11):
        df = geotag(df, precision=p, out=f"c{p}")
    rows = geotag(df).collect()
    for r in rows:
        for p in (1, 5, 6, 11):
            assert r.cell.startswith(r[f"c{p}"])
    # a centre re-encodes to its own cell, at every length
    for p in (1, 5, 6, 11, 12):
        cells = df.select(F.col(f"c{p}").alias("cell")) if p != 12 else geotag(df).select("cell")
        back = geotag(cell_centres(cells), precision=p, out="again").collect()
        assert all(r.again == r.cell for r in back)


def test_cell_validation(spark):
    df = spark.createDataFrame([("u10j72zc7ds5",), ("",), ("U10J",), ("abc",), ("u1i",), ("u1o",), ("u1l",), (None,)],
                               "cell string")
    assert [r.valid for r in check_cells(df).collect()] == [True] + [False] * 7
    assert check_cells(df, on_invalid="drop").count() == 1
    with pytest.raises(ValueError):
        require_cells(["u10j", "bad!"])
    assert require_cells(["u10j"]) == ["u10j"]


def test_check_coordinates_modes(spark):
    df = spark.createDataFrame([(1, 47.3, 8.4), (2, 95.3, 8.4), (3, float("nan"), 8.4), (4, 8.4, 47.3),
                                (5, 90.0, -180.0)], "post_id long, lat double, lon double")
    assert [r.ok for r in check_coordinates(df).orderBy("post_id").collect()] == [True, False, False, True, True]
    assert [r.post_id for r in check_coordinates(df, "drop").orderBy("post_id").collect()] == [1, 4, 5]
    with pytest.raises(Exception):
        check_coordinates(df, "raise").collect()


def test_centres_of_long_cells(spark):
    cells = ["ezs42", "ezs42e44yx9675pd", "u0qj1v2c3d4e5f6g7h8j9k0m1n2p3q4r", "a", ""]
    got = cell_centres(spark.createDataFrame([(c,) for c in cells], "cell string")).collect()
    assert (got[0].lat, got[0].lon) == (42.60498046875, -5.60302734375)
    assert (got[1].lat, got[1].lon) == (42.59999999992033, -5.5999999998857675)
    assert geotag(spark.createDataFrame([(got[2].lat, got[2].lon)], "lat double, lon double"), precision=18).first().cell == cells[2][:18]
    assert got[3].lat is None and got[4].lon is None
