import math
import random

from pyspark.sql import functions as F

from lexigeo.functions.geohash import cells_covering
from lexigeo.operators.geo import geotag
from lexigeo.operators.heat import (View, heat_grid, heat_intensity, heat_layers, heat_map, project_points,
                                    within_cells, zoom_factor)


def test_projection_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0), (85.0511287798, 180.0), (-89.0, -180.0), (47.39681, 8.477766)],
                               "lat double, lon double")
    rows = project_points(df, zoom=10).collect()
    s = 256 * 2 ** 10
    assert (rows[0].px, rows[0].py) == (s // 2, s // 2)
    assert (rows[1].px, rows[1].py) == (s, 0)
    assert (rows[2].px, rows[2].py) == (0, s)
    y = math.floor(s * (0.5 - math.log(math.tan(math.pi / 4 + 47.39681 * math.pi / 360)) / (2 * math.pi)) + 0.5)
    assert rows[3].px == math.floor(s * (8.477766 + 180) / 360 + 0.5) and rows[3].py == y


def test_viewport_drops_far_points(spark):
    df = spark.createDataFrame([(47.39, 8.47), (10.0, 10.0)], "lat double, lon double")
    assert project_points(df, zoom=10, view=View.between(47.3, 8.4, 47.5, 8.6, zoom=10)).count() == 1


def test_grid_conserves_weight_and_ignores_order(spark):
    pts = [(100 + i * 7 % 200, 50 + i * 13 % 170, (i % 5) + 1) for i in range(500)]
    df = spark.createDataFrame(pts, "px long, py long, n long")
    g1 = heat_grid(df, weight="n").collect()
    g2 = heat_grid(df.orderBy(F.rand(3)).repartition(7), weight="n").collect()
    assert sorted(map(tuple, g1)) == sorted(map(tuple, g2))
    assert sum(r.weight for r in g1) == sum(p[2] for p in pts)
    for r in g1:
        cell = [(x, y, w) for x, y, w in pts if math.floor(x / 57.5) == r.gx and math.floor(y / 57.5) == r.gy]
        sw = sum(w for *_, w in cell)
        assert r.x == (2 * sum(x * w for x, _, w in cell) + sw) // (2 * sw)
        assert r.y == (2 * sum(y * w for _, y, w in cell) + sw) // (2 * sw)


def test_intensity_bounds(spark):
    grid = spark.createDataFrame([(0, 0, 1, 1, 1.0), (1, 1, 2, 2, 600.0), (2, 2, 3, 3, 5.0)],
                                 "gx long, gy long, x long, y long, weight double")
    rows = heat_intensity(grid, zoom=10).collect()
    assert zoom_factor(10) == 1 / 512 and zoom_factor(30) == 1.0 and zoom_factor(0) == 2.0 ** -12
    for r in rows:
        assert 0 < r.intensity <= 1.0 and 0.05 <= r.opacity <= 1.0
    assert [r.intensity for r in rows] == [1 / 512, 1.0, 5 / 512]


def test_heat_map_weights_counts(spark):
    m = spark.createDataFrame([(47.39681, 8.477766, 3), (47.39681, 8.477767, 4), (47.2, 8.3, 1)],
                              "lat double, lon double, n long")
    rows = heat_map(m).collect()
    assert sum(r.weight for r in rows) == 8


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scattered(spark, n=400):
    rng = random.Random(8)
    rows = [(47.38 + rng.gauss(0, 0.03), 8.52 + rng.gauss(0, 0.05), 1) for _ in range(n)] + [(47.4, 8.5, 1)] * 90
    return spark.createDataFrame(rows + [(-89.9, -180.0, 1), (89.9, 180.0, 1)], "lat double, lon double, n long")


def test_layers_equal_each_level_on_its_own(spark):
    points = scattered(spark)
    got = heat_layers(points).collect()
    assert {r.zoom for r in got} == set(range(20))
    for zoom in (0, 1, 7, 10, 15, 18, 19):
        alone = heat_map(points, zoom=zoom).collect()
        assert sorted(tuple(r)[1:] for r in got if r.zoom == zoom) == sorted(map(tuple, alone))


def test_view_reads_only_cells_that_cover_it(spark, tmp_path):
    view = View.around(47.39681, 8.477766, 15)
    points = geotag(scattered(spark, 3000))
    everything = heat_map(points, view=view).collect()
    covered = within_cells(points, view.cells())
    assert 0 < covered.count() < points.count() / 2
    assert sorted(map(tuple, heat_map(covered, view=view).collect())) == sorted(map(tuple, everything))
    assert sum(r.weight for r in everything) == project_points(points, view=view).count()
    area = F.substring("cell", 1, len(view.cells()[0])).alias("area")
    points.select("*", area).write.partitionBy("area").parquet(str(tmp_path / "points"))
    stored = within_cells(spark.read.parquet(str(tmp_path / "points")), view.cells(), cell="area")
    assert "PartitionFilters: [isnotnull" in plan_of(stored) or "PartitionFilters: [substring(area" in plan_of(stored)
    assert stored.count() == covered.count()


def test_cover_of_a_rectangle(spark):
    cells = cells_covering(-90.0, -180.0, 90.0, 180.0)
    assert len(cells) == 32 and {len(c) for c in cells} == {1}
    small = cells_covering(47.39, 8.47, 47.391, 8.471)
    assert len(small) <= 32 and len(small[0]) >= 6
    inside = geotag(spark.createDataFrame([(47.39, 8.47), (47.391, 8.471), (47.3905, 8.4702)], "lat double, lon double"))
    assert within_cells(inside, small).count() == 3
