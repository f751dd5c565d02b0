import pytest
from pyspark.sql import functions as F

from lexigeo.operators.cube import CUBE_KEY, message_word_cube
from lexigeo.operators.sketch import (CELL, SketchSpec, build_sketch, estimate_counts, lengths_to_search, merge_sketches,
                                      positive_counts, sketch_error_report)
from lexigeo.sources.tables import read_table


def test_sizing():
    spec = SketchSpec.for_error(0.001, 0.99)
    assert (spec.depth, spec.width, spec.seed) == (7, 2000, 1)
    assert SketchSpec.for_error(0.001, 0.99, width=262144).width == 262144


@pytest.fixture(scope="module")
def cube(spark, tiny):
    return message_word_cube(read_table(spark, tiny, "messages")).cache()


@pytest.mark.parametrize("hash", ["md5", "xxhash64"])
def test_laws(spark, cube, hash):
    spec = SketchSpec.for_error(hash=hash)
    sk = build_sketch(cube, spec)
    total = cube.agg(F.sum("n")).first()[0]
    per_row = {r.d: r.s for r in sk.groupBy("d").agg(F.sum("n").alias("s")).collect()}
    assert per_row == {d: total for d in range(spec.depth)}
    assert sk.filter((F.col("bucket") < 0) | (F.col("bucket") >= spec.width)).count() == 0
    est = estimate_counts(cube.select(*CUBE_KEY), sk)
    joined = cube.join(est.withColumnRenamed("n", "e"), CUBE_KEY)
    assert joined.count() == cube.count()
    assert joined.filter(F.col("e") < F.col("n")).count() == 0
    within = joined.filter(F.col("e") - F.col("n") <= total * 0.001).count() / joined.count()
    assert within >= 0.99


def test_merge_equals_union(spark, cube):
    spec = SketchSpec.for_error()
    a = cube.filter(F.col("word") < "m")
    b = cube.filter(F.col("word") >= "m")
    merged = merge_sketches(build_sketch(a, spec), build_sketch(b, spec))
    whole = build_sketch(cube, spec)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    assert SketchSpec.of(merged) == spec


def test_refuses_unlike_sketches(cube):
    a = build_sketch(cube, SketchSpec.for_error())
    b = build_sketch(cube, SketchSpec.for_error(seed=2))
    c = build_sketch(cube, SketchSpec.for_error(width=4000))
    with pytest.raises(ValueError):
        merge_sketches(a, b)
    with pytest.raises(ValueError):
        merge_sketches(a, c)


def test_parameters_survive_parquet(spark, cube, tmp_path):
    spec = SketchSpec.for_error(hash="xxhash64", seed=3)
    build_sketch(cube, spec).write.parquet(str(tmp_path / "sk"))
    assert SketchSpec.of(spark.read.parquet(str(tmp_path / "sk"))) == spec


def test_unseen_key_estimate_and_report(spark, cube):
    import datetime as dt
    sk = build_sketch(cube)
    probe = spark.createDataFrame([("zzzunseen", "s00000000000", dt.datetime(2030, 1, 1))],
                                  "word string, cell string, minute timestamp")
    assert estimate_counts(probe, sk).first().n >= 0
    rep = sketch_error_report(cube, estimate_counts(cube.select(*CUBE_KEY), sk)).collect()
    assert len(rep) == 1
    assert rep[0].keys == cube.count() and rep[0].total == cube.agg(F.sum("n")).first()[0]
    assert rep[0].mean_excess >= 0 and 0 <= rep[0].within_bound <= 1


def test_areas_are_sketched_only_where_they_divide_many_cells(spark):
    few = spark.createDataFrame([(c * 12,) for c in "0123"], "cell string")
    assert lengths_to_search(few) == [CELL]
    far = spark.range(1 << 16).selectExpr("concat(translate(lpad(hex(id), 4, '0'), 'ABCDEF', 'bcdefg'), '00000000') AS cell")
    assert lengths_to_search(far) == [2, CELL]
    assert lengths_to_search(few.limit(0)) == [CELL]


@pytest.mark.parametrize("width", [2000, 1_000_000])
def test_positive_counts_are_the_positive_estimates(spark, cube, width):
    sk = build_sketch(cube, SketchSpec.for_error(width=width))
    keys = cube.select(*CUBE_KEY).union(cube.selectExpr("concat('zz', word)", "cell", "minute"))
    want = sorted(map(tuple, estimate_counts(keys, sk).where("n > 0").collect()))
    assert want and sorted(map(tuple, positive_counts(keys, sk).collect())) == want


def test_large_sketches_are_searched_without_sorting(spark, cube):
    sk = build_sketch(cube, SketchSpec.for_error(width=1_000_000))
    plan = positive_counts(cube.select(*CUBE_KEY), sk)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    summed = sk._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(bucket")
    assert len(summed) == 2 and "partial_sum(__w" in summed[0]
