"""Answers and reports over whole small tables against plain Python or against the plainer query."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexigeo.operators import requests as R
from lexigeo.operators.geo import cell_centres
from lexigeo.operators.heat import View, heat_map
from lexigeo.operators.intervals import missing_ranges, position_ranges
from lexigeo.plans import batch, params, streams
from lexigeo.sources.tables import read_table


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_equal_summed_timelines(spark, small):
    timelines = batch.answer_timeline_requests(spark, small).groupBy("req_id").agg(F.sum("n").alias("n"))
    parsed = batch.parse_request_paths(spark, small)
    want = R.valid_requests(parsed, "timeline").join(timelines, "req_id", "left").select("req_id", F.coalesce("n", F.lit(0)))
    got = rows_of(batch.answer_total_requests(spark, small), "req_id", "n")
    assert got == rows_of(want) and sum(n for _, n in got) > 0


@pytest.mark.parametrize("kind", ["timeline", "map"])
def test_kept_answers_read_only_asked_days_and_words(spark, small, kind):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    kept = getattr(streams, f"kept_{kind}_answers")(spark, small)
    scans = [line for line in plan_of(kept).splitlines() if "FileScan parquet" in line and "/store/cube]" in line]
    assert scans and all("dynamicpruning" in line for line in scans)
    assert all(f"{c}#" in line.split("PartitionFilters: [")[1].split("PushedFilters")[0] for line in scans for c in ("day", "part"))
    assert rows_of(kept) == rows_of(getattr(batch, f"answer_{kind}_requests")(spark, small))


def test_asked_words_are_chosen_before_anything_moves(spark, tiny):
    lines = plan_of(batch.answer_map_requests(spark, tiny)).splitlines()
    log = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "messages" in line)
    above = lines[:log][::-1]
    first = lambda node: next(i for i, line in enumerate(above) if node in line)
    assert first("LeftSemi") < first("Exchange hashpartitioning")


def test_sketched_maps_are_nearly_exact(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = {(r.req_id, r.cell): r.n for r in batch.answer_map_requests(spark, folder).collect()}
    found = {(r.req_id, r.cell): r.n for r in batch.answer_map_requests_sketch(spark, folder).collect()}
    assert exact and all(found.get(k, 0) >= n for k, n in exact.items())
    assert len(found) <= 1.05 * len(exact) and sum(found.values()) <= 1.05 * sum(exact.values())


def test_reconciled_log(spark, small):
    messages = read_table(spark, small, "messages")
    got = {r.log_partition: r for r in streams.reconcile_ingest(spark, small).collect()}
    offsets = defaultdict(list)
    for r in messages.select("log_partition", "log_offset").collect():
        offsets[r.log_partition].append(r.log_offset)
    for partition, every in offsets.items():
        r = got[partition]
        assert (r.first_offset, r.last_offset, r.replayed) == (min(every), max(every), len(every) - len(set(every)))
        assert r.last_offset - r.first_offset + 1 == r.counted + r.set_aside + r.missing
        assert r.set_aside == batch.quarantine_messages(spark, small).where(F.col("log_partition") == partition).count()
    assert sum(r.words for r in got.values()) == batch.message_cube(spark, small).agg(F.sum("n")).first()[0]
    holes = messages.where("log_offset % 10 <> 3")
    assert all(a == b and a % 10 == 3 for _, a, b in rows_of(missing_ranges(position_ranges(holes))))


def test_word_characteristics(spark, tiny):
    cells = {r.cell: (r.lat, r.lon) for r in cell_centres(batch.message_registry(spark, tiny)).collect()}
    uses = defaultdict(list)
    for r in batch.message_cube(spark, tiny).collect():
        uses[r.word].append(r)
    got = {r.word: r for r in batch.word_characteristics(spark, tiny).collect()}
    assert got.keys() == uses.keys()
    for word, rows in uses.items():
        n, by_cell, by_minute = sum(r.n for r in rows), Counter(), Counter()
        for r in rows:
            by_cell[r.cell] += r.n
            by_minute[r.minute] += r.n
        lat, lon = (sum(cells[c][i] * k for c, k in by_cell.items()) / n for i in (0, 1))

        def metres(c):
            (a, b), (p, q) = map(math.radians, cells[c]), map(math.radians, (lat, lon))
            return 6_371_000 * 2 * math.asin(math.sqrt(math.sin((a - p) / 2) ** 2 + math.cos(a) * math.cos(p) * math.sin((b - q) / 2) ** 2))

        g, top = got[word], min(by_cell, key=lambda c: (-by_cell[c], c))
        assert (g.n, g.minutes, g.cells, g.top_cell) == (n, len(by_minute), len(by_cell), top)
        assert g.peak_minute == min(by_minute, key=lambda m: (-by_minute[m], m)) and g.focus == pytest.approx(by_cell[top] / n)
        assert g.entropy == pytest.approx(-sum(k / n * math.log2(k / n) for k in by_cell.values()), abs=1e-9)
        assert g.spread_m == pytest.approx(sum(k * metres(c) for c, k in by_cell.items()) / n if len(by_cell) > 1 else 0, abs=1e-3)


def test_map_in_view_equals_filtering_by_pixels(spark, small):
    place = read_table(spark, small, "places").where(F.col("slot") == params.VIEW_SLOT).first()
    view = View.around(place.lat, place.lon, params.VIEW_ZOOM)
    uses = batch.post_word_cube(spark, small).where(F.col("word") == params.WORD).groupBy("cell").agg(F.sum("n").alias("n"))
    assert rows_of(batch.heat_map_in_view(spark, small)) == rows_of(heat_map(cell_centres(uses), view=view))


def test_lateness_limit_reports_what_it_drops(spark, small):
    got = streams.rows_too_late(spark, small).collect()
    assert len({r.batch_id for r in got}) > 2 and sum(r.dropped for r in got) > 0


def test_layers_hold_every_point(spark, small):
    points = batch.project_points_job(spark, small).count()
    weights = batch.heat_layers(spark, small).groupBy("zoom").agg(F.sum("weight").alias("n")).collect()
    assert len(weights) == 20 and {r.n for r in weights} == {points}
    level = batch.heat_layers(spark, small).where(F.col("zoom") == params.ZOOM)
    assert rows_of(level, "gx", "gy", "x", "y", "intensity", "opacity") == rows_of(batch.heat_intensity_job(spark, small))


def test_sketched_heat_maps_hold_every_bin(spark, small):
    exact = {(r.req_id, r.gx, r.gy): r.weight for r in batch.heat_map_requests(spark, small).collect()}
    found = {(r.req_id, r.gx, r.gy): r for r in batch.heat_map_requests_sketch(spark, small).collect()}
    assert exact and all(k in found and found[k].weight >= w for k, w in exact.items())
    assert all(r.intensity == min(r.weight / 512, 1) and r.opacity == max(r.intensity, 0.05) for r in found.values())
