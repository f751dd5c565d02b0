"""Laws of jobs whose exact output depends on a hash or on encoding choices."""

import json
import re

import pytest
from pyspark.sql import functions as F

from lexigeo.operators.cube import CUBE_KEY
from lexigeo.operators.messages import parse_messages
from lexigeo.plans import batch, streams
from lexigeo.sources.tables import read_table


def exact_and_total(spark, folder):
    cube = batch.message_cube(spark, folder)
    return cube, cube.agg(F.sum("n")).first()[0], batch.message_registry(spark, folder).count()


def test_sketch_timeline_bounds(spark, tiny):
    cube, total, cells = exact_and_total(spark, tiny)
    exact = {r.minute: r.n for r in batch.word_timeline(spark, tiny).collect()}
    est = {r.minute: r.n for r in batch.word_timeline_sketch(spark, tiny).collect()}
    assert set(est) == set(exact) and len(est) == 31
    for m, n in est.items():
        assert exact[m] <= n <= exact[m] + 0.001 * total * cells
    t_exact = batch.word_total(spark, tiny).first()
    t_est = batch.word_total_sketch(spark, tiny).first()
    assert t_est.word == t_exact.word == "the"
    assert t_exact.n <= t_est.n <= t_exact.n + 0.001 * total * cells * 31


def test_sketch_cell_counts_and_map_bounds(spark, tiny):
    cube, total, cells = exact_and_total(spark, tiny)
    exact = {(r.cell, r.minute): r.n for r in batch.word_cell_counts(spark, tiny).collect()}
    est = {(r.cell, r.minute): r.n for r in batch.word_cell_counts_sketch(spark, tiny).collect()}
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)
    assert sum(est[k] - exact[k] <= 0.001 * total for k in exact) >= 0.99 * len(exact)
    m_exact = {r.cell: r.n for r in batch.word_map(spark, tiny).collect()}
    m_est = {r.cell: r.n for r in batch.word_map_sketch(spark, tiny).collect()}
    assert all(m_est.get(c, 0) >= n for c, n in m_exact.items())


def test_sketch_request_answers_bounds(spark, tiny):
    cube, total, cells = exact_and_total(spark, tiny)
    exact = {(r.req_id, r.minute): r.n for r in batch.answer_timeline_requests(spark, tiny).collect()}
    est = {(r.req_id, r.minute): r.n for r in batch.answer_timeline_requests_sketch(spark, tiny).collect()}
    assert set(est) == set(exact)
    assert all(exact[k] <= est[k] <= exact[k] + 0.001 * total * cells for k in exact)
    m_exact = {(r.req_id, r.cell): r.n for r in batch.answer_map_requests(spark, tiny).collect()}
    m_est = {(r.req_id, r.cell): r.n for r in batch.answer_map_requests_sketch(spark, tiny).collect()}
    assert all(m_est.get(k, 0) >= n for k, n in m_exact.items())


def test_error_report_and_merge(spark, tiny):
    rep = batch.sketch_error_report(spark, tiny).first()
    cube, total, _ = exact_and_total(spark, tiny)
    assert rep.keys == cube.count() and rep.total == total and rep.within_bound >= 0.99
    merged = batch.merge_sketches(spark, tiny)
    posts_total = batch.post_word_cube(spark, tiny).agg(F.sum("n")).first()[0]
    per_row = {r.d: r.s for r in merged.groupBy("d").agg(F.sum("n").alias("s")).collect()}
    assert set(per_row.values()) == {posts_total + total}


def test_encode_posts_round_trip(spark, data_root, tiny):
    for folder in (tiny, f"{data_root}/odd"):
        posts = read_table(spark, folder, "posts")
        encoded = batch.encode_posts(spark, folder)
        assert encoded.count() == posts.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).count()
        # Offsets are assigned once and stored, so both sides of the join below see the same ones.
        log = encoded.select(F.lit(0).alias("log_partition"), F.monotonically_increasing_id().alias("log_offset"),
                             "post_id", "value").checkpoint()
        back = parse_messages(log).join(log.select("log_offset", "post_id"), "log_offset")
        ok = posts.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180)).dropDuplicates(["post_id"])
        got = {(r.post_id, r.ts, r.lat, r.lon, r.text) for r in back.collect()}
        want = {(r.post_id, r.ts, r.lat, r.lon, r.text) for r in ok.collect()}
        assert got == want


def test_produced_messages_parse_back(spark, tiny):
    produced = batch.produce_messages(spark, tiny)
    places = {r.slot: (r.lat, r.lon) for r in read_table(spark, tiny, "places").collect()}
    # Offsets are assigned once and stored, so both sides of the join below see the same ones.
    log = produced.select(F.lit(0).alias("log_partition"), F.monotonically_increasing_id().alias("log_offset"),
                          "post_id", "slot", "value").checkpoint()
    back = parse_messages(log).join(log.select("log_offset", "post_id", "slot"), "log_offset").collect()
    assert len(back) == produced.count() == batch.posts_missing_location(spark, tiny).count()
    texts = {r.post_id: (r.ts, r.text) for r in read_table(spark, tiny, "posts").collect()}
    for r in back:
        assert (r.lat, r.lon) == places[r.slot]
        assert (r.ts, r.text) == texts[r.post_id]
    value = json.loads(produced.first().value)
    assert set(value) == {"id", "timestamp", "coordinates", "text"}
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+00:00", value["timestamp"])


def test_continuous_publishing_equals_batch(spark, tiny):
    streamed = sorted(map(tuple, streams.publish_posts_continuously(spark, tiny).collect()))
    batched = sorted(map(tuple, batch.produce_messages(spark, tiny).collect()))
    assert streamed == batched


def _compat_words(value):
    """Brute-force statement of the comma-splitting word extraction."""
    pieces = value.split(",")
    if len(pieces) < 6:
        return []
    t = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in pieces[5])
    t = re.sub(r"[^a-z \t\n\r]", "", t)
    t = re.sub("ly|ed|ing|ness", "", t)
    t = t.replace("text", "").replace("  ", "")
    return [w for w in t.split(" ") if len(w) >= 3]


def test_compat_words_brute_force(spark, tiny):
    msgs = read_table(spark, tiny, "messages").dropDuplicates(["log_partition", "log_offset"]).collect()
    want = sorted((m.log_partition, m.log_offset, i + 1, w) for m in msgs if m.value is not None
                  for i, w in enumerate(_compat_words(m.value)))
    got = sorted(map(tuple, batch.compat_message_words(spark, tiny).collect()))
    assert got == want


@pytest.mark.parametrize("name", ["compat_word_cube"])
def test_compat_cube_totals(spark, tiny, name):
    cube = getattr(batch, name)(spark, tiny)
    words = batch.compat_message_words(spark, tiny)
    valid = batch.parse_messages(spark, tiny).select("log_partition", "log_offset")
    assert cube.agg(F.sum("n")).first()[0] == words.join(valid, ["log_partition", "log_offset"]).count()
    assert cube.filter(F.col("n") < 1).count() == 0
    assert cube.select(*CUBE_KEY).distinct().count() == cube.count()
