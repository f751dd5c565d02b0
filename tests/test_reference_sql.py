"""Jobs against their DuckDB reference SQL, row for row."""

import os

import duckdb
import pandas as pd
import pytest

from lexigeo.operators.cube import CUBE_KEY, message_word_cube, post_word_cube
from lexigeo.operators.sketch import SketchSpec, build_sketch, estimate_counts
from lexigeo.plans import batch, streams
from lexigeo.plans.reference_sql import MD5_SKETCH_QUERIES, reference_sql
from lexigeo.sources.tables import read_table

JOBS = {
    "ingest_word_cube": streams.ingest_word_cube,
    "compact_cube_store": streams.compact_cube_store,
    "ingest_cell_registry": streams.ingest_cell_registry,
    "dedupe_replayed_messages": batch.dedupe_replayed_messages,
    "quarantine_messages": batch.quarantine_messages,
    "quarantine_summary": batch.quarantine_summary,
    "parse_messages": batch.parse_messages,
    "parse_event_times": batch.parse_event_times,
    "parse_point_coordinates": batch.parse_point_coordinates,
    "minute_buckets": batch.minute_buckets,
    "count_keys": batch.count_keys,
    "coarse_cell_word_counts": batch.coarse_cell_word_counts,
    "word_timeline": batch.word_timeline,
    "word_total": batch.word_total,
    "word_timeline_in_cells": batch.word_timeline_in_cells,
    "word_map": batch.word_map,
    "expand_points": batch.expand_points,
    "export_map_points": batch.export_map_points,
    "word_cell_counts": batch.word_cell_counts,
    "probe_grid": batch.probe_grid,
    "merge_results": batch.merge_results,
    "heat_map_for_word_minute": batch.heat_map_for_word_minute,
    "search_posts": batch.search_posts,
    "posts_missing_location": batch.posts_missing_location,
    "fill_missing_locations": batch.fill_missing_locations,
    "check_coordinates": batch.check_coordinates_job,
    "geotag_posts": batch.geotag_posts,
    "cell_centres": batch.cell_centres_job,
    "clean_post_text": batch.clean_post_text,
    "strip_word_affixes": batch.strip_word_affixes,
    "post_words": batch.post_words,
    "validate_cell_strings": batch.validate_cell_strings_job,
    "distinct_post_cells": batch.distinct_post_cells,
    "post_word_cube": batch.post_word_cube,
    "project_points": batch.project_points_job,
    "heat_grid": batch.heat_grid_job,
    "heat_intensity": batch.heat_intensity_job,
    "parse_request_paths": batch.parse_request_paths,
    "answer_timeline_requests": batch.answer_timeline_requests,
    "answer_map_requests": batch.answer_map_requests,
    "heat_map_requests": batch.heat_map_requests,
    "rejected_requests": batch.rejected_requests,
    "geotag_posts_fine": batch.geotag_posts_fine,
    "local_words": batch.local_words,
    "related_words": batch.related_words,
    "trending_words": batch.trending_words,
    "late_message_report": batch.late_message_report,
    "outdated_request_answers": batch.outdated_request_answers,
}

ODD_SUBSET = ["parse_messages", "quarantine_messages", "fill_missing_locations", "post_word_cube",
              "answer_timeline_requests", "word_cell_counts", "check_coordinates", "local_words", "related_words",
              "trending_words", "late_message_report", "outdated_request_answers", "geotag_posts_fine"]


def duck(folder):
    con = duckdb.connect()
    for t in ("posts", "messages", "places", "request_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(df: pd.DataFrame) -> list:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c])
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype(str)
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if isinstance(v, float):
                # pandas writes both SQL NULL and NaN of a numeric column as NaN
                vals.append("null" if v != v else repr(round(v, 9)) if not v.is_integer() or abs(v) > 2**53 else str(int(v)))
            elif v is None or (not hasattr(v, "__len__") and pd.isna(v)):
                vals.append("null")
            elif hasattr(v, "tolist"):
                vals.append(str(v.tolist()))
            elif isinstance(v, (list, tuple)):
                vals.append(str(list(v)))
            else:
                vals.append(str(int(v)) if isinstance(v, bool) is False and isinstance(v, int) else str(v))
        out.append(tuple(vals))
    return sorted(out)


def compare(spark, folder, name, sql):
    got = JOBS[name](spark, folder).toPandas()
    want = duck(folder).sql(sql).df()
    want = want[list(got.columns)]
    assert canonical(got) == canonical(want), name


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_tiny(spark, tiny, name):
    compare(spark, tiny, name, reference_sql()[name])


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd_tables(spark, data_root, name):
    compare(spark, os.path.join(data_root, "odd"), name, reference_sql()[name])


def test_md5_sketch_counters_and_estimates(spark, tiny):
    spec = SketchSpec.for_error(hash="md5")
    con = duck(tiny)
    posts_sketch = build_sketch(post_word_cube(read_table(spark, tiny, "posts"), read_table(spark, tiny, "places")), spec)
    assert canonical(posts_sketch.toPandas()) == canonical(con.sql(MD5_SKETCH_QUERIES["build_sketch"]).df())
    cube = message_word_cube(read_table(spark, tiny, "messages"))
    sk = build_sketch(cube, spec)
    assert canonical(sk.toPandas()) == canonical(con.sql(MD5_SKETCH_QUERIES["ingest_word_sketch"]).df())
    est = estimate_counts(cube.select(*CUBE_KEY), sk)
    want = con.sql(MD5_SKETCH_QUERIES["estimate_counts"]).df()
    assert canonical(est.toPandas()) == canonical(want[["word", "cell", "minute", "n"]])
