"""Physical plans: no Python in the hot path, predicates at the scan, bounded broadcasts."""

import pytest

from lexigeo.operators.queries import word_timeline
from lexigeo.plans import batch
from lexigeo.sources.tables import read_table
from lexigeo.streaming.ingest import write_batch
from lexigeo.streaming.store import CountStore

JOBS = ["word_timeline", "word_map", "answer_timeline_requests", "answer_map_requests", "heat_map_requests",
        "post_word_cube", "build_sketch", "word_timeline_sketch", "quarantine_summary", "distinct_post_cells",
        "timeline_request_replies", "word_cell_counts"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, tiny, name):
    text = plan(getattr(batch, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in text


def test_parse_runs_once_per_message(spark, tiny):
    text = batch.quarantine_summary(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parseJson") == 1 and text.count("from_json") == 1
    cube = batch.message_cube(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert cube.count("parseJson") == 1 and cube.count("from_json") == 1


def test_window_predicates_reach_the_stored_cube(spark, tiny, tmp_path):
    store = CountStore(spark, str(tmp_path / "store"))
    write_batch(store, read_table(spark, tiny, "messages"), 0)
    store.compact()
    q = word_timeline(store.read_cube("2025-06-13 23:45", "2025-06-14 00:15"), "the", "2025-06-13 23:45",
                      "2025-06-14 00:15")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in text and "EqualTo(word,the)" in text
    partition_filters = [part.split("]", 1)[0] for part in text.split("PartitionFilters: [")[1:]]
    assert any("day" in f for f in partition_filters)
    full = word_timeline(store.read_cube(), "the", "2025-06-13 23:45", "2025-06-14 00:15").collect()
    narrowed = q.collect()
    assert full == narrowed


def test_only_counted_words_are_shuffled(spark, tiny):
    """No payload or text crosses an exchange of a question about one word."""
    lines = plan(batch.word_timeline(spark, tiny)).splitlines()
    first = next(i for i, line in enumerate(lines) if "Scan parquet" in line or "FileScan parquet" in line)
    above = [line for line in lines[:first] if "Exchange" in line or "HashAggregate" in line]
    assert above and not any("value#" in line or "text#" in line for line in above)
