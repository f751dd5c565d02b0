"""Streaming jobs give the same rows for a table in one file and in a folder of part files."""

import os

import pytest

from lexigeo.plans import batch, streams

JOBS = ["ingest_word_cube", "ingest_word_sketch", "ingest_cell_registry", "compact_cube_store",
        "stream_word_cube", "stream_word_cube_watermarked", "stream_word_timeline", "publish_posts_continuously"]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def folders(spark, tiny, tmp_path_factory):
    root = tmp_path_factory.mktemp("parts")
    log = spark.read.parquet(os.path.join(tiny, "messages.parquet"))
    for hours in ("arrived < '2025-06-13 23:00'", "arrived between '2025-06-13 23:00' and '2025-06-14 01:59:59.999999'",
                  "arrived >= '2025-06-14 02:00'"):
        log.where(hours).coalesce(1).write.mode("append").parquet(f"{root}/messages.parquet")
    for name in ("posts", "places", "request_log"):
        spark.read.parquet(os.path.join(tiny, f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", JOBS)
def test_folder_of_parts(spark, tiny, folders, name):
    job = getattr(streams, name)
    whole = rows(job(spark, tiny))
    assert whole and rows(job(spark, folders)) == whole


def test_watermarked_counts_are_complete(spark, folders, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_TRIGGER", 1)
    got = streams.stream_word_cube_watermarked(spark, folders).groupBy().sum("n").first()[0]
    assert got == batch.message_cube(spark, folders).groupBy().sum("n").first()[0]


def test_kept_store_counts_late_messages_in_their_own_minute(spark, tiny):
    got = {(r.stage, r.minute): r.n for r in streams.kept_store_timeline(spark, tiny).collect()}
    assert len(got) == 242
    minutes = {m for _, m in got}
    assert all(got[1, m] <= got[2, m] for m in minutes)
    for r in batch.word_timeline(spark, tiny).collect():
        assert got[2, r.minute] == r.n


def test_sketch_answers_are_close(spark, small):
    exact, estimate = batch.word_total(spark, small).first().n, batch.word_total_sketch(spark, small).first().n
    assert exact <= estimate <= exact + 10
    cells = {r.cell: r.n for r in batch.word_map(spark, small).collect()}
    found = {r.cell: r.n for r in batch.word_map_sketch(spark, small).collect()}
    assert set(cells) <= set(found) and len(found) <= len(cells) + 2
