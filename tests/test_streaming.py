import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from lexigeo.operators.cube import CUBE_KEY, message_cells, message_word_cube
from lexigeo.operators.messages import dedupe_replayed_messages, quarantine_messages
from lexigeo.operators.sketch import SketchSpec, build_sketch
from lexigeo.plans.streams import finish, ingest_message_files
from lexigeo.sources.message_log import read_message_log
from lexigeo.sources.tables import read_table
from lexigeo.streaming import windows as WN
from lexigeo.streaming.ingest import start_ingest, write_batch
from lexigeo.streaming.store import CountStore


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def messages(spark, tiny):
    return read_table(spark, tiny, "messages").cache()


def land(messages, folder, part, extra=None):
    """Write one slice of the log (by arrival order) as its own parquet file."""
    ordered = messages.withColumn("__r", F.percent_rank().over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("arrived", "log_partition", "log_offset")))
    lo, hi = part
    piece = ordered.filter((F.col("__r") >= lo) & (F.col("__r") < hi)).drop("__r")
    if extra is not None:
        piece = piece.unionByName(extra)
    piece.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_equals_batch_across_splits_replays_and_restart(spark, messages, tmp_path):
    folder, root = str(tmp_path / "log"), str(tmp_path / "ingest")
    replayed = messages.orderBy("arrived").limit(40)  # delivered again later in the log
    land(messages, folder, (0.5, 1.01))  # the later half lands first
    spec = SketchSpec.for_error()
    stream = read_message_log(spark, folder, max_files_per_trigger=1)
    finish(start_ingest(stream, f"{root}/store", f"{root}/ckpt", spec=spec, available_now=True))
    land(messages, folder, (0.0, 0.25))
    land(messages, folder, (0.25, 0.5), extra=replayed)
    stream = read_message_log(spark, folder, max_files_per_trigger=1)  # restart from the checkpoint
    finish(start_ingest(stream, f"{root}/store", f"{root}/ckpt", spec=spec, available_now=True))
    store = CountStore(spark, f"{root}/store")
    assert store.commits().count() == 3
    expected = message_word_cube(messages)
    assert rows_of(store.read_cube()) == rows_of(expected)
    assert rows_of(store.registry()) == rows_of(message_cells(messages))
    assert rows_of(store.quarantine()) == rows_of(quarantine_messages(dedupe_replayed_messages(messages)))
    assert rows_of(store.sketch()) == rows_of(build_sketch(expected, spec))
    assert SketchSpec.of(store.sketch()) == store.sketch_spec() == spec
    with pytest.raises(ValueError):
        store.sketch(SketchSpec.for_error(seed=9))


def test_replayed_batch_and_compaction_are_idempotent(spark, messages, tmp_path):
    store = CountStore(spark, str(tmp_path / "store"))
    first = messages.filter(F.col("log_offset") % 2 == 0)
    second = messages.filter(F.col("log_offset") % 2 == 1)
    write_batch(store, first, 0)
    write_batch(store, first, 0)  # the same batch again, as after a failure before its commit
    assert store.compact() == 0
    assert store.compact() == 0  # nothing new
    write_batch(store, second, 1)
    write_batch(store, first, 2)  # positions already counted add nothing
    expected = rows_of(message_word_cube(messages))
    assert rows_of(store.read_cube()) == expected
    assert store.compact() == 1
    assert rows_of(store.consolidated()) == expected
    assert rows_of(store.read_cube()) == expected


def test_uncommitted_batch_is_invisible(spark, messages, tmp_path):
    store = CountStore(spark, str(tmp_path / "store"))
    write_batch(store, messages, 0)
    cube = message_word_cube(messages).limit(5)
    store.write_part(cube.select(*CUBE_KEY, "n"), "cube_deltas", "batch_id", 1)  # no commit row
    assert rows_of(store.read_cube()) == rows_of(message_word_cube(messages))


def test_windowed_stream_equals_cube(spark, messages, tmp_path):
    root = str(tmp_path)
    folder = f"{root}/log"
    land(messages, folder, (0.0, 0.5))
    land(messages, folder, (0.5, 1.01))
    counts = WN.stream_word_cube(read_message_log(spark, folder, max_files_per_trigger=1))
    finish(WN.start_updates(counts, f"{root}/store", f"{root}/ckpt", available_now=True))
    got = WN.latest_values(CountStore(spark, f"{root}/store"), ["window_start", "word", "cell"],
                           "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, cell STRING, n BIGINT")
    assert got.filter(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).count() == 0
    assert rows_of(got, ["word", "cell", "window_start", "n"]) == rows_of(message_word_cube(messages))


def test_watched_word_stream(spark, messages, tmp_path):
    root = str(tmp_path)
    land(messages, f"{root}/log", (0.0, 1.01))
    counts = WN.stream_word_timeline(read_message_log(spark, f"{root}/log"), "The")
    finish(WN.start_updates(counts, f"{root}/store", f"{root}/ckpt", available_now=True))
    got = WN.latest_values(CountStore(spark, f"{root}/store"), ["minute"], "minute TIMESTAMP, n BIGINT")
    cube = message_word_cube(messages).filter(F.col("word") == "the")
    expected = cube.groupBy("minute").agg(F.sum("n").cast("long").alias("n"))
    assert rows_of(got) == rows_of(expected)


def test_file_ingest_reads_each_file_once(spark, messages, tmp_path):
    values = dedupe_replayed_messages(messages).filter(F.col("value").isNotNull())
    folder, root = str(tmp_path / "landing"), str(tmp_path / "ingest")
    values.filter(F.col("log_offset") >= 20).coalesce(1).select("value").write.mode("append").text(folder)
    ingest_message_files(spark, folder, root)
    values.filter(F.col("log_offset") < 20).coalesce(1).select("value").write.mode("append").text(folder)
    store = ingest_message_files(spark, folder, root)
    assert store.commits().count() == 2
    assert rows_of(store.read_cube()) == rows_of(message_word_cube(messages))
    assert store.quarantine().count() == quarantine_messages(values).count()


def test_compaction_rewrites_only_touched_days(spark, messages, tmp_path):
    import os
    store = CountStore(spark, str(tmp_path / "store"))
    early = messages.filter(F.col("arrived") < F.lit("2025-06-14 00:00:00").cast("timestamp"))
    write_batch(store, early, 0)
    assert store.compact() == 0
    days_v0 = {r.day: r.day_version for r in store.cube_days(0).collect()}
    # a made-up late message for the first day arrives in a later batch
    late = spark.createDataFrame([(9, 0, dt.datetime(2025, 6, 14, 9, 0),
                                   '{"id": "1", "timestamp": "2025-06-13 21:00:05+00:00", "coordinates": '
                                   '" { \'type\': \'Point\', \'coordinates\': [47.39681, 8.477766]}", "text": "late words"}')],
                                 "log_partition int, log_offset long, arrived timestamp, value string")
    write_batch(store, late, 1)
    assert store.compact() == 1
    days_v1 = {r.day: r.day_version for r in store.cube_days(1).collect()}
    touched = {d for d, v in days_v1.items() if v == 1}
    assert touched == {dt.date(2025, 6, 13)}
    assert all(days_v1[d] == v for d, v in days_v0.items() if d not in touched)
    folders = {p for p in os.listdir(store.path("cube")) if p.startswith("day=")}
    assert {f"day={d}" for d in days_v1} <= folders
    expected = rows_of(message_word_cube(early.unionByName(late)))
    assert rows_of(store.consolidated()) == expected == rows_of(store.read_cube())
    assert store.compact() == 1


def test_streaming_sketch_and_cells_equal_batch(spark, messages, tmp_path):
    root = str(tmp_path)
    land(messages, f"{root}/log", (0.0, 0.5))
    land(messages, f"{root}/log", (0.5, 1.01))
    spec = SketchSpec.for_error()
    counters = WN.stream_sketch(read_message_log(spark, f"{root}/log", max_files_per_trigger=1), spec)
    finish(WN.start_updates(counters, f"{root}/sk", f"{root}/sk-ckpt", available_now=True))
    got = WN.latest_values(CountStore(spark, f"{root}/sk"), ["d", "bucket"], "d INT, bucket BIGINT, n BIGINT")
    assert rows_of(got) == rows_of(build_sketch(message_word_cube(messages), spec))
    cells = WN.stream_cells(read_message_log(spark, f"{root}/log", max_files_per_trigger=1))
    finish(WN.start_updates(cells, f"{root}/cells", f"{root}/cells-ckpt", output_mode="append", available_now=True))
    seen = CountStore(spark, f"{root}/cells").committed("updates", "cell STRING, batch_id BIGINT").select("cell")
    assert rows_of(seen.distinct()) == rows_of(message_cells(messages)) and seen.count() == seen.distinct().count()
