"""Streaming jobs over a data folder, each run to the end of the available log.

Each job starts a Structured Streaming query with an ``availableNow`` trigger
over the folder's table, in a new work folder under the shared root (see
:func:`lexigeo.session.shared_root`), waits for it, and returns the table the
stream committed.  In production the same functions run with a processing-time
trigger against the live log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from lexigeo.plans import params as P
from lexigeo.functions.timefmt import ts_literal
from lexigeo.operators import insights as I
from lexigeo.operators import requests as R
from lexigeo.operators.intervals import missing_ranges, position_ranges
from lexigeo.operators.queries import word_timeline
from lexigeo.operators.sketch import SketchSpec
from lexigeo.session import new_work_dir, use_utc
from lexigeo.sources.message_log import MESSAGE_LOG_SCHEMA, read_message_files, read_message_log
from lexigeo.sources.tables import read_table, stream_path, written
from lexigeo.streaming.ingest import start_ingest
from lexigeo.streaming.producer import start_producer
from lexigeo.streaming.store import CountStore
from lexigeo.streaming import windows as WN
from lexigeo.streaming.withdrawal import withdraw_author as take_out_author

POSTS_SCHEMA = "post_id BIGINT, user_id BIGINT, ts TIMESTAMP, lang STRING, text STRING, lat DOUBLE, lon DOUBLE"

#: How often a running query's progress is fetched.
PROGRESS_SECONDS = 5
#: A backlog is read as micro-batches of at most so many files.
FILES_PER_TRIGGER = 256


def finish(query: StreamingQuery) -> list[tuple[int, str, int]]:
    """Wait for an availableNow query and surface its failure, if any.

    Returns ``(batch, operator, rows)`` for the rows that a lateness limit dropped in each micro-batch.  Progress is
    fetched while the query runs, since Spark keeps only the latest reports.
    """
    dropped = {}
    done = False
    while not done:
        done = query.awaitTermination(PROGRESS_SECONDS)
        for report in query.recentProgress:
            dropped |= {(report["batchId"], o["operatorName"]): o["numRowsDroppedByWatermark"] for o in report["stateOperators"]}
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return sorted((*key, n) for key, n in dropped.items())


def ingest_log(spark: SparkSession, log: DataFrame, name: str, spec: SketchSpec | None = None,
               dedupe: bool = True) -> CountStore:
    root = new_work_dir(spark, name)
    finish(start_ingest(log, f"{root}/store", f"{root}/checkpoint", spec=spec, available_now=True, dedupe=dedupe))
    return CountStore(spark, f"{root}/store")


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_message_log(spark, stream_path(data_dir, "messages"), max_files_per_trigger=FILES_PER_TRIGGER)


def ingest_word_cube(spark, data_dir):
    return ingest_log(spark, _message_stream(spark, data_dir), "ingest-word-cube").read_cube()


def ingest_word_sketch(spark, data_dir):
    spec = SketchSpec.for_error()
    return ingest_log(spark, _message_stream(spark, data_dir), "ingest-word-sketch", spec=spec).sketch()


def ingest_cell_registry(spark, data_dir):
    return ingest_log(spark, _message_stream(spark, data_dir), "ingest-cell-registry").registry()


def kept_store_timeline(spark, data_dir):
    """A word's timeline from the kept cube, before and after the messages of the second day arrive.

    The log grows between the two runs of one ingest, which continues from its
    checkpoint and counts only what is new.  Both answers come from the store, whose days
    and minutes are narrowed before anything is summed.
    """
    use_utc(spark)
    root = new_work_dir(spark, "kept-store")
    log = read_table(spark, data_dir, "messages")
    for stage, arrived in enumerate((F.col("arrived") < ts_literal(P.SECOND_DAY),
                                     F.col("arrived") >= ts_literal(P.SECOND_DAY)), 1):
        log.where(arrived).write.mode("append").parquet(f"{root}/log")
        stream = read_message_log(spark, f"{root}/log", max_files_per_trigger=FILES_PER_TRIGGER)
        finish(start_ingest(stream, f"{root}/store", f"{root}/checkpoint", available_now=True))
        cube = CountStore(spark, f"{root}/store").read_cube(P.KEPT_START, P.KEPT_END)
        answer = word_timeline(cube, P.WORD, P.KEPT_START, P.KEPT_END)
        answer.select(F.lit(stage).alias("stage"), "minute", "n").write.mode("append").parquet(f"{root}/answers")
    return spark.read.schema("stage INT, minute TIMESTAMP, n BIGINT").parquet(f"{root}/answers")


def _kept_answers(spark, data_dir, kind, answer) -> DataFrame:
    """Answer all requests of a kind from the compacted store, reading only the days and words they ask about."""
    store = ingest_log(spark, _message_stream(spark, data_dir), f"kept-{kind}-answers")
    store.compact()
    parsed = R.parse_request_paths(read_table(spark, data_dir, "request_log"))
    return answer(parsed, store.read_asked(R.asked_days(parsed, kind)))


def kept_timeline_answers(spark, data_dir):
    """The answers to all timeline requests, from the counts that the ingest keeps."""
    return _kept_answers(spark, data_dir, "timeline", R.answer_timeline_requests)


def kept_map_answers(spark, data_dir):
    """The answers to all map requests, from the counts that the ingest keeps."""
    return _kept_answers(spark, data_dir, "map", R.answer_map_requests)


def compact_cube_store(spark, data_dir):
    store = ingest_log(spark, _message_stream(spark, data_dir), "compact-cube-store")
    store.compact()
    version = store.compact()  # nothing new: the second merge is a no-op
    return store.consolidated(version)


def withdraw_author(spark, data_dir):
    """The kept cube after one account's words have been taken out of it."""
    store = ingest_log(spark, _message_stream(spark, data_dir), "withdraw-author")
    store.compact()
    take_out_author(store, read_table(spark, data_dir, "messages"), P.WITHDRAWN_AUTHOR)
    return store.consolidated(store.compact())


def ingest_message_files(spark: SparkSession, folder: str, root: str,
                         max_files_per_trigger: int | None = 1) -> CountStore:
    """Ingest the message text files that have landed in ``folder`` into the store under ``root``.

    Each line is one message and equal lines count separately.  Every file is
    read once: calling again with the same ``root`` resumes from its
    checkpoint and reads only files that landed since.
    """
    use_utc(spark)
    lines = read_message_files(spark, folder, max_files_per_trigger=max_files_per_trigger)
    finish(start_ingest(lines, f"{root}/store", f"{root}/checkpoint", available_now=True, dedupe=False))
    return CountStore(spark, f"{root}/store")


def read_message_log_job(spark, data_dir):
    use_utc(spark)
    root = new_work_dir(spark, "read-message-log")
    values = _message_stream(spark, data_dir).select("value")
    q = (values.writeStream.format("parquet").option("path", f"{root}/values")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    finish(q)
    return spark.read.schema("value STRING").parquet(f"{root}/values")


def _updates(spark, data_dir, name, counts, key, schema, output_mode="update") -> DataFrame:
    root = new_work_dir(spark, name)
    finish(WN.start_updates(counts, f"{root}/store", f"{root}/checkpoint", output_mode=output_mode,
                            available_now=True))
    return WN.latest_values(CountStore(spark, f"{root}/store"), key, schema)


WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, cell STRING, n BIGINT"


def stream_word_cube(spark, data_dir):
    counts = WN.stream_word_cube(_message_stream(spark, data_dir))
    return _updates(spark, data_dir, "stream-word-cube", counts, ["window_start", "word", "cell"], WINDOW_SCHEMA)


def stream_word_cube_watermarked(spark, data_dir):
    counts = WN.stream_word_cube(_message_stream(spark, data_dir), watermark=P.LATENESS)
    return _updates(spark, data_dir, "stream-word-cube-watermarked", counts, ["window_start", "word", "cell"],
                    WINDOW_SCHEMA)


def rows_too_late(spark, data_dir):
    """How many rows a short lateness limit drops from the watermarked counts, by micro-batch and operator.

    The log reaches the stream in two parts, so late messages of the first day meet a limit that has moved on.
    """
    use_utc(spark)
    root = new_work_dir(spark, "rows-too-late")
    log = read_table(spark, data_dir, "messages")
    dropped = []
    for first in (True, False):
        log.where((F.col("arrived") < ts_literal(P.SECOND_DAY)) == first).write.mode("append").parquet(f"{root}/log")
        counts = WN.stream_word_cube(read_message_log(spark, f"{root}/log", max_files_per_trigger=FILES_PER_TRIGGER), P.SHORT_LATENESS)
        dropped += finish(WN.start_updates(counts, f"{root}/store", f"{root}/checkpoint", available_now=True))
    return spark.createDataFrame(dropped, "batch_id BIGINT, operator STRING, dropped BIGINT")


def reconcile_ingest(spark, data_dir):
    """Per log partition, what was delivered, replayed, missing, counted and set aside by an ingest.

    Missing offsets and the difference between the words counted here and those in the kept cube are written beside the
    result.
    """
    messages = read_table(spark, data_dir, "messages")
    kept = ingest_log(spark, _message_stream(spark, data_dir), "reconcile-ingest").read_cube()
    report = written(I.reconcile(messages), "reconciled-log")
    written(missing_ranges(position_ranges(messages)), "missing-positions")
    written(report.agg(F.sum("words").alias("words")).join(kept.agg(F.sum("n").alias("kept"))).withColumn(
        "difference", F.coalesce("words", F.lit(0)) - F.coalesce("kept", F.lit(0))), "ingest-difference")
    return report


def stream_word_timeline(spark, data_dir):
    counts = WN.stream_word_timeline(_message_stream(spark, data_dir), P.WORD)
    return _updates(spark, data_dir, "stream-word-timeline", counts, ["minute"], "minute TIMESTAMP, n BIGINT")


def publish_posts_continuously(spark, data_dir):
    use_utc(spark)
    root = new_work_dir(spark, "publish-posts")
    posts = (spark.readStream.schema(POSTS_SCHEMA).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
             .parquet(stream_path(data_dir, "posts")))
    finish(start_producer(posts, read_table(spark, data_dir, "places"), f"{root}/published",
                          f"{root}/checkpoint", available_now=True))
    return spark.read.schema("post_id BIGINT, slot BIGINT, value STRING").parquet(f"{root}/published")
