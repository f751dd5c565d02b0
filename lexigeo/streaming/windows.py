"""Event-time windowed counts over the message stream.

Without a watermark every late message still updates its own window, so the
window state is kept for good (in the state store, RocksDB on a cluster); with
one, windows older than the lateness limit are finalised, emitted once and
dropped from state.  Updated rows of every micro-batch are appended to an
``updates`` table under ``batch_id=N``; the current value of a key is its row
from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexigeo.functions.text import normalise_word, post_word_array
from lexigeo.functions.timefmt import minute_of
from lexigeo.operators.geo import geotag
from lexigeo.operators.messages import POSITION, classify_messages, valid_messages
from lexigeo.operators.cube import count_key_col
from lexigeo.operators.sketch import SketchSpec, sketch_bucket
from lexigeo.operators.words import explode_words
from lexigeo.streaming.store import CountStore

WINDOW = "1 minute"


def _valid(messages: DataFrame) -> DataFrame:
    return valid_messages(classify_messages(messages))


def _once(parsed: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each log position once: the state holds every position, or with a watermark those that may still repeat."""
    if watermark is None:
        return parsed.dropDuplicates(POSITION)
    return parsed.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(POSITION)


def stream_word_cube(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Tumbling one-minute event-time counts per (word, cell), each log position once."""
    tagged = geotag(_once(_valid(messages), watermark))
    tokens = explode_words(tagged, text="text", keep=("ts", "cell"))
    counts = tokens.groupBy(F.window("ts", WINDOW).alias("w"), "word", "cell").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word",
                         "cell", F.col("n").cast("long").alias("n"))


def stream_word_timeline(messages: DataFrame, word: str, watermark: str | None = None) -> DataFrame:
    """Per-minute occurrences of one watched word, summed over all cells.

    Only positions of messages that use the word are remembered.
    """
    wanted = normalise_word(F.lit(word))
    valid = _once(_valid(messages).where(F.array_contains(post_word_array(F.col("text")), wanted)), watermark)
    watched = explode_words(valid, text="text", keep=("ts",)).where(F.col("word") == wanted)
    counts = watched.groupBy(F.window("ts", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("minute"), F.col("n").cast("long").alias("n"))


def stream_sketch(messages: DataFrame, spec: SketchSpec) -> DataFrame:
    """Count-Min counters over the message stream as a running aggregate of (d, bucket).

    Counters are aggregated straight from word occurrences (Spark allows one
    streaming aggregation), each log position once.  The counters are at most
    depth x width rows; the positions that they were counted from grow with the log.  The
    micro-batch ingest keeps those as ranges and is the choice for long streams.
    """
    tagged = geotag(_once(_valid(messages)))
    tokens = explode_words(tagged.withColumn("minute", minute_of(F.col("ts"))), text="text", keep=("cell", "minute"))
    keyed = tokens.select(count_key_col().alias("__key"), F.explode(F.sequence(F.lit(0), F.lit(spec.depth - 1))).alias("d"))
    counters = keyed.select(F.col("d").cast("int").alias("d"), sketch_bucket(F.col("__key"), F.col("d"), spec).alias("bucket"))
    return counters.groupBy("d", "bucket").agg(F.count(F.lit(1)).cast("long").alias("n"))


def stream_cells(messages: DataFrame) -> DataFrame:
    """The running set of cells of valid messages (messages without words included); a replayed one adds none."""
    return geotag(_valid(messages)).select("cell").dropDuplicates(["cell"])


def start_updates(counts: DataFrame, store_root: str, checkpoint: str, output_mode: str = "update",
                  trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``updates/batch_id=N`` and commit the batch."""
    store = CountStore(counts.sparkSession, store_root)

    def write(df: DataFrame, batch_id: int) -> None:
        store.write_part(df, "updates", "batch_id", batch_id)
        store.commit_batch(batch_id)

    writer = counts.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def latest_values(store: CountStore, key: list[str], schema: str) -> DataFrame:
    """The current row of every key: its value in the latest committed batch that updated it."""
    updates = store.committed("updates", schema + ", batch_id BIGINT")
    values = [c for c in updates.columns if c not in key and c != "batch_id"]
    agg = updates.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    order = [c for c in updates.columns if c != "batch_id"]
    return agg.select(*[F.col(c) if c in key else F.col(f"__v.{c}").alias(c) for c in order])
