"""Streaming ingest of the message log into the count store.

Every micro-batch is handled by :func:`write_batch`: it drops replayed
deliveries (copies inside the batch, and positions already counted by an
earlier committed batch), classifies and parses every message once, geotags
valid ones once, and writes the batch's cube delta, quarantine, new cells,
sketch counters and the ranges of all positions counted so far, then commits.  The batch is persisted
for those writes and released afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexigeo.functions.timefmt import minute_of
from lexigeo.operators.cube import word_cube
from lexigeo.operators.geo import geotag
from lexigeo.operators.intervals import merge_ranges, outside_ranges, position_ranges
from lexigeo.operators.messages import POSITION, classify_messages, dedupe_replayed_messages
from lexigeo.operators.sketch import SketchSpec, build_sketch
from lexigeo.operators.words import explode_words
from lexigeo.streaming.store import CountStore


def write_batch(store: CountStore, batch: DataFrame, batch_id: int, spec: SketchSpec | None = None,
                dedupe: bool = True, precision: int = 12) -> None:
    """Count one micro-batch into the store and commit it; safe to run again for the same batch."""
    held = []
    if dedupe:
        batch = dedupe_replayed_messages(batch).persist()
        held.append(batch)
        if batch_id > 0:  # batch 0 has no earlier batch whose positions it could repeat
            batch = outside_ranges(batch, store.counted_ranges(before=batch_id))
    classified = geotag(classify_messages(batch), precision=precision).persist()
    held.append(classified)
    try:
        valid = classified.filter(F.col("reason").isNull()).join(store.withdrawn().select("author"), "author", "left_anti")
        tokens = explode_words(valid.withColumn("minute", minute_of(F.col("ts"))), text="text",
                               keep=("cell", "minute"))
        cube = word_cube(tokens)
        store.write_part(cube, "cube_deltas", "batch_id", batch_id, sort=("word", "minute"))
        store.write_part(classified.filter(F.col("reason").isNotNull()).select(*POSITION, "value", "reason"),
                         "quarantine", "batch_id", batch_id)
        store.write_part(valid.select("cell").distinct(), "cells", "batch_id", batch_id)
        if spec is not None:
            store.write_part(build_sketch(cube, spec).select("d", "bucket", "n"), "sketch_deltas", "batch_id",
                             batch_id)
            store.write_spec(spec, batch_id)
        if dedupe:
            counted = position_ranges(classified)
            if batch_id > 0:
                counted = merge_ranges(counted.unionByName(store.counted_ranges(before=batch_id)))
            store.write_part(counted, "positions", "batch_id", batch_id)
        store.commit_batch(batch_id)
    finally:
        for df in held:
            df.unpersist()


def start_ingest(messages: DataFrame, store_root: str, checkpoint: str, trigger: str = "5 seconds",
                 spec: SketchSpec | None = None, available_now: bool = False, dedupe: bool = True,
                 query_name: str | None = None) -> StreamingQuery:
    """Run the ingest on a message stream; each micro-batch commits to the store at ``store_root``.

    The checkpoint records which log offsets each batch covered, so after a
    stop the query resumes where it left off and a batch that did not commit
    is replayed over the same messages.
    """
    store = CountStore(messages.sparkSession, store_root)
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(store, df, batch_id, spec, dedupe))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
