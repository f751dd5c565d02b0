"""Taking one author's words out of the kept counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigeo.operators.cube import message_tokens, word_cube
from lexigeo.operators.intervals import inside_ranges
from lexigeo.operators.messages import dedupe_replayed_messages, parse_messages
from lexigeo.operators.sketch import build_sketch
from lexigeo.streaming.store import SPEC_SCHEMA, CountStore


def withdraw_author(store: CountStore, messages: DataFrame, author: str) -> None:
    """Take every counted use from an author's messages out of the store, and keep later ones from being counted.

    ``messages`` is the log that was ingested.  Run this between micro-batches, with the ingest stopped.  The author is
    entered in the store first, together with the last batch that may hold their words; later batches leave them
    out.  What the batches up to then counted is taken off by a batch of its own, which is committed like any other.
    After a stop midway, call again: the same batch is written anew.  Once it is committed, a
    further call changes nothing.  The next compaction corrects the consolidated cube.
    """
    number, last = store.enter_withdrawal(author)
    if not store.commits().where(F.col("batch_id") == number).isEmpty():
        return
    theirs = parse_messages(dedupe_replayed_messages(messages)).where(F.col("author") == author)
    counted = word_cube(message_tokens(inside_ranges(theirs, store.counted_ranges(before=last + 1))))
    taken = counted.withColumn("n", -F.col("n")).persist()
    try:
        store.write_part(taken, "cube_deltas", "batch_id", number, sort=("word", "minute"))
        if not store.committed("sketch_spec", SPEC_SCHEMA).isEmpty():
            store.write_part(build_sketch(taken, store.sketch_spec()).select("d", "bucket", "n"), "sketch_deltas", "batch_id", number)
        store.commit_batch(number)
    finally:
        taken.unpersist()
