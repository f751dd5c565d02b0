"""The producer as a standing stream: fetched posts in, producer messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexigeo.operators.posts import produce_messages


def start_producer(posts: DataFrame, places: DataFrame, sink: str, checkpoint: str, format: str = "parquet",
                   options: dict | None = None, term: str | None = None, lang: str | None = None,
                   trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Publish every arriving post without coordinates as one message with its assigned place.

    The places list is static and joined to each micro-batch.  With
    ``format='kafka'`` each value goes out as one keyless UTF-8 message; with a
    file format the sink's commit log makes every row appear exactly once, so
    a restart neither skips nor republishes a row.
    """
    n_places = places.count()
    messages = produce_messages(posts, places, term=term, lang=lang, n_places=n_places)
    if format == "kafka":
        messages = messages.select("value")
    writer = messages.writeStream.format(format).options(**(options or {})).option("checkpointLocation", checkpoint)
    if format != "kafka":
        writer = writer.option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
