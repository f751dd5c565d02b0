"""The message log: a Kafka topic in production, parquet or text files elsewhere.

Every reader returns the same columns, ``log_partition``, ``log_offset``,
``arrived`` and ``value`` (UTF-8 text, null stays null), so the ingest does not
care where the log lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_LOG_SCHEMA = "log_partition INT, log_offset BIGINT, arrived TIMESTAMP, value STRING"


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka's source columns renamed to the message log's."""
    return raw.select(F.col("partition").cast("int").alias("log_partition"),
                      F.col("offset").cast("long").alias("log_offset"),
                      F.col("timestamp").alias("arrived"),
                      F.col("value").cast("string").alias("value"))


def read_message_log(spark: SparkSession, path: str | None = None, format: str = "parquet",
                     options: dict | None = None, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """The message log as a stream, from its earliest position.

    ``format='kafka'`` subscribes with ``startingOffsets=earliest`` and takes
    ``subscribe``, ``kafka.bootstrap.servers`` and the rest from ``options``.
    Any file format reads a folder of rows with the log's schema; ``glob``
    keeps only the file names it matches.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return kafka_columns(spark.readStream.format("kafka").options(**opts).load())
    if max_files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if glob is not None:
        opts["pathGlobFilter"] = glob
    return spark.readStream.schema(MESSAGE_LOG_SCHEMA).format(format).options(**opts).load(path)


def read_message_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files of one message per line as a stream; each new file is read once.

    Lines carry no log position, so those columns are null and every line counts.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(F.lit(None).cast("int").alias("log_partition"), F.lit(None).cast("long").alias("log_offset"),
                        F.current_timestamp().alias("arrived"), F.col("value"))


def write_messages(messages: DataFrame, path: str | None = None, format: str = "text",
                   options: dict | None = None, mode: str = "append") -> None:
    """Publish each ``value`` as one keyless UTF-8 message (Kafka) or one line (text files)."""
    values = messages.select(F.col("value").cast("string").alias("value"))
    writer = values.write.format(format).options(**(options or {}))
    if format == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)
