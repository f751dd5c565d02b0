"""Producer messages: replay removal, parsing, validation and quarantine.

A message is UTF-8 JSON with four string fields: ``id`` (the author),
``timestamp`` (``yyyy-MM-dd HH:mm:ss+00:00``), ``coordinates`` (a point object
written with single quotes, latitude first) and ``text``.  Parsing uses Spark's
variant type, so a field's JSON type is known exactly: a number where a string
belongs is an error, not a silently stringified value.  Each invalid message is
set aside with the first check it fails; one bad message never fails a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigeo.functions.geohash import compute_once, valid_coordinates
from lexigeo.functions.timefmt import minute_label, minute_of, parse_event_time

POSITION = ["log_partition", "log_offset"]

# Reasons a message is set aside, in the order the checks run.
REASONS = ("not_json", "bad_timestamp", "bad_coordinates", "missing_text")

POINTS_SCHEMA = "ARRAY<STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>>"


def dedupe_replayed_messages(log: DataFrame) -> DataFrame:
    """One row per log position: a replayed delivery is an identical copy of the row.

    Because copies are identical, distinct rows are exactly one per position;
    equal payloads at different positions all stay (a post sent twice counts
    twice).  ``distinct`` plans as a hash aggregate that runs map-side first,
    so one copy per position and map task crosses the shuffle, with no sort
    (keeping one row per key with ``first`` would need a sort-based aggregate).
    """
    return log.distinct()


_STRING_FIELD = ("CASE WHEN schema_of_variant(variant_get(`__v`, '$.{name}', 'variant')) = 'STRING' "
                 "THEN try_variant_get(`__v`, '$.{name}', 'string') END")

# A point text's coordinates list: exactly two finite numbers, latitude first.
# NaN orders above infinity in Spark, so abs(x) < inf rejects NaN, infinities and nulls.
_PAIR_OK = ("coalesce(size(`__pt`) = 2 AND abs(get(`__pt`, 0)) < double('inf') "
            "AND abs(get(`__pt`, 1)) < double('inf'), false)")


def _parsed_payload(messages: DataFrame) -> DataFrame:
    """The payload parsed once per row, as generator output ``__v``; null unless the whole text is one JSON value.

    The parser stops at the end of the first value it finds.  The text is therefore read as a list that goes on with
    the text's own hash: text after the payload would have to contain that hash to pass.
    """
    seal = F.xxhash64("value")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(","), seal.cast("string"), F.lit("]")))
    values = F.try_variant_get(listed, "$", "array<variant>")
    whole = (F.size("__values") == 2) & F.try_variant_get(F.get("__values", 1), "$", "bigint").eqNullSafe(seal)
    return compute_once(compute_once(messages, "__values", values), "__v", F.when(whole, F.get("__values", 0))).drop("__values")


def _parsed_point(df: DataFrame, raw: str) -> DataFrame:
    """The coordinates of a text that is one point object and nothing else, parsed once, as generator output ``__pt``.

    What follows the object is found as in :func:`_parsed_payload`.
    """
    seal = F.xxhash64(raw).cast("string")
    points = F.from_json(F.concat(F.lit("["), F.col(raw), F.lit(",{'type':'"), seal, F.lit("'}]")), POINTS_SCHEMA,
                         {"allowSingleQuotes": "true"})
    whole = (F.size("__points") == 2) & (F.get("__points", 0)["type"] == "Point") & (F.get("__points", 1)["type"] == seal)
    return compute_once(compute_once(df, "__points", points), "__pt",
                        F.when(whole, F.get("__points", 0)["coordinates"])).drop("__points")


def message_fields(messages: DataFrame) -> DataFrame:
    """Add the raw fields of each message: is_object, author, raw_ts, raw_coordinates, text.

    A field is null unless it is present and a JSON string (a number where a
    string belongs is an error, not a stringified value).
    """
    keep = [c for c in messages.columns if c != "text"]
    f = _parsed_payload(messages)
    return f.select(
        *keep,
        F.coalesce(F.schema_of_variant(F.col("__v")).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.try_variant_get(F.col("__v"), "$.id", "string").alias("author"),
        F.expr(_STRING_FIELD.format(name="timestamp")).alias("raw_ts"),
        F.expr(_STRING_FIELD.format(name="coordinates")).alias("raw_coordinates"),
        F.expr(_STRING_FIELD.format(name="text")).alias("text"))


def with_point(df: DataFrame, raw: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add (lat, lon) from a point text column, latitude first; both null unless two finite numbers."""
    f = _parsed_point(df, raw)
    ok = F.expr(_PAIR_OK)
    return f.select(*df.columns, F.when(ok, F.get(F.col("__pt"), 0)).alias(lat),
                    F.when(ok, F.get(F.col("__pt"), 1)).alias(lon))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse every message and add its ``reason`` (null when valid).

    Adds author, ts, lat, lon and text.  Checks run in order: not_json,
    bad_timestamp, bad_coordinates (two finite numbers, in range), missing_text.
    """
    f = with_point(message_fields(messages), "raw_coordinates")
    base = [c for c in f.columns if c not in ("raw_ts", "raw_coordinates", "is_object", "lat", "lon")]
    coords_ok = F.coalesce(valid_coordinates(F.col("lat"), F.col("lon")), F.lit(False))
    ts = parse_event_time(F.col("raw_ts"))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
               .when(ts.isNull(), F.lit("bad_timestamp"))
               .when(~coords_ok, F.lit("bad_coordinates"))
               .when(F.col("text").isNull(), F.lit("missing_text")))
    return f.select(*base, ts.alias("ts"), "lat", "lon", reason.alias("reason"))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Invalid messages with the raw value and the first failing check."""
    return (classify_messages(messages).filter(F.col("reason").isNotNull())
            .select(*POSITION, "value", "reason"))


def valid_messages(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNull())
            .select(*POSITION, "author", "ts", "lat", "lon", "text"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as author, event time, lat, lon and decoded text."""
    return valid_messages(classify_messages(messages))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages per log partition and reason."""
    return quarantined.groupBy("log_partition", "reason").agg(F.count(F.lit(1)).alias("n"))


def parse_event_times(messages: DataFrame) -> DataFrame:
    """Raw timestamp field and its UTC reading for every message that is a JSON object."""
    f = message_fields(messages).filter(F.col("is_object"))
    return f.select(*POSITION, F.col("raw_ts").alias("raw"), parse_event_time(F.col("raw_ts")).alias("ts"))


def parse_point_coordinates(messages: DataFrame) -> DataFrame:
    """Raw point text and its (lat, lon), latitude first, without range checks."""
    f = message_fields(messages).filter(F.col("is_object") & F.col("raw_coordinates").isNotNull())
    return with_point(f.select(*POSITION, F.col("raw_coordinates").alias("raw")), "raw")


def minute_buckets(parsed: DataFrame) -> DataFrame:
    """Each parsed message's one-minute event-time bucket and its label."""
    return (parsed.withColumn("minute", minute_of(F.col("ts")))
            .select(*POSITION, "minute", minute_label(F.col("minute")).alias("label")))
