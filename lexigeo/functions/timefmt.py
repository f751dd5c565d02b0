"""Time parsing and minute labels.  All times are UTC; sessions must run in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute label of counts and replies: zero-padded year-month-day-hour-minute.
MINUTE_LABEL_FORMAT = "yyyy-MM-dd-HH-mm"
# Minutes in request paths: the same parts, each padded or not.
REQUEST_MINUTE_FORMAT = "yyyy-M-d-H-m"
# Event time field of a message: seconds kept, optional +00:00 offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def minute_of(ts: Column) -> Column:
    """The one-minute bucket of a timestamp (seconds discarded)."""
    return F.date_trunc("minute", ts)


def minute_label(minute: Column) -> Column:
    return F.date_format(minute, MINUTE_LABEL_FORMAT)


def parse_request_minute(text: Column) -> Column:
    """A request minute, padded or not; null when it cannot be read."""
    return F.when(text.rlike(r"^\d+-\d+-\d+-\d+-\d+\z"),
                  F.try_to_timestamp(text, F.lit(REQUEST_MINUTE_FORMAT)))


def parse_event_time(raw: Column) -> Column:
    """The event time of a message field; null unless it is exactly the producer's layout."""
    return F.when(raw.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(F.substring(raw, 1, 19), F.lit(EVENT_TIME_FORMAT)))


def as_utc(value) -> datetime:
    """A Python datetime in UTC from a datetime or a 'yyyy-MM-dd HH:mm[:ss]' string."""
    if isinstance(value, datetime):
        dt = value
    else:
        text = str(value).strip().replace("T", " ")
        dt = None
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d-%H-%M"):
            try:
                dt = datetime.strptime(text, fmt)
                break
            except ValueError:
                continue
        if dt is None:
            raise ValueError(f"cannot read time {value!r}")
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def minute_floor(value) -> datetime:
    return as_utc(value).replace(second=0, microsecond=0)


def ts_literal(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(as_utc(value)).cast("timestamp")
