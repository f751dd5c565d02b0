import json

import pytest

from lexigeo.operators.messages import (classify_messages, dedupe_replayed_messages, parse_event_times,
                                        parse_messages, parse_point_coordinates, quarantine_messages,
                                        quarantine_summary)

SCHEMA = "log_partition int, log_offset long, arrived timestamp, value string"
POINT = " { 'type': 'Point', 'coordinates': [51.5522, 0.153621]}"


def msg(**fields):
    # made-up producer message for the test
    return json.dumps(fields)


GOOD = msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT, text="Hello, world")

CASES = [
    (GOOD, None),
    (msg(text="x", coordinates=POINT, timestamp="2022-12-20 14:05:33+00:00", id="7"), None),  # other order
    (msg(id="7", timestamp="2022-12-20 14:05:33", coordinates=POINT, text="no offset"), None),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT, text="x", lang="en"), None),  # extra
    (msg(timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT, text="no id"), None),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT, text=""), None),
    (None, "not_json"),
    ("", "not_json"),
    (GOOD[:40], "not_json"),
    ("[1, 2]", "not_json"),
    ('"text"', "not_json"),
    (msg(id="7", timestamp="None", coordinates=POINT, text="x"), "bad_timestamp"),
    (msg(id="7", timestamp="", coordinates=POINT, text="x"), "bad_timestamp"),
    (msg(id="7", timestamp="2022-12-20T14:05:33Z", coordinates=POINT, text="x"), "bad_timestamp"),
    (msg(id="7", timestamp="2022-12-20", coordinates=POINT, text="x"), "bad_timestamp"),
    (msg(id="7", timestamp="2022-02-30 14:05:33+00:00", coordinates=POINT, text="x"), "bad_timestamp"),
    (msg(id="7", coordinates=POINT, text="x"), "bad_timestamp"),
    (msg(id="7", timestamp=5, coordinates=POINT, text="x"), "bad_timestamp"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=None, text="x"), "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", text="x"), "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT.replace("51.5522", "'x'"), text="x"),
     "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT.replace("51.5522", "nan"), text="x"),
     "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT.replace("51.5522", "NaN"), text="x"),
     "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT.replace("51.5522", "95.3"), text="x"),
     "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT.replace("0.153621", "0.1, 3"), text="x"),
     "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT), "missing_text"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT, text=5), "missing_text"),
    (GOOD + GOOD, "not_json"),
    (GOOD + ", " + GOOD, "not_json"),
    (GOOD + " oops }", "not_json"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT.replace("Point", "Polygon"), text="x"),
     "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates="{'coordinates': [51.5, 0.15]}", text="x"),
     "bad_coordinates"),
    (msg(id="7", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT + " more", text="x"), "bad_coordinates"),
]


@pytest.fixture()
def log(spark):
    import datetime
    t = datetime.datetime(2022, 12, 20, 15, 0)
    return spark.createDataFrame([(0, i, t, v) for i, (v, _) in enumerate(CASES)], SCHEMA)


def test_reasons_in_order(log):
    got = {r.log_offset: r.reason for r in classify_messages(log).collect()}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_quarantine_and_parse_partition_the_log(log):
    q = quarantine_messages(log)
    p = parse_messages(log)
    assert q.count() + p.count() == log.count()
    assert {r.reason for r in q.collect()} <= {"not_json", "bad_timestamp", "bad_coordinates", "missing_text"}
    summary = {(r.log_partition, r.reason): r.n for r in quarantine_summary(q).collect()}
    assert sum(summary.values()) == q.count()


def test_parsed_fields(spark, log):
    import datetime
    first = parse_messages(log).filter("log_offset = 0").first()
    assert first.author == "7"
    assert first.ts == datetime.datetime(2022, 12, 20, 14, 5, 33)
    assert (first.lat, first.lon) == (51.5522, 0.153621)
    assert first.text == "Hello, world"
    no_id = parse_messages(log).filter("log_offset = 4").first()
    assert no_id.author is None


def test_escapes_are_decoded(spark):
    # made-up message with escaped newline and accented letter, and one with raw UTF-8
    escaped = msg(id="1", timestamp="2022-12-20 14:05:33+00:00", coordinates=POINT, text="café\nnext")
    raw = json.dumps({"id": "1", "timestamp": "2022-12-20 14:05:33+00:00", "coordinates": POINT,
                      "text": "café raw"}, ensure_ascii=False)
    df = spark.createDataFrame([(0, 0, None, escaped), (0, 1, None, raw)], SCHEMA)
    texts = [r.text for r in parse_messages(df).orderBy("log_offset").collect()]
    assert texts == ["café\nnext", "café raw"]


def test_replays_removed_but_resends_kept(spark):
    rows = [(0, 0, None, GOOD), (0, 0, None, GOOD), (1, 0, None, GOOD), (0, 1, None, None), (0, 1, None, None)]
    out = dedupe_replayed_messages(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.log_partition, r.log_offset) for r in out.collect()) == [(0, 0), (0, 1), (1, 0)]


def test_event_times_and_points(log):
    times = {r.log_offset: r.ts for r in parse_event_times(log).collect()}
    assert times[2] is not None and times[11] is None and times[13] is None
    assert 6 not in times  # not a JSON object
    pts = {r.log_offset: (r.lat, r.lon) for r in parse_point_coordinates(log).collect()}
    assert pts[0] == (51.5522, 0.153621)
    assert pts[23] == (95.3, 0.153621)  # no range check here
    assert pts[20] == (None, None) and pts[21] == (None, None) and pts[22] == (None, None)
    assert 18 not in pts  # null coordinates


def test_text_after_a_message_or_point_is_refused(spark):
    """Whole messages, and ones deliberately followed by more text, made up for the test."""
    point = " { 'type': 'Point', 'coordinates': [47.4, 8.5]}"
    made = lambda p: json.dumps({"id": "1", "timestamp": "2025-06-14 00:00:00+00:00", "coordinates": p, "text": "some words"})
    ends = ["]", "] junk", ",0]", ', 0] junk', " {}", ",{}", "}"]
    bad_points = [made(point + e) for e in [*ends, ",{'type':'x'}] junk"]]
    values = [made(point), f" {made(point)}\n", *(made(point) + e for e in ends), *bad_points]
    log = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "log_partition int, log_offset long, value string")
    reasons = [r.reason for r in classify_messages(log).orderBy("log_offset").collect()]
    assert reasons == [None, None] + ["not_json"] * len(ends) + ["bad_coordinates"] * len(bad_points)
