import datetime as dt

from lexigeo.operators.requests import (answer_map_requests, answer_timeline_requests, heat_map_requests,
                                        parse_request_paths, rejected_requests, request_minutes,
                                        timeline_replies)

CUBE = "word string, cell string, minute timestamp, n long"
A = "u10j72zc7ds5"

PATHS = [
    (1, "/search/2025-06-14-00-03/2025-06-14-00-05/The"),
    (2, "/search/2025-6-14-0-3/2025-6-14-0-5/runnING"),
    (3, "/search/2025-06-14-00-05/2025-06-14-00-03/the"),
    (4, "/search1/2025-06-14-00-05/caf%C3%A9"),
    (5, "/search1/2025-6-14-0-5/%20the"),
    (6, "/favicon.ico"),
    (7, "/search1/"),
    (8, "/search/2025-06-14-00-03/2025-06-14T00:05/the"),
    (9, "/search/2025-06-14-00-03/2025-06-14-00-05/"),
    (10, "/search/2025-06-14-00-03/2025-06-14-00-05/ing"),
    (11, "/search/2025-06-13-23-59/2025-06-14-00-01/the"),
]


def requests(spark):
    ts = dt.datetime(2025, 6, 14, 1, 0)
    return spark.createDataFrame([(i, ts, p) for i, p in PATHS], "req_id long, asked_at timestamp, path string")


def test_parse(spark):
    rows = {r.req_id: r for r in parse_request_paths(requests(spark)).collect()}
    assert (rows[1].kind, rows[1].word, rows[1].valid) == ("timeline", "the", True)
    assert rows[2].start == dt.datetime(2025, 6, 14, 0, 3) and rows[2].word == "runn"
    assert rows[3].valid  # reversed, yet valid
    assert (rows[4].kind, rows[4].word, rows[4].start, rows[4].end) == (
        "map", "caf", dt.datetime(2025, 6, 14, 0, 5), dt.datetime(2025, 6, 14, 0, 5))
    assert rows[5].word == "the"
    assert rows[6].kind is None and rows[6].word is None and not rows[6].valid
    assert rows[7].kind is None
    assert rows[8].end is None and not rows[8].valid
    assert rows[9].word is None and rows[10].word is None
    rejected = sorted(r.req_id for r in rejected_requests(requests(spark)).collect())
    assert rejected == [6, 7, 8, 9, 10]


def test_answers(spark):
    cube = spark.createDataFrame([("the", A, dt.datetime(2025, 6, 14, 0, 4), 2),
                                  ("the", "gcpvpjzunvq3", dt.datetime(2025, 6, 14, 0, 4), 3),
                                  ("the", A, dt.datetime(2025, 6, 14, 0, 5), 1),
                                  ("caf", A, dt.datetime(2025, 6, 14, 0, 5), 6)], CUBE)
    parsed = parse_request_paths(requests(spark))
    tl = answer_timeline_requests(parsed, cube)
    got = {(r.req_id, r.minute.minute): r.n for r in tl.collect()}
    assert {k: v for k, v in got.items() if k[0] == 1} == {(1, 3): 0, (1, 4): 5, (1, 5): 1}
    assert not [k for k in got if k[0] == 3]
    assert len([k for k in got if k[0] == 11]) == 3
    maps = {(r.req_id, r.cell): r.n for r in answer_map_requests(parsed, cube).collect()}
    assert maps == {(4, A): 6, (5, A): 1}
    replies = {r.req_id: r for r in timeline_replies(parsed, tl).collect()}
    assert set(replies) == {1, 2, 3, 11}
    assert replies[1].total == 6 and replies[1].counts == [0, 5, 1]
    assert replies[1].labels == ["2025-06-14-00-03", "2025-06-14-00-04", "2025-06-14-00-05"]
    assert replies[3].total == 0 and replies[3].labels == [] and replies[3].counts == []
    heat = heat_map_requests(parsed, cube).collect()
    assert {r.req_id: r.weight for r in heat} == {4: 6.0, 5: 1.0}


def test_long_ranges_expand_to_every_minute_once(spark):
    base = dt.datetime(2024, 12, 30, 22, 17)
    spans = {1: 0, 2: 1439, 3: 1440, 4: 1441, 5: 3 * 1440 + 5, 6: 2 * 1440 - 1}
    label = "%Y-%m-%d-%H-%M"
    paths = [(i, base, f"/search/{base:{label}}/{base + dt.timedelta(minutes=m):{label}}/the")
             for i, m in spans.items()]
    df = spark.createDataFrame(paths, "req_id long, asked_at timestamp, path string")
    got = {}
    for r in request_minutes(parse_request_paths(df)).collect():
        got.setdefault(r.req_id, []).append(r.minute)
    for i, m in spans.items():
        assert sorted(got[i]) == [base + dt.timedelta(minutes=k) for k in range(m + 1)], i
