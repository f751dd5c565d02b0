"""Repair of conversations against a search over all edits.  All turns are made up for the test."""

import heapq
import random
import re

from lexigeo.llm import conversations
from lexigeo.llm.conversations import cheapest_edits, repair_conversations

TURN = "conv_id long, turn long, role string, text string, audit int"


def searched_edits(turns):
    """Cheapest edits, then the ASCII-least, found by trying edits in order of cost."""
    rows = re.findall("..", turns)
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (i, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((i, roles))
        options = [(3, "I", 0, r) for r in "ua"]
        if i < len(rows):
            role, fault = rows[i]
            more = 3 * (fault == "~")
            options += [(4, "D", 1, "")] + ([] if fault == "-" else [(more, "K", 1, role)] + [(more + 3, "R", 1, r) for r in "ua"])
        for price, edit, step, role in options:
            heapq.heappush(queue, (cost + price, audit + edit, i + step, roles + role))


def made_turns(rng, n):
    return "".join(rng.choice("suuaaa?") + rng.choice("-~....") for _ in range(n))


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(800):
        turns = made_turns(rng, rng.randrange(8))
        assert cheapest_edits(turns) == searched_edits(turns), turns


def test_long_conversations_fold_their_audits(monkeypatch):
    turns = made_turns(random.Random(2), 2000)
    whole = cheapest_edits(turns)
    monkeypatch.setattr(conversations, "_FOLD", 7)
    cheapest_edits.cache_clear()
    assert cheapest_edits(turns) == whole
    assert cheapest_edits("u." * 50_000)[0] == 75_000


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello"),
            (2, 3, "assistant", "Yes."), (2, None, "user", "So?"), (3, None, None, None), (None, 1, "user", "Lost."),
            (4, 0, "user", " \n"), (4, 1, "assistant", "Well."), (5, 0, "user", "A. "), (5, 1, "tool", "B!"), (5, 9, "user", "C.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, 7) for r in rows], TURN)).collect()}
    report = lambda i: tuple(got[i])[1:8]
    text = lambda i: [tuple(t) for t in got[i].repaired]
    assert report(1) == (2, 0, 1, 1, 1, 7, "KKDK")
    assert text(1) == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello")]
    assert report(2) == (0, 0, 0, 0, 0, 0, "KK") and text(2) == [("user", "So?"), ("assistant", "Yes.")]
    assert report(3) == (0, 1, 0, 0, 0, 4, "D") and text(3) == []
    assert report(None) == (0, 0, 0, 0, 0, 3, "KI") and text(None) == [("user", "Lost."), ("assistant", "")]
    assert report(4) == (0, 1, 0, 0, 0, 7, "DIK") and text(4) == [("user", ""), ("assistant", "Well.")]
    assert report(5) == (7, 0, 0, 0, 2, 6, "KRKI")
    assert text(5) == [("user", "A. "), ("assistant", "B!"), ("user", "C."), ("assistant", "")]


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], TURN)).collect() == []
