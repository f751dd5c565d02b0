"""Reports about people and their words against plain Python over whole small tables."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexigeo.operators.cube import message_word_cube
from lexigeo.operators.messages import parse_messages
from lexigeo.operators.sketch import SketchSpec, build_sketch
from lexigeo.operators.spelling import corrections
from lexigeo.plans import batch, params, streams
from lexigeo.sources.tables import read_table
from lexigeo.streaming.ingest import write_batch
from lexigeo.streaming.store import CountStore
from lexigeo.streaming.withdrawal import withdraw_author


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def placed(spark, folder):
    """(user, second, cell, words) of every post with valid coordinates."""
    words = defaultdict(list)
    for r in batch.post_words(spark, folder).collect():
        words[r.post_id].append(r.word)
    cells = {r.post_id: r.cell for r in batch.geotag_posts(spark, folder).collect()}
    posts = read_table(spark, folder, "posts").dropDuplicates(["post_id"]).withColumn("second", F.unix_seconds("ts"))
    return [(r.user_id, r.second, cells[r.post_id], words[r.post_id]) for r in posts.collect() if r.post_id in cells]


def test_anonymous_word_map(spark, folder, placed):
    left = [(w, cell, user) for user, _, cell, words in placed for w in words]
    want = {}
    for length in range(12, 0, -1):
        groups = defaultdict(list)
        for use in left:
            groups[use[0], use[1][:length]].append(use)
        left = []
        for key, uses in groups.items():
            people = {u for _, _, u in uses if u is not None}
            if len(people) >= 5:
                want[key] = (len(people), len(uses))
            else:
                left += uses
    got = batch.anonymous_word_map(spark, folder).collect()
    assert want and {(r.word, r.area): (r.people, r.n) for r in got} == want and len(got) == len(want)


def test_local_events(spark, folder, placed):
    together, posts = defaultdict(list), Counter()
    uses = Counter(w for *_, words in placed for w in set(words))
    for user, second, cell, words in placed:
        if second is None:
            continue
        for length in (5, 6, 7):
            for minutes in (15, 60, 180):
                for back in range(minutes // 15):
                    window = cell[:length], second // 900 - back, minutes
                    posts[window] += 1
                    for w in set(words):
                        together[w, *window].append(user)
    best = {}
    for (w, area, start, minutes), users in together.items():
        n, people, total = len(users), len({u for u in users if u is not None}), uses[w]
        expected = total * posts[area, start, minutes] / len(placed)
        if n * len(placed) > total * posts[area, start, minutes] and people >= 3:
            score = n * math.log(n / expected) + ((total - n) * math.log((total - n) / (total - expected)) if total > n else 0)
            found = (-round(score, 6), -len(area), minutes, start, area, people, n)
            best[w] = min(best.get(w, found), found)
    got = batch.local_events(spark, folder).withColumn("quarter", (F.unix_seconds("start") / 900).cast("long")).collect()
    assert best and {r.word: (r.minutes, r.quarter, r.area, r.people, r.n) for r in got} == {w: b[2:] for w, b in best.items()}
    assert all(abs(r.score + best[r.word][0]) < 1e-5 for r in got)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(asked, known):
    near = {w: sorted((d, -n, k) for k, n in known.items() if (d := distance(w, k)) <= 2)[:5] for w in asked - set(known)}
    return sorted((w, i, k, d, -n) for w, found in near.items() for i, (d, n, k) in enumerate(found, 1))


def test_search_corrections(spark, folder):
    cube = message_word_cube(read_table(spark, folder, "messages"))
    known = {r.word: r.n for r in cube.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    asked = {r.word for r in batch.parse_request_paths(spark, folder).where("valid").collect()}
    assert rows_of(batch.search_corrections(spark, folder)) == nearest(asked, known)


def test_corrections_of_short_and_shifted_words(spark):
    known = {"the": 9, "and": 9, "there": 2, "then": 5, "hten": 1, "concert": 3, "concrete": 3, "xxconcert": 1, "ice": 2}
    asked = {"a", "th", "teh", "hte", "concrt", "cconcert", "concertxx", "ncert", "the", "zzzzzz", "e"}
    got = corrections(spark.createDataFrame([(w,) for w in asked], "word string"),
                      spark.createDataFrame(list(known.items()), "word string, n long"))
    assert rows_of(got) == nearest(asked, known)


def test_withdrawn_author_is_never_counted_again(spark, tiny, tmp_path, monkeypatch):
    log = read_table(spark, tiny, "messages").cache()
    author = parse_messages(log).groupBy("author").count().orderBy(F.desc("count"), "author").first().author
    theirs = parse_messages(log).where(F.col("author") == author).select("log_partition", "log_offset")
    want = message_word_cube(log.join(theirs, ["log_partition", "log_offset"], "left_anti"))
    store, spec = CountStore(spark, str(tmp_path / "store")), SketchSpec.for_error()
    write_batch(store, log.where("log_offset % 2 = 0"), 0, spec)
    store.compact()
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "commit_batch", lambda number: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw_author(store, log, author)
    write_batch(store, log.where("log_offset % 2 = 1"), 1, spec)  # arrives before the withdrawal is repeated
    for _ in range(2):
        withdraw_author(store, log, author)
        withdraw_author(store, log, "nobody")
        assert rows_of(store.read_cube()) == rows_of(want)
        assert rows_of(store.consolidated(store.compact())) == rows_of(want)
    assert rows_of(store.sketch()) == rows_of(build_sketch(want, spec))


def test_withdraw_author_job(spark, tiny):
    log = read_table(spark, tiny, "messages")
    theirs = parse_messages(log).where(F.col("author") == params.WITHDRAWN_AUTHOR).select("log_partition", "log_offset")
    want = message_word_cube(log.join(theirs, ["log_partition", "log_offset"], "left_anti"))
    assert theirs.count() and rows_of(streams.withdraw_author(spark, tiny)) == rows_of(want)
