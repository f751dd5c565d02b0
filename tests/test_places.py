"""Busy places against a comparison of all pairs of posts."""

import math
import os
import random

import pytest

from lexigeo.operators import places
from lexigeo.plans import batch
from lexigeo.sources.tables import read_table


def metres(p, q):
    (a, b), (c, d) = ([math.radians(v) for v in x] for x in (p, q))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def expected(posts):
    """Places of ``{post_id: (user_id, lat, lon)}``, by comparing every two posts."""
    near = {i: [j for j, q in posts.items() if metres(p[1:], q[1:]) <= 100] for i, p in posts.items()}
    dense = {i for i, others in near.items() if len(others) >= max(5, len(posts) / 1000)}
    out = {}
    for first in sorted(dense):
        if any(first in members for members in out.values()):
            continue
        members, ahead = {first}, [first]
        while ahead:
            new = (set(near[ahead.pop()]) & dense) - members
            members |= new
            ahead += new
        out[first] = members
    return {i: (len(m), len({posts[j][0] for j in m} - {None}), *(pytest.approx(
        sum(posts[j][k] for j in m) / len(m), abs=1e-9) for k in (1, 2))) for i, m in out.items()}


def found(df):
    rows = df.collect()
    out = {r.place_id: (r.posts, r.people, r.lat, r.lon) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_given_posts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    posts = {r.post_id: (r.user_id, r.lat, r.lon) for r in read_table(spark, folder, "posts").collect()
             if r.lat is not None and r.lon is not None and abs(r.lat) <= 90 and abs(r.lon) <= 180}
    want = expected(posts)
    assert want and found(batch.busy_places(spark, folder)) == want


@pytest.mark.parametrize("compared", [places.COMPARED_AT_ONCE, 40])
def test_made_up_posts(spark, monkeypatch, compared):
    """Made-up clusters: overlapping ones, a chain, one across the date line, one at a pole, copies of one spot."""
    monkeypatch.setattr(places, "COMPARED_AT_ONCE", compared)
    rng = random.Random(5)
    spots = [(47.4 + rng.gauss(0, 0.0012), 8.5 + rng.gauss(0, 0.0018)) for _ in range(250)]
    spots += [(10 + i * 0.0004, 20.0) for i in range(40)]
    spots += [(0.0, side * (180 - rng.random() * 0.0005)) for side in (1, -1) for _ in range(8)]
    spots += [(90 - rng.random() * 0.0004, rng.uniform(-180, 180)) for _ in range(12)]
    spots += [(-30.0, -60.0)] * 30 + [(-30.0, -60.00104)] * 4 + [(-35.0, 3.0)] * 4
    posts = {i: (rng.choice([None, *range(60)]), *spot) for i, spot in enumerate(rng.sample(spots, len(spots)))}
    table = spark.createDataFrame([(i, *p) for i, p in posts.items()], "post_id long, user_id long, lat double, lon double")
    want = expected(posts)
    assert len(want) > 4 and found(places.busy_places(table)) == want


def test_without_dense_posts(spark):
    table = spark.createDataFrame([(1, 1, 0.0, 0.0)], "post_id long, user_id long, lat double, lon double")
    assert places.busy_places(table).collect() == [] == places.busy_places(table.limit(0)).collect()
