"""Near-duplicate vectors and documents, repeated passages and exact search against brute force on small rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from lexigeo.llm.nearest import nearest_vectors
from lexigeo.llm.neardup import FOLD, GROUPS, CountTree, group_similar_documents, required_overlap
from lexigeo.llm.passages import RUN_WORDS, cut_repeated_passages, remove_repeated_passages
from lexigeo.llm.vectors import link_near_duplicates

VECTORS = "vec_id long, embedding array<float>, label int, block int"


def components(links):
    group = {}
    for first in sorted(links):
        todo = [first]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = first
                todo += links[at]
    return group


def made_vectors():
    """Clusters, copies and odd rows, made up for the test."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.25).astype("float32").tolist(), i % 2, 1) for i in range(90)]
    rows += [(100 + i, rows[i % 3][1], rows[i % 3][2], 2) for i in range(20)]
    rows += [(200, None, 1, 0), (201, [0.0] * 8, 1, 0), (202, [float("nan")] * 8, 1, 0), (203, rows[0][1], None, 0),
             (204, [1.0, None] + [0.0] * 6, 0, 0), (205, [1.0], 0, 0), (206, [], 0, 0), (207, [float("inf")] * 8, 0, 0)]
    return rows


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_vectors_link_like_brute_force(spark):
    rows = made_vectors()
    links = {r[0]: set() for r in rows}
    for a in rows:
        for b in rows:
            if (a[0] != b[0] and a[2] is not None and a[2] == b[2] and usable(a[1]) and usable(b[1])
                    and len(a[1]) == len(b[1]) and any(a[1]) and any(b[1])):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                    links[a[0]].add(b[0])
    group = components(links)
    assert any(len(x) > 3 for x in links.values())
    for block_rows in (7, 2048):
        got = link_near_duplicates(spark.createDataFrame(rows, VECTORS), 0.93, block_rows).collect()
        assert {tuple(r) for r in got} == {(i, len(links[i]), group[i], group[i] == i) for i in links}
        assert len(got) == len(rows)


def test_vectors_empty_table(spark):
    assert link_near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0
    assert nearest_vectors(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_search_finds_the_exact_best(spark):
    rows = [r for r in made_vectors() if r[0] != 205]
    got = nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, 5).collect()
    whole = [(r[0], np.floor(np.array(r[1], dtype=float) * 256).astype(int)) for r in rows if usable(r[1])]
    want = set()
    for q, x in whole:
        if q % 10 == 0:
            best = sorted((-int(x @ y), i) for i, y in whole if i != q)[:5]
            want |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def made_documents():
    """Random words with near copies, word lists and odd rows, made up for the test."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = [text(rng.randint(30, 200)) for _ in range(25)]
    rows = [(i, t, "n") for i, t in enumerate(base)]
    for i in range(120):
        parts = base[i % 5].split(" ")
        for _ in range(rng.randint(0, 6)):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        rows.append((100 + i, " ".join(parts), "n"))
    rows += [(300, None, None), (301, "", ""), (302, " \n\t", ""), (303, "one two", ""), (304, "One\ttwo", ""),
             (305, "x" * 5000, ""), (306, base[0].upper(), ""), (307, "é\x0b\x0cÉ", ""), (308, "é É", "")]
    return rows


def shingles(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def test_documents_group_like_brute_force(spark):
    rows = made_documents()
    sets = {i: shingles(t) for i, t, _ in rows}
    links = {i: [j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
             for i in sets}
    group = components(links)
    got = group_similar_documents(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(rows) - 20


def test_documents_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert group_similar_documents(none).count() == 0
    assert remove_repeated_passages(none).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(9)
    sentence = lambda: " ".join(f"v{rng.randrange(10**6)}" for _ in range(rng.randint(3, 15))) + "."
    passage = " ".join(sentence() for _ in range(9))
    assert len(passage.split()) > RUN_WORDS
    own = [" ".join(sentence() for _ in range(6)) for _ in range(6)]
    line = sentence()
    rows = [(5, f"{own[0]}\n{passage}\n{own[1]}", "a"), (2, f"{own[2]}\n{passage}", "b"), (9, passage, None),
            (11, f"{line}\n{own[3]}", "c"), (12, f"{line}\n{own[4]}", "c"), (13, f"{passage}\n{own[5]}\n{passage}", ""),
            (20, None, ""), (21, "", ""), (None, passage, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    got = {r.doc_id: r for r in remove_repeated_passages(frame).collect()}
    assert frame.columns == remove_repeated_passages(frame).columns and len(got) == len(rows)
    assert got[2].text == rows[1][1] and got[None].text == passage
    assert got[5].text == f"{own[0]}\n{own[1]}" and got[9].text == "" and got[13].text == f"{own[5]}\n"
    assert (got[11].text, got[12].text) == (rows[3][1], rows[4][1])
    assert got[20].text is None and got[21].text == "" and got[5].gone == "a"
    removed = {r.row.doc_id: r.removed for r in cut_repeated_passages(frame).collect()}
    assert removed[9] == len(passage.split()) and removed[2] == 0


def test_repeats_within_sentences_go(spark):
    rng = random.Random(10)
    text = lambda n: " ".join(f"v{rng.randrange(10**6)}" + "." * (rng.random() < stops) for _ in range(n))
    rows, size = [], {}
    for i in range(200):
        stops = rng.choice([0, 0.03, 0.1])
        size[1000 + i] = rng.randint(51, 90)
        passage = text(size[1000 + i])
        rows += [(i, f"{text(40)} {passage} {text(40)}"), (1000 + i, f"{text(25)} {passage} {text(25)}")]
    removed = {r.row.doc_id: r.removed for r in cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(size[i] - 19 <= removed[i] <= size[i] for i in size)
    assert not any(removed[i] for i in range(200))


def test_tree_finds_all_sets_that_may_be_similar():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.3, (300, GROUPS)).astype(np.int32)
    counts[1::3] = np.maximum(counts[::3] - (rng.random((100, GROUPS)) < 0.1), 0)
    n, label = counts.sum(axis=1), np.arange(300) // 2
    tree = CountTree(counts, n, label)
    assert [f.shape[1] for f in tree.folded] == [GROUPS // FOLD] * len(tree.levels)
    found = 0
    for i in range(300):
        both = np.minimum(counts, counts[i]).sum(axis=1)
        want = np.flatnonzero((label != label[i]) & (both >= required_overlap(n, n[i], 80)))
        assert sorted(tree.matches(counts[i], n[i], label[i], 80)) == want.tolist()
        found += len(want)
    assert found
