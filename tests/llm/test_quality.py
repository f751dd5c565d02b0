"""Quality scores on texts made up for the test: held-out accuracy, odd rows, and statistics of single texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexigeo.llm.quality import STATISTICS, document_quality, score_quality, text_statistics

DOCUMENT = "doc_id long, text string, id string, statistics int"
LABEL = "doc_id long, quality int, toxic int"


def made_text(rng, good):
    words = [rng.choice(["a", "the", "of"]) if rng.random() < 0.3 else "".join(rng.choices("abcdeilnorst", k=rng.randrange(3, 10)))
             for _ in range(rng.randrange(20, 200))]
    if good:
        return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))
    return rng.choice([" | ".join(words), " ".join(words).upper() + "!!", " ".join([*words[:4]] * 20), "### ".join(words)])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    good = [rng.random() < 0.7 for _ in range(600)]
    documents = spark.createDataFrame([(i, made_text(rng, g), "x", 1) for i, g in enumerate(good)], DOCUMENT)
    labels = spark.createDataFrame([(i, int(g), None) for i, g in enumerate(good)], LABEL)
    got = document_quality(documents, labels).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 600 and 100 < len(held) < 200
    assert sum(r.predicted == good[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def test_labels_of_held_out_ids_teach_nothing(spark):
    rng = random.Random(6)
    documents = spark.createDataFrame([(i, made_text(rng, i % 3 > 0), "x", 1) for i in range(200)], DOCUMENT)
    labels = [(i, int(i % 3 > 0), None) for i in range(200)]
    first = {r.doc_id: r for r in document_quality(documents, spark.createDataFrame(labels, LABEL)).collect()}
    swapped = [(i, 1 - q if first[i].held_out else q, t) for i, q, t in labels]
    again = document_quality(documents, spark.createDataFrame(swapped, LABEL)).collect()
    assert all(r.score == pytest.approx(first[r.doc_id].score, abs=1e-9) for r in again)


def test_odd_rows(spark):
    rng = random.Random(7)
    texts = [(i, made_text(rng, i % 2 == 0)) for i in range(60)]
    odd = [(None, "Some text."), (3, texts[3][1]), (70, None), (71, ""), (72, "x" * 300_000), (73, "word " * 100_000)]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in texts + odd], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 2 == 0), None) for i in range(60)] + [(5, 1, 1), (None, 1, 0), (6, None, 0)], LABEL)
    got = {}
    for r in document_quality(documents, labels).collect():
        got.setdefault(r.doc_id, []).append(r.score)
    assert sum(map(len, got.values())) == 66 and len(got[3]) == 2 and got[3][0] == got[3][1]
    assert got[70] == got[71] and not got[None][0] != got[None][0]


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)], [(1, 1, 0), (1, 0, 0)]])
def test_without_both_kinds_of_labels(spark, labels):
    documents = spark.createDataFrame([(1, "One.", "x", 1), (4, None, None, None)], DOCUMENT)
    assert [r.score for r in document_quality(documents, spark.createDataFrame(labels, LABEL)).collect()] == [0.5, 0.5]
    nothing = spark.createDataFrame([], "id long, text string")
    assert score_quality(nothing, spark.createDataFrame([], "id long, good boolean")).collect() == []


def test_statistics_of_a_text():
    got = dict(zip(STATISTICS, text_statistics(pa.array(["Go go GO! x1\nb #"]))[0]))
    share = lambda part, whole: np.arcsin(np.sqrt(part / (whole + 10)))
    assert got["words"] == pytest.approx(np.log1p(6) / 10)
    assert got["capitals"] == pytest.approx(share(3, 8))
    assert got["symbols"] == got["marks"] == got["digits"] == pytest.approx(share(1, 11))
    assert got["repeated_neighbours"] == pytest.approx(share(1, 6))  # "GO!" is another word than "go"
    assert got["heaviest_word"] == pytest.approx(share(1, 6))
    assert got["line_words"] == pytest.approx(np.log1p(3) / 5)
