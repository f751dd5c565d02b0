"""Rows without an id and rows that repeat an id, made up for the test, in every operator that joins on ids."""

import gzip
import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexigeo.llm import webarchive
from lexigeo.llm.language import document_languages
from lexigeo.llm.nearest import nearest_vectors
from lexigeo.llm.neardup import group_similar_documents
from lexigeo.llm.pagetext import build_tree
from lexigeo.llm.passages import cut_repeated_passages
from lexigeo.llm.vectors import link_near_duplicates

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def made_texts():
    rng = random.Random(3)
    text = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    return text(100), text(60), text(70) + ".", ". ".join(text(12) for _ in range(8)) + "."


def made_documents(spark):
    a, b, own, passage = made_texts()
    rows = [(None, a), (None, f"{a} x"), (1, f"{a} y"), (2, b), (2, b), (2, f"{own} {passage}"), (2, passage), (3, f"{b} z"),
            (0, passage), (None, passage), (5, b), (5, "short"), (None, None)]
    return spark.createDataFrame([(i, t, "en", None, t and len(t)) for i, t in rows], DOCUMENT)


def test_similar_documents(spark):
    got = sorted(map(tuple, group_similar_documents(made_documents(spark)).collect()), key=str)
    assert got == sorted([(None, 96, 1), (None, 97, 1), (1, 97, 1), (2, 56, 2), (2, 56, 2), (2, 162, 2), (2, 92, 0), (3, 57, 2),
                          (0, 92, 0), (None, 92, 0), (5, 56, 2), (5, 1, 5), (None, 0, None)], key=str)


def test_one_of_each_group_stays(spark):
    a, b, own, passage = made_texts()
    c = " ".join(reversed(a.split()))
    more = spark.createDataFrame([(None, c, "en", None, 1)] * 3 + [(None, f"{c} x", "en", None, 1), (8, "", "en", None, 0),
                                                                  (8, "", "en", None, 0), (9, "", "en", None, 0)], DOCUMENT)
    left = corpus_pipeline.keep_one_of_similar(spark, made_documents(spark).union(more), "").collect()
    got = [(r.doc_id, r.text) for r in left]
    assert len(got) == 9
    assert set(got) - {(None, c), (None, f"{c} x")} == {(1, f"{a} y"), (2, b), (2, f"{own} {passage}"), (0, passage), (5, "short"),
                                                        (None, None), (8, ""), (9, "")}


def test_repeated_passages(spark):
    _, b, own, passage = made_texts()
    got = [(r.row.doc_id, r.text, r.removed) for r in cut_repeated_passages(made_documents(spark)).collect()]
    assert len(got) == 13
    assert got.count((2, b, 0)) == 2 and (0, passage, 0) in got and (None, passage, 0) in got and (5, "short", 0) in got
    assert (2, f"{own} ", len(passage.split())) in got and (2, "", len(passage.split())) in got and (5, "", 60) in got


def test_vectors(spark):
    v = [0.1 * i for i in range(8)]
    other = [-x for x in v]
    rows = [(None, v, 1), (None, v, 1), (4, v, 1), (2, [x + 0.01 for x in v], 1), (2, other, 1), (50, v, 1), (None, None, 1),
            (100, v, None), (50, v, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(map(tuple, link_near_duplicates(frame).collect()), key=str)
    assert got == sorted([(None, 5, 2, False)] * 2 + [(4, 5, 2, False), (2, 5, 2, True), (2, 0, 2, True)]
                         + [(50, 5, 2, False)] * 2 + [(None, 0, None, True), (100, 0, 100, True)], key=str)
    found = nearest_vectors(frame, F.col("vec_id") == 50, 5).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2), (2, 4), (3, 100), (4, 2)]


def test_archives(spark, tmp_path):
    big, bigger = "q" * 1200, "r" * 1300
    rows = [(None, big), (1, big), (2, big), (2, "small"), (2, bigger), (3, bigger), (3, bigger), (None, None)]
    pages = spark.createDataFrame([(i, "http://a.org/", h) for i, h in rows], "page_id long, url string, html string")
    webarchive.write_archives(pages, str(tmp_path / "warc"))
    got = webarchive.read_capture_index(spark, str(tmp_path / "warc")).collect()
    refers = {(1, big): 2, (2, bigger): 3}
    want = [(i, len(h or ""), hashlib.sha1((h or "").encode()).hexdigest(), refers.get((i, h))) for i, h in rows]
    assert sorted(((r.id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got), key=str) == sorted(want, key=str)


def test_no_declared_language_keeps_all(spark):
    found = document_languages(made_documents(spark).withColumn("lang", F.lit(None).cast("string")))
    assert found.count() == 13 and found.where("not kept").count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENT), "").count() == 0


def test_junk_labels_are_no_languages(spark):
    """Declared languages as a crawl has them: a few real ones, a rare one, and thousands of junk values."""
    rng = random.Random(9)
    words = {"en": "the and of with this that from have".split(), "de": "der und nicht eine ist auch sich mit".split(),
             "cy": "yn mae ddim hwn wedi gyda eich llyfr".split()}
    text = lambda language: " ".join(rng.choices(words[language], k=40))
    rows = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(300)] + [(300 + i, text("cy"), "cy") for i in range(3)]
    rows += [(1000, text("en"), "utf")] + [(2000 + i, text("en"), "".join(rng.choices("bcdfghjkqxz", k=rng.randrange(3, 9)))) for i in range(5000)]
    frame = spark.createDataFrame([(i, t, l, "a.org", len(t)) for i, t, l in rows], DOCUMENT)
    got = {r.doc_id: r for r in document_languages(frame).collect()}
    assert all(got[i].language == (label if label in words else "en") and got[i].kept for i, _, label in rows)


def test_revisits_of_other_archives_are_listed(spark, tmp_path):
    payload = "w" * 1500
    pages = spark.createDataFrame([(i, "http://a.org/", payload) for i in (1, 2, 3)], "page_id long, url string, html string")
    webarchive.write_archives(pages, str(tmp_path / "all"))
    archives = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "all").glob("*.gz"))
    revisits = [b"WARC/1.1\r\n" + r for r in archives.split(b"WARC/1.1\r\n") if b"WARC-Type: revisit" in r]
    (tmp_path / "alone.warc.gz").write_bytes(gzip.compress(b"".join(revisits)))
    got = webarchive.read_capture_index(spark, str(tmp_path / "alone.warc.gz")).collect()
    assert sorted((r.id, r.refers_to, r.payload_bytes) for r in got) == [(1, 3, None), (2, 3, None)]


def test_deeply_nested_pages_take_linear_time():
    """Pages with very many tags that are never closed, or closed in the wrong order, made up for the test."""
    began = time.process_time()
    for page in ("<p><button>" + "<div>" * 80_000, "<b><i>x</b></i>" * 40_000, "<ul>" + "<li><p>a<div>" * 30_000):
        assert build_tree(page).children
    assert time.process_time() - began < 6
