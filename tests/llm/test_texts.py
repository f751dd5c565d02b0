"""Tokens, page text, web archives, languages, URL rules and mixing on small rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lexigeo.llm import webarchive
from lexigeo.llm.bpe import PATTERN, RANK_FILE, Encoder, encode_documents, read_ranks
from lexigeo.llm.language import document_languages, fit_text_model, identify_languages
from lexigeo.llm.mixture import apportion, mix_documents, source_targets, take_mixture
from lexigeo.llm.pagetext import extract_text, page_text
from lexigeo.llm.urlrules import judge_urls, rule_table


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def test_tokens_equal_the_public_library(spark, rank_file):
    ranks = read_ranks(rank_file)
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["a", "b", "the", "ing", "'s", " ", "  ", "\n", "é", "日本", "🙂", "7", "#", "\u00a0", "aaaa"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["", "ab" * 40_000, "<|endoftext|>", "ness" * 900]
    encoder = Encoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in encode_documents(frame, rank_file, with_ids=True).collect()}
    for i, text in [*enumerate(texts), (-1, "")]:
        assert got[i].ids == public.encode_ordinary(text) and got[i].n_tokens == len(got[i].ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(got[i].ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_page_layout():
    html = """<html><head><title>x</title></head><body><h1>Hi  there</h1><p>One<p>Two <b>bold</b>&amp; x<br>next
    <ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>
    <div hidden>no</div><p style="display: none">no</p><!-- no --><script>var t="</p>"</script><pre>a
   b</pre>end"""
    assert page_text(html) == ("Hi there\n\nOne\n\nTwo bold& x\nnext\n\n- a\n- b\n  1. c\n  2. d\n- e\n\n"
                               "Name       N\nlong name  1\n\na\n   b\n\nend")


def test_page_without_head_end():
    assert page_text("<head><title>t</title><h1>Hi</h1><p>Text") == "Hi\n\nText"
    assert page_text("<html><head>\n<meta charset=utf-8><style>p {}</style>\nplain <b>text</b>") == "plain text"
    assert page_text("<head><template><p>no</p></template><noscript><link href=x></noscript><title>t</title></head>yes") == "yes"
    assert page_text("<head><noscript><img src=x></noscript><title>t</title><script>no</script></head><body>yes") == "yes"


def test_page_stray_quotes():
    assert page_text("""<p title="5" wide">One</p><p class="x">Two</p>""") == "One\n\nTwo"
    assert page_text("""<p title=don't>One</p><p class='x'>Two</p><p id='a''>Three</p><p id='b'>Four""") == "One\n\nTwo\n\nThree\n\nFour"
    assert page_text("""<p title = "a > b" alt='>'>One<p title="never closed>Two""") == "One\n\nTwo"
    assert page_text("""<p title="a" b"hidden">One<p title="hidden">Two<p class="x"hidden>no""") == "One\n\nTwo"


def test_page_odd_markup(spark):
    pages = ["", "plain", "<", "<p", "a < b", "</div>x", "<div>" * 20_000 + "deep", "<td>lone", "<!--", "<ol start=x><li>q",
             "<script>never closed", "<table><table><tr><td>in</table>", "&#0;&bogus;&amp"]
    frame = spark.createDataFrame([*enumerate(pages), (99, None)], "page_id long, html string")
    got = {r.page_id: r.text for r in extract_text(frame).collect()}
    assert got[0] == "" and got[1] == "plain" and got[5] == "x" and got[6] == "deep" and got[7] == "lone"
    assert got[9] == "1. q" and got[10] == "" and got[99] is None and "in" in got[11]


def test_archives_round_trip(spark, tmp_path):
    big, bigger = "<p>" + "é" * 600, "\r\n\r\nWARC/1.1\r\n" * 90
    html = {1: big, 2: "small", 3: "small", 4: big, 5: None, 6: bigger, 7: big, 8: bigger, 9: ""}
    url = {1: "http://b.org/1", 2: None, 3: "http://a.b.org/x y\n", 4: "http://a.com", 5: "nothing"}
    frame = spark.createDataFrame([(i, url.get(i, f"http://c.org/{i}"), h, "x") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    webarchive.write_archives(frame.repartition(3), str(tmp_path / "warc"))
    got = webarchive.read_capture_index(spark, str(tmp_path / "warc")).collect()
    refers = {1: 7, 4: 7, 6: 8}
    want = {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
             "revisit" if i in refers else "response", refers.get(i)) for i, h in html.items()}
    assert {(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    assert len(got) == len(html)


def test_runs_merge_in_order():
    rng = random.Random(2)
    for k in range(7):
        runs = [sorted((str(rng.randrange(9)), "t", rng.randrange(5)) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(webarchive.merge_runs(runs)) == sorted(sum(runs, []))


def test_languages_on_held_out_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text", "lang")
    model = fit_text_model(docs.where("doc_id % 2 = 0").select(F.col("doc_id").alias("id"), F.col("lang").alias("language"), "text"))
    blind = docs.where("doc_id % 2 = 1").select(
        F.col("doc_id").alias("id"), "text", F.lit(None).cast("string").alias("declared"), F.lit("h").alias("host"))
    found = identify_languages(blind, model).join(docs.withColumnRenamed("doc_id", "id"), "id")
    assert found.where("language = lang").count() >= 0.97 * found.count()
    # Made up: text in none of the languages, and rows that only other evidence can decide.
    odd = spark.createDataFrame([(1, "ЖФЦ ЩЮЯ Ъ" * 30, None, None), (2, None, "fr", None), (3, "", None, "h"),
                                 (4, "", "xx", None)], "id long, text string, declared string, host string")
    got = {r.id: r for r in identify_languages(odd, model).collect()}
    assert got[1].language == "und" and got[2].language == "fr" and len(got) == 4
    assert all(0 < r.probability <= 1 for r in got.values())


def test_rare_languages_are_known(spark):
    # Made up: many documents in one language, a few in others, one of them with a region and one with a longer code.
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choice(words.split()) for _ in range(60))
    rows = [(i, text("the quick brown fox jumps over a lazy dog and runs home"), "en", "web") for i in range(9000)]
    rare = {"ka": "ერთი ორი სამი ოთხი ხუთი ექვსი შვიდი", "el-GR": "ένα δύο τρία τέσσερα πέντε έξι επτά",
            "chr": "ᏌᏊ ᏔᎵ ᏦᎢ ᏅᎩ ᎯᏍᎩ ᏑᏓᎵ"}
    rows += [(9000 + i, text(words), lang, "web") for i, (lang, words) in enumerate(rare.items())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: (r.language, r.kept) for r in document_languages(frame).where("doc_id >= 8999").collect()}
    assert got == {8999: ("en", True), 9000: ("ka", True), 9001: ("el", True), 9002: ("chr", True)}


def test_url_rules(spark):
    cases = {"https://www.Example.org/en/12?q": ("example.org/en/1", "block"), "http://example.org/es/a": ("example.org/es/", "block"),
             "http://example.org/es": ("org/", "allow"), "http://org/": ("org/", "allow"), "http://xorg/": (None, "allow"),
             "http://a.com/de/": ("com/de/", "block"), "http://a.com/DE/": (None, "allow"), "a.com/de/": (None, "allow"),
             "http://a.org": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "x://": (None, "allow")}
    rows = [(i, u, "r") for i, u in enumerate([*cases, *cases])]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rule_table(spark)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.rule, r.verdict) == cases[rows[r.page_id][1]], rows[r.page_id][1]
    assert next(r for r in got if r.page_id == 0)[1:3] == ("www.example.org", "/en/12")


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", "c", None]), "t") for i in range(600)]
    rows += [(1000, "one", "tiny", ""), (1001, None, "void", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_documents(frame).collect()
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    by = {}
    for r in got:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 3 * r.size
        own = by.setdefault(r.source, [0, 0, r.target, r.source_size])
        own[0] += r.size
        own[1] += r.taken
    assert abs(sum(x[2] for x in by.values()) - sum(size.values())) < 1e-6
    for own_size, taken, target, said in by.values():
        assert own_size == said and target <= 3 * own_size + 1e-9 and abs(taken - target) <= 2
    shared = {k: x[2] / w for (k, x), w in zip(sorted(by.items(), key=lambda p: (p[0] is None, p[0])), [1, 2, 3, 1, 2, 3])
              if x[2] < 3 * x[3]}
    assert max(shared.values()) - min(shared.values()) < 1e-6
    assert sorted(map(tuple, mix_documents(frame).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert take_mixture(frame).columns == frame.columns


def test_blocks_go_to_highest_quotients(spark):
    rng = random.Random(9)
    cases = [([rng.choice([0.0, rng.random() * 50, rng.random() * 4000]) for _ in range(30)], seats) for seats in (1, 7, 40, 5000)]
    cases += [([5.0, 5.0, 5.0], 4), ([0.0, 0.0], 3), ([3.0], 0), ([], 2)]
    for claims, seats in cases:
        quotas = [0] * len(claims)
        for _ in range(seats if any(claims) else 0):
            quotas[max((c / (2 * q + 1), -i) for i, (c, q) in enumerate(zip(claims, quotas)))[1] * -1] += 1
        frame = spark.createDataFrame(list(enumerate(claims)), "shard long, claim double")
        assert [r.seats for r in apportion(frame, ["shard"], seats).orderBy("shard").collect()] == quotas


def test_targets_of_many_sources(spark):
    rng = random.Random(3)
    sizes = [int(10 ** (rng.random() * 5)) for _ in range(300)] + [0]
    rows = [(f"host{i:04d}", n) for i, n in enumerate(sizes)]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size long")).orderBy("source").collect()
    low, high = 0.0, 1e9
    for _ in range(200):
        middle = (low + high) / 2
        enough = sum(min(3 * n, (i % 3 + 1) * middle) for i, n in enumerate(sizes)) >= sum(sizes)
        low, high = (low, middle) if enough else (middle, high)
    for i, r in enumerate(got):
        assert r.source_no == i + 1 and abs(r.target - min(3 * sizes[i], (i % 3 + 1) * high)) < 1e-3
