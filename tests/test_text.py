import pytest
from pyspark.sql import functions as F

from lexigeo.functions.text import clean_text, normalise_word, strip_affixes
from lexigeo.operators.words import compat_message_words, post_words

# (text, words by default, words of the comma-splitting extractor on the producer's JSON)
TOKEN_TABLE = [
    ("Running quickly", ["runn", "quick"], ["runn", "quick"]),
    ("Hello, world", ["hello", "world"], ["hello"]),
    ("rain - again", ["rain", "again"], ["rainagain"]),
    ("good  day", ["good", "day"], ["goodday"]),
    ("John's education", ["johns", "ucation"], ["johns", "ucation"]),
    ("context matters", ["context", "matters"], ["con", "matters"]),
    ("king sing red", [], []),
    ("go to #London 2024", ["london"], ["london"]),
    ("café time", ["caf", "time"], ["cafue", "time"]),
    ("one\ntwo", ["one", "two"], ["onentwo"]),
    ("kindness kindness", ["kind", "kind"], ["kind", "kind"]),
    ("see https://t.co/Ab1", ["see", "httpstcoab"], ["see", "httpstcoab"]),
]


def _json_message(text):
    import json
    # made-up message in the producer's layout, escaped as the producer escapes
    return json.dumps({"id": "7", "timestamp": "2022-12-20 14:05:33+00:00",
                       "coordinates": " { 'type': 'Point', 'coordinates': [51.5522, 0.153621]}", "text": text})


def test_default_words(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(TOKEN_TABLE)]
    df = spark.createDataFrame(rows, "post_id long, text string")
    got = {}
    for r in post_words(df).collect():
        got.setdefault(r.post_id, []).append((r.pos, r.word))
    for i, (_, expected, _) in enumerate(TOKEN_TABLE):
        assert [w for _, w in sorted(got.get(i, []))] == expected


def test_compat_words(spark):
    rows = [(0, i, _json_message(t)) for i, (t, _, _) in enumerate(TOKEN_TABLE)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, value string")
    got = {}
    for r in compat_message_words(df).collect():
        got.setdefault(r.log_offset, []).append((r.pos, r.word))
    for i, (_, _, expected) in enumerate(TOKEN_TABLE):
        assert [w for _, w in sorted(got.get(i, []))] == expected


def test_clean_is_case_blind_and_idempotent(spark):
    df = spark.createDataFrame([("MiXeD Case, ÉTÉ ΑΒΓ 😀\tTab",), ("",)], "t string")
    r = df.select(clean_text(F.col("t")).alias("a"), clean_text(F.lower(F.col("t"))).alias("b"),
                  clean_text(clean_text(F.col("t"))).alias("c")).collect()
    assert r[0].a == "mixed case t  \ttab"
    assert r[0].a == r[0].b == r[0].c
    assert r[1].a == ""


@pytest.mark.parametrize("text,expected", [("elyd", "ed"), ("education", "ucation"), ("kindness", "kind"),
                                           ("running", "runn"), ("lying", ""), ("a ly b", "a  b")])
def test_strip_affixes(spark, text, expected):
    assert spark.range(1).select(strip_affixes(F.lit(text)).alias("s")).first().s == expected


@pytest.mark.parametrize("word,expected", [("The", "the"), ("  Running ", "runn"), ("ing", None), ("", None),
                                           ("café", "caf"), ("%20the", "the")])
def test_normalise_word(spark, word, expected):
    assert spark.range(1).select(normalise_word(F.lit(word)).alias("w")).first().w == expected
