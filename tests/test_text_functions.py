"""Golden cases for the text functions, worked out from their definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpusflow.functions import text as tx
from corpusflow.plans import plots, posts


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_space_piece_count(spark):
    assert one(spark, tx.space_piece_count, "a  b ") == 4
    assert one(spark, tx.space_piece_count, "") == 1


@pytest.mark.parametrize("text,expected", [("H: x\n\none\n\ntwo", "one\n\ntwo"), ("no blank line", ""),
                                           ("a\r\n\r\nb", "")])
def test_strip_header(spark, text, expected):
    assert one(spark, posts.strip_header, text) == expected


def test_strip_quoting(spark):
    assert one(spark, posts.strip_quoting, "Kim wrote:\n> old\nnew\n > indented") == "new\n > indented"
    assert one(spark, posts.strip_quoting, "In article <1@x>\n| q\nkept") == "kept"


@pytest.mark.parametrize("text,expected", [("body\n--\nsig", "body"), ("one\n\ntwo", "one"),
                                           (" only line\n", " only line\n"), ("--\nsig", "--\nsig"),
                                           ("a\nb\n- -\nc", "a\nb\n- -\nc"), ("a\n -- \nb", "a")])
def test_strip_footer(spark, text, expected):
    assert one(spark, posts.strip_footer, text) == expected


def test_normalize_text(spark):
    assert one(spark, plots.normalize_text, " See http://x.io <b>A</b> <hr> B ") == "see a  b"
    assert one(spark, plots.normalize_text, "") == ""
    assert one(spark, plots.normalize_text, None) is None


def test_unicode_white_space(spark):
    # U+2003 (em space), U+001C (file separator) and U+0085 (next line) are white space in Python.
    assert one(spark, tx.normalize_case_space, " A\u001cB\u0085 ") == "a b"


def test_vectorizer_tokens(spark):
    assert one(spark, tx.vectorizer_tokens, "Été l'eau a_b 42 I") == ["été", "eau", "a_b", "42"]


def test_word_tokens_keep_inner_apostrophes(spark):
    assert one(spark, tx.word_tokens, "don't 'quote' o'clock 1'2") == ["don't", "quote", "o'clock", "1", "2"]


def test_tags_stop_at_line_end(spark):
    assert one(spark, tx.strip_tags, "a <b\nc> d <e>") == "a <b\nc> d "


def test_urls(spark):
    assert one(spark, tx.strip_urls, "x http://a.b/c?d y HTTP://z http") == "x  y HTTP://z http"


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],)], "t array<string>")
    rows = df.select(tx.ngrams("t", 2).alias("g"), tx.ngrams("t", 4).alias("g4")).collect()
    assert rows[0]["g"] == ["a b", "b c"] and rows[0]["g4"] == []
    assert rows[1]["g"] == []


def test_split_is_stable(spark):
    df = spark.range(1, 2001).select(F.col("id").alias("k"))
    once = {r["k"]: r["s"] for r in df.select("k", tx.split_of("k").alias("s")).collect()}
    again = {r["k"]: r["s"] for r in df.repartition(7).select("k", tx.split_of("k").alias("s")).collect()}
    assert once == again
    share = sum(1 for s in once.values() if s == "train") / len(once)
    assert 0.75 < share < 0.85


def test_documents_are_stemmed_without_a_shuffle(spark):
    from corpusflow.plans.reviews import stem_tokens
    docs = spark.createDataFrame([(1, ["running", "dogs", "running"], ["cats"]), (2, [], None), (None, ["easily"], ["dogs"]), (1, ["x"], [])],
                                 "id long, a array<string>, b array<string>")
    stemmed = stem_tokens(docs, "id", ["a", "b"])
    assert [tuple(r) for r in stemmed.collect()] == [(1, "run dog run", "cat"), (2, "", ""), (None, "easili", "dog"), (1, "x", "")]
    assert "Exchange" not in stemmed._jdf.queryExecution().executedPlan().toString()
