from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from polarity.functions.text import bigrams, remove_words, tokenize, with_term_counts


def one(spark, text, expr):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(expr.alias("x")).collect()[0]["x"]


@pytest.mark.parametrize("text,tokens", [
    ("Don't buy it, I paid $20.50!", ["don", "buy", "it", "paid", "20", "50"]),
    ("Café ÜBER año straße", ["café", "über", "año", "straße"]),
    ("a_b x 42 e-mail", ["a_b", "42", "mail"]),
    ("! ? a", []),
    ("İstanbul ΟΔΟΣ", ["stanbul", "οδος"]),
    (None, []),
    ("  tabs\tand nbsp\nlines  ", ["tabs", "and", "nbsp", "lines"]),
    ("<br />Great&quot;stuff", ["br", "great", "quot", "stuff"]),
])
def test_tokenize(spark, text, tokens):
    assert one(spark, text, tokenize(F.col("text"))) == tokens


@pytest.mark.parametrize("text,pairs", [
    ("not a good buy", ["not good", "good buy"]),
    ("single", []),
    ("", []),
    (None, []),
])
def test_bigrams_bridge_removed_words(spark, text, pairs):
    assert one(spark, text, bigrams(remove_words(tokenize(F.col("text")), ["a"]))) == pairs


def test_remove_words_keeps_order_and_repeats(spark):
    toks = one(spark, "the cat and the cat sat", remove_words(tokenize(F.col("text")), ["the", "the", "and"]))
    assert toks == ["cat", "cat", "sat"]


words = st.lists(st.sampled_from(["aa", "bb", "cc", "dd", "éé", "z9", "x_"]), max_size=40)


@settings(max_examples=25, deadline=None)
@given(words)
def test_term_counts_match_counter(spark, ws):
    df = spark.createDataFrame([(ws,)], "terms array<string>")
    tf = with_term_counts(df, "terms").collect()[0]["tf"]
    assert {r["term"]: r["count"] for r in tf} == dict(Counter(ws))
    assert [r["term"] for r in tf] == sorted(set(ws))


@settings(max_examples=15, deadline=None)
@given(st.text(alphabet="ab cÉé!\t ", max_size=30))
def test_case_and_whitespace_never_matter(spark, text):
    base = one(spark, text, tokenize(F.col("text")))
    assert one(spark, text.upper().lower(), tokenize(F.col("text"))) == base
    assert one(spark, text.replace(" ", "  \t"), tokenize(F.col("text"))) == base
