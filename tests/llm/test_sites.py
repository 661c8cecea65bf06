"""URL verdicts and document quality on small made-up sites."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.functions import sizing
from polarity.llm import quality, url_filter


def test_hosts_paths_and_rules(spark):
    urls = {"HTTP://WWW.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/"), None: ("", "", None),
            "no scheme": ("", "", None), "a://b.com/fr/#t": ("b.com", "/fr/", "com/fr/"), "x://org": ("org", "", None),
            "x://myexample.org/en/1": ("myexample.org", "/en/1", "org/"), "x://É.com?/de/": ("É.com", "", None),
            "x://example.org/en/12://y": ("example.org", "/en/12://y", "example.org/en/1"), "": ("", "", None)}
    df = spark.createDataFrame([(u, None, 1) for u in urls], "url string, html string, host int")
    rows = url_filter.judge_urls(df, url_filter.RULES).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == urls
    assert {r.rule: r.verdict for r in rows if r.rule} == {
        "example.org/es/": "block", "com/fr/": "allow", "org/": "allow", "example.org/en/1": "block"}
    assert url_filter.judge_urls(df.limit(0), url_filter.RULES).count() == 0


def test_joined_words_are_split():
    words = url_filter.HostWords({"the": 900, "rest": 50, "there": 40, "st": 1}, 1000)
    assert words.segment("cheappills") == ["cheap", "pills"]
    assert words.segment("therest") == ["the", "rest"]
    assert words.segment("") == []
    assert words.tokens("blog.cheap-pills.example", "/en/825") == ["blog", "cheap", "pills", ".example", "/en", "/0"]


def test_unwanted_hosts_are_blocked(spark):
    rows = [(f"https://www.{name}{i}.example/en/{i}", "<p>garden news and weather</p>")
            for i in range(40) for name in ("gardennews", "weather", "casinowin")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, html string"), []).collect()
    assert all((r.verdict == "block") == ("casino" in r.host) for r in judged)


@pytest.mark.parametrize("limit", [sizing.BROADCAST_ROW_LIMIT, 1000])
def test_rare_words_count_in_large_tables(spark, monkeypatch, limit):
    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", limit)
    names = ["".join(x) for x in itertools.product("abcdefghijklmnopqrst", repeat=4)][:52_000]
    rows = [(f"https://garden.example/{a}/{b}", "<p>garden</p>") for a, b in zip(names[::2], names[1::2])] * 2
    rare = "https://torrent.example/" + "/".join(f"rare{x}" for x in "abcdefghijkl")
    df = spark.createDataFrame([*rows, (rare, "<p>garden</p>")], "url string, html string")
    blocked = url_filter.judge_urls(df, []).where("verdict = 'block'").collect()
    assert [r.url for r in blocked] == [rare]


def test_rare_words_split_hosts(spark):
    counts = spark.createDataFrame([("quince", 1), ("velvet", 1), ("the", 90_000)], "term string, total long")
    urls = spark.createDataFrame([("quincevelvet.example", "/a1"), ("", ""), ("example", "")], "host string, path string")
    found = {r.host: r.tokens for r in url_filter.url_tokens(urls, counts, 100_000).collect()}
    assert found == {"quincevelvet.example": ["quince", "velvet", ".example", "/a0"], "": ["."], "example": [".example"]}


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(60)]

    def document(i):
        good = i % 4 > 0
        text = " ".join(rng.choices(words, k=40) + ([] if good else rng.choices(["awful", "dreadful"], k=2)))
        return i, text, f"site{i % 5}", None if i % 7 == 0 else "en", int(good), "clash"

    rows = [document(i) for i in range(800)] + [(900, None, None, None, 1, "x"), (901, "", "s", "t", 1, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good int, quality string")
    labels = df.where("doc_id % 2 = 0 or doc_id > 899").select("doc_id", F.col("good").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    judged = quality.judge(df, labels).where("doc_id < 900 and doc_id % 2 = 1").collect()
    assert len(judged) == 400 and np.mean([r["keep"] == (r.good == 1) for r in judged]) > 0.97
    assert quality.judge(df, labels).count() == len(rows)
    assert quality.judge(df.limit(0), labels.limit(0)).count() == 0


def test_quality_keeps_columns_of_any_name(spark):
    names = ["_site", "_section", "_evidence", "_shift", "p", "__site"]
    df = spark.createDataFrame([(i, "some text", "s", "en", *names) for i in range(4)],
                               "doc_id long, text string, source string, lang string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    rows = quality.judge(df, labels).collect()
    assert len(rows) == 4 and set(rows[0].asDict()) == {*df.columns, "quality", "keep"}
    assert all(r[n] == n for r in rows for n in names)


def test_sparse_sites_shrink_toward_the_corpus(spark):
    rows = [("=big", "=a", 0.9)] * 500 + [("=bad", "=a", 0.1)] * 500 + [("=one", "=a", 0.1)]
    shifts, groups = quality.site_posteriors(spark.createDataFrame(rows, "_site string, _section string, p double"))
    by_site = {r["_site"]: r["_shift"] for r in shifts.collect()}
    assert groups == 3 and by_site["=bad"] < by_site["=one"] < 0 < by_site["=big"]
