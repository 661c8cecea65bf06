"""Judge page URLs: explicit host and path rules first, then the words of the URL.

Host names run words together.  Word counts of the pages' own text give a
unigram model, and a Viterbi search splits each part of a host into its likeliest
words.  A multinomial naive Bayes model over host words and path tokens judges
the URLs that no rule covers; its examples are hosts with a word from
UNWANTED_WORDS against all others.  Both models keep every word, in tables.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from polarity.functions.sizing import broadcast_if_bounded
from polarity.operators.features import join_terms
from polarity.session import checkpoint_dir
from polarity.sources.tables import read_table

#: (verdict, host/path): fits the host and its subdomains where the path starts alike.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]
#: Words whose presence in a host marks an unwanted site.
UNWANTED_WORDS = ["ads", "adult", "bets", "betting", "casino", "gambling", "jackpot", "malware", "pills", "porn", "spam",
                  "torrent", "viagra", "xxx"]
#: Common words of host names, known even where no page uses them.
HOST_WORDS = ["best", "blog", "buy", "cheap", "free", "farm", "mail", "news", "online", "shop", "store", "win", "www"]
LONGEST_WORD = 24
SEPARATORS = r"[.\-_]+"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits (the longer host first among equals), else null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    ordered = sorted({rule for _, rule in rules}, key=lambda r: (-len(r), -len(r.partition("/")[0]), r))
    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(rule), F.lit(rule)) for rule in ordered))


def word_counts(html: DataFrame, column: str = "html") -> tuple[DataFrame, int]:
    """(term, total) of the words of all pages' visible text up to LONGEST_WORD, and the total of all words."""
    text = F.regexp_replace(F.lower(column), r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[a-z]+;", " ")
    words = html.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word")).where(F.length("word") > 0)
    counts = words.groupBy(F.col("word").alias("term")).agg(F.count("*").alias("total")).checkpoint()
    total = counts.agg(F.sum("total")).first()[0] or 0
    return counts.where(F.length("term") <= LONGEST_WORD), total


class HostWords:
    """Splits host names into words by a unigram model."""

    def __init__(self, counts: dict[str, int], total: int):
        total = max(total, 1)
        known = dict.fromkeys([*UNWANTED_WORDS, *HOST_WORDS], max(2, total // 10_000))
        self.cost = {w: -math.log(n / total) for w, n in (known | {w: max(n, known.get(w, 0)) for w, n in counts.items()}).items()}
        self.unseen = math.log(total)  # and as much as a letter taken from ten for each one

    def segment(self, name: str) -> list[str]:
        """The likeliest words that make up ``name``; ties go to the longer last word."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min(((best[start][0] + self.cost.get(
                name[start:end], self.unseen + (end - start) * math.log(10)), start)
                for start in range(max(0, end - LONGEST_WORD), end))))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host's parts but the last, the last part, and the path's tokens with numbers as 0."""
        *parts, top = re.split(SEPARATORS, host)
        return [w for part in parts for w in self.segment(part)] + [f".{top}"] + ["/" + re.sub("[0-9]+", "0", t) for t in re.findall(r"[^\W_]+", path.lower())]


def url_tokens(urls: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Add ``tokens`` to rows of (host, path, ...), with words by ``counts`` (term, total)."""

    @F.arrow_udf("array<string>")
    def parts(hosts: pa.Array) -> pa.Array:
        """Every run of characters that may be a word of the host, and the empty one."""
        return pa.array([sorted({"", *(name[a:b] for name in re.split(SEPARATORS, host)[:-1] for a in range(len(name))
                                       for b in range(a + 1, min(len(name), a + LONGEST_WORD) + 1))})
                         for host in hosts.to_pylist()], pa.list_(pa.string()))

    runs = urls.select("host").distinct().select("host", F.explode(parts("host")).alias("term"))
    terms = counts.select("term", F.col("total").alias("doc_freq"), "total")
    known = F.when(F.col("total").isNotNull(), F.struct("term", "total"))
    by_host = (join_terms(runs, terms, terms.count(), "host", "left")
               .groupBy("host").agg(F.collect_list(known).alias("known")).checkpoint())

    @F.arrow_udf("array<string>")
    def tokens(hosts: pa.Array, paths: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([HostWords({w["term"]: w["total"] for w in words}, total).tokens(host, path)
                         for host, path, words in zip(*(c.to_pylist() for c in (hosts, paths, known)))], pa.list_(pa.string()))

    # Each host brings some ten known words.
    return (urls.join(broadcast_if_bounded(by_host, by_host.count(), width=10), "host")
            .select(*urls.columns, tokens("host", "path", "known").alias("tokens")))


def fit_bayes(examples: DataFrame) -> tuple[DataFrame, int, float]:
    """Log odds of ``block``: a table (term, doc_freq, weight) of all tokens, its size and the prior.

    Examples are rows of (tokens, blocked, copies); counts have add-one smoothing.
    """
    bad, good = (F.coalesce(F.sum(F.when(F.col("blocked") == b, F.col("copies"))), F.lit(0)) for b in (True, False))
    odds = F.log((F.col("bad") + 1) / (F.col("good") + 1))
    prior = examples.agg(bad.alias("bad"), good.alias("good")).select(odds).first()[0]
    counts = (examples.select("blocked", "copies", F.explode("tokens").alias("term")).groupBy("term")
              .agg(bad.alias("bad"), good.alias("good")).checkpoint())
    sums = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).first()
    spread = math.log(((sums["good"] or 0) + sums["n"] + 1) / ((sums["bad"] or 0) + sums["n"] + 1))
    return counts.select("term", (F.col("bad") + F.col("good")).alias("doc_freq"), (odds + spread).alias("weight")), sums["n"], prior


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", html: str = "html") -> DataFrame:
    """Add host, path, rule (or null), block_log_odds and verdict (allow or block) to ``pages``.

    Existing columns of these names are replaced.  A null URL or one without
    ``://`` has an empty host and path and is judged by the prior alone.
    """
    checkpoint_dir(pages.sparkSession)
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "block_log_odds", "verdict")
    urls = parts.groupBy("host", "path").agg(F.count("*").alias("copies"))
    marked = (url_tokens(urls, *word_counts(pages, html))
              .withColumn("blocked", F.arrays_overlap("tokens", F.array(*map(F.lit, UNWANTED_WORDS))))
              .withColumn("url_id", F.monotonically_increasing_id()).checkpoint())
    weights, n_weights, prior = fit_bayes(marked.where("host != ''"))
    found = join_terms(marked.select("url_id", F.explode("tokens").alias("term")), weights, n_weights, "url_id")
    # In order, so that the sum is the same in every run.
    log_odds = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(prior), lambda total, weight: total + weight)
    scores = (marked.select("url_id", "host", "path").join(found.groupBy("url_id").agg(log_odds.alias("log_odds")), "url_id", "left")
              .select("host", "path", F.coalesce("log_odds", F.lit(prior)).alias("block_log_odds")).checkpoint())
    judged = (parts.join(broadcast_if_bounded(scores, scores.count(), width=3), ["host", "path"], "left")
              .select(*parts.columns, matching_rule(F.col("host"), F.col("path"), rules).alias("rule"), "block_log_odds"))
    by_rule = F.create_map(*(F.lit(x) for verdict, rule in rules for x in (rule, verdict)))
    return judged.withColumn("verdict", F.coalesce(F.try_element_at(by_rule, F.col("rule")), F.when(
        F.col("block_log_odds") > 0, "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page by RULES and the word model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "block_log_odds")
