"""Term features: per-review sparse term vectors, vocabularies, IDF, TF-IDF.

A review's features are one array of (term, count) structs built inside
its own row, so no shuffle is needed until terms from many reviews must
meet (vocabulary statistics, training sums, the scoring join).
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

from polarity.functions import sizing
from polarity.functions.ordering import key_at, value_at
from polarity.functions.text import remove_words, terms, tokenize, with_term_counts
from polarity.session import stored


def review_tokens(df: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """key, tokens."""
    return df.select(key, tokenize(text).alias("tokens"))


def review_terms(df: DataFrame, ngram: int = 1, stop_words: list[str] | None = None,
                 text: str = "text", out: str = "terms") -> DataFrame:
    """Add ``out``: the review's terms under a term size and stop list."""
    toks = remove_words(tokenize(text), stop_words)
    return df.withColumn(out, terms(toks, ngram))


def term_vectors(df: DataFrame, ngram: int = 1, stop_words: list[str] | None = None,
                 text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Sparse term vectors: keep columns + ``n_terms`` (terms counting repeats),
    ``tf`` (array<struct<term, count>>, one entry per distinct term, sorted)
    and ``m`` (the number of distinct terms).

    Select reviews with terms by ``n_terms > 0``, never by a condition on
    ``tf`` or ``m``: the optimizer pushes filters below the projections that
    build ``tf``, and a condition on it would re-evaluate the sorted term
    array for every element.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text]
    toks = df.select(*keep, remove_words(tokenize(text), stop_words).alias("_toks"))
    t = toks.select(*keep, terms("_toks", ngram).alias("_terms"))
    t = t.withColumn("n_terms", F.size("_terms").cast("long"))
    t = with_term_counts(t, "_terms", "tf").drop("_terms", text)
    return t.withColumn("m", F.size("tf").cast("long"))


def explode_vectors(vectors: DataFrame, keep: list[str]) -> DataFrame:
    """One row per review and distinct term: keep columns + term, count.

    The outer form of the generator is used on purpose: for a plain
    ``inline``/``explode`` Spark infers a ``size(tf) > 0`` filter and pushes it
    below the projections that build ``tf``, where it would re-evaluate the
    sorted term array once per element.
    """
    return vectors.select(*keep, F.inline_outer("tf")).where(F.col("term").isNotNull())


def vector_terms(vectors: DataFrame, keep: list[str], keep_empty: bool = False) -> DataFrame:
    """One row per review and distinct term: keep columns + term (see explode_vectors).

    With ``keep_empty`` a review without terms keeps one row with a null term.
    """
    out = vectors.select(*keep, F.explode_outer("tf.term").alias("term"))
    return out if keep_empty else out.where(F.col("term").isNotNull())


class FeatureCache:
    """Term vectors of a corpus, built once per (term size, stop list).

    Building vectors reads and tokenizes every review; reports and
    leaderboards that need the same setting several times share one
    persisted copy (spilled to disk when memory is short, and rebuilt
    from its lineage if an executor is lost).
    """

    def __init__(self, docs: DataFrame, stop_lookup, keep: list[str]):
        self.docs = docs
        self.stop_lookup = stop_lookup
        self.keep = keep
        self._cache: dict[tuple, DataFrame] = {}
        self._lock = threading.Lock()

    def vectors(self, ngram: int, stop_list: str | None) -> DataFrame:
        k = (ngram, stop_list)
        with self._lock:
            if k not in self._cache:
                self._cache[k] = self.build(ngram, stop_list).persist(StorageLevel.MEMORY_AND_DISK)
            return self._cache[k]

    def build(self, ngram: int, stop_list: str | None) -> DataFrame:
        """The vectors without a persisted copy."""
        return term_vectors(self.docs, ngram, self.stop_lookup(stop_list) if stop_list else None, keep=self.keep)

    def release(self):
        for v in self._cache.values():
            v.unpersist()
        self._cache.clear()


def term_statistics(pairs: DataFrame) -> DataFrame:
    """term, total (occurrences), doc_freq (reviews containing it) from exploded vectors."""
    return pairs.groupBy("term").agg(F.sum("count").cast("long").alias("total"),
                                     F.count("*").cast("long").alias("doc_freq"))


def vocabulary_cut(stats: DataFrame, max_features: int | None, total: Column | None = None) -> Column:
    """Whether a row of ``stats`` (term, total) is among the ``max_features`` terms
    with the highest total, ties to the smaller term.  For rows that hold the total
    under another name, give it as ``total``.

    The total and, among its ties, the term at the cut are looked up, so the
    condition filters in as many tasks as there are.  ``stats`` is read several times.
    """
    if max_features is None:
        return F.lit(True)
    n = stats.count()
    if n <= max_features:
        return F.lit(True)
    if max_features <= 0:
        return F.lit(False)
    least = value_at(stats, "total", n - max_features)
    tied = stats.where(F.col("total") == least)
    above = stats.where(F.col("total") > least).count()
    last = key_at(tied, "term", max_features - above - 1)
    total = F.col("total") if total is None else total
    return (total > least) | ((total == least) & (F.col("term") <= last))


def cap_vocabulary(stats: DataFrame, max_features: int | None) -> DataFrame:
    """Keep the ``max_features`` terms with the highest total, ties to the smaller term."""
    if max_features is None:
        return stats
    stats = stored(stats)  # one row per term, read several times below
    return stats.where(vocabulary_cut(stats, max_features))


def with_rank(capped: DataFrame) -> DataFrame:
    """Add ``rank``, 1 for the most frequent term (the table is capped, hence small)."""
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return capped.withColumn("rank", F.row_number().over(w).cast("long"))


def idf_column(n_docs: int, doc_freq: str = "doc_freq"):
    """Smoothed inverse document frequency: ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col(doc_freq))) + F.lit(1.0)


def join_terms(pairs: DataFrame, terms: DataFrame, n_terms: int, key: str, how: str = "inner", on: str = "term") -> DataFrame:
    """``pairs`` (key, term, ...) with the other columns of ``terms`` (term, doc_freq, ...).
    Give ``on`` if terms go by another column, such as a number.

    A table of ``n_terms`` that is too large to send to every task is split: its
    most frequent terms are sent, up to half the bound, and only the others meet
    their pairs in a shuffle.  Pairs that are settled by then are dealt out by
    ``key``, so no common word gathers in one task.
    """
    values = [c for c in terms.columns if c not in (on, "doc_freq")]
    bound = sizing.BROADCAST_ROW_LIMIT // max(1, len(values))
    if n_terms <= bound:
        return pairs.join(F.broadcast(terms.select(on, *values)), on, how)
    cut = value_at(terms, "doc_freq", n_terms - bound // 2 - 1)
    common = terms.where(F.col("doc_freq") > cut).select(on, F.struct(*values).alias("_common"))
    others = terms.where(F.col("doc_freq") <= cut).select(F.col(on).cast("string").alias("_at"), F.struct(*values).alias("_other"))
    settled = F.col("_common").isNotNull() | F.col(on).isNull()
    at = F.when(settled, F.concat(F.lit("#"), F.col(key).cast("string"))).otherwise(F.col(on).cast("string"))  # no term has a #
    found = F.coalesce("_common", "_other")
    joined = pairs.join(F.broadcast(common), on, "left").withColumn("_at", at).join(others, "_at", "left")
    if how == "inner":
        joined = joined.where(found.isNotNull())
    return joined.select(*pairs.columns, *(found[c].alias(c) for c in values))


def tfidf_pairs(pairs: DataFrame, idf: DataFrame, idf_rows: int | None,
                key: str = "review_id", unknown_idf: float | None = None) -> DataFrame:
    """Unit-length TF-IDF weights of exploded vectors.

    ``pairs`` holds key, term, count (and any other columns); ``idf`` holds
    term, idf for the vocabulary and, if its size ``idf_rows`` is given, doc_freq.
    Terms outside the vocabulary drop out, or get ``unknown_idf`` if it is given;
    each review's norm runs over the surviving terms only.
    """
    how = "inner" if unknown_idf is None else "left"
    joined = (pairs.join(idf.select("term", "idf"), "term", how) if idf_rows is None
              else join_terms(pairs, idf.select("term", "doc_freq", "idf"), idf_rows, key, how))
    if unknown_idf is not None:
        joined = joined.fillna(unknown_idf, "idf")
    x = joined.withColumn("_x", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_x") * F.col("_x")).over(Window.partitionBy(key)))
    return x.withColumn("weight", F.col("_x") / norm).drop("_x")
