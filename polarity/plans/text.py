"""Text and feature jobs: tokens, stop-word removal, word pairs, vocabularies,
term counts, IDF and TF-IDF weights over the review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.config import BIGRAM_CAP
from polarity.functions.ordering import with_positions
from polarity.functions.text import bigrams, remove_words, tokenize
from polarity.operators.features import (cap_vocabulary, explode_vectors, idf_column, term_statistics,
                                         tfidf_pairs, vector_terms, with_rank)
from polarity.plans.study import Study
from polarity.plans.sqlparts import corpus_ctes, terms_ctes, tokens_sql
from polarity.session import checkpoint_dir

STANDARD_STOP_LIST = "standard"


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, tokens for every review."""
    st = Study(spark, data_dir)
    return st.reviews.select("review_id", tokenize("text").alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str, list_name: str = STANDARD_STOP_LIST) -> DataFrame:
    """review_id, tokens without the words of a stop list, for every review."""
    st = Study(spark, data_dir)
    words = st.stop_words(list_name)
    return st.reviews.select("review_id", remove_words(tokenize("text"), words).alias("tokens"))


def review_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, bigrams (adjacent token pairs) for every review."""
    st = Study(spark, data_dir)
    return st.reviews.select("review_id", bigrams(tokenize("text")).alias("bigrams"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """term, total, doc_freq, term_id (0-based rank in code-point order) of corpus words."""
    st = Study(spark, data_dir)
    stats = term_statistics(explode_vectors(st.vectors_once(1, None), ["review_id"]))
    checkpoint_dir(spark)
    return with_positions(stats.checkpoint(), "term", "term_id").select("term", "total", "doc_freq", "term_id")


def capped_vocabulary(spark: SparkSession, data_dir: str, max_features: int = BIGRAM_CAP,
                      test_size: float = 0.2) -> DataFrame:
    """term, total, doc_freq, rank of the most frequent training word pairs."""
    st = Study(spark, data_dir)
    split = st.split(test_size)
    train = st.vectors_once(2, None).where(~split.is_test())
    stats = term_statistics(explode_vectors(train, ["review_id"]))
    return with_rank(cap_vocabulary(stats, max_features)).select("term", "total", "doc_freq", "rank")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, term, count for every corpus review and distinct word in it."""
    return explode_vectors(Study(spark, data_dir).vectors_once(1, None), ["review_id"])


def labelled_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, term, count, class_id."""
    return explode_vectors(Study(spark, data_dir).vectors_once(1, None), ["review_id", "class_id"]).select(
        "review_id", "term", "count", "class_id")


def distinct_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, term: the distinct words of every corpus review."""
    return vector_terms(Study(spark, data_dir).vectors_once(1, None), ["review_id"])


def _idf(st: Study) -> DataFrame:
    stats = term_statistics(explode_vectors(st.vectors_once(1, None), ["review_id"]))
    return stats.select("term", "doc_freq", idf_column(st.n_corpus).alias("idf"))


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """term, doc_freq, idf over all corpus reviews."""
    return _idf(Study(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, term, weight: unit-length TF-IDF weights of corpus words."""
    st = Study(spark, data_dir)
    pairs = explode_vectors(st.vectors_once(1, None), ["review_id"])
    checkpoint_dir(spark)
    idf = _idf(st).checkpoint()
    return tfidf_pairs(pairs, idf, idf.count()).select("review_id", "term", "weight")


# -- reference SQL (DuckDB, tables as views by name) ---------------------------


REVIEW_TOKENS_SQL = f"SELECT review_id, {tokens_sql()} AS tokens FROM reviews"
REMOVE_STOP_WORDS_SQL = "WITH" + terms_ctes("t", "reviews", 1, STANDARD_STOP_LIST) + """,
agg AS (SELECT review_id, list(tok ORDER BY i) AS tokens FROM t_tok GROUP BY review_id)
SELECT r.review_id, coalesce(a.tokens, []::VARCHAR[]) AS tokens FROM reviews r LEFT JOIN agg a USING (review_id)"""
REVIEW_BIGRAMS_SQL = f"""
SELECT review_id, list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS bigrams
FROM (SELECT review_id, {tokens_sql()} AS toks FROM reviews)"""
_UNIGRAMS = "WITH" + corpus_ctes() + "," + terms_ctes("terms", "docs", 1, None)
VOCABULARY_SQL = _UNIGRAMS + """
SELECT term, total, doc_freq, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS term_id FROM (
  SELECT term, count(*)::BIGINT AS total, count(DISTINCT review_id)::BIGINT AS doc_freq FROM terms GROUP BY term)"""
CAPPED_VOCABULARY_SQL = ("WITH" + corpus_ctes() + ","
                         + terms_ctes("terms", "(SELECT * FROM docs WHERE NOT is_test)", 2, None) + f"""
SELECT term, total, doc_freq, (row_number() OVER (ORDER BY total DESC, term))::BIGINT AS rank FROM (
  SELECT term, count(*)::BIGINT AS total, count(DISTINCT review_id)::BIGINT AS doc_freq FROM terms GROUP BY term
  ORDER BY total DESC, term LIMIT {BIGRAM_CAP})""")
TERM_COUNTS_SQL = _UNIGRAMS + "\nSELECT review_id, term, count(*)::BIGINT AS count FROM terms GROUP BY ALL"
LABELLED_TERM_COUNTS_SQL = _UNIGRAMS + """
SELECT t.review_id, t.term, count(*)::BIGINT AS count, d.class_id FROM terms t JOIN docs d USING (review_id) GROUP BY ALL"""
DISTINCT_REVIEW_TERMS_SQL = _UNIGRAMS + "\nSELECT DISTINCT review_id, term FROM terms"
_IDF = _UNIGRAMS + """,
idf AS (
  SELECT term, count(DISTINCT review_id)::BIGINT AS doc_freq,
         ln((1 + (SELECT count(*) FROM docs)) / (1 + count(DISTINCT review_id))) + 1 AS idf
  FROM terms GROUP BY term)"""
TERM_IDF_SQL = _IDF + "\nSELECT term, doc_freq, idf FROM idf"
TFIDF_WEIGHTS_SQL = _IDF + """,
tf AS (SELECT review_id, term, count(*) AS cnt FROM terms GROUP BY ALL)
SELECT review_id, term, cnt * idf / sqrt(sum(cnt * idf * cnt * idf) OVER (PARTITION BY review_id)) AS weight
FROM tf JOIN idf USING (term)"""
