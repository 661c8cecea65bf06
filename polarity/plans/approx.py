"""Corpus-scale statistics computed with sketches or bounded candidate lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.operators.approx import distinct_terms_per_class, length_quantiles, top_terms_per_class
from polarity.plans.study import Study
from polarity.plans.sqlparts import corpus_ctes, terms_ctes

LENGTH_QUANTILES = (0.5, 0.9, 0.99)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """class_id, unigrams, bigrams: estimated distinct words and word pairs per class."""
    st = Study(spark, data_dir)
    classes = st.codes.to_df(spark).select("class_id")
    uni = distinct_terms_per_class(st.vectors_once(1, None), "unigrams")
    bi = distinct_terms_per_class(st.vectors_once(2, None), "bigrams")
    return (classes.join(uni, "class_id", "left").join(bi, "class_id", "left")
                   .select("class_id", F.coalesce("unigrams", F.lit(0)).cast("long").alias("unigrams"),
                           F.coalesce("bigrams", F.lit(0)).cast("long").alias("bigrams")))


def approx_top_bigrams(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """class_id, term, estimate: the k most frequent word pairs of each class."""
    return top_terms_per_class(Study(spark, data_dir).vectors_once(2, None), k)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """class_id, q, tokens: review length quantiles per class."""
    return length_quantiles(Study(spark, data_dir).vectors_once(1, None), list(LENGTH_QUANTILES))


# -- reference SQL (DuckDB, tables as views by name) ---------------------------


# The word-pair counts are exact, so the ranking can be stated in SQL.
APPROX_TOP_BIGRAMS_SQL = "WITH" + corpus_ctes() + "," + terms_ctes("terms", "docs", 2, None) + """,
n AS (SELECT d.class_id, t.term, count(*)::BIGINT AS estimate FROM terms t JOIN docs d USING (review_id) GROUP BY ALL)
SELECT class_id, term, estimate FROM (
  SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY estimate DESC, term) AS r FROM n) WHERE r <= 20"""
