"""Corpus jobs: label numbering, the ordered split, previews, scorable test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.operators.corpus import number_labels, ordered_split as split_rows, preview
from polarity.plans.study import Study
from polarity.plans.sqlparts import corpus_ctes, terms_ctes


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, class_id, n_docs, first_review_id."""
    return number_labels(Study(spark, data_dir).corpus)


def ordered_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """review_id, position, split for every corpus row."""
    return split_rows(Study(spark, data_dir).corpus, test_size)


def preview_reviews(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n reviews in review_id order, labelled or not, as stored."""
    return preview(Study(spark, data_dir).reviews, n)


def drop_termless(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """review_id, n_terms of test reviews with at least one word pair."""
    st = Study(spark, data_dir)
    split = st.split(test_size)
    v = st.vectors_once(2, None)
    return v.where(split.is_test() & (F.col("n_terms") > 0)).select("review_id", "n_terms")


# -- reference SQL (DuckDB, tables as views by name) ---------------------------


ENCODE_LABELS_SQL = "WITH" + corpus_ctes() + "\nSELECT label, class_id, n_docs, first_review_id FROM labels"
ORDERED_SPLIT_SQL = "WITH" + corpus_ctes() + """
SELECT review_id, pos AS position, CASE WHEN is_test THEN 'test' ELSE 'train' END AS split FROM docs"""
PREVIEW_REVIEWS_SQL = "SELECT review_id, category, label, source_id, text FROM reviews ORDER BY review_id LIMIT 5"
DROP_TERMLESS_SQL = ("WITH" + corpus_ctes() + ","
                     + terms_ctes("terms", "(SELECT * FROM docs WHERE is_test)", 2, None) + """
SELECT review_id, count(*)::BIGINT AS n_terms FROM terms GROUP BY review_id""")
