"""Classifier jobs: evaluate configurations on the held-out tail of the corpus,
and expose each step (priors, weights, totals, likelihoods, scores,
predictions, outcomes) as a table of its own.

Every job takes a SparkSession and the folder holding the review tables.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.operators.scoring import accuracy as accuracy_of
from polarity.operators.scoring import likelihoods_long, long_scores, score_col, unseen_terms as unseen_of
from polarity.operators.features import vector_terms
from polarity.operators.model import class_priors as priors_of, s_col
from polarity.plans.study import Study, job
from polarity.config import STANDARD_CONFIGS, NBConfig
from polarity.plans.sqlparts import nb_outcomes_sql, nb_sql
from polarity.session import checkpoint_dir

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ["review_id", "class_id", "predicted", "correct"]

# The configuration evaluate_config runs when no name is given: the one
# run_configs row that differs from every standard configuration in both
# its vocabulary cap and its held-out share.
DEFAULT_EVAL_CONFIG = "nb_bigram_small_cap"


def evaluate_config(spark: SparkSession, data_dir: str, config_name: str = DEFAULT_EVAL_CONFIG,
                    output_dir: str | None = None) -> DataFrame:
    """review_id, class_id, predicted, correct for every scored test review of a
    named configuration (a run_configs row).

    The rows are written to ``output_dir``, which must not exist yet, or to a new
    folder below the checkpoint folder, and the accuracy is logged.
    """
    folder = output_dir or os.path.join(checkpoint_dir(spark), "outcomes", f"{config_name}-{uuid.uuid4().hex}")
    st = Study(spark, data_dir)
    try:
        st.evaluate(config_name).outcomes.select(*OUTCOME_COLUMNS).write.parquet(folder)
    finally:
        st.release()
    outcomes = spark.read.parquet(folder)
    report = accuracy_of(outcomes).first()
    log.info("%s: %d of %d reviews right, accuracy %s, outcomes in %s", config_name, *report, folder)
    return outcomes


def nb_unigram(spark, data_dir):
    """Laplace-smoothed single-word count model."""
    return evaluate_config(spark, data_dir, "nb_unigram")


def nb_unigram_unsmoothed(spark, data_dir):
    """Single-word count model without smoothing."""
    return evaluate_config(spark, data_dir, "nb_unigram_unsmoothed")


def nb_bigram_unsmoothed(spark, data_dir):
    """Word-pair count model without smoothing, capped training vocabulary."""
    return evaluate_config(spark, data_dir, "nb_bigram_unsmoothed")


def nb_unigram_tfidf(spark, data_dir):
    """Laplace-smoothed single-word TF-IDF model."""
    return evaluate_config(spark, data_dir, "nb_unigram_tfidf")


def nb_unigram_nostop(spark, data_dir):
    """Single-word count model with the standard stop list removed."""
    return evaluate_config(spark, data_dir, "nb_unigram_nostop")


def nb_unigram_nostop_tfidf(spark, data_dir):
    """Single-word TF-IDF model with the standard stop list removed."""
    return evaluate_config(spark, data_dir, "nb_unigram_nostop_tfidf")


def nb_bigram(spark, data_dir):
    """Word-pair count model, capped training vocabulary."""
    return evaluate_config(spark, data_dir, "nb_bigram")


def nb_bigram_tfidf(spark, data_dir):
    """Word-pair TF-IDF model, capped training vocabulary."""
    return evaluate_config(spark, data_dir, "nb_bigram_tfidf")


def nb_bigram_nostop(spark, data_dir):
    """Word-pair count model over stop-word-free text."""
    return evaluate_config(spark, data_dir, "nb_bigram_nostop")


def nb_bigram_nostop_tfidf(spark, data_dir):
    """Word-pair TF-IDF model over stop-word-free text."""
    return evaluate_config(spark, data_dir, "nb_bigram_nostop_tfidf")


# -- the steps of the smoothed single-word count model --------------------------

def class_priors(spark, data_dir):
    """class_id, n_docs, log_prior of every training class."""
    st = Study(spark, data_dir)
    classes = priors_of(st.docs, st.split(st.config("nb_unigram").test_size), st.codes)
    return spark.createDataFrame([(c.class_id, c.n_docs, c.log_prior) for c in classes],
                                 "class_id long, n_docs long, log_prior double")


@job
def train_unsmoothed(st: Study) -> DataFrame:
    """class_id, term, weight = S(c,w) > 0 of the unsmoothed single-word model."""
    return st.evaluate("nb_unigram_unsmoothed").model.unsmoothed_weights()


@job
def train_laplace(st: Study) -> DataFrame:
    """class_id, term, weight = S(c,w) + 1 for every training class and vocabulary term."""
    return st.evaluate("nb_unigram").model.laplace_weights()


@job
def class_totals(st: Study) -> DataFrame:
    """class_id, raw_total = S(c), total = S(c) + V."""
    m = st.evaluate("nb_unigram").model
    return st.spark.createDataFrame(
        [(c, float(m.sums[c]), float(m.sums[c] + m.vocab_size)) for c in m.class_ids],
        "class_id long, raw_total double, total double")


@job
def term_likelihoods(st: Study) -> DataFrame:
    """class_id, term, probability of every distinct test-batch term in every class."""
    ev = st.evaluate("nb_unigram")
    terms = vector_terms(ev.batch, []).distinct()
    return likelihoods_long(ev.model, terms, ev.unseen)


@job
def unseen_terms(st: Study) -> DataFrame:
    """term: distinct test-batch word pairs outside the capped training vocabulary."""
    ev = st.evaluate("nb_bigram")
    return unseen_of(ev.model, ev.batch)


@job
def extend_model(st: Study) -> DataFrame:
    """class_id, term, weight, total of the word-pair model extended with the batch's unseen terms."""
    ev = st.evaluate("nb_bigram")
    m = ev.model
    z = m.totals(ev.unseen)
    unseen = unseen_of(m, ev.batch)
    cols = []
    for c in m.class_ids:
        cols.append(F.struct(F.lit(c).cast("long").alias("class_id"),
                             (F.col(s_col(c)) + 1.0).alias("weight"), F.lit(float(z[c])).alias("total")))
    known = m.terms.select("term", F.explode(F.array(*cols)).alias("_e"))
    extra = unseen.select("term", F.explode(F.array(*[
        F.struct(F.lit(c).cast("long").alias("class_id"), F.lit(1.0).alias("weight"),
                 F.lit(float(z[c])).alias("total")) for c in m.class_ids])).alias("_e"))
    return known.unionByName(extra).select("_e.class_id", "term", "_e.weight", "_e.total")


@job
def score_laplace(st: Study) -> DataFrame:
    """review_id, class_id, score for every batch review and training class."""
    ev = st.evaluate("nb_unigram")
    return long_scores(ev.scored, ev.model.class_ids)


@job
def score_unsmoothed(st: Study) -> DataFrame:
    """review_id, class_id, minus_infinity, score (null when minus infinity)."""
    ev = st.evaluate("nb_unigram_unsmoothed")
    s = long_scores(ev.scored, ev.model.class_ids)
    inf = F.col("score") == F.lit(float("-inf"))
    return s.select("review_id", "class_id", inf.alias("minus_infinity"),
                    F.when(inf, F.lit(None).cast("double")).otherwise(F.col("score")).alias("score"))


@job
def predict_classes(st: Study) -> DataFrame:
    """review_id, predicted."""
    return st.evaluate("nb_unigram").scored.select("review_id", "predicted")


@job
def review_outcomes(st: Study) -> DataFrame:
    """review_id, class_id, predicted, correct of the smoothed single-word count model."""
    return st.evaluate("nb_unigram").outcomes.select(*OUTCOME_COLUMNS)


@job
def accuracy(st: Study) -> DataFrame:
    """n_correct, n_scored, accuracy of the smoothed single-word count model."""
    return accuracy_of(st.evaluate("nb_unigram").outcomes)


@job
def filter_outcome(st: Study, class_id: int = 1, correct: bool = False) -> DataFrame:
    """review_id, class_id, predicted, text of batch reviews of one true class
    predicted rightly or wrongly (single-word TF-IDF model)."""
    o = st.evaluate("nb_unigram_tfidf").outcomes
    picked = o.where((F.col("class_id") == class_id) & (F.col("correct") == F.lit(correct)))
    return picked.join(st.corpus.select("review_id", "text"), "review_id").select(
        "review_id", "class_id", "predicted", "text")


# -- reference SQL (DuckDB, tables as views by name) ---------------------------


_M = STANDARD_CONFIGS
# The run_configs row evaluate_config runs by default, as the SQL needs it spelled out.
SMALL_CAP_CONFIG = NBConfig("nb_bigram_small_cap", 2, "tfidf", None, "laplace", "train", 5000, 0.25)

NB_UNIGRAM_SQL = nb_outcomes_sql(_M["nb_unigram"])
NB_UNIGRAM_UNSMOOTHED_SQL = nb_outcomes_sql(_M["nb_unigram_unsmoothed"])
NB_BIGRAM_UNSMOOTHED_SQL = nb_outcomes_sql(_M["nb_bigram_unsmoothed"])
NB_UNIGRAM_TFIDF_SQL = nb_outcomes_sql(_M["nb_unigram_tfidf"])
NB_UNIGRAM_NOSTOP_SQL = nb_outcomes_sql(_M["nb_unigram_nostop"])
NB_UNIGRAM_NOSTOP_TFIDF_SQL = nb_outcomes_sql(_M["nb_unigram_nostop_tfidf"])
NB_BIGRAM_SQL = nb_outcomes_sql(_M["nb_bigram"])
NB_BIGRAM_TFIDF_SQL = nb_outcomes_sql(_M["nb_bigram_tfidf"])
NB_BIGRAM_NOSTOP_SQL = nb_outcomes_sql(_M["nb_bigram_nostop"])
NB_BIGRAM_NOSTOP_TFIDF_SQL = nb_outcomes_sql(_M["nb_bigram_nostop_tfidf"])
EVALUATE_CONFIG_SQL = nb_outcomes_sql(SMALL_CAP_CONFIG)

CLASS_PRIORS_SQL = nb_sql(_M["nb_unigram"], "SELECT class_id, n_docs, lp AS log_prior FROM classes")
TRAIN_UNSMOOTHED_SQL = nb_sql(_M["nb_unigram_unsmoothed"],
                              "SELECT class_id, term, s AS weight FROM S WHERE s > 0")
TRAIN_LAPLACE_SQL = nb_sql(_M["nb_unigram"], """
SELECT c.class_id, v.term, coalesce(S.s, 0) + 1 AS weight
FROM classes c CROSS JOIN vocab v LEFT JOIN S ON S.class_id = c.class_id AND S.term = v.term""")
CLASS_TOTALS_SQL = nb_sql(_M["nb_unigram"], "SELECT class_id, sc AS raw_total, sc + v AS total FROM Sc, V")
TERM_LIKELIHOODS_SQL = nb_sql(_M["nb_unigram"], """
SELECT c.class_id, t.term, (coalesce(S.s, 0) + 1) / (Sc.sc + V.v + U.u) AS probability
FROM (SELECT DISTINCT term FROM bt) t CROSS JOIN classes c JOIN Sc ON Sc.class_id = c.class_id
CROSS JOIN V CROSS JOIN U LEFT JOIN S ON S.class_id = c.class_id AND S.term = t.term""")
UNSEEN_TERMS_SQL = nb_sql(_M["nb_bigram"], "SELECT DISTINCT term FROM bt WHERE term NOT IN (SELECT term FROM vocab)")
EXTEND_MODEL_SQL = nb_sql(_M["nb_bigram"], """
SELECT c.class_id, t.term, coalesce(S.s, 0) + 1 AS weight, Sc.sc + V.v + U.u AS total
FROM (SELECT term FROM vocab UNION SELECT term FROM bt) t CROSS JOIN classes c
JOIN Sc ON Sc.class_id = c.class_id CROSS JOIN V CROSS JOIN U
LEFT JOIN S ON S.class_id = c.class_id AND S.term = t.term""")
SCORE_LAPLACE_SQL = nb_sql(_M["nb_unigram"], "SELECT review_id, class_id, score FROM scores")
SCORE_UNSMOOTHED_SQL = nb_sql(_M["nb_unigram_unsmoothed"], """
SELECT review_id, class_id, score = '-inf'::DOUBLE AS minus_infinity,
       CASE WHEN score = '-inf'::DOUBLE THEN NULL ELSE score END AS score FROM scores""")
PREDICT_CLASSES_SQL = nb_sql(_M["nb_unigram"], "SELECT review_id, class_id AS predicted FROM pred")
REVIEW_OUTCOMES_SQL = nb_outcomes_sql(_M["nb_unigram"])
ACCURACY_SQL = nb_sql(_M["nb_unigram"], """
SELECT count_if(true_class = class_id)::BIGINT AS n_correct, count(*)::BIGINT AS n_scored,
       CASE WHEN count(*) > 0 THEN count_if(true_class = class_id)::DOUBLE / count(*) END AS accuracy
FROM pred""")
FILTER_OUTCOME_SQL = nb_sql(_M["nb_unigram_tfidf"], """
SELECT p.review_id, p.true_class AS class_id, p.class_id AS predicted, d.text
FROM pred p JOIN docs d USING (review_id) WHERE p.true_class = 1 AND p.class_id <> 1""")
