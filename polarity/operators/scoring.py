"""Scoring a batch of reviews, choosing classes, and evaluating outcomes.

With Laplace smoothing the probability of term w in class c is
P(w,c) = (S(c,w) + 1) / Z(c) with Z(c) = S(c) + V + U, where U counts the
batch's distinct terms outside the vocabulary.  A review's score sums
ln P(w,c) over its distinct terms, which rearranges to

    ln prior(c) - m * ln Z(c) + sum over matched terms of ln(1 + S(c,w))

with m the review's distinct term count.  Only terms found in the model
take part in the join, and each joined row carries every class at once.
Without smoothing, a term outside the vocabulary adds nothing and a term
with S(c,w) = 0 sends the class to minus infinity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from polarity.functions.sizing import broadcast_if_bounded
from polarity.operators.features import join_terms, vector_terms
from polarity.operators.corpus import Split
from polarity.operators.model import NBModel, s_col

NEG_INF = float("-inf")


def score_col(class_id: int) -> str:
    return f"score{class_id}"


def test_batch(vectors: DataFrame, split: Split) -> DataFrame:
    """Test rows of the split that have at least one term."""
    return vectors.where(split.is_test() & (F.col("n_terms") > 0))


def _model_side(model: NBModel) -> DataFrame:
    """The model's terms with every class weight, broadcast when the (exactly
    counted) vocabulary is small enough to ship to every task."""
    t = model.terms.select("term", *[s_col(c) for c in model.class_ids]).withColumn("_hit", F.lit(True))
    return broadcast_if_bounded(t, model.vocab_size, len(model.class_ids))


def unseen_terms(model: NBModel, batch: DataFrame) -> DataFrame:
    """Distinct batch terms that are not in the model vocabulary: term."""
    terms = vector_terms(batch, []).distinct()
    vocab = broadcast_if_bounded(model.terms.select("term"), model.vocab_size)
    return terms.join(vocab, "term", "left_anti")


def unseen_count(model: NBModel, batch: DataFrame, batch_in_fit: bool = False) -> int:
    """U.  Zero without a query when the batch rows were among the rows the
    uncapped vocabulary was fitted on, since their terms are then all in it."""
    if batch_in_fit and model.config.max_features is None:
        return 0
    return unseen_terms(model, batch).count()


def score_batch(model: NBModel, batch: DataFrame, unseen: int, key: str = "review_id",
                carry: list[str] | None = None, keep_empty: bool = False) -> DataFrame:
    """key, carry columns, m, and score<c> for every training class (wide).

    Scores are doubles; minus infinity is -Infinity.  With ``keep_empty``
    reviews without terms are scored too, by their class prior alone.
    """
    carry = carry or []
    cids = model.class_ids
    priors = {c.class_id: c.log_prior for c in model.classes}
    pairs = vector_terms(batch, [key, *carry, "m"], keep_empty)
    terms = model.terms.select("term", "doc_freq", *map(s_col, cids), F.lit(True).alias("_hit"))
    joined = join_terms(pairs, terms, model.vocab_size, key, "left")
    firsts = [F.first(c).alias(c) for c in carry + ["m"]]
    z = model.totals(unseen)
    if model.config.smoothed:
        agg = joined.groupBy(key).agg(
            *firsts, *[F.sum(F.log1p(F.col(s_col(c)))).alias(f"_l{c}") for c in cids])
        scores = [(F.lit(priors[c]) - F.col("m") * F.lit(math.log(z[c]) if z[c] > 0 else NEG_INF)
                   + F.coalesce(F.col(f"_l{c}"), F.lit(0.0))).alias(score_col(c)) for c in cids]
    else:
        hit = F.col("_hit").isNotNull()
        agg = joined.groupBy(key).agg(
            *firsts, F.count(F.when(hit, 1)).alias("_k"),
            *[F.count(F.when(hit & (F.col(s_col(c)) <= 0), 1)).alias(f"_z{c}") for c in cids],
            *[F.sum(F.when(hit & (F.col(s_col(c)) > 0), F.log(F.col(s_col(c))))).alias(f"_l{c}")
              for c in cids])
        scores = []
        for c in cids:
            log_total = math.log(z[c]) if z[c] > 0 else 0.0
            finite = (F.lit(priors[c]) + F.coalesce(F.col(f"_l{c}"), F.lit(0.0))
                      - F.col("_k") * F.lit(log_total))
            scores.append(F.when(F.col(f"_z{c}") > 0, F.lit(NEG_INF)).otherwise(finite).alias(score_col(c)))
    return agg.select(key, *carry, "m", *scores)


def argmax_column(class_ids: list[int], digits: int = 9):
    """The class with the highest score (rounded to ``digits``), ties to the smallest id.

    Minus infinity ranks lowest, so a tie of all minus infinity also goes
    to the smallest id.
    """
    if len(class_ids) == 1:
        return F.lit(class_ids[0]).cast("long")
    cands = [F.struct(F.round(F.col(score_col(c)), digits).alias("s"),
                      F.lit(-c).cast("long").alias("neg_id")) for c in class_ids]
    return (-F.greatest(*cands)["neg_id"]).cast("long")


def predict(scored: DataFrame, class_ids: list[int], key: str = "review_id") -> DataFrame:
    return scored.withColumn("predicted", argmax_column(class_ids))


def long_scores(scored: DataFrame, class_ids: list[int], key: str = "review_id") -> DataFrame:
    """key, class_id, score: one row per scored review and class."""
    cols = [F.struct(F.lit(c).cast("long").alias("class_id"), F.col(score_col(c)).alias("score"))
            for c in class_ids]
    return scored.select(key, F.explode(F.array(*cols)).alias("_e")).select(key, "_e.class_id", "_e.score")


def outcomes(predicted: DataFrame, key: str = "review_id") -> DataFrame:
    """key, class_id (true), predicted, correct."""
    return predicted.select(key, F.col("class_id").cast("long"), "predicted",
                            F.coalesce(F.col("class_id") == F.col("predicted"), F.lit(False)).alias("correct"))


def accuracy(outcome: DataFrame) -> DataFrame:
    """One row: n_correct, n_scored, accuracy (null when nothing was scored)."""
    return outcome.agg(F.count_if("correct").cast("long").alias("n_correct"),
                       F.count("*").cast("long").alias("n_scored")).select(
        "n_correct", "n_scored",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_scored").cast("double")).alias("accuracy"))


def likelihoods_wide(model: NBModel, terms: DataFrame, unseen: int) -> DataFrame:
    """term, p<c> for each training class: P(w,c) = (S(c,w) + 1) / Z(c) for the given terms."""
    z = model.totals(unseen)
    j = terms.join(_model_side(model), "term", "left")
    return j.select("term", *[((F.coalesce(F.col(s_col(c)), F.lit(0.0)) + 1.0) / F.lit(z[c])).alias(f"p{c}")
                              for c in model.class_ids])


def likelihoods_long(model: NBModel, terms: DataFrame, unseen: int) -> DataFrame:
    """class_id, term, probability for every training class and the given terms."""
    wide = likelihoods_wide(model, terms, unseen)
    cols = [F.struct(F.lit(c).cast("long").alias("class_id"), F.col(f"p{c}").alias("probability"))
            for c in model.class_ids]
    return wide.select("term", F.explode(F.array(*cols)).alias("_e")).select("_e.class_id", "term", "_e.probability")
