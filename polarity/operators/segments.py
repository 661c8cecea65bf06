"""Naive Bayes models trained separately for every segment of the corpus.

A segment is the value of one column (the product category).  Every
segment gets its own single-word count model with add-one smoothing: its
vocabulary is the set of terms of the segment's reviews, its priors and
term weights come from the segment's training rows only.  All segments are
trained in one aggregation keyed by (segment, term) and scored in one join
on the same key, so the work is spread by segment and term together and a
large segment is split over many tasks like any common term.  A null
segment is a segment of its own.

For a test review r of segment g and a class c seen in g's training rows,

    score(r, c) = ln(n(g,c) / n(g)) - m(r) * ln(S(g,c) + V(g)) + sum over terms of ln(1 + S(g,c,w))

with n the training review counts, S the summed counts, V(g) the size of
g's vocabulary and m(r) the review's distinct term count.  A review whose
segment has no training rows gets no prediction.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from polarity.operators.corpus import Split
from polarity.operators.features import explode_vectors, vector_terms
from polarity.operators.model import s_col
from polarity.operators.scoring import NEG_INF, argmax_column, score_col


def _same_segment(left: DataFrame, right: DataFrame, segment: str):
    return left[segment].eqNullSafe(right[segment])


def train_by_segment(vectors: DataFrame, split: Split, class_ids: list[int],
                     segment: str = "category") -> tuple[DataFrame, DataFrame]:
    """(terms, stats) of the per-segment models.

    ``vectors`` are term vectors with ``segment``, ``class_id`` and ``tf``.
    terms: segment, term, s<c> (summed training counts, 0 when absent), one
    row per term of any review of the segment.  stats: segment, v
    (vocabulary size), n_train, and per class n<c> (training reviews) and
    S<c> (summed weights).
    """
    v = vectors.withColumn("_test", split.is_test())
    pairs = explode_vectors(v, [segment, "class_id", "_test"])
    sums = [F.coalesce(F.sum(F.when(~F.col("_test") & (F.col("class_id") == c), F.col("count"))), F.lit(0))
             .cast("double").alias(s_col(c)) for c in class_ids]
    terms = pairs.groupBy(segment, "term").agg(*sums).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = terms.groupBy(segment).agg(F.count("*").cast("long").alias("v"),
                                       *[F.sum(s_col(c)).alias(f"S{c}") for c in class_ids])
    docs = v.where(~F.col("_test")).groupBy(segment).agg(
        F.count("*").cast("long").alias("n_train"),
        *[F.count_if(F.col("class_id") == c).cast("long").alias(f"n{c}") for c in class_ids])
    stats = (vocab.join(docs, _same_segment(vocab, docs, segment), "left")
                  .select(vocab[segment], "v", F.coalesce("n_train", F.lit(0)).alias("n_train"),
                          *[F.coalesce(f"n{c}", F.lit(0)).alias(f"n{c}") for c in class_ids],
                          *[f"S{c}" for c in class_ids]))
    return terms, stats


def score_by_segment(terms: DataFrame, stats: DataFrame, batch: DataFrame, class_ids: list[int],
                     segment: str = "category", key: str = "review_id") -> DataFrame:
    """key, segment, class_id, predicted for every review of ``batch`` (rows with terms).

    ``predicted`` is null when the review's segment has no training rows.
    """
    pairs = vector_terms(batch, [key, segment, "class_id", "m"])
    j = pairs.join(terms, _same_segment(pairs, terms, segment) & (pairs["term"] == terms["term"]), "left")
    # segment, class and m are fixed per review; grouping by them (rather than
    # taking their first values) keeps the aggregation hash-based for a string segment.
    agg = j.groupBy(pairs[key], pairs[segment], pairs["class_id"], pairs["m"]).agg(
        *[F.sum(F.log1p(terms[s_col(c)])).alias(f"_l{c}") for c in class_ids])
    scored = agg.join(stats, _same_segment(agg, stats, segment), "left")
    scores = []
    for c in class_ids:
        seen = F.col(f"n{c}") > 0
        value = (F.log(F.col(f"n{c}") / F.col("n_train"))
                 - F.col("m") * F.log(F.col(f"S{c}") + F.col("v"))
                 + F.coalesce(F.col(f"_l{c}"), F.lit(0.0)))
        scores.append(F.when(seen, value).otherwise(F.lit(NEG_INF)).alias(score_col(c)))
    wide = scored.select(agg[key], agg[segment], "class_id", "n_train", *scores)
    predicted = F.when(F.col("n_train") > 0, argmax_column(class_ids))
    return wide.select(key, segment, "class_id", predicted.alias("predicted"))
