"""The held-out sentiment classifier: coverage, accuracy and no use of test labels."""

import os

import pytest
from pyspark.sql import functions as F

from polarity.operators.corpus import Split
from polarity.plans import classify, corpus, holdout
from polarity.sources.tables import read_table

from conftest import data_root

TABLES = ["reviews", "stop_lists", "run_configs"]


def held_out_sentiment_rows(spark, data_dir):
    """review_id, label of test rows of the ordered split labelled exactly pos or neg."""
    reviews = read_table(spark, data_dir, "reviews").where(F.col("label").isNotNull())
    split = Split.fit(reviews, 0.2)
    return reviews.where(split.is_test() & F.col("label").isin("pos", "neg")).select("review_id", "label")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_held_out_row_gets_pos_or_neg_and_beats_the_unigram_model(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    rows = held_out_sentiment_rows(spark, data_dir)
    got = holdout.holdout_sentiment_classifier(spark, data_dir)
    joined = rows.join(got, "review_id", "full_outer")
    assert joined.where(F.col("label").isNull() | F.col("predicted_label").isNull()).count() == 0
    assert got.count() == got.select("review_id").distinct().count() == rows.count()
    assert got.where(~F.col("predicted_label").isin("pos", "neg")).count() == 0

    n = rows.count()
    ours = joined.where(F.col("label") == F.col("predicted_label")).count()
    # the unigram TF-IDF model on the same rows; rows it leaves unscored count as wrong
    labels = {r.class_id: r.label for r in corpus.encode_labels(spark, data_dir).collect()}
    base = classify.nb_unigram_tfidf(spark, data_dir).collect()
    right = {r.review_id for r in base if r.correct and labels[r.predicted] in ("pos", "neg")}
    theirs = rows.where(F.col("review_id").isin(sorted(right))).count() if right else 0
    assert n > 0
    assert ours / n >= theirs / n - 0.01


def test_predictions_ignore_held_out_labels(spark, small_dir, scratch):
    """Swapping pos and neg on every held-out row leaves every prediction as it was."""
    reviews = read_table(spark, small_dir, "reviews")
    cut = Split.fit(reviews.where(F.col("label").isNotNull()), 0.2).cut
    swapped = F.when(F.col("label") == "pos", "neg").when(F.col("label") == "neg", "pos").otherwise(F.col("label"))
    flipped = reviews.withColumn("label", F.when(F.col("review_id") >= cut, swapped).otherwise(F.col("label")))
    folder = os.path.join(scratch, "flipped")
    flipped.write.parquet(os.path.join(folder, "reviews.parquet"))
    for t in TABLES[1:]:
        read_table(spark, small_dir, t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    before = sorted(tuple(r) for r in holdout.holdout_sentiment_classifier(spark, small_dir).collect())
    after = sorted(tuple(r) for r in holdout.holdout_sentiment_classifier(spark, folder).collect())
    assert before == after
