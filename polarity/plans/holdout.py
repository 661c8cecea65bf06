"""A held-out sentiment classifier for reviews labelled exactly 'pos' or 'neg'.

Single-word TF-IDF Naive Bayes with add-one smoothing and the standard stop
list removed, fitted (vocabulary, idf and weights) on the training rows of
the ordered split only, so nothing about the held-out rows, not even their
words, reaches the model.  Stop words carry little sentiment but dominate
the weight sums; removing them was the more accurate of the single-word and
word-pair, count and TF-IDF variants on every corpus size tried.  Every test
row is labelled, including texts without words, which get the more likely
class by prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.operators.corpus import Split
from polarity.operators.model import train
from polarity.operators.scoring import predict, score_batch, unseen_count
from polarity.plans.study import Study, job

SENTIMENT_LABELS = ("pos", "neg")
BASE_CONFIG = "nb_unigram_nostop_tfidf"


@job
def sentiment_predictions(st: Study, test_size: float = 0.2,
                          base_config: str = BASE_CONFIG) -> DataFrame:
    """review_id, label, predicted_label for every held-out pos/neg review."""
    split = st.split(test_size)
    ids = [c.class_id for c in st.codes.codes if c.label in SENTIMENT_LABELS]
    labels = {c.class_id: c.label for c in st.codes.codes}
    config = st.config(base_config).with_(name="holdout_sentiment", fit_scope="train", test_size=test_size)
    v = st.vectors(config.ngram, config.stop_list).where(F.col("class_id").isin(ids))
    counts = v.agg(F.count("*").alias("n"), F.count_if(split.is_test()).alias("t")).collect()[0]
    sub = Split(counts["n"], counts["t"], split.cut, st.key)
    model = st.hold(train(v, sub, config, st.codes, st.key))
    test = v.where(split.is_test())
    u = unseen_count(model, test.where(F.col("n_terms") > 0))
    scored = predict(score_batch(model, test, u, st.key, carry=["class_id"], keep_empty=True), model.class_ids)
    pairs = []
    for c, lab in labels.items():
        pairs += [F.lit(c).cast("long"), F.lit(lab)]
    label_of = F.create_map(*pairs)
    return scored.select("review_id", label_of[F.col("class_id")].alias("label"),
                         label_of[F.col("predicted")].alias("predicted_label"))


def holdout_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, predicted_label ('pos' or 'neg') for every held-out pos/neg review."""
    return sentiment_predictions(spark, data_dir).select("review_id", "predicted_label")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> float | None:
    p = sentiment_predictions(spark, data_dir)
    row = p.agg(F.count_if(F.col("label") == F.col("predicted_label")).alias("c"), F.count("*").alias("n")).collect()[0]
    return row["c"] / row["n"] if row["n"] else None
