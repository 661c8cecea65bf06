"""What incoming reviews say, and how far their predicted labels can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.config import STANDARD_CONFIGS
from polarity.functions.days import utc_day
from polarity.functions.sizing import spread
from polarity.functions.text import remove_words, tokenize
from polarity.operators import confidence, trends
from polarity.operators.corpus import true_labels
from polarity.plans.serving import CURRENT_EVENTS_SQL, EVENT_MODEL, frozen_model, score_texts
from polarity.plans.sqlparts import frozen_scores_sql, model_ctes, terms_ctes
from polarity.plans.study import Study
from polarity.session import checkpoint_dir
from polarity.streaming.events import current_versions

TREND_STOP_LIST = "standard"


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, event_id, predicted_label, margin, confidence of every incoming review without a label.

    Reviews that people have labelled show how often predictions with a given
    margin between the two best classes are right; doubtful ones have a low confidence.
    """
    st = Study(spark, data_dir)
    model = frozen_model(spark, data_dir)
    current = current_versions(spread(st.table("review_events"), "review_id").select("event_id", "review_id", "posted_at", "text"))
    scored = score_texts(model, current, "event_id", ["review_id"], st.stop_words(model.config.stop_list) or None)
    margins = scored.select("review_id", "event_id", "predicted_label", confidence.score_margin(model.class_ids).alias("margin"))
    checkpoint_dir(spark)
    judged = margins.join(true_labels(st.table("event_labels")), "event_id", "left").checkpoint()  # read twice
    known = judged.where("label IS NOT NULL").select("margin", (F.col("predicted_label") == F.col("label")).alias("correct"))
    return confidence.with_confidence(judged.where("label IS NULL"), known).select(
        "review_id", "event_id", "predicted_label", "margin", "confidence")


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, predicted_label, rank, term, share, share_before: words that incoming reviews with
    one predicted label use more in a month than they did in all earlier months."""
    st = Study(spark, data_dir)
    model = frozen_model(spark, data_dir)
    current = current_versions(spread(st.table("review_events"), "review_id").select("event_id", "review_id", "posted_at", "text"))
    labels = score_texts(model, current, "event_id", [], st.stop_words(model.config.stop_list) or None).select("event_id", "predicted_label")
    words = F.array_distinct(remove_words(tokenize("text"), st.stop_words(TREND_STOP_LIST)))
    months = current.select("event_id", F.trunc(utc_day(F.col("posted_at")), "month").alias("month"), words.alias("terms"))
    return trends.rising_terms(months.join(labels, "event_id"))


# -- reference SQL (DuckDB, tables as views by name) ---------------------------


RISING_TERMS_SQL = ("WITH" + model_ctes(STANDARD_CONFIGS[EVENT_MODEL]) + CURRENT_EVENTS_SQL
                    + frozen_scores_sql(STANDARD_CONFIGS[EVENT_MODEL], "cur", "event_id") + ","
                    + terms_ctes("words", "(SELECT event_id AS review_id, text FROM cur)", 1, TREND_STOP_LIST) + """,
placed AS (
  SELECT c.event_id, date_trunc('month', e.posted_at AT TIME ZONE 'UTC')::DATE AS month, l.label AS predicted_label
  FROM cur c JOIN (SELECT DISTINCT event_id, posted_at FROM review_events) e USING (event_id)
  JOIN fpred f ON f.review_id = c.event_id JOIN labels l USING (class_id)),
used AS (SELECT DISTINCT p.*, w.term FROM placed p JOIN words w ON w.review_id = p.event_id),
sizes AS (
  SELECT a.month, a.predicted_label, count(DISTINCT a.event_id) AS n,
         (SELECT count(*) FROM placed b WHERE b.predicted_label = a.predicted_label AND b.month < a.month) AS n_before
  FROM placed a GROUP BY ALL),
uses AS (SELECT month, predicted_label, term, count(*) AS k FROM used GROUP BY ALL),
shares AS (
  SELECT u.month, u.predicted_label, u.term, any_value(u.k / s.n) AS share, coalesce(sum(b.k), 0) / any_value(s.n_before) AS share_before
  FROM uses u JOIN sizes s USING (month, predicted_label)
  LEFT JOIN uses b ON b.predicted_label = u.predicted_label AND b.term = u.term AND b.month < u.month
  WHERE s.n_before > 0 GROUP BY ALL)
SELECT month, predicted_label, rank, term, share, share_before FROM (
  SELECT *, row_number() OVER (PARTITION BY month, predicted_label ORDER BY round(share - share_before, 12) DESC, term)::BIGINT AS rank
  FROM shares WHERE round(share - share_before, 12) > 0) WHERE rank <= 10""")
