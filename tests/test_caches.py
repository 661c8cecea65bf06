"""Jobs write what they promise and leave nothing in memory."""

import logging

import pytest

from polarity.plans import classify, text


def test_evaluation_is_written_and_reported(spark, small_dir, scratch, caplog):
    with caplog.at_level(logging.INFO, "polarity.plans.classify"):
        rows = classify.evaluate_config(spark, small_dir, "nb_unigram", f"{scratch}/outcomes").collect()
    assert sorted(rows) == sorted(spark.read.parquet(f"{scratch}/outcomes").collect())
    assert f"nb_unigram: {sum(r.correct for r in rows)} of {len(rows)} reviews right" in caplog.text
