"""Confidence of predictions and rising terms, on made-up rows."""

import datetime
import random

import pytest

from polarity.operators.confidence import score_margin, with_confidence
from polarity.operators.trends import rising_terms

MARGIN = "margin double, correct boolean"


def closest_steps(known):
    """The best non-decreasing fit by its definition: the largest of the smallest averages."""
    margins = sorted({m for m, _ in known})
    mean = lambda a, b: (lambda r: sum(r) / len(r))([c for m, c in known if a <= m <= b])
    return {m: max(min(mean(a, b) for b in margins if b >= m) for a in margins if a <= m) for m in margins}


@pytest.mark.parametrize("seed, n", [(1, 60), (2, 60), (3, 1), (4, 2)])
def test_confidence_is_the_closest_rising_function(spark, seed, n):
    rng = random.Random(seed)
    known = [(m, rng.random() < 0.4 + m / 20) for m in (rng.randrange(12) / 2 for _ in range(n))]
    steps = closest_steps(known)
    asked = [(i / 4,) for i in range(-2, 30)]
    found = with_confidence(spark.createDataFrame(asked, "margin double"), spark.createDataFrame(known, MARGIN)).collect()
    assert len(found) == len(asked)
    for r in found:
        assert r.confidence == pytest.approx(steps[max((m for m in steps if m <= r.margin), default=min(steps))])


def test_confidence_without_known_reviews(spark):
    rows = with_confidence(spark.createDataFrame([(1.0,)], "margin double"), spark.createDataFrame([], MARGIN)).collect()
    assert [r.confidence for r in rows] == [None]


def test_margin_between_the_two_best_classes(spark):
    df = spark.createDataFrame([(-5.0, -1.25, -3.0)], "score0 double, score1 double, score2 double")
    assert df.select(score_margin([0, 1, 2]), score_margin([0])).first()[:] == (1.75, 0.0)


def test_terms_that_rise(spark):
    month = lambda m: datetime.date(2026, m, 1)
    rows = [(month(1), "neg", ["a", "b"]), (month(1), "neg", ["a"]), (month(3), "neg", ["b", "c", "d"]), (month(3), "neg", []),
            (month(4), "neg", ["b", "d"]), (month(3), "pos", ["z"])]
    found = rising_terms(spark.createDataFrame(rows, "month date, predicted_label string, terms array<string>"), k=2).collect()
    assert sorted((r.month.month, r.rank, r.term, r.share, r.share_before) for r in found) == [
        (3, 1, "c", 0.5, 0.0), (3, 2, "d", 0.5, 0.0), (4, 1, "d", 1.0, 0.25), (4, 2, "b", 1.0, 0.5)]
    assert {r.predicted_label for r in found} == {"neg"}
