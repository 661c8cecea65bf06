import math

import pytest
from pyspark.sql import functions as F

from polarity.config import STANDARD_CONFIGS
from polarity.functions import sizing
from polarity.operators.features import explode_vectors, idf_column, tfidf_pairs, term_statistics
from polarity.operators.scoring import likelihoods_long, long_scores
from polarity.plans.study import Study

from golden import EXPECTED, frames


def golden_config(name):
    cfg = STANDARD_CONFIGS[name]
    return cfg.with_(test_size=0.4, stop_list="golden" if cfg.stop_list else None)


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, tables=frames(spark))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_scores_match_hand_computed(study, name):
    v, u, denominators, scores = EXPECTED[name]
    ev = study.evaluate(golden_config(name))
    assert ev.model.vocab_size == v
    if u is not None:
        assert ev.unseen == u
    z = ev.model.totals(ev.unseen)
    assert [round(z[c], 6) for c in (0, 1)] == pytest.approx(list(denominators), abs=1e-6)
    got = {(r.review_id, r.class_id): r.score for r in long_scores(ev.scored, [0, 1]).collect()}
    assert {k[0] for k in got} == set(scores)
    for review, pair in scores.items():
        for c, want in enumerate(pair):
            if math.isinf(want):
                assert got[(review, c)] == want
            else:
                assert got[(review, c)] == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("name", ["nb_unigram_tfidf", "nb_bigram_unsmoothed"])
def test_scores_of_a_vocabulary_too_large_to_broadcast(spark, monkeypatch, name):
    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 12)
    test_scores_match_hand_computed(Study(spark, tables=frames(spark)), name)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_predictions(study, name):
    ev = study.evaluate(golden_config(name))
    pred = {r.review_id: r.predicted for r in ev.outcomes.collect()}
    for review, p in pred.items():
        want = 1 if review == 6 and name != "nb_bigram_unsmoothed" else 0
        assert p == want, (review, p)


def test_termless_review_is_not_scored_and_accuracy_counts_three(study):
    ev = study.evaluate(golden_config("nb_bigram"))
    rep = ev.report()
    assert rep["n_scored"] == 3


def test_capped_vocabulary_and_unseen(study):
    ev = study.evaluate(golden_config("nb_bigram").with_(max_features=3, name="cap3"))
    terms = sorted(r.term for r in ev.model.terms.collect())
    assert terms == ["bad bad", "easy to", "great story"]
    assert ev.unseen == 10
    assert ev.model.totals(ev.unseen) == {0: 16, 1: 16}


def test_tfidf_weights_of_review_2(spark, study):
    v = study.vectors(1, None)
    pairs = explode_vectors(v, ["review_id"])
    stats = term_statistics(pairs)
    idf = stats.select("term", idf_column(10).alias("idf"))
    w = {r.term: r.weight for r in tfidf_pairs(pairs, idf, None).where("review_id = 2").collect()}
    assert w["bad"] == pytest.approx(0.785329, abs=1e-6)
    assert w["was"] == pytest.approx(0.395894, abs=1e-6)
    assert w["lens"] == pytest.approx(0.336546, abs=1e-6)
    assert w["the"] == pytest.approx(0.336546, abs=1e-6)


def test_smoothed_probabilities_sum_to_one(study):
    ev = study.evaluate(golden_config("nb_bigram"))
    m = ev.model
    vocab = m.terms.select("term")
    unseen = ev.batch.select(F.explode("tf.term").alias("term")).join(vocab, "term", "left_anti")
    terms = vocab.unionByName(unseen).distinct()
    sums = likelihoods_long(m, terms, ev.unseen).groupBy("class_id").agg(F.sum("probability").alias("p")).collect()
    for r in sums:
        assert r.p == pytest.approx(1.0, abs=1e-12)
