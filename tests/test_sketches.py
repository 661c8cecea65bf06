"""Sketch estimates checked against brute-force counts in plain Python."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from polarity.plans import approx

from conftest import data_root

WORD = regex.compile(r"[\p{L}\p{N}_]{2,}")


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def brute_force_classes(data_dir):
    """class_id -> list of token lists, labels numbered by first appearance."""
    t = pq.read_table(os.path.join(data_dir, "reviews.parquet"), columns=["review_id", "label", "text"])
    rows = sorted(zip(*[t.column(c).to_pylist() for c in ("review_id", "label", "text")]))
    ids, docs = {}, defaultdict(list)
    for _, label, text in rows:
        if label is None:
            continue
        cid = ids.setdefault(label, len(ids))
        docs[cid].append(WORD.findall((text or "").lower()))
    return docs


def test_distinct_term_estimates_within_two_percent(spark, mid_dir):
    docs = brute_force_classes(mid_dir)
    got = {r.class_id: (r.unigrams, r.bigrams) for r in approx.approx_vocabulary_size(spark, mid_dir).collect()}
    assert set(got) == set(docs)
    for cid, toks in docs.items():
        uni = {w for d in toks for w in d}
        bi = {f"{a} {b}" for d in toks for a, b in zip(d, d[1:])}
        assert abs(got[cid][0] - len(uni)) <= 0.02 * len(uni)
        assert abs(got[cid][1] - len(bi)) <= 0.02 * len(bi)


def test_length_quantiles_within_rank_tolerance(spark, mid_dir):
    docs = brute_force_classes(mid_dir)
    got = approx.approx_length_quantiles(spark, mid_dir).collect()
    assert {(r.class_id, r.q) for r in got} == {(c, q) for c in docs for q in approx.LENGTH_QUANTILES}
    for r in got:
        lengths = sorted(len(d) for d in docs[r.class_id])
        n = len(lengths)
        ranks = [i + 1 for i, x in enumerate(lengths) if x == r.tokens]
        assert ranks, f"{r.tokens} is not a length of class {r.class_id}"
        # the exact quantile is the length at rank ceil(q * n); ranks are whole
        # numbers, so for a class of a few reviews no rank lies near q * n itself
        exact = max(1, math.ceil(r.q * n - 1e-9))
        assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9
