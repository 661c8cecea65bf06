"""Exact copies against a plain grouping, on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from polarity.llm import exact_copies as copies


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def plain(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(normal(text), []).append(i)
    return sorted((i, min(groups[normal(t)]), len(groups[normal(t)]), hashlib.sha256(normal(t).encode()).digest()) for i, t in rows)


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_perfect_hash(size):
    keys = np.random.default_rng(size).integers(0, 2**63, (size, 4)).astype(np.uint64)
    keys[:, 0] = 5  # all alike in a quarter of their bits
    table = copies.PerfectHash.build(keys)
    assert sorted(table.find(keys)) == list(range(size))
    assert (table.find(keys + np.uint64(1)) < size).all()


@pytest.mark.parametrize("shard, hot", [(200_000, 50_000), (5, 1)])
def test_exact_copies(spark, monkeypatch, shard, hot):
    monkeypatch.setattr(copies, "SHARD", shard)
    monkeypatch.setattr(copies, "HOT_GROUPS", hot)
    rng = random.Random(3)
    texts = [None, "", " ", "\t \x0b", "a b", "a  b", "a\r\nb", "a b ", "a\xa0b", "A b", "é漢", "z" * 200_000, *(f"text {i}" for i in range(30))]
    rows = [(i, rng.choice(texts)) for i in rng.sample(range(-200, 900), 300)] + [(i, "hot  text") for i in range(1000, 1200)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, copies int")
    found = sorted((r.doc_id, r.keep_id, r.copies, bytes(r.digest)) for r in copies.exact_copies(df).collect())
    assert found == plain(rows)
    assert copies.exact_copies(df.limit(0)).count() == 0


def test_rows_without_id(spark):
    df = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (9, "c")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.copies) for r in copies.exact_copies(df).collect())
    assert found == [(0, 0, 1), (0, 3, 3), (3, 3, 3), (3, 3, 3), (9, 9, 1)]


def test_later_documents_against_an_index(spark, scratch):
    schema = "doc_id long, text string, known int"
    history = spark.createDataFrame([(i, f"old {i % 50}", 0) for i in range(120)], schema)
    digests = history.select("doc_id", copies.text_digest().alias("digest"))
    copies.build_index(copies.text_groups(digests), 50).write.parquet(f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    later = spark.createDataFrame([(7, "old  7", 1), (500, "new", 1), (499, "new ", 1), (498, "new", 1), (501, None, 1)], schema)
    left = copies.new_documents(later, index)
    assert left.columns == later.columns and sorted(r.doc_id for r in left.collect()) == [498, 499, 501]
    assert copies.new_documents(later, index.limit(0)).count() == 4
