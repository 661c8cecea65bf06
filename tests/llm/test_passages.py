"""Suffix arrays and repeated passages against plain searches, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from polarity.llm import repeated_passages as passages, suffixes


def random_bytes(rng):
    data = bytes(rng.choices(range(1, rng.choice([2, 3, 6, 250])), k=rng.randint(0, 300))) if rng.random() < 0.9 else b"\x01" * 200
    return data + data[:rng.randint(0, 80)] + b"\x00"


def test_suffix_arrays():
    rng = random.Random(1)
    for _ in range(400):
        data = random_bytes(rng)
        text = np.frombuffer(data, np.uint8)
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        grams = Counter(data[i:i + 5] for i in range(len(data) - 4))
        found = suffixes.repeated_starts(text, 5)
        assert found[:max(0, len(data) - 4)].tolist() == [grams[data[i:i + 5]] > 1 for i in range(len(data) - 4)]


def plain(texts):
    counts = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    left = {}
    for doc_id, t in texts.items():
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if counts[t[i:i + 400]] > 1:
                covered[i:i + 400] = True
        left[doc_id] = (passages.runs(covered), bytes(np.frombuffer(t, np.uint8)[~covered]))
    return left


@pytest.mark.parametrize("most, most_bytes", [(1000, 4 << 20), (2, 4 << 20), (1000, 1200)])
def test_repeated_passages(spark, monkeypatch, most, most_bytes):
    monkeypatch.setattr(passages, "MOST_STRETCHES", most)
    monkeypatch.setattr(passages, "MOST_BYTES", most_bytes)
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("ab é漢c ", k=n))
    shared = [text(n) for n in (250, 399, 400, 401, 900, 2500)]
    rows = [(i, text(rng.randint(0, 600)) + rng.choice(shared)[rng.randint(0, 40):] + text(rng.randint(0, 300)), "x") for i in range(60)]
    rows += [(100, None, ""), (101, "", ""), (102, "a" * 1500, ""), (103, rows[0][1], ""), (104, shared[5] * 2, ""), (105, "q" * 400, ""),
             (106, "ab" * 700, ""), (107, "r" * 401, ""),
             *((110 + i, "a line\n" * (100 + 9 * i) + "z" * (500 + i), "") for i in range(5))]
    df = spark.createDataFrame(rows, "doc_id long, text string, data string")
    found = {r.doc_id: ([tuple(x) for x in r.removed], bytes(r.kept)) for r in passages.remove_repeated(df).collect()}
    assert found == plain({i: (t or "").encode() for i, t, _ in rows})
    assert passages.remove_repeated(df.limit(0)).count() == 0
