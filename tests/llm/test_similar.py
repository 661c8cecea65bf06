"""Near-duplicate texts and vectors against comparisons of all pairs, on made-up rows."""

import random
import re

import numpy as np

from polarity.llm import buckets, similar_texts, similar_vectors


def expected(items, alike):
    """(links, smallest reachable id) of each id by brute force."""
    near = {a: [b for b in items if b != a and alike(items[a], items[b])] for a in items}
    label = {a: a for a in items}
    for _ in items:
        label = {a: min([label[a], *(label[b] for b in near[a])]) for a in items}
    return {a: (len(near[a]), label[a]) for a in items}


def jaccard(a, b):
    a, b = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in (re.findall(r"\w+", (x or "").lower()) for x in (a, b)))
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK", 7)  # so that small buckets meet in blocks
    monkeypatch.setattr(similar_texts, "SMALL_BUCKET", 10)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choices(words, k=rng.choice([20, 60, 300])) for _ in range(20)]
    texts = {}
    for i in range(160):
        text = list(rng.choice(base[:4] if i % 2 else base))
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts[i] = "quoted everywhere by all of them " * (i % 3 == 0) + " ".join(text)
    texts |= {200: None, 201: "", 202: "one two", 203: "One, two!", 204: "...", 205: texts[0], 206: texts[0].upper()}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bucket string")
    found = {r.doc_id: (r.n_links, r.class_id) for r in similar_texts.similarity_classes(df).collect()}
    want = expected(texts, jaccard)
    assert found.keys() == want.keys()
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert np.mean([found[i][1] == want[i][1] for i in want]) > 0.97
    kept = similar_texts.keep_one_of_each(df)
    assert kept.columns == df.columns and {200, 201, 202, 204} <= {r.doc_id for r in kept.collect()}
    assert similar_texts.similarity_classes(df.limit(0)).count() == 0


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK", 7)
    monkeypatch.setattr(similar_vectors, "LEAF_ROWS", 40)
    random_ = np.random.default_rng(4)
    centres = random_.standard_normal((60, 16))
    rows = {i: (int(i % 2), (centres[random_.integers(60)] + 0.1 * random_.standard_normal(16)).tolist()) for i in range(500)}
    rows |= {600: (0, None), 601: (0, [0.0] * 16), 602: (None, rows[0][1]), 603: (0, [float("nan")] * 16), 604: (0, []),
             605: (0, [None] * 16), 606: rows[0], 607: (rows[0][0], [2 * x for x in rows[0][1]]), 608: (0, [1.0, 2.0]), 609: (0, [1.0, 2.0])}

    def alike(a, b):
        if a[0] is None or a[0] != b[0] or not a[1] or not b[1] or None in a[1] + b[1] or len(a[1]) != len(b[1]):
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return bool(x.any() and y.any() and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98)

    df = spark.createDataFrame([(i, l, v, 0) for i, (l, v) in rows.items()], "vec_id long, label int, embedding array<double>, id int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.near_duplicates(df).collect()}
    want = expected(rows, alike)
    assert found.keys() == want.keys()
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in want.values()) > 0
    assert all(found[i][0] <= want[i][0] for i in want)
    assert similar_vectors.near_duplicates(df.limit(0)).count() == 0


def test_large_group_of_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "LEAF_ROWS", 40)
    random_ = np.random.default_rng(6)
    group = random_.standard_normal(32) + 0.14 * random_.standard_normal((1200, 32))
    unit = np.concatenate([group, random_.standard_normal((1800, 32))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate(unit.tolist())], "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: r.n_links for r in similar_vectors.near_duplicates(df).collect()}
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    assert want.sum() > 500_000 and all(found[i] <= n for i, n in enumerate(want))
    assert sum(found.values()) >= 0.98 * want.sum()
