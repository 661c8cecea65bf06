"""Periodic runs against a plain search over all periods, on made-up words."""

import hashlib
import random
from fractions import Fraction

from polarity.llm import periodic_runs


def plain(words, least=24, repeats=3):
    """Every maximal stretch that has the period p and no smaller one."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i < len(words) - p and words[i] == words[i + p]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + p - start >= max(least, repeats * p):
                    found.setdefault((start, i + p - start), p)  # the smallest period comes first
                start = None
    return sorted((start, length, p) for (start, length), p in found.items())


def made_up(rng):
    words = []
    while len(words) < rng.choice([0, 10, 60, 200]):
        period = rng.choices("abc"[:rng.randint(1, 3)] if rng.random() < 0.5 else [f"w{i}" for i in range(40)], k=rng.randint(1, 14))
        words += period * rng.randint(1, 12) + period[:rng.randint(0, len(period))]
    return words


def test_all_runs_of_short_strings():
    rng = random.Random(1)
    for _ in range(1500):
        codes = rng.choices(range(rng.randint(1, 3)), k=rng.randint(0, 40))
        assert periodic_runs.runs_of(codes) == plain(codes, 0)
        assert periodic_runs.runs_of(codes, 2) == plain(codes, 0, 2)


def test_runs_of_texts():
    rng = random.Random(2)
    for _ in range(600):
        words = made_up(rng)
        assert periodic_runs.word_runs([w.encode() for w in words]) == plain(words)


def test_long_texts():
    n = 60_000
    assert periodic_runs.word_runs([b"a"] * n) == [(0, n, 1)]
    words = [b"w%d" % (i % 20_000) for i in range(n)]
    assert periodic_runs.word_runs(words) == [(0, n, 20_000)]
    assert periodic_runs.word_runs([b"w%d" % i for i in range(n)]) == []


def test_report(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "a\xa0a " * 30, "x\x85 é\r\n" * 24, " ".join("ab" * 12), *(rng.choice(" \n\t") .join(made_up(rng)) for _ in range(60))]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    found = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_report(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        gone = {k for start, length, p in runs for k in range(start + p, start + length)}
        assert found[i] == (len(runs), *best, best[1] and 1000 * best[1] // best[2], sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                            sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(f[0] > 1 for f in found.values()) > 3
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0
