"""Benchmark items planted in made-up documents, against a search of every window."""

import random
import re
from collections import Counter

from polarity.llm import decontaminate


def brute_force(docs, items):
    found = set()
    shingles = lambda text: [tuple(w[i:i + 5]) for w in [re.findall(r"\w+", (text or "").lower())] for i in range(len(w) - 4)]
    for doc_id, text, *_ in docs:
        here = shingles(text)
        for item_id, item in items:
            there = Counter(shingles(item))
            n = there.total()
            for start in range(max(1, len(here) - n + 1)) if n else ():
                window = Counter(here[start:start + n])
                shared = (window & there).total()
                if shared / (window.total() + n - shared) >= 0.8:
                    found.add((doc_id, item_id))
    return found


def test_planted_items_are_found(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices([f"w{i}" for i in range(30)], k=n))
    items = [(i, text(rng.randint(12, 60))) for i in range(30)] + [(30, "too short"), (31, None), (32, "a a a a a a a a a a")]
    docs = []
    for i in range(150):
        words = text(rng.randint(0, 200)).split()
        if i % 3 == 0:
            item = items[rng.randrange(30)][1].split()
            if i % 2:
                item[rng.choice([0, -1])] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = item
        docs.append((i, " ".join(words).capitalize() + ".", i))
    docs += [(200, None, 0), (201, "", 0), (202, items[0][1], 0), (203, "b " + "a, " * 12, 0), (204, (items[1][1] + "! ") * 40, 0)]
    docs += [(300 + 10 * i + cut, " ".join(item.split()[:-cut]), 0) for i, item in items[:30] for cut in range(1, 10)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, n int"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == brute_force(docs, items)
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows}) > 40


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven"), (2, "nothing of the kind is here"), (None, "x")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, "One two three, four five six seven!")], "item_id long, text string")
    kept = decontaminate.remove_leaked(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, None}
    assert decontaminate.remove_leaked(docs, items.limit(0)).count() == 3
