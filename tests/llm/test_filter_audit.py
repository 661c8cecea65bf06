"""The filter audit against one that applies every order to every document, on made-up rows."""

import re
from itertools import permutations

from polarity.llm import filter_audit


def failed(docs):
    """doc_id: letters of the filters that the document fails."""
    out = {}
    for i, (text, _) in docs.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any((t or "") == text for j, (t, _) in docs.items() if j < i)}
        out[i] = {k for k, v in tests.items() if v}
    return out


def plain(docs, labels):
    fails, rows = failed(docs), {}
    for part in {lang or "" for _, lang in docs.values()}:
        ids, shapley = [i for i, (_, lang) in docs.items() if (lang or "") == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                before = {i for i in ids if letter in fails[i]} - left
                left -= gone
                shapley[letter] += len(gone)
                rows[part, order, step] = (len(left), len(gone), len(before), sum(fails[i] == {letter} for i in ids),
                                           sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
        for (p, order, step), row in rows.items():
            if p == part:
                rows[p, order, step] = (*row, shapley[order[step - 1]])
    return rows


def test_every_order(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, None, "", " \t\x0b", long.upper(), long + " 5%", "same " * 150, "SAME # " * 150, long + "\xa0é|", "a\x85b " * 99 + "a",
             "漢字 " * 120 + "A", long.replace(" ", "\r\n"), " " + long + " ", "é" * 20_000, " ".join(f"x{i}" for i in range(30_000))]
    docs = {7 * i % 101: (t, ["en", "de", None, "x|y"][i % 4]) for i, t in enumerate(texts * 3)}
    labels = {i: (i % 2, None if i % 5 == 0 else i % 3) for i in docs if i % 4}
    df = spark.createDataFrame([(i, t, l, 1, "x") for i, (t, l) in docs.items()], "doc_id long, text string, lang string, mask int, part string")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_orders(filter_audit.failure_cells(df, marks)).collect()
    want = plain(docs, labels)
    assert len(found) == len(want) == 4 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want


def test_empty_tables_and_rows_without_id(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (4, "a", "en"), (4, "a", "en")], "doc_id long, text string, lang string")
    assert filter_audit.filter_orders(filter_audit.failure_cells(docs.limit(0), marks)).count() == 0
    cells = filter_audit.failure_cells(docs, marks).collect()
    assert {(r["mask"], r.n) for r in cells} == {(1, 1), (17, 3)}
