from datetime import datetime

from polarity.sources import lines as L

RAW = [
    # made-up raw corpus lines for the tests
    (1, "f1.txt", 1, "﻿books pos 1.txt a  good\tbook\r"),
    (2, "f1.txt", 2, "a b c d  e"),
    (3, "f1.txt", 3, "a b c"),
    (4, "f1.txt", 4, "a b"),
    (5, "f1.txt", 5, ""),
    (6, "f1.txt", 6, "\r"),
    (7, "f2.txt", 1, "   "),
    (8, "f2.txt", 2, "x  y z"),
    (9, "f2.txt", 3, "tabs\tonly\tline"),
    (10, "f2.txt", 4, "books pos 1.txt a  good\tbook\r\r"),
]


def frame(spark):
    t = datetime(2026, 1, 1)
    return spark.createDataFrame([(i, f, n, t, v) for i, f, n, v in RAW], L.LINE_SCHEMA)


def test_any_number_of_labels(spark):
    # made-up lines whose label field holds a word of the text
    rows = [(i, "f", i, datetime(2026, 1, 1), f"books w{i % 1500} {i}.txt fine") for i in range(3000)]
    corpus, _, labels = L.load_records(spark.createDataFrame(rows, L.LINE_SCHEMA))
    assert labels.count() == 1500
    assert corpus.where("class_id != doc_id % 1500 or class_id is null").count() == 0 and corpus.count() == 3000


def test_read_and_parse(spark):
    lines = frame(spark)
    numbered = {r.line_id: r for r in L.read_lines(lines).collect()}
    assert sorted(numbered) == [1, 2, 3, 4, 7, 8, 9, 10]
    assert [numbered[i].doc_id for i in sorted(numbered)] == list(range(8))
    assert numbered[1].value == "books pos 1.txt a  good\tbook"
    assert numbered[10].value.endswith("book\r")
    recs = {r.line_id: r for r in L.parse_records(L.read_lines(lines)).collect()}
    assert recs[1].text == "a  good\tbook" and recs[1].category == "books"
    assert recs[2].text == "d  e"
    assert recs[3].text == ""
    assert 4 not in recs and 9 not in recs
    assert (recs[7].category, recs[7].label, recs[7].source_id, recs[7].text) == ("", "", "", "")
    assert (recs[8].label, recs[8].source_id) == ("", "y")


def test_malformed_and_labels(spark):
    lines = frame(spark)
    bad = {r.line_id: r.reason for r in L.malformed_lines(lines).collect()}
    assert bad == {4: "too_few_fields", 9: "too_few_fields"}
    corpus, quarantine, codes = L.load_records(lines)
    assert quarantine.count() == 2
    labels = {c.label: c.class_id for c in codes.collect()}
    assert labels == {"pos": 0, "b": 1, "": 2}
    assert {r.line_id: r.class_id for r in corpus.collect()}[8] == 2
