"""Personal data: the base kinds against plain regular expressions, the others by example."""

import hashlib
import re

from hypothesis import given, settings, strategies as st

from polarity.llm import pii

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub(r"\D", "", m)) <= 19 and pii.luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}
# All values below are made up for the test.
PARTS = ["@", ".", "a", "b.c", "1", "25", "255.", "256", "+", "+1 (212) 555-0100", " ", "-", "4111 1111 1111 1111",
         "x@y.example", "10.0.0.1", "٣", "é", "(", "://", "password=abcdefgh1", "token: ", "000"]


def plain(text):
    found = [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items()
             for m in re.finditer(pattern, text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_base_kinds_equal_plain_expressions(text):
    assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == plain(text)


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_values_after_cues():
    text = 'see ftp://ann:pw@host.example and IBAN: GB82 WEST 1234 5698 7654 32, token = "0641917ea4e9"; accounts are open'
    found = [(kind, text[a:b]) for kind, a, b in pii.find_spans(text)]
    assert ("login", "ann:pw") in found and ("secret", "0641917ea4e9") in found
    assert ("account", "GB82 WEST 1234 5698 7654 32") in found
    masked = pii.mask(text, pii.find_spans(text))
    assert "0641" not in masked and "accounts are open" in masked and "ann" not in masked


def test_text_after_accounts():
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]
    for account in accounts:
        for rest in ("", " BIC COBADEFF", " 12345", " EUR 100", " AND MORE WORDS IN CAPITALS", " Berlin", f" IBAN {accounts[0]}"):
            text = f"IBAN: {account}{rest}"
            found = [text[a:b] for kind, a, b in pii.find_spans(text) if kind == "account"]
            assert found == [account] + [accounts[0]] * ("IBAN" in rest)
    text = f"ACCOUNT: XX00 1234 5678 9012 IBAN {accounts[0]}"  # the first one is not valid
    assert [text[a:b] for kind, a, b in pii.find_spans(text) if kind == "account"] == [accounts[0]]


def test_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "🙂 a@b.cd", "x")], "doc_id long, text string, pii string")
    found = {r.doc_id: r.pii for r in pii.find_pii(df).collect()}
    assert found[1] == found[2] == [] and [tuple(s) for s in found[3]] == [("email", 2, 8)]
    masked = {r.doc_id: r.text for r in pii.mask_pii(df).collect()}
    assert masked == {1: None, 2: "", 3: "🙂 <email>"}
    assert pii.mask_pii(df.limit(0)).columns == df.columns


def test_document_report(spark, scratch):
    texts = {1: None, 2: "", 3: "10.0.0.1 🙂 a@b.cd", 4: "password=abcdefgh1 +1 (212) 555-0100, x@y.example x@y.example"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in pii.document_pii(spark, scratch).collect()}
    written = lambda spans: ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
    for doc_id, text in texts.items():
        row, base = rows.pop(doc_id), plain(text or "")
        assert {k: row[f"n_{k}"] for k in PLAIN} == {k: sum(s[0] == k for s in base) for k in PLAIN}
        assert row.base_sha256 == hashlib.sha256(written(base).encode()).hexdigest()
        assert row.spans == written(pii.find_spans(text))
    assert not rows
