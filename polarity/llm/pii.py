"""Find and mask personal data in texts.

An Aho-Corasick automaton finds anchors (at-signs, digits, URL schemes, words
that introduce a secret or an account); a small parser for each kind expands an
anchor to the value's exact boundaries and validates it.  Texts without anchors
cost one pass of the automaton.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.sources.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
#: login: user:password in a URL; secret: value after "password=" and the like; account: IBAN after its cue.
KINDS = [*BASE_KINDS, "login", "secret", "account"]
SECRET_CUES = ["password", "passwd", "token", "api_key", "apikey", "secret"]
ACCOUNT_CUES = ["iban", "account"]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")
LOGIN = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")
SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9_+/=.-]{8,})""")
IBAN = re.compile(r"(?:\s+(?:no|number|nr))?[.:=]?\s{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "://", *"0123456789"):
        automaton.add_word(anchor, {"@": "@", "://": "scheme"}.get(anchor, "digit"))
    for cues, kind in ((SECRET_CUES, "secret"), (ACCOUNT_CUES, "account")):
        for cue in cues:
            for form in {cue, cue.capitalize(), cue.upper()}:
                automaton.add_word(form, kind)
    automaton.make_automaton()
    return automaton


ANCHORS = _anchors()


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def valid_iban(value: str) -> bool:
    code = value.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def account_length(value: str) -> int:
    """Length of the longest valid account that ``value`` starts with and that ends
    before a space or with it; 0 if there is none.  More capitals or numbers may follow an account."""
    end = len(value)
    while end > 0 and not valid_iban(value[:end]):
        end = value.rfind(" ", 0, end)
    return max(end, 0)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then kind.

    The spans of one kind are leftmost and do not overlap.  Where a value fails
    its check (address parts over 255, a wrong Luhn sum) the search goes on after it, for accounts after their cue.
    """
    if not text:
        return []
    found = []
    free = dict.fromkeys(KINDS, 0)  # where the next value of a kind may start

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found.append((kind, start, end))

    for end, anchor in ANCHORS.iter(text):
        at = end  # the anchor's last character
        if anchor == "digit":
            if at >= free["card"]:
                if m := CARD.match(text, at):
                    digits = re.sub("[ -]", "", m[0]) if m.end() - at < 40 else ""
                    take("card", at, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
            if at >= free["ip"]:
                if m := IP.match(text, at):
                    take("ip", at, m.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))))
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at and text[at - 1] == "+" and at > free["phone"] and (m := PHONE.match(text, at - 1)):
                take("phone", at - 1, m.end(), 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "scheme":
            if at >= free["login"] and (m := LOGIN.match(text, at + 1)):
                take("login", m.start(), m.end())
        elif at >= free[anchor]:
            m = (SECRET if anchor == "secret" else IBAN).match(text, at + 1)
            if m and (length := len(m[1]) if anchor == "secret" else account_length(m[1])):
                take(anchor, m.start(1), m.start(1) + length)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; overlapping
    spans are replaced together, by the kind of the first."""
    if text is None:
        return None
    out, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            out += text[last:start], f"<{kind}>"
        last = max(last, end)
    return "".join(out) + text[last:]


def find_pii(df: DataFrame, text: str = "text", output: str = "pii") -> DataFrame:
    """Add ``output``: an array of (kind, start, end) found in each whole text.
    Null and empty texts have none.  An existing column of that name is replaced."""

    @F.arrow_udf(SPANS_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(x)] for x in texts.to_pylist()],
                        ARROW_SPANS)

    return df.withColumn(output, spans(F.col(text)))


def mask_pii(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``<email>``; a null text stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(x, find_spans(x)) for x in texts.to_pylist()], pa.string())

    return df.withColumn(text, masked(F.col(text)))


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_pii(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kinds = lambda *kinds: F.filter("pii", lambda s: s.kind.isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("pii")).alias("spans"))
