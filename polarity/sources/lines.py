"""Raw corpus lines: cleaning, parsing into records, quarantining bad lines.

A raw line is ``category label source_id text`` with fields separated by
single spaces (U+0020 only); the text is everything after the third space.
Lines arrive in upload files; their ``line_id`` orders them across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from polarity.functions.ordering import with_positions
from polarity.operators.corpus import number_labels, attach_class_ids

LINE_SCHEMA = "line_id long, file_name string, line_no int, received_at timestamp, value string"
RECORD_COLUMNS = ["line_id", "file_name", "line_no", "doc_id", "category", "label", "source_id",
                  "text", "class_id"]
TOO_FEW_FIELDS = "too_few_fields"


def clean_value(value) -> F.Column:
    """Strip one leading byte-order mark and one trailing carriage return."""
    v = F.regexp_replace(value, r"\A\x{FEFF}", "")
    return F.regexp_replace(v, r"\r\z", "")


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines whose cleaned value is not empty, with ``value`` cleaned."""
    return (lines.withColumn("value", clean_value(F.col("value")))
                 .where(F.length("value") > 0))


def read_lines(lines: DataFrame) -> DataFrame:
    """line_id, doc_id, value: non-blank lines numbered 0, 1, ... in line_id order."""
    kept = non_blank(lines)
    return with_positions(kept.select("line_id", "value"), "line_id", "doc_id").select(
        "line_id", "doc_id", "value")


def _fields(value) -> F.Column:
    return F.split(value, " ", 4)


def parse_fields(df: DataFrame) -> DataFrame:
    """Add ``_f`` (the split fields) and ``well_formed`` (at least three fields)."""
    return df.withColumn("_f", _fields(F.col("value"))).withColumn("well_formed", F.size("_f") >= 3)


def records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns + category, label, source_id, text of well-formed lines."""
    f = F.col("_f")
    return parsed.where("well_formed").select(
        *keep, F.get(f, 0).alias("category"), F.get(f, 1).alias("label"),
        F.get(f, 2).alias("source_id"), F.coalesce(F.get(f, 3), F.lit("")).alias("text"))


def parse_records(numbered: DataFrame) -> DataFrame:
    """line_id, doc_id, category, label, source_id, text from read_lines rows."""
    return records(parse_fields(numbered), ["line_id", "doc_id"])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """line_id, file_name, line_no, value, reason for non-blank lines with too few fields."""
    p = parse_fields(non_blank(lines))
    return p.where(~F.col("well_formed")).select(
        "line_id", "file_name", "line_no", "value", F.lit(TOO_FEW_FIELDS).alias("reason"))


def load_records(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse raw lines into a class-numbered corpus.

    Returns (corpus, quarantine, numbered labels).  The corpus has one row per
    well-formed line (RECORD_COLUMNS); labels are numbered by first
    appearance in doc_id order.  The quarantine holds the malformed_lines rows.
    """
    kept = non_blank(lines)
    numbered = with_positions(kept.select("line_id", "file_name", "line_no", "value"), "line_id", "doc_id")
    parsed = parse_fields(numbered)
    recs = records(parsed, ["line_id", "file_name", "line_no", "doc_id"])
    codes = number_labels(recs, "doc_id")
    corpus = attach_class_ids(recs, codes).select(*RECORD_COLUMNS)
    quarantine = parsed.where(~F.col("well_formed")).select(
        "line_id", "file_name", "line_no", "value", F.lit(TOO_FEW_FIELDS).alias("reason"))
    return corpus, quarantine, codes
