"""Ingest jobs: raw corpus line files to a parsed, class-numbered corpus."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from polarity.sources import lines as L
from polarity.sources.tables import read_table
from polarity.plans.sqlparts import lines_ctes


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, doc_id, value of non-blank raw lines in corpus order."""
    return L.read_lines(_lines(spark, data_dir))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, doc_id, category, label, source_id, text of well-formed lines."""
    return L.parse_records(L.read_lines(_lines(spark, data_dir)))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, file_name, line_no, value, reason of lines with too few fields."""
    return L.malformed_lines(_lines(spark, data_dir))


def write_corpus(spark: SparkSession, lines: DataFrame, out_root: str) -> str:
    """Parse raw lines and write a new corpus version under ``out_root``.

    The version folder holds ``corpus`` (the parsed rows), ``labels`` (the
    label dictionary) and ``quarantine`` (malformed lines with file, line
    number and reason); ``labels`` is written last and marks the version
    complete.  The result depends only on the lines, so a rerun after a stop
    writes the same rows again, never more or fewer.
    """
    corpus, quarantine, codes = L.load_records(lines)
    version = os.path.join(out_root, f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    corpus.write.parquet(os.path.join(version, "corpus"))
    quarantine.write.parquet(os.path.join(version, "quarantine"))
    codes.select("label", "class_id").coalesce(1).write.parquet(os.path.join(version, "labels"))
    return version


def load_review_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """line_id, file_name, line_no, doc_id, category, label, source_id, text, class_id
    for every well-formed raw line; with ``out_root`` the corpus, label dictionary
    and quarantine are also written there."""
    lines = _lines(spark, data_dir)
    if out_root:
        version = write_corpus(spark, lines, out_root)
        return spark.read.parquet(os.path.join(version, "corpus"))
    corpus, _, _ = L.load_records(lines)
    return corpus


# -- reference SQL (DuckDB, tables as views by name) ---------------------------


READ_LINES_SQL = "WITH" + lines_ctes() + "\nSELECT line_id, doc_id, value FROM kept"
PARSE_RECORDS_SQL = "WITH" + lines_ctes() + "\nSELECT line_id, doc_id, category, label, source_id, text FROM records"
MALFORMED_LINES_SQL = "WITH" + lines_ctes() + """
SELECT line_id, file_name, line_no, value, 'too_few_fields' AS reason FROM parsed WHERE NOT well_formed"""
LOAD_REVIEW_LINES_SQL = "WITH" + lines_ctes() + """,
codes AS (SELECT label, (row_number() OVER (ORDER BY min(doc_id)) - 1)::BIGINT AS class_id FROM records GROUP BY label)
SELECT line_id, file_name, line_no, doc_id, category, label, source_id, text, class_id
FROM records JOIN codes USING (label)"""
