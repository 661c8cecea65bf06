"""Streaming ingest of raw corpus line files.

Each micro-batch drops blank lines, parses the others, and appends the records to
a corpus table and the malformed lines to a quarantine table, once however often
the batch is attempted.  Document and class numbers depend on all lines, so they
are given when the corpus is read: its rows equal a batch load of the same files
in whatever order and however often these were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.functions.ordering import with_positions
from polarity.operators.corpus import attach_class_ids, number_labels
from polarity.sources import lines as L
from polarity.streaming.common import batch_folder, read_stream, run_to_end, write_once

RECORDS_TABLE = "corpus"
RECORDS_SCHEMA = "line_id long, file_name string, line_no int, category string, label string, source_id string, text string"
QUARANTINE_TABLE = "quarantine"
QUARANTINE_SCHEMA = "line_id long, file_name string, line_no int, value string, reason string"


def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int):
        parsed = L.parse_fields(L.non_blank(batch))
        write_once(L.records(parsed, ["line_id", "file_name", "line_no"]), batch_folder(root, RECORDS_TABLE, batch_id))
        write_once(L.malformed_lines(batch), batch_folder(root, QUARANTINE_TABLE, batch_id))
    return write


def start_ingest(spark: SparkSession, source: str, root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start streaming raw line files from ``source`` into ``root``."""
    stream = read_stream(spark, source, L.LINE_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_write_batch(root))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def corpus_view(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(corpus, quarantine) over all ingested lines, each once; documents are numbered in line_id order."""
    records = spark.read.schema(RECORDS_SCHEMA).parquet(f"{root}/{RECORDS_TABLE}").dropDuplicates(["line_id"])
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/{QUARANTINE_TABLE}").dropDuplicates(["line_id"])
    numbers = with_positions(records.select("line_id").union(quarantine.select("line_id")), "line_id", "doc_id")
    numbered = records.join(numbers, "line_id")
    return attach_class_ids(numbered, number_labels(numbered, "doc_id")).select(*L.RECORD_COLUMNS), quarantine


def ingest_to_end(spark: SparkSession, source: str, root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_ingest(spark, source, root, checkpoint, max_files_per_trigger))
    return corpus_view(spark, root)[0]
