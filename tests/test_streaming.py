import os

from pyspark.sql import functions as F
from polarity.sources import lines as L
from polarity.sources.tables import read_table
from polarity.streaming import ingest


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_stream_matches_batch_whatever_the_delivery(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "review_lines")
    # a line that is malformed on purpose, in the middle of the corpus
    broken = lines.orderBy("line_id").offset(9).limit(1).withColumn("value", F.lit("books pos")).withColumn("line_no", F.lit(0))
    lines = lines.join(broken, "line_id", "left_anti").unionByName(broken).cache()
    landing = os.path.join(scratch, "landing")
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy(F.desc("file_name")).collect()]
    # deliver files newest first, one per micro-batch, and the first file twice
    for i, name in enumerate(files + files[:1]):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"drop{i:03d}"))
    got = ingest.ingest_to_end(spark, os.path.join(landing, "*"), os.path.join(scratch, "out"),
                               os.path.join(scratch, "ck"), max_files_per_trigger=1)
    want, bad, _ = L.load_records(lines)
    assert rows_of(got, L.RECORD_COLUMNS) == rows_of(want, L.RECORD_COLUMNS)
    quarantine = ingest.corpus_view(spark, os.path.join(scratch, "out"))[1]
    assert rows_of(quarantine, bad.columns) == rows_of(bad, bad.columns) and bad.count() > 0


def test_ingest_restart_adds_nothing(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "review_lines")
    landing = os.path.join(scratch, "landing")
    lines.coalesce(1).write.parquet(os.path.join(landing, "drop0"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = ingest.ingest_to_end(spark, os.path.join(landing, "*"), out, ck).count()
    second = ingest.ingest_to_end(spark, os.path.join(landing, "*"), out, ck).count()
    assert first == second == L.load_records(lines)[0].count()
