"""Show what each text filter removes in every order in which the filters can run.

A document's failures are one bit mask, so a part of the corpus is described by
at most 32 cells: how many documents fail exactly which filters.  A recursive
query then extends each order by every filter that it lacks, carries the bits
applied so far, and reads each step's figures off the cells.  Its work depends
on the number of parts, not of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from polarity.session import checkpoint_dir
from polarity.sources.tables import read_table

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SIGNS = "[#$%&*|]"
SPACES = r"[\x20\x09-\x0D]+"


def _bit(letter: str) -> int:
    return 1 << "ABCDE".index(letter)


def _failures(text: Column, words: Column) -> Column:
    """The bits of the filters that a text fails by itself."""
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = {"A": F.size(words) < MIN_WORDS,
             "B": 100 * distinct < MIN_DISTINCT_PERCENT * F.size(words),
             "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
             "D": text.rlike(SIGNS)}
    mask = F.lit(0)
    for letter, failed in fails.items():
        mask = mask.bitwiseOR(F.when(failed, _bit(letter)).otherwise(0))
    return mask


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of a language by the filters that they fail.

    A: fewer than MIN_WORDS words; B: under MIN_DISTINCT_PERCENT % of them distinct;
    C: over MAX_CAPITAL_PERCENT % capitals; D: holds one of SIGNS; E: a document with
    a smaller id has the same text.  Null texts and languages count as empty, and
    documents without a label as neither good nor toxic.  Of rows with the same id
    and text, all but one count as copies; so do rows without an id, if a row with
    one has their text.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    judged = words.select("doc_id", "part", _failures(F.col("text"), F.col("words")).alias("mask"),
                          F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                         F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    cell = ["part", "mask", "good", "toxic"]
    judged = judged.join(marks, "doc_id", "left").select(
        "digest", F.col("doc_id").isNull().alias("nameless"), "doc_id", "part", "mask",
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).checkpoint()
    first = judged.groupBy("digest").agg(F.min(F.struct("nameless", "doc_id", *cell)).alias("first")).select("first.*")
    copy = F.col("mask").bitwiseOR(_bit("E")).alias("mask")
    counts = judged.groupBy(cell).agg(F.count("*").alias("n")).withColumn("mask", copy)
    firsts = first.groupBy(cell).agg(F.count("*").alias("n")).select(
        "part", "good", "toxic", F.inline(F.array(F.struct("mask", "n"), F.struct(copy, (-F.col("n")).alias("n")))))
    return (counts.unionByName(firsts).groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")).where("n > 0"))


def _total(field: str, condition: str) -> str:
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (total, x) -> total + x.{field})"


_HERE = "x.mask & f.bit != 0 AND x.mask & a.applied = 0"
ORDERS_SQL = f"""
WITH RECURSIVE audit (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<step: int, filter: string, kept: bigint, removed: bigint, redundant: bigint,
                                                   unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
  FROM {{cells}}
  UNION ALL
  SELECT a.part, a.filter_order || f.letter, a.applied | f.bit, a.steps || array(named_struct(
    'step', size(a.steps) + 1,
    'filter', f.letter,
    'kept', {_total("n", "x.mask & (a.applied | f.bit) = 0")},
    'removed', {_total("n", _HERE)},
    'redundant', {_total("n", "x.mask & f.bit != 0 AND x.mask & a.applied != 0")},
    'unique_fails', {_total("n", "x.mask = f.bit")},
    'good_lost', {_total("good", _HERE)},
    'toxic_lost', {_total("toxic", _HERE)}))
  FROM audit a
  JOIN (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)) f (letter, bit) ON a.applied & f.bit = 0
  JOIN {{cells}} c ON c.part = a.part)
SELECT part, filter_order, inline(steps) FROM audit WHERE applied = 31 LIMIT ALL"""


def filter_orders(cells: DataFrame) -> DataFrame:
    """part, filter_order, step and that step's figures, for all 120 orders of the
    filters, from ``cells`` as ``failure_cells`` returns them.

    kept: documents left after the step; removed: taken by it; redundant: would be
    taken, but went before; unique_fails: fail this filter alone; good_lost and
    toxic_lost: labelled ones among the removed; shapley: what the filter removes,
    summed over all orders.  An empty table has no parts, so no rows.
    """
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).checkpoint()
    steps = cells.sparkSession.sql(ORDERS_SQL, cells=by_part)
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                        "good_lost", "toxic_lost", shapley)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the five filters remove from each language's documents, step by step in every order."""
    return filter_orders(failure_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
