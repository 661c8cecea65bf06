"""Corpus profiles: how often each term occurs in each class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from polarity.operators.features import explode_vectors


def class_term_counts(vectors: DataFrame, class_ids: list[int]) -> DataFrame:
    """class_id, term, n for every class and every term of the vectors, zeros included.

    All classes of a term are summed in one aggregation row, then spread
    out, so no class-by-vocabulary cross join is needed.
    """
    pairs = explode_vectors(vectors, ["class_id"])
    sums = pairs.groupBy("term").agg(
        *[F.sum(F.when(F.col("class_id") == c, F.col("count"))).alias(f"n{c}") for c in class_ids])
    cols = [F.struct(F.lit(c).cast("long").alias("class_id"),
                     F.coalesce(F.col(f"n{c}"), F.lit(0)).cast("long").alias("n")) for c in class_ids]
    return sums.select("term", F.explode(F.array(*cols)).alias("_e")).select("_e.class_id", "term", "_e.n")


def class_totals(vectors: DataFrame) -> DataFrame:
    """class_id, class_total: term occurrences per class (one small row per class)."""
    return vectors.groupBy("class_id").agg(F.sum("n_terms").cast("long").alias("class_total"))


def with_frequency(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add frequency = n / the class's total occurrences (null when that is 0)."""
    return (counts.join(F.broadcast(totals), "class_id", "left")
                  .withColumn("frequency", F.try_divide(F.col("n").cast("double"),
                                                        F.col("class_total").cast("double")))
                  .drop("class_total"))


def top_terms(counts: DataFrame, k: int, partition: list[str]) -> DataFrame:
    """The k terms with the highest n per partition, ties to the smaller term; adds rank.

    Spark limits each partition's candidates before the shuffle, so only
    k rows per group and task move.
    """
    w = Window.partitionBy(*partition).orderBy(F.desc("n"), F.asc("term"))
    return (counts.where(F.col("n") > 0)
                  .withColumn("rank", F.row_number().over(w).cast("long"))
                  .where(F.col("rank") <= k))


def with_share(top: DataFrame, partition: list[str]) -> DataFrame:
    """Add share = n / the sum of n over the same partition's top rows."""
    return top.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*partition)))
