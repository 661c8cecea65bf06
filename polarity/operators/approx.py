"""Corpus-scale approximate statistics per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from polarity.operators.features import explode_vectors

# log2 of the register count of the distinct-count sketches: 2^16 registers
# give a relative standard error of about 0.4%, a fifth of the 2% these
# estimates are held to, in a 32 KiB sketch per task and class.
DISTINCT_LG_K = 16


def distinct_terms_per_class(vectors: DataFrame, out: str) -> DataFrame:
    """class_id, <out>: estimated number of distinct terms per class.

    Each task folds its terms into one HyperLogLog sketch per class (exact
    while a sketch is small), so only sketches cross the network however
    many reviews and terms there are; the sketches are merged per class.
    """
    return (explode_vectors(vectors, ["class_id"])
            .groupBy("class_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("term", DISTINCT_LG_K)).cast("long").alias(out)))


def top_terms_per_class(vectors: DataFrame, k: int) -> DataFrame:
    """class_id, term, estimate: the k most frequent terms of each class.

    Partial aggregation combines counts inside each task before the
    shuffle, and the ranking keeps only k candidates per class and task.
    """
    counts = (explode_vectors(vectors, ["class_id"])
              .groupBy("class_id", "term").agg(F.sum("count").cast("long").alias("estimate")))
    w = Window.partitionBy("class_id").orderBy(F.desc("estimate"), F.asc("term"))
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
                  .select("class_id", "term", "estimate"))


def length_quantiles(vectors: DataFrame, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """class_id, q, tokens: approximate quantiles of review length in terms."""
    agg = vectors.groupBy("class_id").agg(
        F.percentile_approx("n_terms", probs, accuracy).alias("_qs"))
    return agg.select("class_id", F.posexplode("_qs").alias("_i", "tokens")).select(
        "class_id", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("q"),
        F.col("tokens").cast("long"))
