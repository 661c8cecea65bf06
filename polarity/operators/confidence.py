"""How likely a prediction is right, learned from predictions whose true label is known."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from polarity.operators.scoring import score_col


def score_margin(class_ids: list[int], digits: int = 9) -> Column:
    """The highest class score less the second highest; 0 with a single class."""
    if len(class_ids) < 2:
        return F.lit(0.0)
    ranked = F.sort_array(F.array(*(F.col(score_col(c)) for c in class_ids)), asc=False)
    return F.round(ranked[0] - ranked[1], digits)


def fit_steps(known: DataFrame) -> tuple[list[float], list[float]]:
    """Margins and the share of right predictions from each of them on, both ascending.

    The shares are the non-decreasing function of ``margin`` closest to ``correct``
    (0 or 1) by squares.  Spark pools neighbours within ranges of margins first, so
    only the steps that are left reach the driver, far fewer than there are rows.
    """
    counts = known.groupBy("margin", F.col("correct").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    points = counts.select("label", "weight", array_to_vector(F.array("margin")).alias("features"))
    if points.isEmpty():
        return [], []
    model = IsotonicRegression(weightCol="weight").fit(points)
    return list(map(float, model.boundaries)), list(map(float, model.predictions))


def with_confidence(scored: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``confidence`` to rows with a ``margin``, by the known (margin, correct).

    It is the value at the largest known margin that is not above the row's own, or
    at the smallest one if there is none; null if nothing is known.
    """
    margins, shares = fit_steps(known)
    if not margins:
        return scored.withColumn("confidence", F.lit(None).cast("double"))
    steps = Bucketizer(splits=[float("-inf"), *margins, float("inf")], inputCol="margin", outputCol="_step")
    values = F.array(*map(F.lit, [shares[0], *shares]))
    return steps.transform(scored).withColumn("confidence", F.get(values, F.col("_step").cast("int"))).drop("_step")
