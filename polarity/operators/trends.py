"""Terms that reviews use more in one month than in all earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def rising_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """month, predicted_label, rank, term, share, share_before: the ``k`` terms whose share rose most.

    ``reviews`` has month, predicted_label and terms (distinct within each review).
    A share counts the reviews of a month and label that hold the term, among all of
    them.  Ties go to the smaller term; a label's first month has no rows.
    """
    group = ["month", "predicted_label"]

    def before(count: str, *keys: str):
        """The sum over all earlier months; a window holds one row a month."""
        earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(earlier), F.lit(0))

    totals = (reviews.groupBy(*group).agg(F.count("*").alias("n_all"))
              .withColumn("n_all_before", before("n_all", "predicted_label")).where("n_all_before > 0"))
    counts = (reviews.select(*group, F.explode("terms").alias("term")).groupBy(*group, "term").agg(F.count("*").alias("n"))
              .withColumn("n_before", before("n", "predicted_label", "term")))
    shares = counts.join(F.broadcast(totals), group).select(  # totals has a row for each month and class of the model
        *group, "term", (F.col("n") / F.col("n_all")).alias("share"), (F.col("n_before") / F.col("n_all_before")).alias("share_before"))
    rise = F.round(F.col("share") - F.col("share_before"), 12)
    order = Window.partitionBy(*group).orderBy(F.desc("_rise"), "term")
    return (shares.withColumn("_rise", rise).where("_rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*group, F.col("rank").cast("long"), "term", "share", "share_before"))
