"""Parquet tables of a review data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.functions.sizing import collect_bounded

REVIEW_COLUMNS = ["review_id", "category", "label", "source_id", "text"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS)


def corpus(reviews_df: DataFrame) -> DataFrame:
    """The labelled corpus: reviews whose label is present, as stored."""
    return reviews_df.where(F.col("label").isNotNull())


def stop_words(stop_lists: DataFrame, list_name: str | None) -> list[str]:
    """The distinct words of one named stop list (empty for ``None``)."""
    if list_name is None:
        return []
    rows = collect_bounded(
        stop_lists.where(F.col("list_name") == list_name).select("word").distinct(),
        100_000, f"stop list {list_name!r}")
    if not rows:
        raise ValueError(f"stop list {list_name!r} not found")
    return sorted(r["word"] for r in rows)
