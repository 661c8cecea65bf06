"""Size-checked broadcasting and input spreading."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

# Largest number of rows a table may have to be sent whole to every task.
# A row here is a few dozen bytes (a term and a handful of numbers), so the
# bound keeps a broadcast table to tens of megabytes.
BROADCAST_ROW_LIMIT = 2_000_000

# Largest number of classes a model may have.  Class statistics travel with
# the query plan as literals and models keep one weight column per class.
MAX_CLASSES = 1024

# Reviews that one task turns into terms.
ROWS_PER_TASK = 10_000


def broadcast_if_bounded(df: DataFrame, row_bound: int | None, width: int = 1) -> DataFrame:
    """Hint a broadcast only when ``row_bound`` (a proven upper bound on the
    rows of ``df``) times ``width`` (columns beyond the key) stays within
    BROADCAST_ROW_LIMIT; otherwise leave the choice to the planner, which
    shuffles (and lets adaptive execution broadcast if the runtime size turns
    out small)."""
    if row_bound is not None and row_bound * max(1, width) <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a table that is small by construction, failing loudly if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to bring it to the driver")
    return rows


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a scan that arrives in fewer partitions than there are cores.

    Large inputs are already split by the file reader; a small file stored
    as one row group would otherwise be tokenized by a single task.
    """
    spark: SparkSession = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def deal(df: DataFrame, key: str, n: int) -> DataFrame:
    """Deal ``n`` rows out by ``key``: to every core, and to more tasks as the table grows.

    What takes all terms of a review together then needs no shuffle of the terms.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_TASK)), key)
