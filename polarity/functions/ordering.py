"""Exact positions in key order without sorting the whole table in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from polarity.session import checkpoint_dir

# Keys that one task ranks.  Only keys are ranked, never the rows they belong to.
ROWS_PER_BUCKET = 1_000_000

# Keys left when the search for one position ends with a sort.
KEYS_TO_SORT = 100_000
PIVOTS = 63


def with_positions(df: DataFrame, key: str, out: str = "position", n: int | None = None,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the exact 0-based rank of each row by ``key``, which is unique and never null.

    The keys alone are dealt out by range and sorted within their ranges; the
    row counts of the ranges give each its offset, and the ranks are joined back.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    buckets = max(1, math.ceil((df.count() if n is None else n) / rows_per_bucket))
    numbered = F.monotonically_increasing_id()  # the partition above 33 bits of row number
    placed = (df.select(key).repartitionByRange(buckets, key).sortWithinPartitions(key)
                .select(key, numbered.alias("_at")).checkpoint())
    placed = placed.select(key, F.shiftright("_at", 33).alias("_bucket"), (F.col("_at") % (1 << 33)).alias("_row"))
    offsets, before = [], 0
    for bucket, rows in sorted(tuple(r) for r in placed.groupBy("_bucket").count().collect()):
        offsets.append((bucket, before))
        before += rows
    offset = spark.createDataFrame(offsets, "_bucket long, _offset long")
    ranks = placed.join(F.broadcast(offset), "_bucket").select(key, (F.col("_offset") + F.col("_row")).alias(out))
    return df.join(ranks, key).select(*df.columns, out)


def key_at(df: DataFrame, key: str, k: int, n: int | None = None, keys_to_sort: int = KEYS_TO_SORT):
    """The value of ``key`` at 0-based position ``k`` in key order (nulls first), or None.

    Pivots drawn by hash cut the keys into parts; the part that holds the
    position is cut again until few keys are left.  A key that equals a pivot
    has a part of its own, so repeated keys end the search at once.
    """
    keys = df.select(F.col(key).alias("key"))
    n = keys.count() if n is None else n
    if not 0 <= k < n:
        return None
    while n > keys_to_sort:
        drawn = keys.where("key IS NOT NULL").orderBy(F.xxhash64("key"), "key").limit(PIVOTS).collect()
        pivots = sorted({r["key"] for r in drawn})
        if not pivots:
            return None
        given = F.array(*map(F.lit, pivots))
        part = F.size(F.filter(given, lambda p: p < F.col("key"))) + F.size(F.filter(given, lambda p: p <= F.col("key")))
        for chosen, n in sorted(tuple(r) for r in keys.groupBy(part.alias("part")).count().collect()):
            if k < n:
                break
            k -= n
        if chosen % 2:
            return pivots[chosen // 2]
        keys = keys.where(part == chosen)
    row = keys.orderBy("key").offset(k).limit(1).collect()
    return row[0]["key"] if row else None


def value_at(df: DataFrame, key: str, k: int):
    """``key_at`` for a column with few different values, such as term totals: one pass counts them all."""
    counted = [(r["key"], r["n"]) for r in df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n")).collect()]
    for value, n in sorted(counted, key=lambda c: (c[0] is not None, c[0])) if k >= 0 else []:
        if k < n:
            return value
        k -= n
    return None
