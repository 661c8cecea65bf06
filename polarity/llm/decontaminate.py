"""Find benchmark items in documents, exact or slightly changed.

Only Spark's own functions run here.  Items and documents are compared as
shingles of five words.  Wherever a document shares a shingle with an item, a
window of the item's size is laid so that the two line up; a window without a
shared shingle has similarity 0, and a shorter document is one window.  Each window gets a 64-bit SimHash of the
shingles it has in common with the benchmark, and a multi-index search over four
16-bit blocks finds every item of its size within RADIUS bits: two fingerprints
that close agree up to BLOCK_RADIUS bits in one block at least.  The candidates
are then verified by the exact similarity of their shingle counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from polarity.functions.sizing import broadcast_if_bounded
from polarity.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: The values at up to BLOCK_RADIUS bits from 0.
NEAR = [mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= BLOCK_RADIUS]


def words(text: Column) -> Column:
    """Letters and digits in lower case, split at everything else."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column) -> Column:
    """The hash of each run of SHINGLE words; none for shorter texts."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))


def simhash(hashes: Column) -> Column:
    """Each bit as in most of ``hashes``; ties give 0."""
    bit = lambda b: F.when(2 * F.size(F.filter(hashes, lambda h: F.getbit(h, F.lit(b)) == 1)) > F.size(hashes),
                           F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0)).cast("long")
    total = bit(0)
    for b in range(1, 64):
        total = total.bitwiseOR(bit(b))
    return total


def blocks(fingerprint: Column) -> Column:
    return F.array(*(F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(fingerprint, b * BLOCK_BITS).bitwiseAND(
        (1 << BLOCK_BITS) - 1).cast("int").alias("value")) for b in range(BLOCKS)))


def similarity(left: Column, right: Column, n_left: Column, n_right: Column) -> Column:
    """Shared over joint shingles, each counted as often as it occurs."""
    count = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda n, h: n + F.least(count(left, h), count(right, h)))
    return shared / (n_left + n_right - shared)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) for each document and item with a
    window of at least SIMILARITY; the best and first window stands for the pair.

    Null texts, documents and items of fewer than SHINGLE words and null ids match
    nothing.  Items with the same text are all reported.
    """
    items = (benchmark.select("item_id", shingles(words(F.col("text"))).alias("item_shingles"))
             .where((F.size("item_shingles") > 0) & F.col("item_id").isNotNull())
             .withColumn("n", F.size("item_shingles")).checkpoint())
    places = (items.select("n", F.posexplode("item_shingles").alias("offset", "shingle"))
              .groupBy("shingle").agg(F.collect_set(F.struct("n", "offset")).alias("places")))
    in_docs = docs.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", shingles(F.col("words")).alias("shingles"))
    # The outer form keeps Spark from adding a filter that would split each text once per word.
    hits = (in_docs.select("doc_id", F.size("shingles").alias("in_doc"), F.posexplode_outer("shingles").alias("at", "shingle"))
            .join(places, "shingle").where(F.col("doc_id").isNotNull()).checkpoint())
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place.offset"), F.col("in_doc") - F.col("place.n")))
    windows = (hits.select("doc_id", "at", "in_doc", F.explode("places").alias("place"))
               .select("doc_id", F.col("place.n").alias("n"), F.least("place.n", "in_doc").alias("in_window"), start.alias("start")).distinct()
               .withColumn("at", F.explode(F.sequence("start", F.col("start") + F.col("in_window") - 1)))
               .join(hits.select("doc_id", "at", "shingle"), ["doc_id", "at"])
               .groupBy("doc_id", "n", "in_window", "start").agg(F.collect_list("shingle").alias("shingles"))
               .withColumn("fingerprint", simhash(F.col("shingles"))))
    probes = windows.withColumn("at", F.explode(blocks(F.col("fingerprint")))).select("*", "at.block", "at.value")
    index = (items.withColumn("item_fingerprint", simhash(F.col("item_shingles")))
             .withColumn("at", F.explode(blocks(F.col("item_fingerprint"))))
             .withColumn("mask", F.explode(F.lit(NEAR)))
             .select("item_id", "item_fingerprint", "n", "at.block", F.col("at.value").bitwiseXOR(F.col("mask")).alias("value")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = (probes.join(index, ["n", "block", "value"]).where(distance <= RADIUS)
            .select("doc_id", "start", "in_window", "shingles", "item_id", "n").distinct())
    found = near.join(items, ["item_id", "n"]).withColumn(
        "similarity", similarity(F.col("shingles"), F.col("item_shingles"), F.col("in_window"), F.col("n")))
    best = F.max(F.struct("similarity", -F.col("start")))
    return (found.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.similarity"))


def remove_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those with a null id stay."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_bounded(leaked, leaked.count()), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
