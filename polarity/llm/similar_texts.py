"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path search: in every run a set picks, by a hash that all sets share,
one of its shingles on average, and sets with a common pick meet in a bucket.
Buckets with many members (a passage that many documents quote) are split again
by further picks.  Small buckets are compared pair by pair, exactly.  Two
similar sets miss each other in one run with probability exp(-0.8) at most, so
RUNS follows from the wanted recall.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.functions.sizing import broadcast_if_bounded
from polarity.llm.buckets import count_links, shared_buckets
from polarity.llm.components import components
from polarity.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.996
RUNS = math.ceil(math.log(1 / (1 - RECALL)) / SIMILARITY)
SMALL_BUCKET = 1_000
SPLIT_PICKS = 3.0      # picks for each split of a large bucket
WORD = re.compile(r"[^\W_]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = _WordHashes()


def mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A hash of 64-bit numbers; each seed gives another."""
    x = (x ^ np.uint64(seed * 0x9FB21C651E98DF25 % 2**64)) * MIX
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


FACTORS = mix(np.arange(1, RUNS + 1, dtype=np.uint64), 0) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of each SHINGLE words; of all words if there are fewer; none without words."""
    words = WORD.findall((text or "").lower())
    hashes = np.array([WORD_HASHES[w] for w in words], np.uint64)
    size = min(SHINGLE, len(hashes))
    joined = np.zeros(len(hashes) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        joined = mix(joined + hashes[k:k + len(joined)], k + size)
    return np.unique(joined)


def picked(shingles: np.ndarray, factor: np.uint64, expected: float) -> np.ndarray:
    """The shingles whose product with an odd ``factor`` is small: ``expected`` of a set on average."""
    return shingles[shingles * factor <= np.uint64(min(2**64 - 1, int(expected * 2**64) // len(shingles)))]


def paths(shingles: np.ndarray) -> list[dict]:
    """The buckets that a set goes to, each with those that replace it if it has to be split."""
    if not len(shingles):
        return []
    found = []
    for run, factor in enumerate(FACTORS):
        for pick in picked(shingles, factor, 1.0):
            bucket = mix(pick[None], run)
            further = picked(shingles, bucket[0] | np.uint64(1), SPLIT_PICKS)
            found.append({"bucket": int(bucket.view(np.int64)[0]), "split": mix(further ^ bucket, RUNS).view(np.int64)})
    return found


def similar(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have a similarity of SIMILARITY or more."""
    sets = [np.frombuffer(x, np.uint64) for x in (left if left is right else [*left, *right])]
    sizes = np.array([len(s) for s in sets])
    joined = np.concatenate(sets)
    order = np.argsort(joined)
    column = np.cumsum(np.append(0, np.diff(joined[order]) != 0), dtype=np.int32)
    row = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del joined, order
    several = np.bincount(column) > 1
    shared = several[column]
    row, column = row[shared], (np.cumsum(several, dtype=np.int32) - 1)[column[shared]]
    first = slice(0, len(left))
    second = first if left is right else slice(len(left), len(sets))
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(1, 2_000_000 // len(sets))  # so many shingles at once
    for start in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(several.sum()) - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[first] @ has[second].T
    alike = np.zeros(common.shape, bool)
    for i in range(0, len(left), 200):
        union = sizes[first][i:i + 200, None] + sizes[second] - common[i:i + 200]
        alike[i:i + 200] = common[i:i + 200] >= SIMILARITY * union - 1e-6
    return alike


def similarity_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs`` (doc_id, text).

    ``n_links`` counts the other documents with a similarity of SIMILARITY or more,
    copies included; ``class_id`` is the smallest doc_id reachable over such links.
    Texts of fewer than SHINGLE words are alike if their words are.  Null texts
    and texts without words are linked with nothing.
    """
    docs = docs.select("doc_id", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(part, 500).columns)):
                    shingles = shingle_set(text)
                    key = xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else f"empty {doc_id}"
                    rows.append({"doc_id": doc_id, "set_key": key, "paths": paths(shingles)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("set_key", pa.string()), (
        "paths", pa.list_(pa.struct([("bucket", pa.int64()), ("split", pa.list_(pa.int64()))])))])
    found = docs.mapInArrow(search, "doc_id long, set_key string, paths array<struct<bucket:long,split:array<long>>>").checkpoint()
    sets = found.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("paths").alias("paths"))
    sets = sets.checkpoint()
    first = shared_buckets(sets.select("id", F.explode("paths").alias("path")).select("id", "path.bucket", "path.split"))
    chosen = F.when(F.col("size") > SMALL_BUCKET, F.col("split")).otherwise(F.array("bucket"))
    members = shared_buckets(first.select("id", F.explode(chosen).alias("bucket")).distinct())
    places = (members.groupBy("id").agg(F.collect_list(F.struct("bucket", "size")).alias("places"))
              .join(sets.select("id", "copies"), "id").checkpoint())

    @F.arrow_udf("binary")
    def payload(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(x.as_py()).tobytes() for x in texts], pa.binary())

    placed = (docs.join(broadcast_if_bounded(places, places.count(), 2 * RUNS), docs["doc_id"] == places["id"])
              .withColumn("payload", payload("text")).select("id", "copies", "payload", "places.bucket", "places")
              .withColumnRenamed("bucket", "buckets").withColumn("place", F.explode("places"))
              .select("id", "copies", "payload", "buckets", "place.bucket", "place.size"))
    links = count_links(placed, similar).checkpoint()
    linked = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    by_set = (sets.select("set_key", "id", "copies").join(linked, "id", "left").join(classes, "id", "left")
              .select("set_key", F.coalesce("component", "id").alias("class_id"),
                      (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return found.select("doc_id", "set_key").join(by_set, "set_key").select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class."""
    copies = similarity_classes(docs).where("doc_id != class_id").select("doc_id").checkpoint()
    return docs.join(broadcast_if_bounded(copies, copies.count()), "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity class and number of links of every document."""
    return similarity_classes(read_table(spark, data_dir, "documents"))
