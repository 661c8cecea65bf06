"""Find documents with equal texts, against an index of the texts seen so far.

The index holds the digest of every distinct text, dealt out to shards.  Each
shard is a minimal perfect hash: a digest's slot follows from a few bits, and the
slot holds the whole digest, the id of the document that stays and the number of
copies.  A text that is new lands in some slot too, so the digest there is
compared byte by byte; texts that fail are grouped among themselves.

Texts are equal when they are identical after each run of white space
(``[\\x20\\x09-\\x0D]``) has become one space.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from polarity.llm.similar_texts import mix
from polarity.session import checkpoint_dir
from polarity.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SHARD = 200_000          # digests in a shard
HOT_GROUPS = 50_000      # groups that may be sent to every task
GROUPS = "digest binary, keep_id long, copies long"


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """32-byte digests as rows of four numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


class PerfectHash:
    """Numbers n distinct digests from 0 to n - 1.

    On each level the digests left are hashed to twice as many places; those
    alone in their place stay there, and their slot is the number of taken places before.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        taken = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.slots = [before + np.cumsum(level) - 1 for before, level in zip(taken, levels)]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, level % 4], level) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = cls._places(keys, len(levels), size := 8 * (len(keys) // 4 + 1))
            levels.append(np.bincount(places, minlength=size) == 1)
            keys = keys[~levels[-1][places]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest; for one that is not in the table any slot, or -1."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, (level, slot) in enumerate(zip(self.levels, self.slots)):
            places = self._places(keys[left], number, len(level))
            slots[left] = np.where(level[places], slot[places], -1)
            left = left[~level[places]]
        return slots


def text_digest() -> Column:
    """SHA-256 of each whole text after its white space is evened out; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "), 256))


def text_groups(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, copies): each distinct text with its smallest id."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def build_index(groups: DataFrame, expected: int) -> DataFrame:
    """An index of ``groups``, one row per shard; write it to a table to keep it.

    ``expected`` is the number of texts that the index, or a batch looked up in it, will hold.
    """
    shards = max(1, math.ceil(expected / SHARD))

    def build(table: pa.Table) -> pa.Table:
        keys = _words(table["digest"])
        hashes = PerfectHash.build(keys)
        table = table.take(np.argsort(hashes.find(keys)))
        return pa.table({"shard": table["shard"][:1], "shards": pa.array([shards], pa.int32()),
                         "levels": pa.array([[np.packbits(x).tobytes() for x in hashes.levels]], pa.list_(pa.binary())),
                         "digests": pa.array([b"".join(table["digest"].to_pylist())], pa.binary()),
                         "keep_ids": pa.array([table["keep_id"].to_pylist()], pa.list_(pa.int64())),
                         "copies": pa.array([table["copies"].to_pylist()], pa.list_(pa.int64()))})

    return _sharded(groups, shards).groupBy("shard").applyInArrow(
        build, "shard int, shards int, levels array<binary>, digests binary, keep_ids array<long>, copies array<long>")


def merge(index: DataFrame, groups: DataFrame) -> DataFrame:
    """(digest, keep_id, copies, known) of every text in ``index`` or ``groups``.

    A text that is in the index is counted there and keeps the smaller id;
    ``known`` tells whether it was there before.
    """
    first = index.select("shards").first()
    if first is None:
        return groups.withColumn("known", F.lit(False))

    def look_up(known: pa.Table, new: pa.Table) -> pa.Table:
        columns = ["digest", "keep_id", "copies"]
        new = new.select(columns)
        if not known.num_rows:
            return new.append_column("known", pa.array([False] * len(new), pa.bool_()))
        shard = known.to_pylist()[0]
        levels = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in shard["levels"]]
        stored = np.frombuffer(shard["digests"], np.uint64).reshape(-1, 4)
        keep, copies = pa.array(shard["keep_ids"], pa.int64()), np.array(shard["copies"])
        keys = _words(new["digest"])
        slots = PerfectHash(levels).find(keys)
        same = (slots >= 0) & (stored[slots] == keys).all(1)
        repeats, at = new.filter(pa.array(same)), slots[same]
        copies[at] += repeats["copies"].to_numpy()
        row = np.full(len(copies), -1)
        row[at] = np.arange(len(at))
        other = repeats["keep_id"].combine_chunks().take(pa.array(row, mask=row < 0))
        old = pa.table({"digest": pa.array([x.tobytes() for x in stored], pa.binary()),
                        "keep_id": pc.min_element_wise(keep, other), "copies": copies, "known": np.full(len(copies), True)})
        rest = new.filter(pa.array(~same))
        return pa.concat_tables([old, rest.append_column("known", pa.array([False] * len(rest), pa.bool_())).cast(old.schema)])

    return (index.groupBy("shard").cogroup(_sharded(groups, first["shards"]).groupBy("shard"))
            .applyInArrow(look_up, GROUPS + ", known boolean"))


def with_groups(digests: DataFrame, groups: DataFrame, n_docs: int) -> DataFrame:
    """``digests`` with the other columns of ``groups``.

    Groups with very many copies are sent to all tasks, so that no task gets all
    their documents; only the others meet theirs in a shuffle.
    """
    large = F.col("copies") > n_docs // HOT_GROUPS + 100
    hot = F.broadcast(groups.where(large))
    return digests.join(hot, "digest").unionByName(
        digests.join(hot.select("digest"), "digest", "left_anti").join(groups.where(~large), "digest"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, keep_id, copies) for every row of ``docs`` (doc_id, text).

    The documents with the lower half of the ids are indexed first and the others
    looked up in that index.  Of equal texts the smallest id stays.  Rows without an
    id stay only if no row with an id has their text, and rows that repeat an id stay or go together.
    """
    checkpoint_dir(docs.sparkSession)
    digests = docs.select("doc_id", text_digest().alias("digest")).checkpoint()
    n, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    earlier = F.lit(False) if low is None else F.coalesce(F.col("doc_id") <= (low + high) // 2, F.lit(False))
    index = build_index(text_groups(digests.where(earlier)), n).checkpoint()
    groups = merge(index, text_groups(digests.where(~earlier))).drop("known").checkpoint()
    return with_groups(digests, groups, n)


def new_documents(docs: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not in ``index``, of equal texts the one with the smallest id."""
    digests = docs.select("doc_id", text_digest().alias("digest"))
    fresh = merge(index, text_groups(digests)).where("not known").select(F.col("keep_id").alias("id"), "digest")
    return docs.join(fresh, docs["doc_id"].eqNullSafe(fresh["id"]) & (text_digest() == fresh["digest"]), "left_semi")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its equal texts, and how many there are."""
    found = exact_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
