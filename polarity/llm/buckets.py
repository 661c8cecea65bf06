"""Compare the members of search buckets and count every link once.

A search puts each item into several buckets, so a pair may meet more than
once.  Every member carries the list of its buckets, and a pair counts only in
the smallest bucket that both are in.  No table of pairs is ever made: a bucket
returns, for each member, how many copies it is linked with and the smallest
member that it hangs together with.

A bucket with over BLOCK members is cut into blocks, and each two blocks meet
in a task of their own, so neither memory nor a task's work grows with the bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLOCK = 2_000
TILE = 200    # rows of a comparison that are summed up at once
LINKS = "id long, n_links long, root long"
#: Links of payloads within one set or between two: rows and columns that are alike.
Compare = Callable[[list[bytes], list[bytes]], np.ndarray]


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, id) of buckets with two members or more, with the bucket's size."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def _by_rows(table: np.ndarray, take: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``take`` of a few rows of the table at a time, since it makes them eight times as wide."""
    return np.concatenate([take(table[i:i + TILE]) for i in range(0, len(table), TILE)])


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column is joined with."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, _by_rows(linked, lambda rows: np.where(rows, right, none).min(1)))
        new_right = np.minimum(right, _by_rows(linked.T, lambda rows: np.where(rows, new_left, none).min(1)))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _meet(rows: dict[str, list], own: int, other: int, compare: Compare) -> pa.RecordBatch | None:
    """The links between two blocks of a bucket, or within one."""
    block = np.array(rows["block"])
    first = np.flatnonzero(block == own)
    second = first if own == other else np.flatnonzero(block == other)
    if not len(first) or not len(second):
        return None
    payloads = [rows["payload"][i] for i in first]
    linked = compare(payloads, payloads if own == other else [rows["payload"][i] for i in second])
    if own == other:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    ids, copies, bucket = np.array(rows["id"]), np.array(rows["copies"]), rows["bucket"][0]
    roots = _roots(linked, ids[first], ids[second])
    earlier = {b: i for i, b in enumerate(sorted({b for x in rows["buckets"] for b in x if b < bucket}))}
    fresh = linked.copy()  # links of members that did not meet in an earlier bucket
    seen = np.zeros((len(block), len(earlier)), np.float32)
    for i, x in enumerate(rows["buckets"]):
        seen[i, [earlier[b] for b in x if b < bucket]] = 1
    for i in range(0, len(first) if earlier else 0, TILE):
        fresh[i:i + TILE] &= seen[first[i:i + TILE]] @ seen[second].T == 0
    sides = [(first, fresh, copies[second], linked.any(1), roots[0])]
    if own != other:
        sides.append((second, fresh.T, copies[first], linked.any(0), roots[1]))
    found = [(ids[at][touched], _by_rows(links, lambda rows: rows @ weights)[touched], root[touched])
             for at, links, weights, touched, root in sides]
    return pa.RecordBatch.from_pydict({name: np.concatenate(x) for name, x in zip(("id", "n_links", "root"), zip(*found))})


def count_links(members: DataFrame, compare: Compare) -> DataFrame:
    """(id, n_links, root) for the members that each bucket links, from rows of
    (bucket, size, id, copies, buckets, payload); an id may have several rows."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (members.withColumn("blocks", blocks).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "copies", "buckets", "payload"))
    keys = ["bucket", "low", "high"]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by bucket and blocks; one meeting is held at a time."""
        key, held = None, {name: [] for name in dealt_columns}
        for rows in (batch.slice(i, 500).to_pydict() for batch in batches for i in range(0, batch.num_rows, 500)):
            marks = list(zip(*(rows[k] for k in keys)))
            start = 0
            for i in range(1, len(marks) + 1):
                if i < len(marks) and marks[i] == marks[start]:
                    continue
                if marks[start] != key:
                    if key and (out := _meet(held, *key[1:], compare)):
                        yield out
                    key, held = marks[start], {name: [] for name in dealt_columns}
                for name in dealt_columns:
                    held[name] += rows[name][start:i]
                start = i
        if key and (out := _meet(held, *key[1:], compare)):
            yield out

    dealt_columns = dealt.columns
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(meet, LINKS)
