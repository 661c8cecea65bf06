"""Remove passages of LENGTH bytes or more that occur more than once.

Every LENGTH-byte string has one anchor: its 64-byte gram with the smallest hash.
Equal strings have equal anchors, so a string can repeat only where its anchor
does.  Stretches of a text with one anchor are counted by anchor and content;
repeated ones need no more work.  Where an anchor has different stretches, each
is fetched once, and suffix arrays over shards of stretches find the strings
that they share.  Anchors with very many or very long different stretches are dealt
out by the strings themselves instead, so no anchor has to fit in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.functions.sizing import broadcast_if_bounded
from polarity.llm.similar_texts import mix
from polarity.llm.suffixes import repeated_starts
from polarity.sources.tables import read_table

LENGTH = 400
GRAM = 64
GRAMS = LENGTH - GRAM + 1            # in each string
PIECE = 1 << 20                      # strings looked at together
SHARD_BYTES = 1 << 20
MOST_STRETCHES = 1_000               # of one anchor in one shard
MOST_BYTES = 4 << 20                 # of these stretches; a short line that repeats for long is one stretch
FACTOR = 0xD1342543DE82EF95
LOW = np.uint64(0xFFFFFFFF)


def _powers(factor: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(PIECE + LENGTH, factor, np.uint64)))


POWERS, INVERSES = _powers(FACTOR), _powers(pow(FACTOR, -1, 1 << 64))


def anchors(data: bytes) -> Iterator[tuple[int, int, int, bool]]:
    """(start, n, anchor, several) of stretches of ``n`` string starts with the same
    anchor hash; ``several`` if it comes from more than one place."""
    for offset in range(0, len(data) - LENGTH + 1, PIECE):
        part = np.frombuffer(data, np.uint8, min(len(data) - offset, PIECE + LENGTH - 1), offset)
        sums = np.append(np.uint64(0), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS[:len(part)]))
        hashes = mix((sums[GRAM:] - sums[:-GRAM]) * INVERSES[:len(part) - GRAM + 1], 1)
        least = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= GRAMS:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:len(least) - GRAMS + size], least[GRAMS - size:])
        place = (least & LOW).astype(np.int64)
        own = hashes[place]
        cuts = np.append(np.flatnonzero(np.append(True, own[1:] != own[:-1])), len(own))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield offset + start, end - start, int(own[start].astype(np.int64)), bool(place[start] != place[end - 1])


def runs(found: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _shared_strings(rows: list[tuple[int, int, bytes]]) -> Iterator[dict]:
    """The string starts of (anchor, content, data) rows that occur elsewhere among them."""
    joined = np.frombuffer(b"\xfe".join(data for _, _, data in rows) + b"\xff", np.uint8) + np.uint8(1)
    found, start = repeated_starts(joined, LENGTH), 0
    for anchor, content, data in rows:
        for a, b in runs(found[start:start + len(data) - LENGTH + 1]):
            yield {"anchor": anchor, "content": content, "first": a, "last": b - 1}
        start += len(data) + 1


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of bytes covered by strings that occur more than once; ranges may overlap."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    part_type = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("anchor", pa.int64()),
                           ("content", pa.int64()), ("several", pa.bool_())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                rows = [(doc_id, start, n, anchor, xxhash.xxh3_64_intdigest(data[start:start + n + LENGTH - 1]) - 2**63, several)
                        for start, n, anchor, several in anchors(data)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), part_type.types)], schema=part_type)

    parts = docs.mapInArrow(cut, "doc_id long, start long, n long, anchor long, content long, several boolean").checkpoint()
    stretches = parts.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n")).alias("at"), F.max("several").alias("several"))
    variants = stretches.groupBy("anchor").agg(
        F.count("*").alias("variants"), F.max("several").alias("within"),
        ((F.count("*") > MOST_STRETCHES) | (F.sum(F.col("at.n") + LENGTH - 1) > MOST_BYTES)).alias("large"))
    unclear = (stretches.select("anchor", "content", "at").join(variants.where("variants > 1 or within"), "anchor")
               .groupBy("at.doc_id").agg(F.collect_list(F.struct("anchor", "content", "large", "at.start", "at.n")).alias("wanted")))
    fetched = (docs.join(unclear, "doc_id").withColumn("part", F.explode("wanted"))
               .select("part.anchor", "part.content", "part.large",
                       F.substring("data", (F.col("part.start") + 1).cast("int"), (F.col("part.n") + LENGTH - 1).cast("int")).alias("data"))
               .checkpoint())
    range_type = pa.schema([(c, pa.int64()) for c in ("anchor", "content", "first", "last")])
    range_ddl = "anchor long, content long, first long, last long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by anchor; a shard ends between two anchors."""
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES and row[0] != held[-1][0]:
                    yield pa.RecordBatch.from_pylist(list(_shared_strings(held)), range_type)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield pa.RecordBatch.from_pylist(list(_shared_strings(held)), range_type)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each string of a stretch once, with its first start and count; then, without a string, the ranges of those that recur in it."""
        for batch in batches:
            for anchor, content, data in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [xxhash.xxh3_128_digest(data[i:i + LENGTH]) for i in range(len(data) - LENGTH + 1)]
                times, first = Counter(hashes), dict(zip(reversed(hashes), reversed(range(len(hashes)))))
                rows = [(anchor, content, i, i, string, times[string]) for string, i in first.items()]
                rows += [(anchor, content, a, b - 1, None, 0) for a, b in runs(np.array([times[h] > 1 for h in hashes]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), string_type.types)], schema=string_type)

    string_type = pa.schema([*range_type, ("string", pa.binary()), ("times", pa.int64())])
    columns = ["anchor", "content", "data"]
    few = (fetched.where(~F.col("large")).select(columns).repartition("anchor").sortWithinPartitions("anchor")
           .mapInArrow(search, range_ddl))
    single = fetched.where("large").select(columns).mapInArrow(strings, f"{range_ddl}, string binary, times long")
    again = single.where("string is not null").groupBy("string").agg(F.sum("times").alias("in_all")).where("in_all > 1")
    ranges = ["anchor", "content", "first", "last"]
    many = single.join(again, "string").select(ranges).union(single.where("string is null").select(ranges))
    by_content = few.union(many).groupBy("anchor", "content").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    known = (stretches.select("anchor", "content", "copies").join(by_content, ["anchor", "content"], "left")
             .where("copies > 1 or ranges is not null"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("n") - 1).alias("last")))
    return (parts.join(known, ["anchor", "content"])
            .withColumn("range", F.explode(F.when(F.col("copies") > 1, whole).otherwise(F.col("ranges"))))
            .select("doc_id", (F.col("start") + F.col("range.first")).alias("start"),
                    (F.col("start") + F.col("range.last") + LENGTH).alias("end")))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for each row of (doc_id, text): the removed byte
    ranges, in order and apart, and the remaining bytes.

    Every occurrence goes, the first one too.  Texts count as UTF-8 and null as
    empty; strings never run from one document into the next.  Ids must be unique.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    @F.arrow_udf("array<struct<start:long,end:long>>")
    def joined(column: pa.Array) -> pa.Array:
        out = []
        for found in column.to_pylist():
            merged: list[list[int]] = []
            for start, end in sorted((r["start"], r["end"]) for r in found or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            out.append([{"start": a, "end": b} for a, b in merged])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    @F.arrow_udf("binary")
    def rest(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for data, found in zip(texts.to_pylist(), removed.to_pylist()):
            edges = [0, *(x for r in found for x in (r["start"], r["end"])), len(data)]
            out.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.array(out, pa.binary())

    data = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    removed = ranges.select("doc_id", joined("ranges").alias("removed")).checkpoint()
    n_ranges = removed.agg(F.sum(F.size("removed"))).first()[0] or 0  # with these at hand in every task, no text has to move
    marked = data.join(broadcast_if_bounded(removed, n_ranges), "doc_id", "left").withColumn(
        "removed", F.coalesce("removed", F.array().cast("array<struct<start:long,end:long>>")))
    return marked.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), "removed", rest("data", "removed").alias("kept"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed bytes and runs of every document and a digest of what is left."""
    left = remove_repeated(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
