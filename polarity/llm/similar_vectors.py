"""Find near-duplicate vectors with a forest of random-projection trees.

A tree splits the space again and again at the median along a random direction.
Vectors close to a split go to both sides, so near copies stay together; a group
of them that splits would not make smaller is left whole.  Only vectors in the same leaf and
with the same label are compared, exactly and in double precision; the links of
all trees are united.  The trees are fitted on a bounded sample, but every vector
is placed in every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.llm.buckets import count_links
from polarity.llm.components import components
from polarity.sources.tables import read_table

SIMILARITY = 0.98
TREES = 2
SAMPLE_ROWS = 20_000    # vectors that the trees are fitted on, about
LEAF_ROWS = 1_000       # vectors of all labels that a leaf should hold
DIRECTIONS = 8          # tried for each split
#: Vectors up to this far from a split go both ways.  It is the distance of unit vectors
#: that are just similar, and also the standard deviation of their distance along a random
#: direction: a split parts them only where that is over twice as large as usual.
OVERLAP = (2 - 2 * SIMILARITY) ** 0.5
LARGEST_SIDE = 0.75     # share of a node's vectors; a node that no split makes smaller stays whole

#: direction, lower and upper edge of the overlap, the two sides; None is a leaf.
Node = tuple[np.ndarray, float, float, "Node", "Node"] | None


def fit_tree(sample: np.ndarray, leaf_rows: float, random: np.random.Generator) -> Node:
    if len(sample) <= max(leaf_rows, 8):
        return None
    directions = random.standard_normal((DIRECTIONS, sample.shape[1]))
    along = sample @ directions.T
    middle = np.median(along, axis=0)
    left, right = along <= middle + OVERLAP, along >= middle - OVERLAP
    larger = np.maximum(left.mean(0), right.mean(0))
    best = int(larger.argmin())
    if larger[best] > LARGEST_SIDE:  # near copies, mostly
        return None
    return (directions[best], middle[best] - OVERLAP, middle[best] + OVERLAP,
            fit_tree(sample[left[:, best]], leaf_rows, random), fit_tree(sample[right[:, best]], leaf_rows, random))


def leaves(node: Node, vectors: np.ndarray, rows: np.ndarray, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows) of one tree; a row near a split is in several leaves."""
    if not len(rows):
        return
    if node is None:
        yield path, rows
        return
    direction, low, high, left, right = node
    along = vectors[rows] @ direction
    yield from leaves(left, vectors, rows[along <= high], 2 * path)
    yield from leaves(right, vectors, rows[along >= low], 2 * path + 1)


def similar(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which unit vectors have a cosine of SIMILARITY or more."""
    a, b = (np.frombuffer(b"".join(x)).reshape(len(x), -1) for x in (left, right))
    return a @ b.T >= SIMILARITY


def near_duplicates(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, label, ``vector``).

    Rows are linked if their labels are equal and their cosine is at least SIMILARITY.
    Null labels and vectors that are null, empty, zero or hold null or non-finite
    numbers are linked with nothing; vectors of different lengths neither.
    """
    size = F.sqrt(F.aggregate(F.col(vector), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    good = F.coalesce((size > 0) & (size < float("inf")) & F.col("label").isNotNull(), F.lit(False))
    checked = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col(vector).alias("v"), good.alias("good"))
    usable = checked.where("good")
    lengths = dict(usable.groupBy(F.size("v")).count().collect())
    total = sum(lengths.values())
    rows = usable.select("v").sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=1).collect()
    random, forests = np.random.default_rng(1), {}
    for n in sorted(lengths):
        sample = np.array([r["v"] for r in rows if len(r["v"]) == n], float).reshape(-1, n)
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        forests[n] = [fit_tree(sample, LEAF_ROWS * len(rows) / total, random) for _ in range(TREES)]
    shared = vectors.sparkSession.sparkContext.broadcast(forests)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, copies, values = (c.to_pylist() for c in batch.columns)
            buckets: list[list[int]] = [[] for _ in ids]
            payloads: list[bytes] = [b""] * len(ids)
            for n, forest in shared.value.items():
                rows = np.array([i for i, v in enumerate(values) if len(v) == n], int)
                if not len(rows):
                    continue
                unit = np.zeros((len(ids), n))
                unit[rows] = np.array([values[i] for i in rows], float)
                unit[rows] /= np.linalg.norm(unit[rows], axis=1, keepdims=True)
                for tree, node in enumerate(forest):
                    for leaf, found in leaves(node, unit, rows):
                        for i in found:
                            buckets[i].append(xxhash.xxh3_64_intdigest(f"{n} {tree} {leaf} {labels[i]}") - 2**63)
                for i in rows:
                    payloads[i] = unit[i].tobytes()
            yield pa.RecordBatch.from_pydict({"id": ids, "copies": copies, "buckets": buckets, "payload": payloads}, schema)

    schema = pa.schema([("id", pa.int64()), ("copies", pa.int64()), ("buckets", pa.list_(pa.int64())), ("payload", pa.binary())])
    sets = usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    placed = (sets.select("id", "label", "copies", "v")
              .mapInArrow(place, "id long, copies long, buckets array<long>, payload binary").checkpoint())
    sizes = placed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    links = count_links(placed.withColumn("bucket", F.explode("buckets")).join(sizes, "bucket"), similar).checkpoint()
    linked = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    by_set = (sets.join(linked, "id", "left").join(classes, "id", "left")
              .select("label", "v", F.coalesce("component", "id").alias("component_id"),
                      (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = usable.select("vec_id", "label", "v").join(by_set, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = checked.where(~F.col("good")).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
