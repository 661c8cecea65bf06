"""Corpus preparation: label numbering, the ordered hold-out split, previews."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from polarity.functions.ordering import key_at, with_positions
from polarity.functions.sizing import MAX_CLASSES, broadcast_if_bounded, collect_bounded
from polarity.session import checkpoint_dir


def number_labels(docs: DataFrame, key: str = "review_id") -> DataFrame:
    """label, class_id, n_docs, first_<key>: any number of labels, numbered 0, 1, 2, ...
    by first appearance.  Labels compare exactly as stored; nulls get no number."""
    checkpoint_dir(docs.sparkSession)
    first = f"first_{key}"
    labels = (docs.where(F.col("label").isNotNull()).groupBy("label")
              .agg(F.min(key).alias(first), F.count("*").alias("n_docs")).checkpoint())
    return with_positions(labels, first, "class_id").select("label", "class_id", "n_docs", first)


def attach_class_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's class_id from a ``number_labels`` table; null for a null label."""
    numbers = labels.select("label", "class_id")
    return docs.join(broadcast_if_bounded(numbers, numbers.count()), "label", "left")


@dataclass(frozen=True)
class LabelCode:
    label: str
    class_id: int
    n_docs: int
    first_id: int


class LabelCodes:
    """Class numbering of a model's labels: numbered 0, 1, 2, ... by first appearance.

    Labels compare exactly as stored.  The table has one row per distinct
    label, so it is small and lives on the driver.
    """

    def __init__(self, codes: list[LabelCode], key: str = "review_id"):
        self.codes = codes
        self.key = key

    @classmethod
    def fit(cls, docs: DataFrame, key: str = "review_id", label: str = "label") -> "LabelCodes":
        agg = (docs.where(F.col(label).isNotNull())
                   .groupBy(label).agg(F.min(key).alias("first_id"), F.count("*").alias("n_docs")))
        rows = collect_bounded(agg, MAX_CLASSES, "distinct labels")
        rows = sorted(rows, key=lambda r: r["first_id"])
        return cls([LabelCode(r[label], i, r["n_docs"], r["first_id"]) for i, r in enumerate(rows)], key)

    def by_label(self) -> dict[str, int]:
        return {c.label: c.class_id for c in self.codes}

    def label_of(self) -> dict[int, str]:
        return {c.class_id: c.label for c in self.codes}

    def to_df(self, spark) -> DataFrame:
        """label, class_id, n_docs, first_review_id."""
        return spark.createDataFrame(
            [(c.label, c.class_id, c.n_docs, c.first_id) for c in self.codes],
            f"label string, class_id long, n_docs long, first_{self.key} long")

    def class_column(self, label_col: str = "label"):
        """Column expression mapping a label to its class_id (null if unknown)."""
        if not self.codes:
            return F.lit(None).cast("long")
        pairs = []
        for c in self.codes:
            pairs += [F.lit(c.label), F.lit(c.class_id).cast("long")]
        return F.create_map(*pairs)[F.col(label_col)]

    def label_column(self, class_col: str):
        """Column expression mapping a class_id to its label."""
        if not self.codes:
            return F.lit(None).cast("string")
        pairs = []
        for c in self.codes:
            pairs += [F.lit(c.class_id).cast("long"), F.lit(c.label)]
        return F.create_map(*pairs)[F.col(class_col)]


def encode_labels(corpus: DataFrame, key: str = "review_id") -> DataFrame:
    """label, class_id, n_docs, first_review_id for each distinct corpus label."""
    return number_labels(corpus, key)


def with_class_ids(corpus: DataFrame, codes: LabelCodes, label_col: str = "label") -> DataFrame:
    return corpus.withColumn("class_id", codes.class_column(label_col))


@dataclass(frozen=True)
class Split:
    """The ordered hold-out split: the last ``n_test`` rows in key order are test rows."""
    n: int
    n_test: int
    cut: object  # key of the first test row, None when there are none
    key: str = "review_id"

    @property
    def n_train(self) -> int:
        return self.n - self.n_test

    def is_test(self):
        if self.cut is None:
            return F.lit(False)
        return F.col(self.key) >= F.lit(self.cut)

    @classmethod
    def fit(cls, corpus: DataFrame, test_size: float, key: str = "review_id",
            n: int | None = None) -> "Split":
        if n is None:
            n = corpus.count()
        n_test = math.floor(n * float(test_size))   # product in double precision
        cut = key_at(corpus, key, n - n_test, n) if n_test > 0 else None
        return cls(n, n_test, cut, key)


def ordered_split(corpus: DataFrame, test_size: float = 0.2, key: str = "review_id") -> DataFrame:
    """review_id, position, split ('train' or 'test') for every corpus row."""
    n = corpus.count()
    n_test = math.floor(n * float(test_size))
    pos = with_positions(corpus.select(key), key, "position", n)
    return pos.select(key, "position",
                      F.when(F.col("position") >= n - n_test, "test").otherwise("train").alias("split"))


def true_labels(event_labels: DataFrame) -> DataFrame:
    """event_id, label: the latest label that people gave to each event, ties to the larger label_id."""
    given = event_labels.where(F.col("label").isNotNull())
    return given.groupBy("event_id").agg(F.max_by("label", F.struct("labelled_at", "label_id")).alias("label"))


def preview(df: DataFrame, n: int = 5, key: str = "review_id") -> DataFrame:
    """The first ``n`` rows in key order, every column as stored."""
    return df.orderBy(key).limit(n)
