"""Multinomial Naive Bayes training.

A model is its configuration, the training classes (id, label, document
count, log prior), the vocabulary size V, the per-class weight totals S(c)
and one ``terms`` table with a row per vocabulary term: its corpus
statistics and, in column ``s<c>`` for every training class c, the summed
weight S(c,w) of the term over the training reviews of that class.  Keeping
all classes of a term on one row means scoring joins each review term once,
whatever the number of classes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from polarity.config import NBConfig
from polarity.functions.sizing import MAX_CLASSES, collect_bounded
from polarity.operators.corpus import LabelCodes, Split
from polarity.operators.features import cap_vocabulary, explode_vectors, idf_column, tfidf_pairs


def s_col(class_id: int) -> str:
    return f"s{class_id}"


@dataclass(frozen=True)
class ClassStat:
    class_id: int
    label: str
    n_docs: int
    log_prior: float


@dataclass
class NBModel:
    config: NBConfig
    classes: list[ClassStat]
    terms: DataFrame          # term, total, doc_freq, idf, s<c>...
    vocab_size: int
    sums: dict[int, float]    # S(c): a class's weights summed over the vocabulary
    n_fit: int                # reviews the vocabulary (and idf) was fitted on
    n_train: int

    @property
    def class_ids(self) -> list[int]:
        return [c.class_id for c in self.classes]

    def unsmoothed_weights(self) -> DataFrame:
        """class_id, term, weight = S(c,w), pairs with a positive sum only."""
        return self._long("weight").where(F.col("weight") > 0)

    def laplace_weights(self) -> DataFrame:
        """class_id, term, weight = S(c,w) + 1 for every class and vocabulary term."""
        return self._long("raw").select("class_id", "term", (F.col("raw") + 1.0).alias("weight"))

    def weights(self) -> DataFrame:
        return self.laplace_weights() if self.config.smoothed else self.unsmoothed_weights()

    def _long(self, name: str) -> DataFrame:
        cols = [F.struct(F.lit(c).cast("long").alias("class_id"), F.col(s_col(c)).alias(name))
                for c in self.class_ids]
        return (self.terms.select("term", F.explode(F.array(*cols)).alias("_e"))
                          .select("_e.class_id", "term", f"_e.{name}"))

    def totals(self, unseen: int = 0) -> dict[int, float]:
        """Likelihood denominators Z(c): S(c) + V + U when smoothed, S(c) otherwise."""
        if self.config.smoothed:
            return {c: self.sums[c] + self.vocab_size + unseen for c in self.class_ids}
        return dict(self.sums)

    def release(self):
        self.terms.unpersist()


def class_priors(vectors: DataFrame, split: Split, codes: LabelCodes) -> list[ClassStat]:
    """Training classes with n_docs and log prior ln(n_c / n_train), termless reviews included."""
    train = vectors.where(~split.is_test()) if split.cut is not None else vectors
    rows = collect_bounded(train.groupBy("class_id").count(), MAX_CLASSES, "training classes")
    n_train = sum(r["count"] for r in rows)
    labels = codes.label_of()
    return [ClassStat(r["class_id"], labels.get(r["class_id"]), r["count"],
                      math.log(r["count"] / n_train))
            for r in sorted(rows, key=lambda r: r["class_id"])]


def train(vectors: DataFrame, split: Split, config: NBConfig, codes: LabelCodes,
          key: str = "review_id") -> NBModel:
    """Fit vocabulary, idf and per-class term weights on the ordered split.

    ``vectors`` are the corpus term vectors (key, class_id, tf, ...).  The
    vocabulary is fitted on all rows or on the training rows
    (``config.fit_scope``) and optionally capped; weights are summed over the
    training rows only.
    """
    classes = class_priors(vectors, split, codes)
    cids = [c.class_id for c in classes]
    is_test = split.is_test()
    v = vectors.withColumn("_test", is_test)
    train_v = v.where(~F.col("_test"))
    fit_v = v if config.fit_scope == "all" else train_v
    n_fit = split.n if config.fit_scope == "all" else split.n_train
    pairs = explode_vectors(fit_v, [key, "class_id", "_test"])

    if not config.tfidf:
        # One aggregation gives the vocabulary statistics and every class sum.
        sums = [F.sum(F.when(~F.col("_test") & (F.col("class_id") == c), F.col("count")))
                  .cast("double").alias(s_col(c)) for c in cids]
        stats = pairs.groupBy("term").agg(F.sum("count").cast("long").alias("total"),
                                          F.count("*").cast("long").alias("doc_freq"), *sums)
        terms = cap_vocabulary(stats, config.max_features).withColumn("idf", F.lit(None).cast("double"))
    else:
        stats = pairs.groupBy("term").agg(F.sum("count").cast("long").alias("total"),
                                          F.count("*").cast("long").alias("doc_freq"))
        vocab = cap_vocabulary(stats, config.max_features).withColumn("idf", idf_column(n_fit))
        vocab = vocab.persist(StorageLevel.MEMORY_AND_DISK)
        n_vocab = vocab.count()   # exact size: decides whether the idf table may be broadcast
        train_pairs = explode_vectors(train_v, [key, "class_id"])
        weighted = tfidf_pairs(train_pairs, vocab, n_vocab, key)
        sums = weighted.groupBy("term").agg(
            *[F.sum(F.when(F.col("class_id") == c, F.col("weight"))).alias(s_col(c)) for c in cids])
        terms = vocab.join(sums, "term", "left")

    terms = terms.select("term", "total", "doc_freq", "idf",
                         *[F.coalesce(F.col(s_col(c)), F.lit(0.0)).alias(s_col(c)) for c in cids])
    terms = terms.persist(StorageLevel.MEMORY_AND_DISK)
    agg = terms.agg(F.count("*").alias("v"), *[F.sum(s_col(c)).alias(s_col(c)) for c in cids]).collect()[0]
    if config.tfidf:
        vocab.unpersist()  # its columns are now in terms
    sums_by_class = {c: float(agg[s_col(c)] or 0.0) for c in cids}
    return NBModel(config, classes, terms, int(agg["v"]), sums_by_class, n_fit, split.n_train)
