"""Saving and loading trained models.

A saved model is a folder of versions.  Each version holds the vocabulary
(term, total, doc_freq, idf), the weights in long form (class_id, term,
weight), the per-term class sums used for scoring, the class table
(class_id, label, n_docs, log_prior, raw_total, total) and the
configuration.  The configuration is written last, and a version counts
only once its write has committed, so a reader never sees half a model and
saving again replaces the model atomically for every later reader.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.config import NBConfig
from polarity.operators.model import ClassStat, NBModel

PARTS = ("vocabulary", "weights", "terms", "classes", "config")


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v") and fs.exists(st.getPath().suffix("/config/_SUCCESS")):
            names.append(name)
    return sorted(names)


def class_table(model: NBModel, spark: SparkSession) -> DataFrame:
    totals = model.totals(0)
    rows = [(c.class_id, c.label, c.n_docs, c.log_prior, model.sums[c.class_id], totals[c.class_id])
            for c in model.classes]
    return spark.createDataFrame(rows, "class_id long, label string, n_docs long, log_prior double, "
                                       "raw_total double, total double")


def save_model(model: NBModel, root: str) -> str:
    """Write a new version of the model under ``root``; returns its folder."""
    spark = model.terms.sparkSession
    version = f"{root.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    model.terms.select("term", "total", "doc_freq", "idf").write.parquet(f"{version}/vocabulary")
    model.weights().write.parquet(f"{version}/weights")
    model.terms.write.parquet(f"{version}/terms")
    class_table(model, spark).coalesce(1).write.parquet(f"{version}/classes")
    cfg = {**model.config.__dict__, "vocab_size": model.vocab_size, "n_fit": model.n_fit,
           "n_train": model.n_train}
    spark.createDataFrame([(json.dumps(cfg),)], "config string").coalesce(1).write.parquet(f"{version}/config")
    return version


def load_model(spark: SparkSession, root: str) -> NBModel:
    """Load the newest committed version under ``root``, the current model."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no saved model under {root}")
    return load_version(spark, version)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest committed version, or None."""
    versions = _committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def load_version(spark: SparkSession, version: str) -> NBModel:
    """Load the model that ``save_model`` wrote to the folder ``version``."""
    cfg = json.loads(spark.read.parquet(f"{version}/config").collect()[0]["config"])
    vocab_size, n_fit, n_train = cfg.pop("vocab_size"), cfg.pop("n_fit"), cfg.pop("n_train")
    config = NBConfig(**cfg)
    rows = spark.read.parquet(f"{version}/classes").orderBy("class_id").collect()
    classes = [ClassStat(r["class_id"], r["label"], r["n_docs"], r["log_prior"]) for r in rows]
    sums = {r["class_id"]: r["raw_total"] for r in rows}
    terms = spark.read.parquet(f"{version}/terms")
    return NBModel(config, classes, terms, vocab_size, sums, n_fit, n_train)


def labels_for(model: NBModel, class_col: str) -> F.Column:
    """Column expression mapping a class id of the model to its label."""
    pairs = []
    for c in model.classes:
        pairs += [F.lit(c.class_id).cast("long"), F.lit(c.label)]
    return F.create_map(*pairs)[F.col(class_col)]
