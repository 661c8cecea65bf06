"""A study: one labelled corpus, its class numbering and shared features.

The study reads the tables of a data folder once, numbers the labels,
spreads small inputs over the cores and caches the term vectors of every
(term size, stop list) it is asked for, so that many configurations and
reports over the same corpus share the expensive tokenizing pass.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.config import STANDARD_CONFIGS, NBConfig, configs_from_table
from polarity.functions.sizing import deal
from polarity.operators.corpus import LabelCodes, Split, with_class_ids
from polarity.operators.features import FeatureCache
from polarity.operators.model import NBModel, train
from polarity.operators.parts import PartStatistics
from polarity.operators.scoring import (outcomes, predict, score_batch, test_batch, unseen_count)
from polarity.session import checkpoint_dir
from polarity.sources.tables import corpus, read_table, reviews, stop_words


@dataclass
class Evaluation:
    config: NBConfig
    split: Split
    model: NBModel
    unseen: int
    batch: DataFrame       # test vectors with at least one term
    scored: DataFrame      # review_id, class_id, m, score<c>, predicted
    outcomes: DataFrame    # review_id, class_id, predicted, correct

    def report(self) -> dict:
        row = self.outcomes.agg(F.count_if("correct").alias("c"), F.count("*").alias("n")).collect()[0]
        n = row["n"]
        return {"config_name": self.config.name, "n_correct": row["c"], "n_scored": n,
                "accuracy": (row["c"] / n) if n else None}


class Study:
    def __init__(self, spark: SparkSession, data_dir: str | None = None, key: str = "review_id",
                 tables: dict[str, DataFrame] | None = None):
        """Read tables from ``data_dir`` (``<name>.parquet``), or take them from ``tables``."""
        self.spark = spark
        self.data_dir = data_dir
        self.key = key
        self._tables = dict(tables or {})
        self._splits: dict[float, Split] = {}
        self._evals: dict[NBConfig, Evaluation] = {}
        self._held: list[NBModel | PartStatistics | DataFrame] = []

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.data_dir is None:
                raise ValueError(f"no table {name!r} given and no data folder to read it from")
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    # -- tables -------------------------------------------------------------
    @cached_property
    def reviews(self) -> DataFrame:
        if "reviews" in self._tables or self.data_dir is None:
            return self.table("reviews")
        return reviews(self.spark, self.data_dir)

    @cached_property
    def corpus(self) -> DataFrame:
        return corpus(self.reviews)

    @cached_property
    def stop_lists(self) -> DataFrame:
        return self.table("stop_lists")

    @cached_property
    def configs(self) -> dict[str, NBConfig]:
        try:
            table = self.table("run_configs")
        except ValueError:
            return dict(STANDARD_CONFIGS)
        return configs_from_table(table)

    def config(self, name: str) -> NBConfig:
        if name in self.configs:
            return self.configs[name]
        return STANDARD_CONFIGS[name]

    def stop_words(self, list_name: str | None) -> list[str]:
        return stop_words(self.stop_lists, list_name)

    # -- corpus -------------------------------------------------------------
    @cached_property
    def codes(self) -> LabelCodes:
        return LabelCodes.fit(self.corpus, self.key)

    @cached_property
    def n_corpus(self) -> int:
        return self.corpus.count()

    @cached_property
    def docs(self) -> DataFrame:
        """Corpus rows with class ids, dealt out by key for tokenizing."""
        return with_class_ids(deal(self.corpus, self.key, self.n_corpus), self.codes)

    @cached_property
    def features(self) -> FeatureCache:
        return FeatureCache(self.docs, self.stop_words, [self.key, "class_id"])

    def vectors(self, ngram: int, stop_list: str | None) -> DataFrame:
        """Term vectors for several passes, kept until ``release``."""
        return self.features.vectors(ngram, stop_list)

    def vectors_once(self, ngram: int, stop_list: str | None) -> DataFrame:
        """The same for a single pass, without a copy."""
        return self.features.build(ngram, stop_list)

    def split(self, test_size: float) -> Split:
        if test_size not in self._splits:
            self._splits[test_size] = Split.fit(self.corpus, test_size, self.key, self.n_corpus)
        return self._splits[test_size]

    # -- models -------------------------------------------------------------
    def evaluate(self, config: NBConfig | str) -> Evaluation:
        if isinstance(config, str):
            config = self.config(config)
        if config in self._evals:
            return self._evals[config]
        vectors = self.vectors(config.ngram, config.stop_list)
        split = self.split(config.test_size)
        model = train(vectors, split, config, self.codes, self.key)
        batch = test_batch(vectors, split)
        u = unseen_count(model, batch, batch_in_fit=config.fit_scope == "all")
        scored = predict(score_batch(model, batch, u, self.key, carry=["class_id"]), model.class_ids)
        ev = Evaluation(config, split, model, u, batch, scored, outcomes(scored, self.key))
        self._evals[config] = ev
        return ev

    @staticmethod
    def concurrently(items: list, work, parallel: int = 4) -> list:
        """``work`` on every item, up to ``parallel`` at a time, in the order given."""
        if parallel <= 1 or len(items) <= 1:
            return [work(item) for item in items]
        with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
            return list(pool.map(work, items))

    def evaluate_all(self, configs: list[NBConfig | str], parallel: int = 4) -> list[Evaluation]:
        """``evaluate`` every configuration, in the order given.

        Configurations are independent once the label codes and splits
        exist, so up to ``parallel`` of them run their Spark jobs at the
        same time; the scheduler interleaves their stages, which keeps the
        executors busy while one configuration waits on a small job.
        """
        configs = [self.config(c) if isinstance(c, str) else c for c in configs]
        _ = self.codes, self.features
        for size in {c.test_size for c in configs}:
            self.split(size)
        return self.concurrently(configs, self.evaluate, parallel)

    def hold(self, data):
        """Free a persisted table or model together with the study's own; returns it."""
        self._held.append(data)
        return data

    def release(self):
        for data in [*self._held, *(ev.model for ev in self._evals.values())]:
            data.release() if isinstance(data, NBModel | PartStatistics) else data.unpersist()
        self._held.clear()
        self._evals.clear()
        if "features" in self.__dict__:
            self.features.release()


def job(result: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a study one of (spark, data_dir, ...).

    The result is written to the checkpoint folder, so that everything the study
    keeps in memory is free again when the job returns.
    """
    @wraps(result)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        st = Study(spark, data_dir)
        checkpoint_dir(spark)
        try:
            return result(st, *args, **options).checkpoint()
        finally:
            st.release()
    return run
