"""Classifier configurations.

A configuration fixes how review text becomes terms (single words or
adjacent word pairs, with or without a stop list), how terms are weighted
(raw counts or TF-IDF), which reviews the vocabulary is fitted on, an
optional vocabulary cap, the smoothing rule and the held-out share.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# The vocabulary cap used by the bigram configurations: the number of most
# frequent training bigrams that are kept.
BIGRAM_CAP = 50576


@dataclass(frozen=True)
class NBConfig:
    name: str
    ngram: int = 1                 # 1: single words, 2: adjacent word pairs
    weighting: str = "count"       # "count" or "tfidf"
    stop_list: str | None = None   # list_name in stop_lists, None keeps stop words
    smoothing: str = "laplace"     # "laplace" or "none"
    fit_scope: str = "train"       # "all": vocabulary and idf over all rows; "train": train rows only
    max_features: int | None = None
    test_size: float = 0.2

    def __post_init__(self):
        if self.ngram not in (1, 2):
            raise ValueError(f"ngram must be 1 or 2, got {self.ngram}")
        if self.weighting not in ("count", "tfidf"):
            raise ValueError(f"weighting must be 'count' or 'tfidf', got {self.weighting}")
        if self.smoothing not in ("laplace", "none"):
            raise ValueError(f"smoothing must be 'laplace' or 'none', got {self.smoothing}")
        if self.fit_scope not in ("all", "train"):
            raise ValueError(f"fit_scope must be 'all' or 'train', got {self.fit_scope}")
        if self.max_features is not None and self.max_features < 0:
            raise ValueError("max_features must be positive")
        if not 0.0 <= self.test_size < 1.0:
            raise ValueError("test_size must be in [0, 1)")

    @property
    def smoothed(self) -> bool:
        return self.smoothing == "laplace"

    @property
    def tfidf(self) -> bool:
        return self.weighting == "tfidf"

    def with_(self, **changes) -> "NBConfig":
        return replace(self, **changes)

    @classmethod
    def from_row(cls, row) -> "NBConfig":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            name=d["config_name"], ngram=int(d["ngram"]), weighting=d["weighting"],
            stop_list=d.get("stop_list"), smoothing=d["smoothing"], fit_scope=d["fit_scope"],
            max_features=None if d.get("max_features") is None else int(d["max_features"]),
            test_size=float(d["test_size"]),
        )


def configs_from_table(run_configs: DataFrame) -> dict[str, NBConfig]:
    """Read every configuration of a run_configs table (a small, fixed table)."""
    rows = run_configs.limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("run_configs holds more than 10,000 rows; it is meant to be a small table")
    return {r["config_name"]: NBConfig.from_row(r) for r in rows}


# The ten standard configurations of the sentiment study.  Single-word
# models fit vocabulary and idf on all corpus rows; pair models fit on the
# training rows and keep the BIGRAM_CAP most frequent pairs.
STANDARD_CONFIGS = {
    c.name: c for c in [
        NBConfig("nb_unigram_unsmoothed", 1, "count", None, "none", "all"),
        NBConfig("nb_bigram_unsmoothed", 2, "count", None, "none", "train", BIGRAM_CAP),
        NBConfig("nb_unigram", 1, "count", None, "laplace", "all"),
        NBConfig("nb_unigram_tfidf", 1, "tfidf", None, "laplace", "all"),
        NBConfig("nb_unigram_nostop", 1, "count", "standard", "laplace", "all"),
        NBConfig("nb_unigram_nostop_tfidf", 1, "tfidf", "standard", "laplace", "all"),
        NBConfig("nb_bigram", 2, "count", None, "laplace", "train", BIGRAM_CAP),
        NBConfig("nb_bigram_tfidf", 2, "tfidf", None, "laplace", "train", BIGRAM_CAP),
        NBConfig("nb_bigram_nostop", 2, "count", "standard", "laplace", "train", BIGRAM_CAP),
        NBConfig("nb_bigram_nostop_tfidf", 2, "tfidf", "standard", "laplace", "train", BIGRAM_CAP),
    ]
}
