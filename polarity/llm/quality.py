"""Document quality from the text and from the site that it comes from.

A logistic model over words and text shape, fitted on a bounded sample of
labelled documents, gives each document its own evidence.  The evidence of all
documents is then averaged by site and by section of a site.  Both averages are
empirical Bayes posteriors: a section with few documents shrinks toward its
site and a sparse site toward the whole corpus, by as much as the spread
between groups says.  A document's quality joins its evidence with how far its
section stands from the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from polarity.functions.sizing import broadcast_if_bounded
from polarity.sources.tables import read_table

SAMPLE_ROWS = 10_000     # labelled documents to fit on
MAX_WORDS = 20_000       # words in the model, the most frequent in the sample
LEAST_DOCUMENTS = 15     # sample documents a word must occur in
EDGE = 0.02              # group means stay within EDGE..1-EDGE, so that no site decides alone


def shape(text: str, words: list[str], distinct: int) -> list[str]:
    """Coarse text shape: length, repetition, symbols, capitals and digits, in steps."""
    n = max(1, len(text))
    letters = sum(map(len, words))
    sample = "".join(words)
    return [f" length {min(12, len(words).bit_length())}", f" distinct {10 * distinct // max(1, len(words))}",
            f" word size {min(12, letters // max(1, len(words)))}",
            f" symbols {min(10, int(20 * (1 - sum(map(str.isalnum, sample)) / n)))}",
            f" capitals {int(5 * sum(map(str.isupper, sample)) / n)}", f" digits {int(5 * sum(map(str.isdigit, sample)) / n)}"]


def features(text: str | None, index: dict[str, int]) -> list[int]:
    """Numbers of the model's words and shapes that the whole text has."""
    text = text or ""
    words = text.split()
    distinct = {w.strip(".,;:!?\"'()").lower() for w in set(words)}
    return [i for x in (*distinct, *shape(text, words, len(distinct))) if (i := index.get(x)) is not None]


def fit_logistic(rows: list[np.ndarray], good: np.ndarray, n_features: int, steps: int = 300) -> np.ndarray:
    """Weights and, last, the intercept of an L2-regularised logistic model over binary features."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    weights, mean, square = np.zeros(n_features + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[column], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-z)) - good
        gradient = np.append(np.bincount(column, error[row], n_features), error.sum()) / max(1, len(rows))
        gradient[:-1] += 1e-4 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


class Evidence:
    """The fitted document model."""

    def __init__(self, index: dict[str, int], weights: np.ndarray):
        self.index, self.weights = index, weights

    def log_odds(self, text: str | None) -> float:
        return float(self.weights[features(text, self.index)].sum() + self.weights[-1])


def fit_evidence(docs: DataFrame, labels: DataFrame) -> Evidence:
    """Fit on at most SAMPLE_ROWS labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id, quality and toxic; a document is good if its quality
    is 1 and it is not toxic.  Rows without a quality are skipped.
    """
    sample = (labels.where(F.col("quality").isNotNull())
              .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).alias("_good"))
              .orderBy(F.xxhash64("doc_id"), "_good").limit(SAMPLE_ROWS))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    @F.arrow_udf("array<string>")
    def seen(column: pa.Array) -> pa.Array:
        class Every(dict):
            def get(self, key, default=None):
                return key

        return pa.array([features(x, Every()) for x in column.to_pylist()], pa.list_(pa.string()))

    words = (texts.select(F.explode(seen("text")).alias("word")).groupBy("word").count()
             .where(F.col("count") >= LEAST_DOCUMENTS).orderBy(F.desc("count"), "word").limit(MAX_WORDS).collect())
    index = {r["word"]: i for i, r in enumerate(words)}
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("binary")
    def numbers(column: pa.Array) -> pa.Array:
        return pa.array([np.array(features(x, shared.value), "<i4").tobytes() for x in column.to_pylist()], pa.binary())

    rows = texts.select(numbers("text").alias("x"), "_good").collect()
    return Evidence(index, fit_logistic([np.frombuffer(r["x"], "<i4") for r in rows],
                                        np.array([r["_good"] for r in rows], float), len(index)))


def _strength(groups: DataFrame, mean: str) -> tuple[float, int]:
    """Prior strength of groups (n, total) around their ``mean``, in documents, by
    moments: few if the groups differ much, many if chance explains their spread."""
    rate = F.col("total") / F.col("n")
    row = groups.agg(F.sum(F.col("n") * (rate - F.col(mean)) ** 2).alias("between"), F.sum("n").alias("n"),
                     F.sum(F.col("n") * F.col(mean) * (1 - F.col(mean))).alias("within"), F.count("*").alias("groups")).first()
    if not row["n"] or not row["within"]:
        return 1000.0, row["groups"]
    chance = row["groups"] * row["within"] / row["n"]
    spread = max(row["between"] - chance, 0.001 * row["within"]) / row["n"]
    return max(1.0, row["within"] / row["n"] / spread - 1), row["groups"]


def site_posteriors(evidence: DataFrame) -> tuple[DataFrame, int]:
    """(site, section, shift) from rows of (site, section, p), and the number of such rows.

    ``shift`` is the section's posterior log odds less those of the corpus.
    """
    sections = evidence.groupBy("_site", "_section").agg(F.count("*").alias("n"), F.sum("p").alias("total"))
    sections = sections.checkpoint()  # a row for each section, read several times below
    overall = sections.agg(F.coalesce(F.sum("total") / F.sum("n"), F.lit(0.5))).first()[0]
    overall = min(max(overall, EDGE), 1 - EDGE)
    sites = sections.groupBy("_site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("corpus", F.lit(overall))
    site_prior, _ = _strength(sites, "corpus")
    sites = sites.select("_site", ((F.col("total") + site_prior * overall) / (F.col("n") + site_prior)).alias("site_mean"))
    placed = sections.join(sites, "_site")
    section_prior, groups = _strength(placed, "site_mean")
    mean = (F.col("total") + section_prior * F.col("site_mean")) / (F.col("n") + section_prior)
    held = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), mean))
    return placed.select("_site", "_section", (F.log(held / (1 - held)) - float(np.log(overall / (1 - overall)))).alias("_shift")), groups


def judge(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Add quality (probability that a document is good) and keep (quality of at least 0.5).

    Null sites and sections form groups of their own; null texts count as empty.
    Existing columns named quality and keep are replaced, all others stay.  If a
    document has several rows in ``labels``, each counts as an example.
    """
    own = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))  # no column of docs starts with as many
    model = docs.sparkSession.sparkContext.broadcast(fit_evidence(docs, labels))

    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.log_odds(x.as_py()) for x in texts], pa.float64())

    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    sigmoid = lambda z: 1 / (1 + F.exp(-z))
    evidence = F.coalesce(log_odds("text"), F.lit(0.0))  # never null, else a filter on keep would score each text twice
    keyed: dict[str, Column] = {"_site": named(site), "_section": named(section), "_evidence": evidence}
    posteriors, groups = site_posteriors(docs.select(*(c.alias(k) for k, c in keyed.items())).withColumn("p", sigmoid(F.col("_evidence"))))
    site_key, section_key, score, shift = (own + name for name in ("site", "section", "evidence", "shift"))
    posteriors = posteriors.toDF(site_key, section_key, shift)
    judged = docs.withColumns(dict(zip((site_key, section_key, score), keyed.values())))
    judged = judged.join(broadcast_if_bounded(posteriors, groups), [site_key, section_key])
    judged = judged.withColumn("quality", sigmoid(F.col(score) + F.col(shift)))
    return judged.withColumn("keep", F.col("quality") >= 0.5).drop(site_key, section_key, score, shift)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and decision for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return judge(docs, read_table(spark, data_dir, "labels")).select("doc_id", "quality", "keep")
