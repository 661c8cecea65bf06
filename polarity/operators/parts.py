"""Many models over parts of one corpus, trained and tested together.

The corpus is cut into consecutive parts.  One aggregation counts every term by
part, which fixes the vocabulary of a model trained on any of the parts.  The
terms that some vocabulary holds then get numbers, and the reviews are kept as
rows of term number and count, so that all models of a term size and stop list
are trained in one pass over small rows and tested in another.  Single-word
models with different stop lists share these rows too: a stop list only takes
words out of their vocabularies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

from polarity.config import NBConfig
from polarity.functions.ordering import key_at
from polarity.functions.sizing import BROADCAST_ROW_LIMIT, MAX_CLASSES, collect_bounded
from polarity.functions.text import remove_words
from polarity.operators.corpus import LabelCodes
from polarity.operators.features import explode_vectors, idf_column, join_terms
from polarity.operators.model import s_col
from polarity.operators.scoring import NEG_INF, argmax_column, score_col
from polarity.session import stored

# Stands for the review itself among its terms, so that a review without a known term is scored too.
REVIEW = -1


@dataclass(frozen=True)
class Parts:
    """Consecutive parts of a corpus in key order: part i holds the positions from
    ``starts[i]`` up to the next start.  ``cuts`` are the keys at all starts but the first."""
    n: int
    starts: tuple[int, ...]
    cuts: tuple
    key: str = "review_id"

    @classmethod
    def fit(cls, corpus: DataFrame, n: int, starts: list[int], key: str = "review_id") -> Parts:
        known = {at: key_at(corpus, key, at, n) for at in set(starts[1:])}
        return cls(n, tuple(starts), tuple(known[at] for at in starts[1:]), key)

    def size(self, chosen: tuple[int, ...]) -> int:
        ends = [*self.starts[1:], self.n]
        return sum(ends[i] - self.starts[i] for i in chosen)

    def number(self) -> Column:
        """The part of a row.  A start at the end of the corpus has no key, and its part no rows."""
        return reduce(add, [(F.col(self.key) >= F.lit(cut)).cast("int") for cut in self.cuts if cut is not None], F.lit(0))


@dataclass(frozen=True)
class Trial:
    """Which parts a model is trained on, and which it is tested on."""
    train: tuple[int, ...]
    test: tuple[int, ...]


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms of some parts, as a condition on the table of all terms."""
    fitted: tuple[int, ...]
    known: Column
    size: int


@dataclass
class TrialModel:
    number: int               # its number in ``weights``
    config: NBConfig
    trial: Trial
    vocab_size: int
    unseen: int               # distinct terms of the test rows outside the vocabulary
    n_train: int
    priors: dict[int, float]  # log prior of every class of the training rows
    totals: dict[int, float]  # likelihood denominators of these classes
    weights: DataFrame        # term_id, doc_freq, model, s<c>: summed weights, for all models trained together
    pairs: DataFrame          # key, part, class_id, m (and m<list>), term_id, count of the reviews


def _sum(columns: list[Column]) -> Column:
    return reduce(add, columns, F.lit(0))


class PartStatistics:
    """Term counts by part of the vectors of one term size and stop list.

    Vectors of single words may serve several stop lists: ``stop_lists`` holds the
    words of those that were not applied yet, and their models leave these words out.
    """

    def __init__(self, vectors: DataFrame, parts: Parts, codes: LabelCodes, stop_lists: dict[str, list[str]] | None = None):
        self.parts, self.codes, self.key = parts, codes, parts.key
        self.stop_lists = stop_lists or {}
        self.lengths = {name: f"m{i}" for i, name in enumerate(self.stop_lists)}  # distinct terms of a review without the list's words
        self.vectors = vectors.select("*", parts.number().alias("part"), *[
            F.size(remove_words("tf.term", words)).cast("long").alias(self.lengths[name]) for name, words in self.stop_lists.items()])
        rows = collect_bounded(self.vectors.groupBy("part", "class_id").count(), MAX_CLASSES * len(parts.starts), "classes of all parts")
        self.n_docs = {(r["part"], r["class_id"]): r["count"] for r in rows}
        self.class_ids = sorted({c for _, c in self.n_docs})
        self.terms = explode_vectors(self.vectors, ["part"]).groupBy("term").agg(
            *[F.count_if(F.col("part") == p).alias(f"df{p}") for p in range(len(parts.starts))],
            *[F.sum(F.when(F.col("part") == p, F.col("count"))).alias(f"n{p}") for p in range(len(parts.starts))])
        self.terms = self.terms.na.fill(0).persist(StorageLevel.MEMORY_AND_DISK)
        self._tables = [self.terms]

    def release(self) -> None:
        for table in self._tables:
            table.unpersist()

    def _keep(self, table: DataFrame) -> DataFrame:
        self._tables.append(table.persist(StorageLevel.MEMORY_AND_DISK))
        return table

    def _count(self, chosen: tuple[int, ...], stop_list: str | None = None) -> Column:
        """Occurrences of a term in some parts; none for a word of the stop list."""
        found = _sum([F.col(f"n{p}") for p in chosen]).cast("long")
        words = self.stop_lists.get(stop_list)
        return F.when(F.col("term").isin(words), 0).otherwise(found) if words else found

    def _documents(self, chosen: tuple[int, ...]) -> Column:
        return _sum([F.col(f"df{p}") for p in chosen]).cast("long")

    def _fitted(self, config: NBConfig, trial: Trial) -> tuple[int, ...]:
        return tuple(range(len(self.parts.starts))) if config.fit_scope == "all" else trial.train

    def _vocabularies(self, wanted: list[tuple[tuple[int, ...], str | None, int | None]]) -> list[Vocabulary]:
        """The vocabulary of each (fitted parts, stop list, cap): the terms with the highest totals, ties to the smaller term.

        How many terms have each total is counted for all of them at once.  Distinct
        totals are few: k of them take at least k * k / 2 words of text.
        """
        fits = list(dict.fromkeys((fitted, stop_list) for fitted, stop_list, _ in wanted))
        totals = F.array(*[F.struct(F.lit(i).alias("fit"), self._count(*fit).alias("total")) for i, fit in enumerate(fits)])
        counted = self.terms.select(F.inline(totals)).where("total > 0").groupBy("fit", "total").agg(F.count("*").alias("n")).collect()
        found = []
        for fitted, stop_list, cap in wanted:
            total, above = self._count(fitted, stop_list), 0
            terms_with = sorted(((r["total"], r["n"]) for r in counted if r["fit"] == fits.index((fitted, stop_list))), reverse=True)
            size = sum(n for _, n in terms_with)
            known = total > 0
            if cap is not None and cap < size:
                size, known = cap, F.lit(False)
                for least, tied in terms_with if cap > 0 else []:
                    if above + tied >= cap:
                        last = key_at(self.terms.where(total == least), "term", cap - above - 1, tied)
                        known = (total > least) | ((total == least) & (F.col("term") <= last))
                        break
                    above += tied
            found.append(Vocabulary(fitted, known, size))
        return found

    def train(self, config: NBConfig, trials: list[Trial]) -> list[TrialModel]:
        """One model of a configuration for each trial."""
        return self.train_all({config: trials})

    def train_all(self, trials: dict[NBConfig, list[Trial]]) -> list[TrialModel]:
        """One model for each configuration and each of its trials, in the order given."""
        planned = [(config, trial) for config, some in trials.items() for trial in some]
        needs = [(self._fitted(c, t), c.stop_list if c.stop_list in self.stop_lists else None, c.max_features) for c, t in planned]
        wanted = list(dict.fromkeys(needs))
        vocabularies = self._vocabularies(wanted)
        of = [wanted.index(need) for need in needs]
        unseen = self.terms.agg(*[F.count_if((self._count(t.test, c.stop_list) > 0) & ~vocabularies[v].known).alias(f"u{m}")
                                  for m, (v, (c, t)) in enumerate(zip(of, planned))]).first()
        terms, n_terms = self._numbered(vocabularies)
        pairs = self._pairs(terms, n_terms)
        weights = self._weights(pairs, terms, n_terms, planned, of)
        sums = {r["model"]: r for r in weights.groupBy("model").agg(F.count("*"), *[F.sum(s_col(c)).alias(s_col(c)) for c in self.class_ids]).collect()}
        models = []
        for m, (config, trial) in enumerate(planned):
            n_train, size = self.parts.size(trial.train), vocabularies[of[m]].size
            docs = {c: sum(self.n_docs.get((p, c), 0) for p in trial.train) for c in self.class_ids}
            total = {c: float(sums[m][s_col(c)]) if m in sums else 0.0 for c, n in docs.items() if n}
            if config.smoothed:
                total = {c: s + size + unseen[f"u{m}"] for c, s in total.items()}
            models.append(TrialModel(m, config, trial, size, unseen[f"u{m}"], n_train,
                                     {c: math.log(n / n_train) for c, n in docs.items() if n}, total, weights, pairs))
        return models

    def _numbered(self, vocabularies: list[Vocabulary]) -> tuple[DataFrame, int]:
        """term, term_id, doc_freq, idf<v> for the terms of any vocabulary (null in those without the term), and their number."""
        found = self.terms.where(reduce(or_, [v.known for v in vocabularies])).select(
            "*", self._documents(tuple(range(len(self.parts.starts)))).alias("doc_freq"),
            *[self._documents(v.fitted).alias(f"doc_freq{i}") for i, v in enumerate(vocabularies)])
        found = found.select("term", F.monotonically_increasing_id().alias("term_id"), "doc_freq", *[
            F.when(v.known, idf_column(self.parts.size(v.fitted), f"doc_freq{i}")).alias(f"idf{i}") for i, v in enumerate(vocabularies)])
        found = stored(found)  # a term must keep its number
        return found, found.count()

    def _pairs(self, terms: DataFrame, n_terms: int) -> DataFrame:
        """key, part, class_id, m, m<list>, term_id, count for the numbered terms of every review, and a row of its own for the review."""
        review = F.struct(F.lit("").alias("term"), F.lit(0).cast("long").alias("count"))  # no term is empty
        pairs = explode_vectors(self.vectors.withColumn("tf", F.concat("tf", F.array(review))), [self.key, "part", "class_id", "m", *self.lengths.values()])
        most = F.lit(self.parts.n + 1).cast("long").alias("doc_freq")
        itself = terms.sparkSession.range(1).select(F.lit("").alias("term"), most, F.lit(REVIEW).cast("long").alias("term_id"))
        return self._keep(join_terms(pairs, terms.select("term", "doc_freq", "term_id").union(itself), n_terms + 1, self.key).drop("term"))

    def _weights(self, pairs: DataFrame, terms: DataFrame, n_terms: int, planned: list[tuple[NBConfig, Trial]], of: list[int]) -> DataFrame:
        """term_id, doc_freq, model, s<c>: the weights that each model sums by class, for every term of its vocabulary ``of[model]``."""
        rows = pairs.where(F.col("part").isin(sorted({p for _, t in planned for p in t.train})) & (F.col("term_id") != REVIEW))
        sums = [F.sum("count").cast("double").alias("count")]
        if weighted := sorted({v for v, (config, _) in zip(of, planned) if config.tfidf}):
            joined = join_terms(rows, terms.select("term_id", "doc_freq", *[f"idf{v}" for v in weighted]), n_terms, self.key, on="term_id")
            x = {v: F.col("count") * F.col(f"idf{v}") for v in weighted}
            review = Window.partitionBy(self.key)
            rows = joined.select("term_id", "part", "class_id", "count", *[(x[v] / F.sqrt(F.sum(x[v] * x[v]).over(review))).alias(f"w{v}") for v in weighted])
            sums += [F.sum(f"w{v}").alias(f"w{v}") for v in weighted]
        summed = rows.groupBy("term_id", "part", "class_id").agg(*sums)
        entries = [F.when(F.col(f"idf{v}").isNotNull(), F.struct(
            F.lit(m).alias("model"), F.when(F.col("part").isin(list(t.train)), F.col(f"w{v}" if config.tfidf else "count")).otherwise(0.0).alias("weight")))
            for m, (v, (config, t)) in enumerate(zip(of, planned))]
        found = terms.drop("term").join(summed, "term_id", "left").select("term_id", "doc_freq", "class_id", F.inline(F.array(*entries)))
        return self._keep(found.where("model IS NOT NULL").groupBy("term_id", "model").agg(F.first("doc_freq").alias("doc_freq"), *[
            F.coalesce(F.sum(F.when(F.col("class_id") == c, F.col("weight"))), F.lit(0.0)).alias(s_col(c)) for c in self.class_ids]))

    def scored(self, models: list[TrialModel]) -> DataFrame:
        """key, model, class_id, m, score<c>, predicted: the test rows with a term under each model of one ``train_all``.

        Scores of classes without training rows are null, and so is the prediction of a model without any.
        """
        width, together = max(1, len(self.class_ids)), [[]]
        for model in models:  # as many models at once as can be sent to every task
            if together[-1] and sum((x.vocab_size + 1) * len(x.trial.test) for x in [*together[-1], model]) * width > BROADCAST_ROW_LIMIT:
                together.append([])
            together[-1].append(model)
        return reduce(DataFrame.union, [self._scored(some) for some in together])

    def _scored(self, models: list[TrialModel]) -> DataFrame:
        logs = {(x.number, c): math.log(z) if z > 0 else NEG_INF for x in models for c, z in x.totals.items()}
        value = lambda x, name: F.lit(x).cast("double").alias(name)
        fixed = self.terms.sparkSession.range(1).select(F.inline(F.array(*[F.struct(
            F.lit(x.number).alias("model"), F.array(*map(F.lit, x.trial.test)).alias("parts"), F.lit(x.config.smoothed).alias("smoothed"),
            *[value(x.priors.get(c), f"prior{c}") for c in self.class_ids], *[value(logs.get((x.number, c)), f"z{c}") for c in self.class_ids]) for x in models])))
        raw = {c: F.col(s_col(c)) for c in self.class_ids}
        logged = [F.when(F.col("smoothed"), F.log1p(raw[c])).when(raw[c] > 0, F.log(raw[c]) - F.col(f"z{c}")).otherwise(NEG_INF).alias(f"l{c}") for c in self.class_ids]
        weights = models[0].weights.join(F.broadcast(fixed), "model").select("term_id", "doc_freq", "model", "parts", *logged)
        weights = weights.union(fixed.select(F.lit(REVIEW).cast("long"), F.lit(self.parts.n + 1).cast("long"), "model", "parts", *[F.lit(0.0) for _ in raw]))
        tested = sorted({p for x in models for p in x.trial.test})
        pairs = models[0].pairs.where(F.col("part").isin(tested) & (F.col("m") > 0)).select(self.key, "part", "class_id", "m", *self.lengths.values(), "term_id")
        size = sum((x.vocab_size + 1) * len(x.trial.test) for x in models)
        if len(models) == 1 and size * max(1, len(raw)) > BROADCAST_ROW_LIMIT:
            joined = join_terms(pairs, weights.drop("parts"), models[0].vocab_size + 1, self.key, on="term_id")
        else:
            at = (F.col("term_id") * len(self.parts.starts) + F.col("part")).alias("at")
            weights = weights.select("*", F.explode("parts").alias("part")).select(at, "model", *[f"l{c}" for c in raw])
            joined = pairs.select("*", at).join(F.broadcast(weights), "at")
        summed = joined.groupBy(self.key, "model").agg(*[F.first(x).alias(x) for x in ("class_id", "m", *self.lengths.values())], *[F.sum(f"l{c}").alias(f"l{c}") for c in raw])
        for name, length in self.lengths.items():
            listed = F.col("model").isin([x.number for x in models if x.config.stop_list == name])
            summed = summed.withColumn("m", F.when(listed, F.col(length)).otherwise(F.col("m")))
        summed = summed.where("m > 0") if self.lengths else summed
        lengths = {c: F.when(F.col("smoothed"), F.col("m") * F.col(f"z{c}")).otherwise(0.0) for c in raw}
        scores = summed.join(F.broadcast(fixed), "model").select(
            self.key, "model", "class_id", "m", *[(F.col(f"prior{c}") - lengths[c] + F.col(f"l{c}")).alias(score_col(c)) for c in raw])
        some = F.coalesce(F.lit(None), *[F.col(score_col(c)) for c in raw]).isNotNull()
        best = argmax_column(self.class_ids) if raw else F.lit(None)
        return scores.withColumn("predicted", F.when(some, best).cast("long"))

    def results(self, models: list[TrialModel]) -> list[dict]:
        """n_train, vocabulary_size, unseen, n_scored, n_correct and accuracy of each model on its test rows."""
        counts = {r["model"]: r for r in self.scored(models).groupBy("model").agg(
            F.count("*").alias("n"), F.count_if(F.col("class_id") == F.col("predicted")).alias("right")).collect()}
        rows = []
        for m in models:
            n, right = (counts[m.number]["n"], counts[m.number]["right"]) if m.number in counts else (0, 0)
            rows.append({"config_name": m.config.name, "n_train": m.n_train, "vocabulary_size": m.vocab_size,
                         "unseen": m.unseen, "n_scored": n, "n_correct": right, "accuracy": right / n if n else None})
        return rows
