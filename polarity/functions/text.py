"""Text to terms, as column expressions that run inside the JVM.

Everything here is a plain Spark SQL expression over one row, so
tokenizing, stop-word removal, pair forming and per-review term counting
never leave the executor's whole-stage pipeline and never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# A token is a maximal run of two or more Unicode letters, numbers or
# underscores in the lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text) -> Column:
    """Lower-case word tokens of ``text`` in text order, repeats kept.

    Null text gives an empty array.  Anything that is not a letter, number
    or underscore separates tokens, and one-character runs are dropped.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))),
                                F.lit(TOKEN_PATTERN), F.lit(0))


def remove_words(tokens, words: Iterable[str] | None) -> Column:
    """Drop every token equal to one of ``words``, keeping order and repeats.

    The word list is a literal set (Spark evaluates the membership test as a
    hash lookup), so it should be a stop list, not a vocabulary.
    """
    words = sorted(set(words or []))
    tokens = _col(tokens)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def bigrams(tokens) -> Column:
    """Adjacent token pairs joined by one space; empty for fewer than two tokens."""
    tokens = _col(tokens)
    k = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, k), F.slice(tokens, 2, k),
                      lambda a, b: F.concat_ws(" ", a, b))


def terms(tokens, ngram: int) -> Column:
    """The terms of a configuration: the tokens themselves, or their pairs."""
    if ngram == 1:
        return _col(tokens)
    if ngram == 2:
        return bigrams(tokens)
    raise ValueError(f"unsupported ngram {ngram}")


def sorted_terms(terms_col) -> Column:
    """Terms in ascending code-point order (step one of per-review counting)."""
    return F.sort_array(_col(terms_col))


def run_starts(sorted_col) -> Column:
    """0-based start positions of each run of equal values in a sorted array."""
    s = _col(sorted_col)
    n = F.size(s)
    return F.when(n == 0, F.array().cast("array<int>")).otherwise(
        F.filter(F.sequence(F.lit(0), n - 1),
                 lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1))))


def run_counts(sorted_col, starts_col) -> Column:
    """array<struct<term string, count bigint>>: one entry per distinct term.

    ``sorted_col`` must come from :func:`sorted_terms` and ``starts_col`` from
    :func:`run_starts`, each projected as its own column first so Spark
    evaluates them once per row.
    """
    s, starts = _col(sorted_col), _col(starts_col)
    return F.transform(starts, lambda st, j: F.struct(
        F.get(s, st).alias("term"),
        (F.coalesce(F.get(starts, j + 1), F.size(s)) - st).cast("long").alias("count")))


def with_term_counts(df, terms_column: str, out: str = "tf"):
    """Add ``out``: the distinct terms of ``terms_column`` with their counts.

    Counting happens inside each row (sort, then run lengths), so building
    a review's sparse term vector needs no shuffle however long it is.
    """
    return (df.withColumn("_sorted", sorted_terms(terms_column))
              .withColumn("_starts", run_starts("_sorted"))
              .withColumn(out, run_counts("_sorted", "_starts"))
              .drop("_sorted", "_starts"))
