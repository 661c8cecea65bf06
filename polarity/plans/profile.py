"""Corpus profile jobs: per-class term counts, frequencies and top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.operators.profile import class_term_counts as counts_of
from polarity.operators.profile import class_totals, top_terms, with_frequency, with_share
from polarity.plans.study import Study, job
from polarity.plans.sqlparts import corpus_ctes, terms_ctes

STANDARD_STOP_LIST = "standard"


def _all_class_ids(st: Study) -> list[int]:
    return [c.class_id for c in st.codes.codes]


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """class_id, term, n for every class and corpus word, zeros included."""
    st = Study(spark, data_dir)
    return counts_of(st.vectors_once(1, None), _all_class_ids(st))


@job
def class_term_frequency(st: Study) -> DataFrame:
    """class_id, term, n, frequency = n / the class's total word occurrences."""
    v = st.vectors(1, None)
    return with_frequency(counts_of(v, _all_class_ids(st)), class_totals(v))


def _top_class_terms(st: Study, k: int = 3) -> DataFrame:
    parts = []
    for removed, stop_list in ((True, STANDARD_STOP_LIST), (False, None)):
        v = st.vectors(1, stop_list)
        counts = with_frequency(counts_of(v, _all_class_ids(st)), class_totals(v))
        parts.append(top_terms(counts, k, ["class_id"]).withColumn("stop_words_removed", F.lit(removed)))
    out = parts[0].unionByName(parts[1])
    return out.select("stop_words_removed", "class_id", "rank", "term", "n", "frequency")


@job
def top_class_terms(st: Study) -> DataFrame:
    """stop_words_removed, class_id, rank, term, n, frequency: three most frequent
    words per class, with the standard stop list removed and kept."""
    return _top_class_terms(st)


@job
def top_term_shares(st: Study) -> DataFrame:
    """The top_class_terms rows plus each term's share of its class's top-three total."""
    return with_share(_top_class_terms(st), ["stop_words_removed", "class_id"])


# -- reference SQL (DuckDB, tables as views by name) ---------------------------


_COUNTS = "WITH" + corpus_ctes() + "," + terms_ctes("terms", "docs", 1, None) + """,
n AS (SELECT d.class_id, t.term, count(*)::BIGINT AS n FROM terms t JOIN docs d USING (review_id) GROUP BY ALL),
ctc AS (
  SELECT l.class_id, v.term, coalesce(n.n, 0)::BIGINT AS n
  FROM labels l CROSS JOIN (SELECT DISTINCT term FROM terms) v
  LEFT JOIN n ON n.class_id = l.class_id AND n.term = v.term)"""
CLASS_TERM_COUNTS_SQL = _COUNTS + "\nSELECT class_id, term, n FROM ctc"
CLASS_TERM_FREQUENCY_SQL = _COUNTS + """
SELECT class_id, term, n,
       CASE WHEN sum(n) OVER (PARTITION BY class_id) > 0 THEN n / sum(n) OVER (PARTITION BY class_id) END AS frequency
FROM ctc"""


def _top_sql(share: bool) -> str:
    parts = []
    for removed, stop in (("TRUE", STANDARD_STOP_LIST), ("FALSE", None)):
        name = "s" if stop else "k"
        parts.append(terms_ctes(name, "docs", 1, stop) + f""",
{name}_n AS (SELECT d.class_id, t.term, count(*)::BIGINT AS n FROM {name} t JOIN docs d USING (review_id) GROUP BY ALL),
{name}_top AS (
  SELECT {removed} AS stop_words_removed, class_id, rank, term, n, n / total AS frequency FROM (
    SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY n DESC, term)::BIGINT AS rank,
           sum(n) OVER (PARTITION BY class_id) AS total FROM {name}_n)
  WHERE rank <= 3)""")
    body = "WITH" + corpus_ctes() + "," + ",".join(parts) + """,
top AS (SELECT * FROM s_top UNION ALL SELECT * FROM k_top)"""
    if share:
        return body + """
SELECT *, n / sum(n) OVER (PARTITION BY stop_words_removed, class_id) AS share FROM top"""
    return body + "\nSELECT * FROM top"


TOP_CLASS_TERMS_SQL = _top_sql(False)
TOP_TERM_SHARES_SQL = _top_sql(True)
