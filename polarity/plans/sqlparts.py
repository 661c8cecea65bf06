"""Building blocks of the DuckDB SQL that states what the jobs compute.

The statements read the review tables as views named after them
(``reviews``, ``stop_lists``, ``run_configs``, ``review_lines``,
``review_events``) and compute each result the direct way: positions with
a window over the whole table, per-review terms with unnest, scores as a
sum of log probabilities over every review, class and term.  They serve as
independent checks of the Spark jobs on small tables.
"""

from __future__ import annotations

from polarity.config import NBConfig

# Full Unicode lowercasing (as Spark does it) differs from DuckDB's lower in
# two mappings that occur in review text, so the SQL spells them out:
# U+0130 (capital I with dot above) becomes "i" + U+0307 (combining dot above),
# and a capital sigma ending a word becomes the final sigma U+03C2.
TOKENS = (r"regexp_extract_all(lower(regexp_replace(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)), "
          r"'(\p{{L}})\x{{03A3}}(\P{{L}}|$)', '\1' || chr(962) || '\2', 'g')), "
          r"'[\p{{L}}\p{{N}}_]{{2,}}')")


def tokens_sql(text: str = "text") -> str:
    return TOKENS.format(text=text)


def corpus_ctes(test_size: float = 0.2) -> str:
    """corpus, labels, docs(review_id, category, label, text, class_id, pos, n_all, is_test)."""
    return f"""
corpus AS (SELECT review_id, category, label, source_id, text FROM reviews WHERE label IS NOT NULL),
labels AS (
  SELECT label, (row_number() OVER (ORDER BY min(review_id)) - 1)::BIGINT AS class_id,
         count(*)::BIGINT AS n_docs, min(review_id)::BIGINT AS first_review_id
  FROM corpus GROUP BY label),
docs0 AS (
  SELECT c.*, l.class_id, (row_number() OVER (ORDER BY c.review_id) - 1)::BIGINT AS pos,
         count(*) OVER () AS n_all
  FROM corpus c JOIN labels l USING (label)),
docs AS (SELECT *, pos >= n_all - floor(n_all * {float(test_size)!r}::DOUBLE) AS is_test FROM docs0)"""


def terms_ctes(name: str, source: str, ngram: int, stop_list: str | None) -> str:
    """{name}(review_id, term): the terms of every row of ``source`` (one row per occurrence)."""
    stop = (f"WHERE tok NOT IN (SELECT word FROM stop_lists WHERE list_name = '{stop_list}')"
            if stop_list else "")
    first = f"""
{name}_tok AS (
  SELECT review_id, tok, i FROM (
    SELECT review_id, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS i
    FROM (SELECT review_id, {tokens_sql()} AS toks FROM {source})) {stop})"""
    if ngram == 1:
        return first + f""",
{name} AS (SELECT review_id, tok AS term FROM {name}_tok)"""
    return first + f""",
{name} AS (
  SELECT review_id, term FROM (
    SELECT review_id, tok || ' ' || lead(tok) OVER (PARTITION BY review_id ORDER BY i) AS term
    FROM {name}_tok) WHERE term IS NOT NULL)"""


def nb_ctes(cfg: NBConfig) -> str:
    """The whole evaluation of a configuration as CTEs, ending in
    scores(review_id, class_id, score) and pred(review_id, true_class, class_id)."""
    fit = "TRUE" if cfg.fit_scope == "all" else "NOT is_test"
    cap = f"ORDER BY total DESC, term LIMIT {cfg.max_features}" if cfg.max_features is not None else ""
    if cfg.tfidf:
        weight = "cnt * idf / sqrt(sum(cnt * idf * cnt * idf) OVER (PARTITION BY review_id))"
    else:
        weight = "cnt::DOUBLE"
    if cfg.smoothed:
        score = """c.lp + sum(ln((coalesce(S.s, 0) + 1) / (Sc.sc + V.v + U.u)))"""
    else:
        score = """CASE WHEN bool_or(vv.term IS NOT NULL AND coalesce(S.s, 0) = 0) THEN '-inf'::DOUBLE
            ELSE c.lp + coalesce(sum(CASE WHEN vv.term IS NOT NULL THEN ln(S.s / Sc.sc) END), 0) END"""
    return corpus_ctes(cfg.test_size) + "," + terms_ctes("terms", "docs", cfg.ngram, cfg.stop_list) + f""",
tf AS (
  SELECT t.review_id, d.class_id, d.is_test, t.term, count(*)::BIGINT AS cnt
  FROM terms t JOIN docs d USING (review_id) GROUP BY ALL),
n_fit AS (SELECT count(*)::DOUBLE AS n FROM docs WHERE {fit}),
stats AS (SELECT term, sum(cnt)::BIGINT AS total, count(*)::BIGINT AS doc_freq FROM tf WHERE {fit} GROUP BY term),
vocab AS (SELECT * FROM stats {cap}),
idf AS (SELECT term, ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM vocab, n_fit),
w AS (
  SELECT review_id, class_id, term, {weight} AS w
  FROM tf JOIN idf USING (term) WHERE NOT is_test),
classes AS (
  SELECT class_id, count(*)::BIGINT AS n_docs, ln(count(*)::DOUBLE / sum(count(*)) OVER ()) AS lp
  FROM docs WHERE NOT is_test GROUP BY class_id),
S AS (SELECT class_id, term, sum(w) AS s FROM w GROUP BY ALL),
Sc AS (SELECT c.class_id, coalesce(sum(S.s), 0)::DOUBLE AS sc FROM classes c LEFT JOIN S USING (class_id) GROUP BY c.class_id),
V AS (SELECT count(*)::DOUBLE AS v FROM vocab),
bt AS (SELECT DISTINCT review_id, class_id AS true_class, term FROM tf WHERE is_test),
U AS (SELECT count(DISTINCT term)::DOUBLE AS u FROM bt WHERE term NOT IN (SELECT term FROM vocab)),
scores AS (
  SELECT bt.review_id, bt.true_class, c.class_id, {score} AS score
  FROM bt CROSS JOIN classes c JOIN Sc ON Sc.class_id = c.class_id CROSS JOIN V CROSS JOIN U
  LEFT JOIN vocab vv ON vv.term = bt.term
  LEFT JOIN S ON S.class_id = c.class_id AND S.term = bt.term
  GROUP BY bt.review_id, bt.true_class, c.class_id, c.lp),
pred AS (
  SELECT review_id, true_class, class_id FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY round(score, 9) DESC, class_id) AS r
    FROM scores) WHERE r = 1)"""


def nb_outcomes_sql(cfg: NBConfig) -> str:
    """review_id, class_id, predicted, correct of a configuration."""
    return "WITH" + nb_ctes(cfg) + """
SELECT review_id, true_class AS class_id, class_id AS predicted, true_class = class_id AS correct FROM pred"""


def nb_sql(cfg: NBConfig, select: str) -> str:
    """Any final SELECT over the evaluation CTEs."""
    return "WITH" + nb_ctes(cfg) + "\n" + select


def probs_ctes() -> str:
    """probs(class_id, term, p): smoothed probability of every distinct batch term
    in every training class (append after nb_ctes)."""
    return """,
probs AS (
  SELECT c.class_id, t.term, (coalesce(S.s, 0) + 1) / (Sc.sc + V.v + U.u) AS p
  FROM (SELECT DISTINCT term FROM bt) t CROSS JOIN classes c JOIN Sc ON Sc.class_id = c.class_id
  CROSS JOIN V CROSS JOIN U LEFT JOIN S ON S.class_id = c.class_id AND S.term = t.term)"""


def gaps_ctes(correct: bool) -> str:
    """gaps(class_id, term, gap) over terms of rightly or wrongly predicted batch reviews."""
    cmp = "=" if correct else "<>"
    return probs_ctes() + f""",
ot AS (
  SELECT DISTINCT p.true_class AS class_id, bt.term FROM pred p JOIN bt USING (review_id)
  WHERE p.true_class {cmp} p.class_id AND p.true_class IN (SELECT class_id FROM classes)),
gaps AS (
  SELECT ot.class_id, ot.term, max(po.p) - pc.p AS gap
  FROM ot JOIN probs pc ON pc.class_id = ot.class_id AND pc.term = ot.term
  JOIN probs po ON po.term = ot.term AND po.class_id <> ot.class_id
  GROUP BY ot.class_id, ot.term, pc.p)"""


def ranked_gaps_sql(cfg: NBConfig, ascending: bool, k: int = 10, extra: str = "") -> str:
    order = "gap ASC" if ascending else "gap DESC"
    return ("WITH" + nb_ctes(cfg) + gaps_ctes(True) + f"""
SELECT {extra}class_id, rank, term, gap FROM (
  SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY {order}, term)::BIGINT AS rank FROM gaps)
WHERE rank <= {k}""")


def explain_sql(cfg: NBConfig, chosen: str, stop_list: str, k: int = 7) -> str:
    """The k most likely non-stop terms under every class for the reviews selected
    by ``chosen`` (a SELECT of review_id over pred and docs)."""
    return ("WITH" + nb_ctes(cfg) + probs_ctes() + f""",
chosen AS ({chosen}),
cand AS (
  SELECT DISTINCT bt.review_id, bt.term FROM bt JOIN chosen USING (review_id)
  WHERE bt.term NOT IN (SELECT word FROM stop_lists WHERE list_name = '{stop_list}'))
SELECT review_id, class_id, rank, term, ln(p) AS log_probability FROM (
  SELECT cand.review_id, probs.class_id, cand.term, probs.p,
         row_number() OVER (PARTITION BY cand.review_id, probs.class_id ORDER BY probs.p DESC, cand.term)::BIGINT AS rank
  FROM cand JOIN probs USING (term))
WHERE rank <= {k}""")


def accuracy_row_sql(cfg: NBConfig, name: str) -> str:
    """config_name, n_correct, n_scored, accuracy of one configuration."""
    return ("(WITH" + nb_ctes(cfg) + f"""
SELECT '{name}' AS config_name, count_if(true_class = class_id)::BIGINT AS n_correct,
       count(*)::BIGINT AS n_scored,
       CASE WHEN count(*) > 0 THEN count_if(true_class = class_id)::DOUBLE / count(*) END AS accuracy
FROM pred)""")


def lines_ctes() -> str:
    """kept(line_id, file_name, line_no, value, doc_id) and parsed(... well_formed, fields)."""
    return r"""
cleaned AS (
  SELECT line_id, file_name, line_no,
         regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS value
  FROM review_lines),
kept AS (
  SELECT *, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS doc_id FROM cleaned WHERE value <> ''),
parsed AS (
  SELECT *, string_split(value, ' ') AS f, len(string_split(value, ' ')) >= 3 AS well_formed FROM kept),
records AS (
  SELECT line_id, file_name, line_no, doc_id, f[1] AS category, f[2] AS label, f[3] AS source_id,
         CASE WHEN len(f) >= 4 THEN array_to_string(f[4:], ' ') ELSE '' END AS text
  FROM parsed WHERE well_formed)"""


def model_ctes(cfg: NBConfig) -> str:
    """A configuration trained on every corpus review (no held-out rows)."""
    return nb_ctes(cfg.with_(test_size=0.0, fit_scope="all"))


def frozen_scores_sql(cfg: NBConfig, texts: str, key: str, unseen_sql: str = "0") -> str:
    """Final CTEs scoring ``texts`` (key, text) one by one with the full-corpus model:
    fpred(key, class_id) where unseen terms count ``unseen_sql`` in the denominator."""
    return terms_ctes("fterms", f"(SELECT {key} AS review_id, text FROM {texts})", cfg.ngram, cfg.stop_list) + f""",
fbt AS (SELECT DISTINCT review_id, term FROM fterms),
fu AS (SELECT ({unseen_sql})::DOUBLE AS u),
fscores AS (
  SELECT x.review_id, c.class_id,
         c.lp + coalesce(sum(CASE WHEN fbt.term IS NOT NULL THEN ln((coalesce(S.s, 0) + 1) / (Sc.sc + V.v + fu.u)) END), 0) AS score
  FROM (SELECT {key} AS review_id FROM {texts}) x CROSS JOIN classes c JOIN Sc ON Sc.class_id = c.class_id
  CROSS JOIN V CROSS JOIN fu
  LEFT JOIN fbt ON fbt.review_id = x.review_id
  LEFT JOIN S ON S.class_id = c.class_id AND S.term = fbt.term
  GROUP BY x.review_id, c.class_id, c.lp),
fpred AS (
  SELECT review_id, class_id FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY round(score, 9) DESC, class_id) AS r
    FROM fscores) WHERE r = 1)"""


# ew(event_id, term, w): TF-IDF weights of ev(event_id, text) with the idf of the corpus words.
EVENT_WEIGHTS_SQL = terms_ctes("eterms", "(SELECT event_id AS review_id, text FROM ev)", 1, None) + """,
ecount AS (SELECT review_id AS event_id, term, count(*) AS cnt FROM eterms GROUP BY ALL),
ex AS (SELECT event_id, term, cnt * coalesce(idf, ln(1 + n) + 1) AS x FROM ecount LEFT JOIN idf USING (term) CROSS JOIN n_fit),
ew AS (SELECT event_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY event_id)) AS w FROM ex)"""
