"""DuckDB spellings of the shared text expressions, for the SQL statements beside the jobs."""

from __future__ import annotations

from revsift.functions.numbers import DECIMAL_TEXT
from revsift.functions.text import LINK_RUN, WORD_RUN, WS


def q(s: str) -> str:
    """An SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def clean(expr: str) -> str:
    inner = f"lower(coalesce({expr}, ''))"
    inner = f"regexp_replace({inner}, {q(LINK_RUN)}, ' ', 'g')"
    inner = f"regexp_replace({inner}, '[^a-z0-9]+', ' ', 'g')"
    return f"trim({inner})"


def tokens(cleaned: str) -> str:
    return f"(CASE WHEN {cleaned} = '' THEN []::VARCHAR[] ELSE string_split({cleaned}, ' ') END)"


def word_count(expr: str) -> str:
    return f"CAST(len(regexp_extract_all(coalesce({expr}, ''), {q(WORD_RUN)})) AS INTEGER)"


def decimal(expr: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract(coalesce(CAST({expr} AS VARCHAR), ''), {q(DECIMAL_TEXT)}, 1), '')"
            " AS DOUBLE)")


def visible(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, {q('[^' + WS + ']')}), false)"


def contains_any(expr: str, phrases) -> str:
    return "(" + " OR ".join(f"contains({expr}, {q(p)})" for p in phrases) + ")"


def round2(expr: str) -> str:
    return f"CAST(printf('%.2f', {expr}) AS DOUBLE)"


# Per-review sentiment over the tokens of the cleaned text of raw_reviews:
# a CTE list defining ``senti(ingest_seq, polarity, subjectivity)``.
def sentiment_ctes(source: str = "raw_reviews", key: str = "ingest_seq", text: str = "text") -> str:
    return f"""
senti_tok AS (
  SELECT {key} AS k, {tokens(clean(text))} AS toks FROM {source}
),
senti_pos AS (
  SELECT k, toks, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM senti_tok
),
senti_ctx AS (
  SELECT k, tok, CASE WHEN i > 1 THEN toks[i - 1] END AS prev,
         CASE WHEN i > 2 THEN toks[i - 2] END AS prev2 FROM senti_pos
),
lex_word AS (SELECT term, coalesce(polarity, 0.0) AS p, coalesce(subjectivity, 0.0) AS s
             FROM sentiment_lexicon WHERE kind = 'word'),
lex_int AS (SELECT term, intensity FROM sentiment_lexicon WHERE kind = 'intensifier' AND intensity IS NOT NULL),
lex_neg AS (SELECT DISTINCT term FROM sentiment_lexicon WHERE kind = 'negation'),
senti_hit AS (
  SELECT c.k,
         CASE WHEN li.intensity IS NOT NULL THEN greatest(least(w.p * li.intensity, 1.0), -1.0) ELSE w.p END AS p0,
         CASE WHEN li.intensity IS NOT NULL THEN greatest(least(w.s * li.intensity, 1.0), 0.0) ELSE w.s END AS s0,
         (n1.term IS NOT NULL) OR (li.intensity IS NOT NULL AND n2.term IS NOT NULL) AS neg
  FROM senti_ctx c JOIN lex_word w ON w.term = c.tok
  LEFT JOIN lex_int li ON li.term = c.prev
  LEFT JOIN lex_neg n1 ON n1.term = c.prev
  LEFT JOIN lex_neg n2 ON n2.term = c.prev2
),
senti_agg AS (
  SELECT k, avg(CASE WHEN neg THEN p0 * -0.5 ELSE p0 END) AS polarity, avg(s0) AS subjectivity
  FROM senti_hit GROUP BY k
),
senti AS (
  SELECT t.k AS {key}, coalesce(a.polarity, 0.0) AS polarity, coalesce(a.subjectivity, 0.0) AS subjectivity
  FROM senti_tok t LEFT JOIN senti_agg a ON a.k = t.k
)"""


# Per-review label scores: ``scores(ingest_seq, relevant, irrelevant, factual, speculative)``.
def label_score_ctes(source: str = "raw_reviews", key: str = "ingest_seq", text: str = "text",
                     labels=("relevant", "irrelevant", "factual", "speculative")) -> str:
    cols = ",\n         ".join(
        f"coalesce(sum(CASE WHEN lt.label = {q(lab)} THEN lt.weight END), 0.0) AS {lab}" for lab in labels)
    zero = ", ".join(f"coalesce(a.{lab}, 0.0) AS {lab}" for lab in labels)
    return f"""
lab_tok AS (SELECT {key} AS k, {tokens(clean(text))} AS toks FROM {source}),
lab_each AS (SELECT k, unnest(toks) AS tok FROM lab_tok),
lab_terms AS (SELECT DISTINCT label, term, weight FROM label_terms),
lab_agg AS (
  SELECT e.k, {cols}
  FROM lab_each e JOIN lab_terms lt ON lt.term = e.tok GROUP BY e.k
),
scores AS (SELECT t.k AS {key}, {zero} FROM lab_tok t LEFT JOIN lab_agg a ON a.k = t.k)"""
