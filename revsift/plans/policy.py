"""Moderation jobs: the eight violation flags, the enforced table and its reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.numbers import parse_decimal
from revsift.functions.text import clean_text
from revsift.operators import policy
from revsift.operators.classifier import TextClassifier
from revsift.operators.evaluate import flag_scores, score_summary
from revsift.operators.judges import RANT, RELEVANCE, SCORE_DIGITS, LabelTerms, TrainedJudge
from revsift.operators.reviews import filter_business
from revsift.operators.sentiment import sentiment_label
from revsift.plans import duck
from revsift.plans.base import (cleaned, empty_topic_map, enforce_reviews, enforced, overwrite_table, raw_reviews,
                                scored, table)
from revsift.plans.models import trained_on_annotations

ENFORCED_TABLE = "enforced_reviews"


def _cleaned_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The reviews' cleaned text and tokens with only the columns one policy reads."""
    return cleaned(raw_reviews(spark, data_dir).select("ingest_seq", "text", *columns))


def _flag(reviews: DataFrame, name: str, flag: Column) -> DataFrame:
    return reviews.select("ingest_seq", flag.alias(f"violation_{name}"))


def _judged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = LabelTerms.from_table(table(spark, data_dir, "label_terms"))
    return terms.add_verdicts(_cleaned_reviews(spark, data_dir), "tokens")


def violation_profanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose cleaned text contains a profane word, inside longer words too."""
    return _flag(_cleaned_reviews(spark, data_dir), "profanity", policy.profanity(F.col("text_clean")))


def violation_advertisement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that look like advertisements: a link or a promotional keyword."""
    return _flag(_cleaned_reviews(spark, data_dir), "advertisement", policy.advertisement(F.col("text_clean")))


def violation_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews in which one word occurs more than five times."""
    return _flag(_cleaned_reviews(spark, data_dir), "repetition", policy.repetition(F.col("tokens")))


def violation_low_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of fewer than five words."""
    return _flag(_cleaned_reviews(spark, data_dir), "low_quality", policy.low_quality(F.col("tokens")))


def violation_rating_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose star rating contradicts the polarity of their text."""
    reviews = scored(_cleaned_reviews(spark, data_dir, "rating"), table(spark, data_dir, "sentiment_lexicon"))
    return _flag(reviews, "rating_mismatch",
                 policy.rating_mismatch(parse_decimal("rating"), F.col("sentiment_polarity")))


def violation_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review whose author posted the same cleaned text more than once, at any business."""
    reviews = _cleaned_reviews(spark, data_dir, "author_name")
    return policy.add_duplicate_flag(reviews, "author_name", "text_clean").select("ingest_seq", "violation_duplicate")


def violation_irrelevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose words weigh more toward off-topic than toward the business."""
    return _flag(_judged_reviews(spark, data_dir), "irrelevant", policy.irrelevant())


def violation_rant_without_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rants by people who say they never went, by phrase or by speculative wording."""
    return _flag(_judged_reviews(spark, data_dir), "rant_without_visit", policy.rant_without_visit(F.col("text_clean")))


def enforce_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every policy to the whole review table and overwrite the enforced table."""
    df = enforced(spark, data_dir).select("ingest_seq", *policy.FLAG_COLUMNS, "has_violation")
    return overwrite_table(df, ENFORCED_TABLE)


def enforce_trained_policies(spark: SparkSession, data_dir: str, relevance: TextClassifier | None = None,
                             rants: TextClassifier | None = None) -> DataFrame:
    """Apply every policy with classifiers in place of term weights, and overwrite the enforced table.

    A classifier that isn't given is trained on the annotations.  Without any
    annotation there is none: nothing is off topic, and only phrases make a rant.
    """
    judge = TrainedJudge(relevance or trained_on_annotations(spark, data_dir, "is_relevant"),
                         rants or trained_on_annotations(spark, data_dir, "is_rant"))
    df = enforce_reviews(raw_reviews(spark, data_dir), table(spark, data_dir, "sentiment_lexicon"), judge)
    return overwrite_table(df.select("ingest_seq", RELEVANCE, RANT, *policy.FLAG_COLUMNS, "has_violation"), ENFORCED_TABLE)


def violation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names of the policies each review breaks, in one text column."""
    return enforced(spark, data_dir).select("ingest_seq", policy.violation_type().alias("policy_violation_type"))


def flagged_list(flagged: DataFrame) -> DataFrame:
    """Flagged rows as (ingest_seq, type, cleaned text, author)."""
    return flagged.filter("has_violation").select(
        "ingest_seq", policy.violation_type().alias("type"), F.col("text_clean").alias("text"),
        F.col("author_name").alias("user_name"))


def violation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged reviews with their violation types, cleaned text and author."""
    return flagged_list(enforced(spark, data_dir))


def moderate_business(spark: SparkSession, data_dir: str, pattern: str = "golden wok") -> tuple[DataFrame, DataFrame]:
    """Moderate the reviews of one business: (one-row summary, flagged reviews).

    Policies see only the selected rows, so duplicates are sought among them.
    """
    selected = filter_business(raw_reviews(spark, data_dir), pattern)
    flagged = enforced(spark, data_dir, selected)
    label = sentiment_label(F.col("sentiment_polarity"))
    summary = flagged.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(label == "positive").alias("positive_reviews"),
        F.count_if(label == "negative").alias("negative_reviews"),
        F.count_if(F.col("has_violation")).alias("flagged_reviews"),
    ).withColumn("topics", empty_topic_map())
    return summary, flagged_list(flagged)


def moderation_summary(spark: SparkSession, data_dir: str, pattern: str = "golden wok") -> DataFrame:
    """Counts of one business's reviews: all, positive, negative and flagged."""
    return moderate_business(spark, data_dir, pattern)[0]


def violation_rates_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with their review count, flagged count and flagged share."""
    df = enforced(spark, data_dir).filter(F.col("business_name").isNotNull())
    out = df.groupBy("business_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("has_violation").alias("flagged_reviews"))
    return out.withColumn("flagged_share", F.col("flagged_reviews") / F.col("reviews"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reviews one author posted with the same cleaned text, with their spread."""
    df = raw_reviews(spark, data_dir).select(
        "ingest_seq", "author_name", "business_name", clean_text("text").alias("text"))
    out = df.groupBy("author_name", "text").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("business_name").alias("businesses"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"))
    return out.filter(F.col("reviews") > 1)


def _labelled_pairs(flagged: DataFrame, labels: DataFrame) -> DataFrame:
    pairs = labels.filter(F.col("is_violation").isNotNull()).select("ingest_seq", F.col("is_violation").alias("label"))
    return pairs.join(flagged.select("ingest_seq", F.col("has_violation").alias("prediction")), "ingest_seq")


def evaluate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the combined flag against the annotations."""
    pairs = _labelled_pairs(enforced(spark, data_dir), table(spark, data_dir, "review_labels"))
    return flag_scores(pairs).select("precision", "recall", "f1_score")


def evaluation_report(spark: SparkSession, data_dir: str, pattern: str = "golden wok") -> DataFrame:
    """Scores of moderation for one business against its annotations, with a text summary."""
    selected = filter_business(raw_reviews(spark, data_dir), pattern)
    pairs = _labelled_pairs(enforced(spark, data_dir, selected), table(spark, data_dir, "review_labels"))
    return score_summary(flag_scores(pairs))


DEFAULT_LABELS = ("relevant", "irrelevant", "factual", "speculative")


def best_label(spark: SparkSession, data_dir: str, labels: Sequence[str] = DEFAULT_LABELS) -> DataFrame:
    """The best of the candidate labels for each review by summed term weights; ties to the earlier label."""
    terms = LabelTerms.from_table(table(spark, data_dir, "label_terms"))
    df = cleaned(raw_reviews(spark, data_dir).select("ingest_seq", "text"))
    rounded = F.transform(F.col("__scores"), lambda x: F.round(x, SCORE_DIGITS))
    best = F.array_position(rounded, F.array_max(rounded))
    return (terms.add_scores(df, "tokens", labels, "__scores")
            .select("ingest_seq",
                    F.element_at(F.array(*[F.lit(lab) for lab in labels]), best.cast("int")).alias("best_label"),
                    F.element_at("__scores", best.cast("int")).alias("best_score")))


# --- statements of the same results over the tables, for DuckDB -------------------------

def _flags_ctes(source: str = "raw_reviews", prelude: str = "") -> str:
    """The flag statement over ``source``; ``prelude`` defines ``source`` when it is a CTE."""
    return f"""
WITH {prelude}{duck.sentiment_ctes(source)},
{duck.label_score_ctes(source)},
base AS (
  SELECT r.ingest_seq, r.author_name, r.business_name, {duck.clean('r.text')} AS c,
         {duck.decimal('r.rating')} AS rating_value
  FROM {source} r
),
tok AS (SELECT *, {duck.tokens('c')} AS toks FROM base),
dups AS (SELECT author_name, c FROM base GROUP BY author_name, c HAVING count(*) > 1),
flags AS (
  SELECT t.ingest_seq, t.author_name, t.business_name, t.c, s.polarity,
    {duck.contains_any('t.c', policy.PROFANITY_WORDS)} AS violation_profanity,
    (regexp_matches(t.c, 'https?://|www\\.|\\.[\\p{{L}}\\p{{N}}_]{{2}}')
       OR {duck.contains_any('t.c', policy.ADVERTISING_WORDS)}) AS violation_advertisement,
    coalesce((SELECT max(cnt) FROM (SELECT count(*) AS cnt FROM unnest(t.toks) AS u(w) GROUP BY w)) > 5, false)
      AS violation_repetition,
    len(t.toks) < 5 AS violation_low_quality,
    coalesce((t.rating_value >= 4 AND round(s.polarity, 9) < -0.2)
             OR (t.rating_value <= 2 AND round(s.polarity, 9) > 0.2), false) AS violation_rating_mismatch,
    EXISTS (SELECT 1 FROM dups d WHERE d.author_name IS NOT DISTINCT FROM t.author_name AND d.c = t.c)
      AS violation_duplicate,
    round(sc.irrelevant, 9) > round(sc.relevant, 9) AS violation_irrelevant,
    ({duck.contains_any('t.c', policy.NO_VISIT_PHRASES)} OR round(sc.speculative, 9) > round(sc.factual, 9))
      AS violation_rant_without_visit
  FROM tok t JOIN senti s ON s.ingest_seq = t.ingest_seq JOIN scores sc ON sc.ingest_seq = t.ingest_seq
),
enf AS (
  SELECT *, (violation_profanity OR violation_advertisement OR violation_repetition OR violation_low_quality
             OR violation_rating_mismatch OR violation_duplicate OR violation_irrelevant
             OR violation_rant_without_visit) AS has_violation,
         nullif(concat_ws(', ',
           CASE WHEN violation_profanity THEN 'profanity' END,
           CASE WHEN violation_advertisement THEN 'advertisement' END,
           CASE WHEN violation_repetition THEN 'repetition' END,
           CASE WHEN violation_low_quality THEN 'low_quality' END,
           CASE WHEN violation_rating_mismatch THEN 'rating_mismatch' END,
           CASE WHEN violation_duplicate THEN 'duplicate' END,
           CASE WHEN violation_irrelevant THEN 'irrelevant' END,
           CASE WHEN violation_rant_without_visit THEN 'rant_without_visit' END), '') AS policy_violation_type
  FROM flags
)"""


_FLAGS_CTES = _flags_ctes()

VIOLATION_PROFANITY_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_profanity FROM enf"
VIOLATION_ADVERTISEMENT_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_advertisement FROM enf"
VIOLATION_REPETITION_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_repetition FROM enf"
VIOLATION_LOW_QUALITY_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_low_quality FROM enf"
VIOLATION_RATING_MISMATCH_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_rating_mismatch FROM enf"
VIOLATION_DUPLICATE_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_duplicate FROM enf"
VIOLATION_IRRELEVANT_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_irrelevant FROM enf"
VIOLATION_RANT_WITHOUT_VISIT_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, violation_rant_without_visit FROM enf"
ENFORCE_POLICIES_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, " + ", ".join(policy.FLAG_COLUMNS) + ", has_violation FROM enf"
VIOLATION_TYPES_SQL = _FLAGS_CTES + "\nSELECT ingest_seq, policy_violation_type FROM enf"
VIOLATION_LIST_SQL = _FLAGS_CTES + """
SELECT ingest_seq, policy_violation_type AS type, c AS text, author_name AS user_name FROM enf WHERE has_violation"""
VIOLATION_RATES_BY_BUSINESS_SQL = _FLAGS_CTES + """
SELECT business_name, count(*) AS reviews, count(*) FILTER (WHERE has_violation) AS flagged_reviews,
       (count(*) FILTER (WHERE has_violation)) / count(*) AS flagged_share
FROM enf WHERE business_name IS NOT NULL GROUP BY business_name"""
EVALUATE_FLAGS_SQL = _FLAGS_CTES + f""",
pairs AS (SELECT e.has_violation AS p, l.is_violation AS y FROM review_labels l
          JOIN enf e ON e.ingest_seq = l.ingest_seq WHERE l.is_violation IS NOT NULL),
counts AS (SELECT count(*) FILTER (WHERE p AND y) AS tp, count(*) FILTER (WHERE p AND NOT y) AS fp,
                  count(*) FILTER (WHERE NOT p AND y) AS fn FROM pairs),
pr AS (SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pp,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rr FROM counts)
SELECT {duck.round2('pp')} AS precision, {duck.round2('rr')} AS recall,
       {duck.round2('CASE WHEN pp + rr = 0 THEN 0.0 ELSE 2 * pp * rr / (pp + rr) END')} AS f1_score FROM pr"""

DUPLICATE_GROUPS_SQL = f"""
WITH b AS (SELECT ingest_seq, author_name, business_name, {duck.clean('text')} AS text FROM raw_reviews)
SELECT author_name, text, count(*) AS reviews, count(DISTINCT business_name) AS businesses,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM b GROUP BY author_name, text HAVING count(*) > 1"""

BEST_LABEL_SQL = f"""
WITH {duck.label_score_ctes()}
SELECT ingest_seq,
  CASE WHEN round(relevant, 9) >= greatest(round(irrelevant, 9), round(factual, 9), round(speculative, 9)) THEN 'relevant'
       WHEN round(irrelevant, 9) >= greatest(round(factual, 9), round(speculative, 9)) THEN 'irrelevant'
       WHEN round(factual, 9) >= round(speculative, 9) THEN 'factual' ELSE 'speculative' END AS best_label,
  CASE WHEN round(relevant, 9) >= greatest(round(irrelevant, 9), round(factual, 9), round(speculative, 9)) THEN relevant
       WHEN round(irrelevant, 9) >= greatest(round(factual, 9), round(speculative, 9)) THEN irrelevant
       WHEN round(factual, 9) >= round(speculative, 9) THEN factual ELSE speculative END AS best_score
FROM scores"""

# One business (the default pattern): policies see only its rows.
MODERATION_SUMMARY_SQL = _flags_ctes("sel", """sel AS (
  SELECT * FROM raw_reviews WHERE business_name IS NOT NULL AND regexp_matches(business_name, 'golden wok', 'i')),
""") + """
SELECT count(*) AS total_reviews, count(*) FILTER (WHERE polarity > 0) AS positive_reviews,
       count(*) FILTER (WHERE polarity < 0) AS negative_reviews,
       count(*) FILTER (WHERE has_violation) AS flagged_reviews, MAP {}::MAP(VARCHAR, BIGINT) AS topics
FROM enf"""
