"""Lexicon-and-rules sentiment scoring as a Spark job.

A review is split into tokens; every token that is a lexicon word is a *hit*
with the word's valence, adjusted by the rules below, and the adjusted
valences are summed into a compound score in [-1, 1]:

* capitals: an all-caps hit gains ``sign(v) * caps_boost`` when the review
  also has a token that is not all caps;
* degree words: each of the three previous tokens that is a booster adds
  ``sign(v) * degree_step * weight`` (a dampener subtracts it), with weights
  1, 0.95 and 0.9 for distance 1, 2 and 3;
* negation: the value is multiplied by ``negation_factor`` once per negator
  among the three previous tokens;
* contrast: hits before the first "but" count half, later ones 1.5 times;
* exclamation: the sum gains ``sign(s) * exclamation_step`` per "!" in the
  text, at most four;
* compound = ``s / sqrt(s*s + alpha)`` rounded to 4 decimals.

These are the published heuristics of rule-based social-media sentiment
scoring (Hutto and Gilbert, ICWSM 2014), restated over DataFrames: the
previous tokens are attached as shifted arrays before the explode, the
lexicon is a broadcast hash join, and the per-review sum is an aggregate whose
partial step runs before any shuffle.  Blank text gets null score and label;
text without hits scores 0.0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import LABEL_THRESHOLD, mean_score, sentiment_label
from revlens.functions.text import is_all_caps, is_blank, tokens
from revlens.session import checked_broadcast


@dataclass(frozen=True)
class ScoringRules:
    """Word lists and constants of the scoring rules."""

    # Words that strengthen the following sentiment word.
    boosters: tuple[str, ...] = ("very", "extremely", "really", "so", "incredibly", "totally")
    # Words that weaken the following sentiment word.
    dampeners: tuple[str, ...] = ("slightly", "barely", "somewhat", "kinda", "marginally")
    # Words that flip the following sentiment word (tokens ending in n't too).
    negators: tuple[str, ...] = ("not", "never", "no", "without", "cannot", "nothing")
    caps_boost: float = 0.733
    degree_step: float = 0.293
    degree_weights: tuple[float, float, float] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    contrast_word: str = "but"
    exclamation_step: float = 0.292
    exclamation_max: int = 4
    alpha: float = 15.0
    decimals: int = 4
    # Token contributions are summed as whole multiples of 1 / sum_units.
    # Valences have one decimal and the rule constants at most six, so every
    # contribution is an exact multiple of 1e-12 and the integer sum equals
    # the exact sum whatever order the partitions add up in.
    sum_units: float = 1e12
    label_threshold: float = LABEL_THRESHOLD


DEFAULT_RULES = ScoringRules()


def _spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` when the input has fewer partitions than
    the cluster has cores (small or single-row-group files).  The per-review
    aggregate downstream then needs no further exchange.  Large inputs keep
    their scan partitioning and are not reshuffled."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    return df


def tokenize(reviews: DataFrame, key: str = "review_id", text: str = "review_text") -> DataFrame:
    """One row per token of each non-blank text: ``key, pos, token, lower``.

    ``pos`` counts from 0 in text order; ``token`` keeps its case."""
    t = F.col(text)
    return (
        reviews.where(~is_blank(t))
        .select(F.col(key), F.posexplode(tokens(t)).alias("pos", "token"))
        .select(key, F.col("pos").cast("int").alias("pos"), "token", F.lower("token").alias("lower"))
    )


def lexicon_hits(
    reviews: DataFrame, lexicon: DataFrame, key: str = "review_id", text: str = "review_text"
) -> DataFrame:
    """Tokens whose lower case is a lexicon word, one row per occurrence:
    ``key, pos, token, valence``."""
    lex = checked_broadcast(lexicon.select(F.col("token").alias("lower"), "valence"))
    return tokenize(reviews, key, text).join(lex, "lower", "inner").select(key, "pos", "token", "valence")


def _in_list(c: Column, words: tuple[str, ...]) -> Column:
    return c.isin(list(words)) if words else F.lit(False)


def _shifted(arr: Column, k: int) -> Column:
    """``arr`` moved right by ``k`` places, padded with nulls, same length."""
    pad = F.array(*[F.lit(None).cast("string") for _ in range(k)])
    return F.slice(F.concat(pad, arr), 1, F.size(arr))


def _score_sums(
    df: DataFrame,
    lexicon: DataFrame,
    keys: list[str],
    text: str,
    rules: ScoringRules,
) -> DataFrame:
    """Per input row (identified by ``keys``): ``blank`` and the rule-adjusted
    valence sum ``s`` after the exclamation rule (null for blank text)."""
    t = F.col(text)
    blank = is_blank(t)
    prepared = df.select(
        *keys,
        blank.alias("_blank"),
        F.least(F.regexp_count(F.coalesce(t, F.lit("")), F.lit("!")), F.lit(rules.exclamation_max)).alias(
            "_excl"
        ),
        F.when(~blank, tokens(t)).alias("_toks"),
    ).withColumn("_low", F.transform("_toks", F.lower))

    low = F.col("_low")
    # Whole-text facts are computed once per review, before the explode, so
    # that no token row re-scans its review's token array.
    per_text = prepared.select(
        *keys,
        "_blank",
        "_excl",
        "_toks",
        "_low",
        F.exists("_toks", lambda x: ~is_all_caps(x)).alias("_mixed"),
        F.array_position(low, rules.contrast_word).cast("int").alias("_but"),
    )
    exploded = per_text.select(
        *keys,
        "_blank",
        "_excl",
        "_mixed",
        "_but",
        F.posexplode_outer(
            F.arrays_zip(
                F.col("_toks").alias("tok"),
                low.alias("low"),
                _shifted(low, 1).alias("p1"),
                _shifted(low, 2).alias("p2"),
                _shifted(low, 3).alias("p3"),
            )
        ).alias("_pos", "_z"),
    )

    lex = checked_broadcast(lexicon.select(F.col("token").alias("_lex_token"), F.col("valence").alias("_v")))
    hits = exploded.join(lex, F.col("_z.low") == F.col("_lex_token"), "left")

    v = F.col("_v")
    sg = F.signum(v)
    caps = F.when(is_all_caps(F.col("_z.tok")) & F.col("_mixed"), sg * rules.caps_boost).otherwise(0.0)

    def degree(prev: Column) -> Column:
        return (
            F.when(_in_list(prev, rules.boosters), 1.0)
            .when(_in_list(prev, rules.dampeners), -1.0)
            .otherwise(0.0)
        )

    def negator(prev: Column) -> Column:
        return F.when(_in_list(prev, rules.negators) | prev.endswith("n't"), 1).otherwise(0)

    prevs = [F.col("_z.p1"), F.col("_z.p2"), F.col("_z.p3")]
    w1, w2, w3 = rules.degree_weights
    degree_sum = degree(prevs[0]) * w1 + degree(prevs[1]) * w2 + degree(prevs[2]) * w3
    negations = negator(prevs[0]) + negator(prevs[1]) + negator(prevs[2])
    adjusted = (v + caps + sg * rules.degree_step * degree_sum) * F.pow(
        F.lit(rules.negation_factor), negations
    )
    one_based = F.col("_pos") + 1
    contrast = (
        F.when(F.col("_but") == 0, 1.0)
        .when(one_based < F.col("_but"), rules.before_but)
        .when(one_based > F.col("_but"), rules.after_but)
        .otherwise(1.0)
    )
    contribution = adjusted * contrast

    units = F.floor(contribution * rules.sum_units + 0.5).cast("long")
    summed = hits.groupBy(*keys, "_blank", "_excl").agg(F.sum(units).alias("_units"))
    raw = F.coalesce(F.col("_units") / F.lit(rules.sum_units), F.lit(0.0))
    s = raw + F.signum(raw) * rules.exclamation_step * F.col("_excl")
    return summed.select(*keys, "_blank", F.when(~F.col("_blank"), s).alias("_s"))


def compound_from_sum(s: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Normalise a valence sum into [-1, 1] and round it."""
    return F.round(s / F.sqrt(s * s + F.lit(rules.alpha)), rules.decimals)


def score_texts(
    df: DataFrame,
    lexicon: DataFrame,
    keys: list[str] | tuple[str, ...] = ("review_id",),
    text: str = "review_text",
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score every row of ``df``: ``keys..., sentiment_compound,
    sentiment_label``.  ``keys`` must identify a row; they are carried
    through the explode, so they should be short scalar columns."""
    keys = list(keys)
    spread = _spread(df.select(*keys, text), keys[0])
    sums = _score_sums(spread, lexicon, keys, text, rules)
    compound = compound_from_sum(F.col("_s"), rules)
    return sums.select(
        *keys,
        compound.alias("sentiment_compound"),
        sentiment_label(compound, rules.label_threshold).alias("sentiment_label"),
    )


def score_reviews(reviews: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Fresh score and label of each review: ``review_id, sentiment_compound,
    sentiment_label``, one row per input row."""
    return score_texts(reviews, lexicon, ["review_id"], "review_text", rules)


def with_scores(rows: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """``rows`` (unique ``review_id``) with ``sentiment_compound`` and
    ``sentiment_label`` set from a fresh scoring of ``review_text``.

    Only the key and the text go through the explode; the scores are joined
    back on ``review_id``."""
    scores = score_reviews(rows, lexicon, rules)
    base = rows.drop("sentiment_compound", "sentiment_label")
    return base.join(scores, "review_id", "left")


def score_drift(reviews: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """How stored labels would move under a fresh scoring, per game:
    ``appid, stored_label, new_label, count``; nulls form their own groups."""
    scored = score_texts(
        reviews.select("review_id", "appid", F.col("sentiment_label").alias("stored_label"), "review_text"),
        lexicon,
        ["review_id", "appid", "stored_label"],
        "review_text",
        rules,
    )
    return scored.groupBy("appid", "stored_label", F.col("sentiment_label").alias("new_label")).agg(
        F.count(F.lit(1)).alias("count")
    )


def _length_band(n: Column) -> Column:
    return F.when(n <= 10, "1-10").when(n <= 50, "11-50").when(n <= 200, "51-200").otherwise("201+")


def review_length_sentiment(reviews: DataFrame) -> DataFrame:
    """Stored sentiment and up-vote share by review length in scorer tokens
    (bands 1-10, 11-50, 51-200, 201+): ``band, reviews, avg_sentiment,
    up_share``.  Blank reviews have no tokens and are left out."""
    text = F.col("review_text")
    rows = reviews.where(~is_blank(text)).select(
        _length_band(F.size(tokens(text))).alias("band"), "sentiment_compound", "voted_up"
    )
    agg = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("reviews"),
        mean_score(F.col("sentiment_compound")).alias("avg_sentiment"),
        F.count_if(F.col("voted_up")).alias("_up"),
        F.count("voted_up").alias("_voted"),
    )
    return agg.select("band", "reviews", "avg_sentiment", F.try_divide(F.col("_up"), F.col("_voted")).alias("up_share"))


def lexicon_coverage(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per game and stored language: scorer tokens of non-blank reviews,
    how many of them the lexicon knows, and that share.  Shows where the
    scorer sees little of the text (other languages, slang, misspellings).

    Tokens are joined to the size-checked broadcast lexicon where they are
    produced, and the counts combine partially before the shuffle, so a
    game with a large share of the reviews costs one row per partition."""
    text = F.col("review_text")
    toks = reviews.where(~is_blank(text)).select(
        "appid", "language", F.explode(F.transform(tokens(text), F.lower)).alias("lower")
    )
    lex = checked_broadcast(lexicon.select(F.col("token").alias("lower"), F.lit(True).alias("_known")))
    agg = toks.join(lex, "lower", "left").groupBy("appid", "language").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count("_known").alias("known"),
    )
    return agg.withColumn("share", F.col("known") / F.col("tokens"))


def blank_text(reviews: DataFrame) -> DataFrame:
    """``review_id, blank``: whether the text is null, empty or white space."""
    return reviews.select("review_id", is_blank(F.col("review_text")).alias("blank"))


def label_check(reviews: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Label recomputed from the stored compound and whether it equals the
    stored label (two nulls count as equal)."""
    label = sentiment_label(F.col("sentiment_compound"), threshold)
    return reviews.select(
        "review_id",
        "sentiment_compound",
        label.alias("label"),
        label.eqNullSafe(F.col("sentiment_label")).alias("matches_stored"),
    )


def scoring_counts(reviews: DataFrame) -> DataFrame:
    """Per game: rows scored and rows skipped as blank."""
    blank = is_blank(F.col("review_text"))
    return reviews.groupBy("appid").agg(
        F.count_if(~blank).alias("scored"),
        F.count_if(blank).alias("skipped"),
    )


# Unicode white space for the SQL statements below (DuckDB regular
# expressions): the White_Space property plus U+001C..U+001F.
SQL_WHITE_SPACE = r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}"

# Tokens of every non-blank review with their three previous tokens, the
# whole-text facts (a token that is not all caps, first "but") and, per
# review, blank and the number of "!".  Written with window functions (lag),
# independently of the array-based Spark job.
_TOKENS_SQL = r"""WITH src AS (
  SELECT review_id, review_text AS t,
         review_text IS NULL OR NOT regexp_matches(review_text, '[^WS]') AS blank
  FROM reviews
), pieces AS (
  SELECT review_id, t,
         list_filter(regexp_split_to_array(t, '[WS]+'), lambda x: x <> '') AS parts
  FROM src WHERE NOT blank
), toks AS (
  SELECT review_id, generate_subscripts(parts, 1) - 1 AS pos, unnest(parts) AS piece FROM pieces
), stripped AS (
  SELECT review_id, pos,
         CASE WHEN length(regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) < 3 THEN piece
              ELSE regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') END AS tok
  FROM toks
), ctx AS (
  SELECT review_id, pos, tok, lower(tok) AS low,
         lag(lower(tok), 1) OVER w AS p1, lag(lower(tok), 2) OVER w AS p2, lag(lower(tok), 3) OVER w AS p3,
         bool_or(NOT (tok = upper(tok) AND tok <> lower(tok))) OVER (PARTITION BY review_id) AS mixed,
         min(CASE WHEN lower(tok) = 'but' THEN pos END) OVER (PARTITION BY review_id) AS but_pos
  FROM stripped
  WINDOW w AS (PARTITION BY review_id ORDER BY pos)
)"""

# The token steps without their leading WITH, for statements that add steps.
TOKENS_SQL_BODY = _TOKENS_SQL.replace("WS", SQL_WHITE_SPACE).split("WITH ", 1)[1]

TOKENIZE_SQL = (
    "WITH " + _TOKENS_SQL.replace("WS", SQL_WHITE_SPACE).split("WITH ", 1)[1]
    + "\nSELECT review_id, CAST(pos AS INTEGER) AS pos, tok AS token, lower(tok) AS lower FROM stripped"
)

LEXICON_HITS_SQL = (
    "WITH " + _TOKENS_SQL.replace("WS", SQL_WHITE_SPACE).split("WITH ", 1)[1]
    + "\nSELECT c.review_id, CAST(c.pos AS INTEGER) AS pos, c.tok AS token, l.valence"
    + "\nFROM ctx c JOIN lexicon l ON c.low = l.token"
)

# Fresh score of every review under the default rules.
SCORE_REVIEWS_SQL = (
    "WITH " + _TOKENS_SQL.replace("WS", SQL_WHITE_SPACE).split("WITH ", 1)[1]
    + r""", hits AS (
  SELECT c.*, l.valence AS v FROM ctx c JOIN lexicon l ON c.low = l.token
), contrib AS (
  SELECT review_id,
    (v
     + CASE WHEN tok = upper(tok) AND tok <> lower(tok) AND mixed THEN sign(v) * 0.733 ELSE 0 END
     + sign(v) * 0.293 * (
         CASE WHEN p1 IN ('very','extremely','really','so','incredibly','totally') THEN 1.0
              WHEN p1 IN ('slightly','barely','somewhat','kinda','marginally') THEN -1.0 ELSE 0 END
       + CASE WHEN p2 IN ('very','extremely','really','so','incredibly','totally') THEN 0.95
              WHEN p2 IN ('slightly','barely','somewhat','kinda','marginally') THEN -0.95 ELSE 0 END
       + CASE WHEN p3 IN ('very','extremely','really','so','incredibly','totally') THEN 0.9
              WHEN p3 IN ('slightly','barely','somewhat','kinda','marginally') THEN -0.9 ELSE 0 END)
    ) * pow(-0.74, (CASE WHEN p1 IN ('not','never','no','without','cannot','nothing') OR p1 LIKE '%n''t' THEN 1 ELSE 0 END)
                 + (CASE WHEN p2 IN ('not','never','no','without','cannot','nothing') OR p2 LIKE '%n''t' THEN 1 ELSE 0 END)
                 + (CASE WHEN p3 IN ('not','never','no','without','cannot','nothing') OR p3 LIKE '%n''t' THEN 1 ELSE 0 END))
      * CASE WHEN but_pos IS NULL OR pos = but_pos THEN 1.0 WHEN pos < but_pos THEN 0.5 ELSE 1.5 END AS x
  FROM hits
), sums AS (
  SELECT s.review_id, s.blank,
         coalesce(sum(CAST(floor(c.x * 1e12 + 0.5) AS BIGINT)) / 1e12, 0.0) AS raw,
         least(length(s.t) - length(replace(s.t, '!', '')), 4) AS excl
  FROM src s LEFT JOIN contrib c ON s.review_id = c.review_id
  GROUP BY s.review_id, s.blank, s.t
), scored AS (
  SELECT review_id,
         CASE WHEN NOT blank THEN raw + sign(raw) * 0.292 * excl END AS s
  FROM sums
), compound AS (
  SELECT review_id, round(s / sqrt(s * s + 15), 4) AS c FROM scored
)
SELECT review_id, c AS sentiment_compound,
       CASE WHEN c >= 0.05 THEN 'positive' WHEN c <= -0.05 THEN 'negative'
            WHEN c IS NOT NULL THEN 'neutral' END AS sentiment_label
FROM compound"""
)

SCORE_DRIFT_SQL = (
    "WITH fresh AS (" + SCORE_REVIEWS_SQL + ")\n"
    + "SELECT r.appid, r.sentiment_label AS stored_label, f.sentiment_label AS new_label, COUNT(*) AS count\n"
    + "FROM reviews r JOIN fresh f ON r.review_id = f.review_id GROUP BY 1, 2, 3"
)

BLANK_TEXT_SQL = (
    "SELECT review_id, review_text IS NULL OR NOT regexp_matches(review_text, '[^"
    + SQL_WHITE_SPACE
    + "]') AS blank FROM reviews"
)

SCORING_COUNTS_SQL = (
    "WITH b AS (" + BLANK_TEXT_SQL.replace("SELECT review_id,", "SELECT review_id, appid,") + ")\n"
    + "SELECT appid, COUNT(*) FILTER (WHERE NOT blank) AS scored, COUNT(*) FILTER (WHERE blank) AS skipped\n"
    + "FROM b GROUP BY appid"
)

SENTIMENT_LABEL_SQL = """
SELECT review_id, sentiment_compound,
       CASE WHEN sentiment_compound >= 0.05 THEN 'positive' WHEN sentiment_compound <= -0.05 THEN 'negative'
            WHEN sentiment_compound IS NOT NULL THEN 'neutral' END AS label,
       (CASE WHEN sentiment_compound >= 0.05 THEN 'positive' WHEN sentiment_compound <= -0.05 THEN 'negative'
             WHEN sentiment_compound IS NOT NULL THEN 'neutral' END) IS NOT DISTINCT FROM sentiment_label
         AS matches_stored
FROM reviews
"""

REVIEW_LENGTH_SENTIMENT_SQL = (
    "WITH " + TOKENS_SQL_BODY + """, lengths AS (
  SELECT review_id, COUNT(*) AS n FROM stripped GROUP BY review_id
)
SELECT CASE WHEN l.n <= 10 THEN '1-10' WHEN l.n <= 50 THEN '11-50' WHEN l.n <= 200 THEN '51-200' ELSE '201+' END AS band,
       COUNT(*) AS reviews, SUM(CAST(round(r.sentiment_compound * 10000) AS BIGINT)) / COUNT(r.sentiment_compound) / 10000.0 AS avg_sentiment,
       CASE WHEN COUNT(r.voted_up) > 0 THEN COUNT(*) FILTER (WHERE r.voted_up) / COUNT(r.voted_up) END AS up_share
FROM lengths l JOIN reviews r ON l.review_id = r.review_id
GROUP BY 1
"""
)

LEXICON_COVERAGE_SQL = (
    "WITH " + TOKENS_SQL_BODY + """
SELECT r.appid, r.language, COUNT(*) AS tokens, COUNT(l.token) AS known, COUNT(l.token) / COUNT(*) AS share
FROM stripped t JOIN reviews r ON t.review_id = r.review_id
LEFT JOIN lexicon l ON lower(t.tok) = l.token
GROUP BY 1, 2
"""
)
