"""What players praise and fault: the sentences that mention an aspect of a game, scored on their own."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import mean_score
from revlens.functions.text import WHITESPACE_CLASS, tokens
from revlens.operators.sentiment import DEFAULT_RULES, SCORE_REVIEWS_SQL, SQL_WHITE_SPACE, ScoringRules, score_texts
from revlens.session import store_table

# Aspects and the words that mention them.
ASPECTS = {
    "graphics": ("graphics",),
    "story": ("story",),
    "music": ("music",),
    "controls": ("controls",),
    "price": ("price",),
    "servers": ("server", "servers"),
    "performance": ("performance", "optimization", "fps"),
}


def mentions(reviews: DataFrame, aspects: Mapping[str, Sequence[str]] = ASPECTS) -> DataFrame:
    """Sentences that mention an aspect: review_id, appid, ``place`` in the review, ``sentence`` and the
    ``aspects`` it mentions.

    A sentence ends with the last of its marks (``.``, ``!``, ``?``) before white space, or with its line."""
    ends = rf"(?U)(?<=[.!?])(?={WHITESPACE_CLASS})|[\n\r]"
    cut = reviews.select("review_id", "appid", F.posexplode(F.split("review_text", ends)).alias("place", "sentence"))
    # Most sentences hold none of the words and are dropped before they are cut into tokens.
    cut = cut.where(F.lower("sentence").rlike("|".join(re.escape(word) for own in aspects.values() for word in own)))
    words = F.transform(tokens(F.col("sentence")), F.lower)
    named = [F.when(F.arrays_overlap(words, F.array(*map(F.lit, own))), F.lit(aspect)) for aspect, own in aspects.items()]
    return cut.withColumn("aspects", F.array_compact(F.array(*named))).where(F.size("aspects") > 0)


def aspect_sentiment(
    reviews: DataFrame, lexicon: DataFrame, aspects: Mapping[str, Sequence[str]] = ASPECTS, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Per game (null its own) and aspect: the ``sentences`` that mention it, the ``reviews`` they stand in, how many
    are ``positive`` and ``negative`` and their mean score.

    Only sentences that mention an aspect are scored, so the cost follows the mentions, not the texts."""
    found = store_table(mentions(reviews, aspects), "mentions")
    scores = score_texts(found, lexicon, ["review_id", "place"], "sentence", rules)
    scored = found.drop("sentence").join(scores, ["review_id", "place"]).withColumn("aspect", F.explode("aspects"))
    return scored.groupBy("appid", "aspect").agg(
        F.count(F.lit(1)).alias("sentences"),
        F.count_distinct("review_id").alias("reviews"),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
        F.count_if(F.col("sentiment_label") == "negative").alias("negative"),
        mean_score(F.col("sentiment_compound")).alias("avg_sentiment"),
    )


# Every sentence is numbered and scored as a review of its own.
ASPECT_SENTIMENT_SQL = (
    r"""WITH cut AS (
  SELECT review_id AS of_review, appid, unnest(regexp_split_to_array(regexp_replace(review_text, '([.!?])([WS])', E'\\1\n\\2', 'g'), '[\n\r]')) AS review_text
  FROM reviews
), sentences AS (
  SELECT *, row_number() OVER () AS review_id FROM cut
), aspects(aspect, word) AS (VALUES """.replace("WS", SQL_WHITE_SPACE)
    + ", ".join(f"('{aspect}', '{word}')" for aspect, words in ASPECTS.items() for word in words)
    + "), "
    + SCORE_REVIEWS_SQL.removeprefix("WITH ").replace("  FROM reviews\n), pieces", "  FROM sentences\n), pieces", 1).rsplit("\nSELECT review_id, c AS", 1)[0]
    + """, named AS (
  SELECT DISTINCT t.review_id, a.aspect FROM stripped t JOIN aspects a ON lower(t.tok) = a.word
)
SELECT s.appid, n.aspect, COUNT(*) AS sentences, COUNT(DISTINCT s.of_review) AS reviews,
       COUNT(*) FILTER (WHERE c.c >= 0.05) AS positive, COUNT(*) FILTER (WHERE c.c <= -0.05) AS negative, avg(c.c) AS avg_sentiment
FROM named n JOIN sentences s ON n.review_id = s.review_id JOIN compound c ON n.review_id = c.review_id
GROUP BY 1, 2
"""
)
