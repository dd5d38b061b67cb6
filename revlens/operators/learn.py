"""Models learned from the reviewers' own votes.

``lexicon_from_votes`` derives a word valence from how much more often a word
appears in up-voted than in down-voted reviews (smoothed log odds), a
data-driven companion to the hand-made lexicon.  ``vote_classifier`` trains a
logistic regression on hashed token counts with Spark ML and scores every
review with the probability of an up-vote.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import is_blank, tokens
from revlens.operators.sentiment import TOKENS_SQL_BODY as _TOKENS_SQL_BODY

# Reviews whose id is divisible by HOLDOUT_MOD are held out of training so
# that the model's quality can be measured on reviews it never saw.
HOLDOUT_MOD = 5


def lexicon_from_votes(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Per lower-cased token found in at least ``min_reviews`` voted reviews:
    ``up`` and ``down`` review counts and the smoothed log odds
    ``ln((up+1)/(U+1)) - ln((down+1)/(D+1))``.

    Tokens are de-duplicated inside each review before the explode, so no
    shuffle is needed for it; the per-token counts combine partially, which
    keeps very common words cheap."""
    rows = reviews.where(F.col("voted_up").isNotNull() & ~is_blank(F.col("review_text")))
    totals = rows.agg(F.count_if(F.col("voted_up")).alias("U"), F.count_if(~F.col("voted_up")).alias("D")).first()
    up_total, down_total = int(totals["U"]), int(totals["D"])
    words = rows.select(
        "voted_up",
        F.explode(F.array_distinct(F.transform(tokens(F.col("review_text")), F.lower))).alias("token"),
    )
    counts = words.groupBy("token").agg(
        F.count_if(F.col("voted_up")).alias("up"),
        F.count_if(~F.col("voted_up")).alias("down"),
    )
    log_odds = F.log((F.col("up") + 1) / F.lit(up_total + 1)) - F.log((F.col("down") + 1) / F.lit(down_total + 1))
    return counts.where(F.col("up") + F.col("down") >= min_reviews).select("token", "up", "down", log_odds.alias("log_odds"))


def vote_classifier(
    reviews: DataFrame, num_features: int = 1 << 18, reg_param: float = 0.01, max_iter: int = 50
) -> DataFrame:
    """Probability of an up-vote for every review with non-blank text:
    ``review_id, p_up``.

    Features are hashed counts of lower-cased tokens and token pairs (from
    the same tokenizer as the scorer).  Training uses the reviews with a vote
    whose id is not divisible by ``HOLDOUT_MOD``; the rest are held out.
    Hashing and the L-BFGS solver involve no randomness, so the same input
    gives the same output."""
    text = F.col("review_text")
    docs = reviews.where(~is_blank(text)).select(
        "review_id",
        "voted_up",
        F.transform(tokens(text), F.lower).alias("words"),
    )
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(docs)
    terms = bigrams.select("review_id", "voted_up", F.concat("words", "pairs").alias("terms"))
    featured = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features).transform(terms)

    train = featured.where(
        F.col("voted_up").isNotNull() & (F.pmod(F.col("review_id"), F.lit(HOLDOUT_MOD)) != 0)
    ).select("features", F.col("voted_up").cast("double").alias("label"))
    model = LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, standardization=False
    ).fit(train)
    scored = model.transform(featured)
    return scored.select("review_id", vector_to_array("probability")[1].alias("p_up"))


# Smoothed log odds of each word between up- and down-voted reviews, over the
# scorer's tokens (counted once per review), for at least 20 reviews.
LEXICON_FROM_VOTES_SQL = (
    "WITH " + _TOKENS_SQL_BODY + """, voted AS (
  SELECT s.review_id, r.voted_up FROM src s JOIN reviews r ON s.review_id = r.review_id
  WHERE NOT s.blank AND r.voted_up IS NOT NULL
), totals AS (
  SELECT COUNT(*) FILTER (WHERE voted_up) AS u, COUNT(*) FILTER (WHERE NOT voted_up) AS d FROM voted
), words AS (
  SELECT DISTINCT t.review_id, lower(t.tok) AS token, v.voted_up
  FROM stripped t JOIN voted v ON t.review_id = v.review_id
)
SELECT token, COUNT(*) FILTER (WHERE voted_up) AS up, COUNT(*) FILTER (WHERE NOT voted_up) AS down,
       ln((COUNT(*) FILTER (WHERE voted_up) + 1) / (max(u) + 1))
         - ln((COUNT(*) FILTER (WHERE NOT voted_up) + 1) / (max(d) + 1)) AS log_odds
FROM words, totals
GROUP BY token HAVING COUNT(*) >= 20
"""
)
