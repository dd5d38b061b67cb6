"""How reviews and their reviewers behave over time: versions of a review, days of mass down-votes, and
activity by a reviewer's experience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import mean_score
from revlens.operators.sentiment import DEFAULT_RULES, SCORE_REVIEWS_SQL, ScoringRules, score_texts
from revlens.operators.store import first_arrivals
from revlens.session import store_table
from revlens.sources.landing import LANDING_STEPS_SQL


def review_history(shown: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """One row per version of each landed review (``shown``: parsed rows with their run's ``started_at``).

    A run shows a review once, by its first row.  A version begins with the review's first run and
    wherever text or vote differ from the run before, so a text that comes back is a new version.  Rows
    meet by review and run first, which combines partially, and the versions are numbered within one sort."""
    place = F.struct("appid", "page_no", "pos", "review_text", "voted_up")
    once = shown.groupBy("review_id", "run_id", "started_at").agg(F.min(place).alias("s"))
    order = Window.partitionBy("review_id").orderBy("started_at", "run_id")
    seen = F.struct("s.review_text", "s.voted_up")
    begins = once.withColumn("_same", F.lag(seen).over(order).eqNullSafe(seen)).where("NOT _same")
    versions = store_table(
        begins.select(
            "review_id",
            F.row_number().over(order).alias("version"),
            "run_id",
            F.col("started_at").alias("valid_from"),
            F.lead("started_at").over(order).alias("valid_to"),
            "s.review_text",
            "s.voted_up",
        ),
        "versions",
    )
    scores = score_texts(versions, lexicon, ["review_id", "version"], "review_text", rules)
    return versions.join(scores.drop("sentiment_label"), ["review_id", "version"])


def review_bombing(reviews: DataFrame, days: int = 28, factor: float = 3.0, min_down: int = 3) -> DataFrame:
    """Per game and day with down-votes: their number ``down``, mean (``baseline``) and standard deviation
    (``spread``) over the ``days`` calendar days before, and whether the day was ``bombed``: at
    least ``min_down`` and more than the baseline plus ``factor`` times the spread.

    Days without down-votes count as 0 without being made: the window spans calendar days, and what it
    lacks adds nothing to the sums.  The test compares whole numbers, so a day exactly at the limit is on
    its right side.  Reviews are counted per game and day before the window, which then holds days, not reviews."""
    day = F.to_date("timestamp_created")
    voted = reviews.where(~F.col("voted_up") & F.col("appid").isNotNull() & day.isNotNull())
    down = voted.groupBy("appid", day.alias("day")).agg(F.count(F.lit(1)).alias("down"))
    before = Window.partitionBy("appid").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    sums = down.select(
        "*",
        F.coalesce(F.sum("down").over(before), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum(F.col("down") * F.col("down")).over(before), F.lit(0)).alias("_squares"),
    )
    above = days * F.col("down") - F.col("_sum")  # the distance to the baseline, times days
    variance = days * F.col("_squares") - F.col("_sum") * F.col("_sum")  # times the square of days
    return sums.select(
        "appid",
        "day",
        "down",
        (F.col("_sum") / days).alias("baseline"),
        (F.sqrt(variance) / days).alias("spread"),
        ((F.col("down") >= min_down) & (above > 0) & (above * above > factor * factor * variance)).alias("bombed"),
    )


def _band(value: Column, limits: list[int], names: list[str]) -> Column:
    band = F.when(value < limits[0], names[0])
    for limit, name in zip(limits[1:], names[1:]):
        band = band.when(value < limit, name)
    return band.when(value.isNotNull(), names[-1])


def reviewer_activity(shown: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Reviews, distinct reviewers and mean score by how many games the reviewer owns and how long they
    have played in total, from the author details that came with each review's first arrival
    (``shown``: parsed rows with ``author`` and their run's ``started_at``).

    Reviewers are counted exactly: they are grouped by band and reviewer first, so that a band's
    reviewers are spread over many tasks."""
    first = store_table(first_arrivals(shown, ["review_text", "author"]).select("review_id", "review_text", "author"), "first-arrivals")
    scores = score_texts(first, lexicon, ["review_id"], "review_text", rules)
    bands = first.select(
        "review_id",
        _band(F.col("author.games_owned"), [10, 100, 500], ["<10", "10-99", "100-499", "500+"]).alias("games_band"),
        _band(F.col("author.playtime_forever"), [60, 600, 6000], ["<1h", "1-10h", "10-100h", "100h+"]).alias("playtime_band"),
        "author.reviewer_id",
    )
    return bands.join(scores, "review_id").groupBy("games_band", "playtime_band").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        mean_score(F.col("sentiment_compound")).alias("avg_sentiment"),
    )


REVIEW_BOMBING_SQL = """
WITH down AS (
  SELECT appid, CAST(timestamp_created AS DATE) AS day, COUNT(*) AS down FROM reviews
  WHERE NOT voted_up AND appid IS NOT NULL AND timestamp_created IS NOT NULL GROUP BY 1, 2
), calendar AS (
  SELECT d.appid, d.day, d.down, coalesce(p.down, 0) AS earlier
  FROM down d CROSS JOIN range(1, 29) b(back)
  LEFT JOIN down p ON p.appid = d.appid AND p.day = d.day - CAST(b.back AS INTEGER)
)
SELECT appid, day, down, avg(earlier) AS baseline, stddev_pop(earlier) AS spread,
       down >= 3 AND down > avg(earlier) + 3 * stddev_pop(earlier) AS bombed
FROM calendar GROUP BY appid, day, down
"""


def _scored(steps: str, rows: str, final: str) -> str:
    """The landing steps, the given ones and the fresh scores (``fresh``) of the texts of ``rows``."""
    score = SCORE_REVIEWS_SQL.strip().removeprefix("WITH ").replace("  FROM reviews\n), pieces", f"  FROM {rows}\n), pieces", 1)
    ctes, select = score.rsplit("\nSELECT review_id, c AS sentiment_compound", 1)
    return LANDING_STEPS_SQL + steps + ", " + ctes + ", fresh AS (SELECT review_id, c AS sentiment_compound" + select + ")\n" + final


# Versions are scored under the number of their row, as their review's id is not unique.
REVIEW_HISTORY_SQL = _scored(
    """, shown AS (
  SELECT * FROM (
    SELECT k.*, r.started_at, row_number() OVER (PARTITION BY review_id, k.run_id ORDER BY appid, page_no, pos) AS n
    FROM kept k JOIN fetch_runs r ON k.run_id = r.run_id
  ) WHERE n = 1
), changes AS (
  SELECT *, row_number() OVER w AS place, lag(review_text) OVER w IS DISTINCT FROM review_text OR lag(voted_up) OVER w IS DISTINCT FROM voted_up AS changed
  FROM shown WINDOW w AS (PARTITION BY review_id ORDER BY started_at, run_id)
), versions AS (
  SELECT review_id AS of_review, run_id, started_at AS valid_from, review_text, voted_up,
         row_number() OVER (PARTITION BY review_id ORDER BY place) AS version,
         lead(started_at) OVER (PARTITION BY review_id ORDER BY place) AS valid_to,
         row_number() OVER (ORDER BY review_id, place) AS review_id
  FROM changes WHERE changed OR place = 1
)""",
    "versions",
    """SELECT v.of_review AS review_id, CAST(v.version AS INTEGER) AS version, v.run_id, v.valid_from, v.valid_to,
       v.review_text, v.voted_up, f.sentiment_compound
FROM versions v JOIN fresh f ON v.review_id = f.review_id""",
)

REVIEWER_ACTIVITY_SQL = _scored(
    """, first_seen AS (
  SELECT k.review_id, k.review_text, json_extract(e.el, '$.author') AS author,
         row_number() OVER (PARTITION BY k.review_id ORDER BY r.started_at, k.run_id, k.appid, k.page_no, k.pos) AS n
  FROM kept k JOIN fetch_runs r ON k.run_id = r.run_id
  JOIN elements e ON e.run_id = k.run_id AND e.appid = k.appid AND e.page_no = k.page_no AND e.pos = k.pos
), activity AS (
  SELECT review_id, review_text, json_extract_string(author, '$.reviewer_id') AS reviewer_id,
         CASE WHEN json_type(author, '$.num_games_owned') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(author, '$.num_games_owned') AS DOUBLE) END AS games,
         CASE WHEN json_type(author, '$.playtime_forever') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(author, '$.playtime_forever') AS DOUBLE) END AS minutes
  FROM first_seen WHERE n = 1
)""",
    "activity",
    """SELECT CASE WHEN games < 10 THEN '<10' WHEN games < 100 THEN '10-99' WHEN games < 500 THEN '100-499' WHEN games >= 500 THEN '500+' END AS games_band,
       CASE WHEN minutes < 60 THEN '<1h' WHEN minutes < 600 THEN '1-10h' WHEN minutes < 6000 THEN '10-100h' WHEN minutes >= 6000 THEN '100h+' END AS playtime_band,
       COUNT(*) AS reviews, COUNT(DISTINCT reviewer_id) AS reviewers, avg(f.sentiment_compound) AS avg_sentiment
FROM activity a JOIN fresh f ON a.review_id = f.review_id GROUP BY 1, 2""",
)
