"""Report and dashboard datasets over the stored ``reviews`` and ``games``.

Every report is a DataFrame expression: the small ``games`` dimension is
joined with a size-checked broadcast, aggregates run partial-then-final, and
nothing is collected to the driver.  Where a report has a precise SQL
statement of its result, the statement is kept beside it as a constant
(DuckDB dialect, over views named after the tables) and the tests compare
the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import mean_score, month_start, rounded_mean_3, score_units
from revlens.functions.text import preview
from revlens.schemas import LABELS
from revlens.functions.times import wall_clock
from revlens.session import checked_broadcast


def _games(games: DataFrame, *cols: str) -> DataFrame:
    return checked_broadcast(games.select("appid", *cols))


def reviews_with_game(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Inner join of reviews and games on ``appid``: reviews without a known
    game and games without reviews are dropped."""
    return reviews.join(_games(games, "game_name", "genre"), "appid", "inner").select(
        "review_id", "appid", "game_name", "genre", "sentiment_compound", "sentiment_label"
    )


def list_games(games: DataFrame) -> DataFrame:
    """All stored games, ordered by ``appid``."""
    return games.select("appid", "game_name", "genre").orderBy("appid")


LIST_GAMES_SQL = "SELECT appid, game_name, genre FROM games ORDER BY appid"


def game_summary(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Per game name: total reviews, mean score rounded half away from zero
    to 3 decimals and label counts; best mean first (nulls first), then name.

    Games sharing a name form one row.  The mean is taken over exact integer
    ten-thousandths so that it does not depend on summation order."""
    return _game_summary(reviews, games).orderBy(F.desc_nulls_first("avg_sentiment"), F.asc("game_name"))


def _game_summary(reviews: DataFrame, games: DataFrame) -> DataFrame:
    joined = reviews.select("appid", "sentiment_compound", "sentiment_label").join(
        _games(games, "game_name"), "appid", "inner"
    )
    label = F.col("sentiment_label")
    agg = joined.groupBy("game_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(score_units(F.col("sentiment_compound"))).alias("_units"),
        F.count("sentiment_compound").alias("_n"),
        F.count_if(label == "positive").alias("positive"),
        F.count_if(label == "neutral").alias("neutral"),
        F.count_if(label == "negative").alias("negative"),
    )
    return agg.select(
        "game_name",
        "total",
        rounded_mean_3(F.col("_units"), F.col("_n")).alias("avg_sentiment"),
        "positive",
        "neutral",
        "negative",
    )


GAME_SUMMARY_SQL = """
WITH j AS (
  SELECT g.game_name, r.sentiment_label,
         CAST(round(r.sentiment_compound * 10000) AS BIGINT) AS units
  FROM reviews r JOIN games g ON r.appid = g.appid
), a AS (
  SELECT game_name, COUNT(*) AS total, SUM(units) AS s, COUNT(units) AS n,
         COUNT(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
         COUNT(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
         COUNT(*) FILTER (WHERE sentiment_label = 'negative') AS negative
  FROM j GROUP BY game_name
)
SELECT game_name, total,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) AS DECIMAL(18, 0)) / 1000 END
         ::DECIMAL(10, 3) AS avg_sentiment,
       positive, neutral, negative
FROM a
ORDER BY avg_sentiment DESC NULLS FIRST, game_name
"""


def vote_agreement(reviews: DataFrame) -> DataFrame:
    """Cross-count of the reviewer's vote against the stored label, nulls as
    their own groups; ordered null vote first, then true, then false, then by
    count descending and label."""
    return (
        reviews.groupBy("voted_up", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc_nulls_first("voted_up"), F.desc("count"), F.asc("sentiment_label"))
    )


VOTE_AGREEMENT_SQL = """
SELECT voted_up, sentiment_label, COUNT(*) AS count
FROM reviews
GROUP BY voted_up, sentiment_label
ORDER BY voted_up DESC NULLS FIRST, count DESC, sentiment_label
"""


def sample_reviews(reviews: DataFrame, games: DataFrame, n: int = 5, seed: int = 42, width: int = 70) -> DataFrame:
    """``n`` distinct joined reviews chosen uniformly at random without
    replacement, repeatable for a seed, with a ``width``-character preview.

    The random key is a hash of the seed and the review id, so the choice
    does not depend on partitioning; the top-``n`` runs as a per-partition
    top-k followed by a merge of ``n`` rows per partition.  It is meant for
    small ``n`` (a preview): each task keeps a heap of ``n`` rows."""
    joined = reviews.select("review_id", "appid", "review_text", "sentiment_compound", "sentiment_label").join(
        _games(games, "game_name"), "appid", "inner"
    )
    key = F.xxhash64(F.lit(seed), F.col("review_id"))
    return (
        joined.withColumn("_k", key)
        .orderBy("_k", "review_id")
        .limit(n)
        .select(
            "review_id",
            "game_name",
            preview(F.col("review_text"), width).alias("preview"),
            "sentiment_compound",
            "sentiment_label",
        )
    )


def kpi_cards(reviews: DataFrame) -> DataFrame:
    """Headline numbers in one pass: review count, mean score over reviews,
    mean playtime in minutes and hours, and distinct games reviewed."""
    return reviews.agg(*_kpi_columns())


def _kpi_columns() -> list[Column]:
    minutes = F.avg("playtime_at_review_minutes")
    return [
        F.count("review_id").alias("total_reviews"),
        mean_score(F.col("sentiment_compound")).alias("avg_sentiment"),
        minutes.alias("avg_playtime_minutes"),
        (minutes / 60.0).alias("avg_playtime_hours"),
        F.count_distinct("appid").alias("games_analyzed"),
    ]


KPI_CARDS_SQL = """
SELECT COUNT(review_id) AS total_reviews,
       SUM(CAST(round(sentiment_compound * 10000) AS BIGINT)) / COUNT(sentiment_compound) / 10000.0 AS avg_sentiment,
       AVG(playtime_at_review_minutes) AS avg_playtime_minutes,
       AVG(playtime_at_review_minutes) / 60.0 AS avg_playtime_hours,
       COUNT(DISTINCT appid) AS games_analyzed
FROM reviews
"""


def monthly_sentiment(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Mean score per game name and calendar month (trend line)."""
    joined = reviews.where(F.col("timestamp_created").isNotNull()).join(
        _games(games, "game_name"), "appid", "inner"
    )
    return joined.groupBy("game_name", month_start(F.col("timestamp_created")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        mean_score(F.col("sentiment_compound")).alias("avg_sentiment"),
    )


MONTHLY_SENTIMENT_SQL = """
SELECT g.game_name, CAST(date_trunc('month', r.timestamp_created) AS DATE) AS month,
       COUNT(*) AS reviews, SUM(CAST(round(r.sentiment_compound * 10000) AS BIGINT)) / COUNT(r.sentiment_compound) / 10000.0 AS avg_sentiment
FROM reviews r JOIN games g ON r.appid = g.appid
WHERE r.timestamp_created IS NOT NULL
GROUP BY 1, 2
"""


def label_distribution(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Reviews per game name and label (stacked columns); reviews without a
    known game go under a null name, null labels are their own group."""
    joined = reviews.select("appid", "sentiment_label").join(_games(games, "game_name"), "appid", "left")
    return joined.groupBy("game_name", "sentiment_label").agg(F.count(F.lit(1)).alias("count"))


LABEL_DISTRIBUTION_SQL = """
SELECT g.game_name, r.sentiment_label, COUNT(*) AS count
FROM reviews r LEFT JOIN games g ON r.appid = g.appid
GROUP BY 1, 2
"""


def upvote_matrix(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Game names by label; a cell counts up-voted reviews with that label,
    0 when there are none."""
    joined = reviews.select("appid", "sentiment_label", "voted_up").join(
        _games(games, "game_name"), "appid", "left"
    )
    up = F.col("voted_up") == F.lit(True)
    cells = [F.count_if(up & (F.col("sentiment_label") == lab)).alias(lab) for lab in LABELS]
    return joined.groupBy("game_name").agg(*cells)


UPVOTE_MATRIX_SQL = """
SELECT g.game_name,
       COUNT(*) FILTER (WHERE r.voted_up AND r.sentiment_label = 'positive') AS positive,
       COUNT(*) FILTER (WHERE r.voted_up AND r.sentiment_label = 'neutral') AS neutral,
       COUNT(*) FILTER (WHERE r.voted_up AND r.sentiment_label = 'negative') AS negative
FROM reviews r LEFT JOIN games g ON r.appid = g.appid
GROUP BY 1
"""


def positive_rate(reviews: DataFrame) -> DataFrame:
    """Share of all reviews labelled positive (null when there are none)."""
    agg = reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
    )
    return agg.select("reviews", "positive", F.try_divide(F.col("positive"), F.col("reviews")).alias("rate"))


POSITIVE_RATE_SQL = """
SELECT COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
       CASE WHEN COUNT(*) > 0
            THEN COUNT(*) FILTER (WHERE sentiment_label = 'positive') / COUNT(*) END AS rate
FROM reviews
"""


def playtime_correlation(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Population Pearson correlation of playtime with score per game name
    and overall (null game name), over reviews with both values."""
    pairs = reviews.where(
        F.col("playtime_at_review_minutes").isNotNull() & F.col("sentiment_compound").isNotNull()
    ).select(
        "appid",
        F.col("playtime_at_review_minutes").cast("double").alias("x"),
        F.col("sentiment_compound").alias("y"),
    )
    joined = pairs.join(_games(games, "game_name"), "appid", "inner")
    agg = joined.rollup("game_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("x", "y").alias("_cov"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
    )
    r = F.when(
        (F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
        F.col("_cov") / (F.col("_sx") * F.col("_sy")),
    )
    # The rollup's grand total is the row with a null game name; stored
    # game names are never null, so it cannot clash with a real game.
    return agg.select("game_name", "pairs", r.alias("r"))


PLAYTIME_CORRELATION_SQL = """
WITH p AS (
  SELECT g.game_name, CAST(r.playtime_at_review_minutes AS DOUBLE) AS x, r.sentiment_compound AS y
  FROM reviews r JOIN games g ON r.appid = g.appid
  WHERE r.playtime_at_review_minutes IS NOT NULL AND r.sentiment_compound IS NOT NULL
)
SELECT game_name, COUNT(*) AS pairs,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM p GROUP BY ROLLUP (game_name)
"""


def _band(abs_score: Column) -> Column:
    return F.when(abs_score < 0.05, "weak").when(abs_score < 0.5, "moderate").otherwise("strong")


def _match(label: Column, voted_up: Column) -> Column:
    return ((label == "positive") & voted_up) | ((label == "negative") & ~voted_up)


def agreement_by_band(reviews: DataFrame) -> DataFrame:
    """How often the label agrees with the vote, by strength of the score:
    weak (|s| < 0.05), moderate (< 0.5) and strong."""
    rows = reviews.where(
        F.col("sentiment_compound").isNotNull()
        & F.col("sentiment_label").isNotNull()
        & F.col("voted_up").isNotNull()
    )
    agg = rows.groupBy(_band(F.abs("sentiment_compound")).alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(_match(F.col("sentiment_label"), F.col("voted_up"))).alias("matches"),
    )
    return agg.withColumn("rate", F.col("matches") / F.col("reviews"))


AGREEMENT_BY_BAND_SQL = """
SELECT CASE WHEN abs(sentiment_compound) < 0.05 THEN 'weak'
            WHEN abs(sentiment_compound) < 0.5 THEN 'moderate' ELSE 'strong' END AS band,
       COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE (sentiment_label = 'positive' AND voted_up)
                           OR (sentiment_label = 'negative' AND NOT voted_up)) AS matches,
       COUNT(*) FILTER (WHERE (sentiment_label = 'positive' AND voted_up)
                           OR (sentiment_label = 'negative' AND NOT voted_up)) / COUNT(*) AS rate
FROM reviews
WHERE sentiment_compound IS NOT NULL AND sentiment_label IS NOT NULL AND voted_up IS NOT NULL
GROUP BY 1
"""


def game_agreement(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Per game: how often the text label agrees with the reviewer's vote."""
    rows = reviews.where(F.col("sentiment_label").isNotNull() & F.col("voted_up").isNotNull()).join(
        _games(games, "game_name"), "appid", "inner"
    )
    agg = rows.groupBy("appid", "game_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(_match(F.col("sentiment_label"), F.col("voted_up"))).alias("matches"),
    )
    return agg.withColumn("rate", F.col("matches") / F.col("reviews"))


GAME_AGREEMENT_SQL = """
SELECT r.appid, g.game_name, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE (r.sentiment_label = 'positive' AND r.voted_up)
                           OR (r.sentiment_label = 'negative' AND NOT r.voted_up)) AS matches,
       COUNT(*) FILTER (WHERE (r.sentiment_label = 'positive' AND r.voted_up)
                           OR (r.sentiment_label = 'negative' AND NOT r.voted_up)) / COUNT(*) AS rate
FROM reviews r JOIN games g ON r.appid = g.appid
WHERE r.sentiment_label IS NOT NULL AND r.voted_up IS NOT NULL
GROUP BY 1, 2
"""


def genre_summary(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Per genre as stored: games with reviews, reviews and mean score."""
    joined = reviews.select("appid", "sentiment_compound").join(_games(games, "genre"), "appid", "inner")
    return joined.groupBy("genre").agg(
        F.count_distinct("appid").alias("games"),
        F.count(F.lit(1)).alias("reviews"),
        mean_score(F.col("sentiment_compound")).alias("avg_sentiment"),
    )


GENRE_SUMMARY_SQL = """
SELECT g.genre, COUNT(DISTINCT r.appid) AS games, COUNT(*) AS reviews,
       SUM(CAST(round(r.sentiment_compound * 10000) AS BIGINT)) / COUNT(r.sentiment_compound) / 10000.0 AS avg_sentiment
FROM reviews r JOIN games g ON r.appid = g.appid
GROUP BY 1
"""


def recent_reviews(reviews: DataFrame, n: int = 100) -> DataFrame:
    """Newest ``n`` reviews per game (nulls last, ties by id descending).

    A rank filter over a window lets Spark insert a per-partition group
    limit before the shuffle, so a hot game ships at most ``n`` rows per
    partition."""
    w = Window.partitionBy("appid").orderBy(F.desc_nulls_last("timestamp_created"), F.desc("review_id"))
    return (
        reviews.where(F.col("appid").isNotNull())
        .select("appid", "review_id", "timestamp_created", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("appid", "rank", "review_id", "timestamp_created")
    )


RECENT_REVIEWS_SQL = """
SELECT appid, rank, review_id, timestamp_created FROM (
  SELECT appid, review_id, timestamp_created,
         CAST(row_number() OVER (PARTITION BY appid
                                 ORDER BY timestamp_created DESC NULLS LAST, review_id DESC) AS INTEGER) AS rank
  FROM reviews WHERE appid IS NOT NULL) t
WHERE rank <= 100
"""


def top_helpful_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most up-voted reviews per game (nulls last, ties by id)."""
    w = Window.partitionBy("appid").orderBy(F.desc_nulls_last("votes_up"), F.asc("review_id"))
    return (
        reviews.where(F.col("appid").isNotNull())
        .select("appid", "review_id", "votes_up", "sentiment_label", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("appid", "rank", "review_id", "votes_up", "sentiment_label")
    )


TOP_HELPFUL_REVIEWS_SQL = """
SELECT appid, rank, review_id, votes_up, sentiment_label FROM (
  SELECT appid, review_id, votes_up, sentiment_label,
         CAST(row_number() OVER (PARTITION BY appid ORDER BY votes_up DESC NULLS LAST, review_id) AS INTEGER) AS rank
  FROM reviews WHERE appid IS NOT NULL) t
WHERE rank <= 10
"""


def extreme_games(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Game names whose rounded mean score is the highest or the lowest;
    ties give several rows, a name can appear on both sides.

    The two bounds form a two-row table that is equi-joined on the mean, so
    no row is compared with every other."""
    summary = _game_summary(reviews, games).where(F.col("avg_sentiment").isNotNull())
    bounds = summary.agg(F.max("avg_sentiment").alias("_hi"), F.min("avg_sentiment").alias("_lo")).select(
        F.explode(
            F.array(
                F.struct(F.lit("highest").alias("side"), F.col("_hi").alias("_v")),
                F.struct(F.lit("lowest").alias("side"), F.col("_lo").alias("_v")),
            )
        ).alias("_b")
    ).select("_b.side", "_b._v")
    # An aggregate without grouping has exactly one row, so bounds has two.
    return summary.join(F.broadcast(bounds), summary["avg_sentiment"] == bounds["_v"], "inner").select(
        "side", "game_name", "avg_sentiment"
    )


def playtime_scatter(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """One point per review with both playtime and score, with its game name
    (null for unknown games)."""
    points = reviews.where(
        F.col("playtime_at_review_minutes").isNotNull() & F.col("sentiment_compound").isNotNull()
    ).select("review_id", "appid", "playtime_at_review_minutes", "sentiment_compound")
    return points.join(_games(games, "game_name"), "appid", "left").select(
        "review_id", "game_name", "playtime_at_review_minutes", "sentiment_compound"
    )


PLAYTIME_SCATTER_SQL = """
SELECT r.review_id, g.game_name, r.playtime_at_review_minutes, r.sentiment_compound
FROM reviews r LEFT JOIN games g ON r.appid = g.appid
WHERE r.playtime_at_review_minutes IS NOT NULL AND r.sentiment_compound IS NOT NULL
"""


def slice_games(reviews: DataFrame, games: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reviews of every game whose name is in ``names`` (exact match), as the
    dashboard's game slicer: ``review_id, appid, game_name``."""
    chosen = games.where(F.col("game_name").isin(list(names))) if names else games.limit(0)
    return reviews.select("review_id", "appid").join(
        checked_broadcast(chosen.select("appid", "game_name")), "appid", "inner"
    ).select("review_id", "appid", "game_name")


def in_period(ts: Column, lo: datetime | None, hi: datetime | None) -> Column:
    """``lo <= ts < hi``; a missing bound is open, a null ``ts`` fails."""
    cond = ts.isNotNull()
    if lo is not None:
        cond = cond & (ts >= wall_clock(lo))
    if hi is not None:
        cond = cond & (ts < wall_clock(hi))
    return cond


def of_period(reviews: DataFrame, lo: datetime | None, hi: datetime | None) -> DataFrame:
    """The ``reviews`` created in ``[lo, hi)``.  A table that is laid out by ``month`` is asked for the
    months of the period alone, so that no other folder is read."""
    rows = reviews.where(in_period(F.col("timestamp_created"), lo, hi))
    if "month" not in reviews.columns:
        return rows
    if lo is not None:
        rows = rows.where(F.col("month") >= F.lit(lo.date().replace(day=1)))
    if hi is not None:
        rows = rows.where(F.col("month") <= F.lit((hi - timedelta(microseconds=1)).date().replace(day=1)))
    return rows


def slice_period(reviews: DataFrame, lo: datetime | None, hi: datetime | None) -> DataFrame:
    """Reviews created in ``[lo, hi)``: ``review_id, appid, timestamp_created``."""
    return of_period(reviews, lo, hi).select(
        "review_id", "appid", "timestamp_created"
    )


def sliced_monthly_sentiment(
    reviews: DataFrame, games: DataFrame, names: Sequence[str], lo: datetime | None, hi: datetime | None
) -> DataFrame:
    """The monthly trend under both slicers (games and period)."""
    period = of_period(reviews, lo, hi)
    chosen = games.where(F.col("game_name").isin(list(names))) if names else games.limit(0)
    return monthly_sentiment(period, chosen)


def genre_period_kpis(reviews: DataFrame, games: DataFrame, lo: datetime | None, hi: datetime | None) -> DataFrame:
    """The headline numbers per genre (null genre its own row) for a period."""
    rows = of_period(reviews, lo, hi).join(
        _games(games, "genre"), "appid", "inner"
    )
    return rows.groupBy("genre").agg(*_kpi_columns())


def language_mix(reviews: DataFrame) -> DataFrame:
    """Reviews per game and stored language with the language's share of the
    game's reviews; null game and null language are their own groups."""
    counts = reviews.groupBy("appid", "language").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("appid")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


LANGUAGE_MIX_SQL = """
SELECT appid, language, COUNT(*) AS count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY appid) AS share
FROM reviews GROUP BY appid, language
"""


def _playtime_band(minutes: Column) -> Column:
    return (
        F.when(minutes < 60, "<1h")
        .when(minutes < 600, "1-10h")
        .when(minutes < 6000, "10-100h")
        .otherwise("100h+")
    )


def playtime_band_sentiment(reviews: DataFrame) -> DataFrame:
    """Mean score and up-vote share by how long the reviewer had played."""
    rows = reviews.where(F.col("playtime_at_review_minutes").isNotNull())
    agg = rows.groupBy(_playtime_band(F.col("playtime_at_review_minutes")).alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"),
        mean_score(F.col("sentiment_compound")).alias("avg_sentiment"),
        F.count_if(F.col("voted_up")).alias("_up"),
        F.count("voted_up").alias("_voted"),
    )
    return agg.select("band", "reviews", "avg_sentiment", F.try_divide(F.col("_up"), F.col("_voted")).alias("up_share"))


PLAYTIME_BAND_SENTIMENT_SQL = """
SELECT CASE WHEN playtime_at_review_minutes < 60 THEN '<1h'
            WHEN playtime_at_review_minutes < 600 THEN '1-10h'
            WHEN playtime_at_review_minutes < 6000 THEN '10-100h' ELSE '100h+' END AS band,
       COUNT(*) AS reviews, SUM(CAST(round(sentiment_compound * 10000) AS BIGINT)) / COUNT(sentiment_compound) / 10000.0 AS avg_sentiment,
       CASE WHEN COUNT(voted_up) > 0
            THEN COUNT(*) FILTER (WHERE voted_up) / COUNT(voted_up) END AS up_share
FROM reviews WHERE playtime_at_review_minutes IS NOT NULL
GROUP BY 1
"""


def daily_review_volume(reviews: DataFrame) -> DataFrame:
    """Reviews written per game and calendar day, with the positive ones."""
    rows = reviews.where(F.col("timestamp_created").isNotNull())
    return rows.groupBy("appid", F.to_date("timestamp_created").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
    )


DAILY_REVIEW_VOLUME_SQL = """
SELECT appid, CAST(timestamp_created AS DATE) AS day, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE sentiment_label = 'positive') AS positive
FROM reviews WHERE timestamp_created IS NOT NULL
GROUP BY 1, 2
"""


def monthly_label_share(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Share of each label per game name and month (stacked percentages)."""
    rows = reviews.where(
        F.col("timestamp_created").isNotNull() & F.col("sentiment_label").isNotNull()
    ).join(_games(games, "game_name"), "appid", "inner")
    counts = rows.groupBy(
        "game_name", month_start(F.col("timestamp_created")).alias("month"), "sentiment_label"
    ).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("game_name", "month")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


MONTHLY_LABEL_SHARE_SQL = """
SELECT g.game_name, CAST(date_trunc('month', r.timestamp_created) AS DATE) AS month, r.sentiment_label,
       COUNT(*) AS count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY g.game_name, CAST(date_trunc('month', r.timestamp_created) AS DATE)) AS share
FROM reviews r JOIN games g ON r.appid = g.appid
WHERE r.timestamp_created IS NOT NULL AND r.sentiment_label IS NOT NULL
GROUP BY 1, 2, 3
"""


def review_lag(reviews: DataFrame) -> DataFrame:
    """Days from writing to loading per game and month of load."""
    rows = reviews.where(F.col("timestamp_created").isNotNull())
    lag_us = F.expr("timestampdiff(MICROSECOND, timestamp_created, ingested_at)")
    day_us = F.lit(86_400_000_000.0)
    # The microsecond lags are summed exactly (as a decimal) so the mean does
    # not depend on summation order.
    total = F.sum(lag_us.cast("decimal(38,0)")).cast("double")
    return rows.groupBy("appid", month_start(F.col("ingested_at")).alias("load_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        (total / F.count(F.lit(1)) / day_us).alias("avg_lag_days"),
        (F.max(lag_us) / day_us).alias("max_lag_days"),
    )


REVIEW_LAG_SQL = """
SELECT appid, CAST(date_trunc('month', ingested_at) AS DATE) AS load_month, COUNT(*) AS reviews,
       CAST(SUM(epoch_us(ingested_at) - epoch_us(timestamp_created)) AS DOUBLE) / COUNT(*) / 86400000000.0 AS avg_lag_days,
       MAX(epoch_us(ingested_at) - epoch_us(timestamp_created)) / 86400000000.0 AS max_lag_days
FROM reviews WHERE timestamp_created IS NOT NULL
GROUP BY 1, 2
"""


# Statements for the jobs' default parameters: the three most reviewed games
# (ties by appid) and the period 2023-01-01 to 2025-01-01.
_DEFAULT_NAMES_SQL = """
SELECT g.game_name FROM (
  SELECT appid, COUNT(*) AS n FROM reviews WHERE appid IS NOT NULL GROUP BY appid
) c JOIN games g ON c.appid = g.appid
ORDER BY c.n DESC, c.appid LIMIT 3
"""

_PERIOD_SQL = (
    "timestamp_created IS NOT NULL AND timestamp_created >= TIMESTAMP '2023-01-01 00:00:00' "
    "AND timestamp_created < TIMESTAMP '2025-01-01 00:00:00'"
)

REVIEWS_WITH_GAME_SQL = """
SELECT r.review_id, r.appid, g.game_name, g.genre, r.sentiment_compound, r.sentiment_label
FROM reviews r JOIN games g ON r.appid = g.appid
"""

EXTREME_GAMES_SQL = "WITH s AS (" + GAME_SUMMARY_SQL.replace("ORDER BY avg_sentiment DESC NULLS FIRST, game_name", "") + """),
b AS (SELECT max(avg_sentiment) AS hi, min(avg_sentiment) AS lo FROM s WHERE avg_sentiment IS NOT NULL)
SELECT 'highest' AS side, s.game_name, s.avg_sentiment FROM s, b WHERE s.avg_sentiment = b.hi
UNION ALL
SELECT 'lowest' AS side, s.game_name, s.avg_sentiment FROM s, b WHERE s.avg_sentiment = b.lo
"""

SLICE_PERIOD_SQL = "SELECT review_id, appid, timestamp_created FROM reviews WHERE " + _PERIOD_SQL

SLICE_GAMES_SQL = (
    "SELECT r.review_id, r.appid, g.game_name FROM reviews r JOIN games g ON r.appid = g.appid "
    "WHERE g.game_name IN (" + _DEFAULT_NAMES_SQL + ")"
)

SLICED_MONTHLY_SENTIMENT_SQL = """
SELECT g.game_name, CAST(date_trunc('month', r.timestamp_created) AS DATE) AS month,
       COUNT(*) AS reviews, SUM(CAST(round(r.sentiment_compound * 10000) AS BIGINT)) / COUNT(r.sentiment_compound) / 10000.0 AS avg_sentiment
FROM reviews r JOIN games g ON r.appid = g.appid
WHERE g.game_name IN (""" + _DEFAULT_NAMES_SQL + ") AND " + _PERIOD_SQL.replace("timestamp_created", "r.timestamp_created") + """
GROUP BY 1, 2
"""

GENRE_PERIOD_KPIS_SQL = """
SELECT g.genre, COUNT(r.review_id) AS total_reviews, SUM(CAST(round(r.sentiment_compound * 10000) AS BIGINT)) / COUNT(r.sentiment_compound) / 10000.0 AS avg_sentiment,
       AVG(r.playtime_at_review_minutes) AS avg_playtime_minutes,
       AVG(r.playtime_at_review_minutes) / 60.0 AS avg_playtime_hours,
       COUNT(DISTINCT r.appid) AS games_analyzed
FROM reviews r JOIN games g ON r.appid = g.appid
WHERE """ + _PERIOD_SQL.replace("timestamp_created", "r.timestamp_created") + """
GROUP BY 1
"""
