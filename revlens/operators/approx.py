"""Approximate aggregates for very large stores.

Percentiles use Spark's mergeable quantile sketch (``percentile_approx``)
and distinct counts HyperLogLog++ (``approx_count_distinct``).  Both combine
partially before the shuffle, so a game holding a large share of the rows
costs one sketch per partition, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (about 4% at 95%).
DISTINCT_RSD = 0.02


def playtime_percentiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per game: number of playtimes, median and 90th percentile; every
    returned value is an actual playtime of that game."""
    rows = reviews.where(F.col("appid").isNotNull() & F.col("playtime_at_review_minutes").isNotNull())
    agg = rows.groupBy("appid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("playtime_at_review_minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "appid", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def score_quartiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per game: number of scores and their approximate quartiles."""
    rows = reviews.where(F.col("appid").isNotNull() & F.col("sentiment_compound").isNotNull())
    agg = rows.groupBy("appid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sentiment_compound", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "appid", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3")
    )


def distinct_landed(parsed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (run, game): parsed rows and the estimated number of distinct
    review ids (never above the row count)."""
    agg = parsed.groupBy("run_id", "appid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("review_id", rsd).alias("_d"),
    )
    return agg.select("run_id", "appid", "rows", F.least("_d", "rows").alias("distinct_ids"))
