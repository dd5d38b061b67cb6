"""The scheduled cycle in one job: load what has landed since the last call, then refresh the
dashboard over the whole store.

The dashboard needs counts and sums per game, month and label.  They add up, so each load's
sums are kept beside the store and a refresh reads only the reviews that were loaded since the
last one; the reviews the store began with are summed once, on the first call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import month_start, score_units
from revlens.operators.store import LOAD_COLUMN, ReviewStore, new_games, path_exists
from revlens.plans.daily import scored_load_sql
from revlens.session import checked_broadcast, store_table
from revlens.streaming.incremental import run_incremental_load

GROUP = ["appid", "month", "sentiment_label"]
_BASE = "base"


def _sums(reviews: DataFrame) -> DataFrame:
    """Per load, game, month and label: counts and exact sums that can be added up later."""
    return reviews.groupBy(LOAD_COLUMN, "appid", month_start(F.col("timestamp_created")).alias("month"), "sentiment_label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("voted_up")).alias("upvoted"),
        F.sum(score_units(F.col("sentiment_compound"))).alias("score_units"),
        F.count("sentiment_compound").alias("scored"),
        F.sum(F.col("playtime_at_review_minutes").cast("long")).alias("playtime"),
        F.count("playtime_at_review_minutes").alias("played"),
    )


def refresh_sums(store: ReviewStore) -> DataFrame:
    """Add the sums of loads that have none yet and return those of all loads."""
    spark, path = store.spark, f"{store.root}/dashboard_sums"
    rows = store.own_reviews()
    if path_exists(spark, path):
        # Only the names of loads are read here, one per folder.
        summed = checked_broadcast(spark.read.parquet(path).select(F.col("load").alias("_load")).distinct())
        added = rows.join(summed, F.col(LOAD_COLUMN) == F.col("_load"), "left_anti")
    else:
        added = rows
        if store.base_reviews is not None:
            added = store.base_reviews.withColumn(LOAD_COLUMN, F.lit(_BASE)).select(*rows.columns).unionByName(rows)
    # All new loads are written by one job, in one folder, so that each is summed once or not at all.
    _sums(added).write.parquet(f"{path}/refresh={uuid.uuid4().hex[:12]}")
    return spark.read.parquet(path)


def dashboard(sums: DataFrame, games: DataFrame) -> DataFrame:
    """Per game name, month and label: ``reviews``, ``upvoted`` and the mean score and playtime.  Games
    that share a name are one; the name is null for unknown games."""
    names = checked_broadcast(games.select("appid", "game_name"))
    total = sums.join(names, "appid", "left").groupBy("game_name", "month", "sentiment_label")
    added = total.agg(*[F.sum(c).alias(c) for c in ("reviews", "upvoted", "score_units", "scored", "playtime", "played")])
    return added.select(
        "game_name",
        "month",
        "sentiment_label",
        "reviews",
        "upvoted",
        (F.try_divide("score_units", "scored") / F.lit(10000.0)).alias("avg_sentiment"),
        F.try_divide("playtime", "played").alias("avg_playtime_minutes"),
    )


def run_scheduled_refresh(
    store: ReviewStore,
    landing_path: str,
    runs: DataFrame,
    game_updates: DataFrame,
    lexicon: DataFrame,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """One call of the schedule: add new games, load the runs that landed since the last call in
    the language each asked for, and write the dashboard, which is returned.

    A call that finds nothing new adds nothing and returns the same dashboard.  After a stop at any
    point the next call completes what was left."""
    spark = store.spark
    store.init_tables()
    games = store_table(new_games(game_updates, store.games()), "new-games")
    if not games.isEmpty():
        store.append("games", games, f"games-{uuid.uuid4().hex[:12]}")
    run_incremental_load(
        spark, landing_path, store, runs, lexicon, checkpoint_dir,
        max_files_per_trigger=max_files_per_trigger, max_batches=max_batches, whole_runs=max_batches is not None, as_requested=True,
    )
    out = f"{store.root}/dashboard/refresh={uuid.uuid4().hex[:12]}"
    dashboard(refresh_sums(store), store.games()).write.parquet(out)
    return spark.read.parquet(out)


# The dashboard after one call that loads the whole landing (DuckDB dialect).
SCHEDULED_REFRESH_SQL = scored_load_sql(
    True,
    """SELECT g.game_name, CAST(date_trunc('month', s.timestamp_created) AS DATE) AS month, s.sentiment_label,
       COUNT(*) AS reviews, COUNT(*) FILTER (WHERE s.voted_up) AS upvoted,
       avg(s.sentiment_compound) AS avg_sentiment, avg(s.playtime_at_review_minutes) AS avg_playtime_minutes
FROM (
  SELECT appid, timestamp_created, voted_up, playtime_at_review_minutes, sentiment_compound, sentiment_label FROM reviews
  UNION ALL
  SELECT n.appid, n.timestamp_created, n.voted_up, n.playtime_at_review_minutes, f.sentiment_compound, f.sentiment_label
  FROM new_rows n JOIN fresh f ON n.review_id = f.review_id
) s LEFT JOIN (SELECT appid, game_name FROM games UNION ALL SELECT appid, game_name FROM new_game_rows) g ON s.appid = g.appid
GROUP BY 1, 2, 3""",
).replace(
    "FROM kept k JOIN fetch_runs r ON k.run_id = r.run_id\n",
    "FROM kept k JOIN fetch_runs r ON k.run_id = r.run_id AND (r.language = 'all' OR k.language = r.language)\n",
)
