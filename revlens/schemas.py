"""Table schemas and fixed constants of the review store.

Every table is read with an explicit schema so that a drifting file never
changes the types a job sees.  Timestamps carry no zone (``timestamp_ntz``):
the landed API gives epoch seconds and the store keeps UTC wall time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GAMES = StructType(
    [
        StructField("appid", IntegerType()),
        StructField("game_name", StringType()),
        StructField("genre", StringType()),
    ]
)

GAME_UPDATES = StructType(
    [
        StructField("appid", IntegerType()),
        StructField("game_name", StringType()),
        StructField("genre", StringType()),
        StructField("listed_at", TimestampNTZType()),
    ]
)

FETCH_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("num_reviews", IntegerType()),
        StructField("page_size", IntegerType()),
        StructField("language", StringType()),
        StructField("max_attempts", IntegerType()),
    ]
)

# One row per HTTP request attempt as the fetcher landed it.
REVIEW_PAGES = StructType(
    [
        StructField("run_id", LongType()),
        StructField("appid", IntegerType()),
        StructField("page_no", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("appid", IntegerType()),
        StructField("review_text", StringType()),
        StructField("language", StringType()),
        StructField("voted_up", BooleanType()),
        StructField("playtime_at_review_minutes", IntegerType()),
        StructField("votes_up", IntegerType()),
        StructField("timestamp_created", TimestampNTZType()),
        StructField("sentiment_compound", DoubleType()),
        StructField("sentiment_label", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

LEXICON = StructType(
    [
        StructField("token", StringType()),
        StructField("valence", DoubleType()),
    ]
)

# Typed review columns produced from one landed review element.
PARSED_REVIEW = StructType(
    [
        StructField("run_id", LongType()),
        StructField("appid", IntegerType()),
        StructField("page_no", IntegerType()),
        StructField("pos", IntegerType()),
        StructField("review_id", LongType()),
        StructField("review_text", StringType()),
        StructField("language", StringType()),
        StructField("voted_up", BooleanType()),
        StructField("playtime_at_review_minutes", LongType()),
        StructField("votes_up", LongType()),
        StructField("timestamp_created", TimestampNTZType()),
    ]
)

RUN_SUMMARY = StructType(
    [
        StructField("run_id", LongType()),
        StructField("total_fetched", LongType()),
        StructField("total_inserted", LongType()),
        StructField("games_processed", LongType()),
        StructField("games_failed", LongType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("run_id", LongType()),
        StructField("appid", IntegerType()),
        StructField("page_no", IntegerType()),
        StructField("pos", IntegerType()),
        StructField("review_id", LongType()),
        StructField("reasons", ArrayType(StringType())),
    ]
)

REJECTED = StructType(
    [
        StructField("run_id", LongType()),
        StructField("appid", IntegerType()),
        StructField("page_no", IntegerType()),
        StructField("pos", IntegerType()),
        StructField("review_ref", StringType()),
        StructField("reason", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "games": GAMES,
    "game_updates": GAME_UPDATES,
    "fetch_runs": FETCH_RUNS,
    "review_pages": REVIEW_PAGES,
    "reviews": REVIEWS,
    "lexicon": LEXICON,
}

# Declared column limits of the relational store the data comes from.
GAME_NAME_MAX = 100
GENRE_MAX = 50
LANGUAGE_MAX = 20
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Fetcher defaults: attempts allowed per page when a run's settings are unknown.
DEFAULT_MAX_ATTEMPTS = 3

LABELS = ("positive", "neutral", "negative")

__all__ = [
    "GAMES",
    "GAME_UPDATES",
    "FETCH_RUNS",
    "REVIEW_PAGES",
    "REVIEWS",
    "LEXICON",
    "PARSED_REVIEW",
    "RUN_SUMMARY",
    "QUARANTINE",
    "REJECTED",
    "TABLE_SCHEMAS",
    "LABELS",
]
