"""Each report over six reviews that are made up for the test, with its rows worked out by hand: a null
score, label, vote, language and time, a game nobody reviewed, a review of an unknown game, ties, and
times and scores exactly at a limit."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import sqrt

import pytest

from revlens import schemas
from revlens.operators import reports

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
FEB_1, FEB_10 = datetime(2024, 2, 1), datetime(2024, 2, 10)
JAN_1, JAN_31 = datetime(2024, 1, 1, 12), datetime(2024, 1, 31, 23, 59, 59)

GAMES = [(1, "Alpha", "RPG"), (2, "Beta", "RPG"), (3, "Gamma", "Puzzle")]
REVIEWS = [  # id, game, text, language, vote, minutes played, helpful votes, written, score, label, loaded
    (1, 1, "a", "english", True, 30, 5, JAN_1, 0.8, "positive", datetime(2024, 1, 3, 12)),
    (2, 1, "b", "english", False, 60, 7, JAN_31, -0.6, "negative", datetime(2024, 2, 1, 23, 59, 59)),
    (3, 1, "c", "german", False, 600, 7, FEB_1, 0.1, "positive", datetime(2024, 2, 5)),
    (4, 2, "d", "english", True, 6000, None, FEB_1, 0.0, "neutral", datetime(2024, 2, 2)),
    (5, 2, None, None, None, None, 3, None, None, None, datetime(2024, 2, 2)),
    (6, 9, "f", "english", True, 59, 1, FEB_10, 0.05, "positive", datetime(2024, 2, 10, 12)),
]

IN_ORDER = {
    "list_games": (lambda r, g: reports.list_games(g), GAMES),
    "game_summary": (reports.game_summary, [("Alpha", 3, 0.1, 2, 0, 1), ("Beta", 2, 0.0, 0, 1, 0)]),
    "vote_agreement": (
        lambda r, g: reports.vote_agreement(r),
        [(None, None, 1), (True, "positive", 2), (True, "neutral", 1), (False, "negative", 1), (False, "positive", 1)],
    ),
}

IN_ANY_ORDER = {
    "reviews_with_game": (
        reports.reviews_with_game,
        [
            (1, 1, "Alpha", "RPG", 0.8, "positive"),
            (2, 1, "Alpha", "RPG", -0.6, "negative"),
            (3, 1, "Alpha", "RPG", 0.1, "positive"),
            (4, 2, "Beta", "RPG", 0.0, "neutral"),
            (5, 2, "Beta", "RPG", None, None),
        ],
    ),
    "kpi_cards": (lambda r, g: reports.kpi_cards(r), [(6, 0.07, 1349.8, 1349.8 / 60, 3)]),
    "monthly_sentiment": (reports.monthly_sentiment, [("Alpha", JAN, 2, 0.1), ("Alpha", FEB, 1, 0.1), ("Beta", FEB, 1, 0.0)]),
    "label_distribution": (
        reports.label_distribution,
        [("Alpha", "positive", 2), ("Alpha", "negative", 1), ("Beta", "neutral", 1), ("Beta", None, 1), (None, "positive", 1)],
    ),
    "upvote_matrix": (reports.upvote_matrix, [("Alpha", 1, 0, 0), ("Beta", 0, 1, 0), (None, 1, 0, 0)]),
    "positive_rate": (lambda r, g: reports.positive_rate(r), [(6, 3, 0.5)]),
    # Alpha: sums of products -21, 205800 and 0.98 around the means; all: -453.75, 25175475 and 0.9875.
    "playtime_correlation": (
        reports.playtime_correlation,
        [("Alpha", 3, -21 / sqrt(205800 * 0.98)), ("Beta", 1, None), (None, 4, -453.75 / sqrt(25175475 * 0.9875))],
    ),
    "agreement_by_band": (lambda r, g: reports.agreement_by_band(r), [("strong", 2, 2, 1.0), ("moderate", 2, 1, 0.5), ("weak", 1, 0, 0.0)]),
    "game_agreement": (reports.game_agreement, [(1, "Alpha", 3, 2, 2 / 3), (2, "Beta", 1, 0, 0.0)]),
    "genre_summary": (reports.genre_summary, [("RPG", 2, 5, 0.075)]),
    "recent_reviews": (
        lambda r, g: reports.recent_reviews(r, 2),
        [(1, 1, 3, FEB_1), (1, 2, 2, JAN_31), (2, 1, 4, FEB_1), (2, 2, 5, None), (9, 1, 6, FEB_10)],
    ),
    "top_helpful_reviews": (
        lambda r, g: reports.top_helpful_reviews(r, 2),
        [(1, 1, 2, 7, "negative"), (1, 2, 3, 7, "positive"), (2, 1, 5, 3, None), (2, 2, 4, None, "neutral"), (9, 1, 6, 1, "positive")],
    ),
    "extreme_games": (reports.extreme_games, [("highest", "Alpha", 0.1), ("lowest", "Beta", 0.0)]),
    "playtime_scatter": (
        reports.playtime_scatter,
        [(1, "Alpha", 30, 0.8), (2, "Alpha", 60, -0.6), (3, "Alpha", 600, 0.1), (4, "Beta", 6000, 0.0), (6, None, 59, 0.05)],
    ),
    "slice_games": (lambda r, g: reports.slice_games(r, g, ["Beta", "Gamma"]), [(4, 2, "Beta"), (5, 2, "Beta")]),
    "slice_no_games": (lambda r, g: reports.slice_games(r, g, []), []),
    "slice_period": (lambda r, g: reports.slice_period(r, FEB_1, FEB_10), [(3, 1, FEB_1), (4, 2, FEB_1)]),
    "sliced_monthly_sentiment": (
        lambda r, g: reports.sliced_monthly_sentiment(r, g, ["Alpha"], datetime(2024, 1, 31), FEB_1),
        [("Alpha", JAN, 1, -0.6)],
    ),
    "genre_period_kpis": (lambda r, g: reports.genre_period_kpis(r, g, FEB_1, None), [("RPG", 2, 0.05, 3300.0, 55.0, 2)]),
    "language_mix": (
        lambda r, g: reports.language_mix(r),
        [(1, "english", 2, 2 / 3), (1, "german", 1, 1 / 3), (2, "english", 1, 0.5), (2, None, 1, 0.5), (9, "english", 1, 1.0)],
    ),
    "playtime_band_sentiment": (
        lambda r, g: reports.playtime_band_sentiment(r),
        [("<1h", 2, 0.425, 1.0), ("1-10h", 1, -0.6, 0.0), ("10-100h", 1, 0.1, 0.0), ("100h+", 1, 0.0, 1.0)],
    ),
    "daily_review_volume": (
        lambda r, g: reports.daily_review_volume(r),
        [(1, JAN_1.date(), 1, 1), (1, JAN_31.date(), 1, 0), (1, FEB, 1, 1), (2, FEB, 1, 0), (9, FEB_10.date(), 1, 1)],
    ),
    "monthly_label_share": (
        reports.monthly_label_share,
        [("Alpha", JAN, "positive", 1, 0.5), ("Alpha", JAN, "negative", 1, 0.5), ("Alpha", FEB, "positive", 1, 1.0), ("Beta", FEB, "neutral", 1, 1.0)],
    ),
    "review_lag": (
        lambda r, g: reports.review_lag(r),
        [(1, JAN, 1, 2.0, 2.0), (1, FEB, 2, 2.5, 4.0), (2, FEB, 1, 1.0, 1.0), (9, FEB, 1, 0.5, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(REVIEWS, schemas.REVIEWS), spark.createDataFrame(GAMES, "appid int, game_name string, genre string")


def plain(rows):
    return [tuple(round(float(v), 9) if isinstance(v, (float, Decimal)) else v for v in row) for row in rows]


@pytest.mark.parametrize("name", IN_ORDER)
def test_rows_and_order(tables, name):
    report, expected = IN_ORDER[name]
    assert plain(report(*tables).collect()) == plain(expected)


@pytest.mark.parametrize("name", IN_ANY_ORDER)
def test_rows(tables, name):
    report, expected = IN_ANY_ORDER[name]
    assert sorted(plain(report(*tables).collect()), key=repr) == sorted(plain(expected), key=repr)
