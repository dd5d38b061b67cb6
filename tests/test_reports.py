"""Every report with a SQL statement of its result gives the same rows as
that statement run by DuckDB over the same files, on the regular tables and
on the small table set full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from revlens.operators import monitoring, reports, store
from revlens.plans import jobs
from tests.oracle import compare, duck

CASES = {
    "list_games": (jobs.list_games, reports.LIST_GAMES_SQL),
    "game_summary": (jobs.game_summary, reports.GAME_SUMMARY_SQL),
    "vote_agreement": (jobs.vote_agreement, reports.VOTE_AGREEMENT_SQL),
    "kpi_cards": (jobs.kpi_cards, reports.KPI_CARDS_SQL),
    "monthly_sentiment": (jobs.monthly_sentiment, reports.MONTHLY_SENTIMENT_SQL),
    "label_distribution": (jobs.label_distribution, reports.LABEL_DISTRIBUTION_SQL),
    "upvote_matrix": (jobs.upvote_matrix, reports.UPVOTE_MATRIX_SQL),
    "positive_rate": (jobs.positive_rate, reports.POSITIVE_RATE_SQL),
    "playtime_correlation": (jobs.playtime_correlation, reports.PLAYTIME_CORRELATION_SQL),
    "agreement_by_band": (jobs.agreement_by_band, reports.AGREEMENT_BY_BAND_SQL),
    "game_agreement": (jobs.game_agreement, reports.GAME_AGREEMENT_SQL),
    "genre_summary": (jobs.genre_summary, reports.GENRE_SUMMARY_SQL),
    "recent_reviews": (jobs.recent_reviews, reports.RECENT_REVIEWS_SQL),
    "top_helpful_reviews": (jobs.top_helpful_reviews, reports.TOP_HELPFUL_REVIEWS_SQL),
    "playtime_scatter": (jobs.playtime_scatter, reports.PLAYTIME_SCATTER_SQL),
    "language_mix": (jobs.language_mix, reports.LANGUAGE_MIX_SQL),
    "playtime_band_sentiment": (jobs.playtime_band_sentiment, reports.PLAYTIME_BAND_SENTIMENT_SQL),
    "daily_review_volume": (jobs.daily_review_volume, reports.DAILY_REVIEW_VOLUME_SQL),
    "monthly_label_share": (jobs.monthly_label_share, reports.MONTHLY_LABEL_SHARE_SQL),
    "review_lag": (jobs.review_lag, reports.REVIEW_LAG_SQL),
    "reviews_with_game": (jobs.reviews_with_game, reports.REVIEWS_WITH_GAME_SQL),
    "extreme_games": (jobs.extreme_games, reports.EXTREME_GAMES_SQL),
    "slice_period": (jobs.slice_period, reports.SLICE_PERIOD_SQL),
    "slice_games": (jobs.slice_games, reports.SLICE_GAMES_SQL),
    "sliced_monthly_sentiment": (jobs.sliced_monthly_sentiment, reports.SLICED_MONTHLY_SENTIMENT_SQL),
    "genre_period_kpis": (jobs.genre_period_kpis, reports.GENRE_PERIOD_KPIS_SQL),
    "insert_games": (jobs.insert_games, store.INSERT_GAMES_SQL),
    "game_catalog_changes": (jobs.game_catalog_changes, store.GAME_CATALOG_CHANGES_SQL),
    "clustered_write": (jobs.clustered_write, store.CLUSTERED_WRITE_SQL),
    "init_tables": (jobs.init_tables, store.INIT_TABLES_SQL),
    "late_pages": (jobs.late_pages, monitoring.LATE_PAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    # Correlations are sums of large products; allow for summation order.
    rel = 1e-6 if name == "playtime_correlation" else 1e-9
    compare(job(spark, data_dir), sql, data_dir, rel)


def test_game_summary_order(spark, sf01):
    rows = jobs.game_summary(spark, sf01).collect()
    means = [r.avg_sentiment for r in rows]
    nulls = [m for m in means if m is None]
    assert means[: len(nulls)] == nulls
    rest = [(-(r.avg_sentiment), r.game_name) for r in rows[len(nulls):]]
    assert rest == sorted(rest)
    sql_order = duck(sf01).execute(reports.GAME_SUMMARY_SQL).fetchall()
    assert [r.game_name for r in rows] == [r[0] for r in sql_order]


def test_vote_agreement_order(spark, sf01):
    rows = jobs.vote_agreement(spark, sf01).collect()
    rank = {None: 0, True: 1, False: 2}
    keys = [(rank[r.voted_up], -r["count"], r.sentiment_label or "") for r in rows]
    assert keys == sorted(keys)


def test_list_games_order(spark, sf01):
    ids = [r.appid for r in jobs.list_games(spark, sf01).collect()]
    assert ids == sorted(ids)
