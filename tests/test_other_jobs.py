"""Jobs without a SQL statement of their result: the seeded sample, the
exploded elements (compared as JSON values with DuckDB's reading of the same
bodies) and the dashboard refresh."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from revlens.plans import jobs
from revlens.sources import landing
from tests.oracle import duck


def test_sample_reviews_is_repeatable_and_faithful(spark, sf01, sf001):
    a = jobs.sample_reviews(spark, sf01, n=5, seed=7).collect()
    b = jobs.sample_reviews(spark, sf01, n=5, seed=7).collect()
    c = jobs.sample_reviews(spark, sf01, n=5, seed=8).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert len({r.review_id for r in a}) == 5
    assert {r.review_id for r in a} != {r.review_id for r in c}
    joined = {
        r.review_id: r
        for r in jobs.reviews_with_game(spark, sf01)
        .join(spark.read.parquet(f"{sf01}/reviews.parquet").select("review_id", "review_text"), "review_id")
        .where(F.col("review_id").isin([x.review_id for x in a]))
        .collect()
    }
    for r in a:
        src = joined[r.review_id]
        assert r.game_name == src.game_name
        assert r.sentiment_compound == src.sentiment_compound and r.sentiment_label == src.sentiment_label
        assert r.preview == (None if src.review_text is None else src.review_text[:70])
    # Asking for more rows than exist gives every joined review once.
    everything = jobs.sample_reviews(spark, sf001, n=100_000)
    assert everything.count() == everything.select("review_id").distinct().count()
    assert everything.count() == jobs.reviews_with_game(spark, sf001).count()


def test_explode_reviews_gives_every_element_as_json(spark, odd):
    got = {
        (r.run_id, r.appid, r.page_no, r.pos): json.loads(r.element)
        for r in jobs.explode_reviews(spark, odd).collect()
    }
    sql = landing.LANDING_STEPS_SQL + (
        "SELECT run_id, appid, page_no, pos, CAST(el AS VARCHAR) FROM elements"
    )
    want = {(r[0], r[1], r[2], r[3]): json.loads(r[4]) for r in duck(odd).execute(sql).fetchall()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == v, k


def test_dashboard_refresh_writes_every_dataset(spark, sf01):
    names = [r.game_name for r in jobs.slice_games(spark, sf01).select("game_name").distinct().collect()]
    refreshed = jobs.dashboard_refresh(spark, sf01, names, jobs.DEFAULT_LO, jobs.DEFAULT_HI)
    index = {r.dataset: (r.path, r.rows) for r in refreshed.collect()}
    assert set(index) == {"kpi_cards", "monthly_sentiment", "label_distribution", "playtime_scatter", "upvote_matrix"}
    for path, rows in index.values():
        assert spark.read.parquet(path).count() == rows
    sliced = jobs.sliced_monthly_sentiment(spark, sf01, names=names)
    assert index["monthly_sentiment"][1] == sliced.count()
