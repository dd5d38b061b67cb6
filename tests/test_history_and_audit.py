"""Versions of reviews, review bombing, reviewer activity, the audit of landed reviews and broken
fetches: rows worked out by hand from made-up reviews, and the SQL statements on the data folders."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from revlens.operators import audit, history
from revlens.plans import jobs
from revlens.schemas import REVIEWS
from revlens.sources.landing import Landing
from tests.landing_rows import ids, page, pages_df, review, runs_df
from tests.oracle import compare

STATEMENTS = {
    "landing_audit": audit.LANDING_AUDIT_SQL,
    "refetch_plan": audit.REFETCH_PLAN_SQL,
    "review_history": history.REVIEW_HISTORY_SQL,
    "reviewer_activity": history.REVIEWER_ACTIVITY_SQL,
    "review_bombing": history.REVIEW_BOMBING_SQL,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_jobs_equal_their_statements(spark, sf01, odd, name):
    for folder in (sf01, odd):
        compare(getattr(jobs, name)(spark, folder), STATEMENTS[name], folder)


def _landing(spark, pages, runs):
    return Landing(pages_df(spark, pages), runs_df(spark, runs))


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("good", 2.0), ("bad", -2.4)], "token string, valence double")


def test_a_text_that_returns_is_a_new_version(spark, lexicon):
    runs = [(run, 100, 100, 3) for run in (5, 1, 4, 2, 3)]
    texts = {5: "good", 1: "bad", 4: "bad", 2: "good", 3: "good"}
    pages = [page(run, 10, 0, [review(7, text, voted_up=None if run == 3 else True), review(7, "shown again")]) for run, text in texts.items()]
    found = history.review_history(_landing(spark, pages, runs).kept_with_authors(), lexicon).orderBy("version").collect()
    assert [(r["version"], r["run_id"], r["review_text"], r["voted_up"]) for r in found] == [
        (1, 5, "good", True), (2, 1, "bad", True), (3, 2, "good", True), (4, 3, "good", None),
    ]
    assert [r["valid_to"] for r in found] == [*(r["valid_from"] for r in found[1:]), None]
    assert found[0]["sentiment_compound"] == found[2]["sentiment_compound"] > 0 > found[1]["sentiment_compound"]


def test_bombed_days(spark):
    start, rows = datetime(2024, 1, 1, 23, 59), []

    def vote(appid, day, times, up=False):
        for _ in range(times):
            at = None if day is None else start + timedelta(days=day)
            rows.append((len(rows), appid, "x", "english", up, 1, 1, at, 0.0, "neutral", start))

    for day in range(0, 28, 2):  # two a day on every other day: baseline 1, spread 1, limit 4
        vote(10, day, 2)
        vote(20, day, 2)
    vote(10, 28, 4)
    vote(20, 28, 5)
    vote(30, 5, 3)  # a first day has nothing before it
    vote(40, 5, 2)
    vote(50, 0, 9)
    vote(50, 29, 3)  # the first day is 29 days back and no longer counts
    vote(10, 28, 50, up=True)
    vote(10, 28, 50, up=None)
    vote(None, 28, 50)
    vote(10, None, 50)
    found = {(r["appid"], (r["day"] - date(2024, 1, 1)).days): r for r in history.review_bombing(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert (found[10, 28]["down"], found[10, 28]["baseline"], found[10, 28]["spread"], found[10, 28]["bombed"]) == (4, 1.0, 1.0, False)
    assert found[20, 28]["bombed"] and found[30, 5]["bombed"] and not found[40, 5]["bombed"]
    assert (found[50, 29]["baseline"], found[50, 29]["bombed"]) == (0.0, True)
    assert len(found) == 2 * 15 + 4


def test_reviewers_by_experience(spark, lexicon):
    def by(reviewer, games, minutes):
        return {"reviewer_id": reviewer, "num_games_owned": games, "playtime_forever": minutes}

    elements = [
        review(1, "good", author=by("a", 9, 59)), review(2, "bad", author=by("a", 0, 0)), review(3, " ", author=by(12, 9, 1)),
        review(4, "good", author=by("b", 10, 60)), review(5, author=by("b", 100, 600)), review(6, author=by("c", 500, 6000)),
        review(7, author={}), review(8, author=by(None, "9", 1.5)), review(1, "repeat", author=by("z", 9, 59)),
    ]
    landed = [page(1, 10, 0, elements)] * 2
    found = history.reviewer_activity(_landing(spark, landed, [(1, 100, 100, 3)]).kept_with_authors(), lexicon).collect()
    rows = {(r["games_band"], r["playtime_band"]): (r["reviews"], r["reviewers"]) for r in found}
    assert rows == {("<10", "<1h"): (3, 2), ("10-99", "1-10h"): (1, 1), ("100-499", "10-100h"): (1, 1), ("500+", "100h+"): (1, 1), (None, None): (2, 0)}


def test_inserted_reviews_are_those_the_load_reports(spark, sf01):
    outcomes = Counter((r["run_id"], r["appid"]) for r in jobs.landing_audit(spark, sf01).where("outcome = 'inserted'").collect())
    assert outcomes == {(r["run_id"], r["appid"]): r["inserted"] for r in jobs.insert_reviews(spark, sf01).collect() if r["inserted"]}


def test_only_broken_fetches_are_planned_again(spark):
    runs = [(1, 6, 3, 2)]  # six reviews in pages of three, two attempts a page
    pages = [
        page(1, 10, 0, ids(1, 3), cursor="a"), page(1, 10, 1, ids(4, 3), cursor="b"),  # has its quota
        page(1, 20, 0, ids(1, 2), cursor="a"),  # a short page
        page(1, 30, 0, ids(1, 3), cursor="a"), page(1, 30, 1, [], cursor="b"),  # an empty page
        page(1, 40, 0, ids(1, 3), cursor=None), page(1, 41, 0, ids(1, 3), cursor=""),  # no cursor
        page(1, 50, 0, ids(1, 3), cursor="a"), page(1, 50, 2, ids(7, 3), cursor="c"),  # page 1 is missing
        page(1, 60, 0, [*ids(1, 2), "no object"], cursor="a"), page(1, 60, 1, status=500), page(1, 60, 1, ids(4, 3), attempt=3),
        page(1, 70, 0, status=None), page(2, 70, 0, status=None),  # nothing came; run 2 is unknown
    ]
    found = audit.refetch_plan(_landing(spark, pages, runs)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 50, 1, "a", 3, 3), (1, 60, 1, "a", 2, 4), (1, 70, 0, "*", 0, 6)]
