"""Landed pages to reviews: attempt choice, element parsing (absent keys
against JSON nulls), rejections and the cursor walk, on small built pages."""

from __future__ import annotations

import json

import pytest

from revlens.sources import landing as L
from tests.landing_rows import body, ids, page, pages_df, review, runs_df


def _landing(spark, pages, runs):
    return L.Landing(pages_df(spark, pages), runs_df(spark, runs))


def test_field_rules(spark):
    els = [
        review(1),
        {k: v for k, v in review(2).items() if k not in ("review", "language", "voted_up", "votes_up", "author", "timestamp_created")},
        review(3, text=None, language=None, voted_up=None, votes_up=None, timestamp_created=None),
        review(4, author={"playtime_at_review": None}, timestamp_created=0),
        review(5, timestamp_created=""),
        review(6, recommendationid=6),
        review(7, recommendationid="+7"),
        review(8, text="  padded\t"),
    ]
    lg = _landing(spark, [page(1, 10, 0, els)], [(1, 100, 100, 3)])
    got = {r.review_id: r for r in lg.parsed.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8]
    r1 = got[1]
    assert (r1.review_text, r1.language, r1.voted_up, r1.votes_up, r1.playtime_at_review_minutes) == (
        "fine game", "english", True, 1, 60)
    assert r1.timestamp_created.isoformat() == "2023-11-14T22:13:20"
    r2 = got[2]
    assert (r2.review_text, r2.language, r2.voted_up, r2.votes_up, r2.playtime_at_review_minutes, r2.timestamp_created) == (
        "", "", None, 0, None, None)
    r3 = got[3]
    assert (r3.review_text, r3.language, r3.voted_up, r3.votes_up, r3.timestamp_created) == (None, None, None, None, None)
    assert got[4].playtime_at_review_minutes is None and got[4].timestamp_created is None
    assert got[5].timestamp_created is None
    assert got[8].review_text == "  padded\t"
    assert lg.rejected.count() == 0


@pytest.mark.parametrize(
    "element, reason, ref",
    [
        (5, "not_object", "unknown"),
        ("text", "not_object", "unknown"),
        (None, "not_object", "unknown"),
        (review("x"), "bad_id", "x"),
        (review(""), "bad_id", ""),
        (review("12.0"), "bad_id", "12.0"),
        ({k: v for k, v in review(1).items() if k != "recommendationid"}, "bad_id", "unknown"),
        (review(None), "bad_id", "unknown"),
        (review(9, author=None), "bad_author", "9"),
        (review(9, author="someone"), "bad_author", "9"),
        (review(9, timestamp_created="yesterday"), "bad_timestamp", "9"),
        (review(9, timestamp_created=10**15), "bad_timestamp", "9"),
        (review("x", timestamp_created="yesterday"), "bad_timestamp", "x"),
    ],
)
def test_rejections(spark, element, reason, ref):
    lg = _landing(spark, [page(1, 10, 0, [review(100), element, review(101)])], [(1, 100, 100, 3)])
    rej = lg.rejected.collect()
    assert [(r.pos, r.reason, r.review_ref) for r in rej] == [(1, reason, ref)]
    # The rest of the page still loads.
    assert sorted(r.review_id for r in lg.parsed.collect()) == [100, 101]


def _kept_rows(spark, pages, num_reviews, page_size, max_attempts=3):
    lg = _landing(spark, pages, [(1, num_reviews, page_size, max_attempts)])
    return lg.kept_parsed().count()


def test_chain_stops_at_quota_but_never_cuts_a_page(spark):
    pages = [page(1, 10, k, ids(10 * k, 4)) for k in range(3)]
    assert _kept_rows(spark, pages, 8, 4) == 8
    assert _kept_rows(spark, pages, 6, 4) == 8


def test_chain_counts_valid_rows_for_the_quota(spark):
    first = ids(0, 3) + [review("x")]
    pages = [page(1, 10, 0, first), page(1, 10, 1, ids(10, 4))]
    assert _kept_rows(spark, pages, 4, 4) == 7


def test_chain_stops_after_a_short_page(spark):
    pages = [page(1, 10, 0, ids(0, 4)), page(1, 10, 1, ids(10, 2)), page(1, 10, 2, ids(20, 4))]
    assert _kept_rows(spark, pages, 12, 4) == 6


def test_chain_stops_at_an_empty_page(spark):
    pages = [page(1, 10, 0, ids(0, 4)), page(1, 10, 1, []), page(1, 10, 2, ids(20, 4))]
    assert _kept_rows(spark, pages, 12, 4) == 4


def test_chain_stops_without_a_cursor(spark):
    for cursor in (None, ""):
        pages = [page(1, 10, 0, ids(0, 4), cursor=cursor), page(1, 10, 1, ids(10, 4))]
        assert _kept_rows(spark, pages, 12, 4) == 4


def test_chain_stops_at_a_failed_page_or_a_gap(spark):
    failed = [page(1, 10, 1, attempt=a, status=500, raw="oops") for a in (1, 2, 3)]
    pages = [page(1, 10, 0, ids(0, 4))] + failed + [page(1, 10, 2, ids(20, 4))]
    assert _kept_rows(spark, pages, 12, 4) == 4
    gap = [page(1, 10, 0, ids(0, 4)), page(1, 10, 2, ids(20, 4))]
    assert _kept_rows(spark, gap, 12, 4) == 4


def test_attempt_limit(spark):
    retried = [page(1, 10, 0, attempt=a, status=429, raw="") for a in (1, 2)] + [page(1, 10, 0, ids(0, 4), attempt=3)]
    assert _kept_rows(spark, retried, 4, 4) == 4
    late = [page(1, 10, 0, attempt=a, status=None) for a in (1, 2, 3)] + [page(1, 10, 0, ids(0, 4), attempt=4)]
    assert _kept_rows(spark, late, 4, 4) == 0
    assert _kept_rows(spark, late, 4, 4, max_attempts=5) == 4


def test_bad_bodies_are_failed_attempts(spark):
    rows = [
        page(1, 10, 0, attempt=1, raw='{"reviews": [1, 2'),
        page(1, 10, 0, attempt=2, raw="[1, 2]"),
        page(1, 10, 0, attempt=3, raw=body([review(1)])),
        page(1, 20, 0, attempt=1, raw='{"cursor": "c"}'),
        page(1, 30, 0, attempt=1, raw='{"reviews": null, "cursor": 5}'),
    ]
    scan = {(r.appid, r.attempt): r for r in L.scan_pages(pages_df(spark, rows + rows[:1])).collect()}
    assert len(scan) == 5
    assert [scan[(10, a)].ok for a in (1, 2, 3)] == [False, False, True]
    assert scan[(10, 1)].n_elements is None
    assert (scan[(10, 3)].n_elements, scan[(10, 3)].cursor) == (1, "next")
    assert (scan[(20, 1)].ok, scan[(20, 1)].n_elements, scan[(20, 1)].cursor) == (True, 0, "c")
    assert (scan[(30, 1)].n_elements, scan[(30, 1)].cursor) == (0, None)
    chosen = {r.appid: r for r in L.resolve_attempts(pages_df(spark, rows), runs_df(spark, [(1, 100, 100, 3)])).collect()}
    assert (chosen[10].fetched, chosen[10].attempt) == (True, 3)
    assert json.loads(chosen[10].body)["reviews"][0]["recommendationid"] == "1"


def test_runs_without_settings_keep_nothing(spark):
    lg = _landing(spark, [page(2, 10, 0, ids(0, 4))], [(1, 100, 4, 3)])
    assert lg.chain.count() == 0
    assert lg.parsed.count() == 4


def test_explode_keeps_every_element_in_order(spark):
    rows = [page(1, 10, 0, [review(1), None, 7, review(2)])]
    chosen = L.resolve_attempts(pages_df(spark, rows), runs_df(spark, [(1, 100, 100, 3)]))
    got = [(r.pos, json.loads(r.element) if r.element != "null" else None) for r in L.explode_reviews(chosen).orderBy("pos").collect()]
    assert [p for p, _ in got] == [0, 1, 2, 3]
    assert got[1][1] is None and got[2][1] == 7 and got[3][1]["recommendationid"] == "2"
