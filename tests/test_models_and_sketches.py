"""Queries whose result is approximate or learned: sketches are checked
against exact ranks and counts, the vote model against held-out accuracy,
and the learned word valences against a brute-force count."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from revlens.functions.text import is_blank
from revlens.operators import learn
from revlens.plans import jobs
from tests.oracle import duck


def _sorted_values(data_dir, column):
    con = duck(data_dir)
    rows = con.execute(
        f"SELECT appid, list_sort(list({column})) FROM reviews "
        f"WHERE appid IS NOT NULL AND {column} IS NOT NULL GROUP BY appid"
    ).fetchall()
    return {a: v for a, v in rows}


def _rank_ok(values, q, got):
    n = len(values)
    exact = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, f"{got} is not a value of the group"
    return min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_playtime_percentiles_are_close_ranks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = _sorted_values(data_dir, "playtime_at_review_minutes")
    rows = jobs.approx_playtime_percentiles(spark, data_dir).collect()
    assert {r.appid for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.appid])
        assert _rank_ok(values[r.appid], 0.5, r.p50)
        assert _rank_ok(values[r.appid], 0.9, r.p90)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_score_quartiles_are_close_ranks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = _sorted_values(data_dir, "sentiment_compound")
    for r in jobs.approx_score_quartiles(spark, data_dir).collect():
        v = values[r.appid]
        assert r.n == len(v) and r.q1 <= r.q2 <= r.q3
        for q, got in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert _rank_ok(v, q, got)


def test_distinct_landed_is_close(spark, sf01):
    parsed = jobs.parse_reviews(spark, sf01)
    exact = {
        (r.run_id, r.appid): (r["rows"], r["d"])
        for r in parsed.groupBy("run_id", "appid").agg({"*": "count", "review_id": "approx_count_distinct"})
        .withColumnRenamed("count(1)", "rows").withColumnRenamed("approx_count_distinct(review_id)", "d").collect()
    }
    truth = {
        (r.run_id, r.appid): r.n
        for r in parsed.select("run_id", "appid", "review_id").distinct().groupBy("run_id", "appid").count()
        .withColumnRenamed("count", "n").collect()
    }
    for r in jobs.approx_distinct_landed(spark, sf01).collect():
        key = (r.run_id, r.appid)
        assert r.rows == exact[key][0]
        assert r.distinct_ids <= r.rows
        assert abs(r.distinct_ids - truth[key]) <= 0.05 * truth[key] + 1


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = 0.0
    for a in pos:
        for b in neg:
            wins += 1.0 if a > b else 0.5 if a == b else 0.0
    return wins / (len(pos) * len(neg))


def test_vote_classifier_beats_the_majority_on_held_out_reviews(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    scored = {r.review_id: r.p_up for r in jobs.vote_classifier(spark, sf01).collect()}
    rows = reviews.where(~is_blank(reviews.review_text)).select("review_id", "voted_up").collect()
    assert set(scored) == {r.review_id for r in rows}
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    held = [(scored[r.review_id], r.voted_up) for r in rows
            if r.voted_up is not None and r.review_id % learn.HOLDOUT_MOD == 0]
    assert _auc(held) >= 0.6
    accuracy = sum((p >= 0.5) == y for p, y in held) / len(held)
    majority = max(sum(y for _, y in held), sum(not y for _, y in held)) / len(held)
    assert accuracy >= majority
    again = {r.review_id: r.p_up for r in jobs.vote_classifier(spark, sf01).collect()}
    assert again == scored


def test_lexicon_from_votes_matches_a_brute_force_count(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    toks = jobs.tokenize(spark, sf01).select("review_id", "lower").distinct().collect()
    votes = {r.review_id: r.voted_up for r in reviews.where("voted_up IS NOT NULL").select("review_id", "voted_up").collect()}
    words = defaultdict(set)
    for r in toks:
        if r.review_id in votes:
            words[r.lower].add(r.review_id)
    scored_ids = {r.review_id for r in toks} & set(votes)
    up_total = sum(votes[i] for i in scored_ids)
    down_total = len(scored_ids) - up_total
    want = {}
    for w, ids in words.items():
        if len(ids) >= 20:
            c = Counter(votes[i] for i in ids)
            up, down = c[True], c[False]
            lo = math.log((up + 1) / (up_total + 1)) - math.log((down + 1) / (down_total + 1))
            want[w] = (up, down, lo)
    got = {r.token: (r.up, r.down, r.log_odds) for r in jobs.lexicon_from_votes(spark, sf01).collect()}
    assert set(got) == set(want)
    for w, (up, down, lo) in want.items():
        assert got[w][:2] == (up, down)
        assert got[w][2] == pytest.approx(lo, rel=1e-9, abs=1e-12)
