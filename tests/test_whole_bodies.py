"""What counts as a good response, and times that no machine's zone moves.  All bodies are made up."""

from __future__ import annotations

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revlens.functions.times import wall_clock
from revlens.operators.store import constraint_violations
from revlens.plans import jobs
from revlens.schemas import GAME_UPDATES
from revlens.sources.landing import Landing, parse_reviews, resolve_attempts, scan_pages
from tests.landing_rows import page, pages_df, review, runs_df


@pytest.mark.parametrize(
    ("body", "ok"),
    [
        ('{"reviews":[1]}', True),
        (' {"reviews":[]} \n', True),
        ('{"reviews":[1]}<html>oops', False),
        ('{"reviews":[1]}{"reviews":[2]}', False),
        ('{"reviews":[1]},{"reviews":[2]}', False),
        ('{"reviews":[1]},7] rubbish', False),
        ('{"reviews":[1]}] rubbish', False),
        ('{"reviews":[1]},0', False),
        ('{"a":1,"a":2,"reviews":[1]}', True),
        ('{"reviews":[1', False),
        ("", False),
        ("[1]", False),
    ],
)
def test_only_a_whole_object_is_good(spark, body, ok):
    assert scan_pages(pages_df(spark, [page(1, 10, 0, raw=body)])).first()["ok"] is ok


def test_an_id_with_a_line_end_is_rejected(spark):
    chosen = resolve_attempts(pages_df(spark, [page(1, 10, 0, [review("9\n"), review("+8")])]), runs_df(spark, [(1, 100, 20, 3)]))
    assert [r["review_id"] for r in parse_reviews(chosen).collect()] == [8]


def test_counts_beyond_64_bits_break_the_limits(spark):
    elements = [
        review(1, votes_up=10**20),
        review(2, votes_up=-(10**20)),
        review(3, author={"playtime_at_review": 10**20}),
        review(4, votes_up=None, author={}),
        review(5),
    ]
    parsed = Landing(pages_df(spark, [page(1, 10, 0, elements)]), runs_df(spark, [(1, 100, 20, 3)])).parsed
    found = constraint_violations(parsed, spark.createDataFrame([], GAME_UPDATES))
    assert {r.ref: r.reasons for r in found.collect()} == {1: ["votes_out_of_range"], 2: ["votes_out_of_range"], 3: ["playtime_out_of_range"]}


def test_wall_clock_ignores_the_machine_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(wall_clock(datetime(2024, 3, 1, 12, 0, 0, 5)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2024-03-01 12:00:00.000005"


def test_dashboard_without_selection_covers_the_store(spark, sf01):
    index = {r.dataset: r.path for r in jobs.dashboard_refresh(spark, sf01).collect()}
    assert spark.read.parquet(index["kpi_cards"]).collect() == jobs.kpi_cards(spark, sf01).collect()


def test_daily_load_into_a_kept_store_adds_nothing_twice(spark, sf01, tmp_path):
    first = jobs.daily_load(spark, sf01, store_dir=str(tmp_path)).select(F.count("*"), F.max("ingested_at")).first()
    assert jobs.daily_load(spark, sf01, store_dir=str(tmp_path)).select(F.count("*"), F.max("ingested_at")).first() == first
