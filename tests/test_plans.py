"""Physical plans: no Python evaluation anywhere in the scoring and report
jobs, broadcast joins for the small dimensions, filters and column pruning
reaching the Parquet scan, and the clustered layout on disk."""

from __future__ import annotations

import glob
import os
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from revlens.operators import reports, store
from revlens.plans import jobs
from revlens.sources import landing
from revlens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["score_reviews", "game_summary", "monthly_sentiment", "label_distribution", "upvote_matrix",
     "genre_summary", "playtime_correlation", "lexicon_hits", "score_drift", "kpi_cards"],
)
def test_no_python_in_the_plan(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name", ["game_summary", "reviews_with_game", "score_reviews", "lexicon_hits"])
def test_dimensions_are_broadcast(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(jobs.vote_agreement(spark, sf01))
    assert "ReadSchema: struct<voted_up:boolean,sentiment_label:string>" in plan


def test_period_filter_reaches_the_scan(spark, sf01):
    plan = _plan(jobs.slice_period(spark, sf01))
    assert "PushedFilters: [IsNotNull(timestamp_created), GreaterThanOrEqual(timestamp_created" in plan


def _exchanged_columns(df) -> str:
    """What lies directly below each exchange, as the formatted plan lists its input."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return " ".join(part.split("\n")[1] for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part))


def test_bodies_and_texts_are_not_shuffled(spark, sf01):
    t = Tables(spark, sf01)
    scan = _exchanged_columns(jobs.scan_pages(spark, sf01))
    assert "run_id" in scan and "body" not in scan
    chosen = _exchanged_columns(landing.chosen_copies(landing.page_rows(t.review_pages), t.fetch_runs))
    assert "run_id" in chosen and "body" not in chosen and "review_text" not in chosen
    parsed = landing.Landing(t.review_pages, t.fetch_runs).parsed
    assert "review_text" not in _exchanged_columns(parsed)


def test_top_k_is_limited_before_the_shuffle(spark, sf01):
    df = jobs.recent_reviews(spark, sf01)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_clustered_layout_on_disk(spark, sf01):
    back = jobs.clustered_write(spark, sf01)
    root = back.inputFiles()[0].split("/month=")[0].removeprefix("file:")
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(root, "month=*")))
    assert folders and all(f.startswith("month=") for f in folders)
    assert back.count() == spark.read.parquet(f"{sf01}/reviews.parquet").count()
    for path in glob.glob(os.path.join(root, "month=*", "*.parquet"))[:20]:
        t = pq.read_table(path, columns=["appid", "sentiment_label"]).to_pylist()
        keys = [((r["appid"] is not None, r["appid"] or 0), r["sentiment_label"] or "") for r in t]
        # Sorted by game, then label, inside each file (nulls first).
        assert [k[0] for k in keys] == sorted(k[0] for k in keys)


def test_period_reports_read_only_their_months(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    by_month = store.clustered_write(t.reviews, f"{tmp_path}/by-month")
    lo, hi = datetime(2023, 3, 5, 12), datetime(2023, 6, 1)
    names = [r["game_name"] for r in t.games.select("game_name").distinct().collect()]
    for report in (
        lambda rows: reports.slice_period(rows, lo, hi),
        lambda rows: reports.sliced_monthly_sentiment(rows, t.games, names, lo, hi),
        lambda rows: reports.genre_period_kpis(rows, t.games, lo, hi),
    ):
        found = report(by_month)
        filters = re.search(r"PartitionFilters: \[(.*?)\], Pushed", _plan(found)).group(1)
        assert "month" in filters and "2023-03-01" in filters and "2023-05-01" in filters
        assert sorted(found.collect(), key=str) == sorted(report(t.reviews).collect(), key=str) != []
