"""Loads in any order of files, and the scheduled cycle over several calls.  All reviews are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from revlens.operators.store import ReviewStore
from revlens.plans import jobs, scheduled
from revlens.schemas import GAME_UPDATES, GAMES, REVIEWS
from revlens.sources.landing import Landing
from tests.landing_rows import page, pages_df, review, runs_df
from tests.oracle import compare

T = datetime(2024, 5, 1, 8)
RUNS = [(run, 100, 100, 3) for run in (4, 2, 3, 1)]  # the order in which they start


@pytest.fixture()
def tables(spark):
    games = spark.createDataFrame([(10, "Alpha", "RPG"), (20, "Beta", None), (30, "Alpha", None)], GAMES)
    stored = spark.createDataFrame([(500, 10, "old", "english", True, 5, 1, None, 0.5, "positive", T)], REVIEWS)
    return games, stored, spark.createDataFrame([("good", 2.0), ("bad", -2.4)], "token string, valence double")


def _store(spark, tables, path):
    return ReviewStore(spark, str(path), base_games=tables[0], base_reviews=tables[1])


def _chains():
    """Per run and game one page; every run shows most reviews again with another text."""
    rng = random.Random(3)
    for run, *_ in RUNS:
        for game in (10, 20, 30):
            yield page(run, game, 0, [review(rng.randrange(1, 30), f"{rng.choice(['good', 'bad', 'so'])} in {run} {game}") for _ in range(8)])


def _land(spark, folder, name, rows):
    pages_df(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _rows(store):
    return sorted(tuple(r[c] for c in r.__fields__ if c != "ingested_at") for r in store.reviews().collect())


def test_scheduled_calls_add_up(spark, tables, tmp_path):
    # Run 3 asks for German reviews alone; one review of game 40 needs the submitted game.
    runs = runs_df(spark, RUNS).replace({"english": "german"}, subset="language").where("run_id = 3").union(runs_df(spark, RUNS).where("run_id <> 3"))
    updates = spark.createDataFrame([(40, "Delta", None, T)], GAME_UPDATES)
    chains = [*_chains(), page(3, 20, 1, []), page(1, 40, 0, [review(900, "good", language="english"), review(901, "bad", language=None)])]
    started = {run: i for i, (run, *_) in enumerate(RUNS)}
    results = []
    for name, parts in (("once", [RUNS]), ("later", [RUNS[:1], RUNS[1:]])):
        store = _store(spark, tables, tmp_path / name)
        for i, part in enumerate([*parts, []]):
            taken = [p for p in chains if p[0] in [r[0] for r in part]]
            if taken:
                _land(spark, tmp_path / f"{name}-in", f"{i}", sorted(taken, key=lambda p: started[p[0]]))
            found = scheduled.run_scheduled_refresh(store, f"{tmp_path}/{name}-in/*/*.parquet", runs, updates, tables[2], f"{tmp_path}/{name}-ckpt")
        results.append(sorted(found.collect(), key=str))
    assert results[0] == results[1]
    rows = {(r["game_name"], r["sentiment_label"]): r for r in results[0]}
    assert rows["Delta", "positive"]["reviews"] == 1 and ("Delta", "negative") not in rows
    assert sum(r["reviews"] for r in results[0]) == _store(spark, tables, tmp_path / "once").reviews().count()
    assert not any("in 3" in (r["review_text"] or "") for r in store.reviews().collect())


def test_scheduled_refresh_equals_its_statement(spark, sf01, odd):
    for folder in (sf01, odd):
        compare(jobs.scheduled_refresh(spark, folder), scheduled.SCHEDULED_REFRESH_SQL, folder)
