"""The insert-only store: repeated loads, first arrival wins, failed
batches, new games, table creation, and the streaming load that must end
with the same store as the batch load."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revlens.operators.store import ReviewStore, insert_games, new_games
from revlens.schemas import GAME_UPDATES, GAMES, REVIEWS
from revlens.sources.landing import Landing
from tests.landing_rows import ids

LEXICON = [("good", 2.0), ("bad", -2.4)]
LOAD_TIME = datetime(2024, 5, 1, 8, 0, 0)


@pytest.fixture()
def env(spark):
    root = tempfile.mkdtemp(prefix="store-")
    games = spark.createDataFrame([(10, "Alpha", "RPG"), (20, "Beta", None)], GAMES)
    stored = spark.createDataFrame(
        [(500, 10, "old text", "english", True, 5, 1, None, 0.0, "neutral", LOAD_TIME)], REVIEWS
    )
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double")
    return root, games, stored, lexicon


def _store(spark, env):
    root, games, stored, _ = env
    return ReviewStore(spark, root, base_games=games, base_reviews=stored)


def _counts(res):
    return {(r.run_id, r.appid): (r.fetched, r.inserted, r.skipped, r.failed) for r in res.counts.collect()}


def test_new_games(spark):
    stored = spark.createDataFrame([(10, "Alpha", "RPG")], GAMES)
    t = datetime(2024, 1, 1)
    updates = spark.createDataFrame(
        [
            (10, "Alpha Renamed", "RPG", t),
            (30, "Gamma", "puzzle", t.replace(day=3)),
            (30, "Gamma Early", None, t.replace(day=2)),
            (40, None, "x", t),
            (None, "Nameless", None, t),
            (50, "y" * 101, None, t),
            (60, "Delta", "z" * 51, t),
            (70, " Padded ", "rpg", t),
            (70, " Padded ", "rpg", t),
        ],
        GAME_UPDATES,
    )
    got = {r.appid: (r.game_name, r.genre) for r in insert_games(updates, stored).collect()}
    assert got == {10: ("Alpha", "RPG"), 30: ("Gamma Early", None), 70: (" Padded ", "rpg")}
    assert new_games(updates.limit(0), stored).count() == 0


def test_init_tables_keeps_data(spark, env):
    st = _store(spark, env)
    st.init_tables()
    st.append("reviews", env[2].withColumn("review_id", F.lit(900).cast("bigint")), "manual")
    st.init_tables()
    assert st.own_reviews().count() == 1
    assert st.reviews().count() == 2
