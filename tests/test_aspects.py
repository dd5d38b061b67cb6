"""Sentences that mention an aspect: counted and scored on made-up reviews, and against the SQL statement."""

from __future__ import annotations

from datetime import datetime

from revlens.operators.aspects import ASPECT_SENTIMENT_SQL, aspect_sentiment
from revlens.plans import jobs
from revlens.schemas import REVIEWS
from tests.oracle import compare


def test_aspects_by_hand(spark):
    at = datetime(2024, 1, 1)
    texts = [
        (10, "Good STORY... bad music! Nothing else. The story.Good"),  # no cut without white space
        (10, "good story\nbad story"),
        (10, "Bad price, good server and servers?!　good, but no aspect"),
        (None, "graphics."),
        (20, "The storyline is good."),  # another word
        (20, None),
        (20, " "),
    ]
    rows = [(i, game, text, "english", True, 1, 1, at, 0.0, "neutral", at) for i, (game, text) in enumerate(texts)]
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    found = aspect_sentiment(spark.createDataFrame(rows, REVIEWS), lexicon).collect()
    assert {(r["appid"], r["aspect"]): (r["sentences"], r["reviews"], r["positive"], r["negative"]) for r in found} == {
        (10, "story"): (3, 2, 2, 1),
        (10, "music"): (1, 1, 0, 1),
        (10, "price"): (1, 1, 0, 0),
        (10, "servers"): (1, 1, 0, 0),
        (None, "graphics"): (1, 1, 0, 0),
    }


def test_aspects_equal_the_statement(spark, sf01, odd):
    for folder in (sf01, odd):
        compare(jobs.aspect_sentiment(spark, folder), ASPECT_SENTIMENT_SQL, folder)
