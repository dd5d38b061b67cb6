"""Scoring: the rule examples on a small invented lexicon, the label
thresholds, blank handling, and agreement with an independent SQL statement
of the rules (window functions instead of shifted arrays) on whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.functions.labels import sentiment_label
from revlens.operators import sentiment
from revlens.plans import jobs
from tests.oracle import compare

# An invented lexicon for these tests; the values are not from any real one.
LEXICON = [
    ("good", 2.0), ("great", 3.0), ("amazing", 2.8), ("fun", 2.2), ("love", 3.2), ("haha", 1.5),
    (":)", 2.0), ("👍", 1.8), ("bad", -2.4), ("terrible", -2.6), ("garbage", -2.2), ("boring", -1.4),
    (":(", -2.0),
]

CASES = [
    ("good", 0.4588),
    ("the map", 0.0),
    (":)", 0.4588),
    ("👍", 0.4215),
    ("GOOD game", 0.5766),
    ("GOOD", 0.4588),
    ("very good", 0.5095),
    ("slightly good", 0.4033),
    ("not good", -0.357),
    ("isn't very good", -0.4013),
    ("not a very long good", 0.507),
    ("good but terrible", -0.5994),
    ("good!!", 0.555),
    ("good!!!!!!", 0.6331),
    ("Amazing game!", 0.6239),
    ("Total garbage.", -0.4939),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


def _score(spark, lexicon, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "review_id bigint, review_text string")
    out = {r.review_id: (r.sentiment_compound, r.sentiment_label) for r in sentiment.score_reviews(df, lexicon).collect()}
    return [out[i] for i in range(len(texts))]


def test_rule_examples(spark, lexicon):
    got = _score(spark, lexicon, [t for t, _ in CASES])
    for (text, want), (compound, label) in zip(CASES, got):
        assert compound == pytest.approx(want, abs=1e-9), text
        assert label == ("positive" if want >= 0.05 else "negative" if want <= -0.05 else "neutral")


def test_blank_texts_keep_their_row_unscored(spark, lexicon):
    texts = [None, "", "   ", "\t ", "\n　 ", "good"]
    got = _score(spark, lexicon, texts)
    assert got[:5] == [(None, None)] * 5
    assert got[5][1] == "positive"


def test_scores_stay_in_range(spark, lexicon):
    texts = ["good " * 500 + "!!!!", "terrible " * 700, "very very very good", "not not not bad"]
    for compound, _ in _score(spark, lexicon, texts):
        assert -1.0 <= compound <= 1.0


def test_labels_on_both_boundaries(spark):
    df = spark.createDataFrame([(0.72,), (0.05,), (0.02,), (-0.05,), (-0.91,), (None,)], "c double")
    got = [r[0] for r in df.select(sentiment_label(F.col("c"))).collect()]
    assert got == ["positive", "positive", "neutral", "negative", "negative", None]


def test_result_does_not_depend_on_partitioning(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    lex = spark.read.parquet(f"{sf01}/lexicon.parquet")
    a = sentiment.score_reviews(reviews.repartition(3), lex).collect()
    b = sentiment.score_reviews(reviews.repartition(17, "appid"), lex).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


SQL_CASES = {
    "score_reviews": (jobs.score_reviews, sentiment.SCORE_REVIEWS_SQL),
    "tokenize": (jobs.tokenize, sentiment.TOKENIZE_SQL),
    "lexicon_hits": (jobs.lexicon_hits, sentiment.LEXICON_HITS_SQL),
    "score_drift": (jobs.score_drift, sentiment.SCORE_DRIFT_SQL),
    "blank_text": (jobs.blank_text, sentiment.BLANK_TEXT_SQL),
    "scoring_counts": (jobs.scoring_counts, sentiment.SCORING_COUNTS_SQL),
    "sentiment_label": (jobs.sentiment_label, sentiment.SENTIMENT_LABEL_SQL),
    "review_length_sentiment": (jobs.review_length_sentiment, sentiment.REVIEW_LENGTH_SENTIMENT_SQL),
    "lexicon_coverage": (jobs.lexicon_coverage, sentiment.LEXICON_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_scoring_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = SQL_CASES[name]
    compare(job(spark, data_dir), sql, data_dir)
