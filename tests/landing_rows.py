"""Builders of small landed pages for the ingest and load tests.  All
review content here is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from revlens.schemas import FETCH_RUNS, REVIEW_PAGES

T0 = datetime(2024, 3, 1, 12, 0, 0)


def review(rid, text="fine game", **extra):
    el = {
        "recommendationid": None if rid is None else str(rid),
        "review": text,
        "language": "english",
        "voted_up": True,
        "votes_up": 1,
        "timestamp_created": 1700000000,
        "author": {"playtime_at_review": 60},
    }
    el.update(extra)
    return el


def body(elements, cursor="next"):
    doc = {"success": 1, "reviews": elements}
    if cursor is not None:
        doc["cursor"] = cursor
    return json.dumps(doc)


def page(run_id, appid, page_no, elements=None, attempt=1, status=200, cursor="next", raw=None):
    text = raw if raw is not None else (None if status is None else body(elements or [], cursor))
    return (run_id, appid, page_no, attempt, status, text, T0)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, REVIEW_PAGES)


def runs_df(spark, rows):
    """``rows`` of (run_id, num_reviews, page_size, max_attempts)."""
    full = [(r, T0.replace(hour=h % 24), n, ps, "english", m) for h, (r, n, ps, m) in enumerate(rows)]
    return spark.createDataFrame(full, FETCH_RUNS)


def ids(first, count):
    return [review(first + i) for i in range(count)]
