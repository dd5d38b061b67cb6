"""What became of every landed review, and which fetches broke off before they were done."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.store import stored_keys_among
from revlens.plans.daily import BATCH_KEY, LoadPlan
from revlens.session import checked_broadcast
from revlens.sources.landing import ELEMENT_KEY, LANDING_STEPS_SQL, PAGE_KEY, Landing


def landing_audit(plan: LoadPlan, stored: DataFrame) -> DataFrame:
    """One row per review element of the chosen responses with its ``outcome``, the first that applies:
    ``page_unused`` (the cursor walk did not keep the page), ``rejected`` (malformed), ``batch_failed``,
    ``already_stored``, ``repeated`` (an earlier element brought the review) or ``inserted``.

    Pages and batches are small tables beside the elements and are joined by broadcast after a size
    check.  Only the elements' keys are shuffled, once for the stored ids and once for the first arrivals."""
    landing = plan.landing
    kept = checked_broadcast(landing.chain.select(*PAGE_KEY, F.lit(True).alias("_kept")))
    failed = checked_broadcast(plan.status.where("failed").select(*BATCH_KEY, F.lit(True).alias("_failed")))
    elements = landing.elements.select(*ELEMENT_KEY, F.when(F.col("reason").isNull(), F.col("review_id")).alias("review_id"), "reason")
    placed = elements.join(kept, PAGE_KEY, "left").join(failed, BATCH_KEY, "left")
    known = stored_keys_among(stored, elements, materialized=True).withColumn("_stored", F.lit(True))
    first = plan.first.select("review_id", *ELEMENT_KEY, F.lit(True).alias("_first"))
    joined = placed.join(known, "review_id", "left").join(first, ["review_id", *ELEMENT_KEY], "left")
    outcome = (
        F.when(F.col("_kept").isNull(), "page_unused")
        .when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("_failed"), "batch_failed")
        .when(F.col("_stored"), "already_stored")
        .when(F.col("_first").isNull(), "repeated")
        .otherwise("inserted")
    )
    return joined.select(*ELEMENT_KEY, "review_id", outcome.alias("outcome"))


def refetch_plan(landing: Landing) -> DataFrame:
    """The (run, game) fetches that broke off through failure: ``next_page`` and ``cursor`` to resume
    from, the reviews ``fetched`` so far and those still ``owed``.

    A walk broke off when the page after the kept ones was asked for and never came: all kept pages
    were full, had a cursor and together gave too few reviews.  Walks that ended with their quota, a
    short or empty page or without a cursor are complete."""
    runs = checked_broadcast(landing.runs.select("run_id", "num_reviews", "page_size"))
    full = (F.col("n_elements") >= F.col("page_size")) & F.coalesce(F.col("cursor") != "", F.lit(False))
    walked = landing.walked.join(runs, "run_id").groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("next_page"),
        F.max_by("cursor", "page_no").alias("cursor"),
        F.sum("n_valid").alias("fetched"),
        F.bool_and(full).alias("_full"),
    )
    asked = landing.chosen.select(*BATCH_KEY).distinct().join(runs, "run_id").join(walked, BATCH_KEY, "left")
    plan = asked.select(
        *BATCH_KEY,
        F.coalesce("next_page", F.lit(0)).alias("next_page"),
        F.coalesce("cursor", F.lit("*")).alias("cursor"),
        F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
        (F.col("num_reviews") - F.coalesce("fetched", F.lit(0))).cast("long").alias("owed"),
        F.coalesce("_full", F.lit(True)).alias("_full"),
    )
    came = landing.chosen.where("fetched").select(*BATCH_KEY, F.col("page_no").alias("next_page"))
    return plan.where("_full AND owed > 0").drop("_full").join(came, [*BATCH_KEY, "next_page"], "left_anti").select(
        *BATCH_KEY, "next_page", "cursor", "fetched", "owed"
    )


LANDING_AUDIT_SQL = LANDING_STEPS_SQL + """
SELECT a.run_id, a.appid, a.page_no, a.pos, CASE WHEN a.reason IS NULL THEN a.review_id END AS review_id,
    CASE WHEN c.run_id IS NULL THEN 'page_unused' WHEN a.reason IS NOT NULL THEN 'rejected' WHEN s.failed THEN 'batch_failed'
         WHEN a.review_id IN (SELECT review_id FROM reviews) THEN 'already_stored'
         WHEN row_number() OVER (PARTITION BY a.review_id, c.run_id IS NULL OR a.reason IS NOT NULL OR s.failed
                                 ORDER BY r.started_at, a.run_id, a.appid, a.page_no, a.pos) > 1 THEN 'repeated'
         ELSE 'inserted' END AS outcome
FROM parsed_all a
LEFT JOIN chain c ON a.run_id = c.run_id AND a.appid = c.appid AND a.page_no = c.page_no
LEFT JOIN status s ON a.run_id = s.run_id AND a.appid = s.appid
LEFT JOIN fetch_runs r ON a.run_id = r.run_id
"""

REFETCH_PLAN_SQL = LANDING_STEPS_SQL + """, progress AS (
  SELECT l.run_id, l.appid, r.num_reviews, r.page_size,
         (SELECT COUNT(*) FROM chain c WHERE c.run_id = l.run_id AND c.appid = l.appid) AS k,
         (SELECT coalesce(sum(n_valid), 0) FROM chain c WHERE c.run_id = l.run_id AND c.appid = l.appid) AS fetched
  FROM (SELECT DISTINCT run_id, appid FROM review_pages) l JOIN fetch_runs r ON l.run_id = r.run_id
)
SELECT p.run_id, p.appid, CAST(p.k AS INTEGER) AS next_page, CASE WHEN p.k = 0 THEN '*' ELSE last.cursor END AS cursor,
    CAST(p.fetched AS BIGINT) AS fetched, CAST(p.num_reviews - p.fetched AS BIGINT) AS owed
FROM progress p
LEFT JOIN chosen last ON last.run_id = p.run_id AND last.appid = p.appid AND last.page_no = p.k - 1
LEFT JOIN chosen next ON next.run_id = p.run_id AND next.appid = p.appid AND next.page_no = p.k
WHERE NOT coalesce(next.fetched, false) AND p.fetched < p.num_reviews
  AND (p.k = 0 OR (last.n_elements >= p.page_size AND last.cursor <> ''))
"""
