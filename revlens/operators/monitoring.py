"""Health of the landing: failed requests, late pages, repeated landings,
edited reviews.  All of them are aggregates over the landed tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import checked_broadcast
from revlens.sources.landing import ATTEMPT_KEY, LANDING_STEPS_SQL, scan_pages


def failed_requests(pages: DataFrame) -> DataFrame:
    """Failed attempts per run by kind (``transport``, ``http_<status>``,
    ``bad_body``): attempts and distinct pages."""
    failed = scan_pages(pages).where(~F.col("ok"))
    kind = (
        F.when(F.col("status").isNull(), "transport")
        .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .otherwise("bad_body")
    )
    return failed.groupBy("run_id", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("appid", "page_no").alias("pages"),
    )


def late_pages(pages: DataFrame, runs: DataFrame, max_delay: timedelta = timedelta(days=1)) -> DataFrame:
    """Distinct landed attempts fetched more than ``max_delay`` after their
    run started, with the delay in whole seconds."""
    limit_us = int(max_delay.total_seconds() * 1_000_000)
    rows = pages.select(*ATTEMPT_KEY, "fetched_at").distinct().join(
        checked_broadcast(runs.select("run_id", "started_at")), "run_id", "inner"
    )
    delay_us = F.expr("timestampdiff(MICROSECOND, started_at, fetched_at)")
    return rows.where(delay_us > limit_us).select(
        *ATTEMPT_KEY, F.expr("timestampdiff(SECOND, started_at, fetched_at)").cast("bigint").alias("delay_seconds")
    )


def duplicate_landings(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Reviews landed more than once: copies, distinct runs and the first run
    by (run start, run id); runs without settings sort last."""
    rows = parsed.select("review_id", "run_id").join(
        checked_broadcast(runs.select("run_id", "started_at")), "run_id", "left"
    )
    agg = rows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("run_id").alias("runs"),
        F.min(F.struct(F.col("started_at").isNull().alias("_unknown"), "started_at", "run_id")).alias("_f"),
    )
    return agg.where(F.col("copies") > 1).select("review_id", "copies", "runs", F.col("_f.run_id").alias("first_run"))


def edited_reviews(kept: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed reviews already stored whose text differs from the stored text:
    ``review_id, landed_text, stored_text, times``.

    Only the stored rows whose ids were landed take part in the join: the
    distinct landed ids (from the materialised landing, so counting them is
    cheap) are broadcast after a size check and the store is only scanned;
    above the limit the semi-join shuffles instead."""
    ids = kept.select("review_id").distinct()
    stored_hit = stored.select("review_id", F.col("review_text").alias("stored_text")).join(
        checked_broadcast(ids), "review_id", "left_semi"
    )
    rows = kept.select("review_id", F.col("review_text").alias("landed_text")).join(stored_hit, "review_id", "inner")
    changed = rows.where(~F.col("landed_text").eqNullSafe(F.col("stored_text")))
    return changed.groupBy("review_id", "landed_text", "stored_text").agg(F.count(F.lit(1)).alias("times"))


LATE_PAGES_SQL = """
SELECT DISTINCT p.run_id, p.appid, p.page_no, p.attempt,
       CAST((epoch_us(p.fetched_at) - epoch_us(r.started_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM review_pages p JOIN fetch_runs r ON p.run_id = r.run_id
WHERE p.fetched_at - r.started_at > INTERVAL 1 DAY
"""


FAILED_REQUESTS_SQL = LANDING_STEPS_SQL + """
SELECT run_id, CASE WHEN status IS NULL THEN 'transport' WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR) ELSE 'bad_body' END AS kind,
        COUNT(*) AS attempts, COUNT(DISTINCT (appid, page_no)) AS pages FROM scan WHERE NOT ok GROUP BY 1, 2
"""
DUPLICATE_LANDINGS_SQL = LANDING_STEPS_SQL + """
SELECT review_id, COUNT(*) AS copies, COUNT(DISTINCT p.run_id) AS runs,
    arg_min(p.run_id, (r.started_at IS NULL, r.started_at, p.run_id)) AS first_run
    FROM parsed p LEFT JOIN fetch_runs r ON p.run_id = r.run_id GROUP BY review_id HAVING COUNT(*) > 1
"""
EDITED_REVIEWS_SQL = LANDING_STEPS_SQL + """
SELECT k.review_id, k.review_text AS landed_text, s.review_text AS stored_text, COUNT(*) AS times
    FROM kept k JOIN reviews s ON k.review_id = s.review_id
    WHERE k.review_text IS DISTINCT FROM s.review_text GROUP BY 1, 2, 3
"""
