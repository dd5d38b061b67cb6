"""Landed requests and reviews per hour of landing time, as a stream.

Exact copies of a landed row are dropped with streaming deduplication on
the attempt key; no watermark is set, because late rows must be counted in
their hour however late they land (the de-duplication state therefore keeps
every attempt key; use the RocksDB state store for large landings).  The
hourly aggregate is emitted in complete mode and each trigger writes the
output table as a new version; the latest version holds one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import hour_start
from revlens.operators.store import path_exists
from revlens.schemas import REVIEW_PAGES
from revlens.sources.landing import ATTEMPT_KEY, LANDING_STEPS_SQL, classify_attempts


def hourly_volume(classified: DataFrame) -> DataFrame:
    """Per hour: distinct requests, failed ones and review elements of good ones."""
    return classified.groupBy(hour_start(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n_elements"))), F.lit(0)).cast("bigint").alias("elements"),
    )


def run_landing_volume(spark: SparkSession, landing_path: str, out_dir: str) -> DataFrame:
    """Consume the landing now available and return the hourly table."""
    stream = spark.readStream.schema(REVIEW_PAGES).parquet(landing_path)
    # Bodies are classified where they are read, so only small rows are shuffled and compared.
    classified = classify_attempts(stream).select(*ATTEMPT_KEY, "fetched_at", "ok", "n_elements")
    volume = hourly_volume(classified.dropDuplicates(ATTEMPT_KEY))
    table = f"{out_dir}/table"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each trigger writes the complete table as a new version; a version
        # an earlier attempt of the trigger committed is kept.
        path = f"{table}/version={batch_id}"
        if not path_exists(spark, path):
            batch.write.mode("errorifexists").parquet(path)

    query = (
        volume.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "hour timestamp_ntz, requests bigint, failed bigint, elements bigint")
    versions = spark.read.parquet(table)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")


# The final hourly table over the whole landing, as SQL.
LANDING_VOLUME_HOURLY_SQL = LANDING_STEPS_SQL + """
SELECT date_trunc('hour', fetched_at) AS hour, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE NOT ok) AS failed,
       CAST(coalesce(sum(n_elements) FILTER (WHERE ok), 0) AS BIGINT) AS elements
FROM scan GROUP BY 1
"""
