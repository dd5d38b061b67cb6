"""Keep the store up to date from the landing read as a stream.

The landing folder is read with Structured Streaming (file source, fixed schema).  A
micro-batch parses its responses, stores them once and notes which runs they belong to.
Runs are then loaded in the order in which they started, whatever the order of their
files: of two landed copies of a review, the store must keep the one of the earlier run,
and nothing stored is ever changed.  So a run waits until all runs before it have landed,
or until everything available has been read.

Under the store's folder:

* ``landed`` holds the parsed responses and ``arrivals`` the runs of each micro-batch;
* ``releases`` lists what each load takes, written before it starts, and ``released`` the loads that
  are complete.  After a stop, an unfinished load is repeated first, with the same runs; it
  computes its rows against the whole store, so nothing is stored twice;
* ``game_counts`` holds running counts, one small version per load.

The stored table itself is the deduplication state: reviews of any age load, nothing is
dropped for lateness and no watermark is needed.  A (run, game) chain must lie in one micro-batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.times import wall_clock
from revlens.operators.store import ReviewStore, path_exists
from revlens.plans.daily import run_load
from revlens.schemas import REVIEW_PAGES
from revlens.session import checked_broadcast
from revlens.sources.landing import Landing, page_rows

STREAM_PREFIX = "stream-"
COUNT_COLUMNS = ["inserted", "positive", "neutral", "negative", "unscored"]
_ARRIVALS = "run_id long, batch long, path string"
_RELEASES = "run_id long, batch long, release long"


def _load_id(release: int) -> str:
    return f"{STREAM_PREFIX}{release:010d}"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small table that may not exist yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


@dataclass
class IncrementalResult:
    store: ReviewStore
    spark: SparkSession

    def game_counts(self) -> DataFrame:
        """The latest version of the per-game running counts."""
        path = f"{self.store.root}/game_counts"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame(
                [], "appid int, inserted bigint, positive bigint, neutral bigint, negative bigint, unscored bigint"
            )
        versions = self.spark.read.parquet(path)
        latest = versions.agg(F.max("version")).first()[0]
        return versions.where(F.col("version") == latest).drop("version")

    def run_summaries(self) -> DataFrame:
        """Per run: the summary rows appended by the loads, added up."""
        rows = self.spark.read.parquet(f"{self.store.root}/run_summary")
        return rows.groupBy("run_id").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("total_fetched", "total_inserted", "games_processed", "games_failed")]
        )


def _batch_counts(rows: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    return rows.groupBy("appid").agg(
        F.count(F.lit(1)).alias("inserted"),
        F.count_if(label == "positive").alias("positive"),
        F.count_if(label == "neutral").alias("neutral"),
        F.count_if(label == "negative").alias("negative"),
        F.count_if(label.isNull()).alias("unscored"),
    )


def _update_counts(spark: SparkSession, store: ReviewStore, release: int) -> None:
    """Write version ``release`` of the running counts from the previous
    version and the rows this load stored.  A version that an earlier
    attempt of the load already committed is kept as it is."""
    path = f"{store.root}/game_counts"
    if path_exists(spark, f"{path}/version={release}"):
        return
    added = _batch_counts(store.load_rows("reviews", _load_id(release)))
    if path_exists(spark, path):
        prior = spark.read.parquet(path).where(F.col("version") < release)
        last = prior.agg(F.max("version")).first()[0]
        if last is not None:
            added = added.unionByName(prior.where(F.col("version") == last).drop("version"))
    total = added.groupBy("appid").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    total.write.mode("errorifexists").parquet(f"{path}/version={release}")


class OrderedLoads:
    """Landed runs of a stream and the loads that take them into ``store``, in the order of ``runs``."""

    def __init__(self, store: ReviewStore, runs: DataFrame, lexicon: DataFrame, as_requested: bool = False):
        self.spark, self.store, self.runs = store.spark, store, runs
        self.lexicon, self.as_requested = lexicon, as_requested

    def _table(self, name: str, schema: str) -> DataFrame:
        return _read(self.spark, f"{self.store.root}/{name}", schema)

    def land(self, pages: DataFrame, batch: int) -> None:
        """Parse and keep the responses of one micro-batch.  It counts once its arrivals are noted, in
        one file; what a stopped attempt left before that is never read."""
        if not self._table("arrivals", _ARRIVALS).where(F.col("batch") == batch).isEmpty():
            return
        path = f"{self.store.root}/landed/{batch:010d}-{uuid.uuid4().hex[:12]}"
        page_rows(pages).withColumn("copy", F.struct(F.lit(batch).alias("batch"), F.col("copy").alias("row"))).write.parquet(path)
        runs = self.spark.read.parquet(path).select("run_id").distinct().withColumn("path", F.lit(path))
        runs.coalesce(1).write.mode("append").parquet(f"{self.store.root}/arrivals/batch={batch}")

    def _waiting(self) -> DataFrame:
        return self._table("arrivals", _ARRIVALS).join(self._table("releases", _RELEASES), ["run_id", "batch"], "left_anti")

    def release(self, everything: bool = False) -> None:
        """Load the runs whose turn it is: those with no run before them that has not landed, or all."""
        ready = self._waiting()
        if not everything:
            landed = self._table("arrivals", _ARRIVALS).select("run_id")
            gap = self.runs.join(landed, "run_id", "left_anti").orderBy("started_at", "run_id").first()
            turn = self.runs
            if gap is not None:
                start = wall_clock(gap["started_at"])
                turn = turn.where((F.col("started_at") < start) | ((F.col("started_at") == start) & (F.col("run_id") < gap["run_id"])))
            unknown = ready.join(self.runs, "run_id", "left_anti").select("run_id")
            ready = ready.join(turn.select("run_id").union(unknown), "run_id", "left_semi")
        if ready.isEmpty():
            return
        last = self._table("releases", _RELEASES).agg(F.max("release")).first()[0]
        number = 0 if last is None else last + 1
        ready.select("run_id", "batch").coalesce(1).write.mode("append").parquet(f"{self.store.root}/releases/release={number}")
        self._load(number)

    def finish(self) -> None:
        """Repeat a load that a stop interrupted."""
        done = self._table("released", "release long, runs long")
        for row in self._table("releases", _RELEASES).join(done, "release", "left_anti").select("release").distinct().collect():
            self._load(row["release"])

    def _load(self, number: int) -> None:
        """One load of everything its release lists.  The paths are those of its micro-batches."""
        taken = self._table("releases", _RELEASES).where(F.col("release") == number).select("run_id", "batch")
        paths = self._table("arrivals", _ARRIVALS).join(taken, ["run_id", "batch"], "left_semi").select("path").distinct()
        rows = self.spark.read.parquet(*[r["path"] for r in paths.collect()])
        own = checked_broadcast(taken.select("run_id", F.col("batch").alias("_batch")))
        rows = rows.join(own, (rows["run_id"] == own["run_id"]) & (rows["copy.batch"] == own["_batch"]), "left_semi")
        run_load(self.store, Landing(rows, self.runs, rows), self.lexicon, load_id=_load_id(number), as_requested=self.as_requested)
        _update_counts(self.spark, self.store, number)
        taken.agg(F.count(F.lit(1)).alias("runs")).write.mode("append").parquet(f"{self.store.root}/released/release={number}")


def run_incremental_load(
    spark: SparkSession,
    landing_path: str,
    store: ReviewStore,
    runs: DataFrame,
    lexicon: DataFrame,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    whole_runs: bool = True,
    load_rest: bool = True,
    as_requested: bool = False,
) -> IncrementalResult:
    """Consume every file under ``landing_path`` now available and stop.

    A run is loaded as soon as all runs before it (in ``runs``) have landed, and what still waits
    at the end is loaded then, unless ``load_rest`` is false: it then waits for the next call.  If the games of
    a run may lie in several micro-batches, set ``whole_runs`` to false, and nothing is loaded
    before everything available has been read.  Either way the store is the one that a single
    load of all these responses gives.

    ``max_batches`` stops the query after that many micro-batches (as a stop
    at an arbitrary point would); calling again with the same checkpoint
    resumes where it stopped.  ``as_requested`` keeps only the language each run asked for."""
    store.init_tables()
    loads = OrderedLoads(store, runs, lexicon, as_requested)
    loads.finish()
    reader = spark.readStream.schema(REVIEW_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_path)
    done = {"batches": 0}

    def take(batch: DataFrame, batch_id: int) -> None:
        loads.land(batch, batch_id)
        if whole_runs:
            loads.release()
        done["batches"] += 1

    query = (
        stream.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and done["batches"] < max_batches:
            query.awaitTermination(0.2)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    if load_rest and max_batches is None:
        loads.release(everything=True)
    return IncrementalResult(store, spark)
