"""Runnable jobs: one function per dataset, each taking a session and the
folder that holds the tables (``<data_dir>/<table>.parquet``).

Report jobs return lazy DataFrames.  Jobs that write (loads, layouts,
quarantines) write under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) and return what they read back, so a job never
touches the input folder.  Parameters that a dashboard or scheduler would
pass are keyword arguments with the documented defaults.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import approx as approx_ops
from revlens.operators import aspects, audit, history, learn, monitoring, reports, sentiment, topics
from revlens.operators import store as store_ops
from revlens.plans import daily
from revlens.plans.dashboard import refresh_dashboard
from revlens.session import fresh_dir
from revlens.sources import landing as landing_ops
from revlens.sources.tables import Tables

# Default period of the reports that are about one: the years 2023 and 2024.
DEFAULT_LO = datetime(2023, 1, 1)
DEFAULT_HI = datetime(2025, 1, 1)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _landing(t: Tables) -> landing_ops.Landing:
    return landing_ops.Landing(t.review_pages, t.fetch_runs)


def _default_names(t: Tables) -> DataFrame:
    """The names of the three most reviewed games: a data-derived default
    for the game slicer."""
    top = (
        t.reviews.where(F.col("appid").isNotNull())
        .groupBy("appid")
        .count()
        .join(t.games.select("appid", "game_name"), "appid")
        .orderBy(F.desc("count"), "appid")
        .limit(3)
    )
    return top.select("game_name")


def _names(t: Tables, names: Sequence[str] | None) -> list[str]:
    if names is not None:
        return list(names)
    # At most three names come back to the driver.
    return [r.game_name for r in _default_names(t).collect()]


# -- ingest ---------------------------------------------------------------------
def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed attempt, classified as a good response (status 200 and a JSON
    object body) or a failure, with its element count and cursor."""
    return landing_ops.scan_pages(_t(spark, data_dir).review_pages)


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested page, the first good response among the attempts the run allowed
    (three when the run is unknown)."""
    t = _t(spark, data_dir)
    return landing_ops.resolve_attempts(t.review_pages, t.fetch_runs).select(
        "run_id", "appid", "page_no", "fetched", "attempt", "body"
    )


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages each run's cursor walk consumed per game: full pages with a cursor in an
    unbroken run, until the requested number of reviews is reached."""
    return _landing(_t(spark, data_dir)).chain


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each chosen page's reviews array, with its position and its
    JSON text."""
    t = _t(spark, data_dir)
    return landing_ops.explode_reviews(landing_ops.resolve_attempts(t.review_pages, t.fetch_runs))


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid review element of the chosen pages as typed review columns; absent keys
    and JSON nulls are told apart."""
    return _landing(_t(spark, data_dir)).parsed


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed elements, also written to a quarantine table."""
    lg = _landing(_t(spark, data_dir))
    out = fresh_dir(spark, "rejected")
    lg.rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def filter_language(spark: SparkSession, data_dir: str, language: str = "english") -> DataFrame:
    """Parsed reviews of one requested language, for landings that mix languages."""
    parsed = _landing(_t(spark, data_dir)).parsed
    return landing_ops.filter_language(parsed, language).select(
        "run_id", "appid", "page_no", "pos", "review_id", "language"
    )


# -- store --------------------------------------------------------------------------
def _store(spark: SparkSession, t: Tables, name: str, root: str | None = None) -> store_ops.ReviewStore:
    return store_ops.ReviewStore(spark, root or fresh_dir(spark, name), base_games=t.games, base_reviews=t.reviews)


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the store's tables when missing and describe them."""
    t = _t(spark, data_dir)
    st = _store(spark, t, "store")
    st.init_tables()
    st.init_tables()
    return store_ops.describe_tables(st)


def insert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new submitted games to the games table and return it."""
    t = _t(spark, data_dir)
    st = _store(spark, t, "store")
    st.init_tables()
    load_id = "games-update"
    st.append("games", store_ops.new_games(t.game_updates, st.games()), load_id)
    return st.games()


def insert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed reviews into the store; per batch fetched/inserted/skipped."""
    t = _t(spark, data_dir)
    st = _store(spark, t, "store")
    result = daily.run_load(st, _landing(t), t.lexicon)
    return daily.insert_counts(result.plan, result.inserted)


def daily_load(
    spark: SparkSession, data_dir: str, load_time: datetime | None = None, store_dir: str | None = None
) -> DataFrame:
    """The whole daily job; returns the store's reviews after it.

    ``store_dir`` is the store's own folder: the next call with it finds what this one added.
    By default the store is new.

    ``load_time`` (the ``ingested_at`` of the new rows) defaults to the
    landing time of the latest landed response, so a rerun of the same
    landing stamps the same time."""
    t = _t(spark, data_dir)
    if load_time is None:
        load_time = t.review_pages.agg(F.max("fetched_at")).first()[0]
    st = _store(spark, t, "store", store_dir)
    daily.run_load(st, _landing(t), t.lexicon, load_time=load_time, game_updates=t.game_updates)
    return st.reviews()


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed review rows and submitted game rows that break the store's declared column
    limits, with all their reasons."""
    t = _t(spark, data_dir)
    return store_ops.constraint_violations(_landing(t).parsed, t.game_updates)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reviews whose game is not in games, which the foreign key refuses."""
    t = _t(spark, data_dir)
    return store_ops.orphan_reviews(_landing(t).parsed, t.games)


def new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reviews of kept pages whose id the store does not hold yet."""
    t = _t(spark, data_dir)
    kept = _landing(t).kept_parsed()
    return store_ops.new_reviews(kept, t.reviews).select("run_id", "appid", "page_no", "pos", "review_id")


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed review id: the first arrival by run start, run, game, page and
    position, with its number of copies."""
    t = _t(spark, data_dir)
    kept = _landing(t).kept_parsed().join(t.fetch_runs.select("run_id", "started_at"), "run_id")
    return store_ops.dedup_first_wins(kept)


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, failed, reasons; the failed rows are quarantined."""
    t = _t(spark, data_dir)
    plan = daily.LoadPlan(_landing(t), t.games, t.reviews)
    out = fresh_dir(spark, "quarantine")
    plan.quarantine.write.mode("errorifexists").parquet(out)
    return plan.status


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store rewritten partitioned by month and clustered by game and label, read back."""
    t = _t(spark, data_dir)
    back = store_ops.clustered_write(t.reviews, fresh_dir(spark, "reviews_by_month"))
    return back.select("review_id", "appid", "timestamp_created", "sentiment_label", "month")


# -- scoring --------------------------------------------------------------------------
def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh compound score and label for every stored review, from its text and the
    lexicon."""
    t = _t(spark, data_dir)
    return sentiment.score_reviews(t.reviews, t.lexicon)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer's tokens of every non-blank review with their positions."""
    return sentiment.tokenize(_t(spark, data_dir).reviews)


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every review that are lexicon words, with their valences."""
    t = _t(spark, data_dir)
    return sentiment.lexicon_hits(t.reviews, t.lexicon)


def blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each review's text is null, empty or white space only; such reviews are kept
    but not scored."""
    return sentiment.blank_text(_t(spark, data_dir).reviews)


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label recomputed from each stored score and whether it equals the stored label."""
    return sentiment.label_check(_t(spark, data_dir).reviews)


def scoring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: reviews the scorer scores and reviews it skips as blank."""
    return sentiment.scoring_counts(_t(spark, data_dir).reviews)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: how stored labels would move under a fresh scoring with the given lexicon."""
    t = _t(spark, data_dir)
    return sentiment.score_drift(t.reviews, t.lexicon)


def review_length_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sentiment and up-vote share by review length in scorer tokens."""
    return sentiment.review_length_sentiment(_t(spark, data_dir).reviews)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and language: scorer tokens and the share of them the lexicon knows."""
    t = _t(spark, data_dir)
    return sentiment.lexicon_coverage(t.reviews, t.lexicon)


def lexicon_from_votes(spark: SparkSession, data_dir: str, min_reviews: int = 20) -> DataFrame:
    """A valence per word learned from how often it occurs in up-voted against down-voted
    reviews."""
    return learn.lexicon_from_votes(_t(spark, data_dir).reviews, min_reviews)


def vote_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of an up-vote for every review with text, from a model trained on
    the reviewers' votes."""
    return learn.vote_classifier(_t(spark, data_dir).reviews)


# -- load accounting -------------------------------------------------------------------
def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and game in the landing: reviews fetched, inserted and skipped, and whether
    the batch failed."""
    t = _t(spark, data_dir)
    return daily.LoadPlan(_landing(t), t.games, t.reviews).load_counts()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: reviews fetched and inserted, games processed and games failed."""
    t = _t(spark, data_dir)
    return daily.run_summary(daily.LoadPlan(_landing(t), t.games, t.reviews).load_counts())


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run adds when runs are loaded one after another in start order, and the
    store size after it."""
    t = _t(spark, data_dir)
    plan = daily.LoadPlan(_landing(t), t.games, t.reviews)
    return daily.replay_runs(plan, t.fetch_runs, t.reviews)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed review element with what became of it: inserted, or why not."""
    t = _t(spark, data_dir)
    return audit.landing_audit(daily.LoadPlan(_landing(t), t.games, t.reviews), t.reviews)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that broke off through failure, with the page and cursor to resume from."""
    return audit.refetch_plan(_landing(_t(spark, data_dir)))


# -- reports ------------------------------------------------------------------------------
def list_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored games by id."""
    return reports.list_games(_t(spark, data_dir).games)


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game name: reviews, mean score to three decimals and label counts, best mean
    first."""
    t = _t(spark, data_dir)
    return reports.game_summary(t.reviews, t.games)


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews counted by the reviewer's vote and the text's label."""
    return reports.vote_agreement(_t(spark, data_dir).reviews)


def sample_reviews(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` random reviews (repeatable for a seed) with game, a 70-character preview,
    score and label."""
    t = _t(spark, data_dir)
    return reports.sample_reviews(t.reviews, t.games, n=n, seed=seed)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline numbers over all reviews."""
    return reports.kpi_cards(_t(spark, data_dir).reviews)


def monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per game and calendar month, for the trend line."""
    t = _t(spark, data_dir)
    return reports.monthly_sentiment(t.reviews, t.games)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per game and label, for the stacked column chart."""
    t = _t(spark, data_dir)
    return reports.label_distribution(t.reviews, t.games)


def upvote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and label: up-voted reviews, for the matrix visual."""
    t = _t(spark, data_dir)
    return reports.upvote_matrix(t.reviews, t.games)


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all reviews labelled positive."""
    return reports.positive_rate(_t(spark, data_dir).reviews)


def playtime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of playtime at review with score, per game and overall."""
    t = _t(spark, data_dir)
    return reports.playtime_correlation(t.reviews, t.games)


def agreement_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the label agrees with the vote, by strength of the score."""
    return reports.agreement_by_band(_t(spark, data_dir).reviews)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, reviews and mean score per genre."""
    t = _t(spark, data_dir)
    return reports.genre_summary(t.reviews, t.games)


def recent_reviews(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` reviews per game."""
    return reports.recent_reviews(_t(spark, data_dir).reviews, n)


def extreme_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games with the highest and the lowest mean score."""
    t = _t(spark, data_dir)
    return reports.extreme_games(t.reviews, t.games)


def reviews_with_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with their game's name and genre."""
    t = _t(spark, data_dir)
    return reports.reviews_with_game(t.reviews, t.games)


def playtime_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per review with playtime and score, by game."""
    t = _t(spark, data_dir)
    return reports.playtime_scatter(t.reviews, t.games)


def slice_games(spark: SparkSession, data_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Reviews of the chosen game names (by default the three most reviewed games)."""
    t = _t(spark, data_dir)
    return reports.slice_games(t.reviews, t.games, _names(t, names))


def slice_period(
    spark: SparkSession, data_dir: str, lo: datetime = DEFAULT_LO, hi: datetime = DEFAULT_HI
) -> DataFrame:
    """Reviews created in ``[lo, hi)``."""
    return reports.slice_period(_t(spark, data_dir).reviews, lo, hi)


def sliced_monthly_sentiment(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    lo: datetime = DEFAULT_LO,
    hi: datetime = DEFAULT_HI,
) -> DataFrame:
    """The monthly trend under both slicers: chosen games within a period."""
    t = _t(spark, data_dir)
    return reports.sliced_monthly_sentiment(t.reviews, t.games, _names(t, names), lo, hi)


def genre_period_kpis(
    spark: SparkSession, data_dir: str, lo: datetime = DEFAULT_LO, hi: datetime = DEFAULT_HI
) -> DataFrame:
    """The headline numbers per genre for one period."""
    t = _t(spark, data_dir)
    return reports.genre_period_kpis(t.reviews, t.games, lo, hi)


def top_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most up-voted reviews per game."""
    return reports.top_helpful_reviews(_t(spark, data_dir).reviews, k)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per game and stored language, with the language's share of the game."""
    return reports.language_mix(_t(spark, data_dir).reviews)


def playtime_band_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and up-vote share by playtime band."""
    return reports.playtime_band_sentiment(_t(spark, data_dir).reviews)


def daily_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews written per game and day, with the positive ones."""
    return reports.daily_review_volume(_t(spark, data_dir).reviews)


def game_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: how often the label agrees with the vote."""
    t = _t(spark, data_dir)
    return reports.game_agreement(t.reviews, t.games)


def monthly_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label per game and month."""
    t = _t(spark, data_dir)
    return reports.monthly_label_share(t.reviews, t.games)


def review_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from writing to loading per game and month of load."""
    return reports.review_lag(_t(spark, data_dir).reviews)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    lo: datetime | None = None,
    hi: datetime | None = None,
) -> DataFrame:
    """Write every dashboard dataset for one slicer state, by default with nothing
    selected: all games and all dates.  Returns an index of the datasets written with
    their row counts."""
    t = _t(spark, data_dir)
    return refresh_dashboard(t.reviews, t.games, names, lo, hi, fresh_dir(spark, "dashboard"))


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of each landed review's text and vote over the runs that showed it."""
    t = _t(spark, data_dir)
    return history.review_history(_landing(t).kept_with_authors(), t.lexicon)


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewers and mean score by the reviewer's games owned and total playtime."""
    t = _t(spark, data_dir)
    return history.reviewer_activity(_landing(t).kept_with_authors(), t.lexicon)


def review_bombing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a game drew far more down-votes than in the four weeks before."""
    return history.review_bombing(_t(spark, data_dir).reviews)


def complaint_topics(spark: SparkSession, data_dir: str, themes: int = topics.THEMES) -> DataFrame:
    """The common themes of down-voted reviews and how each game's complaints divide over them."""
    t = _t(spark, data_dir)
    return topics.complaint_topics(t.reviews, t.games, themes)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What players praise and fault in each game, from the sentences that mention its aspects."""
    t = _t(spark, data_dir)
    return aspects.aspect_sentiment(t.reviews, t.lexicon)


# -- monitoring -----------------------------------------------------------------------------
def edited_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed reviews already stored whose text now differs; the store keeps the old text."""
    t = _t(spark, data_dir)
    return monitoring.edited_reviews(_landing(t).kept_parsed(), t.reviews)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews landed more than once across pages and runs."""
    t = _t(spark, data_dir)
    return monitoring.duplicate_landings(_landing(t).parsed, t.fetch_runs)


def late_pages(spark: SparkSession, data_dir: str, max_delay: timedelta = timedelta(days=1)) -> DataFrame:
    """Landed responses that arrived more than ``max_delay`` after their run started."""
    t = _t(spark, data_dir)
    return monitoring.late_pages(t.review_pages, t.fetch_runs, max_delay)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per run by kind (transport, HTTP status, bad body)."""
    return monitoring.failed_requests(_t(spark, data_dir).review_pages)


def game_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted game rows that differ from the stored game; the insert-only load ignores
    them."""
    t = _t(spark, data_dir)
    return store_ops.game_catalog_changes(t.game_updates, t.games)


# -- approximate ----------------------------------------------------------------------------------
def approx_playtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of playtime per game."""
    return approx_ops.playtime_percentiles(_t(spark, data_dir).reviews)


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the stored score per game."""
    return approx_ops.score_quartiles(_t(spark, data_dir).reviews)


def approx_distinct_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct review ids landed per run and game."""
    return approx_ops.distinct_landed(_landing(_t(spark, data_dir)).parsed)


# -- streaming --------------------------------------------------------------------------------------
def _landing_glob(data_dir: str) -> str:
    # A brace pattern makes the single landing file a glob, which the file
    # stream source accepts as its path.
    return f"{data_dir}/{{review_pages.parquet}}"


def incremental_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """The load as a stream over the landing folder; returns the store.

    With a ``store_dir`` and a ``checkpoint_dir`` that stay the same, a later call resumes where an
    earlier one ended or stopped; by default both are new."""
    from revlens.streaming.incremental import run_incremental_load

    t = _t(spark, data_dir)
    st = _store(spark, t, "store", store_dir)
    run_incremental_load(
        spark, _landing_glob(data_dir), st, t.fetch_runs, t.lexicon, checkpoint_dir or fresh_dir(spark, "ckpt"), whole_runs=False
    )
    return st.reviews()


def scheduled_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """The whole scheduled cycle: new games, newly landed runs in the language each asked for, then
    the dashboard over the store.

    With the same ``store_dir`` and ``checkpoint_dir`` each call adds what landed since the last one;
    by default both are new."""
    from revlens.plans.scheduled import run_scheduled_refresh

    t = _t(spark, data_dir)
    st = _store(spark, t, "store", store_dir)
    return run_scheduled_refresh(st, _landing_glob(data_dir), t.fetch_runs, t.game_updates, t.lexicon, checkpoint_dir or fresh_dir(spark, "ckpt"))


def streaming_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-game counts of the rows the streaming load stored, by label."""
    from revlens.streaming.incremental import run_incremental_load

    t = _t(spark, data_dir)
    st = _store(spark, t, "store")
    result = run_incremental_load(spark, _landing_glob(data_dir), st, t.fetch_runs, t.lexicon, fresh_dir(spark, "ckpt"), whole_runs=False)
    return result.game_counts()


def streaming_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-run load summary the streaming load appended, added up per run."""
    from revlens.streaming.incremental import run_incremental_load

    t = _t(spark, data_dir)
    st = _store(spark, t, "store")
    result = run_incremental_load(spark, _landing_glob(data_dir), st, t.fetch_runs, t.lexicon, fresh_dir(spark, "ckpt"), whole_runs=False)
    return result.run_summaries()


def landing_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed requests, failures and review elements per hour of landing time, as a stream."""
    from revlens.streaming.landing_volume import run_landing_volume

    return run_landing_volume(spark, _landing_glob(data_dir), fresh_dir(spark, "volume"))

