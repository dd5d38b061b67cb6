"""The insert-only review store and the checks that guard it.

The store holds two tables, ``games`` and ``reviews``, under one root
folder.  Each load writes its rows as a partition of its own
(``load=<id>``), so a load never rewrites earlier data and a rerun of the
same load only adds what is still missing.  A store can start on top of
existing read-only snapshots (``base_games``, ``base_reviews``): their rows
count as stored, and new rows go to the store's own folder.

Parquet has no keys, so the relational constraints become operators here:
``constraint_violations`` (column limits), ``orphan_reviews`` (foreign key),
``new_reviews`` (primary key, anti-join) and ``dedup_first_wins`` (primary
key with do-nothing-on-conflict inside one batch).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revlens.schemas import (
    GAME_NAME_MAX,
    GAMES,
    GENRE_MAX,
    INT32_MAX,
    INT32_MIN,
    LANGUAGE_MAX,
    REVIEWS,
)
from revlens.session import BROADCAST_MAX_ROWS, checked_broadcast
from revlens.sources.landing import LANDING_STEPS_SQL

LOAD_COLUMN = "load"


class ReviewStore:
    """``games`` and ``reviews`` tables under ``root``, on optional snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_games: DataFrame | None = None,
        base_reviews: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_games = base_games
        self.base_reviews = base_reviews

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- creation ---------------------------------------------------------
    def init_tables(self) -> None:
        """Create ``games`` and ``reviews`` with their fixed schemas when they
        are missing; an existing table is left exactly as it is."""
        for name, schema in (("games", GAMES), ("reviews", REVIEWS)):
            if path_exists(self.spark, self.path(name)):
                continue
            empty = self.spark.createDataFrame([], schema).withColumn(LOAD_COLUMN, F.lit("init"))
            # "ignore" also protects a table that another writer created
            # between the check and this write.
            empty.write.mode("ignore").partitionBy(LOAD_COLUMN).parquet(self.path(name))

    # -- reads --------------------------------------------------------------
    def _own(self, name: str, schema) -> DataFrame:
        """The rows the store's own loads wrote to ``name``, with their
        ``load`` partition value."""
        with_load = StructType(schema.fields + [StructField(LOAD_COLUMN, StringType())])
        return self.spark.read.schema(with_load).option("basePath", self.path(name)).parquet(self.path(name))

    def _read(self, name: str, schema, base: DataFrame | None, exclude_load: str | None) -> DataFrame:
        own = self._own(name, schema)
        if exclude_load is not None:
            # A filter on the partition column: the excluded folder is not listed.
            own = own.where(F.col(LOAD_COLUMN) != exclude_load)
        own = own.select(*schema.fieldNames())
        if base is None:
            return own
        return base.select(*schema.fieldNames()).unionByName(own)

    def games(self, exclude_load: str | None = None) -> DataFrame:
        return self._read("games", GAMES, self.base_games, exclude_load)

    def reviews(self, exclude_load: str | None = None) -> DataFrame:
        """All stored reviews; ``exclude_load`` leaves out one load's rows,
        which a rerun of that load uses to recompute exactly what it adds."""
        return self._read("reviews", REVIEWS, self.base_reviews, exclude_load)

    def own_reviews(self) -> DataFrame:
        """The rows the store's own loads wrote, with their ``load`` id."""
        return self._own("reviews", REVIEWS)

    def load_rows(self, table: str, load_id: str) -> DataFrame:
        """The rows one load wrote to ``table``."""
        schema = GAMES if table == "games" else REVIEWS
        part = self.partition_path(table, load_id)
        if not path_exists(self.spark, part):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(part)

    def partition_path(self, table: str, load_id: str) -> str:
        return f"{self.path(table)}/{LOAD_COLUMN}={load_id}"

    # -- writes -------------------------------------------------------------
    def append(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Add ``rows`` to ``table`` in the partition of load ``load_id``.

        Nothing stored is ever rewritten or removed.  A load computes its
        rows against the whole table (its own partition included) and keeps
        only keys the table lacks, so running the same load again appends
        nothing; a write that failed before its commit left no files."""
        schema = GAMES if table == "games" else REVIEWS
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.write.mode("append").parquet(self.partition_path(table, load_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_side_table(df: DataFrame, root: str, name: str, load_id: str) -> None:
    """Write a side output (quarantine, rejected elements, run summaries) of
    one load as its own partition.  When an earlier attempt of the same load
    already committed it, that record stays as it is."""
    spark = df.sparkSession
    path = os.path.join(root, name, f"{LOAD_COLUMN}={load_id}")
    if path_exists(spark, path):
        return
    df.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("errorifexists").parquet(path)


# -- constraints ------------------------------------------------------------
def review_violations(parsed: DataFrame) -> Column:
    """Sorted names of the declared column limits a parsed row breaks."""
    checks = [
        (F.length("language") > LANGUAGE_MAX, "language_too_long"),
        (~F.col("playtime_at_review_minutes").between(INT32_MIN, INT32_MAX), "playtime_out_of_range"),
        (~F.col("votes_up").between(INT32_MIN, INT32_MAX), "votes_out_of_range"),
    ]
    return _reasons(checks)


def game_violations() -> Column:
    """Sorted names of the constraints a submitted game row breaks."""
    checks = [
        (F.col("appid").isNull(), "appid_null"),
        (F.col("game_name").isNull(), "name_null"),
        (F.length("game_name") > GAME_NAME_MAX, "name_too_long"),
        (F.length("genre") > GENRE_MAX, "genre_too_long"),
    ]
    return _reasons(checks)


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def constraint_violations(parsed: DataFrame, game_updates: DataFrame) -> DataFrame:
    """Parsed review rows and submitted game rows that break a declared
    constraint: ``source, ref, run_id, page_no, pos, reasons``."""
    reviews = parsed.select(
        F.lit("review").alias("source"),
        F.col("review_id").cast("bigint").alias("ref"),
        "run_id",
        "page_no",
        "pos",
        review_violations(parsed).alias("reasons"),
    )
    games = game_updates.select(
        F.lit("game").alias("source"),
        F.col("appid").cast("bigint").alias("ref"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("int").alias("pos"),
        game_violations().alias("reasons"),
    )
    return reviews.unionByName(games).where(F.size("reasons") > 0)


def orphan_reviews(parsed: DataFrame, games: DataFrame) -> DataFrame:
    """Parsed rows whose non-null ``appid`` is not a stored game."""
    known = checked_broadcast(games.select("appid"))
    return (
        parsed.where(F.col("appid").isNotNull())
        .join(known, "appid", "left_anti")
        .select("run_id", "appid", "page_no", "pos", "review_id")
    )


def with_row_problems(kept: DataFrame, games: DataFrame) -> DataFrame:
    """``kept`` parsed rows with ``reasons``: their constraint violations plus
    ``orphan_appid`` when the game is unknown."""
    known = checked_broadcast(games.select("appid").distinct().withColumn("_known", F.lit(True)))
    joined = kept.join(known, "appid", "left")
    orphan = F.col("appid").isNotNull() & F.col("_known").isNull()
    reasons = F.array_sort(
        F.array_union(review_violations(joined), F.when(orphan, F.array(F.lit("orphan_appid"))).otherwise(F.array().cast("array<string>")))
    )
    return joined.withColumn("reasons", reasons).drop("_known")


def batch_status(checked: DataFrame) -> DataFrame:
    """Per (run, game) batch of kept rows (from :func:`with_row_problems`):
    ``rows``, ``failed`` and the sorted distinct ``reasons``.  A batch fails
    whole when any row has a problem.

    The reasons are gathered with ``collect_set`` over the rows' reason
    lists, of which there are at most 2^4 distinct ones, so a large batch
    never builds a large list."""
    has = F.size("reasons") > 0
    return checked.groupBy("run_id", "appid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_or(has), F.lit(False)).alias("failed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(has, F.col("reasons")))))).alias("reasons"),
    )


# -- keys ---------------------------------------------------------------------
def stored_keys_among(
    stored: DataFrame, batch_keys: DataFrame, key: str = "review_id", materialized: bool = False
) -> DataFrame:
    """Keys of ``batch_keys`` that ``stored`` already holds.

    A daily batch is small next to the store.  When the batch is
    ``materialized`` (stored, so counting it is cheap) its distinct
    keys are broadcast after a size check and the store is only scanned,
    never shuffled; a batch over the limit falls back to a shuffle join.  A
    lazy batch is not counted ahead (that would run its whole plan twice):
    adaptive execution then picks the join from the measured size of the
    batch side at run time."""
    distinct_keys = batch_keys.select(key).where(F.col(key).isNotNull()).distinct()
    if materialized:
        distinct_keys = checked_broadcast(distinct_keys, BROADCAST_MAX_ROWS)
    return stored.select(key).join(distinct_keys, key, "left_semi").distinct()


def new_reviews(kept: DataFrame, stored: DataFrame, materialized: bool = True) -> DataFrame:
    """Rows of ``kept`` whose ``review_id`` the store does not hold; repeats
    of a new id inside the landing all stay.  ``kept`` comes from a
    materialised landing by default, so its keys are cheap to count."""
    return kept.join(stored_keys_among(stored, kept, materialized=materialized), "review_id", "left_anti")


ARRIVAL_ORDER = ["started_at", "run_id", "appid", "page_no", "pos"]


def first_arrivals(rows: DataFrame, payload: list[str]) -> DataFrame:
    """Among rows sharing a ``review_id``, the first to arrive by
    (run start, run id, game, page, position), with ``copies``.

    One aggregate with ``min`` over a struct whose leading fields are the
    arrival order; it combines partially before the shuffle, so a review
    repeated many times costs one row per partition."""
    fields = ARRIVAL_ORDER + [c for c in payload if c not in ARRIVAL_ORDER]
    agg = rows.groupBy("review_id").agg(
        F.min(F.struct(*fields)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("review_id", *[F.col(f"_first.{c}").alias(c) for c in fields], "copies")


def dedup_first_wins(kept_with_runs: DataFrame) -> DataFrame:
    """One row per ``review_id``: the first arrival's run, game, page,
    position and text, with the number of copies."""
    first = first_arrivals(kept_with_runs, ["review_text"])
    return first.select("review_id", "run_id", "appid", "page_no", "pos", "review_text", "copies")


# -- games --------------------------------------------------------------------
def new_games(game_updates: DataFrame, games: DataFrame) -> DataFrame:
    """Submitted games to add: valid rows whose appid is not stored, one per
    appid (earliest listing, then smallest name, then genre nulls first)."""
    valid = game_updates.where(F.size(game_violations()) == 0)
    candidates = valid.join(checked_broadcast(games.select("appid")), "appid", "left_anti")
    first = candidates.groupBy("appid").agg(
        F.min(
            F.struct(
                F.col("listed_at"),
                F.col("game_name"),
                F.col("genre").isNotNull().alias("_genre_set"),
                F.col("genre"),
            )
        ).alias("_f")
    )
    return first.select("appid", F.col("_f.game_name").alias("game_name"), F.col("_f.genre").alias("genre"))


def insert_games(game_updates: DataFrame, games: DataFrame) -> DataFrame:
    """``games`` after adding :func:`new_games`; stored rows never change."""
    return games.select("appid", "game_name", "genre").unionByName(new_games(game_updates, games))


def game_catalog_changes(game_updates: DataFrame, games: DataFrame) -> DataFrame:
    """Submitted rows for stored games whose name or genre differs from the
    stored one; the insert-only load ignores them."""
    stored = checked_broadcast(
        games.select("appid", F.col("game_name").alias("stored_name"), F.col("genre").alias("stored_genre"))
    )
    rows = game_updates.join(stored, "appid", "inner").where(
        ~F.col("game_name").eqNullSafe(F.col("stored_name")) | ~F.col("genre").eqNullSafe(F.col("stored_genre"))
    )
    return rows.groupBy(
        "appid",
        "stored_name",
        F.col("game_name").alias("new_name"),
        "stored_genre",
        F.col("genre").alias("new_genre"),
    ).agg(F.min("listed_at").alias("first_listed"))


# -- layout -------------------------------------------------------------------
def clustered_layout(reviews: DataFrame) -> DataFrame:
    """Reviews with their ``month`` (first day of the creation month),
    range-partitioned by month and game and sorted by month, game and label
    inside each partition, ready to be written partitioned by month.

    The review id is the last range key: one game holds a large share of
    the reviews, and without it all of that game's rows of a month would
    fall into one range, written by one task.  With it, a hot (month, game)
    is cut into several consecutive ranges, each still sorted by game and
    label."""
    month = F.trunc(F.to_date("timestamp_created"), "month")
    with_month = reviews.withColumn("month", month)
    n = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_month.repartitionByRange(n, "month", "appid", "review_id").sortWithinPartitions(
        "month", "appid", "sentiment_label"
    )


def clustered_write(reviews: DataFrame, path: str) -> DataFrame:
    """Rewrite ``reviews`` partitioned by month with rows clustered by game
    and label, and return the table read back from ``path``.

    Lookups by game, time and label then skip whole month folders and,
    inside a file, row groups whose game and label statistics do not match."""
    clustered_layout(reviews).write.mode("errorifexists").partitionBy("month").parquet(path)
    return reviews.sparkSession.read.parquet(path)



def describe_tables(store: ReviewStore) -> DataFrame:
    """One row per column of the store's tables in declared order:
    ``table_name, position, column_name, data_type, row_count``."""
    spark = store.spark
    rows = []
    for name, schema, table in (("games", GAMES, store.games()), ("reviews", REVIEWS, store.reviews())):
        # count() of a Parquet scan reads row counts from file footers.
        n = table.count()
        for i, field in enumerate(schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString(), n))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, row_count bigint"
    )


INSERT_GAMES_SQL = """
WITH valid AS (
  SELECT * FROM game_updates
  WHERE appid IS NOT NULL AND game_name IS NOT NULL AND length(game_name) <= 100
    AND (genre IS NULL OR length(genre) <= 50)
    AND appid NOT IN (SELECT appid FROM games)
), ranked AS (
  SELECT appid, game_name, genre,
         row_number() OVER (PARTITION BY appid ORDER BY listed_at, game_name, genre NULLS FIRST) AS k
  FROM valid
)
SELECT appid, game_name, genre FROM games
UNION ALL
SELECT appid, game_name, genre FROM ranked WHERE k = 1
"""

GAME_CATALOG_CHANGES_SQL = """
SELECT u.appid, g.game_name AS stored_name, u.game_name AS new_name, g.genre AS stored_genre,
       u.genre AS new_genre, min(u.listed_at) AS first_listed
FROM game_updates u JOIN games g ON u.appid = g.appid
WHERE u.game_name IS DISTINCT FROM g.game_name OR u.genre IS DISTINCT FROM g.genre
GROUP BY 1, 2, 3, 4, 5
"""

CLUSTERED_WRITE_SQL = """
SELECT review_id, appid, timestamp_created, sentiment_label,
       CAST(date_trunc('month', timestamp_created) AS DATE) AS month
FROM reviews
"""

INIT_TABLES_SQL = """
WITH cols(table_name, position, column_name, data_type) AS (VALUES
  ('games', 1, 'appid', 'int'), ('games', 2, 'game_name', 'string'), ('games', 3, 'genre', 'string'),
  ('reviews', 1, 'review_id', 'bigint'), ('reviews', 2, 'appid', 'int'), ('reviews', 3, 'review_text', 'string'),
  ('reviews', 4, 'language', 'string'), ('reviews', 5, 'voted_up', 'boolean'),
  ('reviews', 6, 'playtime_at_review_minutes', 'int'), ('reviews', 7, 'votes_up', 'int'),
  ('reviews', 8, 'timestamp_created', 'timestamp_ntz'), ('reviews', 9, 'sentiment_compound', 'double'),
  ('reviews', 10, 'sentiment_label', 'string'), ('reviews', 11, 'ingested_at', 'timestamp_ntz')
)
SELECT c.table_name, CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       CASE c.table_name WHEN 'games' THEN (SELECT COUNT(*) FROM games)
                         ELSE (SELECT COUNT(*) FROM reviews) END AS row_count
FROM cols c
"""


CONSTRAINT_VIOLATIONS_SQL = LANDING_STEPS_SQL + """
SELECT * FROM (
    SELECT 'review' AS source, review_id AS ref, run_id, page_no, pos,
       list_sort(list_filter([CASE WHEN length(language) > 20 THEN 'language_too_long' END,
                    CASE WHEN playtime_at_review_minutes NOT BETWEEN -2147483648 AND 2147483647 THEN 'playtime_out_of_range' END,
                    CASE WHEN votes_up NOT BETWEEN -2147483648 AND 2147483647 THEN 'votes_out_of_range' END],
                   lambda x: x IS NOT NULL)) AS reasons
    FROM parsed
    UNION ALL
    SELECT 'game', CAST(appid AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
       list_sort(list_filter([CASE WHEN appid IS NULL THEN 'appid_null' END,
                    CASE WHEN game_name IS NULL THEN 'name_null' END,
                    CASE WHEN length(game_name) > 100 THEN 'name_too_long' END,
                    CASE WHEN length(genre) > 50 THEN 'genre_too_long' END],
                   lambda x: x IS NOT NULL))
    FROM game_updates) v
WHERE len(reasons) > 0
"""
ORPHAN_REVIEWS_SQL = LANDING_STEPS_SQL + """
SELECT run_id, appid, page_no, pos, review_id FROM parsed WHERE appid IS NOT NULL AND appid NOT IN (SELECT appid FROM games)
"""
NEW_REVIEWS_SQL = LANDING_STEPS_SQL + """
SELECT run_id, appid, page_no, pos, review_id FROM kept WHERE review_id NOT IN (SELECT review_id FROM reviews)
"""
DEDUP_FIRST_WINS_SQL = LANDING_STEPS_SQL + """
SELECT review_id, run_id, appid, page_no, pos, review_text, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY r.started_at, k.run_id, appid, page_no, pos) AS n,
           COUNT(*) OVER (PARTITION BY review_id) AS copies
    FROM kept k JOIN fetch_runs r ON k.run_id = r.run_id) WHERE n = 1
"""
BATCH_STATUS_SQL = LANDING_STEPS_SQL + """
SELECT run_id, appid, rows, failed, reasons FROM status
"""
