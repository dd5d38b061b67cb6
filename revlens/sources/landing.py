"""Landed API responses to typed reviews.

The fetcher lands one row per request attempt (``review_pages``).  This
module turns those rows into reviews the way the fetcher's own loop would
have, but as set operations over all runs and games at once:

``scan_pages``        classify every attempt (good JSON object or failure)
``resolve_attempts``  keep the first good allowed attempt of each page
``explode_reviews``   one row per element of a chosen page's ``reviews``
``parse_reviews``     typed review columns, absent keys told from JSON nulls
``rejected_reviews``  malformed elements, quarantined with a reason
``page_chain``        the pages the cursor walk would have consumed

Bodies are parsed with ``try_parse_json`` into Variant values, so a bad
response is data, not an exception, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.schemas import DEFAULT_MAX_ATTEMPTS
from revlens.session import checked_broadcast, store_table

PAGE_KEY = ["run_id", "appid", "page_no"]
ATTEMPT_KEY = PAGE_KEY + ["attempt"]
ELEMENT_KEY = PAGE_KEY + ["pos"]

# Seconds from 1970-01-01 to the first and the last second of years 1..9999.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _doc(body: Column) -> Column:
    """The body as a Variant; null unless all of it is one JSON value.

    The parser stops after the first value, so the text is read as the first of two elements,
    the second being its own hash: whatever follows the value would stand in the hash's place."""
    own = F.xxhash64(body)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), own.cast("string"), F.lit("]"))), "$", "array<variant>")
    return F.when((F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "bigint") == own), F.get(pair, 0))


def _kind(v: Column) -> Column:
    """Variant type name (``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID`` for
    a JSON null); null when the value itself is absent."""
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    """Field ``name`` of a JSON object as a Variant: SQL null when the key is
    absent, a Variant null when the value is JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def by_page(pages: DataFrame) -> DataFrame:
    """Landed rows hash-partitioned by page (run, game, page number).

    Only results that return the bodies themselves need it: it brings the attempts and
    copies of a page together."""
    return pages.repartition(*[F.col(c) for c in PAGE_KEY])


def classify_attempts(pages: DataFrame) -> DataFrame:
    """Per landed row: the parsed body ``doc`` (Variant, null unless good),
    ``ok``, ``n_elements`` and ``cursor``.

    A response is good when its status is 200 and its body is a JSON object.
    The object test looks at the first non-blank character of text that
    parsed, which decides the type of a valid JSON value."""
    # A key that an object repeats is no error; its last value counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    doc = _doc(body)
    ok = (
        F.coalesce(F.col("status") == 200, F.lit(False))
        & doc.isNotNull()
        & body.rlike(r"^[\t\n\r ]*\{")
    )
    arr = F.try_variant_get(doc, "$.reviews", "array<variant>")
    cur = _field(doc, "cursor")
    return pages.select(
        *ATTEMPT_KEY,
        "status",
        "body",
        "fetched_at",
        F.when(ok, doc).alias("doc"),
        ok.alias("ok"),
        F.when(ok, F.coalesce(F.array_size(arr), F.lit(0))).cast("int").alias("n_elements"),
        F.when(ok & (_kind(cur) == "STRING"), F.try_variant_get(cur, "$", "string")).alias("cursor"),
    )


def scan_pages(pages: DataFrame) -> DataFrame:
    """Every distinct landed attempt with its classification:
    ``run_id, appid, page_no, attempt, status, ok, n_elements, cursor``.

    Bodies are parsed where they are read; only the small columns meet to count exact
    copies once."""
    return classify_attempts(pages).select(*ATTEMPT_KEY, "status", "ok", "n_elements", "cursor").distinct()


def _run_settings(runs: DataFrame) -> DataFrame:
    return checked_broadcast(
        runs.select("run_id", "started_at", "num_reviews", "page_size", "language", "max_attempts")
    )


def resolve_attempts(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per requested page, the first good attempt among those the run allowed
    (``max_attempts``, 3 for an unknown run): ``run_id, appid, page_no,
    fetched, attempt, body`` with ``n_elements`` and ``cursor`` of that body.

    One aggregate does it: ``min_by`` keeps the body (and its parsed form
    ``doc``) of the smallest allowed good attempt, and exact copies of a row
    collapse in the same step.  The aggregate runs on the page partitioning
    of :func:`by_page`, so it adds no exchange."""
    cls = classify_attempts(by_page(pages)).join(
        _run_settings(runs).select("run_id", "max_attempts"), "run_id", "left"
    )
    allowed = F.col("attempt") <= F.coalesce(F.col("max_attempts"), F.lit(DEFAULT_MAX_ATTEMPTS))
    good_attempt = F.when(F.col("ok") & allowed, F.col("attempt"))
    chosen = cls.groupBy(*PAGE_KEY).agg(
        F.min_by(
            F.struct("attempt", "body", "doc", "n_elements", "cursor"),
            good_attempt,
        ).alias("_c")
    )
    return chosen.select(
        *PAGE_KEY,
        F.col("_c").isNotNull().alias("fetched"),
        F.col("_c.attempt").alias("attempt"),
        F.col("_c.body").alias("body"),
        F.col("_c.doc").alias("doc"),
        F.col("_c.n_elements").alias("n_elements"),
        F.col("_c.cursor").alias("cursor"),
    )


def _elements(chosen: DataFrame) -> DataFrame:
    """One row per element of each fetched page's ``reviews`` array with the
    element as a Variant ``el`` and its position ``pos``."""
    return chosen.where(F.col("fetched")).select(
        *PAGE_KEY,
        F.posexplode(F.try_variant_get(F.col("doc"), "$.reviews", "array<variant>")).alias("pos", "el"),
    ).withColumn("pos", F.col("pos").cast("int"))


def explode_reviews(chosen: DataFrame) -> DataFrame:
    """Elements of the chosen pages as JSON text:
    ``run_id, appid, page_no, pos, element``."""
    return _elements(chosen).select(*ELEMENT_KEY, F.to_json("el").alias("element"))


def _count(v: Column) -> Column:
    """A JSON number as a long.  One beyond 64 bits becomes the nearest long, so that the limits
    of the store still find it out of range."""
    rough = F.try_variant_get(v, "$", "double")
    nearest = F.when(rough >= 2.0**63, F.lit(2**63 - 1)).when(rough <= -(2.0**63), F.lit(-(2**63)))
    return F.coalesce(F.try_variant_get(v, "$", "bigint"), nearest)


def _whole_number(v: Column) -> Column:
    """A JSON integer as a long; null for anything else, numbers with a fraction included."""
    return F.when(_kind(v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"), _count(v))


def _author_details(author: Column) -> Column:
    """The author's id as text, the games they own and the minutes they have played in all."""
    ref = _field(author, "reviewer_id")
    text = F.when(_kind(ref) == "STRING", F.try_variant_get(ref, "$", "string")).when(~F.is_variant_null(ref), F.to_json(ref))
    numbers = [_whole_number(_field(author, name)) for name in ("num_games_owned", "playtime_forever")]
    return F.struct(text.alias("reviewer_id"), numbers[0].alias("games_owned"), numbers[1].alias("playtime_forever"))


def _parsed_columns(el: Column) -> dict[str, Column]:
    """Typed review columns, the rejection ``reason`` (null when valid) and
    ``review_ref`` of one element."""
    is_obj = F.coalesce(_kind(el).startswith("OBJECT"), F.lit(False))

    # recommendationid: a JSON integer, or a string of optional sign and digits.
    rid = _field(el, "recommendationid")
    rid_kind = _kind(rid)
    rid_text = F.try_variant_get(rid, "$", "string")
    review_id = F.when(rid_kind.isin(*_INT_TYPES), F.try_variant_get(rid, "$", "bigint")).when(
        (rid_kind == "STRING") & rid_text.rlike(r"^[+-]?[0-9]+\z"),
        F.regexp_replace(rid_text, r"^\+", "").try_cast("bigint"),
    )

    # timestamp_created: epoch seconds; absent, null, 0 and "" mean unknown.
    ts = _field(el, "timestamp_created")
    ts_kind = _kind(ts)
    ts_is_int = ts_kind.isin(*_INT_TYPES)
    ts_is_num = ts_is_int | ts_kind.startswith("DECIMAL") | ts_kind.isin("DOUBLE", "FLOAT")
    ts_num = F.try_variant_get(ts, "$", "double")
    ts_unknown = (
        ts.isNull()
        | (ts_kind == "VOID")
        | (ts_is_num & (ts_num == 0))
        | ((ts_kind == "STRING") & (F.try_variant_get(ts, "$", "string") == ""))
    )
    ts_ok = ts_unknown | (ts_is_num & ts_num.between(_MIN_EPOCH, _MAX_EPOCH))
    micros = F.when(ts_is_int, F.try_variant_get(ts, "$", "bigint") * 1_000_000).otherwise(
        F.round(ts_num * 1_000_000).cast("long")
    )
    timestamp = F.when(~ts_unknown & ts_ok, F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH)))

    # author: absent is fine (no playtime); JSON null or a non-object rejects.
    author = _field(el, "author")
    author_ok = author.isNull() | F.coalesce(_kind(author).startswith("OBJECT"), F.lit(False))

    reason = (
        F.when(~is_obj, "not_object")
        .when(~ts_ok, "bad_timestamp")
        .when(review_id.isNull(), "bad_id")
        .when(~author_ok, "bad_author")
    )

    def text_field(name: str) -> Column:
        v = _field(el, name)
        return F.when(v.isNull(), F.lit("")).when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))

    votes = _field(el, "votes_up")
    ref = F.when(
        is_obj & rid.isNotNull() & ~F.coalesce(F.is_variant_null(rid), F.lit(False)),
        F.when(rid_kind == "STRING", rid_text).otherwise(F.to_json(rid)),
    ).otherwise(F.lit("unknown"))

    return {
        "review_id": review_id,
        "review_text": text_field("review"),
        "language": text_field("language"),
        "voted_up": F.try_variant_get(el, "$.voted_up", "boolean"),
        "playtime_at_review_minutes": _count(F.try_variant_get(el, "$.author.playtime_at_review", "variant")),
        "votes_up": F.when(votes.isNull(), F.lit(0).cast("bigint")).otherwise(_count(votes)),
        "timestamp_created": timestamp,
        "author": _author_details(F.when(_kind(author).startswith("OBJECT"), author)),
        "reason": reason,
        "review_ref": ref,
    }


PARSED_COLUMNS = [
    "run_id",
    "appid",
    "page_no",
    "pos",
    "review_id",
    "review_text",
    "language",
    "voted_up",
    "playtime_at_review_minutes",
    "votes_up",
    "timestamp_created",
]


def parse_elements(chosen: DataFrame) -> DataFrame:
    """Every element of the chosen pages with its typed columns, its
    ``reason`` (null when valid) and ``review_ref``."""
    cols = _parsed_columns(F.col("el"))
    return _elements(chosen).select(*ELEMENT_KEY, *[c.alias(name) for name, c in cols.items()])


def parse_reviews(chosen: DataFrame) -> DataFrame:
    """Valid review elements as typed rows (``PARSED_COLUMNS``).  Repeats of
    one review are kept; malformed elements go to :func:`rejected_reviews`."""
    return parse_elements(chosen).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_reviews(chosen: DataFrame) -> DataFrame:
    """Malformed elements with the first failing rule: ``run_id, appid,
    page_no, pos, review_ref, reason``."""
    return parse_elements(chosen).where(F.col("reason").isNotNull()).select(
        *ELEMENT_KEY, "review_ref", "reason"
    )


def filter_language(parsed: DataFrame, language: str = "english") -> DataFrame:
    """Parsed rows whose language equals ``language`` exactly."""
    return parsed.where(F.col("language") == F.lit(language))


def walk_chains(meta: DataFrame, runs: DataFrame) -> DataFrame:
    """The pages of ``meta`` (:func:`chosen_copies`) that the cursor walk of each (run, game)
    consumed, with the columns they came with.

    Page k is kept when it was fetched and not empty, every page before it
    was fetched, full (``page_size`` raw elements) and carried a cursor, and
    the pages before it gave fewer than ``num_reviews`` valid rows.  Pages are
    never cut.  Runs without settings keep nothing.

    The rule is a running count over each chain's page metadata; bodies
    are not involved, and a chain holds only a few dozen pages."""
    pages = meta.where(F.col("page_no") >= 0).join(
        _run_settings(runs).select("run_id", "num_reviews", "page_size"), "run_id", "inner"
    )
    full = (
        F.col("fetched")
        & (F.col("n_elements") >= F.col("page_size"))
        & F.col("cursor").isNotNull()
        & (F.col("cursor") != "")
    )
    before = Window.partitionBy("run_id", "appid").orderBy("page_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    walked = pages.select(
        "*",
        F.coalesce(F.count_if(full).over(before), F.lit(0)).alias("_full_before"),
        F.coalesce(F.sum("n_valid").over(before), F.lit(0)).alias("_valid_before"),
    )
    return walked.where(
        F.col("fetched")
        & (F.col("n_elements") >= 1)
        & (F.col("_full_before") == F.col("page_no"))
        & (F.col("_valid_before") < F.col("num_reviews"))
    ).select(*meta.columns)


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per review element of each landed row, parsed (typed columns, ``reason``,
    ``review_ref``), plus one with a null ``pos`` for a landed row that has none.

    ``copy`` numbers the landed rows, so that exact copies can be told apart.  The numbers
    may differ from run to run: store the table before using them twice."""
    landed = classify_attempts(pages).withColumn("copy", F.monotonically_increasing_id())
    own = [*ATTEMPT_KEY, "copy", "ok", "n_elements", "cursor"]
    exploded = landed.select(*own, F.posexplode_outer(F.try_variant_get("doc", "$.reviews", "array<variant>")).alias("pos", "el"))
    has_el = F.col("pos").isNotNull()
    cols = _parsed_columns(F.col("el"))
    return exploded.select(*own, F.col("pos").cast("int").alias("pos"), *[F.when(has_el, c).alias(name) for name, c in cols.items()])


def chosen_copies(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Per requested page of ``rows`` (:func:`page_rows`) the landed row that counts, the first good
    allowed attempt: ``run_id, appid, page_no, fetched, attempt, copy, n_elements, cursor`` and
    ``n_valid``, its number of valid reviews.  No review text is read for it."""
    valid = F.col("pos").isNotNull() & F.col("reason").isNull()
    landed = rows.groupBy(*ATTEMPT_KEY, "copy", "ok", "n_elements", "cursor").agg(F.count_if(valid).cast("int").alias("n_valid"))
    landed = landed.join(_run_settings(runs).select("run_id", "max_attempts"), "run_id", "left")
    allowed = F.col("attempt") <= F.coalesce(F.col("max_attempts"), F.lit(DEFAULT_MAX_ATTEMPTS))
    # The smallest attempt comes first, and of its exact copies one.
    first = F.min(F.when(F.col("ok") & allowed, F.struct("attempt", "copy", "n_elements", "cursor", "n_valid")))
    return landed.groupBy(*PAGE_KEY).agg(first.alias("_c")).select(*PAGE_KEY, F.col("_c").isNotNull().alias("fetched"), "_c.*")


class Landing:
    """The ingest chain over one landing table and its run settings.

    Every landed row is parsed where it is read and written once, as Parquet in the session's
    shared folder.  Attempts are chosen and cursors walked on that table's small columns, and
    the reviews of the chosen rows are then kept by a semi-join, so no body or review text
    is shuffled.  A lost executor re-reads the table instead of parsing again."""

    def __init__(self, pages: DataFrame, runs: DataFrame, rows: DataFrame | None = None):
        """``rows`` are the parsed ``pages`` (:func:`page_rows`) where they are stored already."""
        self.pages = pages
        self.runs = runs
        self._rows = store_table(page_rows(pages), "landing") if rows is None else rows
        self.chosen = store_table(chosen_copies(self._rows, runs), "chosen")
        self.walked = store_table(walk_chains(self.chosen, runs), "chain")
        self.chain = self.walked.select(*PAGE_KEY, "attempt", "n_elements", "n_valid")
        self._kept: DataFrame | None = None

    def _elements_of(self, landed: DataFrame) -> DataFrame:
        """Review elements of the given landed rows.  There is one small row for each; they are
        broadcast after a size check, so that the elements are filtered where they lie."""
        copies = checked_broadcast(landed.select("copy"))
        return self._rows.where(F.col("pos").isNotNull()).join(copies, "copy", "left_semi")

    @property
    def elements(self) -> DataFrame:
        """All reviews of the chosen responses, malformed ones with their ``reason``."""
        return self._elements_of(self.chosen.where("fetched"))

    @property
    def parsed(self) -> DataFrame:
        """Valid reviews of the chosen responses."""
        return self.elements.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """Malformed reviews of the chosen responses, with the first rule they fail."""
        return self.elements.where(F.col("reason").isNotNull()).select(*ELEMENT_KEY, "review_ref", "reason")

    def kept_with_authors(self) -> DataFrame:
        """:meth:`kept_parsed` with each review's ``author`` details and its run's ``started_at``."""
        kept = self._elements_of(self.walked).where(F.col("reason").isNull()).select(*PARSED_COLUMNS, "author")
        return kept.join(checked_broadcast(self.runs.select("run_id", "started_at")), "run_id")

    def kept_parsed(self) -> DataFrame:
        """Valid reviews of the pages that the cursor walk kept."""
        if self._kept is None:
            self._kept = self._elements_of(self.walked).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
        return self._kept


# The landing steps as one SQL statement (DuckDB dialect, JSON functions,
# over views named after the tables): distinct attempts and their
# classification (scan), the chosen attempt per page (chosen), the review
# elements and their typed columns (parsed_all, parsed), the cursor walk
# (chain), the parsed rows of kept pages (kept), their constraint problems
# (checked), batch status (status), first arrivals among passing batches
# (firsts), the rows a load adds (new_rows) and per-batch counts
# (batch_counts).  The statements below select from it.
LANDING_STEPS_SQL = r"""
WITH known_games AS (
  SELECT appid FROM games
), pages AS (
  SELECT DISTINCT run_id, appid, page_no, attempt, status, body, fetched_at FROM review_pages
), cls AS (
  SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM pages
), scan AS (
  SELECT *, CASE WHEN ok THEN body END AS doc,
         CASE WHEN ok THEN CASE WHEN json_type(body, '$.reviews') = 'ARRAY'
                                THEN CAST(json_array_length(body, '$.reviews') AS INTEGER) ELSE 0 END END AS n_elements,
         CASE WHEN ok AND json_type(body, '$.cursor') = 'VARCHAR' THEN json_extract_string(body, '$.cursor') END AS cursor
  FROM cls
), allowed AS (
  SELECT s.*, coalesce(r.max_attempts, 3) AS max_att FROM scan s LEFT JOIN fetch_runs r ON s.run_id = r.run_id
), best AS (
  SELECT run_id, appid, page_no, min(CASE WHEN ok AND attempt <= max_att THEN attempt END) AS attempt
  FROM allowed GROUP BY run_id, appid, page_no
), chosen AS (
  SELECT b.run_id, b.appid, b.page_no, b.attempt IS NOT NULL AS fetched, b.attempt, a.body, a.doc, a.n_elements, a.cursor
  FROM best b LEFT JOIN allowed a
    ON a.run_id = b.run_id AND a.appid = b.appid AND a.page_no = b.page_no AND a.attempt = b.attempt
), arrays AS (
  SELECT run_id, appid, page_no, json_extract(doc, '$.reviews[*]') AS els
  FROM chosen WHERE fetched AND json_type(doc, '$.reviews') = 'ARRAY' AND n_elements > 0
), elements AS (
  SELECT run_id, appid, page_no, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM arrays
), typed AS (
  SELECT run_id, appid, page_no, pos, el,
         coalesce(json_type(el) = 'OBJECT', false) AS is_obj,
         json_type(el, '$.recommendationid') AS rid_t,
         json_extract_string(el, '$.recommendationid') AS rid_s,
         json_type(el, '$.timestamp_created') AS ts_t,
         TRY_CAST(json_extract_string(el, '$.timestamp_created') AS DOUBLE) AS ts_n,
         json_extract_string(el, '$.timestamp_created') AS ts_s,
         json_type(el, '$.author') AS au_t
  FROM elements
), typed_ids AS (
  SELECT *,
         CASE WHEN rid_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(rid_s AS BIGINT)
              WHEN rid_t = 'VARCHAR' AND regexp_full_match(rid_s, '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(rid_s, '^[+]', '') AS BIGINT) END AS review_id,
         ts_t IS NULL OR ts_t = 'NULL' OR (ts_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND ts_n = 0)
           OR (ts_t = 'VARCHAR' AND ts_s = '') AS ts_unknown,
         ts_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND ts_n BETWEEN -62135596800 AND 253402300799 AS ts_in_range
  FROM typed
), parsed_all AS (
  SELECT run_id, appid, page_no, pos,
         CASE WHEN NOT is_obj THEN 'not_object'
              WHEN NOT (ts_unknown OR ts_in_range) THEN 'bad_timestamp'
              WHEN review_id IS NULL THEN 'bad_id'
              WHEN NOT (au_t IS NULL OR au_t = 'OBJECT') THEN 'bad_author' END AS reason,
         CASE WHEN is_obj AND rid_t IS NOT NULL AND rid_t <> 'NULL' THEN rid_s ELSE 'unknown' END AS review_ref,
         review_id,
         CASE WHEN json_type(el, '$.review') IS NULL THEN '' ELSE json_extract_string(el, '$.review') END AS review_text,
         CASE WHEN json_type(el, '$.language') IS NULL THEN '' ELSE json_extract_string(el, '$.language') END AS language,
         TRY_CAST(json_extract_string(el, '$.voted_up') AS BOOLEAN) AS voted_up,
         CAST(coalesce(TRY_CAST(json_extract_string(el, '$.author.playtime_at_review') AS BIGINT),
                       CASE WHEN TRY_CAST(json_extract_string(el, '$.author.playtime_at_review') AS DOUBLE) >= 9223372036854775807 THEN 9223372036854775807
                            WHEN TRY_CAST(json_extract_string(el, '$.author.playtime_at_review') AS DOUBLE) <= -9223372036854775808 THEN -9223372036854775808 END) AS BIGINT) AS playtime_at_review_minutes,
         CASE WHEN json_type(el, '$.votes_up') IS NULL THEN 0
              ELSE CAST(coalesce(TRY_CAST(json_extract_string(el, '$.votes_up') AS BIGINT),
                       CASE WHEN TRY_CAST(json_extract_string(el, '$.votes_up') AS DOUBLE) >= 9223372036854775807 THEN 9223372036854775807
                            WHEN TRY_CAST(json_extract_string(el, '$.votes_up') AS DOUBLE) <= -9223372036854775808 THEN -9223372036854775808 END) AS BIGINT) END AS votes_up,
         CASE WHEN NOT ts_unknown AND ts_in_range
              THEN make_timestamp(CAST(round(ts_n * 1000000) AS BIGINT)) END AS timestamp_created
  FROM typed_ids
), parsed AS (
  SELECT run_id, appid, page_no, pos, review_id, review_text, language, voted_up,
         playtime_at_review_minutes, votes_up, timestamp_created
  FROM parsed_all WHERE reason IS NULL
), meta AS (
  SELECT c.run_id, c.appid, c.page_no, c.fetched, c.attempt, c.n_elements, c.cursor,
         CAST(coalesce(v.n_valid, 0) AS INTEGER) AS n_valid, r.num_reviews, r.page_size
  FROM chosen c
  JOIN fetch_runs r ON c.run_id = r.run_id
  LEFT JOIN (SELECT run_id, appid, page_no, COUNT(*) AS n_valid FROM parsed GROUP BY 1, 2, 3) v
    ON c.run_id = v.run_id AND c.appid = v.appid AND c.page_no = v.page_no
  WHERE c.page_no >= 0
), walked AS (
  SELECT *,
         coalesce(sum(CASE WHEN fetched AND n_elements >= page_size AND cursor IS NOT NULL AND cursor <> '' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY run_id, appid ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS full_before,
         coalesce(sum(n_valid) OVER (PARTITION BY run_id, appid ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS valid_before
  FROM meta
), chain AS (
  SELECT run_id, appid, page_no, attempt, n_elements, n_valid FROM walked
  WHERE fetched AND n_elements >= 1 AND full_before = page_no AND valid_before < num_reviews
), kept AS (
  SELECT p.* FROM parsed p SEMI JOIN chain c ON p.run_id = c.run_id AND p.appid = c.appid AND p.page_no = c.page_no
), checked AS (
  SELECT k.*, r.started_at,
         list_filter([CASE WHEN length(k.language) > 20 THEN 'language_too_long' END,
                      CASE WHEN k.appid IS NOT NULL AND k.appid NOT IN (SELECT appid FROM known_games) THEN 'orphan_appid' END,
                      CASE WHEN k.playtime_at_review_minutes NOT BETWEEN -2147483648 AND 2147483647 THEN 'playtime_out_of_range' END,
                      CASE WHEN k.votes_up NOT BETWEEN -2147483648 AND 2147483647 THEN 'votes_out_of_range' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM kept k JOIN fetch_runs r ON k.run_id = r.run_id
), status AS (
  SELECT b.run_id, b.appid, CAST(count(c.run_id) AS BIGINT) AS rows,
         coalesce(bool_or(len(c.reasons) > 0), false) AS failed,
         list_sort(list_distinct(flatten(coalesce(list(c.reasons) FILTER (WHERE c.run_id IS NOT NULL), [])))) AS reasons
  FROM (SELECT DISTINCT run_id, appid FROM chain) b
  LEFT JOIN checked c ON b.run_id = c.run_id AND b.appid = c.appid
  GROUP BY b.run_id, b.appid
), good AS (
  SELECT c.* FROM checked c ANTI JOIN (SELECT run_id, appid FROM status WHERE failed) f
    ON c.run_id = f.run_id AND c.appid = f.appid
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY started_at, run_id, appid, page_no, pos) AS k FROM good
  ) WHERE k = 1
), new_rows AS (
  SELECT * FROM firsts WHERE review_id NOT IN (SELECT review_id FROM reviews)
), batch_counts AS (
  SELECT p.run_id, p.appid,
         CAST(coalesce(f.fetched, 0) AS BIGINT) AS fetched,
         CAST(coalesce(i.inserted, 0) AS BIGINT) AS inserted,
         coalesce(s.failed, false) AS failed
  FROM (SELECT DISTINCT run_id, appid FROM review_pages) p
  LEFT JOIN (SELECT run_id, appid, COUNT(*) AS fetched FROM checked GROUP BY 1, 2) f
    ON p.run_id = f.run_id AND p.appid = f.appid
  LEFT JOIN (SELECT run_id, appid, COUNT(*) AS inserted FROM new_rows GROUP BY 1, 2) i
    ON p.run_id = i.run_id AND p.appid = i.appid
  LEFT JOIN status s ON p.run_id = s.run_id AND p.appid = s.appid
)
"""

SCAN_PAGES_SQL = LANDING_STEPS_SQL + """
SELECT run_id, appid, page_no, attempt, status, ok, n_elements, cursor FROM scan
"""
RESOLVE_ATTEMPTS_SQL = LANDING_STEPS_SQL + """
SELECT run_id, appid, page_no, fetched, attempt, body FROM chosen
"""
PAGE_CHAIN_SQL = LANDING_STEPS_SQL + """
SELECT * FROM chain
"""
PARSE_REVIEWS_SQL = LANDING_STEPS_SQL + """
SELECT * FROM parsed
"""
REJECTED_REVIEWS_SQL = LANDING_STEPS_SQL + """
SELECT run_id, appid, page_no, pos, review_ref, reason FROM parsed_all WHERE reason IS NOT NULL
"""
FILTER_LANGUAGE_SQL = LANDING_STEPS_SQL + """
SELECT run_id, appid, page_no, pos, review_id, language FROM parsed WHERE language = 'english'
"""
