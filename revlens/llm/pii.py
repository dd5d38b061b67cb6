"""Personal data in texts, and words that give it away.

Addresses, network addresses, card and phone numbers are found by their form.  Hiding
them is not enough where other words point to the same person: if a large part of the
documents with a word also hold one protected value, a reader who sees the word can infer
the value.  What the word leaves unknown of the value, in bits, measures that: -log2 of the value's
share of the documents with the word.  Words that leave little unknown and tell more than chance
are replaced by a general term in the documents that hold the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import keeps_columns
from revlens.llm.components import connected_components
from revlens.session import checked_broadcast, store_table

# Leftmost, non-overlapping matches.  Possessive repeats and the look-behinds change no match;
# they keep the time linear in long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
_AT_MOST_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_IN_WORDS = r"\p{L}\p{N}"
MIN_CONTEXTS = 3
# One bit unknown: the value is as likely as not.  The limit does not move with the size of the corpus.
MAX_UNKNOWN_BITS = 1.0
MIN_GAINED_BITS = 1.0
# Texts count as copies of one another if they agree in the smallest hashes of a band.
_BANDS, _BAND_HASHES = 6, 3
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_AT_MOST_255}(?:\.{_AT_MOST_255}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _find(docs: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """``docs`` with ``_spans``: what each pattern (by kind) matches in ``_text``, with its place
    in code points.  The text between matches gives the places."""
    none = F.array().cast("array<string>")
    cut = docs.select(
        "*",
        *[F.when(F.rlike("_text", p), F.regexp_extract_all("_text", p, F.lit(0))).otherwise(none).alias(f"_m_{k}") for k, p in patterns.items()],
    )
    cut = cut.select("*", *[F.when(F.size(f"_m_{k}") > 0, F.split("_text", p, -1)).otherwise(none).alias(f"_g_{k}") for k, p in patterns.items()])

    def spans(kind: str) -> Column:
        found = F.aggregate(
            F.arrays_zip(F.slice(f"_g_{kind}", F.lit(1), F.size(f"_m_{kind}")).alias("gap"), F.col(f"_m_{kind}").alias("value")),
            F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out")),
            lambda a, x: F.struct(
                (a["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
                F.concat(
                    a["out"],
                    F.array(
                        F.struct(
                            F.lit(kind).alias("kind"),
                            (a["at"] + F.length(x["gap"])).alias("start"),
                            (a["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                            x["value"].alias("value"),
                        )
                    ),
                ).cast(_SPAN).alias("out"),
            ),
            lambda a: a["out"],
        )
        return F.filter(found, lambda s: _valid(kind, s["value"]))

    return cut.select(*[F.col(f"`{c}`") for c in docs.columns], F.concat(*[spans(k) for k in patterns]).alias("_spans"))


def _entity(span: Column) -> Column:
    """One number for all ways to write a value."""
    value = F.when(span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(F.lower(span["value"]))
    return F.xxhash64(span["kind"], value)


def _without_spans(instead: Callable[[Column], Column]) -> Column:
    """``_text`` with something else for each span.  Of overlapping spans all characters go,
    and the first one decides what stands there."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda a, s: F.when(
        s["start"] >= a["at"],
        F.struct(s["end"].alias("at"), F.concat(a["out"], F.substring(F.col("_text"), a["at"] + 1, s["start"] - a["at"]), instead(s["kind"])).alias("out")),
    ).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out")))
    in_order = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(in_order, start, step, lambda a: F.concat(a["out"], F.substring(F.col("_text"), a["at"] + 1, F.length("_text"))))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), rf"[^{_IN_WORDS}]+"), lambda w: F.length(w) >= 2)


def _values(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (doc_id, ``_text``) that holds values: doc_id, its ``entities``, the distinct
    ``terms`` beside them in the whole text, and ``origin``, the same for edited copies of one text."""
    found = _find(docs.select("doc_id", "_text"), {k: F.lit(p) for k, p in PATTERNS.items()}).where(F.size("_spans") > 0)
    found = found.select("doc_id", F.array_distinct(F.transform("_spans", _entity)).alias("entities"), _words(_without_spans(lambda kind: F.lit(" "))).alias("words"))
    three = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = found.select("doc_id", "entities", F.array_distinct("words").alias("terms"), F.array_distinct(three).alias("three"))
    smallest = lambda seed: F.array_min(F.transform("three", lambda h: F.xxhash64(F.lit(seed), h)))
    least = [smallest(i) for i in range(_BANDS * _BAND_HASHES)]
    bands = F.array(*[F.xxhash64(F.lit(b), *least[b * _BAND_HASHES : (b + 1) * _BAND_HASHES]) for b in range(_BANDS)])
    banded = store_table(hashed.select("doc_id", "entities", "terms", bands.alias("bands")), "banded")
    first = F.get("bands", F.lit(0))
    groups = connected_components(banded.select(first.alias("a"), F.explode("bands").alias("b")))
    origins = groups.join(banded.select(first.alias("id")).distinct(), "id", "left_semi").select(F.col("id").alias("first"), F.col("component").alias("origin"))
    return banded.withColumn("first", first).join(checked_broadcast(store_table(origins, "origins")), "first").select("doc_id", "entities", "terms", "origin")


def disclosing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``entity`` and ``term`` for each word that gives a protected value away, from the documents
    with values ``found`` (entities, terms, origin) among all ``docs`` (``_text``).

    Every count is of documents, copies included.  Copies of one text prove nothing, though: a
    word needs ``MIN_CONTEXTS`` texts of different origin that hold it and the value."""
    holders = found.select(F.explode("entities").alias("entity"), "origin", "terms")
    values = holders.groupBy("entity", "origin").agg(F.count(F.lit(1)).alias("n")).groupBy("entity").agg(F.sum("n").alias("n_entity"), F.count("origin").alias("origins"))
    values = store_table(values.where(F.col("origins") >= MIN_CONTEXTS).drop("origins"), "entities")
    each = holders.join(checked_broadcast(values), "entity").select("entity", "n_entity", "origin", F.explode("terms").alias("term"))
    pairs = each.groupBy("entity", "n_entity", "term", "origin").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.groupBy("entity", "n_entity", "term").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("origins"))
    pairs = store_table(pairs.where(F.col("origins") >= MIN_CONTEXTS), "pairs")
    near_terms = checked_broadcast(pairs.select("term").distinct())
    terms = docs.select(F.explode(F.array_distinct(_words(F.col("_text")))).alias("term"))
    counts = terms.join(near_terms, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    unknown = -F.log2(F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0)))
    gained = -F.log2(F.col("n_entity") / F.lit(float(max(docs.count(), 1)))) - unknown
    return pairs.join(counts, "term").where((unknown <= MAX_UNKNOWN_BITS) & (gained >= MIN_GAINED_BITS)).select("entity", "term")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``_text`` (null text: empty) and ``_spans``:
    kind, start, end (code points, end exclusive) and value of all that is found.  Besides the
    forms of ``PATTERNS`` there are spans of kind ``term``, for words that disclose a value of the
    same document.  Documents without an id have no such spans; rows that share an id share
    their words."""
    texts = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    values = store_table(_values(texts), "values")
    terms = store_table(disclosing_terms(values, texts), "terms")
    patterns = {k: F.lit(p) for k, p in PATTERNS.items()}
    holders = (
        values.select("doc_id", F.explode("entities").alias("entity"))
        .join(checked_broadcast(terms), "entity")
        .groupBy("doc_id")
        .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("_given"))
        if not terms.isEmpty()
        else docs.sparkSession.createDataFrame([], "doc_id long, _given string")
    )
    told = texts.join(checked_broadcast(store_table(holders.withColumnRenamed("doc_id", "_holder"), "holders")), F.col("doc_id") == F.col("_holder"), "left")
    whole_word = F.concat(F.lit(rf"(?iu)(?<![{_IN_WORDS}])(?:"), F.coalesce("_given", F.lit(r"(?!)")), F.lit(rf")(?![{_IN_WORDS}])"))
    return _find(told, patterns | {"term": whole_word}).select(*[F.col(f"`{c}`") for c in texts.columns], "_spans")


def _of(kind: str) -> Column:
    return F.filter("_spans", lambda s: s["kind"] == kind)


def _joined(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of the spans, by kind as listed, then by start."""
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.concat(*map(_of, kinds)), place), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """For each document how much of each kind it holds, a digest of those spans, and all spans."""
    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(_of(k)).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(_joined(tuple(PATTERNS)), 256).alias("base_sha256"),
        _joined(KINDS).alias("spans"),
    )


@keeps_columns("doc_id", "text", "n_chars")
def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, with the columns they came
    with; ``n_chars``, if there is one, follows the text.  Of overlapping spans all
    characters go, under the first one's name.  Texts without spans stay as they are."""
    found = find_personal_data(docs)
    clean = _without_spans(lambda kind: F.concat(F.lit("["), kind, F.lit("]")))
    text = F.when(F.size("_spans") > 0, clean).otherwise(F.col("text"))
    shown = {"text": text, "n_chars": F.when(F.size("_spans") > 0, F.length(clean)).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*[shown[c].cast(docs.schema[c].dataType).alias(c) if c in shown else F.col(f"`{c}`") for c in docs.columns])
