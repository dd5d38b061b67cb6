"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its word shingles; its sketch holds the smallest of their
hashes.  Documents that keep a value in common meet in that value's inverted list.  The
smallest hashes of two sketches' union are a sample of both documents together, which
estimates their similarity; pairs that may reach the threshold are confirmed on the
full sets.

Three things keep the lists' work in proportion.  Equal sets are one entry.  Values that very
many documents keep (a common passage) are used last: two similar documents share
most of their sketches, so they meet in a rare value too, unless they hold little else.
And members of a list are first compared with its most typical one; only members
that are not connected after that are compared with each other, by their rarest shingles.
Sets whose sizes rule a link out are never compared, and only sets that are compared are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.columns import keeps_columns
from revlens.llm.components import connected_components
from revlens.llm.words import mix, shingle_hashes, text_slices, word_hashes
from revlens.session import checked_broadcast, store_table

SIMILARITY = 0.8
SHINGLE_WORDS = 5
SKETCH = 64
# Of 64 kept values, two documents at the threshold share 51 on average and 32 or fewer once in 10^8
# pairs: any 33 of them, taken in one order, hold a shared one.  Where no value is common, 16 do:
# none of 16 is shared with probability 0.2^16.
_LISTED, _LISTED_BESIDE_COMMON = 16, 33
# A value is common if more than this share of documents keep it: at most 640,000 values.
_COMMON_SHARE, _COMMON_LEAST = 1e-4, 200
_SHORT_LIST = 50
_ROWS_AT_ONCE = 500
# A set that more than this many others are compared with is repeated, for so many of them each.
_COMPARED_WITH_ONE = 200
_ESTIMATE_SLACK = 0.3  # six standard deviations of an estimate from 64 values


def shingle_sets(docs: DataFrame, shingle_words: int, whole: bool = False) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) a hash of its text (``text_key``), the number of distinct shingles ``n``, two sums
    ``p`` and ``q`` that are equal for equal sets, and the ``SKETCH`` smallest hashes in order;
    with ``whole`` the full ``shingles`` too."""
    fields = {"doc_id": pa.int64(), "text_key": pa.int64(), "n": pa.int64(), "p": pa.int64(), "q": pa.int64(), "sketch": pa.list_(pa.int64())}
    fields |= {"shingles": pa.list_(pa.int64())} if whole else {}
    schema = pa.schema(list(fields.items()))

    def lists(values: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole_batch in batches for piece in text_slices(whole_batch, "text")):
            words, _, bounds = word_hashes(batch.column(1))
            hashes, ends = shingle_hashes(words, bounds, shingle_words)
            each = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            sums = [(x.sum(), mix(x.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for x in each]
            p, q = (np.array([s[i] for s in sums], np.int64) for i in (0, 1))
            columns = [batch.column(0), batch.column(2), pa.array([len(x) for x in each], pa.int64()), pa.array(p), pa.array(q), lists([x[:SKETCH] for x in each])]
            yield pa.RecordBatch.from_arrays(columns + ([lists(each)] if whole else []), schema=schema)

    kinds = "doc_id long, text_key long, n long, p long, q long, sketch array<long>" + ", shingles array<long>" * whole
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text")).mapInArrow(sets, kinds)


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """``value``, ``id``, ``n``, ``centre`` and the centre's size ``n_centre`` for the values that each set
    is listed under, for lists of two sets or more.  The centre is the member with most common values in its sketch."""
    limit = max(_COMMON_LEAST, classes.count() * _COMMON_SHARE)
    kept = classes.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("times"))
    common = np.sort(np.array([r["value"] for r in kept.where(F.col("times") > limit).select("value").collect()], np.int64))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, len(b), _ROWS_AT_ONCE)):
            rows: list[tuple] = []
            for id_, n, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                values = values.values.to_numpy()
                often = np.isin(values, common)
                typical = int(often.sum())
                take = _LISTED_BESIDE_COMMON if typical and n > SKETCH else _LISTED
                for value in np.concatenate([values[~often], values[often]])[:take]:
                    rows.append((value, id_, n, typical))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["value", "id", "n", "typical"])

    lists = store_table(classes.select("id", "n", "sketch").mapInArrow(listed, "value long, id long, n long, typical long"), "lists")
    meeting = lists.groupBy("value").agg(F.count(F.lit(1)).alias("length"), F.max(F.struct("typical", (-F.col("id")).alias("id"), "n")).alias("centre"))
    centres = meeting.where("length > 1").select("value", (-F.col("centre.id")).alias("centre"), F.col("centre.n").alias("n_centre"))
    return lists.drop("typical").join(centres, "value")


def _sizes_allow(one: str, other: str) -> str:
    """Whether sets of these sizes can reach the threshold: they share the smaller one at most."""
    return f"100 * LEAST({one}, {other}) >= {round(100 * SIMILARITY)} * GREATEST({one}, {other})"


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each of ``sets`` (id, n, shingles): id, n, ``value``, its ``place`` among the
    set's, ``early`` and the set's ``score``, higher the more its shingles are those of others.

    Two sets at the threshold share so much of each that, with all shingles in one order, the first
    few of both hold a shared one: a ninth of the smaller set (``early``) and a fifth of the larger.
    With the rarest first, edited copies of one text meet only where they share an edit.  Shingles of one
    set alone come before all others, so that their number is all that is needed of them."""
    percent = round(100 * SIMILARITY)
    shingles = sets.select("id", "n", F.explode("shingles").alias("value"))
    times = shingles.groupBy("value").agg(F.count(F.lit(1)).cast("int").alias("times")).where("times > 1")
    own = Window.partitionBy("id", "n")
    alone = F.col("n") - F.count(F.lit(1)).over(own)
    place, score = alone + F.row_number().over(own.orderBy("times", "value")), alone + F.sum("times").over(own)
    ranked = shingles.join(times, "value").select("id", "n", "value", place.alias("place"), score.alias("score"))
    of_larger, of_smaller = (f"n - ({x} * n + {y - 1}) div {y} + 1" for x, y in ((percent, 100), (2 * percent, 100 + percent)))
    return ranked.where(f"place <= {of_larger}").withColumn("early", F.expr(f"place <= {of_smaller}"))


def _pairs(first: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair (a, b) that may reach the threshold and is not in one of the ``groups``.

    Nothing before its first common shingle is shared, so what follows must be enough."""
    first = first.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    percent = round(100 * SIMILARITY)
    enough = f"{100 + percent} * (LEAST(l.n - l.place, r.n - r.place) + 1) >= {percent} * (l.n + r.n)"
    alike = f"l.value = r.value AND l.component <> r.component AND (l.n < r.n OR l.n = r.n AND l.id < r.id) AND {enough}"
    pairs = first.where("early").alias("l").join(first.alias("r"), F.expr(alike))
    return pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()


def _beside(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The ``pairs`` (a, b) with the sizes and the ``column`` of both sets.

    Sets are large and pairs are small: unless there are very many, pairs are broadcast to where the sets
    are, and only sets of a pair are moved, to their ``b``.  Very many may be compared with one ``b``, the
    centre of a large group: they are dealt to several parts, and only the centre's own set is repeated for each."""
    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col(column).alias("s_a"))
    other = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col(column).alias("s_b"))
    parts = F.ceil(F.count(F.lit(1)) / _COMPARED_WITH_ONE).cast("int")
    compared = store_table(pairs.groupBy("b").agg(parts.alias("parts")), "compared")
    other = other.join(checked_broadcast(compared), "b")
    crowded = compared.where("parts > 1")
    if crowded.isEmpty():
        return checked_broadcast(pairs).join(one, "a").join(other.drop("parts"), "b")
    own_part = F.pmod(F.xxhash64("a"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = pairs.join(checked_broadcast(crowded), "b", "left").select("a", "b", own_part.alias("part"))
    other = other.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return checked_broadcast(dealt).join(one, "a").join(other, ["b", "part"]).drop("part")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that may reach the threshold by the sketch of their union."""
    together = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(together, F.array_intersect("s_a", "s_b")))
    close = shared >= (SIMILARITY - _ESTIMATE_SLACK) * F.size(together)
    return store_table(_beside(pairs, sketches, "sketch").where(close).select("a", "b").distinct(), "likely")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets reach the threshold."""
    both, percent = F.size(F.array_intersect("s_a", "s_b")), round(100 * SIMILARITY)
    return _beside(pairs, sets, "shingles").where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()


def _as_links(groups: DataFrame) -> DataFrame:
    """Each id linked to its component: the same components from fewer links."""
    return groups.select(F.col("id").alias("a"), F.col("component").alias("b"))


def grouped(lists: DataFrame, sketches: DataFrame, full_sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id`` and ``component`` of all ids that are linked, given the ``lists`` they meet in (value, id, n,
    and the list's ``centre`` and ``n_centre``), their ``sketches`` (id, n, sketch) and a function that
    returns the full sets (id, n, shingles) for a table of ids."""
    near_centre = lists.where(f"id <> centre AND {_sizes_allow('n', 'n_centre')}").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    likely = _likely(store_table(near_centre, "near-centre"), sketches)
    links = store_table(_confirmed(likely, store_table(full_sets(_ids(likely)), "shingles")), "confirmed")
    groups = store_table(connected_components(links), "groups")

    # What is left are lists whose members are in several components.  Short ones are paired as they are.
    members = lists.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("length"))
    left = store_table(members.join(mixed.where("x < y").select("value", "length"), "value"), "open")
    # Another text under the centre's id has been compared with nothing yet.
    short = left.where(f"length <= {_SHORT_LIST} AND (id <> centre OR n <> n_centre)")
    apart = f"l.value = r.value AND l.component < r.component AND {_sizes_allow('l.n', 'r.n')}"
    pairs = short.alias("l").join(short.alias("r"), F.expr(apart))
    likely = _likely(store_table(pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct(), "short-pairs"), sketches)
    crowd = store_table(left.where(f"length > {_SHORT_LIST}").select("id", "component").distinct(), "crowd")
    sets = store_table(full_sets(crowd.select("id").union(_ids(likely)).distinct()), "shingles")
    links = store_table(_as_links(groups).union(_confirmed(likely, sets)), "confirmed")

    # In long ones, members meet the most typical of those that share a rare shingle, then each other.
    first = store_table(_rarest_shingles(sets.join(crowd, "id", "left_semi")), "rarest")
    centres = first.groupBy("value").agg(F.max(F.struct("score", "id"))["id"].alias("b"))
    near_centre = store_table(first.join(centres, "value").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "near-centre")
    groups = store_table(connected_components(links.union(_confirmed(near_centre, sets))), "groups")
    rest = store_table(_pairs(first, groups), "rest")
    return store_table(connected_components(_as_links(groups).union(_confirmed(_likely(rest, sketches), sets))), "groups")


def _verdicts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """What :func:`near_duplicates` returns, with the rows' ``text_key``."""
    sets = store_table(shingle_sets(docs, shingle_words), "sets")
    linked = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = store_table(linked.groupBy("n", "p", "q").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "classes")
    lists = store_table(_inverted_lists(classes), "meetings")

    def full_sets(ids: DataFrame) -> DataFrame:
        wanted = checked_broadcast(store_table(ids.withColumnRenamed("id", "_id"), "wanted"))
        texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("_id"), "left_semi")
        return shingle_sets(texts, shingle_words, whole=True).select(F.col("doc_id").alias("id"), "n", "shingles")

    groups = grouped(lists, classes, full_sets)
    named = classes.join(groups, "id", "left").select("n", "p", "q", F.coalesce("component", "id").alias("component"))
    found = sets.select("doc_id", "text_key", "n", "p", "q").join(named, ["n", "p", "q"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), kept.alias("kept"), "text_key")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, ``n_shingles``, ``component_id`` (the smallest
    doc_id it is linked to, over any number of links, itself included) and ``kept`` (whether it is
    that document).

    A text with fewer words than a shingle has one shingle, all its words.  Null, empty and blank
    texts have none and are linked with nothing; neither are rows without an id, which are kept.
    Rows that share an id are kept or dropped by their texts' components."""
    return _verdicts(docs, shingle_words).drop("text_key")


@keeps_columns("doc_id", "text")
def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, with the columns they came
    with.  Of rows with equal id and text one stays; other texts under the id of a dropped one stay too."""
    verdicts = _verdicts(docs, shingle_words).where("NOT kept")
    dropped = store_table(verdicts.select(F.col("doc_id").alias("_dropped"), F.col("text_key").alias("_key")).distinct(), "dropped")
    same = (F.col("doc_id") == F.col("_dropped")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(checked_broadcast(dropped), same, "left_anti").dropDuplicates(["doc_id", "text"])
