"""Passages that documents share, wherever they stand in the text.

Copied passages do not keep to lines.  Every text therefore gives anchors, runs of
``ANCHOR_WORDS`` words whose places follow from the words themselves: the one with the smallest
hash of each ``_SPREAD`` in a row.  Texts that have ``SURE_WORDS`` words in a row in common
thus have an anchor in common, and so have passages of 50 words or more at a Jaccard similarity of 0.8.

Each document is compared with the first one that holds an anchor of its own, text with text:
what they share is followed to both its ends, across edits as long as the whole passage stays
at that similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.neardup import SHINGLE_WORDS, SIMILARITY
from revlens.llm.words import character_places, shingle_hashes, word_hashes
from revlens.session import checked_broadcast, store_table

SURE_WORDS = 25
ANCHOR_WORDS = 16
_SPREAD = SURE_WORDS - ANCHOR_WORDS + 1
_ANCHOR_SHINGLES = ANCHOR_WORDS - SHINGLE_WORDS + 1
# Two passages of equal length are at the threshold if for each shingle missing this many are shared.
_SHARED_PER_MISSING = round(2 * SIMILARITY / (1 - SIMILARITY))
# No more shingles in a row may be missing, however long the passage: other text is no edit.
_LONGEST_EDIT = 20
_ROWS = 500  # texts compared at a time, which bounds the memory


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """Where anchors begin in a text with these runs of words."""
    around = np.lib.stride_tricks.sliding_window_view(hashes, min(_SPREAD, len(hashes)))
    return np.unique(around.argmin(axis=1) + np.arange(len(around)))


def text_anchors(docs: DataFrame) -> DataFrame:
    """The distinct anchors of each text of ``docs`` (doc_id, text): doc_id, ``value`` (a hash of its
    words) and ``again``, whether the text repeats it."""
    schema = pa.schema([("doc_id", pa.int64()), ("value", pa.int64()), ("again", pa.bool_())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _, bounds = word_hashes(batch.column(1))
            hashes, ends = shingle_hashes(words, bounds, ANCHOR_WORDS)
            rows, values, again = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for row in np.flatnonzero(np.diff(bounds) >= ANCHOR_WORDS):
                own = hashes[ends[row] : ends[row + 1]]
                value, times = np.unique(own[_anchors(own)], return_counts=True)
                rows.append(np.full(len(value), row))
                values.append(value)
                again.append(times > 1)
            columns = [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(values)), pa.array(np.concatenate(again))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id long, value long, again boolean")


def _runs(shared: np.ndarray) -> list[tuple[int, int]]:
    """First shingle and end of each passage, given which shingles of a text are shared.

    Neighbouring runs become one if together they stay at the threshold; one of them at least
    is as long as an anchor."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], shared.view(np.int8), [0]])))
    joined: list[tuple[int, int, int, int]] = []  # start, end, shared shingles, longest run
    for start, end in edges.reshape(-1, 2).tolist():
        run = (start, end, end - start, end - start)
        while joined:
            last = joined[-1]
            both = last[2] + run[2]
            if run[0] - last[1] > _LONGEST_EDIT or _SHARED_PER_MISSING * (run[1] - last[0] - both) > both:
                break
            run = (last[0], run[1], both, max(last[3], run[3]))
            joined.pop()
        joined.append(run)
    return [(start, end) for start, end, _, longest in joined if longest >= _ANCHOR_SHINGLES]


def _first_places(shingles: np.ndarray, of: np.ndarray) -> np.ndarray:
    """For each of ``shingles`` its first place in ``of``, or -1."""
    if not len(of):
        return np.full(len(shingles), -1)
    values, first = np.unique(of, return_index=True)
    at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
    return np.where(values[at] == shingles, first[at], -1)


def _compared(pairs: DataFrame) -> DataFrame:
    """What the texts of ``pairs`` (doc_id, text, origin, origin_text, anchors) share: a row for each
    passage of the text, with ``origin`` and the place ``at`` in its text where the passage stands too,
    and one for each passage of the origin's text, without.

    A document paired with itself has the passages it repeats, if one of ``anchors`` is in them."""
    fields = ["doc_id", "start", "stop", "origin", "at"]
    schema = pa.schema([(f, pa.int64()) for f in fields])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            ids, origins, anchors = batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(4)
            sides = []
            for texts in (batch.column(1), batch.column(3)):
                words, places, bounds = word_hashes(texts)
                sides.append((texts, places, bounds, *shingle_hashes(words, bounds, SHINGLE_WORDS), words))
            found: tuple[list, list] = ([], [])  # row, first word, last word and, for the text, the place in the origin
            for row, (doc, origin) in enumerate(zip(ids, origins)):
                a, b = (s[3][s[4][row] : s[4][row + 1]] for s in sides)
                there = _first_places(a, b)
                if doc == origin:
                    there = np.where(there < np.arange(len(a)), there, -1)
                    own = sides[0][5][sides[0][2][row] : sides[0][2][row + 1]]
                    long = shingle_hashes(own, np.array([0, len(own)]), ANCHOR_WORDS)[0]
                    known = np.flatnonzero(np.isin(long, anchors[row].values.to_numpy()))
                    runs = [(s, e) for s, e in _runs(there >= 0) if ((known >= s) & (known + _ANCHOR_SHINGLES <= e)).any()]
                    kept = []  # other documents with the anchor show the first occurrence
                else:
                    runs, again = _runs(there >= 0), _first_places(b, b) < np.arange(len(b))
                    kept = [(s, e) for s, e in _runs(_first_places(b, a) >= 0) if not again[s:e].all()]
                inside = np.zeros(len(b) + 1, bool)
                for s, e in kept:
                    inside[s:e] = True
                    found[1].append((row, s, e + SHINGLE_WORDS - 2, 0))
                for s, e in runs:
                    places = there[s:e][there[s:e] >= 0]
                    held = places[inside[places]]
                    found[0].append((row, s, e + SHINGLE_WORDS - 2, (held if len(held) else places)[0]))
            for side, (texts, places, bounds, *_), of in zip(found, sides, (0, 2)):
                row, first, last, at = np.array(side, np.int64).reshape(-1, 4).T
                start = character_places(texts, row, places[bounds[row] + first])
                stop = character_places(texts, row, places[bounds[row] + last], True)
                columns = [batch.column(of).take(pa.array(row)), pa.array(start), pa.array(stop)]
                if of:
                    columns += [pa.nulls(len(row), pa.int64())] * 2
                else:
                    other = sides[1]
                    columns += [batch.column(2).take(pa.array(row)), pa.array(character_places(other[0], row, other[1][other[2][row] + at]))]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return pairs.mapInArrow(compare, ", ".join(f"{f} long" for f in fields))


def _merged(spans: DataFrame) -> DataFrame:
    """``spans`` (doc_id, start, stop) with those that overlap in one."""
    before = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") >= F.max("stop").over(before), F.lit(True)).cast("int")
    numbered = spans.distinct().withColumn("opens", opens).withColumn("part", F.sum("opens").over(up_to))
    return numbered.groupBy("doc_id", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("part")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage that stands in two documents of ``docs`` (doc_id, text) or more: doc_id, start and
    stop in code points, ``passage_id`` (the same for all its occurrences) and ``removed``: false for
    the first occurrence, by doc_id, and true for the others.

    Whatever shares ``SURE_WORDS`` words in a row is found, and some of what shares ``ANCHOR_WORDS``.  A text
    whose parts come from several documents has a passage for each, and these may overlap.  Rows
    without an id take no part, and a passage that only one document repeats is not reported."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    anchors = store_table(text_anchors(docs), "anchors")
    shared = anchors.groupBy("value").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last")).where("origin < last").drop("last")
    meetings = anchors.join(shared, "value").where("doc_id <> origin OR again")
    own = F.collect_set(F.when(F.col("doc_id") == F.col("origin"), F.col("value")))
    pairs = store_table(meetings.groupBy("doc_id", "origin").agg(own.alias("anchors")), "pairs")
    origins = checked_broadcast(pairs.select(F.col("origin").alias("doc_id")).distinct())
    origin_texts = docs.join(origins, "doc_id", "left_semi").select(F.col("doc_id").alias("origin"), F.col("text").alias("origin_text"))
    texts = docs.join(checked_broadcast(pairs), "doc_id").join(origin_texts, "origin")
    found = store_table(_compared(texts.select("doc_id", "text", "origin", "origin_text", "anchors")), "shared")

    first = _merged(found.where("origin IS NULL").select("doc_id", "start", "stop"))
    first = store_table(first.withColumn("passage_id", F.xxhash64("doc_id", "start")), "first")
    places = checked_broadcast(first.select(F.col("doc_id").alias("origin"), F.col("start").alias("from"), F.col("stop").alias("to"), "passage_id"))
    copies = found.where("origin IS NOT NULL").alias("c").join(places.alias("p"), F.expr("c.origin = p.origin AND c.at >= p.from AND c.at < p.to"), "left")
    passage = F.coalesce("passage_id", F.xxhash64("c.origin", "at")).alias("passage_id")
    copies = copies.select("doc_id", "start", "stop", passage, F.lit(True).alias("removed")).distinct()
    return first.select("doc_id", "start", "stop", "passage_id", F.lit(False).alias("removed")).union(copies)
