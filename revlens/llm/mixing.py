"""Sources mixed to target weights, good documents first.

Each source gets a share of the words.  A source whose share is larger than itself is
gone through whole as often as fits; the rest is a weighted sample without replacement:
every document draws an exponential key, divided by its quality weight, and the smallest
keys are taken until the words are used up.

No source is ever sorted whole.  Keys fall into ranges; sums by range show in which one
a source's budget ends, and only that range is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.columns import keeps_columns
from revlens.session import checked_broadcast, store_table

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_EPOCHS = 2
_RANGES = 4096


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for plain prose, less the more odd characters a text has for its words; 0.1 at least."""
    odd = F.coalesce(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:!?'()-]")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - odd / F.greatest(size, F.lit(1)))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``_size`` and ``_key``; the key depends on the row and the seed alone."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) + 0.5) / 2.0**52
    sized = docs.withColumn("_size", size_in_words(F.col("text")))
    return sized.withColumn("_key", -F.ln(draw) / quality_weight(F.col("text"), F.col("_size")))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, source_size).

    Sources in code point order, null last, have the weights in turn.  Together they get
    the stated share of all words; none gets more than ``MOST_EPOCHS`` times its size, and
    what is over goes to the others by weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    ranked = sizes.withColumn("_w", weight).withColumn("_cap", (MOST_EPOCHS * F.col("source_size")).cast("double"))
    # Sources reach their cap in the order of cap to weight.  With those before a source at their
    # cap, the others share the rest; the source is at its cap too if its part of that exceeds it.
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    total = SHARE_OF_ALL * F.sum("source_size").over(Window.partitionBy())
    capped = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_w").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("_level", (total - capped) / open_weight)
    first_open = F.min(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_w"), "_level"))).over(Window.partitionBy())
    return level.withColumn("_open", first_open["_level"]).select(
        "source", "source_size", F.coalesce(F.least("_cap", F.col("_open") * F.col("_w")), F.col("_cap")).alias("target")
    )


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 1) -> DataFrame:
    """One row per source: source_size, target, ``epochs`` (times that all of it is taken) and
    ``last_key``, the largest key that is taken once more (null: none)."""
    keyed = store_table(_keyed(docs, seed).select("source", "_size", "_key"), "keys")
    place = F.floor(_RANGES * (1 - F.exp(-F.col("_key")))).cast("int")
    ranges = keyed.groupBy("source", place.alias("_range")).agg(F.sum("_size").alias("_words"))
    ranges = store_table(ranges, "ranges")
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    targets = store_table(targets.withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    upto = Window.partitionBy("source").orderBy("_range")
    sums = ranges.withColumn("_before", F.sum("_words").over(upto) - F.col("_words"))
    ends = sums.join(checked_broadcast(targets), same(sums, targets)).where(
        (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest"))
    ).select(sums["source"], "_range", F.col("_rest") - F.col("_before"))
    ends = store_table(ends.toDF("source", "_range", "_left"), "ends")
    last = keyed.join(checked_broadcast(ends), same(keyed, ends) & (place == ends["_range"])).select(keyed["source"], "_size", "_key", "_left")
    so_far = F.sum("_size").over(Window.partitionBy("source").orderBy("_key"))
    # A document is taken while more than half of it is within the budget.
    cut = last.withColumn("_over", so_far - F.col("_size") / 2 > F.col("_left")).groupBy("source").agg(
        F.max(F.when(~F.col("_over"), F.col("_key"))).alias("_in"), F.min("_key").alias("_first")
    ).withColumnRenamed("source", "_s")
    # With none of the last range taken, the cut lies just below its first key.
    edge = F.coalesce(F.col("_in"), F.col("_first") * (1 - 1e-12))
    return targets.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left").select("source", "source_size", "target", "epochs", edge.alias("last_key"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with ``_size``, ``_source_size``,
    ``_target`` and ``_times``, how often the mix takes the document (0 to 2).

    Null texts have size 0; a null source is a source like any other.  Equal rows have
    equal keys and are taken alike.  Reruns with one seed agree."""
    plan = store_table(mixing_plan(docs, weights, seed), "plan").toDF("_source", "_source_size", "_target", "_epochs", "_last_key")
    once_more = F.coalesce(F.col("_key") <= F.col("_last_key"), F.lit(False)).cast("int")
    mixed = _keyed(docs, seed).join(checked_broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    return mixed.select(
        *[F.col(f"`{c}`") for c in docs.columns], "_size", "_source_size", "_target", (F.col("_epochs") + once_more).alias("_times")
    )


def mixing_report(docs: DataFrame) -> DataFrame:
    """For each document the words that the default mix takes from it."""
    mixed = mix_sources(docs.select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_times")).alias("taken"),
    )


@keeps_columns("doc_id", "text", "source")
def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with."""
    taken = mix_sources(docs).where(F.col("_times") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[F.col(f"`{c}`") for c in docs.columns])
