"""Document quality by weak supervision.

Simple rules look at each text and vote good, vote bad or abstain.  None of them
decides alone: expectation-maximisation over all documents estimates how often
each rule votes each way on good and on bad documents, and a document is kept by its
posterior probability of being good.  Only two hard limits come before that: very
short texts, and texts in which much is said twice.

A null text counts as empty.  Everything is counted in the JVM from whole texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import keeps_columns
from revlens.session import store_table

_SPACE = r"[ \t-\r]+"
GOOD, BAD, ABSTAIN = 1, -1, 0


def _fact(name: str) -> Column:
    return F.col(f"_facts.{name}")


def _per_word(name: str) -> Column:
    return _fact(name) / F.greatest(_fact("n_words"), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The rules, over ``_facts``."""
    word_length = _per_word("word_chars")
    letters = _fact("n_letters") / F.greatest(_fact("word_chars"), F.lit(1))
    return {
        "symbols": _vote(_per_word("n_symbols") < 0.02, _per_word("n_symbols") > 0.2),
        "letters": _vote(letters > 0.93, letters < 0.87),
        "marks": _vote(_per_word("n_marks") < 0.02, _per_word("n_marks") > 0.2),
        "capitals": _vote(_per_word("n_capitals") < 0.5, _per_word("n_capitals") > 1.5),
        "word_length": _vote(word_length.between(3, 9), (word_length < 2) | (word_length > 14)),
        "same_lines": _vote(_fact("n_dup_lines") == 0, _fact("n_dup_lines") * 3 > _fact("n_lines")),
    }


def text_facts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_facts``: words and characters in them, symbols, exclamation
    marks, capitals, letters and digits, lines with a word, lines equal to an earlier one, and words in
    5-word windows that the text holds twice or more."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("_h", F.transform(F.filter(F.split(t, _SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)))
    words = words.withColumn(
        "_w",
        F.when(
            F.size("_h") >= 5,
            F.transform(F.sequence(F.lit(0), F.size("_h") - 5), lambda i: F.xxhash64(*[F.get(F.col("_h"), i + k) for k in range(5)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Only a text with a repeated window has its windows sorted, to find where they stand.
    windows = words.withColumn(
        "_s",
        F.when(
            F.size(F.array_distinct("_w")) < F.size("_w"),
            F.array_sort(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    same = lambda x, i: F.coalesce(F.get(F.col("_s"), i)["h"] == x["h"], F.lit(False))
    places = windows.withColumn(
        "_p", F.array_sort(F.transform(F.filter("_s", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    )
    covered = F.aggregate(
        F.transform("_p", lambda p, i: F.least(F.lit(5), F.coalesce(F.get(F.col("_p"), i + 1) - p, F.lit(5)))),
        F.lit(0).cast("long"),
        lambda n, x: n + x,
    )
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    facts = places.withColumn("_l", lines)
    return facts.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(
            F.size("_h").cast("long").alias("n_words"),
            (F.length(t) - F.regexp_count(t, F.lit(r"[ \t-\r]"))).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(t, F.lit("!")).cast("long").alias("n_marks"),
            F.regexp_count(t, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.length(F.regexp_replace(t, r"[^\p{L}\p{N}]+", "")).cast("long").alias("n_letters"),
            F.size("_l").cast("long").alias("n_lines"),
            (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
        ).alias("_facts"),
    )


@dataclass(frozen=True)
class VoteModel:
    """How often documents are good, and how often each rule votes each way on good
    (1) and bad (0) ones: ``rates[rule][class][vote]``."""

    good: float
    rates: dict[str, dict[int, dict[int, float]]]

    def posterior(self) -> Column:
        """Probability that a document with ``_votes`` is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, rate in self.rates.items():
            weight = {v: math.log(rate[1][v] / rate[0][v]) for v in (GOOD, BAD, ABSTAIN)}
            vote = F.col("_votes")[rule]
            odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def fit_votes(voted: DataFrame, rounds: int = 30) -> VoteModel:
    """The model from ``_votes`` of all documents given.  Documents with equal votes are
    alike to it, so it needs only the count of each combination: at most 3 to the
    number of rules, however many documents there are.

    It starts from the belief that rules seldom speak against a good document.  A document of each class with every
    vote is added to the counts, so that no rate becomes zero and an empty table
    gives a model too."""
    rules = list(rule_votes())
    counts = [(tuple(r["v"]), r["n"]) for r in voted.groupBy(F.array(*[F.col("_votes")[r] for r in rules]).alias("v")).agg(F.count(F.lit(1)).alias("n")).collect()]
    start = {1: {GOOD: 0.9, BAD: 0.005, ABSTAIN: 0.095}, 0: {GOOD: 0.6, BAD: 0.3, ABSTAIN: 0.1}}
    good, rates = 0.8, {r: {y: dict(p) for y, p in start.items()} for r in rules}
    for _ in range(rounds):
        total = {1: 1.0, 0: 1.0}
        seen = {r: {y: {v: 1.0 for v in (GOOD, BAD, ABSTAIN)} for y in (0, 1)} for r in rules}
        for votes, n in sorted(counts):
            p1 = good * math.prod(rates[r][1][v] for r, v in zip(rules, votes))
            p0 = (1 - good) * math.prod(rates[r][0][v] for r, v in zip(rules, votes))
            for y, part in ((1, n * p1 / (p1 + p0)), (0, n * p0 / (p1 + p0))):
                total[y] += part
                for r, v in zip(rules, votes):
                    seen[r][y][v] += part
        good = total[1] / (total[0] + total[1])
        rates = {r: {y: {v: c / sum(s.values()) for v, c in s.items()} for y, s in by.items()} for r, by in seen.items()}
    return VoteModel(good, rates)


def judge_quality(docs: DataFrame, text: str = "text", min_posterior: float = 0.5) -> DataFrame:
    """``docs`` with ``_facts``, ``_votes``, ``_good`` (posterior probability of good
    quality), ``_base_failed`` (under 10 words, or over a fifth of the words in repeated
    windows) and ``_kept``.

    ``docs`` is written once with its votes, so that texts are read and counted a
    single time for fitting and judging.  Repeated rows are judged alike; an empty
    table gives an empty result."""
    votes = F.struct(*[vote.alias(rule) for rule, vote in rule_votes().items()])
    return judge_votes(store_table(text_facts(docs, text).withColumn("_votes", votes), "votes"), min_posterior)


def judge_votes(voted: DataFrame, min_posterior: float = 0.5) -> DataFrame:
    """``voted`` (with ``_facts`` and ``_votes``) judged by the model fitted on it."""
    failed = (_fact("n_words") < 10) | (100 * _fact("n_repeat_words") > 20 * _fact("n_words"))
    judged = voted.select("*", fit_votes(voted.where(~failed)).posterior().alias("_good"), failed.alias("_base_failed"))
    return judged.withColumn("_kept", ~F.col("_base_failed") & (F.col("_good") >= min_posterior))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each document of ``docs`` (doc_id, text): what the hard
    limits count, the posterior, and whether the document is kept."""
    votes = F.struct(*[vote.alias(rule) for rule, vote in rule_votes().items()])
    facts = text_facts(docs.select("doc_id", "text")).drop("text").withColumn("_votes", votes)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_votes(store_table(facts, "votes")).select(
        "doc_id",
        *[_fact(c).alias(c) for c in counts],
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
        F.col("_good").alias("good_probability"),
    )


@keeps_columns("text")
def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with the columns they came with."""
    return judge_quality(docs).where("_kept").select(*[F.col(f"`{c}`") for c in docs.columns])
