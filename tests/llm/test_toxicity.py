"""Toxic texts: the automaton against edit distances, and scores of texts that were held out."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from revlens.llm import toxicity
from revlens.llm.toxicity import Lexicon

SYLLABLES = "ba ce di fo gu ha je ki lo mu na re si to vu".split()
DOCS = "doc_id long, text string, score string, toxic string, matches string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_what_is_one_edit_away():
    rng = random.Random(1)
    whole, stems = ["fjorda", "grolnik", "scrump"], ["zwarto"]
    lexicon = Lexicon([*(w + " " for w in whole), *stems], {*(w + " " for w in whole), *stems})
    words = set()
    for word in [*whole, "zwarto", "zwartonka"]:
        for _ in range(400):
            letters = list(word)
            for _ in range(rng.choice([0, 1, 1, 2])):
                place = rng.randrange(len(letters) + 1)
                letters[place : place + rng.choice([0, 1])] = rng.choice(["", "a", "r", "o"])
            words.add("".join(letters))
    for word in words - {""}:
        near = any(distance(word, w) <= 1 for w in whole) or any(distance(word[:k], s) <= 1 for s in stems for k in range(len(word) + 1))
        assert (lexicon.term_of(word) is not None) == (near and len(word) >= 4), word


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.choice([1, 2, 3]))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts; invented insults stand for real ones."""
    rng, docs, labels = random.Random(2), [], []
    insults = ["fjorda", "grolnik", "scrump"]
    for i in range(600):
        words, toxic = prose(rng, 80), i % 5 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    plain = prose(rng, 40)
    docs += [
        (1000, " ".join([*plain[:20], "You fjordda, you grolnk, Scrrump", *plain[20:]])),
        (1001, " ".join([*plain[:20], 'and then "you fjorda, you grolnik, scrump" was all', *plain[20:]])),
        (1002, " ".join(plain)), (1003, None), (1004, ""), (1005, "fjorda " * 50_000), (None, " ".join(plain)), (1002, "scrump fjorda grolnik"),
    ]
    labels += [(1002, None), (None, 1), (5000, 1)]
    table = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in docs], DOCS)
    return table, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(corpus):
    docs, labels = corpus
    rows = toxicity.toxicity_report(docs, labels).join(labels.where("toxic IS NOT NULL"), "doc_id").collect()
    tested = [r for r in rows if r["held_out"]]
    assert len(tested) > 150 and all(r["predicted"] == r["toxic"] for r in tested)


def test_misspelled_and_quoted_abuse(corpus):
    docs, labels = corpus
    rows = toxicity.toxicity_scores(docs, labels).where("doc_id >= 1000 OR doc_id IS NULL").collect()
    assert len(rows) == 8
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] != 1002}
    assert by_id[1000]["predicted"] == 1 and [m["term"] for m in by_id[1000]["matches"]] == ["fjorda", "grolnik", "scrump"]
    assert by_id[1001]["predicted"] == 0 and all(m["quoted"] for m in by_id[1001]["matches"])
    assert by_id[1005]["predicted"] == 1 and len(by_id[1005]["matches"]) == 50_000
    assert by_id[None]["score"] == by_id[1003]["score"] == by_id[1004]["score"] < 0.1
    assert sorted(r["predicted"] for r in rows if r["doc_id"] == 1002) == [0, 1]


def test_without_labels_of_both_kinds(corpus):
    docs, labels = corpus
    few = docs.where("doc_id < 20")
    assert {r["score"] for r in toxicity.toxicity_scores(few, labels.where("toxic = 0")).collect()} == {0.0}
    assert {r["score"] for r in toxicity.toxicity_scores(few, labels.where("toxic = 1")).collect()} == {1.0}
    assert toxicity.toxicity_scores(few.where(F.lit(False)), labels).count() == 0
