"""Toxic texts, by abusive words that are learned from labelled texts and found even if misspelled.

Words and word stems that stand in many different places of toxic texts, and hardly ever in
others, make the lexicon.  It is a trie; a text's words are matched against it by a Levenshtein
automaton that runs through the trie, so that one wrong, missing or extra letter does no harm.
Terms whose look-alikes are ordinary words are matched exactly.  The words around a match tell
whether it is somebody's own abuse or quoted, and a logistic model of both counts gives the score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import checked_broadcast, store_table

TOXIC_FROM = 0.7
SHORTEST_STEM = 4
SHORTEST_TOLERANT = 5  # letters; a shorter term is too close to other words
LEAST_PRECISION = 0.8  # share of the labelled texts with a term that are toxic
# A term is in one toxic text of a thousand at least, so the lexicon has at most a thousand times as
# many entries as a toxic text has words and stems, whatever the size of the corpus.
LEAST_SHARE = 1e-3
CERTAINTY = 3.0  # in nats, beyond what chance gives the luckiest of all words
WINDOW = 6  # words on both sides of a match that tell quotation from abuse
# Words that report what somebody else said, in English, German, French and Spanish.
REPORTING = frozenset("said says called calls wrote writes quoted quote sagte nannte schrieb dit appelle écrit dijo llamó escribió".split())
QUOTES = frozenset("\"“”„«»‟")

_WORD = re.compile(r"[^\W\d_]+")
_PLACES = 63  # bits of the sketch of a word's surroundings
_MOST_WORDS = 500_000
_END = ""


class Lexicon:
    """Abusive terms as a trie.  A term that ends in a blank is a whole word, any other the beginning
    of words.  ``tolerant`` terms may have one letter wrong, missing or too many."""

    def __init__(self, terms: list[str], tolerant: set[str]):
        self.exact: dict = {}
        self.rough: dict = {}
        self.seen: dict[str, str | None] = {}
        for term in terms:
            for trie in (self.exact, self.rough) if term in tolerant else (self.exact,):
                for letter in term:
                    trie = trie.setdefault(letter, {})
                trie[_END] = term

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}}

    def term_of(self, word: str) -> str | None:
        """The term that the lower-case word stands for, if any."""
        if word not in self.seen:
            if len(self.seen) > _MOST_WORDS:
                self.seen.clear()
            self.seen[word] = self.accepted(word) or self.look_alike(word)
        return self.seen[word]

    def accepted(self, word: str) -> str | None:
        """The term that the word is or begins with, letter by letter."""
        return self._accepted(self.exact, word + " ", 0, 0)

    def look_alike(self, word: str) -> str | None:
        """A tolerant term that is within one letter of the word or its beginning."""
        return self._accepted(self.rough, word + " ", 0, 1) if len(word) >= SHORTEST_TOLERANT - 1 else None

    def _accepted(self, node: dict, word: str, read: int, left: int) -> str | None:
        """The automaton's state is the number of letters read and of edits left; the trie's
        node is what has been matched so far."""
        if _END in node:
            return node[_END]
        if read < len(word) and (child := node.get(word[read])) and (term := self._accepted(child, word, read + 1, left)):
            return term
        if left and read < len(word):
            if term := self._accepted(node, word, read + 1, 0):
                return term
            for letter, child in node.items():
                if letter != " " and (term := self._accepted(child, word, read + 1, 0) or self._accepted(child, word, read, 0)):
                    return term
        return None


def _vocabulary(labelled: DataFrame) -> DataFrame:
    """For each word of the ``labelled`` texts (text, toxic): the toxic and the clean texts that have it, and a
    sketch of the pairs of neighbours it has in toxic ones."""
    schema = pa.schema([("word", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64()), ("places", pa.int64())])

    def flush(counts: tuple[dict, dict, dict]) -> pa.RecordBatch:
        toxic, clean, places = counts
        words = list(toxic.keys() | clean.keys())
        columns = [words, *([c.get(w, 0) for w in words] for c in (toxic, clean, places))]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = toxic, clean, places = defaultdict(int), defaultdict(int), defaultdict(int)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = _WORD.findall((text.as_py() or "").lower())
                for word in set(words):
                    (toxic if label else clean)[word] += 1
                if label:
                    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                        places[word] |= 1 << crc32(f"{before} {after}".encode()) % _PLACES
                if len(toxic) + len(clean) > _MOST_WORDS:
                    yield flush(counts)
                    for c in counts:
                        c.clear()
        yield flush(counts)

    words = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long, places long")
    return words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("places").alias("places"))


def _longest_shared(times: dict[str, int]) -> list[str]:
    """Of nested beginnings (with the texts they are in) the longest that nine in ten of its texts share."""
    longer: dict[str, int] = defaultdict(int)
    for term, n in times.items():
        longer[term[:-1]] = max(longer[term[:-1]], n)
    chosen: set[str] = set()
    for term in sorted(times, key=len):
        if longer[term] < 0.9 * times[term] and not any(term[:k] in chosen for k in range(1, len(term))):
            chosen.add(term)
    return sorted(chosen)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The terms that tell toxic from other texts of ``labelled`` (text, toxic 0 or 1).

    A term must stand in so many different places that chance, which puts a place into a toxic text as often
    as texts are toxic, would hardly give that to any word.  Places and not texts are counted for it,
    because copies of a text repeat theirs.  Without toxic or without clean texts the lexicon is empty."""
    n, n_toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return Lexicon([], set())
    words = store_table(_vocabulary(labelled), "vocabulary")
    least_places = (math.log(words.count() + 1) + CERTAINTY) / math.log(n / n_toxic)
    beginnings = F.when(F.length("word") >= SHORTEST_STEM, F.transform(F.sequence(F.lit(SHORTEST_STEM), F.length("word")), lambda k: F.substring("word", F.lit(1), k)))
    terms = F.explode(F.concat(F.array(F.concat("word", F.lit(" "))), F.coalesce(beginnings, F.array().cast("array<string>"))))
    counts = words.select(terms.alias("term"), "toxic", "clean", "places").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("places").alias("places")
    )
    telling = counts.where(
        (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean")))
        & (F.col("toxic") >= LEAST_SHARE * n_toxic)
        & (F.bit_count("places") >= min(least_places, 0.9 * _PLACES))
    )
    chosen = _longest_shared(dict(telling.select("term", "toxic").collect()))
    tolerant = {t for t in chosen if len(t.strip()) >= SHORTEST_TOLERANT}
    return Lexicon(chosen, tolerant - _ordinary(words, Lexicon(chosen, tolerant)))


def _ordinary(words: DataFrame, lexicon: Lexicon) -> set[str]:
    """The terms whose look-alikes among the ``words`` are not abusive in four texts of five."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [None if lexicon.accepted(w) else lexicon.look_alike(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), batch.column(1), batch.column(2)], ["term", "toxic", "clean"])

    alike = words.select("word", "toxic", "clean").mapInArrow(look, "term string, toxic long, clean long").where("term IS NOT NULL")
    totals = alike.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return {r["term"] for r in totals.where(F.col("toxic") < LEAST_PRECISION * (F.col("toxic") + F.col("clean"))).collect()}


def _matches(text: str, lexicon: Lexicon) -> list[tuple[int, int, str, bool]]:
    """Start, end and term of every match in the text, and whether it is quoted: between quotation marks or
    after a word that reports speech, within the window."""
    if not any(lexicon.term_of(w) for w in set(_WORD.findall(text.lower()))):
        return []
    words, found = list(_WORD.finditer(text)), []
    for i, word in enumerate(words):
        if term := lexicon.term_of(word.group().lower()):
            near = words[max(0, i - WINDOW) : i]
            before = text[near[0].start() - 1 if near and near[0].start() else 0 : word.start()]
            after = text[word.end() : words[min(i + WINDOW, len(words) - 1)].end() + 1]
            marked = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
            found.append((word.start(), word.end(), term.strip(), marked or any(w.group().lower() in REPORTING for w in near)))
    return found


def find_abuse(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and ``matches`` (start, stop, term, quoted) for each row of ``docs`` (doc_id, text).
    Null and empty texts have none."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("term", pa.string()), ("quoted", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = kind.value_type.names
        for batch in batches:
            found = [[dict(zip(names, m)) for m in _matches(t.as_py() or "", lexicon)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "matches"])

    schema = "doc_id long, matches array<struct<start: long, stop: long, term: string, quoted: boolean>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, schema)


def _evidence() -> list[Column]:
    """What the model sees of a text: how much abuse is its own, and how much is quoted."""
    quoted = F.size(F.filter("matches", lambda m: m["quoted"]))
    return [F.log1p(F.size("matches") - quoted), F.log1p(quoted)]


def _score(found: DataFrame, labels: DataFrame) -> Column:
    """The probability of label 1, by a logistic model fitted to the labelled rows of ``found``."""
    own, quoted = _evidence()
    seen = found.join(checked_broadcast(labels), "doc_id").groupBy(own.alias("own"), quoted.alias("quoted"), F.col("toxic").cast("double").alias("label"))
    rows = store_table(seen.agg(F.count(F.lit(1)).cast("double").alias("n")), "evidence")
    n, n_toxic = rows.agg(F.sum("n"), F.sum(F.col("n") * F.col("label"))).first()
    if not n or n_toxic in (0, n):
        return F.lit(float(bool(n_toxic)))
    model = LogisticRegression(weightCol="n", regParam=1e-4).fit(rows.select(array_to_vector(F.array("own", "quoted")).alias("features"), "label", "n"))
    # Rounded, so that the order of sums shows in no score.
    a, b, c = (F.lit(round(float(x), 6)) for x in (*model.coefficients, model.intercept))
    return 1 / (1 + F.exp(-(a * own + b * quoted + c)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) for each row of ``docs`` (doc_id, text),
    with its ``matches``, learned from ``labels`` (doc_id, toxic).

    Rows without a label, and labels that are null or of no document, teach nothing.  Texts
    without words get the score of texts without abuse.  If all labels are equal, so are all scores:
    that label, or 0 if there is none.  Rows that share an id are scored by their own texts."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    lexicon = learn_lexicon(texts.join(checked_broadcast(labels), "doc_id"))
    found = store_table(find_abuse(docs, lexicon), "abuse")
    scored = found.withColumn("score", _score(found, labels))
    return scored.select("doc_id", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "matches")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`toxicity_scores` learned from two thirds of the labels.  The other third is ``held_out``, by a
    checksum of the document's id, and can test the scores."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    scored = toxicity_scores(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
