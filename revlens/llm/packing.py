"""Tokenised documents packed into training sequences of fixed length.

Which documents share a sequence is decided by a grouping genetic algorithm: a
solution is a set of whole sequences, crossover takes over the best-filled ones of one
parent, keeps those of the other that need no document twice, and puts the displaced
documents where they fit best.

Documents are dealt to shards of bounded size.  Several islands evolve solutions for
each shard and exchange their best ones after every epoch.  What stands in sequences
with room left afterwards is dealt anew, across shards, and packed again.
"""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import store_table

SEQUENCE_TOKENS = 1024
SHARD_PIECES = 2000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
END_OF_TEXT = "<|endoftext|>"
DOCUMENT_END = 2

# The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space other than blank and newline: words next to it are not tokenised one by one.
_OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_WORD = re.compile("[ \n]*[^ \n]+|[ \n]+")
_CACHED_WORDS = 1_000_000


class _WordTokens(dict):
    """Ids of words seen so far, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text or _OTHER_SPACE.search(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if len(self) > _CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, _WORD.findall(text)))


@lru_cache(1)
def _tokens(path: str) -> _WordTokens:
    return _WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``limit`` tokens of each document's ids, the end mark included:
    doc_id, piece, start, length, ids_crc32.  Only the first piece of a document may be
    shorter than the limit.  ``shard`` and ``item`` number the shorter pieces; whole ones
    have a null shard, and an item that no other whole piece has."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([DOCUMENT_END], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, dealt, whole = _tokens(path), 0, 0
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop, piece = 0, n % limit or limit, 0
                while start < n:
                    length, crc = stop - start, zlib.crc32(ids[4 * start : 4 * stop])
                    if length < limit:
                        rows.append((doc_id, piece, start, length, crc, first + dealt // SHARD_PIECES, dealt % SHARD_PIECES))
                        dealt += 1
                    else:
                        rows.append((doc_id, piece, start, length, crc, None, first + whole))
                        whole += 1
                    start, stop, piece = stop, stop + limit, piece + 1
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names, dtype=object), schema, preserve_index=False)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "item"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds)))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, shard long, item long"
    )


def best_fit(bins: list[list[int]], displaced: Counter, limit: int) -> list[list[int]]:
    """Puts the displaced lengths, longest first, where the least room is left over; a
    new sequence is opened where none has room.  ``bins`` is changed and returned."""
    rooms: dict[int, list[list[int]]] = {}
    open_rooms = 0  # bit r is set if a sequence has room r
    for b in bins:
        if r := limit - sum(b):
            rooms.setdefault(r, []).append(b)
            open_rooms |= 1 << r
    for length in sorted(displaced, reverse=True):
        for _ in range(displaced[length]):
            fitting = open_rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                b = rooms[room].pop()
                if not rooms[room]:
                    open_rooms ^= 1 << room
            else:
                room, b = limit, []
                bins.append(b)
            b.append(length)
            if left := room - length:
                rooms.setdefault(left, []).append(b)
                open_rooms |= 1 << left
    return bins


def _cost(bins: list[list[int]], limit: int) -> tuple[int, float]:
    """Fewer sequences first; then fuller ones beside emptier ones."""
    return len(bins), -sum((sum(b) / limit) ** 2 for b in bins)


def crossover(one: list[list[int]], other: list[list[int]], lengths: Counter, limit: int, rng: random.Random) -> list[list[int]]:
    left, child = lengths.copy(), []
    best = sorted(one, key=lambda b: -sum(b) + rng.random() * limit / 50)
    for b in [*best[: max(1, int(len(best) * rng.uniform(0.3, 0.9)))], *sorted(other, key=lambda b: -sum(b))]:
        if sum(b) * 50 >= limit * 49 and all(left[x] >= n for x, n in Counter(b).items()):
            left.subtract(b)
            child.append(list(b))
    return best_fit(child, +left, limit)


def evolve(lengths: list[int], elites: list[list[list[int]]], limit: int, seed: int, generations: int = GENERATIONS) -> list[list[int]]:
    """The best set of sequences found for ``lengths``, starting from the elites that came
    from other islands, if any."""
    rng, counts = random.Random(seed), Counter(lengths)
    people = list(elites)
    while len(people) < 4:
        part = [x for x in counts.elements() if rng.random() < 0.3] if people else []
        people.append(best_fit(best_fit([], Counter(part), limit), counts - Counter(part), limit))
    people.sort(key=lambda p: _cost(p, limit))
    fewest = -(-sum(lengths) // limit)
    for _ in range(generations):
        if len(people[0]) <= fewest:
            break
        one, other = rng.sample(people, 2)
        people[-1] = crossover(one, other, counts, limit, rng)
        people.sort(key=lambda p: _cost(p, limit))
    return people[0]


def pack_shards(items: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``items`` (shard, item, length, all shorter than the limit; at most some thousands a
    shard) with ``bin``, ``offset`` and the bin's ``fill``."""
    def epoch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            best = []
            for r in x.itertuples():
                elites = [e for e in ([[int(x) for x in b] for b in e] for e in r.elites) if e != [[0]]]
                best.append(evolve([int(x) for x in r.lengths], elites, limit, hash((r.shard, r.island, len(elites)))))
            yield pd.DataFrame({"shard": x.shard, "island": x.island, "lengths": x.lengths, "best": best})

    islands = (
        items.groupBy("shard")
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths"))
        # No elite yet, but no empty list either: reading nested lists that are all empty can crash a worker.
        .withColumn("elites", F.array(F.array(F.array(F.lit(0)))))
    )
    for _ in range(EPOCHS):
        evolved = islands.select("shard", "lengths", "elites", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")).mapInPandas(
            epoch, "shard long, island int, lengths array<int>, best array<array<int>>"
        )
        islands = evolved.groupBy("shard").agg(
            F.first("lengths").alias("lengths"), F.transform(F.array_sort(F.collect_list(F.struct(F.size("best").alias("n"), "island", "best"))), lambda e: e["best"]).alias("elites")
        )
    bins = islands.select("shard", F.posexplode(F.col("elites")[0]).alias("bin", "b"))
    places = bins.select(
        "shard",
        "bin",
        F.aggregate("b", F.lit(0), lambda n, x: n + x).alias("fill"),
        F.posexplode("b").alias("k", "length"),
        F.col("b"),
    ).select("shard", "bin", "fill", F.col("length").cast("long").alias("length"), F.aggregate(F.slice("b", F.lit(1), F.col("k")), F.lit(0).cast("long"), lambda n, x: n + x).alias("offset"))
    # Pieces of one length are alike: the n-th of them takes the n-th place for that length.
    alike = Window.partitionBy("shard", "length")
    return items.withColumn("_n", F.row_number().over(alike.orderBy("item"))).join(
        places.withColumn("_n", F.row_number().over(alike.orderBy("bin", "offset"))), ["shard", "length", "_n"]
    ).drop("_n")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document (doc_id, text) with its place: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset.

    A null text counts as empty and has its end mark alone.  Repeated rows are packed as
    often as they come; their pieces differ in place only."""
    pieces = store_table(token_pieces(docs, tokenizer_dir), "pieces")
    short = pieces.where(F.col("shard").isNotNull())
    first = store_table(pack_shards(short.select("shard", "item", "length")), "packed")
    full = F.col("fill") >= SEQUENCE_TOKENS - SEQUENCE_TOKENS // 64
    loose = first.where(~full)
    shards = loose.agg(F.ceil(F.count(F.lit(1)) / SHARD_PIECES)).first()[0] or 1
    # Numbered from -1 down, so that no number meets one of the first deal.
    again = loose.select(
        (-1 - F.pmod(F.xxhash64("shard", "item"), F.lit(shards))).alias("shard"), F.struct("shard", "item").alias("item"), "length"
    )
    second = pack_shards(again).select("item.shard", "item.item", F.col("shard").alias("group"), "bin", "offset")
    placed = first.where(full).select("shard", "item", F.col("shard").alias("group"), "bin", "offset").unionByName(second)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # Three ranges of numbers: short pieces of the first deal, of the second, and whole pieces.
    number = F.when(F.col("group") >= 0, F.col("group") * 2 * SHARD_PIECES + F.col("bin") * 2).otherwise(F.col("group") * 2 * SHARD_PIECES + F.col("bin"))
    packed = short.join(placed, ["shard", "item"]).select(*columns, number.alias("sequence_id"), "offset")
    alone = pieces.where(F.col("shard").isNull())
    return packed.unionByName(alone.select(*columns, (F.col("item") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
