"""Token counts by greedy longest match, in one pass over the bytes.

The vocabulary's trie has a failure link and a count at every node: where no token
goes on, the link leads to the node that stands for what is left after the greedy
choice, and the count says how many tokens were completed on the way.  Each byte of a
word is therefore read once, and no token is ever built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CACHED_WORDS = 1_000_000
_CACHED_LENGTH = 64


class LongestMatch(dict):
    """Number of tokens in a word, by greedy longest match; words seen are remembered.

    Every single byte is a token of the vocabulary (those that are missing are added),
    so every word can be split."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte -> node; the root is 0
        level, final, parents = [0], {0: False}, {}
        for token in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in token:
                step = node << 8 | byte
                if step not in self.next:
                    self.next[step] = len(final)
                    parents[len(final)] = step
                    final[len(final)] = False
                node = self.next[step]
            final[node] = True
        self.link, self.popped = [0] * len(final), [0] * len(final)
        children: dict[int, list[int]] = {}
        for node, step in parents.items():
            children.setdefault(step >> 8, []).append(node)
        while level := [child for node in level for child in children.get(node, ())]:
            for node in level:
                parent, byte = parents[node] >> 8, parents[node] & 255
                if final[node]:
                    self.popped[node] = 1
                else:
                    back, n = self.link[parent], self.popped[parent]
                    while (back << 8 | byte) not in self.next:
                        n += self.popped[back]
                        back = self.link[back]
                    self.link[node], self.popped[node] = self.next[back << 8 | byte], n

    def __missing__(self, word: bytes) -> int:
        step, link, popped = self.next, self.link, self.popped
        node = n = 0
        for byte in b" " + word:
            while (to := step.get(node << 8 | byte)) is None:
                n += popped[node]
                node = link[node]
            node = to
        while node:
            n += popped[node]
            node = link[node]
        if len(word) <= _CACHED_LENGTH:
            self[word] = n
        return n

    def count(self, text: bytes) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, text.split()))


@lru_cache(1)
def _matcher(path: str) -> LongestMatch:
    with open(path, "rb") as lines:
        return LongestMatch(base64.b64decode(line.split()[0]) for line in lines)


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``n_tokens`` for each row of ``docs`` (doc_id, text).

    Words are runs of characters other than blank and the controls from tab to carriage
    return; each is matched together with a blank before it, as the vocabulary writes the
    start of a word.  A null, empty or blank text has 0 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = _matcher(path)
        for batch in batches:
            n = np.fromiter((match.count(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n)], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")
