"""Hashes of words and word shingles for whole Arrow columns of text.

A word is a run of bytes other than space and the controls from tab to carriage
return; A to Z count as a to z.  Hashes are 63-bit, so that they sort alike as
signed and unsigned numbers, and they are the same in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BLOCK = 1 << 20
_SLICE_BYTES = 4 << 20
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on, n of them at least, modulo 2 to the 64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, _BLOCK + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, as splitmix64 does at its end."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, texts: str) -> Iterator[pa.RecordBatch]:
    """The batch in pieces whose ``texts`` are of bounded size together, or that are one row."""
    length = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(length) // _SLICE_BYTES, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text starts; the last entry is the end."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and for each text the number of its first
    word (one entry more than texts).  Null texts have no words."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    data, bounds = _bytes(texts.fill_null(""))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = _SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    before = border[:-1].copy()
    before[1:] |= space[:-1]
    after = border[1:].copy()
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):  # blocks of whole words, so that memory stays bounded
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        a, b = starts[i], ends[j - 1]
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE[data[a:b]] * _power(_BASE, b - a)[: b - a], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * _power(_INVERSE, b - a)[starts[i:j] - a]
        i = j
    return mix(hashes), starts, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words within each text, in order, and where each text's
    begin.  A text of fewer words has one shingle, all its words; without words none."""
    n, counts = len(words), np.diff(bounds)
    sums = np.zeros(n, np.uint64)
    whole = np.repeat(bounds[1:], counts) - np.arange(n) >= k
    for j in range(k):
        if n > j:
            sums[: n - j] += mix(words[j:] + np.uint64(j + 1)) * np.uint64(2 * j + 3)
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        a, b = bounds[i], bounds[i + 1]
        steps = np.arange(1, b - a + 1, dtype=np.uint64)
        sums[a] = (mix(words[a:b] + steps) * (steps * np.uint64(2) + np.uint64(1))).sum(dtype=np.uint64) + np.uint64(b - a)
        whole[a] = True
    sizes = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    return (mix(sums[whole]) >> np.uint64(1)).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])


def character_places(texts: pa.Array, rows: np.ndarray, places: np.ndarray, word_end: bool = False) -> np.ndarray:
    """Code points before the given bytes (as :func:`word_hashes` counts them) within the texts of
    the given rows; with ``word_end`` up to the end of the word that begins there."""
    data, bounds = _bytes(texts.fill_null(""))
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    if word_end:
        stops = np.union1d(np.flatnonzero(_SPACE[data]), bounds)
        places = stops[np.searchsorted(stops, places, "right")] if len(places) else places
    return (before[places] - before[bounds[rows]]).astype(np.int64)
