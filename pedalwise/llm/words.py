"""Vectorised word, shingle and window hashes over whole Arrow columns of text.

A word is a maximal run of bytes other than the space and the control characters 0x09 to 0x0D.
Text is hashed as one byte array for many documents at once: prefix sums of ``byte * base**i``
give the polynomial hash of any span by one subtraction and one multiplication, so no Python
object is made per word. All arithmetic is modulo 2**64 and a bit mixer follows every polynomial,
because the low bits of a plain polynomial are weak.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BYTES_AT_ONCE = 512 << 10

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of consecutive documents: ``hashes[first[i]:first[i + 1]]`` belong to document i."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1024), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * _BYTES_AT_ONCE:
            _powers[base] = have
    return have[:n]


def span_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray, base: int = _BASE) -> np.ndarray:
    """64-bit hash of every span ``values[start:stop]``; equal spans hash alike wherever they lie."""
    n = len(values)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers_of(base, n), out=prefix[1:])
    inverse = _powers_of(pow(base, -1, 1 << 64), n + 1)
    return mix((prefix[stop] - prefix[start]) * inverse[start] + (stop - start).astype(np.uint64))


def text_chunks(texts: pa.Array, limit: int = _BYTES_AT_ONCE) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole documents of about ``limit`` bytes.

    Yields the rows, their UTF-8 bytes and the documents' offsets in them. Null texts are empty.
    A single longer document is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield slice(at, to), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The word hashes of every document in ``texts``, a few megabytes of text at a time.

    ``lower`` folds A-Z to a-z first. Null, empty and blank texts have no words.
    """
    for rows, data, offsets in text_chunks(texts):
        if lower:
            data = _LOWER[data]
        inside = ~_IS_SPACE[data]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        edges = offsets[1:-1]
        edges = edges[edges < len(data)]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        start = np.flatnonzero(inside & ~before)
        stop = np.flatnonzero(inside & ~after) + 1
        yield Words(rows, span_hashes(data, start, stop), np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive entries of ``words`` (empty if there are fewer)."""
    start = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, start, start + size)


def windows_within(first: np.ndarray, size: int) -> np.ndarray:
    """For each start of ``size`` consecutive words: whether all of them are in one document."""
    owner_end = np.repeat(first[1:], np.diff(first))
    starts = np.arange(max(0, len(owner_end) - size + 1))
    return starts + size <= owner_end[:len(starts)]


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct runs of ``size`` words, as (document's place, sorted hashes).

    A document with fewer words has one shingle, its whole sequence; one without words has none.
    """
    count = np.diff(words.first)
    whole = windows_within(words.first, size)
    owner = np.repeat(np.arange(len(count)), count)[:len(whole)][whole]
    hashes = window_hashes(words.hashes, size)[whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        owner = np.concatenate([owner, short])
        hashes = np.concatenate([hashes, span_hashes(words.hashes, words.first[short], words.first[short + 1])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]
