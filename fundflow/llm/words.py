"""Hashes of words and word shingles, computed on the bytes of whole batches of texts.

A word is a longest run of bytes that are not ASCII white space; ASCII letters count in lower
case.  Words are hashed straight from the UTF-8 buffer of an Arrow column, a few megabytes of whole
texts at a time, so no Python string is made per word and memory stays bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All ASCII but letters and digits; the bytes of other characters count as letters.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

_ODD_1 = np.uint64(0xBF58476D1CE4E5B9)
_ODD_2 = np.uint64(0x94D049BB133111EB)
_ODD_3 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of texts ``first_text`` and following; text i has words bounds[i] to bounds[i + 1]."""

    first_text: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _ODD_1
    x = (x ^ (x >> np.uint64(27))) * _ODD_2
    return x ^ (x >> np.uint64(31))


def _words(first_text: int, data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> Words:
    solid = ~between[data]
    begins = np.empty(len(data), bool)
    begins[:1] = True
    np.logical_not(solid[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= solid
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Words(first_text, data, starts, starts, none, np.zeros(len(offsets), np.int64))
    firsts = np.flatnonzero(begins[solid])
    letters = _LOWER[data[solid]]
    lengths = np.diff(firsts, append=len(letters))
    place = np.arange(len(letters), dtype=np.uint64) - np.repeat(firsts, lengths).astype(np.uint64)
    hashes = mix(np.add.reduceat(mix((letters + (place << np.uint64(8)) + np.uint64(1)) * _ODD_3), firsts))
    return Words(first_text, data, starts, starts + lengths, hashes, np.searchsorted(starts, offsets))


def blocks_of_words(texts: pa.Array, between: np.ndarray = WHITE_SPACE, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of all ``texts`` in order, in blocks of whole texts; a null text has no words.

    ``between`` tells for each of the 256 bytes whether it separates words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1)
        high = min(high, len(texts))
        yield _words(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], between)
        low = high


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; text borders are the caller's matter."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * _ODD_3 + hashes[k : len(hashes) - n + 1 + k]
    return mix(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Per text its distinct n-word shingles, sorted.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    every = ngrams(words.hashes, n)
    sets = []
    for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if high - low >= n:
            sets.append(np.unique(every[low : high - n + 1]))
        else:
            sets.append(ngrams(words.hashes[low:high], int(high - low)) if high > low else every[:0])
    return sets
