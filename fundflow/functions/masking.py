"""Keyed replacements for identifiers and names, computed from each value alone.

The same key gives a value the same replacement in every table and on every day, so copies made
apart still join, and no table of replacements has to be kept or shuffled.  Numbers are permuted
among those of their length; texts become digests.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.text import first_token, strip

ROUNDS = 8
MOST_DIGITS = 18
TEXT_LENGTH = 32
OTHER_LENGTH = 13
# Halves of numbers up to this have their digests kept (4 MB for each step).
MOST_KEPT = 10**6


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *parts), 256)


def _drawn(key: str, digits: int, step: int, halves: np.ndarray, modulus: int) -> np.ndarray:
    start = f"{key}:{digits}:{step}:".encode()
    digests = b"".join([sha256(start + b"%d" % half).digest()[:8] for half in halves.tolist()])
    return ((np.frombuffer(digests, ">u8") >> 4) % modulus).astype(np.int64)


@lru_cache(maxsize=4 * MOST_DIGITS)
def _table(key: str, digits: int, step: int, size: int) -> np.ndarray:
    """What one step draws for each half, filled in as needed."""
    return np.full(size, -1, np.int32)


def _changes(key: str, digits: int, step: int, halves: np.ndarray, size: int, modulus: int) -> np.ndarray:
    """What a step adds for each of ``halves``, which are less than ``size``.

    Short halves recur in most batches of rows, so their digests are kept.
    """
    if size > MOST_KEPT:
        found, at = np.unique(halves, return_inverse=True)
        return _drawn(key, digits, step, found, modulus)[at]
    table = _table(key, digits, step, size)
    new = np.unique(halves[table[halves] < 0])
    table[new] = _drawn(key, digits, step, new, modulus)
    return table[halves].astype(np.int64)


def _stirred(numbers: np.ndarray, digits: int, key: str, back: bool = False) -> np.ndarray:
    """A keyed permutation of the numbers with so many digits (a Feistel network), or its inverse.

    Each round adds a digest of one half of the digits to the other half.
    """
    high, low = 10 ** (digits // 2), 10 ** (digits - digits // 2)
    left, right = np.divmod(numbers, low)
    sign = -1 if back else 1
    for step in range(1, ROUNDS + 1)[::sign]:
        if step % 2 == 0:
            left = (left + sign * _changes(key, digits, step, right, low, high)) % high
        else:
            right = (right + sign * _changes(key, digits, step, left, high, low)) % low
    return left * low + right


def places(spark: SparkSession, values: Sequence[str], key: str) -> dict[str, int]:
    """Where the permutation puts the few numbers that :func:`masked_number` has to keep."""
    return {v: int(_stirred(np.array([int(v)]), len(v), key)[0]) for v in values}


def _replaced(numbers: np.ndarray, digits: int, key: str, kept: Mapping[str, int]) -> np.ndarray:
    """For each number the next one on the circle of permuted numbers that is not kept."""
    passed = [place for v, place in kept.items() if len(v) == digits]
    place = (_stirred(numbers, digits, key) + 1) % 10**digits
    for _ in passed:
        place = np.where(np.isin(place, passed), (place + 1) % 10**digits, place)
    return _stirred(place, digits, key, back=True)


def masked_numbers(texts: pa.Array, key: str, kept: Mapping[str, int]) -> pa.Array:
    """:func:`masked_number` for a batch of texts; each different one is replaced once."""
    coded = pc.dictionary_encode(texts)
    found = coded.dictionary
    digits = np.where(pc.match_substring_regex(found, f"^[0-9]{{1,{MOST_DIGITS}}}$").to_numpy(zero_copy_only=False)
                      & ~pc.is_in(found, pa.array([*kept], pa.string())).to_numpy(zero_copy_only=False), pc.utf8_length(found), 0)
    parts, rows = [pa.array([], pa.string())], [np.zeros(0, np.int64)]
    for n in np.unique(digits).tolist():
        rows.append(np.flatnonzero(digits == n))
        values = found.take(pa.array(rows[-1]))
        if n:
            numbers = _replaced(values.cast(pa.int64()).to_numpy(), n, key, kept)
            parts.append(pc.utf8_lpad(pa.array(numbers).cast(pa.string()), width=n, padding="0"))
        else:
            parts.append(pa.array([t if t == "" or t in kept else sha256(f"{key}:text:{t}".encode()).hexdigest()[:OTHER_LENGTH]
                                   for t in values.to_pylist()], pa.string()))
    return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(rows)))).take(coded.indices)


def masked_number(text: Column, key: str, kept: Mapping[str, int]) -> Column:
    """Another number of the same length; different numbers get different ones, and none its own.

    The permuted numbers form a circle.  Each is replaced by the next one on it, passing over the
    ``kept`` numbers (from :func:`places`), which stay.  Texts other than 1 to 18 digits get 13
    characters of a digest, and empty ones stay.
    """
    def run(texts: pa.Array) -> pa.Array:
        return masked_numbers(texts, key, kept)

    return F.arrow_udf(run, "string")(text)


def masked_text(text: Column, key: str, tokens: Sequence[str] = ()) -> Column:
    """A digest of the text, after the first of ``tokens`` that it holds."""
    return F.concat_ws(" ", first_token(text, tokens), F.left(_digest(key, F.lit("text"), text), F.lit(TEXT_LENGTH)))


def within_spaces(value: Column, change: Callable[[Column], Column]) -> Column:
    """``value`` with ``change`` made to what stands between its outer spaces; NULLs and blanks stay."""
    text = strip(value)
    return F.when(text == "", value).otherwise(F.replace(value, text, change(text)))
