"""Words of texts as numbers: split, hashed, and hashed again in groups of neighbours.

Words are what lies between ASCII white space. Hashing turns a batch of documents
into one array, so that the operators on repeated words work on whole batches at
once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text that are split into words at a time.
SLICE_BYTES = 1 << 21


def slices(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of every text, for some neighbouring texts at a time, with the place of the first.

    A null text has no words.
    """
    start, size, group = 0, 0, []
    for i, text in enumerate(texts.cast(pa.binary())):
        text = text.as_py() or b""
        group.append(text.split())
        size += len(text)
        if size >= SLICE_BYTES:
            yield start, group
            start, size, group = i + 1, 0, []
    if group:
        yield start, group


def hash_words(texts: list[list[bytes]]) -> np.ndarray:
    """A 64-bit hash of every word, text after text."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, sum(map(len, texts)))


def hash_groups(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words, by the place of the first."""
    done, width, power, reach = None, 0, hashes, 1
    while True:
        if size & reach:
            done, width = (power if done is None else _pair(done, width, power)), width + reach
        if 2 * reach > size:
            return done
        power, reach = _pair(power, reach, power), 2 * reach


def _pair(left: np.ndarray, width: int, right: np.ndarray) -> np.ndarray:
    right = right[width:]
    mixed = left[:len(right)] * _SPREAD + right
    mixed ^= mixed >> np.uint64(32)
    return mixed * _FOLD


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, ``count`` values each, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def lengths(texts: Iterable[list[bytes]]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64)
