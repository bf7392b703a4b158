"""Stretches of text that repeat themselves: the same words again and again.

A run is a stretch of words with a period: words one period apart are identical. It
cannot be extended to either side, its period is its smallest, and it is at least
12 words and two periods long.

Runs are found by seeds. In a run with period q, at least max(12 - q, q) words in a
row reappear q words later. So 6-word groups find every period below 12, 12-word
groups every period from 12 to 23, and so on, the groups doubling with the period.
Each pair of equal groups at a suitable distance is a seed, which is extended along
its diagonal, that is, with the distance kept. A table of how far each distance has
been followed saves extending the same stretch again. Longer groups are looked for
only where both halves repeat, so text without repetitions costs one pass.

A group that itself consists of repetitions has very many copies nearby. They form
a chain with small steps. At the left end of a run, the group there or its copy is
always the first of its chain (else the run could be extended), so only pairs with
a first member are needed, and their number stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import words as wd

LEAST_WORDS = 12
_PIECE = 1 << 16


def _pairs(place: np.ndarray, group: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal groups of ``size`` words, ``low`` to ``high`` - 1 apart: the place of the first, and the distance."""
    key = group * (place.max(initial=0) + high + 1) + place
    step = np.diff(key, prepend=-high)
    begins = step > size // 2
    chain, firsts = np.cumsum(begins), np.flatnonzero(begins)
    if low == 1:
        chain, firsts = np.arange(len(key)), np.arange(len(key))

    def partners(start, end):
        start, end = np.searchsorted(key, key[firsts] + start), np.searchsorted(key, key[firsts] + end)
        return np.repeat(firsts, end - start), wd.ranges(start, end - start)

    left, right = partners(low, high)
    if low > 1:
        later, earlier = partners(1 - high, 1 - low)
        left, right = np.concatenate([left, earlier]), np.concatenate([right, later])
    apart = chain[left] != chain[right]
    left, right = left[apart], right[apart]
    return place[left], place[right] - place[left]


def _seeds(hashes: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of seeds, by rising distance; of seeds in a row, the first."""
    size, low = LEAST_WORDS // 2, 1
    key = wd.hash_groups(hashes, size)
    place = np.flatnonzero(doc[:len(key)] == doc[size - 1:])
    key = key[place] ^ (doc[place].astype(np.uint64) << np.uint64(40))
    while len(place):
        order = np.argsort(key, kind="stable")
        key, place = key[order], place[order]
        new = np.diff(key, prepend=~key[:1]) != 0
        repeated = ~(new & np.append(new[1:], True))
        place, group = place[repeated], np.cumsum(new)[repeated]
        start, distance = _pairs(place, group, size, low, 2 * size)
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        alone = (np.diff(distance, prepend=0) != 0) | (np.diff(start, prepend=-2) > 1)
        yield start[alone], distance[alone]
        groups = np.zeros(len(hashes) + size, np.int64)
        groups[place] = group
        half = groups[place + size]
        key, place = (group * (len(hashes) + 1) + half)[half > 0], place[half > 0]
        size, low = 2 * size, 2 * size


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many values at the start are equal."""
    done, piece = 0, 64
    while done < len(left):
        same = left[done:done + piece] == right[done:done + piece]
        if not same.all():
            return done + int(same.argmin())
        done, piece = done + len(same), min(2 * piece, _PIECE)
    return done


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of every run of each text, by start, then period."""
    sizes = wd.lengths(texts)
    hashes, doc = wd.hash_words(texts), np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    found: dict[tuple[int, int], int] = {}
    for starts, distances in _seeds(hashes, doc):
        furthest: dict[int, int] = {}
        for at, period in zip(starts.tolist(), distances.tolist()):
            if at < furthest.get(period, 0):
                continue
            end = int(ends[doc[at]])
            begin = end - int(sizes[doc[at]])
            after = at + _agreement(hashes[at:end - period], hashes[at + period:end])
            before = at - _agreement(hashes[begin:at][::-1], hashes[begin + period:at + period][::-1])
            furthest[period] = after
            stretch = before, after + period
            # A stretch known with a smaller period has this one as a multiple.
            if after - before >= max(LEAST_WORDS - period, period) and stretch not in found:
                found[stretch] = period
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in sorted(found.items(), key=lambda run: (run[0][0], run[1])):
        of = int(doc[start])
        runs[of].append((start - int(ends[of] - sizes[of]), end - start, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def collapse_repetitions(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, runs (start, length and period of each, in words) and text, with every run cut to one period.

    One row per row of ``docs``, repeated rows included; ids may be of any type or
    null. A null or blank text has no words and no runs. An empty table gives an
    empty result; other columns are ignored.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def cut(texts: pd.Series) -> pd.DataFrame:
        runs, kept = [], []
        for _, group in wd.slices(pa.array(texts, pa.string())):
            for words, found in zip(group, find_runs(group)):
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                kept.append(b" ".join(collapse(words, found)).decode())
        return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "text": pd.Series(kept, dtype=object)})

    return docs.select(docs[doc_id].alias("doc_id"), cut(docs[text]).alias("cut")).select("doc_id", "cut.*")
