"""Finding benchmark questions in documents, also with other names and numbers.

Numbers, units and names are replaced by placeholders, so that a question and its
re-parameterised copy have the same template. Windows of template words are hashed
and joined between benchmark and documents. A capitalised word that opens a sentence
may be a name or not, so its windows are hashed both ways. Then the slots are compared: within one
copy, each value of the question must stand for the same value wherever it occurs.
A document is contaminated by an item when such copies cover most of its windows. Short items have too few windows for
that; they are also looked for word for word, by one hash of all their words.

Documents are read once. A bitmap of fixed size, made from the benchmark's window
hashes, drops nearly all other windows before the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources import workspace

WINDOW_WORDS = 5
LEAST_COVERED = 0.8
LEAST_LITERALS = 3
FEW_WINDOWS = 5  # with fewer, one window that differs takes a copy below LEAST_COVERED
LEAST_CONSISTENT = 0.8

# Units of length, mass, volume, time, temperature, speed, data and money.
UNITS = """
mm cm m km in inch inches ft foot feet yd yard yards mile miles metre metres meter meters kilometre kilometres
kilometer kilometers centimetre centimetres centimeter centimeters mg g kg gram grams kilogram kilograms lb lbs pound
pounds oz ounce ounces ton tons tonne tonnes ml l litre litres liter liters gallon gallons s sec second seconds min
minute minutes h hour hours day days week weeks month months year years c f degree degrees celsius fahrenheit kmh mph
kb mb gb tb percent cent cents dollar dollars euro euros usd eur
"""

_NAME_SLOT, _NUMBER_SLOT, _UNIT_SLOT = np.uint64(0x4E), np.uint64(0x2D), np.uint64(0x55)
_FACTOR = 0x9E3779B97F4A7C15
_BUCKET_BITS, _BUCKETS = 32768, 256
_SEGMENT = 1 << 19
_SPACE = re.compile(r"\s")
_EDGES = re.compile(r"^\W+|\W+$")


def _byte_set(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_BLANK = np.arange(256) <= 32
_LETTERS = _byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | (np.arange(256) > 127)
_DIGITS, _STOPS, _CLOSERS = _byte_set(b"0123456789"), _byte_set(b".!?:"), _byte_set(b"\"')]")
_POWERS = np.cumprod(np.full(4096, _FACTOR, np.uint64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _read_words(text: str) -> tuple[np.ndarray, ...]:
    """start, end, hash, is number, is capitalised and ends a sentence, per word.

    Words are runs between blanks that hold a letter or digit; their hash ignores
    case and punctuation. Positions count UTF-8 bytes, so lower case must take as many. Whole arrays are computed at
    once, since a corpus has too many different words to look each of them up.
    """
    raw = text.encode("utf-8", "replace")
    given, lower = np.frombuffer(raw, np.uint8), np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    blank = np.concatenate([[True], _BLANK[given], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[::2], edges[1::2]
    kept = np.flatnonzero(_LETTERS[given])
    first = np.searchsorted(kept, start)
    count = np.searchsorted(kept, end) - first
    real = count > 0
    start, end, first, count = start[real], end[real], first[real], count[real]
    if not len(start):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none > 0, none > 0, none > 0
    place = np.arange(len(kept)) - np.repeat(first, count)
    hashes = _mix(np.add.reduceat((lower[kept].astype(np.uint64) + np.uint64(1)) * _POWERS[place % 4096], first))
    changed = given != lower
    capitals = np.add.reduceat(changed[kept], first, dtype=np.int64)
    lead = kept[first]
    leading = changed[lead] | (changed[np.minimum(lead + 1, len(given) - 1)] & (given[lead] > 127))
    last, before = given[end - 1], given[np.maximum(end - 2, 0)]
    return (start, end, hashes, _DIGITS[given[lead]], leading & (2 * capitals < count) & (count > 1),
            _STOPS[last] | (_CLOSERS[last] & _STOPS[before]))


def _segments(text: str) -> list[str]:
    """``text`` in parts of bounded size, cut at blanks."""
    parts, at = [], 0
    while len(text) - at > _SEGMENT:
        blank = _SPACE.search(text, at + _SEGMENT)
        if blank is None:
            break
        parts.append(text[at:blank.start()])
        at = blank.start()
    return [*parts, text[at:]]


def _groups(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts to be read together, with the number of the first one."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _SEGMENT:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


_UNIT_HASHES = np.sort(_read_words(UNITS)[2])


def _recurring(owner: np.ndarray, hashes: np.ndarray, capital: np.ndarray) -> np.ndarray:
    """Which words are capitalised more than once in their text."""
    out = np.zeros(len(hashes), bool)
    keys = _mix(hashes[capital] + owner[capital].astype(np.uint64) * np.uint64(_FACTOR))
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    out[capital] = count[which] > 1
    return out


def _sequences(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hashes of all runs of so many words."""
    n = len(hashes)
    first = np.ones(1, np.uint64)
    powers = np.cumprod(np.append(first, np.full(n, _FACTOR, np.uint64)))
    inverse = np.cumprod(np.append(first, np.full(n, pow(_FACTOR, -1, 1 << 64), np.uint64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)])
    for length in lengths:
        if length <= n:
            yield length, _mix((sums[length:] - sums[:n - length + 1]) * inverse[:n - length + 1] + np.uint64(length))


def _group_windows(texts: list[str], size: int, wanted: np.ndarray | None,
                   lengths: list[int]) -> Iterator[tuple[int, dict]]:
    """The usable windows of a group of texts, each with the number of its text."""
    joined = "\n".join(texts)
    if len(joined.lower().encode("utf-8", "replace")) != len(joined.encode("utf-8", "replace")):
        texts = ["".join(c if len(c.lower().encode()) == len(c.encode()) else "x" for c in t) for t in texts]
        joined = "\n".join(texts)
    parts = _segments(joined)
    read = [_read_words(part) for part in parts]
    start, end, hashes, number, capital, stops = (np.concatenate([r[i] for r in read]) for i in range(6))
    if not len(start):
        return
    if len(texts) > 1:
        text_ends = np.cumsum([len(t.encode("utf-8", "replace")) + 1 for t in texts])
        owner = np.searchsorted(text_ends, start, "right")
    else:
        owner = np.zeros(len(start), np.int64)
    opening = np.concatenate([[True], owner[1:] != owner[:-1]])
    after_stop = opening | np.roll(stops, 1)
    unit = np.roll(number, 1) & ~opening & ~number
    if unit.any():
        unit[unit] = np.isin(hashes[unit], _UNIT_HASHES)
    capital = capital & ~number & ~unit
    name, either = capital & ~after_stop, capital & after_stop
    template = hashes.copy()
    template[name], template[unit], template[number] = _NAME_SLOT, _UNIT_SLOT, _NUMBER_SLOT
    slots = number | unit | name
    # Other names must leave a benchmark window usable, or a changed copy could never cover it.
    certain = slots | (either & _recurring(owner, hashes, capital)) if wanted is None else slots
    n = max(0, len(hashes) - size + 1)
    sums, open_slots, certain_slots = np.zeros(n, np.uint64), np.zeros(n, np.int8), np.zeros(n, np.int8)
    for i in range(size):
        sums += template[i:i + n] * _POWERS[i]
        open_slots += slots[i:i + n]
        certain_slots += certain[i:i + n]
    at = np.flatnonzero((size - certain_slots >= LEAST_LITERALS) & (owner[:n] == owner[size - 1:][:n]))
    sums, open_slots, named = sums[at], open_slots[at], np.zeros(len(at), np.int64)
    for i in range(size):  # each word that may be a name doubles its windows
        more = np.flatnonzero(either[at + i] & (size - open_slots > LEAST_LITERALS))
        if len(more):
            change = (_NAME_SLOT - template[at[more] + i]) * _POWERS[i]
            sums = np.concatenate([sums, sums[more] + change])
            open_slots = np.concatenate([open_slots, open_slots[more] + np.int8(1)])
            named = np.concatenate([named, named[more] | (1 << i)])
            at = np.concatenate([at, at[more]])
    first_word = np.flatnonzero(opening)
    found = [(at, _mix(sums), named, 0)]
    if wanted is None:
        counts = np.diff(np.append(first_word, len(hashes)))
        usable = np.bincount(owner[at[named == 0]], minlength=len(texts))
        few = usable[owner[first_word]] < FEW_WINDOWS
        lengths = np.unique(counts[few]).tolist()
    for length, values in _sequences(hashes, lengths) if lengths else ():
        within = first_word[few & (counts == length)] if wanted is None else np.flatnonzero(
            owner[:len(values)] == owner[length - 1:])
        found.append((within, values[within], np.zeros(len(within), np.int64), length))
    part_of = np.repeat(np.arange(len(parts)), [len(r[0]) for r in read])
    raws = [part.encode("utf-8", "replace") for part in parts]
    for at, values, named, length in found:
        if wanted is not None:
            bit = values >> np.uint64(41)
            hit = np.flatnonzero(wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            at, values, named = at[hit], values[hit], named[hit]
        ordinal = at - first_word[np.searchsorted(first_word, at, "right") - 1]
        for i, place, value, names in zip(at.tolist(), ordinal.tolist(), values.view(np.int64).tolist(), named.tolist()):
            yield int(owner[i]), {"place": place, "hash": value, "whole": length, "slots": [
                _EDGES.sub("", raws[part_of[j]][start[j]:end[j]].decode("utf-8", "replace")).lower()
                for j in range(i, i + size) if slots[j] or names >> (j - i) & 1] if not length else []}


def template_windows(texts: list[str], size: int = WINDOW_WORDS, wanted: np.ndarray | None = None,
                     lengths: tuple[int, ...] = ()) -> list[list[dict]]:
    """place, hash, whole and slot values of the usable windows of every text.

    A window is usable if enough of its words are not placeholders and, with a
    bitmap of ``wanted`` hashes, if its bit is set. whole is 0 for these. Otherwise
    it is the number of words of a run hashed word for word: a text with few windows
    as a whole or, with a bitmap, any run as long as one of ``lengths``.
    """
    out: list[list[dict]] = [[] for _ in texts]
    for first, group in _groups(texts):
        for i, window in _group_windows(group, size, wanted, list(lengths)):
            out[first + i].append(window)
    return out


def _windows_column(text: Column, size: int, bitmap=None, lengths: tuple[int, ...] = ()) -> Column:
    """An array of place, hash, whole and slot values for the usable windows of ``text``."""

    @F.pandas_udf("array<struct<place: int, hash: long, whole: int, slots: array<string>>>")
    def windows(texts: pd.Series) -> pd.Series:
        wanted = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        return pd.Series(template_windows(texts.tolist(), size, wanted, lengths), dtype=object)

    return windows(F.coalesce(text, F.lit("")))


def _hash_bitmap(windows: DataFrame) -> bytes:
    """One bit per value of the hashes' top 23 bits: 1 MB, however large the benchmark."""
    top = F.shiftrightunsigned("hash", 41)
    parts = (windows.groupBy(F.shiftright(top, 15).cast("int").alias("bucket"))
             .agg(F.bitmap_construct_agg(top.bitwiseAND(F.lit(_BUCKET_BITS - 1))).alias("bits")).collect())
    out = bytearray(_BUCKETS * _BUCKET_BITS // 8)
    for part in parts:
        start = part.bucket * (_BUCKET_BITS // 8)
        out[start:start + len(part.bits)] = part.bits
    return bytes(out)


def _contrary_pairs(every: Column, pairs: Column) -> Column:
    """The ``pairs`` whose asked value stands for another given value in more windows."""
    ranked = F.transform(pairs, lambda p: F.struct(
        p["asked"].alias("asked"), F.size(F.filter(every, lambda e: e == p)).alias("votes"), p["given"].alias("given")))
    beaten = F.filter(ranked, lambda p: F.exists(ranked, lambda q: (q["asked"] == p["asked"]) & (q > p)))
    return F.when(F.size(F.array_distinct(pairs["asked"])) < F.size(pairs), F.transform(
        beaten, lambda p: F.struct(p["asked"].alias("asked"), p["given"].alias("given")))).otherwise(F.slice(pairs, 1, 0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
               item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS,
               least_covered: float = LEAST_COVERED) -> DataFrame:
    """doc_id, item_id, covered and changed_slots for every item found in a document.

    covered is the share of the item's windows found; changed_slots counts its
    values that the document replaces. Clean documents have no row. Null texts
    count as empty; items without a word can't be found. An item with few windows is
    also found, fully covered, where all its words stand in order, whatever their
    case and punctuation. Rows that repeat an id count as one document or item.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(benchmark[item_id].alias("item_id"), F.explode(
        _windows_column(benchmark[item_text], size)).alias("window")).select("item_id", "window.*").distinct()
    items = items.checkpoint()
    place = F.when(F.col("whole") == 0, F.col("place"))
    totals = items.groupBy("item_id").agg(F.countDistinct(place).alias("windows"))
    lengths = tuple(sorted(r.whole for r in items.where("whole > 0").select("whole").distinct().collect()))
    shared = docs.sparkSession.sparkContext.broadcast(_hash_bitmap(items))
    found = docs.select(docs[doc_id].alias("doc_id"), F.explode(
        _windows_column(docs[text], size, shared, lengths)).alias("window")).select(
        "doc_id", F.col("window.place").alias("doc_place"), "window.hash", "window.whole",
        F.col("window.slots").alias("values"))
    met = found.join(items, ["hash", "whole"]).withColumn("shift", F.col("doc_place") - F.col("place"))
    pairs = F.arrays_zip(F.col("slots").alias("asked"), F.col("values").alias("given"))
    copies = (met.groupBy("doc_id", "item_id", "shift")
              .agg(F.collect_set(F.struct("place", "whole", pairs.alias("pairs"))).alias("found"))
              .withColumn("pairs", F.array_distinct(F.flatten("found.pairs")))
              .where(F.size(F.array_distinct("pairs.asked")) >= LEAST_CONSISTENT * F.size("pairs"))
              .withColumn("contrary", _contrary_pairs(F.flatten("found.pairs"), F.col("pairs")))
              .select("doc_id", "item_id", F.size(F.filter(F.array_except("pairs", "contrary"), lambda p: p["asked"] != p["given"]))
                      .alias("changed"), F.explode(F.filter("found", lambda w: ~F.arrays_overlap(w["pairs"], "contrary")))
                      .alias("window")).select("doc_id", "item_id", "changed", "window.place", "window.whole"))
    return (copies.groupBy("doc_id", "item_id")
            .agg(F.countDistinct(place).alias("seen"), F.max("whole").alias("whole"),
                 F.coalesce(F.max("changed"), F.lit(0)).alias("changed_slots"))
            .join(totals, "item_id").withColumn("covered", F.when(F.col("whole") > 0, 1.0).otherwise(
                F.col("seen") / F.greatest("windows", F.lit(1))))
            .where(F.col("covered") >= least_covered).select("doc_id", "item_id", "covered", "changed_slots"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, each judged by its own text, whatever its id."""
    rows, key = workspace.with_row_keys(docs)
    leaks = find_leaks(rows, benchmark, text, key).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(leaks, key, "left_anti").drop(key)
