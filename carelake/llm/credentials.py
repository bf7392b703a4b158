"""Credentials left in documents.

Three patterns name certain credentials: values assigned to a word like
``password``, cloud access keys, and long hexadecimal runs. Their values are also
labelled examples: an automaton is learned from each kind, and another from ordinary
words of the corpus. Every other run of characters that is at least as long as the
shortest example is then scored. It is reported, as kind ``alike``, if it is about as
likely as the examples and much likelier to be one of them than an ordinary word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.automata import Automaton, learn_automaton
ASSIGN, ACCESS, HEX, ALIKE = KINDS = ("assign", "access", "hex", "alike")
WORD = "word"
EXAMPLES = 400
WORDS = 2000
SHARES = 64
LONGEST_EXAMPLE = 128
LEAST_RANK = 0.05
LEAST_BITS = 12.0

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = r"[A-Za-z0-9+/_=-]{%d,}"
_ORDINARY = re.compile(r"(?<![A-Za-z0-9+/_=-])" + _RUN % 6)

# Characters of one class count as one symbol: a format, not a value, is learned.
_CLASSES = str.maketrans({c: name for characters, name in (
    ("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"),
    ("GHIJKLMNOPQRSTUVWXYZ", "G")) for c in characters})


def certain_spans(text: str) -> list[tuple[str, int, int, str]]:
    """kind, start, end and value of the certain credentials of one text."""
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [(ASSIGN, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(ACCESS, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(HEX, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=_place)


def _place(span: tuple) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _free_of(spans: list[tuple], runs: Iterator[re.Match]) -> Iterator[re.Match]:
    """The ``runs`` that overlap none of ``spans``; both are in order."""
    first = 0
    for m in runs:
        while first < len(spans) and spans[first][2] <= m.start():
            first += 1
        if not any(s[1] < m.end() and s[2] > m.start() for s in spans[first:first + len(KINDS)]):
            yield m


def labelled_values(text: str) -> list[tuple[str, str]]:
    """kind and value of the certain credentials, and one ordinary word from the middle of the text."""
    spans = certain_spans(text)
    word = next(_free_of(spans, _ORDINARY.finditer(text, len(text) // 2)), None)
    return [(s[0], s[3]) for s in spans] + ([(WORD, word[0])] if word else [])


@dataclass(frozen=True)
class Format:
    """An automaton and the likelihood that a value must reach."""

    automaton: Automaton
    least: float

    def fits(self, value: str) -> bool:
        return self.automaton.likelihood(value.translate(_CLASSES)) >= self.least


def learn_format(values: list[str], least_rank: float = LEAST_RANK) -> Format:
    """Learn from ``values``; all but the least likely ``least_rank`` of them fit."""
    symbols = [v.translate(_CLASSES) for v in values]
    automaton = learn_automaton(symbols)
    likelihoods = sorted(map(automaton.likelihood, symbols))
    return Format(automaton, likelihoods[int(least_rank * len(likelihoods))])


@dataclass(frozen=True)
class Formats:
    """The learned formats, ordinary words, and the length of the shortest example."""

    known: tuple[Format, ...]
    words: Automaton
    shortest: int

    def alike(self, value: str) -> bool:
        """Whether ``value`` fits a format and is ``LEAST_BITS`` likelier under it than among ordinary words."""
        symbols = value.translate(_CLASSES)
        reached = [x for f in self.known if (x := f.automaton.likelihood(symbols)) >= f.least]
        return bool(reached) and (max(reached) - self.words.likelihood(symbols)) * (len(symbols) + 1) >= LEAST_BITS


def learn_formats(examples: dict[str, list[str]]) -> Formats | None:
    """Learn from the values of every kind, or None where there is no credential."""
    kinds = sorted(examples.keys() - {WORD})
    if not kinds:
        return None
    words = learn_automaton([w.translate(_CLASSES) for w in examples.get(WORD, [])])
    return Formats(tuple(learn_format(examples[k]) for k in kinds), words, min(len(v) for k in kinds for v in examples[k]))


def labelled_examples(texts: DataFrame, text: Column, examples: int = EXAMPLES, words: int = WORDS) -> dict[str, list[str]]:
    """At most ``examples`` distinct values per certain kind and ``words`` ordinary words.

    Those with the smallest hashes are taken. Each of ``SHARES`` parts first keeps twice
    its share and 50 more, so no task ranks all values of a kind.
    """
    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def values(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: [{"kind": k, "value": v} for k, v in labelled_values(t)])

    found = (texts.select(F.explode(values(F.coalesce(text, F.lit("")))).alias("v")).select("v.kind", "v.value")
             .where(F.length("value") <= LONGEST_EXAMPLE).distinct().withColumn("hash", F.xxhash64("value")))
    most = F.when(F.col("kind") == WORD, words).otherwise(examples)
    for part, kept in (["kind", F.pmod("hash", F.lit(SHARES))], most * 2 / SHARES + 50), (["kind"], most):
        order = Window.partitionBy(*part).orderBy("hash", "value")
        found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= kept)
    rows = found.collect()
    return {k: [r.value for r in rows if r.kind == k] for k in {r.kind for r in rows}}


def find_credentials(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     examples: int = EXAMPLES) -> DataFrame:
    """doc_id and spans (kind, start, end; code points, end exclusive) for every row.

    Spans are ordered by start, then kind. A null text counts as empty and has no
    spans; repeated rows repeat the result; an empty table gives an empty one, and
    other columns are ignored. In a corpus without certain credentials nothing is
    learned, and no run is reported.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(labelled_examples(docs, docs[text], examples)))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        formats = shared.value
        remembered = lru_cache(1 << 16)(formats.alike) if formats else None
        run = re.compile(_RUN % formats.shortest) if formats else None

        def alike(value: str) -> bool:
            return remembered(value) if len(value) <= LONGEST_EXAMPLE else formats.alike(value)

        def all_spans(t: str) -> list[dict]:
            found = certain_spans(t)
            if formats:
                more = [(ALIKE, m.start(), m.end()) for m in _free_of(found, run.finditer(t)) if alike(m[0])]
                found = sorted(found + more, key=_place)
            return [{"kind": s[0], "start": s[1], "end": s[2]} for s in found]

        for batch in batches:
            yield batch.map(all_spans)

    return docs.select(docs[doc_id].alias("doc_id"), spans(F.coalesce(docs[text], F.lit(""))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
