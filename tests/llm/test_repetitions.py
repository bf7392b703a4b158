"""Texts here are made up for the tests."""

import random

import pytest

from carelake.llm import repetitions


def _by_definition(words):
    """Every run, from comparing all words with those one period on."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q), q)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def _texts(seed):
    pick = random.Random(seed)
    out = [[], [b"a"] * 11, [b"a"] * 12, [b"a"] * 300, [b"a", b"b"] * 70 + [b"a"] + [b"a", b"b"] * 60]
    for _ in range(120):
        words = []
        while len(words) < pick.randrange(10, 400):
            unit = [b"%d" % pick.randrange(pick.choice([2, 3, 1000])) for _ in range(pick.choice([1, 2, 3, 5, 8, 13, 30, 60]))]
            words += unit * pick.choice([1, 1, 2, 3, 9]) + unit[:pick.randrange(len(unit))]
        out.append(words)
    old, new = [b"a"], [b"b"]
    for _ in range(12):
        old, new = new, new + old
    return out + [new]


@pytest.mark.parametrize("seed", range(4))
def test_finds_every_run(seed):
    texts = _texts(seed)
    for words, runs in zip(texts, repetitions.find_runs(texts)):
        assert runs == _by_definition(words)


def test_very_repetitive_texts_take_little_time():
    words = [b"a"] * 200_000
    assert repetitions.find_runs([words]) == [[(0, 200_000, 1)]]
    unit = [b"%d" % i for i in range(30_000)]
    assert repetitions.find_runs([unit * 5]) == [[(0, 150_000, 30_000)]]


def test_collapses_odd_rows(spark):
    rows = [(1, "x y " * 10 + "end", "c"), (1, "x y " * 10 + "end", "c"), (None, None, "d"), (3, "", None), (4, "one two", "e")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in repetitions.collapse_repetitions(docs).collect()]
    run = (1, [(0, 20, 2)], "x y end")
    assert sorted(got, key=str) == sorted([run, run, (None, [], ""), (3, [], ""), (4, [], "one two")], key=str)
    assert repetitions.collapse_repetitions(docs.limit(0)).count() == 0
