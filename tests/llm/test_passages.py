"""Texts here are made up for the tests."""

import random

import pytest

from carelake.llm import passages


def _by_definition(docs, window=20):
    first = {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), (doc, i))
    out = {}
    for doc, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] != (doc, i):
                gone.update(range(i, i + window))
        out[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def _corpus(seed):
    pick = random.Random(seed)
    prose = [f"w{pick.randrange(400)}" for _ in range(3000)]
    docs = [(0, " ".join(prose[:150])), (1, None), (2, " \n "), (3, "x " * 19), (4, "x " * 90), (5, "a b c " * 40), (6, "x " * 20)]
    for doc in range(10, 70):
        parts = []
        for _ in range(pick.randrange(1, 6)):
            start, size = pick.randrange(2900), pick.choice([5, 19, 20, 21, 35, 80])
            parts += prose[start:start + size] + [f"n{pick.randrange(10**6)}"] * pick.randrange(3)
        docs.append((doc, pick.choice([" ", "\t", "  \n"]).join(parts)))
    return docs + [(100 + doc, text) for doc, text in docs[-5:]] + [(200, "é  ü " * 30)]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("window", [20, 27])
def test_removes_what_the_definition_removes(spark, seed, window):
    docs = _corpus(seed)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_copied_passages(table, window=window).collect()}
    assert got == _by_definition(docs, window)


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(60000))
    rows = [(7, long, 1, "r"), (7, long, 1, "r"), (9, long[3000:], 2, "s"), (None, None, 3, "t"), (None, "b " * 25, 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, doc string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in passages.remove_copied_passages(docs).collect()), key=str)
    left = len(long[3000:].split())
    assert got == sorted([(7, 60000, 0), (7, 60000, 0), (9, left, left - (0 if long[2999] == " " else 1)), (None, 0, 0), (None, 25, 24)], key=str)
    assert passages.remove_copied_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        passages.remove_copied_passages(docs, window=5)
