import hashlib
import re

from carelake.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string"


def _expected(rows):
    groups = {}
    for doc, text, _ in rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), doc))
    return {(doc, min(g)[1], len(g), doc == min(g)[1], digest) for digest, g in groups.items() for _, doc in g}


def test_matches_brute_force_with_a_dominant_text(spark):
    rows = [(i, " Same  text\n"[i % 3:], "x") for i in range(60)]
    rows += [(100 + i, f"text {i % 7}" + " " * (i % 4), None) for i in range(30)]
    rows += [(200, None, "x"), (201, "", "x"), (202, " \t\n\v\f\r", "x"), (203, " ", "x"), (204, "a b", "x"), (205, "ab", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for share in (0.3, 0.001):
        got = exact_dedup.mark_duplicates(docs, share=share)
        assert {tuple(r) for r in got.collect()} == _expected(rows)


def test_one_row_stays_per_text_even_without_ids(spark):
    rows = [(1, "a", "p"), (1, "a", "p"), (None, "b", "q"), (None, "b", "q"), (3, None, None), (2, "", None), (4, "a a", "r"), (9, "aa", "r")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for share in (0.2, 0.001):
        kept = exact_dedup.drop_duplicates(docs, share=share)
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a", "p"), (2, "", None), (4, "a a", "r"), (None, "b", "q")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(docs).count() == 0
    assert exact_dedup.drop_duplicates(docs).count() == 0
