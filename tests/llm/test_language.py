import os

import pytest
from pyspark.sql import functions as F

from carelake.llm import language


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = language.language_dictionaries(docs.where(~held))
    found = language.identify_language(docs.where(held & F.col("text").isNotNull()), samples).join(docs.select("doc_id", "lang"), "doc_id")
    right, count = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right > 0.95


def test_odd_rows(spark):
    learned = spark.createDataFrame(
        [("the cat and the dog are in the house " * 5, "en"), ("der hund und die katze sind in dem haus " * 5, "de"),
         (None, "en"), ("text", None), ("", "fr")], "text string, lang string")
    samples = language.language_dictionaries(learned)
    assert sorted(samples) == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15 _"), (4, "the dog and the cat"), (4, "the dog and the cat"),
            (5, "DIE KATZE UND DER HUND " * 20_000), (None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = language.identify_language(docs, samples).collect()
    assert [r.lang_pred for r in got][:6] == ["und", "und", "und", "en", "en", "de"]
    assert all(0 <= r.score <= 1 for r in got) and got[0].certain is False and got[5].certain
    assert language.identify_language(docs, {}).select("lang_pred").distinct().first()[0] == "und"
    assert language.identify_language(docs.limit(0), samples).count() == 0


@pytest.mark.parametrize("text, score", [("the dog", 1.0), ("1", 0.0), ("½ ²", 0.0)])
def test_one_language(text, score):
    assert language.compare_languages(text, (("en", b"the dog and the cat"),))[1] == score


def test_copies_take_one_place(spark):
    rows = [(f"text {i}", "en") for i in range(20) for _ in range(30)]
    learned = spark.createDataFrame(rows, "text string, lang string")
    sample = language.language_dictionaries(learned, passages=15)["en"].decode().split("\n")
    assert len(sample) == len(set(sample)) == 15


def test_whole_texts_are_learned_from_and_languages_are_bounded(spark):
    text = "".join(f"{i:04d} " for i in range(400))
    learned = spark.createDataFrame([(text, "en"), ("ein text", "de"), ("noch ein text", "de"), ("x", "junk")], "text string, lang string")
    samples = language.language_dictionaries(learned, characters=100)
    assert sorted(samples["en"].decode().replace("\n", "").split()) == text.split()
    assert sorted(language.language_dictionaries(learned, languages=2)) == ["de", "en"]
