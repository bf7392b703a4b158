import os
import random

import pytest

from carelake.llm import token_counts

TEXTS = ["", None, "The cat's hat, and 42 dogs.", "<|endoftext|>", "a<|endoftext|>b's <|endoftext|", "É é ΟΔΟΣ \x1c x​ß 12½",
         "你好 🙂 I'LL", "x" * 30_000, " \n\t ", "word " * 3000, "ᲊᲉ new letters"]


@pytest.fixture(scope="module")
def definition():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.tokenizer_definition()


def test_counts_equal_the_tokenizer(spark, definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, definition).collect()}
    for i, text in enumerate(TEXTS):
        want = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((text or "").encode()), want > 2048)


def test_random_characters(definition):
    from tokenizers import Tokenizer

    tokenizer, counter, pick = Tokenizer.from_str(definition), token_counts.TokenCounter(definition), random.Random(2)
    ranges = [(32, 127), (0xA0, 0x250), (0x300, 0x370), (0x400, 0x3000), (0xA000, 0xD7FF), (0xE000, 0x20000), (0x20000, 0x10FFFF)]
    for _ in range(5000):
        text = "".join(chr(pick.randint(*pick.choice(ranges))) for _ in range(pick.randint(1, 12)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False)), ascii(text)


def test_odd_tables(spark, definition):
    docs = spark.createDataFrame([(1, "one two", "a", 5), (1, "one two", "a", 5), (None, None, None, None)],
                                 "doc_id long, text string, n_tokens string, n_bytes int")
    got = token_counts.count_tokens(docs, definition)
    assert sorted(map(str, map(tuple, got.collect()))) == ["(1, 7, 2, False)", "(1, 7, 2, False)", "(None, 0, 0, False)"]
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_forgetting_words_changes_nothing(definition, monkeypatch):
    words = " ".join(f"zq{i}x" for i in range(400))
    want = token_counts.TokenCounter(definition).count(words)
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 10)
    counter = token_counts.TokenCounter(definition)
    assert [counter.count(words), counter.count("zq1x"), counter.count(words)][::2] == [want, want]
