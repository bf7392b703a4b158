import os
import random
from hashlib import sha256

import pytest

from carelake.llm import pieces


@pytest.fixture(scope="module")
def content():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.model_content()


def _texts():
    rng = random.Random(5)
    alphabet = "abcdefghijklmnopqrstuvwxyzéß中🙂\n\t  ▁.,=0123456789"
    texts = ["", None, " ", "a", "  two  spaces ", "a" * 700, " " * 700, "\n" * 300, "thethethe" * 90, "中文没有空格" * 80,
             "international" * 60, "<s> </s> <unk> <0x41>", "==" * 400]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 900))) for _ in range(60)]
    texts += ["".join(rng.choice("abcdest") for _ in range(500)) for _ in range(20)]
    return texts + ["".join(rng.choice(["in", "ter", "nation", "al", " the", "ing", "  ", "er"]) for _ in range(300)) for _ in range(20)]


def test_chunks_encode_like_the_whole_text(spark, content):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as pieces", "2 as row")
    for chunk in (64, 101, 32_768):
        got = {r.doc_id: r.pieces for r in pieces.encode_documents(docs, content, chunk=chunk).collect()}
        for i, text in enumerate(texts):
            assert got[i] == model.encode(text or ""), (chunk, text)


def test_round_trip_and_odd_rows(spark, content):
    rows = [(1, "Some text, é 中 🙂\nnext  line "), (1, "Some text, é 中 🙂\nnext  line "), (None, None), (None, "x y " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = pieces.encode_documents(docs, content)
    texts = [r[0] for r in encoded.select(pieces.decode_pieces(encoded["pieces"], content, spark)).collect()]
    assert sorted(texts) == sorted(t or "" for _, t in rows)
    assert pieces.encode_documents(docs.limit(0), content).count() == 0


def test_digests_are_those_of_the_texts(spark, content):
    texts = [t or "" for t in _texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chunk in (64, 32_768):
        got = {r.doc_id: r.decoded_sha256 for r in pieces.encode_documents(docs, content, chunk=chunk, check=True).collect()}
        # The model reads its mark for spaces as a space.
        assert got == {i: sha256(t.replace(pieces.SPACE, " ").encode()).hexdigest() for i, t in enumerate(texts)}


def test_composition_is_associative():
    a, b, c = [(0, 1), (0, 2)], [(1, 3), (2, 4), (2, 5)], [(3, 0), (5, 0)]
    assert set(pieces.compose(pieces.compose(a, b), c)) == set(pieces.compose(a, pieces.compose(b, c)))
    assert pieces.settle_cuts([a, [(2, 5)], [(5, 0)]]) == [0, 2, 5, 0]
