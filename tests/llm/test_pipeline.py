"""The queries over whole tables, and the pipeline on a corpus made up for the test."""

import hashlib
import os

import pytest

import corpus_pipeline
from carelake.llm import queries

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

COLUMNS = {
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.page_texts: "page_id url text n_chars",
    queries.document_credentials: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.document_languages: "doc_id held_out lang_pred score certain",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_one_row_per_input_row(spark, odd_dir, query):
    result = query(spark, odd_dir)
    table = "pages" if query is queries.page_texts else "documents"
    assert " ".join(result.columns) == COLUMNS[query]
    assert result.count() == spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).count()


@needs_tokenizers
def test_pieces_decode_to_the_texts(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    for r in queries.document_pieces(spark, odd_dir).select("doc_id", "decoded_sha256").collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def _sentence(i, words=60):
    return " ".join(f"word{(i * 131 + k * (k + i)) % 9973}" for k in range(words)) + "."


@needs_tokenizers
def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    good = {i: _sentence(i) for i in range(120)} | {7: _sentence(7, 5000)}
    rows = [(i, t) for i, t in good.items()]
    rows += [(200 + i, " ".join(f"word{i % 3}###" for _ in range(60))) for i in range(60)]
    rows += [(300, good[5].replace(" ", "  ")), (301, good[6]), (302, good[7] + " more"), (303, _sentence(900)[:300] + " " + _sentence(500, 20))]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200), 0) for i, _ in rows if i < 300], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, _sentence(500, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r.pieces for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == set(good) - {5} | {300} and all(kept.values())
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == 5 == len(set(names))
    table = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).columns == table.columns
