"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    credentials,
    decontamination,
    exact_dedup,
    html_text,
    language,
    licences,
    passages,
    pieces,
    quality,
    repetitions,
    simhash,
    token_counts,
    whitening,
)

GOOD_ENOUGH = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """Every fourth document by a checksum of its id; models never learn from these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    """Quality rules learned from the labelled documents that aren't held out."""
    return quality.fit_rules(docs, labels.where(~_held_out()))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each document's text repeats, and which copy stays."""
    return exact_dedup.mark_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds the context length."""
    return token_counts.count_tokens(
        _table(spark, folder, "documents"), token_counts.tokenizer_definition())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicate_classes(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    found = language.identify_language(docs, language.language_dictionaries(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "certain")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the SHA-256 of the text they decode to."""
    encoded = pieces.encode_documents(_table(spark, folder, "documents"), pieces.model_content(), check=True)
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "decoded_sha256")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    docs = _table(spark, folder, "documents")
    return licences.find_licences(docs, licences.fit_licences(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each certain kind, and where all of them are."""
    found = credentials.find_credentials(_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["kind"] != credentials.ALIKE)

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", number(credentials.ASSIGN).alias("n_assign"), number(credentials.ACCESS).alias("n_access"),
                        number(credentials.HEX).alias("n_hex"),
                        F.sha2(credentials.span_text(certain), 256).alias("base_sha256"),
                        credentials.span_text(F.col("spans")).alias("spans"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding, one row each, with how good the whitening is."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*[F.lit(e) for e in model.explained]) if model and model.explained else F.array().cast("array<double>")
    parts = whitening.whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("place", "part"))
    return parts.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "part.whitened", "part.explained",
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How much every document repeats itself: its runs, the longest of them, and the text without repetitions."""
    found = repetitions.collapse_repetitions(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are copied from earlier text, and a digest of the rest."""
    left = passages.remove_copied_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
