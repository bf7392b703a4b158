"""From raw documents to training pieces, stage by stage.

Every stage takes the documents its predecessor kept, and all but the last return
rows with the same columns. A stage's result is written as Parquet before the next
one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import decontamination, exact_dedup, pieces, quality, queries, simhash
from carelake.sources import files, workspace


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model, queries.GOOD_ENOUGH)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per text."""
    return exact_dedup.drop_duplicates(docs)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per class of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.encode_documents(docs, pieces.model_content())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near-duplicate removal", different_documents),
    ("benchmark decontamination", clean_documents),
    ("sentencepiece encoding", training_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; doc_id and pieces per kept document."""
    docs, previous = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = workspace.fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if previous:
            files.remove_own(spark, previous)
        previous = path
    return docs
