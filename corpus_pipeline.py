"""Prepares a training corpus in stages, each written as Parquet and read back by the next.

Quality rules drop poor documents, one document of every near-duplicate group
stays, passages that repeat earlier documents and benchmark passages are cut
out, and what is left is encoded for the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltflow.llm import neardups, passages, pieces, quality, suffixes
from maltflow.llm.queries import piece_model_file
from maltflow.session import fresh_folder


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars of the text as it is now."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return neardups.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 50 words or more that earlier documents have."""
    return _as_documents(suffixes.remove_passages(docs), docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without benchmark passages."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _as_documents(passages.find_passages(docs, items, cut=True), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their text, and the text that the ids decode to."""
    return pieces.encode_and_decode(docs, piece_model_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
