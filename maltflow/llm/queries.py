"""The operators applied to the tables of a corpus folder, one function per result.

``documents`` holds the texts, ``benchmark`` the test items that must not occur
in them, ``pages`` the web addresses and ``labels`` the judged documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltflow.llm import (
    alignment, collocations, copies, language_model, licenses, neardups, passages, pieces, quality, sharding, substrings,
    suffixes, urls,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model_file(folder: str | None = None) -> str:
    """The SentencePiece model in the folder of public tokenizers, by default $TOKENIZER_DIR."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def byte_level_file(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in the folder of public tokenizers, by default $TOKENIZER_DIR."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def _joined(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    return quality.judge(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in those of how many items."""
    found = passages.find_passages(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(_joined(F.col("items")), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 13-word windows of earlier documents."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document, with the closest match as a score."""
    found = licenses.find_notices(_table(spark, folder, "documents").select("doc_id", "text"))
    first = F.transform("phrases", lambda p: p["first"])
    exact = F.transform("phrases", lambda p: p["label"])
    every = F.concat(exact, F.transform("notices", lambda p: p["label"]))
    closest = F.array_max(F.transform("notices", lambda p: p["similarity"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        _joined(F.array_sort(F.array_distinct(exact))).alias("base_labels"),
        _joined(F.array_sort(F.array_distinct(every))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(closest, F.lit(0.0))).alias("score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be fetched; pages of toxic or poor documents teach the filter.

    The number at the end of an address's path is the id of the page's document."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    labels = _table(spark, folder, "labels").select("doc_id", bad.alias("blocked"))
    doc_id = F.regexp_extract(urls.path(F.col("url")), r"/([0-9]+)(\.html)?/?$", 1).try_cast("long")
    return urls.judge_urls(pages, pages.withColumn("doc_id", doc_id).join(labels, "doc_id"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that a document has in common with an earlier one."""
    found = suffixes.shared_passages(_table(spark, folder, "documents"))
    return found.select(
        F.col("doc").alias("doc_id"), F.col("place").cast("long").alias("first_word"),
        (F.col("n") + 49).cast("long").alias("n_words"), F.col("source").alias("source_doc_id"),
        F.col("source_place").cast("long").alias("source_first_word"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document; its smallest document is kept."""
    return neardups.near_duplicates(_table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    model = piece_model_file()
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model).select("doc_id", "ids")
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(_joined(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents by models learned from six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2), "held_out")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of the documents with nearly equal bytes."""
    body = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    return sharding.balanced_shards(sized, 8, "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to; its largest document is kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = _table(spark, folder, "documents").select("doc_id", "text", digest)
    return copies.exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are in the corpus."""
    aligned = alignment.align_tokenizers(
        _table(spark, folder, "documents").select("doc_id", "text"), byte_level_file(), piece_model_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents").select("lang", "text"))
