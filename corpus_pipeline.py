"""Cleans a corpus for language-model training, stage by stage.

Rejects texts of low quality, keeps one of each group of near duplicates, drops
documents that hold benchmark passages, masks personal data, and encodes what is
left. Every stage works on all that the one before it kept.

A null text counts as an empty one in every stage, and empty tables pass through.
Documents are told apart by ``doc_id``: a decision about an id holds for all rows
that repeat it, and rows without an id are only judged by their quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, decontamination, jobs, pii, simhash
from shopflow.llm.storage import small_side, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the level of acceptance."""
    model, _ = jobs.fitted_quality(docs, jobs.read(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= jobs.QUALITY_LEVEL)


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    return docs.join(small_side(stored(ids.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _without(docs, decontamination.find_benchmark_passages(docs, jobs.read(spark, data_dir, "benchmark")), "leaks")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = docs.withColumn("text", pii.redacted(spark)("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, number of tokens and packed token ids of all documents.

    The stored ids are decoded again: ``text_sha256`` is the digest of the bytes they
    stand for, which is that of the document's text. Storing them first lets a task
    need one Python process at a time, not one to encode and one to decode.
    """
    return bpe.decode_documents(stored(bpe.encode_documents(docs), "token-ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, storing the result of each."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
