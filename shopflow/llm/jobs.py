"""The operators of this package applied to the tables of a data folder.

Each job takes the session and a folder with ``documents``, ``benchmark``,
``embeddings`` and ``labels``, works on whole tables and whole texts, and
returns its result with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    alignment, bpe, chat, copies, decontamination, licenses, pii, quality, repeats, simhash, topk, toxicity)
from shopflow.llm.storage import stored
from shopflow.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has: places removed and kept, and a digest of what stays."""
    docs = read(spark, data_dir, "documents")
    left = repeats.without_units(docs, repeats.repeated_units(docs))
    return left.select("doc_id", "removed", "kept", F.sha2("text", 256).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, also with some words replaced."""
    return decontamination.find_benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding by integer inner product."""
    return topk.nearest_vectors(topk.integer_vectors(read(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and places."""
    find = pii.personal_data(spark)
    found = read(spark, data_dir, "documents").select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        *(F.size(F.expr(f"filter(base, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    decoded = bpe.decode_documents(bpe.encode_documents(read(spark, data_dir, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def fitted_quality(docs: DataFrame, labels: DataFrame) -> tuple[quality.QualityModel, DataFrame]:
    """A quality model and the statistics it was fitted on; one in five ids never lends its label."""
    quality.ship_code(docs.sparkSession)
    statistics = stored(docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics")), "statistics")
    known = labels.where(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(statistics, known), statistics


QUALITY_LEVEL = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks ids whose labels were not learnt from."""
    model, statistics = fitted_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return statistics.select("doc_id", (_remainder(5) == 0).alias("held_out"),
                             quality.calibrated(model.raw(F.col("statistics")), model.levels).alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_LEVEL).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks ids whose labels were not learnt from."""
    known = read(spark, data_dir, "labels").where(_remainder(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), known).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with an equal text, and a digest of that text."""
    digest = F.sha2(copies.one_space(F.col("text")), 256).alias("text_sha256")
    return copies.find_copies(read(spark, data_dir, "documents"), digest)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two tokenizers aligned for every document: counts, how usual its links are, and a digest of its groups."""
    aligned = alignment.align_tokens(read(spark, data_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "links", F.monotonically_increasing_id().alias("row"))
    return alignment.score_links(stored(aligned, "aligned-tokens")).drop("row", "links")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of rendered chats, read back from the rendered text and its mask."""
    learnt = F.array_join(F.transform("loss_spans", lambda s: chat.unescape(
        F.substring("formatted", s.start + 1, s.length))), "")
    back = chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
