"""Named jobs of the corpus operators: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm import (centroids, decontamination, embeddings, exact_duplicates, licenses,
                           mixing, near_duplicates, personal_data, quality, sharding, token_files,
                           whitening)
from placeflow.llm.tables import read
from placeflow.session import run_dir

# Every third hash remainder is held out of the quality classifier's labels.
FOLDS, HELD_OUT_FOLD = 3, 1
# Id that closes each document in token files.
END_ID = 2


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents"),
                                               read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one to keep."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
        F.col("exact_labels").alias("base_labels"), "labels", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return embeddings.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents read back from them."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_path(), END_ID)
    return token_files.read_token_files(spark, path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with no shard over its byte limit."""
    return sharding.assign_shards(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of the spans."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)")
              .alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def held_out() -> Column:
    """Rows whose labels the quality classifier never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out third."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read(spark, data_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding after five rounds of k-means."""
    found = centroids.cluster_vectors(read(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, with the one to keep."""
    return exact_duplicates.exact_duplicates(read(spark, data_dir, "documents"))
