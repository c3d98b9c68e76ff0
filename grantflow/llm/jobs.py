"""One function per job: ``(spark, folder) -> DataFrame`` over the tables ``{folder}/{table}.parquet``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm import centroids, contamination, language_model, mixing, near_copies, packing, personal_data, repeats, token_files, top_k, toxicity, vector_copies


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, class_id): documents joined by near copies share the smallest id among them."""
    return near_copies.classes(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.best_fit(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.find(_table(spark, folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and reports each document as the files hold it."""
    return token_files.round_trip(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.95."""
    return vector_copies.near_vectors(_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, scored without the labels of a quarter of them."""
    return toxicity.held_out_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model trained without a fifth of them."""
    return language_model.held_out_scores(_table(spark, folder, "documents"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur elsewhere."""
    return repeats.remove(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, how tight each cluster and the whole clustering are, and a checksum of the centroid."""
    placed, means = centroids.cluster(_table(spark, folder, "embeddings"))
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    sums = centroids.literal([inertia.get(i) for i in range(len(means))], "array<long>")
    names = centroids.literal([hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means], "array<string>")
    return placed.select("vec_id", "cluster", "distance", sums[F.col("cluster")].alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), names[F.col("cluster")].alias("centroid_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items these are."""
    found = contamination.matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
