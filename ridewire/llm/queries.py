"""The package's operators applied to whole tables of a data folder.

Each function takes (spark, folder) and returns one row per document, vector or piece with
compact digests of what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.llm import (
    clusters,
    fingerprints,
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    repeated_passages,
    secret_scan,
    shingle_join,
    toxicity,
)
from ridewire.session import cut_lineage
from ridewire.sources.tables import read_table


def _id_crc(column: str = "doc_id") -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document.

    Labels of documents whose crc32(doc_id as text) leaves 2 modulo 4 are not learned from;
    ``held_out`` marks them.  ``predicted`` is 1 from a score of 0.3 on.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_id_crc() % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document on sets of two-word shingles.

    ``kept`` marks the document with the smallest id of each group.
    """
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names on every machine.  Of the
    token ids only the digest is returned.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_sequences(
        packing.tokenized_pieces(read_table(spark, folder, "documents"), path).drop("ids"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix of 150% of all words takes from every document.

    Documents labelled as low quality have a quarter of the usual chance to be sampled.
    """
    quality = read_table(spark, folder, "labels").select(
        "doc_id", F.when(F.col("quality") == 0, 0.25).otherwise(1.0).alias("weight"))
    return mixing.mix_sources(read_table(spark, folder, "documents"), quality).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next one."""
    return fingerprints.compare_with_next(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, and all places found.

    ``base_sha256`` digests the places of the basic kinds alone.
    """
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["rule"] < len(secret_scan.BASE_RULES))
    return found.select("doc_id", *[count(rule.kind) for rule in secret_scan.BASE_RULES],
                        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document beside its score under plain word counts.

    Documents whose crc32(doc_id as text) is a multiple of 10 are held out of the counts.
    """
    learn = F.coalesce(_id_crc() % 10 != 0, F.lit(True))
    scored = language_model.score_texts(read_table(spark, folder, "documents").withColumn("learn", learn))
    return scored.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document names or quotes, if any, and how similar the wording is."""
    return license_scan.scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that occurs in several documents, and which occurrences to remove."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document in an exact join of four-word shingle sets that are 85% alike."""
    return shingle_join.similar_text_groups(read_table(spark, folder, "documents"), words=4, percent=85)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every 64-component vector after five rounds with 40 centroids.

    Components are taken in steps of 1/256.  ``cluster_inertia`` and ``inertia`` are the sums of the
    squared distances in the vector's cluster and in all; ``centroid_sha256`` digests the centroid.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", clusters.whole_numbers("embedding", 256).alias("vector"))
    placed = cut_lineage(clusters.cluster_vectors(vectors, k=40, rounds=5, width=64, seed=2))
    inertia = placed.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia"),
        F.sha2(F.array_join(F.any_value("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return (placed.join(F.broadcast(inertia), "cluster").crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
