"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, secrets are masked,
sources are mixed to their target weights, and the rest is packed into sequences.  Every stage
works on all that the one before it kept, and is stored before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from ridewire.session import run_folder
from ridewire.sources.tables import read_table

#: Bytes of text that a Python worker gets at once.
BATCH_BYTES = 4 << 20


def _limit_batches(spark: SparkSession) -> None:
    """From now on in this session, long documents come in batches of fewer rows.

    By rows alone, a batch of 10,000 documents grows with their length, in the worker and in the executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity, by a model fitted on the labelled ones."""
    _limit_batches(spark)
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, "_toxicity").filter("_toxicity < 0.3").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    _limit_batches(spark)
    return near_duplicates.keep_first_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced by a mark."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the last one of a source may be cut short."""
    quality = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.when(F.col("quality") == 0, 0.25).otherwise(1.0).alias("weight"))
    return mixing.take_mix(docs, mixing.mix_sources(docs, quality)).withColumn(
        "n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, and their places in sequences of at most 4096 tokens."""
    _limit_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_sequences(packing.tokenized_pieces(docs, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result of the last one.

    Each stage's result stays as Parquet below the shared checkpoint folder.
    """
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
