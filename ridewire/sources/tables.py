"""Readers for the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder.  Column pruning and filter pushdown reach the
    Parquet scan, so jobs should select only what they use."""
    return spark.read.parquet(table_path(folder, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before CPU-heavy per-row work.

    Large inputs already arrive in many splits, and then this returns ``df`` as it is.
    Only a batch scan with fewer splits than the cluster has cores (a small table in
    one file) is redistributed round-robin, so that decoding it is not left to one
    core.  Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
