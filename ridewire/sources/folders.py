"""Writes that readers see whole or not at all, also after a broken attempt.

Rows are first written to a folder whose name starts with an underscore, which Spark's readers skip.
Once Spark has committed it, the folder is renamed into its place.  Nothing is ever deleted: what a
broken attempt left, or what a new version replaces, stays in such hidden folders until the owner of
the storage clears it.  Renaming a folder must be atomic, as on HDFS and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """The Hadoop path of ``path``, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _files(spark, path)
    return files.exists(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed: Spark leaves a marker file then."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def newest_number(spark: SparkSession, root: str, name: str, before: int | None = None) -> int | None:
    """The largest n (below ``before``) with a complete folder ``name``=n in ``root``, or None."""
    found, files = _files(spark, root)
    if not files.exists(found):
        return None
    children = [child.getPath().getName() for child in files.listStatus(found)]
    numbers = sorted((int(child.split("=", 1)[1]), child) for child in children if child.startswith(f"{name}="))
    for number, child in reversed(numbers):
        if (before is None or number < before) and is_complete(spark, f"{root.rstrip('/')}/{child}"):
            return number
    return None


def _move(spark: SparkSession, old: str, new: str) -> None:
    source, files = _files(spark, old)
    target, _ = _files(spark, new)
    if not files.exists(target.getParent()):
        files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"could not move {old} to {new}")


def write_whole(df: DataFrame, path: str, fmt: str = "parquet", replace: bool = False,
                partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to the folder ``path``; whether it was written.

    A complete folder is left as it is, so that a repeated write adds nothing, unless ``replace``.
    An incomplete one, or one to replace, is moved aside to a hidden folder beside it.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if not replace and is_complete(spark, path):
        return False
    parent, name = path.rsplit("/", 1)
    # Readers take a name with "=" for a partition, even a hidden one.
    attempt = f"{parent}/_{name.replace('=', '-')}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).format(fmt).save(attempt)
    if exists(spark, path):
        _move(spark, path, f"{attempt}-replaced")
    _move(spark, attempt, path)
    return True
