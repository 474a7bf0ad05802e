"""Spark session settings the jobs assume, and the shared folder for lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folder whose tables go when the result they lead to is stored; see ``store_result``.
_passing: ContextVar[str | None] = ContextVar("_passing", default=None)


def build_session(master: str | None = None, app_name: str = "ridewire",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no web UI.

    All times in the ride data are UTC; pinning the session zone keeps timestamp
    display and date functions aligned with them.  Adaptive execution coalesces small
    shuffle partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, and jobs that must write intermediate
    tables put them below it.  The folder must be set by whoever owns the cluster.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh folder of
        # its own is safe because every task runs on this machine.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridewire-checkpoint-"))
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return directory


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/ridewire-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used between iterations of iterative jobs so that a lost executor recomputes at
    most one iteration, and so that plans do not grow with the iteration count.  The
    planner knows a table's size: small ones are read by few tasks and joined without
    a shuffle.  The tables stay until the owner of the folder clears it, or until the
    result of an enclosing ``store_result`` is stored.
    """
    folder = _passing.get()
    path = f"{folder}/{uuid.uuid4().hex}" if folder else run_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_result(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` returns, stored like ``cut_lineage`` does.

    All tables that ``make`` stored on the way are removed then, so a long job does not hold
    the steps of its finished parts.  Nothing else may read them.
    """
    folder = run_folder(spark, "passing")
    try:
        outer = _passing.set(folder)
        try:
            result = make()
        finally:
            _passing.reset(outer)
        return cut_lineage(result)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
