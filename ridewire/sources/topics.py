"""Message topics: reading, start positions and publishing.

A topic is a DataFrame with Kafka's ``value`` (BINARY) column and its ``partition`` and
``offset``.  In deployment it is read with Spark's Kafka source; stored topics (and the
tables here) are Parquet folders of the same columns, read with the file source.  Only
the format and options differ, so every operator works on either.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.schemas import TOPIC
from ridewire.sources.folders import newest_number


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic as a table."""
    return spark.read.parquet(path)


def _if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if its path does not exist.  Other failures are raised,
    so that a short storage fault is not taken for a first start."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """A stored topic as a stream; new files are picked up as they land."""
    if schema is None:
        stored = _if_present(lambda: spark.read.parquet(path))
        schema = TOPIC if stored is None else stored.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """The same topic read from a Kafka broker (needs the spark-sql-kafka package).

    ``starting_offsets`` is 'latest' (new messages only), 'earliest', or a JSON map of
    per-partition offsets; once a query has a checkpoint it resumes from there.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select("partition", "offset", F.col("timestamp").alias("ingest_time"), "value"))


def _committed_map(committed: dict[int, int]) -> Column:
    pairs = []
    for partition, offset in sorted(committed.items()):
        pairs += [F.lit(int(partition)), F.lit(int(offset)).cast("bigint")]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<int,bigint>")


def from_positions(topic: DataFrame, committed: dict[int, int] | None = None) -> DataFrame:
    """Messages at or after a consumer group's committed positions.

    ``committed`` maps a partition to the next offset to read.  Partitions it does not
    name start at their earliest message.  The filter is a literal map lookup, so it
    runs in the scan stage with no shuffle.
    """
    committed = committed or {}
    if not committed:
        return topic
    start = F.element_at(_committed_map(committed), F.col("partition"))
    return topic.filter(start.isNull() | (F.col("offset") >= start))


def end_positions(topic: DataFrame) -> dict[int, int]:
    """One past the largest offset of each partition: the 'latest' start position.

    The result has one entry per topic partition, so it is small whatever the topic's
    size; the aggregate runs distributed and only that map reaches the driver.
    """
    rows = topic.groupBy("partition").agg(F.max("offset").alias("last")).collect()
    return {int(r["partition"]): int(r["last"]) + 1 for r in rows}


def next_positions(read: DataFrame, committed: dict[int, int] | None = None) -> dict[int, int]:
    """The positions to commit after processing ``read``: per partition, one past the
    largest offset read, or the old position for partitions with nothing new."""
    positions = dict(committed or {})
    positions.update(end_positions(read))
    return positions


def save_positions(spark: SparkSession, positions: dict[int, int], path: str) -> None:
    """Record consumer positions as a one-line JSON file (one entry per partition).

    A record is written once: saving to a path that already holds one fails rather
    than replacing it, so recorded start positions never move.
    """
    text = json.dumps({str(k): v for k, v in sorted(positions.items())})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(
        "errorifexists").text(path)


def load_positions(spark: SparkSession, path: str) -> dict[int, int] | None:
    """Positions saved by ``save_positions``, or None if none were saved yet.  An empty
    record is a record: the topic held no messages then."""
    saved = _if_present(lambda: spark.read.text(path))
    if saved is None:
        return None
    positions: dict[int, int] = {}
    for row in saved.collect():
        positions.update({int(k): int(v) for k, v in json.loads(row["value"]).items()})
    return positions


def commit_positions(spark: SparkSession, root: str, positions: dict[int, int],
                     sequence: int) -> None:
    """Record a consumer group's positions after a run, as commit number ``sequence``.

    Every commit is its own write-once record under ``root``; earlier commits stay, and
    ``committed_positions`` reads the newest.
    """
    save_positions(spark, positions, f"{root.rstrip('/')}/commit={sequence:012d}")


def committed_positions(spark: SparkSession, root: str) -> tuple[dict[int, int], int]:
    """The newest commit under ``root`` and its number; ({}, -1) before the first."""
    newest = newest_number(spark, root, "commit")
    if newest is None:
        return {}, -1
    return load_positions(spark, f"{root.rstrip('/')}/commit={newest:012d}") or {}, newest


def as_messages(df: DataFrame, value: Column) -> DataFrame:
    """Rows turned into topic messages: a UTF-8 ``value`` and no key, as the output
    topic of the enrichment job expects."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     value.cast("binary").alias("value"))


def kafka_writer(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A sink for the streaming jobs that publishes each batch's ``value`` column to a Kafka topic.

    Needs the spark-sql-kafka package.  Kafka keeps no batch ids, so a batch that is replayed after a
    failure can repeat messages.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        as_messages(batch, F.col("value")).write.format("kafka").option("kafka.bootstrap.servers", servers) \
            .option("topic", topic).save()
    return write
