"""Structured Streaming forms of the ride jobs.

Each job reads a topic or table folder as a stream (Kafka in deployment, Spark's file
source here), applies the same operators as the batch jobs, and writes with a
checkpoint so that a restart resumes where it stopped.  Sinks written from
``foreachBatch`` are keyed by batch id, and a batch that is replayed after its commit is
not written again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridewire.functions.geo import grid_cell, in_box, register_sql_functions
from ridewire.functions.text import parse_ride_time
from ridewire.operators import decode as dc
from ridewire.operators import enrich as en
from ridewire.operators import messages as ms
from ridewire.plans.topic_jobs import csv_json_messages, csv_ride_records, valid_csv_rides
from ridewire.schemas import RIDE_FIELDS, TRIP_FIELDS
from ridewire.sources.folders import is_complete, newest_number, write_whole
from ridewire.sources.topics import (
    commit_positions,
    committed_positions,
    end_positions,
    from_positions,
    load_positions,
    next_positions,
    save_positions,
    stream_topic,
)

#: Parts of a keyed table.
PARTS = 64
#: Where a stream's messages come from: a topic folder, or any streaming DataFrame of messages, such
#: as that of ``kafka_stream``.
Source = str | DataFrame
#: Where rows go: a folder, or a function of (batch, batch id), such as that of ``kafka_writer``.
Sink = str | Callable[[DataFrame, int], None]


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder under ``root``, exactly once.

    A replayed batch recomputes the same rows, so a complete folder is left as it is; what a broken
    attempt left is replaced.
    """
    write_whole(df, _batch_path(root, batch_id), fmt)


def _messages(spark: SparkSession, source: Source, max_files_per_trigger: int | None = None) -> DataFrame:
    return source if isinstance(source, DataFrame) else stream_topic(spark, source, max_files_per_trigger)


def send(df: DataFrame, sink: Sink, batch_id: int) -> None:
    """Hand one micro-batch's rows to a sink."""
    if callable(sink):
        sink(df, batch_id)
    else:
        write_batch(df, sink, batch_id)


def row_lines(df: DataFrame) -> DataFrame:
    """Every row as one JSON line, whole and with its nulls."""
    return df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))


def print_rows(df: DataFrame) -> None:
    """Print every row as a JSON line, from the tasks that hold them."""
    def show(rows: Iterator) -> None:
        for row in rows:
            sys.stdout.write(row["line"] + "\n")
        sys.stdout.flush()

    row_lines(df).foreachPartition(show)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)


def start_positions(spark: SparkSession, source: Source, checkpoint: str,
                    starting: str | dict[int, int] = "latest") -> dict[int, int]:
    """Where a new query starts reading: 'earliest', 'latest' or explicit positions.

    For 'latest' on a file topic, each partition's end at the first start is recorded
    beside the checkpoint and reused on every restart, so the start never moves.  A
    streaming DataFrame has its own start, such as Kafka's ``startingOffsets``.
    """
    if isinstance(starting, dict):
        return starting
    if starting == "earliest" or isinstance(source, DataFrame):
        return {}
    record = f"{checkpoint.rstrip('/')}-start-positions"
    positions = load_positions(spark, record)
    if positions is None:
        positions = end_positions(spark.read.parquet(source))
        save_positions(spark, positions, record)
    return positions


def enrichment_stream(spark: SparkSession, source: Source, output_topic: Sink,
                      quarantine: Sink, checkpoint: str, starting="latest",
                      available_now: bool = False, interval: str = "1 second",
                      console: bool = True, max_files_per_trigger: int | None = None,
                      run_time=None) -> StreamingQuery:
    """The main job as a stream: decode ride messages, enrich them with processing time
    and drop-off cell, publish JSON to the output topic, print to the console and
    quarantine rejects with their reason.

    One decoded batch feeds three sinks, so it is persisted for the batch and released
    after.  Blank messages are dropped.
    """
    positions = start_positions(spark, source, checkpoint, starting)
    messages = from_positions(_messages(spark, source, max_files_per_trigger), positions)

    def publish(batch: DataFrame, batch_id: int) -> None:
        decoded = dc.decode_trip_messages(batch).persist()
        try:
            good = decoded.filter(F.col("status") == dc.OK)
            enriched = en.insert_by_position(en.enrich_rides(good, run_time=run_time))
            send(en.to_json_messages(enriched), output_topic, batch_id)
            rejects = decoded.filter(F.col("status") == dc.REJECTED).select(
                "partition", "offset", "value", "reason")
            send(rejects, quarantine, batch_id)
            if console:
                print_rows(enriched)
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def landing_stream(spark: SparkSession, source: Source, landed: Sink, quarantine: Sink,
                   checkpoint: str, available_now: bool = False, interval: str = "1 second",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land the input topic as a typed ride table: good rows with their topic position,
    rejects to the quarantine with partition, offset, raw value and reason."""

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = dc.decode_trip_messages(batch).persist()
        try:
            good = decoded.filter(F.col("status") == dc.OK).select(
                "partition", "offset", "ingest_time", *TRIP_FIELDS)
            bad = decoded.filter(F.col("status") == dc.REJECTED).select(
                "partition", "offset", "value", "reason")
            send(good, landed, batch_id)
            send(bad, quarantine, batch_id)
        finally:
            decoded.unpersist()

    writer = _messages(spark, source, max_files_per_trigger).writeStream.foreachBatch(land).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def payload_stream(spark: SparkSession, source: Source, rides: Sink, quarantine: Sink,
                   checkpoint: str, available_now: bool = False, interval: str = "1 second",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode the compact ride topic continuously (the stream never ends by itself):
    ride records to ``rides``, rejects with their reason to ``quarantine``."""

    def decode(batch: DataFrame, batch_id: int) -> None:
        decoded = dc.decode_ride_payloads(batch).persist()
        try:
            send(decoded.filter(F.col("status") == dc.OK).select(
                "partition", "offset", *RIDE_FIELDS), rides, batch_id)
            send(decoded.filter(F.col("status") == dc.REJECTED).select(
                "partition", "offset", "value", "reason"), quarantine, batch_id)
        finally:
            decoded.unpersist()

    writer = _messages(spark, source, max_files_per_trigger).writeStream.foreachBatch(decode).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def csv_ride_events(spark: SparkSession, csv_folder: str, delay: str = "0 seconds"
                    ) -> DataFrame:
    """Valid CSV rides from new files as a stream of ride records, with the drop-off
    as event time under a watermark with no lateness allowance (``delay``), ready for
    windowed aggregation."""
    parsed = dc.parse_csv_lines(_csv_lines(spark, csv_folder)).filter(F.col("status") == dc.OK)
    drop = parse_ride_time("dropOffTime")
    rides = parsed.select(
        "file_name", "line_no", "medallion", "licenseId",
        F.unix_millis(parse_ride_time("pickUpTime")).alias("pickUpTime"),
        F.unix_millis(drop).alias("dropOffTime"), "pickUpLon", "pickUpLat", "dropOffLon",
        "dropOffLat", "total", drop.alias("event_time"))
    return rides.withWatermark("event_time", delay)


def select_all_stream(spark: SparkSession, source: Source, quarantine: Sink, checkpoint: str,
                      view: str = "TaxiRides", query: str | None = None, output: Sink | None = None,
                      available_now: bool = False, interval: str = "1 second",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Expose each batch of the topic as the ride table ``view`` and print what ``query`` selects.

    The default query selects all 17 columns; any query may call the geo functions by name.  Rows go to ``output`` instead of the console if one is
    given; rejected messages go to the quarantine with their reason.
    """
    register_sql_functions(spark)

    def select(batch: DataFrame, batch_id: int) -> None:
        decoded = dc.decode_trip_messages(batch).persist()
        try:
            decoded.filter(F.col("status") == dc.OK).select(*TRIP_FIELDS).createOrReplaceTempView(view)
            rows = batch.sparkSession.sql(query or f"SELECT * FROM {view}")
            if output is None:
                print_rows(rows)
            else:
                send(rows, output, batch_id)
            send(decoded.filter(F.col("status") == dc.REJECTED).select("partition", "offset", "value", "reason"),
                 quarantine, batch_id)
        finally:
            decoded.unpersist()

    writer = _messages(spark, source, max_files_per_trigger).writeStream.foreachBatch(select).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def raw_tap_stream(spark: SparkSession, source: Source, checkpoint: str, commits: str,
                   output: Sink | None = None, available_now: bool = False, interval: str = "1 second",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Print every non-blank message of the topic as text, or hand it to ``output``.

    ``commits`` is the consumer group's folder of committed positions.  Reading starts there, at the
    earliest message of partitions without one, and the positions reached are committed after each
    batch.  So another reader of the group, with a new checkpoint, goes on where this one stopped.
    """
    positions, sequence = committed_positions(spark, commits)
    messages = from_positions(_messages(spark, source, max_files_per_trigger), positions)

    def tap(batch: DataFrame, batch_id: int) -> None:
        nonlocal positions, sequence
        staged = batch.persist()
        try:
            if output is None:
                print_rows(ms.tap(staged))
            else:
                send(ms.tap(staged), output, batch_id)
            positions, sequence = next_positions(staged, positions), sequence + 1
            commit_positions(spark, commits, positions, sequence)
        finally:
            staged.unpersist()

    writer = messages.writeStream.foreachBatch(tap).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _csv_lines(spark: SparkSession, csv_folder: str) -> DataFrame:
    """New files of a CSV folder as a stream of (file_name, line_no, line)."""
    # The file name comes from input_file_name(): selecting the _metadata column makes
    # the text source ignore its wholetext option.
    files = (spark.readStream.format("text").option("wholetext", "true").load(csv_folder)
             .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                     "value"))
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line")) \
        .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def csv_publish_stream(spark: SparkSession, csv_folder: str, topic: str, failures: str,
                       checkpoint: str, available_now: bool = False,
                       interval: str = "1 second") -> StreamingQuery:
    """Turn each new headerless CSV file into JSON ride messages on the input topic and
    route invalid lines, with file, line number and reason, to a failure output.

    A file is read whole and split into numbered lines, so line numbers and the
    per-file order are exact; each micro-batch holds complete files.
    """
    lines = _csv_lines(spark, csv_folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        try:
            write_batch(csv_json_messages(staged), topic, batch_id)
            _, bad = valid_csv_rides(staged)
            write_batch(bad, failures, batch_id)
        finally:
            staged.unpersist()

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def csv_rides_stream(spark: SparkSession, csv_folder: str, output: str, failures: str,
                     checkpoint: str, available_now: bool = False,
                     interval: str = "1 second") -> StreamingQuery:
    """Validate new CSV ride files as they arrive and append nine-field ride records
    with their drop-off event time and per-file out-of-order flag; invalid lines go to
    a failure output with file, line number and reason.

    Each micro-batch holds complete files, so the per-file running maximum of drop-off
    times is computed exactly inside the batch.
    """
    lines = _csv_lines(spark, csv_folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        try:
            rides = csv_ride_records(staged).withColumn(
                "event_time", F.timestamp_millis("dropOffTime"))
            write_batch(rides, output, batch_id)
            _, bad = valid_csv_rides(staged)
            write_batch(bad, failures, batch_id)
        finally:
            staged.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def upsert(spark: SparkSession, table: str, updates: DataFrame, key: str, batch_id: int, parts: int = PARTS) -> None:
    """Merge a batch's changed rows into a keyed table, rewriting only the parts that hold their keys.

    Keys are spread over ``parts`` by hash; the number must stay the same for a table.  A batch writes
    new versions of the parts it touches, and then a record of the current version of every part.  Until
    that record is complete readers see the table as it was, and a replayed batch leaves it as it is.
    """
    record = f"{table.rstrip('/')}/parts"
    if is_complete(spark, f"{record}/commit={batch_id:012d}"):
        return
    before = newest_number(spark, record, "commit", before=batch_id)
    current = {} if before is None else load_positions(spark, f"{record}/commit={before:012d}")
    changed = updates.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).persist()
    try:
        touched = [row["part"] for row in changed.select("part").distinct().collect()]  # at most one per part
        if not touched:
            return
        merged = changed
        old = _parts(spark, table, {part: current[part] for part in touched if part in current})
        if old is not None:
            kept = old.join(changed.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_anti")
            merged = changed.unionByName(kept.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")))
        write_whole(merged.repartition("part"), f"{table.rstrip('/')}/version={batch_id}", partition_by=("part",))
        commit_positions(spark, record, current | dict.fromkeys(touched, batch_id), batch_id)
    finally:
        changed.unpersist()


def _parts(spark: SparkSession, table: str, versions: dict[int, int]) -> DataFrame | None:
    """The rows of the given versions of parts."""
    paths = [f"{table.rstrip('/')}/version={version}/part={part}" for part, version in versions.items()]
    return spark.read.parquet(*paths) if paths else None


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest complete version of a keyed table (optionally older than
    ``before``), or None if there is none."""
    newest = newest_number(spark, table, "version", before)
    return None if newest is None else f"{table.rstrip('/')}/version={newest}"


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """The current content of a keyed table written by an upserting stream."""
    current, _ = committed_positions(spark, f"{table.rstrip('/')}/parts")
    rows = _parts(spark, table, current)
    if rows is None:
        raise FileNotFoundError(table)
    return rows


def medallion_counts_stream(spark: SparkSession, trips_path: str, table: str,
                            checkpoint: str, available_now: bool = False,
                            interval: str = "1 second",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per taxi the count of non-null totals, rides and latest arrival, and merge
    each batch's changed taxis into a keyed table.

    The running aggregate lives in the state store (partial aggregation before the
    shuffle); update mode emits only the taxis a batch changed.
    """
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = reader.parquet(trips_path).groupBy("medallion").agg(
        F.count("total").alias("countTotal"), F.count(F.lit(1)).alias("rides"),
        F.max("arrival_time").alias("last_arrival"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table, batch, "medallion", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def last_position_stream(spark: SparkSession, trips_path: str, table: str, checkpoint: str,
                         available_now: bool = False, interval: str = "1 second",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per taxi its latest drop-off (ties to the later arrival) and upsert it into
    a keyed table each batch; a late ride never replaces a newer position."""
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    drop = parse_ride_time("dropOffTime")
    rides = reader.parquet(trips_path).filter(F.col("medallion").isNotNull() & drop.isNotNull()) \
        .withColumn("dropoff_time", drop)
    order = F.struct("dropoff_time", "arrival_time", "src_partition", "src_offset")
    best = F.max_by(F.struct("dropoff_time", "dropOffLon", "dropOffLat", "arrival_time"), order)
    latest = rides.groupBy("medallion").agg(best.alias("b")).select(
        "medallion", "b.dropoff_time", "b.dropOffLon", "b.dropOffLat", "b.arrival_time")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table, batch, "medallion", batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


CHANGELOG_SCHEMA = "is_add boolean, medallion string, countTotal bigint"


#: Counts whose changelog rows are made at once.
CHANGELOG_BLOCK = 100_000


def _changelog_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                     ) -> Iterator[pd.DataFrame]:
    """Per taxi: the add and retract rows of its new rides.

    The state is (count so far, whether the taxi was seen).  The rows depend only on the
    number of non-null totals and, for a new taxi, on whether its first ride by arrival has
    one.  Both are gathered over all chunks before rows are made in blocks, so neither the
    order of the rides nor the size of the chunks matters, and a hot taxi stays in memory
    bounds.
    """
    count, seen = state.get if state.exists else (0, False)
    order, totals, first = ["arrival_time", "src_partition", "src_offset"], 0, None
    for chunk in batches:
        totals += int(chunk["has_total"].sum())
        if not seen and len(chunk):
            first = pd.concat([part.sort_values(order, na_position="first").head(1)
                               for part in (first, chunk) if part is not None])
    last = count + totals
    if not seen and first is not None:
        first = first.sort_values(order, na_position="first")
        count, seen = int(first["has_total"].iloc[0]), True
        yield pd.DataFrame({"is_add": [True], "medallion": [key[0]], "countTotal": [count]})
    for start in range(count, last, CHANGELOG_BLOCK):
        old = np.arange(start, min(start + CHANGELOG_BLOCK, last))
        yield pd.DataFrame({"is_add": np.tile([False, True], len(old)), "medallion": key[0],
                            "countTotal": np.column_stack([old, old + 1]).ravel()})
    state.update((last, seen))


def changelog_stream(spark: SparkSession, trips_path: str, output: str, checkpoint: str,
                     available_now: bool = False, interval: str = "1 second",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The running per-taxi count of non-null totals as an append-only changelog of add
    and retract rows, emitted per ride in arrival order.

    Spark's update mode has no retractions, so the changelog is a stateful
    ``applyInPandasWithState`` over rides grouped by taxi.
    """
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rides = reader.parquet(trips_path).select(
        "medallion", F.col("total").isNotNull().alias("has_total"), "arrival_time",
        "src_partition", "src_offset")
    changes = rides.groupBy("medallion").applyInPandasWithState(
        _changelog_state, CHANGELOG_SCHEMA, "count long, seen boolean", "append",
        GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("append").format("parquet").option(
        "path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def window_counts_stream(spark: SparkSession, trips_path: str, output: str, checkpoint: str,
                         size: str = "5 seconds", delay: str = "0 seconds",
                         available_now: bool = False, interval: str = "1 second",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Unkeyed ride counts in tumbling event-time windows on drop-off time, appended as
    each window closes behind the watermark.

    Spark advances the watermark once per micro-batch, so a row that is late by less
    than one batch can still be counted; the batch job replays the per-row rule exactly.
    """
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(trips_path).withColumn("event_time", parse_ride_time("dropOffTime")) \
        .filter(F.col("event_time").isNotNull())
    counts = (events.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", size)).agg(F.count(F.lit(1)).alias("rides"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "rides"))
    writer = counts.writeStream.outputMode("append").format("parquet").option(
        "path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def sliding_counts_stream(spark: SparkSession, trips_path: str, output: str, checkpoint: str,
                          size: str = "15 minutes", slide: str = "5 minutes",
                          delay: str = "10 minutes", by: str = "cell", min_rides: int = 1,
                          available_now: bool = False, interval: str = "1 second",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Counts of in-box rides per sliding event-time window and ``by`` ('cell': drop-off
    cell; 'route': pick-up and drop-off cell), appended as windows close behind the
    watermark; windows with fewer than ``min_rides`` are left out."""
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(trips_path).withColumn("event_time", parse_ride_time("dropOffTime")) \
        .filter(F.col("event_time").isNotNull())
    inside = F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False))
    if by == "route":
        inside = inside & F.coalesce(in_box("pickUpLon", "pickUpLat"), F.lit(False))
        names = ["pickup_cell", "dropoff_cell"]
        keys = [grid_cell("pickUpLon", "pickUpLat").alias("pickup_cell"),
                grid_cell("dropOffLon", "dropOffLat").alias("dropoff_cell")]
    else:
        names = ["cell"]
        keys = [grid_cell("dropOffLon", "dropOffLat").alias("cell")]
    counted = (events.filter(inside).select("event_time", *keys)
               .withWatermark("event_time", delay)
               .groupBy(F.window("event_time", size, slide), *names)
               .agg(F.count(F.lit(1)).alias("rides"))
               .filter(F.col("rides") >= min_rides)
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), *names, "rides"))
    writer = counted.writeStream.outputMode("append").format("parquet").option(
        "path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def hourly_windows_stream(spark: SparkSession, trips_path: str, output: str, checkpoint: str,
                          by: str = "area", delay: str = "2 hours",
                          available_now: bool = False, interval: str = "1 second",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per clock hour of drop-off and per ``by`` ('area': in-box drop-off cell, or
    'medallion'), append each hour to ``output`` once the watermark (largest event time
    minus ``delay``) has passed its end.  The file sink and checkpoint together write
    every closed hour exactly once, across restarts."""
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(trips_path).withColumn("event_time", parse_ride_time("dropOffTime")) \
        .filter(F.col("event_time").isNotNull())
    if by == "area":
        events = events.filter(F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False))) \
            .withColumn("area", grid_cell("dropOffLon", "dropOffLat"))
        aggs = [F.count(F.lit(1)).alias("rides"),
                F.avg(F.col("total").cast("double")).alias("avg_total")]
        names = ["rides", "avg_total"]
    else:
        aggs = [F.count(F.lit(1)).alias("rides"),
                F.coalesce(F.sum(F.col("total").cast("double")), F.lit(0.0)).alias("revenue"),
                F.coalesce(F.sum(F.col("trip_distance").cast("double")), F.lit(0.0))
                .alias("distance")]
        names = ["rides", "revenue", "distance"]
    hours = (events.withWatermark("event_time", delay)
             .groupBy(by, F.window("event_time", "1 hour")).agg(*aggs)
             .select(by, F.col("window.start").alias("hour_start"), *names))
    writer = hours.writeStream.outputMode("append").format("parquet").option(
        "path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def late_split_stream(spark: SparkSession, trips_path: str, on_time: str, late: str,
                      checkpoint: str, delay_secs: int = 600, available_now: bool = False,
                      interval: str = "1 second",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route rides that arrive behind the watermark to a side table, the rest to the main
    output.

    The watermark of a micro-batch is the largest drop-off time of all earlier batches
    minus the delay, as Spark's own watermark.  The high-water mark after each batch is
    recorded under its batch id beside the checkpoint, so a replayed batch sees the
    same watermark and rewrites the same output.
    """
    record = f"{checkpoint.rstrip('/')}-high-water"
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rides = reader.parquet(trips_path).withColumn("event_time", parse_ride_time("dropOffTime")) \
        .filter(F.col("event_time").isNotNull())

    def split(batch: DataFrame, batch_id: int) -> None:
        earlier = None
        if latest_version(spark, record, before=batch_id) is not None:
            earlier = (spark.read.parquet(record).filter(F.col("version") < batch_id)
                       .agg(F.max("high_water")).first()[0])
        staged = batch.persist()
        try:
            if earlier is None:
                is_late = F.lit(False)
                watermark = F.lit(None).cast("timestamp")
            else:
                watermark = F.lit(earlier).cast("timestamp") - F.expr(
                    f"INTERVAL {delay_secs} SECONDS")
                is_late = F.col("event_time") < watermark
            marked = staged.withColumn("_late", is_late).withColumn("watermark", watermark)
            write_batch(marked.filter("_late").select(
                "src_partition", "src_offset", "event_time", "watermark",
                (F.unix_seconds("watermark") - F.unix_seconds("event_time")).alias("lateness_secs")),
                late, batch_id)
            write_batch(marked.filter(~F.col("_late")).drop("_late", "watermark"), on_time,
                        batch_id)
            top = staged.agg(F.max("event_time")).first()[0]
            seen = [t for t in (earlier, top) if t is not None]
            high = max(seen) if seen else None
            write_whole(spark.createDataFrame([(high,)], "high_water timestamp"),
                        f"{record}/version={batch_id}")
        finally:
            staged.unpersist()

    writer = rides.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def run_to_end(query: StreamingQuery, timeout_secs: int = 600) -> None:
    """Wait for an ``availableNow`` query to finish, failing on timeout or error."""
    finished = query.awaitTermination(timeout_secs)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_secs}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All micro-batch folders written by ``write_batch`` under ``root``."""
    return spark.read.format(fmt).load(root)

