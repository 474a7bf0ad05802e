"""The landed ride history: replayed in event order, and completed from other sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions.text import parse_ride_time
from ridewire.operators.decode import conform_staging
from ridewire.operators.ordered import with_numbers
from ridewire.schemas import FLOAT_FIELDS, TRIP_FIELDS
from ridewire.session import cut_lineage

REPLAY_ORDER = ["event_time", "arrival_time", "src_partition", "src_offset"]


def replay_messages(trips: DataFrame) -> DataFrame:
    """Landed rides as messages of a topic with one partition, in drop-off order.

    ``offset`` is the ride's place in the topic, from 0 without gaps; ties go by arrival, partition
    and offset.  ``value`` is a JSON object of the 17 ride fields, nulls included; NaN and infinities
    are written as texts.  Rows equal in partition and offset are copies and are sent once.  Rides
    without a readable drop-off time are left to ``unreadable_rides``.
    """
    value = F.to_json(F.struct(*TRIP_FIELDS), {"ignoreNullFields": "false"})
    timed = trips.select(parse_ride_time("dropOffTime").alias("event_time"), "arrival_time", "src_partition",
                         "src_offset", value.alias("value")).filter("event_time is not null")
    return with_numbers(timed, REPLAY_ORDER, "offset", drop_copies=True).select(
        "offset", "event_time", "src_partition", "src_offset", "value")


def unreadable_rides(trips: DataFrame) -> DataFrame:
    """Landed rides whose drop-off time is not a real yyyy-MM-dd HH:mm:ss, with the reason."""
    reason = F.when(F.col("dropOffTime").isNull(), "no drop-off time").otherwise("unreadable drop-off time")
    return trips.filter(parse_ride_time("dropOffTime").isNull()).withColumn("reason", reason)


def publish_in_order(messages: DataFrame, send: Callable[[DataFrame, int], None], slice_rows: int = 1_000_000) -> int:
    """Hand ``messages`` to ``send`` in slices of ``slice_rows``, by ``offset``; the number of slices.

    A topic partition is ordered by arrival, so slice n + 1 is sent after slice n is complete, and
    each is a DataFrame of one sorted partition.  ``send`` gets the slice and its number, and should
    skip a slice that an earlier run completed.
    """
    # Stored by offset, so that each slice reads only its own part of the files.
    stored = cut_lineage(messages)
    last = stored.agg(F.max("offset")).first()[0]
    slices = 0 if last is None else last // slice_rows + 1
    for number in range(slices):
        rows = stored.filter((F.col("offset") >= number * slice_rows) & (F.col("offset") < (number + 1) * slice_rows))
        send(rows.repartition(1).sortWithinPartitions("offset"), number)
    return slices


def _judged(records: DataFrame, *extra: str) -> DataFrame:
    """Ride records of 17 texts as typed fields, with ``reason`` where one does not fit.

    No field may be null, both times must be real and written yyyy-MM-dd HH:mm:ss, trip seconds must be
    a 32-bit integer and the other numbers finite 32-bit floats; spaces around numbers are ignored.
    """
    typed = conform_staging(records.select(*TRIP_FIELDS, *extra))
    wrong = [F.when(parse_ride_time(c).isNull(), F.lit(c)) for c in ("pickUpTime", "dropOffTime")]
    wrong += [F.when(F.abs(c) == float("inf"), F.lit(c)) for c in FLOAT_FIELDS]
    bad = F.array_union("bad_fields", F.array_compact(F.array(*wrong)))
    return typed.withColumn("reason", F.when(F.size(bad) > 0, F.concat(F.lit("bad field: "), F.array_join(bad, ","))))


def csv_records(lines: DataFrame) -> DataFrame:
    """CSV lines (file_name, line_no, line) as typed ride records with a ``reason`` for rejects."""
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)
    split = lines.select("file_name", "line_no", "line", fields.alias("_fields")).select(
        "file_name", "line_no", "line", F.size("_fields").alias("_n"),
        *[F.get("_fields", i).alias(name) for i, name in enumerate(TRIP_FIELDS)])
    wrong_size = F.when(F.col("_n") != len(TRIP_FIELDS), F.concat(F.col("_n").cast("string"), F.lit(" fields")))
    return _judged(split, "file_name", "line_no", "line", "_n").withColumn(
        "reason", F.coalesce(wrong_size, "reason")).drop("_n")


def staging_records(staging: DataFrame) -> DataFrame:
    """Staging records as typed ride records, with a ``reason`` and the stored ``record`` for rejects."""
    stored = F.to_json(F.struct(*TRIP_FIELDS), {"ignoreNullFields": "false"})
    return _judged(staging.withColumn("record", stored), "record")


def complete_history(trips: DataFrame, lines: DataFrame, staging: DataFrame) -> DataFrame:
    """Every different ride of three sources once, with the number of rows that hold it in each.

    Rides are the same if all 17 fields are equal, with null equal to null, NaN to NaN and -0 to 0.
    Landed trips count as they are; of lines and staging records only accepted ones do.  Copies are
    counted in each task before rides are shuffled.
    """
    sources = {"landed_rows": trips, "csv_rows": csv_records(lines).filter("reason is null"),
               "staging_rows": staging_records(staging).filter("reason is null")}
    rides = None
    for source, rows in sources.items():
        counted = rows.select(*[F.col(c).cast("long") if c == "trip_time_in_secs" else F.col(c) for c in TRIP_FIELDS],
                              *[F.lit(int(name == source)).cast("long").alias(name) for name in sources])
        rides = counted if rides is None else rides.unionByName(counted)
    return rides.groupBy(*TRIP_FIELDS).agg(*[F.sum(name).alias(name) for name in sources])


def rejected_records(lines: DataFrame, staging: DataFrame) -> DataFrame:
    """(source, file_name, line_no, record, reason) of the records that ``complete_history`` leaves out."""
    from_lines = csv_records(lines).filter("reason is not null").select(
        F.lit("csv").alias("source"), "file_name", "line_no", F.col("line").alias("record"), "reason")
    from_staging = staging_records(staging).filter("reason is not null").select(
        F.lit("staging").alias("source"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"), "record", "reason")
    return from_lines.unionByName(from_staging)
