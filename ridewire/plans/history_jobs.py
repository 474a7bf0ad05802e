"""Named jobs over the whole ride history: its replay as a topic, and its completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewire.operators import history as hs
from ridewire.plans.sql_parts import ride_time
from ridewire.schemas import FLOAT_FIELDS, TRIP_FIELDS
from ridewire.sources.folders import write_whole
from ridewire.sources.tables import read_table


def replay_rides_in_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """The landed rides as topic messages in drop-off order, for jobs that need ascending times."""
    return hs.replay_messages(read_table(spark, folder, "trips"))


def publish_replay(spark: SparkSession, folder: str, topic: str, failures: str, slice_rows: int = 1_000_000) -> int:
    """Write the replay to a topic folder, slice after slice, and unreadable rides to ``failures``.

    A stream over the topic gets the messages in offset order, as every slice is one newer file.
    A run that broke off can be repeated: complete slices are not written again.
    """
    trips = read_table(spark, folder, "trips")
    write_whole(hs.unreadable_rides(trips), failures)
    return hs.publish_in_order(hs.replay_messages(trips),
                               lambda rows, number: write_whole(rows, f"{topic.rstrip('/')}/slice={number:09d}"), slice_rows)


def _tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in ("trips", "trip_csv_lines", "trip_staging")]


def complete_ride_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride that the landed table, the CSV files or the staging records hold, with where."""
    return hs.complete_history(*_tables(spark, folder))


def write_complete_history(spark: SparkSession, folder: str, history: str, quarantine: str) -> None:
    """Write the complete history as a table, and rejected lines and records with their reasons.

    Both replace the result of an earlier run.
    """
    trips, lines, staging = _tables(spark, folder)
    write_whole(hs.complete_history(trips, lines, staging), history, replace=True)
    write_whole(hs.rejected_records(lines, staging), quarantine, replace=True)


def _accepted_sql(table: str, fields: dict[str, str]) -> str:
    """Accepted records of a table whose columns are all texts, as typed ride columns."""
    number = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    typed, kept = [], []
    for name, text in fields.items():
        trimmed = f"trim({text}, ' ')"
        if name in FLOAT_FIELDS:
            text = f"CASE WHEN regexp_full_match({trimmed}, {number}) THEN TRY_CAST({trimmed} AS FLOAT) END"
            kept.append(f"isfinite({name})")
        elif name == "trip_time_in_secs":
            text = f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS INTEGER) END"
        elif name.endswith("Time"):
            kept.append(f"{ride_time(name)} IS NOT NULL")
        typed.append(f"{text} AS {name}")
        kept.append(f"{name} IS NOT NULL")
    return f"SELECT * FROM (SELECT {', '.join(typed)} FROM {table}) WHERE {' AND '.join(kept)}"


_CSV_FIELDS = {name: f"f[{i}]" for i, name in enumerate(TRIP_FIELDS, 1)}
_CSV_LINES = (r"(SELECT * FROM (SELECT string_split(regexp_replace(line, '\r\z', ''), ',') AS f FROM trip_csv_lines) "
              f"WHERE len(f) = {len(TRIP_FIELDS)})")
_SAME = ", ".join(f"{c} + 0::FLOAT AS {c}" if c in FLOAT_FIELDS else c for c in TRIP_FIELDS)  # -0 becomes 0

COMPLETE_RIDE_HISTORY_SQL = f"""
WITH sources AS (
    SELECT {', '.join(TRIP_FIELDS)}, 'landed' AS source FROM trips
    UNION ALL SELECT *, 'csv' FROM ({_accepted_sql(_CSV_LINES, _CSV_FIELDS)})
    UNION ALL SELECT *, 'staging' FROM ({_accepted_sql("trip_staging", {c: c for c in TRIP_FIELDS})})),
rides AS (SELECT {_SAME}, source FROM sources)
SELECT {', '.join(TRIP_FIELDS)}, count(*) FILTER (source = 'landed') AS landed_rows,
       count(*) FILTER (source = 'csv') AS csv_rows, count(*) FILTER (source = 'staging') AS staging_rows
FROM rides GROUP BY ALL
"""
