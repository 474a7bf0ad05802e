"""Enrichment of rides with processing time and the grid cell of the drop-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewire.functions.geo import grid_cell
from ridewire.schemas import ENRICHED


def processing_time(run_time=None) -> Column:
    """The enrichment clock, cut to milliseconds: the current time, or a fixed
    ``run_time`` (a datetime or timestamp text) for backfills and reproducible runs."""
    clock = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    return F.timestamp_millis(F.unix_millis(clock))


def enrich_rides(rides: DataFrame, run_time=None, with_cell: bool = True,
                 keep: list[str] | None = None) -> DataFrame:
    """medallion, processing time and the drop-off cell of every ride.

    There is no geofence: a drop-off at (0, 0) gets cell 8252892.  The cell is null
    for null or NaN coordinates or magnitudes above 10000.  A narrow projection with no
    shuffle: it runs in the scan stage.  ``keep`` lists extra leading columns.
    """
    cols = [F.col(c) for c in (keep or [])]
    cols += [F.col("medallion"), processing_time(run_time).alias("TimeStamp")]
    if with_cell:
        cols.append(grid_cell("dropOffLon", "dropOffLat").alias("Area"))
    return rides.select(*cols)


def insert_by_position(df: DataFrame, sink: T.StructType = ENRICHED) -> DataFrame:
    """Bind a query's columns to a sink's columns by position, as SQL INSERT INTO does.

    The arity must match and each column must cast to the sink's type; the columns are
    then renamed to the sink's names.
    """
    if len(df.columns) != len(sink.fields):
        raise ValueError(f"sink expects {len(sink.fields)} columns, query has {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, sink.fields)])


def to_json_messages(df: DataFrame, value_name: str = "value") -> DataFrame:
    """Each row as one JSON object, nulls written as null; timestamps in ISO form with
    milliseconds and their offset (Z in a UTC session)."""
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
    return df.select(F.to_json(F.struct(*df.columns), opts).alias(value_name))
