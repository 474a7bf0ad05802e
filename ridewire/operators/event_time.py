"""Event-time windows and late-row routing, replayed exactly over arrival order.

A streaming engine decides lateness with the watermark it has seen so far: here, the
largest event time among rows that arrived earlier, minus an allowed delay D.  These
functions compute, for a whole table in arrival order, exactly what a per-row
watermark would have decided, so results do not depend on how the stream was cut into
batches.  The largest event time before each second of arrival comes from one maximum per
second, so only rows that arrive within the same second are put in order.

The live streaming form of the same jobs (``streaming.jobs``) uses Spark's own
per-batch watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions.geo import grid_cell, in_box
from ridewire.functions.text import parse_ride_time
from ridewire.operators.leaders import leaders_per_step
from ridewire.operators.ordered import parts_for, with_max_so_far

ARRIVAL_ORDER = ("arrival_time", "src_partition", "src_offset")
_US = 1_000_000


def with_event_time(trips: DataFrame, keep: Sequence[str] | None = None,
                    time_col: str = "dropOffTime") -> DataFrame:
    """Rows with a parseable drop-off, with ``event_time`` and ``_et_us`` (micros).

    Only the arrival-order columns and ``keep`` are carried on (all columns when
    ``keep`` is None), so that rows are narrow when they are shuffled.
    """
    et = parse_ride_time(time_col)
    cols = trips.columns if keep is None else list(dict.fromkeys([*ARRIVAL_ORDER, *keep]))
    return (trips.select(*cols, et.alias("event_time")).filter(F.col("event_time").isNotNull())
            .withColumn("_et_us", F.unix_micros("event_time")))


def with_seen_watermark(events: DataFrame, delay_secs: int) -> DataFrame:
    """Add ``_wm_us``: the largest event time (micros) of earlier-arriving rows minus
    the delay; null for the first row.  Rows are sorted by seconds of arrival."""
    second = F.unix_seconds("arrival_time")
    seen = with_max_so_far(events, [], F.floor(second / 3600), second, ARRIVAL_ORDER, "_et_us", "_seen_us")
    return seen.withColumn("_wm_us", F.col("_seen_us") - F.lit(delay_secs * _US))


def final_watermark_us(events: DataFrame, delay_secs: int) -> int | None:
    """The watermark after the last row: the largest event time minus the delay.

    A single scalar, computed by a distributed aggregate.
    """
    row = events.agg(F.max("_et_us").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"]) - delay_secs * _US


def _assign_windows(df: DataFrame, size_secs: int, slide_secs: int | None) -> DataFrame:
    """One row per (row, window holding it); windows start at multiples of the slide
    from the epoch."""
    size, slide = size_secs * _US, (slide_secs or size_secs) * _US
    last_start = F.floor(F.col("_et_us") / slide) * slide
    per_row = -(-size // slide)
    exploded = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))))
    start = last_start - F.col("_k") * slide
    return (exploded.withColumn("_ws_us", start.cast("long"))
            .filter(F.col("_ws_us") + size > F.col("_et_us"))
            .withColumn("_we_us", F.col("_ws_us") + size).drop("_k"))


def counted_in_windows(events: DataFrame, size_secs: int, slide_secs: int | None,
                       delay_secs: int) -> tuple[DataFrame, int | None]:
    """Rows placed in their windows and kept only where the window was still open when
    the row arrived.  Returns the rows and the final watermark (micros)."""
    seen = with_seen_watermark(events, delay_secs)
    windows = _assign_windows(seen, size_secs, slide_secs)
    counted = windows.filter(F.col("_wm_us").isNull() | (F.col("_we_us") > F.col("_wm_us")))
    return counted, final_watermark_us(events, delay_secs)


def _closed(df: DataFrame, final_wm: int | None) -> DataFrame:
    if final_wm is None:
        return df.limit(0)
    return df.filter(F.col("_we_us") <= F.lit(final_wm))


def _window_cols() -> list[Column]:
    return [F.timestamp_micros("_ws_us").alias("window_start"),
            F.timestamp_micros("_we_us").alias("window_end")]


def tumbling_counts(trips: DataFrame, size_secs: int = 5, delay_secs: int = 0) -> DataFrame:
    """Unkeyed counts of rides per event-time window, for windows closed at the end."""
    counted, final_wm = counted_in_windows(with_event_time(trips, []), size_secs, None,
                                           delay_secs)
    grouped = counted.groupBy("_ws_us", "_we_us").agg(F.count(F.lit(1)).alias("rides"))
    return _closed(grouped, final_wm).select(*_window_cols(), "rides")


def popular_places(trips: DataFrame, size_secs: int = 900, slide_secs: int = 300,
                   min_rides: int = 5, delay_secs: int = 600) -> DataFrame:
    """(window, drop-off cell) pairs with at least ``min_rides`` in-box drop-offs."""
    events = with_event_time(trips, ["dropOffLon", "dropOffLat"]).withColumn(
        "_in", F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False)))
    counted, final_wm = counted_in_windows(events, size_secs, slide_secs, delay_secs)
    cells = counted.filter("_in").withColumn("cell", grid_cell("dropOffLon", "dropOffLat"))
    grouped = cells.groupBy("_ws_us", "_we_us", "cell").agg(F.count(F.lit(1)).alias("rides"))
    out = _closed(grouped, final_wm).filter(F.col("rides") >= min_rides)
    return out.select(*_window_cols(), "cell", "rides")


def frequent_routes(trips: DataFrame, size_secs: int = 1800, slide_secs: int = 300,
                    top: int = 10, delay_secs: int = 1800) -> DataFrame:
    """The ``top`` cell-to-cell routes of each sliding window, ranked by rides.

    A ride counts in a run of windows: from the first that holds it and was still open when it
    arrived, up to the last that starts before it and has closed at the end.
    """
    inside = (F.coalesce(in_box("pickUpLon", "pickUpLat"), F.lit(False))
              & F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False)))
    events = with_event_time(trips, ["pickUpLon", "pickUpLat", "dropOffLon", "dropOffLat"]).select(
        *ARRIVAL_ORDER, "_et_us", F.when(inside, grid_cell("pickUpLon", "pickUpLat")).alias("pickup_cell"),
        F.when(inside, grid_cell("dropOffLon", "dropOffLat")).alias("dropoff_cell"))
    size, slide = size_secs * _US, slide_secs * _US
    final_wm = final_watermark_us(events, delay_secs)
    last_closed = None if final_wm is None else (final_wm - size) // slide
    # Windows are numbered by their start, in slides since the epoch; they end after the ride and
    # after the watermark that it saw.
    runs = with_seen_watermark(events, delay_secs).filter("pickup_cell is not null").select(
        "pickup_cell", "dropoff_cell",
        (F.floor((F.greatest("_et_us", "_wm_us") - size) / slide) + 1).alias("_a"),
        F.least(F.floor(F.col("_et_us") / slide), F.lit(last_closed).cast("long")).alias("_b"))
    ranked = leaders_per_step(runs if final_wm is not None else runs.limit(0), ["pickup_cell", "dropoff_cell"], top,
                              parts_for(trips))
    return ranked.withColumn("_ws_us", F.col("_step") * slide).withColumn("_we_us", F.col("_ws_us") + size).select(
        *_window_cols(), "rank", "pickup_cell", "dropoff_cell", "rides")


def hourly_area_totals(trips: DataFrame, delay_secs: int = 7200) -> DataFrame:
    """Rides and mean total per in-box drop-off cell and closed clock hour."""
    events = with_event_time(trips, ["dropOffLon", "dropOffLat", "total"]).withColumn(
        "_in", F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False)))
    counted, final_wm = counted_in_windows(events, 3600, None, delay_secs)
    kept = counted.filter("_in").withColumn("area", grid_cell("dropOffLon", "dropOffLat"))
    grouped = kept.groupBy("area", "_ws_us", "_we_us").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(F.col("total").cast("double")).alias("avg_total"))
    return _closed(grouped, final_wm).select(
        "area", F.timestamp_micros("_ws_us").alias("hour_start"), "rides", "avg_total")


def medallion_hourly(trips: DataFrame, delay_secs: int = 21600) -> DataFrame:
    """Rides, revenue and distance per taxi and closed drop-off hour."""
    events = with_event_time(trips, ["medallion", "total", "trip_distance"])
    counted, final_wm = counted_in_windows(events, 3600, None, delay_secs)
    grouped = counted.groupBy("medallion", "_ws_us", "_we_us").agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum(F.col("total").cast("double")), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.col("trip_distance").cast("double")), F.lit(0.0)).alias("distance"))
    return _closed(grouped, final_wm).select(
        "medallion", F.timestamp_micros("_ws_us").alias("hour_start"), "rides", "revenue",
        "distance")


def split_late(trips: DataFrame, delay_secs: int = 600, keep: Sequence[str] | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (on time, late): late rows have an event time before the
    watermark they saw.  Late rows carry ``watermark`` and ``lateness_secs``; on-time
    rows keep ``keep`` (all columns when None) for the main output."""
    seen = with_seen_watermark(with_event_time(trips, keep), delay_secs)
    is_late = F.coalesce(F.col("_et_us") < F.col("_wm_us"), F.lit(False))
    late = seen.filter(is_late).select(
        "src_partition", "src_offset", "event_time",
        F.timestamp_micros("_wm_us").alias("watermark"),
        F.expr("(_wm_us - _et_us) div 1000000").alias("lateness_secs"))
    on_time = seen.filter(~is_late).drop("_et_us", "_seen_us", "_wm_us")
    return on_time, late
