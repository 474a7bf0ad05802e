"""Rankings re-evaluated as the ride stream advances, emitted when they change.

The stream is processed in arrival slices (micro-batches of ``slice_secs`` of arrival
time).  After each slice the event-time high-water mark T is the largest drop-off time
of all rides arrived so far, and a ranking looks at the rides arrived so far whose
drop-off lies in (T - window, T].  A row is emitted for every slice after which the
ranking differs from the one after the previous slice, together with the slice's last
arriving ride (the trigger) and the batching delay from that ride's arrival to the end
of its slice.

Each ride counts in a contiguous run of slices: from its arrival slice up to the last
slice whose T is still below its drop-off plus the window.  That last slice is found
with an as-of lookup into the (monotone) sequence of T values, done as a balanced
ordered scan, so no task sees more than its share of the rides and nothing is joined
pairwise.  The per-slice table has one row per slice that received rides: it grows
with the time span covered, not with the number of rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions.geo import grid_cell, in_box
from ridewire.operators.event_time import with_event_time
from ridewire.operators.leaders import leaders_per_step
from ridewire.operators.ordered import parts_for, range_buckets, with_prefix_max
from ridewire.session import cut_lineage

_US = 1_000_000


def arrival_slices(events: DataFrame, slice_secs: int) -> DataFrame:
    """One row per arrival slice with rides: ``_slice``, the high-water mark ``_T``
    (micros) after it, and its last arriving ride as ``trig``."""
    slice_us = slice_secs * _US
    tagged = events.withColumn("_slice", F.floor(F.unix_micros("arrival_time") / slice_us))
    order = F.struct("arrival_time", "src_partition", "src_offset")
    per = tagged.groupBy("_slice").agg(
        F.max("_et_us").alias("_m"),
        F.max_by(F.struct("arrival_time", "src_partition", "src_offset"), order).alias("trig"))
    running = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Small (one row per slice) and read by several later steps: materialize it once.
    return cut_lineage(per.withColumn("_T", F.max("_m").over(running)).drop("_m"))


def slice_runs(rides: DataFrame, slices: DataFrame, slice_secs: int, window_secs: int
               ) -> DataFrame:
    """Add ``_a`` (arrival slice) and ``_b`` (last slice whose high-water mark is below
    the ride's drop-off plus the window) to each ride.

    ``_b`` is one before the first slice with T >= drop-off + window.  The rides and the
    slices are put in one order by that key (descending, slices first on ties) and a
    running maximum of -slice gives, for every ride, the smallest such slice.
    """
    slice_us, window_us = slice_secs * _US, window_secs * _US
    keyed_rides = rides.select(
        "*", F.floor(F.unix_micros("arrival_time") / slice_us).alias("_a"),
        (F.col("_et_us") + F.lit(window_us)).alias("_key"), F.lit(0).alias("_type"),
        F.lit(None).cast("long").alias("_neg_s"))
    keyed_slices = slices.select(
        F.col("_T").alias("_key"), F.lit(1).alias("_type"),
        (-F.col("_slice")).cast("long").alias("_neg_s"))
    both = keyed_rides.unionByName(keyed_slices, allowMissingColumns=True).select(
        "*", (-F.col("_key")).alias("_nk"), (-F.col("_type")).alias("_nt"))
    ranged = range_buckets(both, [], ["_nk", "_nt"])
    scanned = with_prefix_max(ranged, [], ["_nk", "_nt"], "_neg_s", "_first", inclusive=True)
    last_slice = slices.agg(F.max("_slice")).first()[0]
    runs = scanned.filter(F.col("_type") == 0).withColumn(
        "_b", F.coalesce(-F.col("_first") - 1, F.lit(last_slice)).cast("long"))
    return runs.drop("_key", "_type", "_neg_s", "_nk", "_nt", "_first", "_bucket", "_tie")


def _emit_changes(ranked: DataFrame, slices: DataFrame, slice_secs: int,
                  key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Rows for the slices whose ranking differs from the previous slice's."""
    entry = F.struct(F.col("rank"), *[F.col(c) for c in key_cols + value_cols])
    lists = ranked.groupBy("_slice").agg(F.array_sort(F.collect_list(entry)).alias("_list"))
    evaluated = slices.join(lists, "_slice", "left").withColumn(
        "_list", F.coalesce("_list", F.array().cast(lists.schema["_list"].dataType)))
    previous = F.lag("_list").over(Window.orderBy("_slice"))
    changed = evaluated.withColumn("_prev", previous).filter(
        (F.col("_prev").isNull() & (F.size("_list") > 0))
        | (F.col("_prev").isNotNull() & (F.col("_list") != F.col("_prev"))))
    slice_end_us = (F.col("_slice") + 1) * (slice_secs * _US)
    rows = changed.select(
        F.timestamp_micros(slice_end_us.cast("long")).alias("slice_end"),
        F.timestamp_micros("_T").alias("window_end"),
        F.col("trig.src_partition").alias("trigger_partition"),
        F.col("trig.src_offset").alias("trigger_offset"),
        ((slice_end_us - F.unix_micros("trig.arrival_time")) / _US).alias("delay_secs"),
        F.explode_outer("_list").alias("e"))
    return rows.select("slice_end", "window_end", "trigger_partition", "trigger_offset",
                       "delay_secs", F.col("e.rank").alias("rank"),
                       *[F.col(f"e.{c}").alias(c) for c in key_cols + value_cols])


def route_top_changes(trips: DataFrame, slice_secs: int = 60, window_secs: int = 1800,
                      top: int = 10) -> DataFrame:
    """The top routes (pick-up cell, drop-off cell) of the last ``window_secs`` of event
    time, re-evaluated after every arrival slice and emitted when the list changes.

    Rides count when both ends are in the city box; ties rank the smaller pick-up cell,
    then drop-off cell, first.
    """
    events = with_event_time(trips, ["pickUpLon", "pickUpLat", "dropOffLon", "dropOffLat"])
    slices = arrival_slices(events, slice_secs)
    inside = (F.coalesce(in_box("pickUpLon", "pickUpLat"), F.lit(False))
              & F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False)))
    rides = events.filter(inside).select(
        "arrival_time", "_et_us", grid_cell("pickUpLon", "pickUpLat").alias("pickup_cell"),
        grid_cell("dropOffLon", "dropOffLat").alias("dropoff_cell"))
    runs = slice_runs(rides, slices, slice_secs, window_secs)
    ranked = leaders_per_step(runs, ["pickup_cell", "dropoff_cell"], top, parts_for(trips)).withColumnRenamed("_step", "_slice")
    return _emit_changes(ranked, slices, slice_secs, ["pickup_cell", "dropoff_cell"], ["rides"])


def profitable_cell_changes(trips: DataFrame, slice_secs: int = 60, profit_secs: int = 900,
                            empty_secs: int = 1800, top: int = 10,
                            accuracy: int = 10000) -> DataFrame:
    """The most profitable cells, re-evaluated after every arrival slice and emitted
    when the list changes.

    A cell's profit is the median fare plus tip of the rides picked up in it whose
    drop-off lies in the last ``profit_secs``.  A taxi is empty in the cell of its
    latest drop-off for ``empty_secs`` after it, until a newer drop-off of the same taxi
    has arrived.  Profitability is profit / empty taxis, for cells with at least one
    empty taxi and one recent ride; ties rank the smaller cell first.  Only rides with
    both ends in the city box count; the median is approximate (rank error at most
    rides / ``accuracy``).
    """
    events = with_event_time(trips, ["medallion", "pickUpLon", "pickUpLat", "dropOffLon",
                                     "dropOffLat", "fare_amount", "tip_amount"])
    slices = arrival_slices(events, slice_secs)
    inside = (F.coalesce(in_box("pickUpLon", "pickUpLat"), F.lit(False))
              & F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False)))
    rides = events.filter(inside)

    fares = rides.filter(F.col("fare_amount").isNotNull() & F.col("tip_amount").isNotNull()) \
        .select("arrival_time", "_et_us", grid_cell("pickUpLon", "pickUpLat").alias("cell"),
                (F.col("fare_amount").cast("double") + F.col("tip_amount").cast("double"))
                .alias("amount"))
    fare_runs = slice_runs(fares, slices, slice_secs, profit_secs).filter(F.col("_b") >= F.col("_a"))
    profit = (fare_runs.select("cell", "amount", F.explode(F.sequence("_a", "_b")).alias("_slice"))
              .groupBy("_slice", "cell").agg(
                  F.percentile_approx("amount", 0.5, accuracy).alias("median_profit")))

    drops = rides.filter(F.col("medallion").isNotNull()).select(
        "medallion", "arrival_time", "src_partition", "src_offset", "_et_us",
        grid_cell("dropOffLon", "dropOffLat").alias("cell"))
    drop_runs = slice_runs(drops, slices, slice_secs, empty_secs)
    # The slice at which a newer drop-off of the same taxi has arrived: the smallest
    # arrival slice among its later drop-offs, a running maximum of -slice taken in
    # reverse event order within each taxi.
    rev = drop_runs.select("*", (-F.col("_et_us")).alias("_ne"),
                           (-F.unix_micros("arrival_time")).alias("_na"),
                           (-F.col("src_partition")).alias("_np"),
                           (-F.col("src_offset")).alias("_no"), (-F.col("_a")).alias("_neg_a"))
    order = ["_ne", "_na", "_np", "_no"]
    superseded = with_prefix_max(range_buckets(rev, ["medallion"], order), ["medallion"], order,
                                 "_neg_a", "_next")
    empty_runs = superseded.withColumn(
        "_end", F.least("_b", F.coalesce(-F.col("_next") - 1, F.col("_b")))).filter(
        F.col("_end") >= F.col("_a"))
    empty = (empty_runs.select("cell", F.explode(F.sequence("_a", "_end")).alias("_slice"))
             .groupBy("_slice", "cell").agg(F.count(F.lit(1)).alias("empty_taxis")))

    scored = profit.join(empty, ["_slice", "cell"]).withColumn(
        "profitability", F.col("median_profit") / F.col("empty_taxis"))
    w = Window.partitionBy("_slice").orderBy(F.col("profitability").desc(), "cell")
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= top)
    return _emit_changes(ranked, slices, slice_secs, ["cell"],
                         ["empty_taxis", "median_profit", "profitability"])
