"""Per-taxi and per-driver ride sequences: idle gaps and shifts.

Both walk each taxi's or driver's rides in time order.  They use the balanced ordered
scans of ``ordered``, so a taxi with a large share of all rides is spread over many
tasks instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions.text import parse_ride_time
from ridewire.operators.ordered import range_buckets, with_neighbour, with_prefix_max
from ridewire.schemas import TRIP_FIELDS


def idle_gaps(trips: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per taxi, the time from each drop-off to the next ride's pick-up.

    Rides with a null medallion or an unparseable time are left out, and rides equal in
    all 17 fields count once.  Rides are ordered by pick-up, then drop-off time.
    """
    pick, drop = parse_ride_time("pickUpTime"), parse_ride_time("dropOffTime")
    rides = (trips.filter(F.col("medallion").isNotNull() & pick.isNotNull() & drop.isNotNull())
             .select(*TRIP_FIELDS).distinct()
             .select("medallion", pick.alias("pick_ts"), drop.alias("drop_ts")))
    order = ["pick_ts", "drop_ts"]
    ranged = range_buckets(rides, ["medallion"], order, buckets)
    nxt = with_neighbour(ranged, ["medallion"], order, ["pick_ts"], "next_", "next")
    gaps = nxt.filter(F.col("next_pick_ts").isNotNull())
    return gaps.select(
        "medallion", F.col("drop_ts").alias("dropoff_time"),
        F.col("next_pick_ts").alias("next_pickup_time"),
        (F.unix_seconds("next_pick_ts") - F.unix_seconds("drop_ts")).alias("idle_secs"))


def shifts(trips: DataFrame, gap_secs: int = 1800, buckets: int | None = None) -> DataFrame:
    """Split each driver's pick-ups into sessions separated by gaps of ``gap_secs`` or
    more.  One row per session with its first pick-up, last pick-up plus the gap, rides
    and revenue (sum of non-null totals)."""
    pick = parse_ride_time("pickUpTime")
    rides = (trips.filter(F.col("licenseId").isNotNull() & pick.isNotNull())
             .select("licenseId", pick.alias("pick_ts"),
                     F.col("total").cast("double").alias("total")))
    keys, order = ["licenseId"], ["pick_ts"]
    ranged = range_buckets(rides, keys, order, buckets)
    prev = with_neighbour(ranged, keys, order, ["pick_ts"], "prev_", "prev")
    gap = F.unix_seconds("pick_ts") - F.unix_seconds("prev_pick_ts")
    starts = prev.withColumn(
        "_start", F.when(F.col("prev_pick_ts").isNull() | (gap >= gap_secs), F.col("pick_ts")))
    sessions = with_prefix_max(starts, keys, order, "_start", "session_start", inclusive=True)
    out = sessions.groupBy("licenseId", "session_start").agg(
        F.count(F.lit(1)).alias("rides"), F.max("pick_ts").alias("_last"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("revenue"))
    return out.select("licenseId", "session_start",
                      (F.col("_last") + F.expr(f"INTERVAL {gap_secs} SECONDS")).alias("session_end"),
                      "rides", "revenue")
