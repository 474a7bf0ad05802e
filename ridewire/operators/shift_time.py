"""How long taxis and drivers are busy, from rides that overlap, repeat and cross hours.

Rides are cut at the clock hours they reach into.  A taxi or driver then has at most 3,600 different
starts within an hour, however many rides it has, so everything below groups rides by key and hour:
no key needs all its rides in one task, and repeated rides are combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions.text import parse_ride_time
from ridewire.operators.ordered import parts_for
from ridewire.session import cut_lineage

HOUR = 3600
DAY = 24 * HOUR
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def same_id(column: str) -> Column:
    """An id without surrounding spaces and in upper case (A-Z only); null for a blank one."""
    return F.nullif(F.translate(F.trim(column), _LOWER, _UPPER), F.lit(""))


def timed_rides(trips: DataFrame, ids: Sequence[str], max_ride: int = DAY) -> DataFrame:
    """Rides with all ``ids`` and readable times that last from 1 to ``max_ride`` seconds.

    Adds ``_<id>`` for each id in its common form, and ``_start`` and ``_end`` in epoch seconds.
    """
    start, end = (F.unix_seconds(parse_ride_time(c)) for c in ("pickUpTime", "dropOffTime"))
    timed = trips.select("*", start.alias("_start"), end.alias("_end"),
                         *[same_id(c).alias(f"_{c}") for c in ids])
    for column in ids:
        timed = timed.filter(F.col(f"_{column}").isNotNull())
    return timed.filter(F.col("_end") - F.col("_start") > 0).filter(F.col("_end") - F.col("_start") <= max_ride)


def by_hour(rides: DataFrame) -> DataFrame:
    """One row for each clock hour that a ride reaches into: ``hour`` (hours since the epoch), and the
    seconds ``since`` and ``until`` in it."""
    hours = F.sequence(F.floor(F.col("_start") / HOUR), F.floor((F.col("_end") - 1) / HOUR))
    begin = F.col("hour") * HOUR
    return rides.withColumn("hour", F.explode(hours)) \
        .withColumn("since", F.greatest(F.col("_start") - begin, F.lit(0)).cast("int")) \
        .withColumn("until", F.least(F.col("_end") - begin, F.lit(HOUR)).cast("int"))


def busy_spans(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, hour, since, until): spans that do not overlap and cover the same seconds as ``pieces``."""
    longest = pieces.groupBy(*keys, "hour", "since").agg(F.max("until").alias("until"))
    earlier = Window.partitionBy(*keys, "hour").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    return longest.withColumn("since", F.greatest("since", F.max("until").over(earlier))).filter("since < until")


def changes(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, hour, second, change): how many spans begin less how many end at each second."""
    ends = F.explode(F.array(F.struct(F.col("since").alias("second"), F.lit(1).alias("change")),
                             F.struct(F.col("until").alias("second"), F.lit(-1).alias("change"))))
    return spans.select(*keys, "hour", ends.alias("_end")).groupBy(
        *keys, "hour", F.col("_end.second").alias("second")).agg(F.sum("_end.change").alias("change"))


def fleet_occupancy(trips: DataFrame, max_ride: int = DAY) -> DataFrame:
    """Per UTC hour: taxis with a passenger, their seconds in all, the most at once, and when first.

    A taxi is occupied from pick-up up to drop-off; rides of one taxi that overlap or repeat occupy
    it once.  Ids that differ in case or surrounding spaces are one taxi.  Rides without an id or a
    readable time, and those that last no second or over ``max_ride``, are left out.
    """
    rides = timed_rides(trips.select("medallion", "pickUpTime", "dropOffTime"), ["medallion"], max_ride)
    spans = cut_lineage(busy_spans(by_hour(rides).select("_medallion", "hour", "since", "until"), ["_medallion"]))
    totals = spans.groupBy("hour", "_medallion").agg(F.sum(F.col("until") - F.col("since")).alias("_secs")) \
        .groupBy("hour").agg(F.count("*").alias("taxis"), F.sum("_secs").alias("occupied_secs"))
    at_once = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    peaks = changes(spans, []).withColumn("_taxis", at_once).groupBy("hour").agg(
        F.max(F.struct("_taxis", (-F.col("second")).alias("_before"))).alias("_peak"))
    begin = F.col("hour") * HOUR
    return totals.join(peaks, "hour").select(
        F.timestamp_seconds(begin).alias("hour_start"), "taxis", "occupied_secs",
        F.col("_peak._taxis").alias("peak_taxis"), F.timestamp_seconds(begin - F.col("_peak._before")).alias("peak_time"))


def _seconds_before(moments: DataFrame, keys: Sequence[str], at_least: int) -> DataFrame:
    """(keys, hour, second, before): for how many seconds of the hour before ``second`` at least
    ``at_least`` spans were open, for every second that ``moments`` (keys, hour, second, change) names."""
    in_order = Window.partitionBy(*keys, "hour").orderBy("second")
    opened = moments.groupBy(*keys, "hour", "second").agg(F.sum("change").alias("change")) \
        .withColumn("_open", F.sum("change").over(in_order)).withColumn("_next", F.lead("second").over(in_order))
    busy = F.when(F.col("_open") >= at_least, F.col("_next") - F.col("second")).otherwise(0)
    return opened.withColumn("_busy", busy).select(*keys, "hour", "second", F.coalesce(
        F.sum("_busy").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))


def driver_clashes(trips: DataFrame, max_ride: int = DAY) -> DataFrame:
    """Rides during which the same driver also has a ride in another taxi, and for how many seconds.

    Within a ride its own taxi is in use, so another one is too exactly while the driver uses two or
    more.  Those seconds are added up once per driver and hour, and a ride takes the difference between
    its end and its start; rides are never paired with each other.  Rides are dealt by driver and hour
    once, and all but the last sum over the hours of a ride is done where they then lie.  Rides equal in
    partition and offset count once; ids are compared and rides left out as in ``fleet_occupancy``.
    """
    ride = ["src_partition", "src_offset", "licenseId", "medallion", "_start", "_end"]
    keys = ["_licenseId", "hour"]
    timed = timed_rides(trips.select("src_partition", "src_offset", "licenseId", "medallion", "pickUpTime", "dropOffTime"),
                        ["licenseId", "medallion"], max_ride)
    rides = by_hour(timed.select(*ride, "_licenseId", "_medallion")).repartition(parts_for(trips), *keys)
    same_taxi = Window.partitionBy(*keys, "_medallion").orderBy("since", "src_partition", "src_offset")
    same_hour, source = Window.partitionBy(*keys), F.struct("src_partition", "src_offset")
    # Of each piece, only what lies after all earlier ones of its taxi adds to the taxis in use.
    pieces = rides.withColumn("_copy", F.lag(source).over(same_taxi).eqNullSafe(source)) \
        .withColumn("_new", F.greatest("since", F.max("until").over(same_taxi.rowsBetween(Window.unboundedPreceding, -1)))) \
        .withColumn("_several", F.min("_medallion").over(same_hour) != F.max("_medallion").over(same_hour)) \
        .filter("_several and not _copy")
    adds = (F.col("_new") < F.col("until")).cast("int")
    at_once = F.col("_new") == F.col("since")

    def moment(second: str, change: Column, side: int) -> Column:
        return F.struct(F.col(second).alias("second"), change.alias("change"), F.lit(side).alias("side"))

    moments = F.array_compact(F.array(
        moment("since", F.when(at_once, adds).otherwise(0), -1), moment("until", -adds, 1),
        F.when(~at_once & (adds == 1), moment("_new", adds, 0))))
    in_order = Window.partitionBy(*keys).orderBy("second")
    busy = F.when(F.col("_open") >= 2, F.col("_next") - F.col("second")).otherwise(0)
    before = F.coalesce(F.sum("_busy").over(in_order.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shared = pieces.select(*keys, *ride, F.explode(moments).alias("_moment")).select(*keys, *ride, "_moment.*") \
        .withColumn("_open", F.sum("change").over(in_order)).withColumn("_next", F.lead("second").over(in_order)) \
        .withColumn("_busy", busy).withColumn("_secs", F.col("side") * before)
    hours = shared.groupBy(*keys, *ride).agg(F.sum("_secs").alias("_secs")).filter("_secs > 0")
    return hours.groupBy(*ride).agg(F.sum("_secs").alias("overlap_secs")).select(
        "src_partition", "src_offset", "licenseId", "medallion", F.timestamp_seconds("_start").alias("pickup_time"),
        F.timestamp_seconds("_end").alias("dropoff_time"), "overlap_secs")


def long_shifts(trips: DataFrame, limit: int = 10 * HOUR, max_ride: int = DAY) -> DataFrame:
    """Rides that end with the driver over ``limit`` seconds of driving in the 24 hours before.

    Seconds that several rides of a driver cover count once, in any taxi.  The driving time up to any
    second is what the driver's earlier hours add up to, and the part of the current hour before that
    second; a ride takes the difference between its drop-off and the second a day earlier.  Rides
    equal in partition and offset count once; ids are compared and rides left out as in
    ``fleet_occupancy``.
    """
    rides = timed_rides(trips.select("src_partition", "src_offset", "licenseId", "pickUpTime", "dropOffTime"),
                        ["licenseId"], max_ride)
    keys = ["_licenseId", "hour"]
    spans = cut_lineage(busy_spans(by_hour(rides).select(*keys, "since", "until"), ["_licenseId"]))
    # Both ends of the 24 hours lie at the same second of their hours.
    ends = cut_lineage(rides.select("src_partition", "src_offset", "licenseId", "_licenseId", "_end").distinct()
                       .withColumn("_hour", F.floor(F.col("_end") / HOUR))
                       .withColumn("second", (F.col("_end") % HOUR).cast("int")))
    named = ends.select("_licenseId", "second", F.explode(F.array("_hour", F.col("_hour") - 24)).alias("hour"),
                        F.lit(0).cast("long").alias("change"))
    within = _seconds_before(changes(spans, ["_licenseId"]).unionByName(named), ["_licenseId"], 1)
    hours = spans.groupBy(*keys).agg(F.sum(F.col("until") - F.col("since")).alias("_secs"))
    # Every hour that a ride asks for gets a row, so that the hours add up without gaps.
    asked = named.select(*keys, F.lit(0).cast("long").alias("_secs"))
    earlier = Window.partitionBy("_licenseId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    sums = hours.unionByName(asked).groupBy(*keys).agg(F.sum("_secs").alias("_secs")).select(
        *keys, F.coalesce(F.sum("_secs").over(earlier), F.lit(0)).alias("_earlier"))
    driven = cut_lineage(within.join(sums, keys).select(*keys, "second", (F.col("before") + F.col("_earlier")).alias("_driven")))
    found = ends
    for name, hour in (("_now", F.col("_hour")), ("_then", F.col("_hour") - 24)):
        found = found.withColumn("hour", hour).join(driven.withColumnRenamed("_driven", name), [*keys, "second"]).drop("hour")
    return found.withColumn("driven_secs", F.col("_now") - F.col("_then")).filter(F.col("driven_secs") > limit).select(
        "src_partition", "src_offset", "licenseId", F.timestamp_seconds("_end").alias("dropoff_time"), "driven_secs")
