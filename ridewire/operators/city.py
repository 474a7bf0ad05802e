"""What rides tell about the city: traffic speed, fares against the meter, and a release that names nobody."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.functions.geo import in_box
from ridewire.functions.text import parse_ride_time
from ridewire.operators.shift_time import DAY, HOUR, same_id, timed_rides
from ridewire.schemas import TRIP_FIELDS
from ridewire.session import cut_lineage

#: Sides of the areas in which rides are released, in grid cells; each fits into the next.
SIDES = (1, 4, 16, 64, 512)


def column_and_row(lon: str, lat: str) -> tuple[Column, Column]:
    """Column and row of a point's grid cell."""
    return (F.expr(f"int(floor((74.05D - abs(double({lon}))) / 0.0014D))"),
            F.expr(f"int(floor((41.0D - double({lat})) / 0.00125D))"))


def _within_box(trips: DataFrame) -> DataFrame:
    return trips.filter(in_box("pickUpLon", "pickUpLat") & in_box("dropOffLon", "dropOffLat"))


def traffic_speed(trips: DataFrame, top_mph: float = 80.0) -> DataFrame:
    """(cell, hour_start, rides, mph): how fast rides that pass a grid cell in an hour are.

    A ride is taken to move straight and evenly between the cells of its ends, which must lie in the
    city.  ``mph`` is the distance of these rides over their time.  Rides equal in all fields count
    once; those without readable times, longer than a day, or with a speed of 0 or over ``top_mph``
    are left out.  Rides are spread over cells in each task and added up before the shuffle.
    """
    rides = timed_rides(_within_box(trips.select(*TRIP_FIELDS)), [], DAY)
    took = F.col("_end") - F.col("_start")
    speed = F.col("trip_distance").cast("double") * HOUR / took
    (x0, y0), (x1, y1) = column_and_row("pickUpLon", "pickUpLat"), column_and_row("dropOffLon", "dropOffLat")
    paths = rides.filter((speed > 0) & (speed <= top_mph)).distinct().select(
        F.col("trip_distance").cast("double").alias("miles"), took.alias("secs"), "_start", x0.alias("x"), y0.alias("y"),
        (x1 - x0).alias("dx"), (y1 - y0).alias("dy")).withColumn("n", F.greatest(F.abs("dx"), F.abs("dy")))
    # A ride that stays in its cell takes one step of length 0; the divisor only must not be 0.
    steps, i = F.greatest("n", F.lit(1)), F.col("i")
    passed = paths.withColumn("i", F.explode(F.sequence(F.lit(0), "n"))).select(
        *[(F.col(at) + F.floor((2 * F.col(by) * i + steps) / (2 * steps))).alias(at) for at, by in (("x", "dx"), ("y", "dy"))],
        F.floor((F.col("_start") * steps + F.col("secs") * i) / (HOUR * steps)).alias("hour"), "miles", "secs")
    return passed.groupBy((F.col("x") + 250 * F.col("y")).cast("int").alias("cell"), "hour").agg(
        F.count("*").alias("rides"), (F.sum("miles") * HOUR / F.sum("secs")).alias("mph")).select(
            "cell", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "rides", "mph")


def meter_check(trips: DataFrame, most: float = 1000.0) -> DataFrame:
    """(medallion, rides, avg_fare, avg_expected_fare) of each taxi, to find meters that charge too much.

    The expected fare is linear in distance and minutes and fitted to the whole fleet by least squares,
    from means and covariances that one distributed aggregate gives.  Fares and distances must lie
    between 0 and ``most``.  Rides equal in all fields count once; ids are compared, and rides without
    an id or readable times or longer than a day left out, as in the fleet reports.
    """
    number = {c: F.col(c).cast("double") for c in ("fare_amount", "trip_distance")}
    fair = (number["fare_amount"].between(0, most)) & (number["trip_distance"].between(0, most))
    rides = cut_lineage(timed_rides(trips.select(*TRIP_FIELDS).filter(fair), ["medallion"], DAY).distinct().select(
        F.col("_medallion").alias("medallion"), number["fare_amount"].alias("fare"), number["trip_distance"].alias("miles"),
        ((F.col("_end") - F.col("_start")) / 60).alias("minutes")))
    names = ("miles", "minutes")
    row = rides.agg(*[F.avg(c) for c in (*names, "fare")], *[F.covar_pop(a, b) for a in names for b in (*names, "fare")]).first()
    if row[0] is None:
        return rides.select("medallion", F.lit(0).cast("long").alias("rides"), "fare", "miles").toDF(
            "medallion", "rides", "avg_fare", "avg_expected_fare")
    table = np.array(row[3:]).reshape(2, 3)
    per_mile, per_minute = map(float, np.linalg.pinv(table[:, :2]) @ table[:, 2])
    expected = row[2] + per_mile * (F.col("miles") - row[0]) + per_minute * (F.col("minutes") - row[1])
    return rides.groupBy("medallion").agg(F.count("*").alias("rides"), F.avg("fare").alias("avg_fare"),
                                          F.avg(expected).alias("avg_expected_fare"))


def anonymous_release(trips: DataFrame, least_taxis: int = 10) -> tuple[DataFrame, DataFrame]:
    """Groups of rides that at least ``least_taxis`` taxis made, and the rides that are withheld.

    Rides are grouped by pick-up hour and the areas of both ends.  Areas start as single grid cells and
    widen through ``SIDES``; at each width the groups with enough taxis are published, and only rides
    in none go on.  Each ride is in one group at most.  The groups have pickup_hour, side, the numbers
    of both areas, rides, taxis and avg_total.  Rides equal in all fields count once; those without a
    taxi, a readable pick-up time, a finite total or both ends in the city are left out.
    """
    pickup, total = F.unix_seconds(parse_ride_time("pickUpTime")), F.col("total").cast("double")
    ends = [*column_and_row("pickUpLon", "pickUpLat"), *column_and_row("dropOffLon", "dropOffLat")]
    areas = ["pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]
    usable = _within_box(trips.select(*TRIP_FIELDS)).filter(
        same_id("medallion").isNotNull() & pickup.isNotNull() & (F.abs(total) < float("inf"))).distinct()
    # One row for each taxi and pair of cells in an hour is all that the widening needs.
    left = cut_lineage(usable.select(same_id("medallion").alias("taxi"), F.floor(pickup / HOUR).alias("hour"),
                                     *[end.alias(name) for end, name in zip(ends, areas, strict=True)], total.alias("total"))
                       .groupBy("taxi", "hour", *areas).agg(F.count("*").alias("rides"), F.sum("total").alias("total")))
    published = None
    for side in SIDES:
        wide = [F.floor(F.col(area) / side).cast("int").alias(f"_{area}") for area in areas]
        key = ["hour", *[f"_{area}" for area in areas]]
        placed = left.select("*", *wide)
        groups = cut_lineage(placed.groupBy(*key, "taxi").agg(F.sum("rides").alias("rides"), F.sum("total").alias("total"))
                             .groupBy(*key).agg(F.sum("rides").alias("rides"), F.count("*").alias("taxis"),
                                                (F.sum("total") / F.sum("rides")).alias("avg_total"))
                             .filter(F.col("taxis") >= least_taxis))
        rows = groups.select(F.timestamp_seconds(F.col("hour") * HOUR).alias("pickup_hour"), F.lit(side).alias("side"),
                             *[F.col(f"_{area}").alias(area) for area in areas], "rides", "taxis", "avg_total")
        published = rows if published is None else published.unionByName(rows)
        left = cut_lineage(placed.join(groups.select(*key), key, "left_anti").select(*left.columns))
    return published, left
