"""Shared trips: rides between the same two blocks at nearly the same time, put into one taxi."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.functions.geo import in_box
from ridewire.functions.text import parse_ride_time
from ridewire.operators.city import column_and_row
from ridewire.operators.shift_time import HOUR
from ridewire.schemas import TRIP_FIELDS
from ridewire.session import cut_lineage

ROUTE = ("pickup_block", "dropoff_block")


def _block(lon: str, lat: str) -> Column:
    """The block of 5 by 5 grid cells that a point lies in; 50 blocks make a row."""
    x, y = column_and_row(lon, lat)
    return (F.floor(x / 5) + 50 * F.floor(y / 5)).cast("int")


def _long(value: int | None) -> Column:
    return F.lit(value).cast("long")


def _boarding(trip: Column, at: Column, rides: Column, max_wait: int, max_rides: int) -> tuple[Column, Column]:
    """How many of the rides that start at ``at`` join the open trip, and how many open new ones."""
    joins = F.when(at <= trip["first"] + max_wait, F.least(max_rides - trip["n"], rides)).otherwise(_long(0))
    return joins, rides - joins


def _after(trip: Column, at: Column, rides: Column, max_wait: int, max_rides: int) -> list[Column]:
    """The open trip once these rides are seated: when it started and how many rides it has."""
    joins, opens = _boarding(trip, at, rides, max_wait, max_rides)
    return [F.when(opens > 0, at).otherwise(trip["first"]).alias("first"),
            F.when(opens > 0, (opens - 1) % max_rides + 1).otherwise(trip["n"] + joins).alias("n")]


def pool_rides(trips: DataFrame, max_wait: int = 600, max_rides: int = 4) -> DataFrame:
    """(pickup_block, dropoff_block, first_pickup, last_pickup, rides) of every shared trip.

    Rides with both ends in the city are pooled if their blocks agree.  In pick-up order, a ride joins
    the latest trip if it starts at most ``max_wait`` seconds after that trip's first pick-up and finds
    fewer than ``max_rides`` rides there; otherwise it opens a new trip.  Rides equal in all fields
    count once; those without a readable pick-up time are left out.

    Each ride's place depends on all earlier ones of its route, but a busy route is still split by
    hours.  A trip that is open at the turn of the hour takes at most ``max_rides - 1`` rides of the next
    one, so each hour works out what it leaves open in each of these few cases.  One short pass over a
    route's hours picks the case that holds.  Rides of one second are counted first, so an hour has
    3,600 entries at most.
    """
    pickup = F.unix_seconds(parse_ride_time("pickUpTime"))
    rides = trips.select(*TRIP_FIELDS).filter(
        in_box("pickUpLon", "pickUpLat") & in_box("dropOffLon", "dropOffLat") & pickup.isNotNull()).distinct()
    seconds = rides.groupBy(_block("pickUpLon", "pickUpLat").alias(ROUTE[0]),
                            _block("dropOffLon", "dropOffLat").alias(ROUTE[1]), pickup.alias("at")).agg(F.count("*").alias("n"))
    hours = seconds.groupBy(*ROUTE, F.floor(F.col("at") / HOUR).alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("at", "n"))).alias("seconds"))

    def left_open(taken: Column) -> Column:
        """The trip that an hour leaves open if an earlier one takes its first ``taken`` rides."""
        def seat(trip: Column, x: Column) -> Column:
            left = F.greatest(x["n"] - trip["skip"], _long(0))
            return F.struct(*_after(trip, x["at"], left, max_wait, max_rides),
                            F.greatest(trip["skip"] - x["n"], _long(0)).alias("skip"))

        start = F.struct(_long(None).alias("first"), _long(0).alias("n"), taken.alias("skip"))
        return F.aggregate("seconds", start, seat, lambda trip: F.struct(trip["first"], trip["n"]))

    # The first rides of an hour are all that an earlier trip can take.
    some = F.slice("seconds", 1, max(max_rides - 1, 1))
    head = F.flatten(F.transform(some, lambda x: F.array_repeat(x["at"], F.least(x["n"], _long(max_rides)).cast("int"))))
    hours = cut_lineage(hours.select("*", F.slice(head, 1, max_rides).alias("head"), F.transform(
        F.sequence(_long(0), _long(max_rides - 1)), left_open).alias("cases")))

    def next_hour(state: Column, hour: Column) -> Column:
        room = F.slice(hour["head"], F.lit(1), (max_rides - state["n"]).cast("int"))
        taken = F.size(F.filter(room, lambda at: at <= state["first"] + max_wait))
        case = F.get(hour["cases"], taken)
        return F.struct(
            F.coalesce(case["first"], state["first"]).alias("first"),
            F.when(case["first"].isNull(), state["n"] + taken).otherwise(case["n"]).alias("n"),
            F.concat(state["before"], F.array(F.struct(hour["hour"].alias("hour"), state["first"].alias("first"),
                                                       state["n"].alias("n")))).alias("before"))

    nothing = F.struct(_long(None).alias("first"), _long(0).alias("n"),
                       F.array().cast("array<struct<hour: bigint, first: bigint, n: bigint>>").alias("before"))
    before = hours.groupBy(*ROUTE).agg(F.sort_array(F.collect_list(F.struct("hour", "head", "cases"))).alias("hours")) \
        .select(*ROUTE, F.explode(F.aggregate("hours", nothing, next_hour, lambda state: state["before"])).alias("x")) \
        .select(*ROUTE, "x.*")

    def seat_and_note(trip: Column, x: Column) -> Column:
        joins, opens = _boarding(trip, x["at"], x["n"], max_wait, max_rides)
        note = F.struct(trip["first"].alias("first"), x["at"].alias("at"), joins.alias("joins"), opens.alias("opens"))
        return F.struct(*_after(trip, x["at"], x["n"], max_wait, max_rides),
                        F.concat(trip["notes"], F.array(note)).alias("notes"))

    start = F.struct("first", "n", F.array().cast(
        "array<struct<first: bigint, at: bigint, joins: bigint, opens: bigint>>").alias("notes"))
    notes = hours.select(*ROUTE, "hour", "seconds").join(before, [*ROUTE, "hour"]).select(
        *ROUTE, F.explode(F.aggregate("seconds", start, seat_and_note, lambda trip: trip["notes"])).alias("x")).select(*ROUTE, "x.*")
    # Of the trips that open in one second, only the last can have room left; the others are full.
    joined = F.struct("first", F.col("at").alias("last"), F.col("joins").alias("rides"), _long(0).alias("full"))
    opened = F.struct(F.col("at").alias("first"), F.col("at").alias("last"), ((F.col("opens") - 1) % max_rides + 1).alias("rides"),
                      F.floor((F.col("opens") - 1) / max_rides).alias("full"))
    parts = notes.select(*ROUTE, F.explode(F.array_compact(F.array(
        F.when(F.col("joins") > 0, joined), F.when(F.col("opens") > 0, opened)))).alias("x")).select(*ROUTE, "x.*")
    last = parts.groupBy(*ROUTE, "first").agg(F.max("last").alias("last"), F.sum("rides").alias("rides"),
                                              F.max("full").alias("full"))
    full = F.array_repeat(F.struct(F.col("first").alias("last"), _long(max_rides).alias("rides")), F.col("full").cast("int"))
    return last.select(*ROUTE, "first", F.explode(F.concat(F.array(F.struct("last", "rides")), full)).alias("x")).select(
        *ROUTE, F.timestamp_seconds("first").alias("first_pickup"), F.timestamp_seconds("x.last").alias("last_pickup"),
        F.col("x.rides").alias("rides"))
