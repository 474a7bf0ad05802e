"""Shared trips against seating one ride after another in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from ridewire.operators.pooling import pool_rides
from ridewire.plans import city_jobs as cj
from ridewire.schemas import TRIP_FIELDS
from tests.compare import duck


def seated(rides: list[tuple], max_wait: int = 600, max_rides: int = 4) -> Counter:
    """(blocks, first and last pick-up, rides) of all trips, from (pickup_block, dropoff_block, second)."""
    trips = defaultdict(list)
    for *route, at in sorted(rides):
        own = trips[tuple(route)]
        if own and at <= own[-1][0] + max_wait and own[-1][2] < max_rides:
            own[-1] = (own[-1][0], at, own[-1][2] + 1)
        else:
            own.append((at, at, 1))
    return Counter((*route, *trip) for route, own in trips.items() for trip in own)


def pooled(found) -> Counter:
    seconds = found.selectExpr("pickup_block", "dropoff_block", "unix_seconds(first_pickup)", "unix_seconds(last_pickup)", "rides")
    return Counter(tuple(r) for r in seconds.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_rides_are_seated_in_order(spark, data_root, name):
    folder = os.path.join(data_root, name)
    wide = {c: f"CAST({c} AS DOUBLE)" for c in ("pickUpLon", "pickUpLat", "dropOffLon", "dropOffLat")}
    block = {end: f"CAST(floor(floor((74.05::DOUBLE - abs({wide[end + 'Lon']})) / 0.0014::DOUBLE) / 5) "
                  f"+ 50 * floor(floor((41.0::DOUBLE - {wide[end + 'Lat']}) / 0.00125::DOUBLE) / 5) AS INTEGER)"
             for end in ("pickUp", "dropOff")}
    inside = " AND ".join(f"{wide[end + 'Lon']} BETWEEN -74.05 AND -73.7 AND {wide[end + 'Lat']} BETWEEN 40.5 AND 41.0"
                          for end in block)
    rides = duck(folder).execute(f"""
        SELECT {block['pickUp']}, {block['dropOff']}, CAST(epoch(try_strptime(pickUpTime, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS sec
        FROM (SELECT DISTINCT {', '.join(TRIP_FIELDS)} FROM trips)
        WHERE {inside} AND regexp_full_match(pickUpTime, '[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9]{{2}}(:[0-9]{{2}}){{2}}')
              AND sec IS NOT NULL""").fetchall()
    assert pooled(cj.pool_shared_rides(spark, folder)) == seated(rides)


@pytest.mark.parametrize(("max_wait", "max_rides"), [(600, 4), (5000, 7), (0, 1), (30, 2)])
def test_a_busy_route_over_many_hours(spark, max_wait, max_rides):
    """Made-up rides on one route: crowded seconds, crowded and nearly empty hours, and gaps."""
    rng = random.Random(max_rides)
    starts = [3600 * hour + rng.choice((0, 5, 1800, 3590, 3599, rng.randrange(3600)))
              for hour in range(30) if hour % 9 != 7 for _ in range(rng.choice((1, 2, 3, 40)))] + [7200] * 50
    values = {c: "null" for c in TRIP_FIELDS} | {
        "medallion": "string(id)", "pickUpTime": "date_format(timestamp_seconds(at), 'yyyy-MM-dd HH:mm:ss')",
        "pickUpLon": "float(-74.0)", "pickUpLat": "float(40.7)", "dropOffLon": "float(-73.9)", "dropOffLat": "float(40.8)"}
    trips = spark.createDataFrame(list(enumerate(starts)), "id long, at long").selectExpr(
        *[f"{value} AS {column}" for column, value in values.items()])
    found = pooled(pool_rides(trips.union(trips.limit(5)), max_wait, max_rides))
    (route,) = {trip[:2] for trip in found}
    assert found == seated([(*route, at) for at in starts], max_wait, max_rides)
    assert pool_rides(trips.limit(0)).count() == 0
