"""Named jobs on the city's traffic, fares and ride data for publication, with reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.operators import city, pooling
from ridewire.plans.sql_parts import in_box, ride_time, wide
from ridewire.schemas import TRIP_FIELDS
from ridewire.sources.folders import write_whole
from ridewire.sources.tables import read_table

_SECS = {c: f"CAST(epoch({ride_time(c)}) AS BIGINT)" for c in ("pickUpTime", "dropOffTime")}
_RIDES = (f"(SELECT DISTINCT {', '.join(TRIP_FIELDS)}, {_SECS['pickUpTime']} AS s, {_SECS['dropOffTime']} AS e, "
          "nullif(upper(trim(medallion, ' ')), '') AS taxi FROM trips)")
_BOTH_IN = f"{in_box('pickUpLon', 'pickUpLat')} AND {in_box('dropOffLon', 'dropOffLat')}"
_CELLS = ", ".join(f"CAST(floor((74.05::DOUBLE - abs({wide(end + 'Lon')})) / 0.0014::DOUBLE) AS BIGINT) AS x{i}, "
                   f"CAST(floor((41.0::DOUBLE - {wide(end + 'Lat')}) / 0.00125::DOUBLE) AS BIGINT) AS y{i}"
                   for i, end in enumerate(("pickUp", "dropOff")))


def congestion_by_cell_hour(spark: SparkSession, folder: str) -> DataFrame:
    """How fast traffic moves through each grid cell in each hour, from all rides that pass it."""
    return city.traffic_speed(read_table(spark, folder, "trips"))


CONGESTION_BY_CELL_HOUR_SQL = f"""
WITH rides AS (SELECT {_CELLS}, s, e - s AS d, {wide('trip_distance')} AS miles FROM {_RIDES}
               WHERE {_BOTH_IN} AND e - s BETWEEN 1 AND 86400),
paths AS (SELECT *, greatest(abs(x1 - x0), abs(y1 - y0)) AS n FROM rides WHERE miles > 0 AND miles * 3600 / d <= 80),
steps AS (SELECT *, greatest(n, 1) AS m, unnest(range(n + 1)) AS i FROM paths),
passed AS (SELECT x0 + CAST(floor((2 * (x1 - x0) * i + m) / (2 * m)) AS BIGINT) AS x,
                  y0 + CAST(floor((2 * (y1 - y0) * i + m) / (2 * m)) AS BIGINT) AS y, (s * m + d * i) // (3600 * m) AS h,
                  miles, d FROM steps)
SELECT CAST(x + 250 * y AS INTEGER) AS cell, make_timestamp(h * 3600000000) AS hour_start, count(*) AS rides,
       sum(miles) * 3600 / sum(d) AS mph
FROM passed GROUP BY x + 250 * y, h
"""


def meter_tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxi's mean fare beside what distance and time explain across the whole fleet."""
    return city.meter_check(read_table(spark, folder, "trips"))


def release_anonymous_rides(spark: SparkSession, folder: str, least_taxis: int = 10) -> DataFrame:
    """Where, when and at what price people ride, in groups of at least ten taxis."""
    return city.anonymous_release(read_table(spark, folder, "trips"), least_taxis)[0]


def write_anonymous_release(spark: SparkSession, folder: str, path: str, least_taxis: int = 10) -> int:
    """Write the release as a table, in place of an earlier one; the number of rides withheld."""
    published, withheld = city.anonymous_release(read_table(spark, folder, "trips"), least_taxis)
    write_whole(published, path, replace=True)
    return withheld.agg(F.coalesce(F.sum("rides"), F.lit(0))).first()[0]


def _release_sql(sides: tuple[int, ...] = city.SIDES) -> str:
    """One step for each width: the groups that are large enough, and the rides left after them."""
    steps = [f"left0 AS (SELECT {_CELLS}, s // 3600 AS h, taxi, {wide('total')} AS total FROM {_RIDES} "
             f"WHERE {_BOTH_IN} AND s IS NOT NULL AND taxi IS NOT NULL AND isfinite(total))"]
    key = "h, a, b, c, d"
    for i, side in enumerate(sides):
        areas = ", ".join(f"CAST({c} // {side} AS INTEGER) AS {name}" for c, name in zip(("x0", "y0", "x1", "y1"), "abcd"))
        steps += [f"placed{i} AS (SELECT *, {areas} FROM left{i})",
                  f"groups{i} AS (SELECT {key}, {side} AS side, count(*) AS rides, count(DISTINCT taxi) AS taxis, "
                  f"avg(total) AS avg_total FROM placed{i} GROUP BY {key} HAVING count(DISTINCT taxi) >= 10)",
                  f"left{i + 1} AS (SELECT x0, y0, x1, y1, h, taxi, total FROM placed{i} ANTI JOIN groups{i} USING ({key}))"]
    published = " UNION ALL ".join(f"SELECT * FROM groups{i}" for i in range(len(sides)))
    return (f"WITH {', '.join(steps)} SELECT make_timestamp(h * 3600000000) AS pickup_hour, side, a AS pickup_x, "
            f"b AS pickup_y, c AS dropoff_x, d AS dropoff_y, rides, taxis, avg_total FROM ({published})")


RELEASE_ANONYMOUS_RIDES_SQL = _release_sql()


def pool_shared_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that would be left if rides from block to block within ten minutes shared a taxi of four."""
    return pooling.pool_rides(read_table(spark, folder, "trips"))
