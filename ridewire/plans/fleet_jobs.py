"""Named jobs on how busy taxis and drivers are, each with a reference query in DuckDB SQL.

The reference queries list every second of every ride, which is plain but only suits small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewire.operators import shift_time as st
from ridewire.plans.sql_parts import ride_time
from ridewire.sources.tables import read_table


def _rides_sql(*ids: str) -> str:
    """Rides that last from one second to a day, with epoch seconds and ids in a common form."""
    start, end = (f"CAST(epoch({ride_time(c)}) AS BIGINT)" for c in ("pickUpTime", "dropOffTime"))
    same = ", ".join(f"nullif(upper(trim({c}, ' ')), '') AS _{c}" for c in ids)
    kept = " AND ".join(f"_{c} IS NOT NULL" for c in ids)
    return (f"SELECT * FROM (SELECT DISTINCT src_partition, src_offset, licenseId, medallion, {start} AS s, "
            f"{end} AS e, {same} FROM trips) WHERE e - s BETWEEN 1 AND 86400 AND {kept}")


def fleet_occupancy_by_hour(spark: SparkSession, folder: str, max_ride: int = st.DAY) -> DataFrame:
    """Taxis with a passenger in every hour, and the most at once: is the fleet large enough?"""
    return st.fleet_occupancy(read_table(spark, folder, "trips"), max_ride)


FLEET_OCCUPANCY_BY_HOUR_SQL = f"""
WITH rides AS ({_rides_sql("medallion")}),
busy AS (SELECT DISTINCT _medallion AS taxi, unnest(range(s, e)) AS t FROM rides),
at_once AS (SELECT t, count(*) AS n FROM busy GROUP BY t),
peaks AS (SELECT t // 3600 AS h, max(n) AS peak, arg_max(t, (n, -t)) AS first FROM at_once GROUP BY h)
SELECT make_timestamp(h * 3600000000) AS hour_start, count(DISTINCT taxi) AS taxis, count(*) AS occupied_secs,
       any_value(peak) AS peak_taxis, make_timestamp(any_value(first) * 1000000) AS peak_time
FROM busy JOIN peaks ON h = t // 3600 GROUP BY h
"""


def driver_in_two_taxis(spark: SparkSession, folder: str, max_ride: int = st.DAY) -> DataFrame:
    """Rides whose driver's licence is in use in another taxi as well: shared or stolen licences."""
    return st.driver_clashes(read_table(spark, folder, "trips"), max_ride)


DRIVER_IN_TWO_TAXIS_SQL = f"""
WITH rides AS ({_rides_sql("licenseId", "medallion")}),
busy AS (SELECT DISTINCT _licenseId AS driver, _medallion AS taxi, unnest(range(s, e)) AS t FROM rides),
twice AS (SELECT driver, t FROM busy GROUP BY driver, t HAVING count(*) > 1)
SELECT src_partition, src_offset, licenseId, medallion, make_timestamp(s * 1000000) AS pickup_time,
       make_timestamp(e * 1000000) AS dropoff_time, count(*) AS overlap_secs
FROM rides JOIN twice ON driver = _licenseId AND t >= s AND t < e
GROUP BY src_partition, src_offset, licenseId, medallion, s, e
"""


def driver_hours_limit(spark: SparkSession, folder: str, limit: int = 10 * st.HOUR) -> DataFrame:
    """Rides that end with the driver over the permitted driving time of the last 24 hours."""
    return st.long_shifts(read_table(spark, folder, "trips"), limit)


DRIVER_HOURS_LIMIT_SQL = f"""
WITH rides AS ({_rides_sql("licenseId")}),
busy AS (SELECT DISTINCT _licenseId AS driver, unnest(range(s, e)) AS t FROM rides)
SELECT src_partition, src_offset, licenseId, make_timestamp(e * 1000000) AS dropoff_time, count(*) AS driven_secs
FROM rides JOIN busy ON driver = _licenseId AND t >= e - 86400 AND t < e
GROUP BY src_partition, src_offset, licenseId, e HAVING count(*) > 36000
"""
