"""Named jobs over ride sequences: event-time windows, lateness, changelogs, gaps,
shifts, and rankings emitted when they change.

The windowed jobs replay the ride stream in arrival order with an exact per-row
watermark (see ``operators.event_time``), so the emitted windows equal what the stream
emits however it is split into batches.  The rankings re-evaluate per minute of
arrivals (see ``operators.rankings``).  Beside the jobs are DuckDB reference queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewire.operators import changelog as cl
from ridewire.operators import event_time as et
from ridewire.operators import shifts as sh
from ridewire.plans.sql_parts import cell, in_box, ride_time
from ridewire.sources.tables import read_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def tumbling_window_all_counts(spark: SparkSession, folder: str, size_secs: int = 5,
                               delay_secs: int = 0) -> DataFrame:
    """Unkeyed ride counts in tumbling event-time windows, late rows dropped."""
    return et.tumbling_counts(_trips(spark, folder), size_secs, delay_secs)


def popular_places_sliding(spark: SparkSession, folder: str, min_rides: int = 5,
                           delay_secs: int = 600) -> DataFrame:
    """Busy drop-off cells in 15-minute windows sliding every 5 minutes."""
    return et.popular_places(_trips(spark, folder), 900, 300, min_rides, delay_secs)


def frequent_routes_top10_windows(spark: SparkSession, folder: str,
                                  delay_secs: int = 1800) -> DataFrame:
    """The ten most frequent routes of each 30-minute window sliding every 5 minutes."""
    return et.frequent_routes(_trips(spark, folder), 1800, 300, 10, delay_secs)


def avg_total_per_area_hour_stream(spark: SparkSession, folder: str,
                                   delay_secs: int = 7200) -> DataFrame:
    """Mean total per drop-off cell and closed hour, with a lateness allowance."""
    return et.hourly_area_totals(_trips(spark, folder), delay_secs)


def per_medallion_hourly_windows(spark: SparkSession, folder: str,
                                 delay_secs: int = 21600) -> DataFrame:
    """Rides, revenue and distance per taxi and closed drop-off hour."""
    return et.medallion_hourly(_trips(spark, folder), delay_secs)


def late_arrival_side_output(spark: SparkSession, folder: str,
                             delay_secs: int = 600) -> DataFrame:
    """Rides that arrived behind the watermark, with how late they were."""
    _, late = et.split_late(_trips(spark, folder), delay_secs, keep=[])
    return late


def write_late_split(trips: DataFrame, on_time_path: str, late_path: str,
                     delay_secs: int = 600) -> None:
    """Write late rides to a side table and on-time rides to the main output."""
    on_time, late = et.split_late(trips, delay_secs)
    late.write.mode("errorifexists").parquet(late_path)
    on_time.write.mode("errorifexists").parquet(on_time_path)


def count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The per-taxi running count of non-null totals as add and retract rows."""
    return cl.count_changelog(_trips(spark, folder))


COUNT_CHANGELOG_SQL = """
WITH f AS (
  SELECT medallion, count(total) AS n,
         arg_min(CASE WHEN total IS NULL THEN 1 ELSE 0 END,
                 (epoch_us(arrival_time), src_partition, src_offset)) AS first_null
  FROM trips GROUP BY medallion),
v AS (SELECT medallion, n, unnest(range(CASE WHEN first_null = 1 THEN 0 ELSE 1 END, n + 1)) AS c
      FROM f)
SELECT true AS is_add, medallion, c AS countTotal FROM v
UNION ALL
SELECT false AS is_add, medallion, c AS countTotal FROM v WHERE c < n
"""


def taxi_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi, idle time between each drop-off and the next pick-up."""
    return sh.idle_gaps(_trips(spark, folder))


_PICK = ride_time("pickUpTime")
_DROP = ride_time("dropOffTime")

TAXI_IDLE_GAPS_SQL = f"""
WITH r AS (
  SELECT DISTINCT medallion, licenseId, pickUpTime, dropOffTime, trip_time_in_secs, trip_distance,
         pickUpLon, pickUpLat, dropOffLon, dropOffLat, payment_type, fare_amount, surcharge,
         mta_tax, tip_amount, tolls_amount, total
  FROM trips WHERE medallion IS NOT NULL AND {_PICK} IS NOT NULL AND {_DROP} IS NOT NULL),
o AS (
  SELECT medallion, {_PICK} AS p, {_DROP} AS d,
         lead({_PICK}) OVER (PARTITION BY medallion ORDER BY {_PICK}, {_DROP}) AS np
  FROM r)
SELECT medallion, d AS dropoff_time, np AS next_pickup_time,
       CAST(epoch(np) - epoch(d) AS BIGINT) AS idle_secs
FROM o WHERE np IS NOT NULL
"""


def driver_sessions(spark: SparkSession, folder: str, gap_secs: int = 1800) -> DataFrame:
    """Each driver's rides split into shifts at pick-up gaps of 30 minutes or more."""
    return sh.shifts(_trips(spark, folder), gap_secs)


DRIVER_SESSIONS_SQL = f"""
WITH r AS (
  SELECT licenseId, {_PICK} AS p, CAST(total AS DOUBLE) AS total
  FROM trips WHERE licenseId IS NOT NULL AND {_PICK} IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(p) OVER w IS NULL OR epoch(p) - epoch(lag(p) OVER w) >= 1800
            THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY licenseId ORDER BY p)),
n AS (SELECT *, sum(s) OVER (PARTITION BY licenseId ORDER BY p, s DESC
                             ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT licenseId, min(p) AS session_start, max(p) + INTERVAL 1800 SECOND AS session_end,
       count(*) AS rides, coalesce(sum(total), 0) AS revenue
FROM n GROUP BY licenseId, sid
"""


def _events_sql(extra: str = "") -> str:
    """Parseable rides with the watermark each one saw (largest earlier-arriving event
    time, in micros) as DuckDB SQL."""
    return f"""
e AS (SELECT *, epoch_us({_DROP}) AS et FROM trips WHERE {_DROP} IS NOT NULL),
w AS (SELECT *, max(et) OVER (ORDER BY arrival_time, src_partition, src_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen{extra}
      FROM e)"""


def _windowed_sql(size_us: int, slide_us: int, delay_us: int, where: str = "true") -> str:
    per_row = -(-size_us // slide_us)
    return f"""
x AS (SELECT w.*, (et // {slide_us}) * {slide_us} - k * {slide_us} AS ws
      FROM w, range(0, {per_row}) t(k)),
c AS (SELECT *, ws + {size_us} AS we FROM x
      WHERE ws + {size_us} > et AND (seen IS NULL OR ws + {size_us} > seen - {delay_us})
        AND {where}),
f AS (SELECT max(et) - {delay_us} AS final_wm FROM e)"""


_IN_DROP = in_box("dropOffLon", "dropOffLat")
_IN_PICK = in_box("pickUpLon", "pickUpLat")

TUMBLING_WINDOW_ALL_COUNTS_SQL = f"""
WITH {_events_sql()}, {_windowed_sql(5_000_000, 5_000_000, 0)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, count(*) AS rides
FROM c GROUP BY ws, we HAVING we <= (SELECT final_wm FROM f)
"""

POPULAR_PLACES_SLIDING_SQL = f"""
WITH {_events_sql()}, {_windowed_sql(900_000_000, 300_000_000, 600_000_000, _IN_DROP)}
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       {cell('dropOffLon', 'dropOffLat')} AS cell, count(*) AS rides
FROM c GROUP BY ws, we, 3 HAVING we <= (SELECT final_wm FROM f) AND count(*) >= 5
"""

FREQUENT_ROUTES_TOP10_WINDOWS_SQL = f"""
WITH {_events_sql()},
     {_windowed_sql(1_800_000_000, 300_000_000, 1_800_000_000, f"{_IN_DROP} AND {_IN_PICK}")},
g AS (SELECT ws, we, {cell('pickUpLon', 'pickUpLat')} AS pickup_cell,
             {cell('dropOffLon', 'dropOffLat')} AS dropoff_cell, count(*) AS rides
      FROM c GROUP BY 1, 2, 3, 4 HAVING we <= (SELECT final_wm FROM f)),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY rides DESC, pickup_cell,
                                                     dropoff_cell) AS rank FROM g)
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       CAST(rank AS INTEGER) AS rank, pickup_cell, dropoff_cell, rides
FROM r WHERE rank <= 10
"""

AVG_TOTAL_PER_AREA_HOUR_STREAM_SQL = f"""
WITH {_events_sql()}, {_windowed_sql(3_600_000_000, 3_600_000_000, 7_200_000_000, _IN_DROP)}
SELECT {cell('dropOffLon', 'dropOffLat')} AS area, make_timestamp(ws) AS hour_start,
       count(*) AS rides, avg(CAST(total AS DOUBLE)) AS avg_total
FROM c GROUP BY 1, ws, we HAVING we <= (SELECT final_wm FROM f)
"""

PER_MEDALLION_HOURLY_WINDOWS_SQL = f"""
WITH {_events_sql()}, {_windowed_sql(3_600_000_000, 3_600_000_000, 21_600_000_000)}
SELECT medallion, make_timestamp(ws) AS hour_start, count(*) AS rides,
       coalesce(sum(CAST(total AS DOUBLE)), 0) AS revenue,
       coalesce(sum(CAST(trip_distance AS DOUBLE)), 0) AS distance
FROM c GROUP BY medallion, ws, we HAVING we <= (SELECT final_wm FROM f)
"""

LATE_ARRIVAL_SIDE_OUTPUT_SQL = f"""
WITH {_events_sql()}
SELECT src_partition, src_offset, {_DROP} AS event_time,
       make_timestamp(seen - 600000000) AS watermark,
       CAST((seen - 600000000 - et) // 1000000 AS BIGINT) AS lateness_secs
FROM w WHERE et < seen - 600000000
"""


def frequent_routes_change_stream(spark: SparkSession, folder: str, slice_secs: int = 60
                                  ) -> DataFrame:
    """The ten most frequent routes of the last 30 minutes, re-evaluated after every
    minute of arrivals and emitted, with the triggering ride and batching delay, each
    time the list changes."""
    from ridewire.operators.rankings import route_top_changes
    return route_top_changes(_trips(spark, folder), slice_secs, 1800, 10)


FREQUENT_ROUTES_CHANGE_STREAM_SQL = f"""
WITH e AS (
  SELECT *, epoch_us({_DROP}) AS et, epoch_us(arrival_time) // 60000000 AS slice
  FROM trips WHERE {_DROP} IS NOT NULL),
s AS (
  SELECT slice, max(et) AS m,
         arg_max(src_partition, (epoch_us(arrival_time), src_partition, src_offset)) AS tp,
         arg_max(src_offset, (epoch_us(arrival_time), src_partition, src_offset)) AS tofs,
         max(epoch_us(arrival_time)) AS ta
  FROM e GROUP BY slice),
t AS (SELECT *, max(m) OVER (ORDER BY slice ROWS UNBOUNDED PRECEDING) AS hw FROM s),
r AS (
  SELECT slice AS a, et, {cell('pickUpLon', 'pickUpLat')} AS pickup_cell,
         {cell('dropOffLon', 'dropOffLat')} AS dropoff_cell
  FROM e WHERE {_IN_PICK} AND {_IN_DROP}),
rb AS (
  SELECT r.*, coalesce((SELECT min(slice) FROM t WHERE t.hw >= r.et + 1800000000) - 1,
                       (SELECT max(slice) FROM t)) AS b
  FROM r),
c AS (
  SELECT t.slice, pickup_cell, dropoff_cell, count(*) AS rides
  FROM rb JOIN t ON t.slice >= rb.a AND t.slice <= rb.b
  GROUP BY 1, 2, 3),
k AS (
  SELECT *, row_number() OVER (PARTITION BY slice ORDER BY rides DESC, pickup_cell,
                                                       dropoff_cell) AS rank
  FROM c),
l AS (
  SELECT slice, list({{'rank': rank, 'pickup_cell': pickup_cell, 'dropoff_cell': dropoff_cell,
                       'rides': rides}} ORDER BY rank) AS lst
  FROM k WHERE rank <= 10 GROUP BY slice),
v AS (
  SELECT t.*, coalesce(l.lst, []) AS lst, lag(coalesce(l.lst, [])) OVER (ORDER BY t.slice) AS prev
  FROM t LEFT JOIN l USING (slice)),
ch AS (
  SELECT * FROM v WHERE (prev IS NULL AND len(lst) > 0) OR (prev IS NOT NULL AND lst <> prev))
SELECT make_timestamp((slice + 1) * 60000000) AS slice_end, make_timestamp(hw) AS window_end,
       tp AS trigger_partition, tofs AS trigger_offset,
       ((slice + 1) * 60000000 - ta) / 1e6 AS delay_secs,
       CAST(x.rank AS INTEGER) AS rank, x.pickup_cell, x.dropoff_cell, x.rides
FROM ch, LATERAL (SELECT unnest(CASE WHEN len(lst) = 0 THEN [NULL] ELSE lst END) AS x)
"""


def profitable_cells_stream(spark: SparkSession, folder: str, slice_secs: int = 60
                            ) -> DataFrame:
    """The ten most profitable cells (median recent fare plus tip over empty taxis),
    re-evaluated after every minute of arrivals and emitted when the list changes."""
    from ridewire.operators.rankings import profitable_cell_changes
    return profitable_cell_changes(_trips(spark, folder), slice_secs)
