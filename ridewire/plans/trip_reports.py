"""Named batch reports over the landed ride table ``trips``.

Each job takes (spark, folder) where ``folder`` holds the tables, and returns a
DataFrame.  Beside each job is a reference query in DuckDB SQL over the same tables;
the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.functions.geo import register_sql_functions
from ridewire.operators import enrich as en
from ridewire.functions.text import parse_ride_time
from ridewire.operators import trip_stats as ts
from ridewire.plans.sql_parts import cell, centre_lat, centre_lon, in_box, ride_time
from ridewire.session import run_folder
from ridewire.sources.folders import write_whole
from ridewire.sources.tables import read_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


_PICK_BOX = in_box("pickUpLon", "pickUpLat")
_DROP_BOX = in_box("dropOffLon", "dropOffLat")
_PICK_CELL = cell("pickUpLon", "pickUpLat")
_DROP_CELL = cell("dropOffLon", "dropOffLat")
_DROP_TS = ride_time("dropOffTime")
_PICK_TS = ride_time("pickUpTime")


def geofence_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed ride's pick-up and drop-off are inside the city box."""
    return ts.geofence_flags(_trips(spark, folder))


GEOFENCE_RIDES_SQL = f"""
SELECT src_partition, src_offset, {_PICK_BOX} AS pickup_inside, {_DROP_BOX} AS dropoff_inside
FROM trips
"""


def assign_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cell ids of each landed ride's pick-up and drop-off."""
    return ts.grid_cells(_trips(spark, folder))


ASSIGN_GRID_CELLS_SQL = f"""
SELECT src_partition, src_offset, {_PICK_CELL} AS pickup_cell, {_DROP_CELL} AS dropoff_cell
FROM trips
"""


def cell_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Centre longitude and latitude of every distinct drop-off cell."""
    return ts.dropoff_cell_centres(_trips(spark, folder))


CELL_CENTERS_SQL = f"""
SELECT cell, {centre_lon('cell')} AS centre_lon, {centre_lat('cell')} AS centre_lat
FROM (SELECT DISTINCT {_DROP_CELL} AS cell FROM trips) WHERE cell IS NOT NULL
"""

# The query answered through the SQL functions: geofence, cell and centre of every
# drop-off, the centre flattened.
GEO_FUNCTIONS_QUERY = """
SELECT src_partition, src_offset,
       isInNYC(dropOffLon, dropOffLat) AS in_nyc,
       toCellId(dropOffLon, dropOffLat) AS cell,
       toCoords(toCellId(dropOffLon, dropOffLat)).lon AS centre_lon,
       toCoords(toCellId(dropOffLon, dropOffLat)).lat AS centre_lat
FROM {table}
"""


def sql_geo_functions(spark: SparkSession, folder: str, view: str = "trips") -> DataFrame:
    """Register isInNYC, toCellId and toCoords and answer a SQL query with them."""
    register_sql_functions(spark)
    _trips(spark, folder).createOrReplaceTempView(view)
    return spark.sql(GEO_FUNCTIONS_QUERY.format(table=view))


SQL_GEO_FUNCTIONS_SQL = f"""
SELECT src_partition, src_offset, {_DROP_BOX} AS in_nyc, {_DROP_CELL} AS cell,
       {centre_lon(_DROP_CELL)} AS centre_lon, {centre_lat(_DROP_CELL)} AS centre_lat
FROM trips
"""


def dropoff_cell_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-offs per in-box cell with the cell centre, for a map dashboard."""
    return ts.dropoff_heatmap(_trips(spark, folder))


DROPOFF_CELL_HEATMAP_SQL = f"""
SELECT cell, count(*) AS rides, {centre_lon('cell')} AS centre_lon,
       {centre_lat('cell')} AS centre_lat
FROM (SELECT {_DROP_CELL} AS cell FROM trips WHERE {_DROP_BOX})
GROUP BY cell
"""


def avg_total_per_area_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ride total per drop-off cell and hour, in-box drop-offs only."""
    return ts.avg_total_per_area_hour(_trips(spark, folder))


AVG_TOTAL_PER_AREA_HOUR_SQL = f"""
SELECT {_DROP_CELL} AS area, date_trunc('hour', {_DROP_TS}) AS hour_start,
       count(*) AS rides, count(total) AS totals, avg(CAST(total AS DOUBLE)) AS avg_total
FROM trips WHERE {_DROP_TS} IS NOT NULL AND {_DROP_BOX}
GROUP BY 1, 2
"""


def origin_destination_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rides and mean distance between pick-up and drop-off cells, both in the box."""
    return ts.origin_destination(_trips(spark, folder))


ORIGIN_DESTINATION_MATRIX_SQL = f"""
SELECT {_PICK_CELL} AS pickup_cell, {_DROP_CELL} AS dropoff_cell, count(*) AS rides,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM trips WHERE {_PICK_BOX} AND {_DROP_BOX}
GROUP BY 1, 2
"""


def top_dropoff_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The ten in-box cells with the most drop-offs."""
    return ts.top_dropoff_cells(_trips(spark, folder), 10)


TOP_DROPOFF_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rides DESC, cell) AS INTEGER) AS rank, cell, rides
FROM (SELECT {_DROP_CELL} AS cell, count(*) AS rides FROM trips WHERE {_DROP_BOX} GROUP BY 1)
ORDER BY rides DESC, cell LIMIT 10
"""


def gps_fault_rate_by_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi, the share of rides with a (0, 0) position at either end."""
    return ts.gps_fault_rate(_trips(spark, folder))


GPS_FAULT_RATE_BY_MEDALLION_SQL = """
SELECT medallion, count(*) AS rides,
       sum(CASE WHEN (pickUpLon = 0 AND pickUpLat = 0) OR (dropOffLon = 0 AND dropOffLat = 0)
           THEN 1 ELSE 0 END) AS missing_gps,
       sum(CASE WHEN (pickUpLon = 0 AND pickUpLat = 0) OR (dropOffLon = 0 AND dropOffLat = 0)
           THEN 1 ELSE 0 END) / count(*) AS share
FROM trips GROUP BY medallion
"""


def medallion_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi and UTC drop-off day: rides, revenue, tips and distance."""
    return ts.medallion_daily_summary(_trips(spark, folder))


MEDALLION_DAILY_SUMMARY_SQL = f"""
SELECT medallion, CAST({_DROP_TS} AS DATE) AS day, count(*) AS rides,
       coalesce(sum(CAST(total AS DOUBLE)), 0) AS revenue,
       coalesce(sum(CAST(tip_amount AS DOUBLE)), 0) AS tips,
       coalesce(sum(CAST(trip_distance AS DOUBLE)), 0) AS distance
FROM trips WHERE {_DROP_TS} IS NOT NULL GROUP BY 1, 2
"""


def hourly_fleet_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per pick-up hour: rides, distinct taxis and distinct drivers."""
    return ts.hourly_fleet_activity(_trips(spark, folder))


HOURLY_FLEET_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', {_PICK_TS}) AS hour_start, count(*) AS rides,
       count(DISTINCT medallion) AS taxis, count(DISTINCT licenseId) AS drivers
FROM trips WHERE {_PICK_TS} IS NOT NULL GROUP BY 1
"""


def payment_mix_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per pick-up hour and payment type: rides and share of the hour's rides."""
    return ts.payment_mix_by_hour(_trips(spark, folder))


PAYMENT_MIX_BY_HOUR_SQL = f"""
SELECT hour_start, payment_type, rides, rides / sum(rides) OVER (PARTITION BY hour_start) AS share
FROM (SELECT date_trunc('hour', {_PICK_TS}) AS hour_start, payment_type, count(*) AS rides
      FROM trips WHERE {_PICK_TS} IS NOT NULL GROUP BY 1, 2)
"""


def tip_rate_by_pickup_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip as a fraction of fare for card rides, per in-box pick-up cell."""
    return ts.tip_rate_by_pickup_cell(_trips(spark, folder))


TIP_RATE_BY_PICKUP_CELL_SQL = f"""
SELECT {_PICK_CELL} AS cell, count(*) AS rides,
       avg(CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE)) AS tip_rate
FROM trips
WHERE payment_type = 'CRD' AND tip_amount IS NOT NULL AND fare_amount > 0
  AND NOT isnan(fare_amount) AND {_PICK_BOX}
GROUP BY 1
"""


def trip_time_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Rides whose reported seconds disagree with the pick-up to drop-off gap."""
    return ts.trip_time_consistency(_trips(spark, folder))


TRIP_TIME_CONSISTENCY_SQL = f"""
SELECT src_partition, src_offset, reported_secs, clock_secs, reported_secs - clock_secs AS difference
FROM (SELECT src_partition, src_offset, trip_time_in_secs AS reported_secs,
             CAST(epoch({_DROP_TS}) - epoch({_PICK_TS}) AS BIGINT) AS clock_secs
      FROM trips
      WHERE trip_time_in_secs IS NOT NULL AND {_PICK_TS} IS NOT NULL AND {_DROP_TS} IS NOT NULL)
WHERE abs(reported_secs - clock_secs) > 60
"""


def speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rides with an implausible average speed (above 80 mph or NaN)."""
    return ts.speed_outliers(_trips(spark, folder))


SPEED_OUTLIERS_SQL = """
SELECT src_partition, src_offset, trip_distance, trip_time_in_secs,
       CASE WHEN trip_time_in_secs > 0
            THEN CAST(trip_distance AS DOUBLE) * 3600 / trip_time_in_secs END AS speed_mph
FROM trips
WHERE trip_distance IS NOT NULL AND trip_time_in_secs IS NOT NULL AND (
      (trip_time_in_secs > 0 AND (CAST(trip_distance AS DOUBLE) * 3600 / trip_time_in_secs > 80
                                  OR isnan(trip_distance)))
   OR (trip_time_in_secs = 0 AND NOT isnan(trip_distance) AND trip_distance > 0))
"""


def driver_taxi_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which drivers drove which taxis, with rides and first and last pick-up."""
    return ts.driver_taxi_pairs(_trips(spark, folder))


DRIVER_TAXI_PAIRS_SQL = f"""
SELECT licenseId, medallion, count(*) AS rides, min({_PICK_TS}) AS first_pickup,
       max({_PICK_TS}) AS last_pickup
FROM trips WHERE medallion IS NOT NULL AND licenseId IS NOT NULL GROUP BY 1, 2
"""


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay per source partition and delay band."""
    return ts.late_arrival_profile(_trips(spark, folder))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (
  SELECT src_partition, epoch_us(arrival_time) - epoch_us({_DROP_TS}) AS delay_us
  FROM trips WHERE {_DROP_TS} IS NOT NULL)
SELECT src_partition,
       CASE WHEN delay_us < 0 THEN 'early' WHEN delay_us < 10000000 THEN '0-10s'
            WHEN delay_us < 60000000 THEN '10s-1m' WHEN delay_us < 600000000 THEN '1m-10m'
            WHEN delay_us < 3600000000 THEN '10m-1h' WHEN delay_us < 86400000000 THEN '1h-1d'
            ELSE '1d+' END AS band,
       count(*) AS rides, CAST(trunc(max(delay_us) / 1000000) AS BIGINT) AS max_delay_secs
FROM d GROUP BY 1, 2
"""


def ride_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaNs, zeros and blank strings per ride column."""
    return ts.ride_quality_report(_trips(spark, folder))


def _quality_sql() -> str:
    from ridewire.schemas import FLOAT_FIELDS, TEXT_FIELDS, TRIP_FIELDS
    parts = []
    for n in TRIP_FIELDS:
        nan = f"count(*) FILTER (WHERE isnan({n}))" if n in FLOAT_FIELDS else "0"
        zero = "0" if n in TEXT_FIELDS else f"count(*) FILTER (WHERE {n} = 0)"
        blank = (f"count(*) FILTER (WHERE regexp_full_match({n}, '[ \\t\\n\\r\\x0B\\f]*'))"
                 if n in TEXT_FIELDS else "0")
        parts.append(f"SELECT '{n}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {n} IS NULL) AS null_count, {nan} AS nan_count, "
                     f"{zero} AS zero_count, {blank} AS blank_count FROM trips")
    return "\nUNION ALL\n".join(parts)


RIDE_QUALITY_REPORT_SQL = _quality_sql()


def total_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rides whose total differs from the sum of its parts by more than half a cent."""
    return ts.total_mismatches(_trips(spark, folder))


TOTAL_MISMATCH_CHECK_SQL = """
SELECT src_partition, src_offset, total, parts_sum, CAST(total AS DOUBLE) - parts_sum AS difference
FROM (SELECT *, CAST(fare_amount AS DOUBLE) + CAST(surcharge AS DOUBLE) + CAST(mta_tax AS DOUBLE)
                + CAST(tip_amount AS DOUBLE) + CAST(tolls_amount AS DOUBLE) AS parts_sum
      FROM trips
      WHERE fare_amount IS NOT NULL AND surcharge IS NOT NULL AND mta_tax IS NOT NULL
        AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total IS NOT NULL)
WHERE abs(CAST(total AS DOUBLE) - parts_sum) > 0.005
"""


def export_ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed ride as a bracketed text line of its nine ride fields."""
    return ts.ride_lines(_trips(spark, folder))


def write_ride_lines(lines: DataFrame, path: str) -> None:
    """Write the exported lines as text files."""
    lines.select("line").write.mode("errorifexists").text(path)


def running_count_by_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of non-null totals per taxi: the final state over the whole table."""
    return ts.count_by_medallion(_trips(spark, folder))


RUNNING_COUNT_BY_MEDALLION_SQL = """
SELECT medallion, count(total) AS countTotal FROM trips GROUP BY medallion
"""


def medallion_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed per-taxi count table after all batches are merged."""
    return ts.medallion_counts(_trips(spark, folder))


MEDALLION_COUNTS_MERGE_SQL = """
SELECT medallion, count(total) AS countTotal, count(*) AS rides, max(arrival_time) AS last_arrival
FROM trips GROUP BY medallion
"""


def last_position_per_taxi(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxi's latest known drop-off position and time."""
    return ts.last_positions(_trips(spark, folder))


LAST_POSITION_PER_TAXI_SQL = f"""
SELECT medallion, dropoff_time, dropOffLon, dropOffLat, arrival_time FROM (
  SELECT medallion, {_DROP_TS} AS dropoff_time, dropOffLon, dropOffLat, arrival_time,
         row_number() OVER (PARTITION BY medallion ORDER BY {_DROP_TS} DESC, arrival_time DESC,
                            src_partition DESC, src_offset DESC) AS rn
  FROM trips WHERE medallion IS NOT NULL AND {_DROP_TS} IS NOT NULL)
WHERE rn = 1
"""


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The landed table without replayed loads and producer retries."""
    return ts.dedupe_rides(_trips(spark, folder))


def _dedupe_sql() -> str:
    from ridewire.schemas import TRIP_FIELDS
    keys = ", ".join(TRIP_FIELDS)
    cols = ", ".join(TRIP_FIELDS + ["src_partition", "src_offset", "arrival_time"])
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY arrival_time, src_partition, src_offset) AS rn FROM trips) WHERE rn = 1")


DEDUPE_TRIPS_SQL = _dedupe_sql()

# Fixed run time of the enrichment backfill: the start of the week after the data.
BACKFILL_RUN_TIME = dt.datetime(2026, 2, 9, 0, 0, 0, tzinfo=dt.timezone.utc)


def backfill_enriched_from_trips(spark: SparkSession, folder: str,
                                 run_time: dt.datetime = BACKFILL_RUN_TIME) -> DataFrame:
    """The enriched output for history, rebuilt from the landed table at a fixed time."""
    return en.enrich_rides(_trips(spark, folder), run_time=run_time,
                           keep=["src_partition", "src_offset"])


def write_enriched_json(enriched: DataFrame, path: str) -> None:
    """Write enriched rows as JSON lines in the output-topic format (nulls as null)."""
    en.to_json_messages(enriched.select("medallion", "TimeStamp", "Area")).write.mode(
        "errorifexists").text(path)


BACKFILL_ENRICHED_FROM_TRIPS_SQL = f"""
SELECT src_partition, src_offset, medallion, TIMESTAMP '2026-02-09 00:00:00' AS "TimeStamp",
       {_DROP_CELL} AS "Area"
FROM trips
"""


def archive_trips_by_hour(spark: SparkSession, folder: str, out_path: str | None = None
                          ) -> DataFrame:
    """Write trips into Parquet folders by drop-off date and hour; report each folder.

    The archive at ``out_path`` is replaced as a whole once the new one is complete, so a rerun never
    adds copies; the earlier one is kept in a hidden folder beside it.  Without ``out_path`` it is
    written below the shared checkpoint folder.  A rebalance before the write lets adaptive execution
    split a hot hour over several tasks and merge small ones.  The report is read back from the
    written folders.
    """
    path = out_path or run_folder(spark, "archive")
    trips = _trips(spark, folder)
    drop = parse_ride_time("dropOffTime")
    dated = trips.withColumn("drop_date", F.when(drop.isNotNull(),
                                                  F.to_date(F.substring("dropOffTime", 1, 10)))) \
        .withColumn("drop_hour", F.when(drop.isNotNull(),
                                        F.substring("dropOffTime", 12, 2).cast("int")))
    write_whole(dated.hint("rebalance", "drop_date", "drop_hour"), path, replace=True,
                partition_by=("drop_date", "drop_hour"))
    written = spark.read.parquet(path)
    return (written.groupBy("drop_date", "drop_hour").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("drop_date").cast("date"), F.col("drop_hour").cast("int"), "rows"))


ARCHIVE_TRIPS_BY_HOUR_SQL = f"""
SELECT CAST({_DROP_TS} AS DATE) AS drop_date, CAST(hour({_DROP_TS}) AS INTEGER) AS drop_hour,
       count(*) AS rows
FROM trips GROUP BY 1, 2
"""
