"""Per-ride checks and grouped statistics over landed ride tables.

Each function takes a DataFrame of TRIP rows (plus the landing columns where noted)
and returns a DataFrame.  Grouped statistics are hash aggregations with map-side
partial aggregation, so a hot taxi or cell is combined inside each task before the
shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions.geo import centre_lat, centre_lon, grid_cell, in_box
from ridewire.functions.text import epoch_millis, hour_start, parse_ride_time
from ridewire.schemas import FLOAT_FIELDS, MONEY_FIELDS, RIDE_FIELDS, TEXT_FIELDS, TRIP_FIELDS


def _wide(c: str):
    return F.col(c).cast("double")


def _inside(lon: str, lat: str):
    return F.coalesce(in_box(lon, lat), F.lit(False))


def geofence_flags(trips: DataFrame, both_inside_only: bool = False) -> DataFrame:
    """Whether each ride's pick-up and drop-off lie in the city box."""
    out = trips.select("src_partition", "src_offset",
                       in_box("pickUpLon", "pickUpLat").alias("pickup_inside"),
                       in_box("dropOffLon", "dropOffLat").alias("dropoff_inside"))
    if both_inside_only:
        out = out.filter(F.col("pickup_inside") & F.col("dropoff_inside"))
    return out


def grid_cells(trips: DataFrame) -> DataFrame:
    """The grid cells of each ride's pick-up and drop-off."""
    return trips.select("src_partition", "src_offset",
                        grid_cell("pickUpLon", "pickUpLat").alias("pickup_cell"),
                        grid_cell("dropOffLon", "dropOffLat").alias("dropoff_cell"))


def dropoff_cell_centres(trips: DataFrame) -> DataFrame:
    """Centre coordinates of every distinct drop-off cell."""
    cells = (trips.select(grid_cell("dropOffLon", "dropOffLat").alias("cell"))
             .filter(F.col("cell").isNotNull()).distinct())
    return cells.select("cell", centre_lon("cell").alias("centre_lon"),
                        centre_lat("cell").alias("centre_lat"))


def dropoff_heatmap(trips: DataFrame) -> DataFrame:
    """Drop-offs per in-box cell, with the cell centre."""
    counts = (trips.filter(_inside("dropOffLon", "dropOffLat"))
              .select(grid_cell("dropOffLon", "dropOffLat").alias("cell"))
              .groupBy("cell").agg(F.count(F.lit(1)).alias("rides")))
    return counts.select("cell", "rides", centre_lon("cell").alias("centre_lon"),
                         centre_lat("cell").alias("centre_lat"))


def avg_total_per_area_hour(trips: DataFrame) -> DataFrame:
    """Mean ride total per drop-off cell and UTC hour, for in-box drop-offs."""
    drop = parse_ride_time("dropOffTime")
    kept = (trips.filter(drop.isNotNull() & _inside("dropOffLon", "dropOffLat"))
            .select(grid_cell("dropOffLon", "dropOffLat").alias("area"),
                    hour_start(drop).alias("hour_start"), _wide("total").alias("total")))
    return kept.groupBy("area", "hour_start").agg(
        F.count(F.lit(1)).alias("rides"), F.count("total").alias("totals"),
        F.avg("total").alias("avg_total"))


def origin_destination(trips: DataFrame) -> DataFrame:
    """Rides and mean distance per (pick-up cell, drop-off cell), both ends in the box."""
    kept = (trips.filter(_inside("pickUpLon", "pickUpLat") & _inside("dropOffLon", "dropOffLat"))
            .select(grid_cell("pickUpLon", "pickUpLat").alias("pickup_cell"),
                    grid_cell("dropOffLon", "dropOffLat").alias("dropoff_cell"),
                    _wide("trip_distance").alias("d")))
    return kept.groupBy("pickup_cell", "dropoff_cell").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("d").alias("avg_distance"))


def top_cells(counts: DataFrame, k: int = 10, count_col: str = "rides",
              key_col: str = "cell") -> DataFrame:
    """The k rows with the largest counts (ties to the smaller key), ranked from 1.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by one merge of k
    rows per partition, so no task sorts the whole input.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key_col).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())).cast("int"))
    return ranked.select("rank", key_col, count_col)


def top_dropoff_cells(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k in-box cells with the most drop-offs."""
    counts = dropoff_heatmap(trips).select("cell", "rides")
    return top_cells(counts, k)


def gps_fault_rate(trips: DataFrame) -> DataFrame:
    """Per taxi: rides, rides with a (0, 0) end, and their share."""
    def at_zero(lon, lat):
        return F.coalesce((F.col(lon) == 0) & (F.col(lat) == 0), F.lit(False))
    missing = at_zero("pickUpLon", "pickUpLat") | at_zero("dropOffLon", "dropOffLat")
    out = trips.groupBy("medallion").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(missing.cast("long")).alias("missing_gps"))
    return out.withColumn("share", F.col("missing_gps") / F.col("rides"))


def medallion_daily_summary(trips: DataFrame) -> DataFrame:
    """Per taxi and UTC drop-off day: rides, revenue, tips and distance."""
    drop = parse_ride_time("dropOffTime")
    kept = trips.filter(drop.isNotNull()).select(
        "medallion", F.to_date(F.substring("dropOffTime", 1, 10)).alias("day"),
        _wide("total").alias("t"), _wide("tip_amount").alias("tip"),
        _wide("trip_distance").alias("d"))
    return kept.groupBy("medallion", "day").agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum("t"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("tip"), F.lit(0.0)).alias("tips"),
        F.coalesce(F.sum("d"), F.lit(0.0)).alias("distance"))


def hourly_fleet_activity(trips: DataFrame) -> DataFrame:
    """Per pick-up hour: rides and distinct taxis and drivers (exact)."""
    pick = parse_ride_time("pickUpTime")
    kept = trips.filter(pick.isNotNull()).select(
        hour_start(pick).alias("hour_start"), "medallion", "licenseId")
    return kept.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("rides"),
        F.countDistinct("medallion").alias("taxis"),
        F.countDistinct("licenseId").alias("drivers"))


def payment_mix_by_hour(trips: DataFrame) -> DataFrame:
    """Per pick-up hour and stored payment type: rides and share of the hour.

    The share's window runs over the aggregated (hour, type) rows, a few per hour.
    """
    pick = parse_ride_time("pickUpTime")
    counts = (trips.filter(pick.isNotNull())
              .select(hour_start(pick).alias("hour_start"), "payment_type")
              .groupBy("hour_start", "payment_type").agg(F.count(F.lit(1)).alias("rides")))
    hour_total = F.sum("rides").over(Window.partitionBy("hour_start"))
    return counts.withColumn("share", F.col("rides") / hour_total)


def tip_rate_by_pickup_cell(trips: DataFrame) -> DataFrame:
    """Mean tip / fare of card rides per in-box pick-up cell."""
    kept = (trips.filter((F.col("payment_type") == "CRD") & F.col("tip_amount").isNotNull()
                         & (F.col("fare_amount") > 0) & ~F.isnan("fare_amount")
                         & _inside("pickUpLon", "pickUpLat"))
            .select(grid_cell("pickUpLon", "pickUpLat").alias("cell"),
                    (_wide("tip_amount") / _wide("fare_amount")).alias("rate")))
    return kept.groupBy("cell").agg(F.count(F.lit(1)).alias("rides"),
                                    F.avg("rate").alias("tip_rate"))


def trip_time_consistency(trips: DataFrame, tolerance_secs: int = 60) -> DataFrame:
    """Rides whose reported seconds differ from the clock gap by more than the tolerance."""
    pick, drop = parse_ride_time("pickUpTime"), parse_ride_time("dropOffTime")
    clock = F.unix_seconds(drop) - F.unix_seconds(pick)
    kept = trips.filter(F.col("trip_time_in_secs").isNotNull() & pick.isNotNull()
                        & drop.isNotNull()).select(
        "src_partition", "src_offset", F.col("trip_time_in_secs").alias("reported_secs"),
        clock.alias("clock_secs"))
    diff = F.col("reported_secs") - F.col("clock_secs")
    return kept.withColumn("difference", diff).filter(F.abs("difference") > tolerance_secs)


def speed_outliers(trips: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Rides whose average speed is above ``max_mph`` or NaN, plus rides with distance
    but zero reported seconds (reported with a null speed)."""
    d, t = F.col("trip_distance"), F.col("trip_time_in_secs")
    speed = _wide("trip_distance") * 3600 / t.cast("double")
    moving = d.isNotNull() & t.isNotNull() & (t > 0)
    instant = d.isNotNull() & ~F.isnan(d) & (d > 0) & (t == 0)
    flagged = trips.filter(moving | instant).select(
        "src_partition", "src_offset", "trip_distance", "trip_time_in_secs",
        F.when(t > 0, speed).alias("speed_mph"))
    return flagged.filter((F.col("trip_time_in_secs") == 0)
                          | (F.col("speed_mph") > max_mph) | F.isnan("speed_mph"))


def driver_taxi_pairs(trips: DataFrame) -> DataFrame:
    """Rides and first and last pick-up per (driver, taxi)."""
    pick = parse_ride_time("pickUpTime")
    kept = trips.filter(F.col("medallion").isNotNull() & F.col("licenseId").isNotNull())
    return kept.select("licenseId", "medallion", pick.alias("p")).groupBy(
        "licenseId", "medallion").agg(F.count(F.lit(1)).alias("rides"),
                                      F.min("p").alias("first_pickup"),
                                      F.max("p").alias("last_pickup"))


# Delivery-delay bands: name and lower bound in seconds (upper bound is the next one).
DELAY_BANDS = [("early", None), ("0-10s", 0), ("10s-1m", 10), ("1m-10m", 60),
               ("10m-1h", 600), ("1h-1d", 3600), ("1d+", 86400)]


def late_arrival_profile(trips: DataFrame) -> DataFrame:
    """Rides and largest delay per source partition and delivery-delay band."""
    drop = parse_ride_time("dropOffTime")
    delay_us = F.unix_micros("arrival_time") - F.unix_micros(drop)
    band = F.when(delay_us < 0, F.lit("early"))
    for name, low in DELAY_BANDS[-1:0:-1]:
        band = band.when(delay_us >= low * 1_000_000, F.lit(name))
    kept = trips.filter(drop.isNotNull()).select("src_partition", band.alias("band"),
                                                 delay_us.alias("delay_us"))
    out = kept.groupBy("src_partition", "band").agg(F.count(F.lit(1)).alias("rides"),
                                                    F.max("delay_us").alias("m"))
    return out.select("src_partition", "band", "rides",
                      F.expr("m div 1000000").alias("max_delay_secs"))


_ASCII_BLANK = r"^[ \t\n\r\x0B\f]*$"


def ride_quality_report(trips: DataFrame) -> DataFrame:
    """Nulls, NaNs, zeros and blank strings per ride column, in one pass.

    All 17 x 4 counters are computed by a single global aggregation (partial counts per
    task, one tiny final merge) and then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in TRIP_FIELDS:
        c = F.col(name)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"{name}__null"))
        if name in TEXT_FIELDS:
            aggs.append(F.sum(F.coalesce(c.rlike(_ASCII_BLANK), F.lit(False)).cast("long"))
                        .alias(f"{name}__blank"))
        else:
            aggs.append(F.sum(F.coalesce(c == 0, F.lit(False)).cast("long")).alias(f"{name}__zero"))
            if name in FLOAT_FIELDS:
                aggs.append(F.sum(F.isnan(c).cast("long")).alias(f"{name}__nan"))
    wide_row = trips.agg(*aggs)

    def counter(name, kind):
        col = f"{name}__{kind}"
        return F.coalesce(F.col(col), F.lit(0)).cast("long") if col in wide_row.columns \
            else F.lit(0).cast("long")
    entries = [F.struct(F.lit(n).alias("column_name"), F.col("rows").alias("rows"),
                        counter(n, "null").alias("null_count"),
                        counter(n, "nan").alias("nan_count"),
                        counter(n, "zero").alias("zero_count"),
                        counter(n, "blank").alias("blank_count")) for n in TRIP_FIELDS]
    return wide_row.select(F.inline(F.array(*entries)))


def total_mismatches(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rides whose total differs from fare + surcharge + tax + tip + tolls."""
    money = MONEY_FIELDS + ["total"]
    kept = trips.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in money]) == 0)
    parts = _wide(MONEY_FIELDS[0])
    for c in MONEY_FIELDS[1:]:
        parts = parts + _wide(c)
    out = kept.select("src_partition", "src_offset", "total", parts.alias("parts_sum"))
    out = out.withColumn("difference", _wide("total") - F.col("parts_sum"))
    return out.filter(F.abs("difference") > tolerance)


def ride_lines(trips: DataFrame) -> DataFrame:
    """Each ride as '[' + its nine RIDE fields, comma-separated + ']'.

    Times print as epoch milliseconds and floats as Java prints a float (Spark's cast
    to string), with 'null' for nulls and unparseable times.
    """
    parts = []
    for name in RIDE_FIELDS:
        if name in ("pickUpTime", "dropOffTime"):
            text = epoch_millis(parse_ride_time(name)).cast("string")
        else:
            text = F.col(name).cast("string")
        parts.append(F.coalesce(text, F.lit("null")))
    line = F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
    return trips.select("src_partition", "src_offset", line.alias("line"))


def count_by_medallion(trips: DataFrame) -> DataFrame:
    """Non-null totals per exact medallion value (nulls form one group)."""
    return trips.groupBy("medallion").agg(F.count("total").alias("countTotal"))


def medallion_counts(trips: DataFrame) -> DataFrame:
    """Per taxi: non-null totals, rides and latest arrival."""
    return trips.groupBy("medallion").agg(F.count("total").alias("countTotal"),
                                          F.count(F.lit(1)).alias("rides"),
                                          F.max("arrival_time").alias("last_arrival"))


def arrival_key():
    """Arrival order of landed rows: arrival time, then partition, then offset."""
    return F.struct("arrival_time", "src_partition", "src_offset")


def last_positions(trips: DataFrame) -> DataFrame:
    """Per taxi, the latest drop-off (ties to the later arrival) and its position."""
    drop = parse_ride_time("dropOffTime")
    kept = trips.filter(F.col("medallion").isNotNull() & drop.isNotNull()).select(
        "medallion", drop.alias("dropoff_time"), "dropOffLon", "dropOffLat", "arrival_time",
        "src_partition", "src_offset")
    order = F.struct("dropoff_time", "arrival_time", "src_partition", "src_offset")
    best = F.max_by(F.struct("dropoff_time", "dropOffLon", "dropOffLat", "arrival_time"), order)
    return kept.groupBy("medallion").agg(best.alias("b")).select(
        "medallion", "b.dropoff_time", "b.dropOffLon", "b.dropOffLat", "b.arrival_time")


def dedupe_rides(trips: DataFrame) -> DataFrame:
    """One row per distinct ride (all 17 ride columns equal, null = null, NaN = NaN),
    the first to arrive.

    A grouped ``min_by`` keeps only one candidate per ride in each task before the
    shuffle, so a ride replayed many times costs one row per task, not one per copy.
    """
    keep = F.min_by(F.struct(*trips.columns), arrival_key())
    return trips.groupBy(*TRIP_FIELDS).agg(keep.alias("k")).select(
        *[F.col(f"k.{c}").alias(c) for c in trips.columns])
