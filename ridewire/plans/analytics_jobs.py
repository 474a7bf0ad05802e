"""Named analytics jobs: grid graphs, sketches, models, clusters and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.functions.geo import grid_cell, in_box
from ridewire.functions.text import hour_of_day, hour_start, parse_ride_time
from ridewire.operators import graph as gr
from ridewire.operators import learn as lr
from ridewire.plans.sql_parts import cell, in_box as sql_in_box, ride_time
from ridewire.sources.tables import read_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def _inside(lon: str, lat: str):
    return F.coalesce(in_box(lon, lat), F.lit(False))


def busy_cell_regions(spark: SparkSession, folder: str, min_rides: int = 5) -> DataFrame:
    """Busy drop-off cells grouped into connected regions of edge-sharing cells."""
    counts = (_trips(spark, folder).filter(_inside("dropOffLon", "dropOffLat"))
              .select(grid_cell("dropOffLon", "dropOffLat").alias("cell"))
              .groupBy("cell").agg(F.count(F.lit(1)).alias("rides")))
    busy = counts.filter(F.col("rides") >= min_rides)
    labelled = gr.connected_components(busy, gr.grid_neighbour_edges(busy))
    regions = labelled.groupBy("component").agg(
        F.count(F.lit(1)).alias("region_cells"), F.sum("rides").alias("region_rides"))
    return labelled.join(regions, "component").select(
        "cell", "rides", F.col("component").alias("region_id"), "region_cells", "region_rides")


def cell_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk importance (PageRank, damping 0.85) of cells over the ride flow."""
    trips = _trips(spark, folder)
    flows = (trips.filter(_inside("pickUpLon", "pickUpLat") & _inside("dropOffLon", "dropOffLat"))
             .select(grid_cell("pickUpLon", "pickUpLat").alias("src"),
                     grid_cell("dropOffLon", "dropOffLat").alias("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    ranks = gr.page_rank(flows)
    return ranks.select(F.col("node").alias("cell"), "rank")


def approx_distinct_taxis_per_hour(spark: SparkSession, folder: str, lg_k: int = 14
                                   ) -> DataFrame:
    """Distinct active taxis per drop-off hour, estimated with a mergeable HLL sketch.

    The per-hour sketches are combined from per-task partial sketches, so the cost does
    not depend on how many rides one hour holds; the sketch column can be stored and
    unioned across runs with ``hll_union_agg``.
    """
    drop = parse_ride_time("dropOffTime")
    kept = _trips(spark, folder).filter(drop.isNotNull()).select(
        hour_start(drop).alias("hour_start"), "medallion")
    sketches = kept.groupBy("hour_start").agg(
        F.hll_sketch_agg("medallion", lg_k).alias("sketch"), F.count(F.lit(1)).alias("rides"))
    return sketches.select("hour_start", F.hll_sketch_estimate("sketch").alias("taxis_est"),
                           "rides")


APPROX_DISTINCT_TAXIS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', {ride_time('dropOffTime')}) AS hour_start,
       count(DISTINCT medallion) AS taxis_est, count(*) AS rides
FROM trips WHERE {ride_time('dropOffTime')} IS NOT NULL GROUP BY 1
"""


def fare_quantiles_per_cell(spark: SparkSession, folder: str, accuracy: int = 10000
                            ) -> DataFrame:
    """Approximate median and 90th percentile of the ride total per in-box pick-up cell.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, with rank error at most rides / accuracy.
    """
    kept = (_trips(spark, folder)
            .filter(F.col("total").isNotNull() & ~F.isnan("total") & _inside("pickUpLon", "pickUpLat"))
            .select(grid_cell("pickUpLon", "pickUpLat").alias("cell"), "total"))
    q = kept.groupBy("cell").agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("total", [0.5, 0.9], accuracy).alias("q"))
    return q.select("cell", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_routes(spark: SparkSession, folder: str, phi: float = 0.005) -> DataFrame:
    """Routes carrying at least ``phi`` of all in-box rides, with their counts.

    Counts are exact (a partially aggregated group-by on the route), which satisfies
    any heavy-hitter error bound; a hot route is combined inside each task first.
    """
    inside = _inside("pickUpLon", "pickUpLat") & _inside("dropOffLon", "dropOffLat")
    routes = (_trips(spark, folder).filter(inside)
              .select(grid_cell("pickUpLon", "pickUpLat").alias("pickup_cell"),
                      grid_cell("dropOffLon", "dropOffLat").alias("dropoff_cell"))
              .groupBy("pickup_cell", "dropoff_cell").agg(F.count(F.lit(1)).alias("rides_est")))
    total = routes.agg(F.sum("rides_est")).first()[0] or 0
    return routes.filter(F.col("rides_est") >= F.lit(phi * total))


APPROX_TOP_ROUTES_SQL = f"""
WITH r AS (
  SELECT {cell('pickUpLon', 'pickUpLat')} AS pickup_cell, {cell('dropOffLon', 'dropOffLat')} AS dropoff_cell
  FROM trips WHERE {sql_in_box('pickUpLon', 'pickUpLat')} AND {sql_in_box('dropOffLon', 'dropOffLat')}),
c AS (SELECT pickup_cell, dropoff_cell, count(*) AS rides_est FROM r GROUP BY 1, 2)
SELECT * FROM c WHERE rides_est >= 0.005 * (SELECT count(*) FROM r)
"""


def approx_median_trip_time_by_hour(spark: SparkSession, folder: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median reported trip seconds per pick-up hour of day."""
    pick = parse_ride_time("pickUpTime")
    kept = _trips(spark, folder).filter(F.col("trip_time_in_secs").isNotNull() & pick.isNotNull())
    out = kept.select(hour_of_day(pick).alias("hour_of_day"), "trip_time_in_secs").groupBy(
        "hour_of_day").agg(F.count(F.lit(1)).alias("rides"),
                           F.percentile_approx("trip_time_in_secs", 0.5, accuracy)
                           .alias("median_secs"))
    return out


def tip_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted tips of held-out card rides from a model fit on the other rides."""
    scored, _ = lr.tip_model(_trips(spark, folder))
    return scored


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted trip seconds of held-out rides from a model fit on the other rides."""
    scored, _ = lr.duration_model(_trips(spark, folder))
    return scored


def dropoff_hotspot_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """k hotspots of in-box drop-offs: cluster centre and number of drop-offs."""
    return lr.hotspot_clusters(_trips(spark, folder), k)


def cell_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour drop-off forecast per in-box cell from its past hourly counts."""
    return lr.demand_forecast(_trips(spark, folder))
