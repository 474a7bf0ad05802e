"""Models, clusters, forecasts and sketches over rides, with Spark ML and aggregates.

Model training runs on Spark ML estimators, which fit on partitioned data and score
with a plain projection.  Held-out rows follow a stated rule (here, offsets divisible
by five), so a run is reproducible.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions.geo import grid_cell, in_box
from ridewire.functions.text import hour_of_day, hour_start, parse_ride_time


def _held_out(df: DataFrame, modulus: int = 5):
    held = (F.col("src_offset") % modulus) == 0
    return df.filter(~held), df.filter(held)


def tip_model(trips: DataFrame, seed: int = 7) -> tuple[DataFrame, dict]:
    """Fit a boosted-tree model of the tip of card rides and score the held-out rows.

    Features: fare, distance, reported seconds, surcharge, tax, tolls, pick-up hour and
    weekday, and whether each end is in the city box (total is left out: it contains
    the tip).  Returns (scored held-out rows, quality figures).
    """
    pick = parse_ride_time("pickUpTime")
    base = trips.filter((F.col("payment_type") == "CRD")
                        & F.col("tip_amount").isNotNull() & ~F.isnan("tip_amount")
                        & F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")
                        & F.col("trip_distance").isNotNull() & ~F.isnan("trip_distance")
                        & F.col("trip_time_in_secs").isNotNull())
    feats = base.select(
        "src_partition", "src_offset", "tip_amount",
        F.col("fare_amount").cast("double").alias("fare"),
        F.col("trip_distance").cast("double").alias("dist"),
        F.col("trip_time_in_secs").cast("double").alias("secs"),
        F.coalesce(F.col("surcharge").cast("double"), F.lit(0.0)).alias("sur"),
        F.coalesce(F.col("mta_tax").cast("double"), F.lit(0.0)).alias("tax"),
        F.coalesce(F.col("tolls_amount").cast("double"), F.lit(0.0)).alias("tolls"),
        F.coalesce(hour_of_day(pick), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek(pick), F.lit(0)).cast("double").alias("dow"),
        F.coalesce(in_box("pickUpLon", "pickUpLat"), F.lit(False)).cast("double").alias("pin"),
        F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False)).cast("double").alias("din"),
        F.col("tip_amount").cast("double").alias("label"))
    feats = feats.fillna(0.0, subset=["fare", "dist", "secs"])
    train, test = _held_out(feats)
    assembler = VectorAssembler(inputCols=["fare", "dist", "secs", "sur", "tax", "tolls",
                                           "hour", "dow", "pin", "din"],
                                outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=5,
                       lossType="absolute", seed=seed, stepSize=0.2)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(test).select("src_partition", "src_offset", "tip_amount",
                                          F.col("prediction").alias("predicted_tip"))
    return scored, {"model": model}


def duration_model(trips: DataFrame, seed: int = 11) -> tuple[DataFrame, dict]:
    """Fit a boosted-tree model of reported trip seconds from distance, pick-up hour,
    weekday and pick-up cell, and score the held-out rows."""
    pick = parse_ride_time("pickUpTime")
    base = trips.filter(F.col("trip_time_in_secs").between(1, 10800)
                        & F.col("trip_distance").isNotNull() & (F.col("trip_distance") > 0)
                        & ~F.isnan("trip_distance") & pick.isNotNull())
    cell = F.when(F.coalesce(in_box("pickUpLon", "pickUpLat"), F.lit(False)),
                  grid_cell("pickUpLon", "pickUpLat"))
    feats = base.select(
        "src_partition", "src_offset", "trip_time_in_secs",
        F.col("trip_distance").cast("double").alias("dist"),
        hour_of_day(pick).cast("double").alias("hour"),
        F.dayofweek(pick).cast("double").alias("dow"),
        F.coalesce((cell % 250).cast("double"), F.lit(-1.0)).alias("cx"),
        F.coalesce(((cell - cell % 250) / 250).cast("double"), F.lit(-1.0)).alias("cy"),
        F.col("trip_time_in_secs").cast("double").alias("label"))
    train, test = _held_out(feats)
    assembler = VectorAssembler(inputCols=["dist", "hour", "dow", "cx", "cy"],
                                outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=5,
                       lossType="absolute", seed=seed, stepSize=0.2)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(test).select("src_partition", "src_offset", "trip_time_in_secs",
                                          F.col("prediction").alias("predicted_secs"))
    return scored, {"model": model}


def hotspot_clusters(trips: DataFrame, k: int = 8, seed: int = 5) -> DataFrame:
    """k-means clusters of in-box drop-off points: centre and size of each hotspot."""
    pts = trips.filter(F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False))).select(
        F.col("dropOffLon").cast("double").alias("lon"),
        F.col("dropOffLat").cast("double").alias("lat"))
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    centres = model.clusterCenters()
    sizes = model.transform(vec).groupBy("cluster").agg(F.count(F.lit(1)).alias("rides"))
    spark = trips.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, centre_lon double, centre_lat double")
    return centre_df.join(sizes, "cluster", "left").select(
        "cluster", "centre_lon", "centre_lat", F.coalesce("rides", F.lit(0)).alias("rides"))


def demand_forecast(trips: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Forecast each in-box cell's drop-offs in the hour after the last complete one.

    The hour of the newest drop-off is still filling up, so it is the one to forecast and
    its rides are not counted.  The forecast blends the cell's count in the last complete
    hour with its mean count at the same hour of day over the days seen:
    alpha * last + (1 - alpha) * seasonal mean.
    Hourly counts come from one grouped aggregate; the blend is a second, per cell.
    """
    drop = parse_ride_time("dropOffTime")
    hourly = (trips.filter(drop.isNotNull() & F.coalesce(in_box("dropOffLon", "dropOffLat"),
                                                         F.lit(False)))
              .select(grid_cell("dropOffLon", "dropOffLat").alias("cell"),
                      hour_start(drop).alias("hour"))
              .groupBy("cell", "hour").agg(F.count(F.lit(1)).alias("rides")))
    bounds = hourly.agg(F.max("hour").alias("last"), F.min("hour").alias("first")).first()
    if bounds is None or bounds["last"] is None:
        return hourly.sparkSession.createDataFrame(
            [], "cell int, forecast_hour timestamp, last_hour_rides bigint, "
                "seasonal_mean double, forecast double")
    last = bounds["last"] - timedelta(hours=1)
    hourly = hourly.filter(F.col("hour") <= F.lit(last))
    target = F.lit(bounds["last"]).cast("timestamp")
    days = max(1, int((last - bounds["first"]).total_seconds() // 86400) + 1)
    same_hour = hour_of_day("hour") == hour_of_day(target)
    per_cell = hourly.groupBy("cell").agg(
        F.coalesce(F.sum(F.when(F.col("hour") == F.lit(last), F.col("rides"))), F.lit(0))
        .alias("last_hour_rides"),
        (F.coalesce(F.sum(F.when(same_hour, F.col("rides"))), F.lit(0)) / F.lit(days))
        .alias("seasonal_mean"))
    return per_cell.select(
        "cell", target.alias("forecast_hour"), F.col("last_hour_rides").cast("long"),
        "seasonal_mean",
        (F.lit(smoothing) * F.col("last_hour_rides")
         + F.lit(1 - smoothing) * F.col("seasonal_mean")).alias("forecast"))

