"""Sketch error bounds against exact answers, and held-out quality of the models."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from ridewire.plans import analytics_jobs as aj
from ridewire.plans.sql_parts import cell, in_box, ride_time


def test_distinct_taxi_estimates_within_bound(spark, sf001):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT date_trunc('hour', {ride_time('dropOffTime')}) h, count(DISTINCT medallion) "
        f"FROM '{sf001}/trips.parquet' WHERE {ride_time('dropOffTime')} IS NOT NULL GROUP BY 1"
    ).fetchall())
    for r in aj.approx_distinct_taxis_per_hour(spark, sf001).collect():
        want = exact[r["hour_start"].replace(tzinfo=None)]
        assert abs(r["taxis_est"] - want) <= (1 if want < 20 else 0.05 * want)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - target) <= tol for rk in ranks)


def test_fare_quantiles_within_rank_tolerance(spark, sf001):
    rows = duckdb.sql(
        f"SELECT {cell('pickUpLon', 'pickUpLat')} c, total FROM '{sf001}/trips.parquet' "
        f"WHERE total IS NOT NULL AND NOT isnan(total) AND {in_box('pickUpLon', 'pickUpLat')}"
    ).fetchall()
    by_cell = {}
    for c, t in rows:
        by_cell.setdefault(c, []).append(float(np.float32(t)))
    for r in aj.fare_quantiles_per_cell(spark, sf001).collect():
        vals = by_cell[r["cell"]]
        assert r["rides"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_median_trip_time_within_rank_tolerance(spark, sf001):
    rows = duckdb.sql(
        f"SELECT hour({ride_time('pickUpTime')}) h, trip_time_in_secs FROM '{sf001}/trips.parquet' "
        f"WHERE trip_time_in_secs IS NOT NULL AND {ride_time('pickUpTime')} IS NOT NULL").fetchall()
    by_hour = {}
    for h, s in rows:
        by_hour.setdefault(h, []).append(s)
    for r in aj.approx_median_trip_time_by_hour(spark, sf001).collect():
        assert r["rides"] == len(by_hour[r["hour_of_day"]])
        assert _rank_ok(by_hour[r["hour_of_day"]], r["median_secs"], 0.5)


@pytest.mark.parametrize("job,label,pred,ratio,baseline", [
    (aj.tip_amount_model, "tip_amount", "predicted_tip", 0.8, "mean"),
    (aj.trip_duration_model, "trip_time_in_secs", "predicted_secs", 0.6, "median"),
])
def test_models_beat_constant_baseline(spark, sf001, job, label, pred, ratio, baseline):
    from ridewire.operators.learn import _held_out
    scored = job(spark, sf001).toPandas()
    assert len(scored) > 0
    mae = float(np.mean(np.abs(scored[label].astype(float) - scored[pred])))
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    if label == "tip_amount":
        from pyspark.sql import functions as F
        base = trips.filter((F.col("payment_type") == "CRD") & F.col("tip_amount").isNotNull()
                            & ~F.isnan("tip_amount") & F.col("fare_amount").isNotNull()
                            & ~F.isnan("fare_amount") & F.col("trip_distance").isNotNull()
                            & ~F.isnan("trip_distance") & F.col("trip_time_in_secs").isNotNull())
    else:
        from pyspark.sql import functions as F
        from ridewire.functions.text import parse_ride_time
        base = trips.filter(F.col("trip_time_in_secs").between(1, 10800)
                            & F.col("trip_distance").isNotNull() & (F.col("trip_distance") > 0)
                            & ~F.isnan("trip_distance") & parse_ride_time("pickUpTime").isNotNull())
    train, _ = _held_out(base)
    values = train.select(label).toPandas()[label].astype(float)
    constant = values.mean() if baseline == "mean" else values.median()
    base_mae = float(np.mean(np.abs(scored[label].astype(float) - constant)))
    assert mae <= ratio * base_mae, (mae, base_mae)


def test_hotspots_cover_all_in_box_dropoffs(spark, sf001):
    total = duckdb.sql(f"SELECT count(*) FROM '{sf001}/trips.parquet' "
                       f"WHERE {in_box('dropOffLon', 'dropOffLat')}").fetchall()[0][0]
    clusters = aj.dropoff_hotspot_clusters(spark, sf001, k=6).collect()
    assert len(clusters) == 6 and sum(r["rides"] for r in clusters) == total


def test_demand_forecast_beats_constant_on_held_out_hour(spark, data_root):
    """Forecast the busiest late hour from the rides before it; compare with the actual
    drop-offs per cell against predicting the mean hourly count for every cell."""
    import os

    from pyspark.sql import functions as F

    from ridewire.functions.geo import grid_cell
    from ridewire.functions.geo import in_box as geo_in_box
    from ridewire.functions.text import hour_start, parse_ride_time
    from ridewire.operators.learn import demand_forecast
    trips = spark.read.parquet(os.path.join(data_root, "sf0.1", "trips.parquet"))
    drop = parse_ride_time("dropOffTime")
    hours = trips.filter(drop.isNotNull()).select(hour_start(drop).alias("h"))
    target = sorted(r["h"] for r in hours.groupBy("h").count()
                    .orderBy(F.col("count").desc()).limit(40).collect())[-1]
    history = trips.filter(drop < F.lit(target))
    forecast = {r["cell"]: r["forecast"] for r in demand_forecast(history).collect()}
    inbox = trips.filter(F.coalesce(geo_in_box("dropOffLon", "dropOffLat"), F.lit(False)))
    actual = {r["cell"]: r["n"] for r in inbox.filter(hour_start(drop) == F.lit(target))
              .groupBy(grid_cell("dropOffLon", "dropOffLat").alias("cell"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    cells = set(forecast) | set(actual)
    mean = sum(forecast.values()) / max(1, len(forecast))
    err = sum(abs(forecast.get(c, 0.0) - actual.get(c, 0)) for c in cells)
    base = sum(abs(mean - actual.get(c, 0)) for c in cells)
    assert err < base
