"""City reports against their reference queries and, for fares, a least-squares fit in NumPy."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from ridewire.operators import city
from ridewire.plans import city_jobs as cj
from tests.compare import assert_same, duck

JOBS = [(cj.congestion_by_cell_hour, cj.CONGESTION_BY_CELL_HOUR_SQL),
        (cj.release_anonymous_rides, cj.RELEASE_ANONYMOUS_RIDES_SQL)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, name)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_expected_fares_are_a_least_squares_fit(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rides = duck(folder).execute(f"""
        SELECT taxi, fare_amount::DOUBLE, trip_distance::DOUBLE, (e - s) / 60 FROM {cj._RIDES}
        WHERE taxi IS NOT NULL AND e - s BETWEEN 1 AND 86400 AND fare_amount BETWEEN 0 AND 1000
              AND trip_distance BETWEEN 0 AND 1000""").fetchall()
    fares = np.array([r[1] for r in rides])
    design = np.array([(1, *r[2:]) for r in rides], float)
    expected = design @ np.linalg.lstsq(design, fares, rcond=None)[0]
    of_taxi = defaultdict(list)
    for (taxi, fare, *_), fit in zip(rides, expected, strict=True):
        of_taxi[taxi].append((fare, fit))
    found = {r["medallion"]: r for r in cj.meter_tamper_check(spark, folder).collect()}
    assert found.keys() == of_taxi.keys()
    for taxi, pairs in of_taxi.items():
        assert found[taxi]["rides"] == len(pairs)
        assert np.allclose(found[taxi][2:], np.mean(pairs, axis=0), rtol=1e-9, atol=1e-9)


def test_release_withholds_the_rest(spark, sf001, scratch):
    path = os.path.join(scratch, "release")
    withheld = cj.write_anonymous_release(spark, sf001, path)
    released = spark.read.parquet(path)
    assert released.filter("taxis < 10").count() == 0
    everything, none = city.anonymous_release(spark.read.parquet(f"{sf001}/trips.parquet"), 1)
    assert none.count() == 0
    assert released.agg({"rides": "sum"}).first()[0] + withheld == everything.agg({"rides": "sum"}).first()[0]


def test_empty_table(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet").limit(0)
    assert city.traffic_speed(trips).count() == city.meter_check(trips).count() == 0
    assert [part.count() for part in city.anonymous_release(trips)] == [0, 0]
