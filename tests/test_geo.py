"""Grid and geofence vectors, in both the column and the SQL-function form."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridewire.functions.geo import centre_lat, centre_lon, grid_cell, in_box, register_sql_functions

NAN = float("nan")

# lon, lat, inside, cell, centre lon, centre lat (centres as shortest float32 text)
VECTORS = [
    (-73.962440, 40.715008, True, 56812, "-73.9625", "40.715626"),
    (-73.965897, 40.760445, True, 47810, "-73.9653", "40.760624"),
    (-74.003838, 40.726189, True, 54782, "-74.0045", "40.725624"),
    (-73.981453, 40.778465, True, 44298, "-73.9821", "40.778126"),
    (0.0, 0.0, False, 8252892, "-73.8505", "-0.264375"),
    (-74.0499, 41.0, True, 0, "-74.0493", "40.999374"),
    (-73.7001, 40.5001, True, 99999, "-73.7007", "40.500626"),
    (-73.7001, 40.5, True, 100249, "-73.7007", "40.499374"),
    (-74.05, 41.0, False, -1, "-74.0507", "40.999374"),
    (-73.7, 40.5, False, 100250, "-74.0493", "40.498123"),
    (73.962440, 40.715008, False, 56812, "-73.9625", "40.715626"),
    (None, 0.0, None, None, None, None),
    (NAN, 40.7, False, None, None, None),
    (0.0, 1e9, False, None, None, None),
]


@pytest.fixture(scope="module")
def points(spark):
    rows = [(i, v[0], v[1]) for i, v in enumerate(VECTORS)]
    return spark.createDataFrame(rows, "i int, lon float, lat float")


def _check(rows):
    for r in rows:
        lon, lat, inside, cell, clon, clat = VECTORS[r["i"]]
        assert r["inside"] == inside, (r["i"], r["inside"])
        assert r["cell"] == cell, (r["i"], r["cell"])
        assert (r["clon"], r["clat"]) == (clon, clat), (r["i"], r["clon"], r["clat"])


def test_column_form(points):
    out = points.select("i", in_box("lon", "lat").alias("inside"),
                        grid_cell("lon", "lat").alias("cell"))
    out = out.select("i", "inside", "cell", centre_lon("cell").cast("string").alias("clon"),
                     centre_lat("cell").cast("string").alias("clat"))
    _check(out.collect())


def test_sql_form(spark, points):
    register_sql_functions(spark)
    points.createOrReplaceTempView("geo_points")
    out = spark.sql("""
        SELECT i, isInNYC(lon, lat) AS inside, toCellId(lon, lat) AS cell,
               CAST(toCoords(toCellId(lon, lat)).lon AS STRING) AS clon,
               CAST(toCoords(toCellId(lon, lat)).lat AS STRING) AS clat
        FROM geo_points""")
    _check(out.collect())


def test_centre_maps_back_to_its_cell(spark):
    """Law: the centre of every cell 0..99999 lies in that same cell."""
    cells = spark.range(100000).select(F.col("id").cast("int").alias("cell"))
    centres = cells.select("cell", centre_lon("cell").alias("lon"), centre_lat("cell").alias("lat"))
    back = centres.select("cell", grid_cell("lon", "lat").alias("again"))
    assert back.filter(F.col("cell") != F.col("again")).count() == 0


def test_negative_ids_keep_their_sign(spark):
    df = spark.createDataFrame([(-1,), (-251,)], "cell int")
    got = {r["cell"]: (r["lon"], r["lat"]) for r in df.select(
        "cell", centre_lon("cell").alias("lon"), centre_lat("cell").alias("lat")).collect()}
    # x = -1 rem 250 = -1 (truncating), so the centre lies west of the box
    assert math.isclose(got[-1][0], -74.0507, abs_tol=1e-4)
    assert math.isclose(got[-251][1], 41.0 + 0.00125 - 0.000625, abs_tol=1e-5)
