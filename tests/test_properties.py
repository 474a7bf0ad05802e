"""Property tests: grid expressions and the message decoder against plain Python on
randomly generated inputs (each draw is checked in one Spark job)."""

from __future__ import annotations

import json
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridewire.functions.geo import grid_cell, in_box
from ridewire.schemas import TEXT_FIELDS, TRIP_FIELDS

EDGES = [-74.05, -73.7, 40.5, 41.0, 0.0, -74.0499, -73.7001, 73.96244, 1e9, -1e9, 10000.0,
         -10000.0, 10000.001]
coordinate = st.one_of(
    st.floats(min_value=-74.2, max_value=-73.5, allow_nan=False),
    st.floats(min_value=40.3, max_value=41.2, allow_nan=False),
    st.sampled_from(EDGES), st.just(float("nan")), st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=32))


def _py_cell(lon, lat):
    if lon is None or lat is None:
        return None
    lon, lat = float(np.float32(lon)), float(np.float32(lat))
    if math.isnan(lon) or math.isnan(lat) or abs(lon) > 10000 or abs(lat) > 10000:
        return None
    return int(math.floor((74.05 - abs(lon)) / 0.0014) + 250 * math.floor((41.0 - lat) / 0.00125))


def _py_inside(lon, lat):
    if lon is None or lat is None:
        return None
    lon, lat = float(np.float32(lon)), float(np.float32(lat))
    return -74.05 <= lon <= -73.7 and 40.5 <= lat <= 41.0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(coordinate, coordinate), min_size=50, max_size=200))
def test_grid_matches_python(spark, points):
    rows = [(i, lon, lat) for i, (lon, lat) in enumerate(points)]
    df = spark.createDataFrame(rows, "i int, lon float, lat float")
    got = {r["i"]: (r["inside"], r["cell"]) for r in df.select(
        "i", in_box("lon", "lat").alias("inside"), grid_cell("lon", "lat").alias("cell")).collect()}
    for i, lon, lat in rows:
        assert got[i] == (_py_inside(lon, lat), _py_cell(lon, lat)), (lon, lat)


number = st.one_of(st.integers(-10**6, 10**6), st.floats(-1e4, 1e4, allow_nan=False).map(
    lambda x: round(x, 6)))
text_value = st.one_of(st.text(max_size=6), st.none())


def _value_for(name):
    if name in TEXT_FIELDS:
        return st.one_of(text_value, number)
    return st.one_of(number, number.map(str), number.map(lambda x: f" {x} "), st.none(),
                     st.sampled_from(["abc", "", "1e", "4.5.0", "N/A", True, [1], {"a": 1}]))


message = st.one_of(
    st.fixed_dictionaries({}, optional={n: _value_for(n) for n in TRIP_FIELDS}).map(json.dumps),
    st.sampled_from(["{bad", "[1,2]", "42", "null", " ", "", "\t\n", '{"value": {"total": 1}}',
                     '{"total": 1, "total": 2}', '{"TOTAL": 4.5}']))
