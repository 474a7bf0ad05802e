"""Decoder edge cases on small rows built here, including malformed input."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ridewire.functions.text import epoch_millis, parse_ride_time
from ridewire.operators import enrich as en
from ridewire.operators import trip_stats as ts

# A made-up ride in the record layout, used as a base for the cases below.
RIDE = {
    "medallion": "0A1B", "licenseId": "9F8E", "pickUpTime": "2013-01-01 00:00:00",
    "dropOffTime": "2013-01-01 00:02:00", "trip_time_in_secs": 120, "trip_distance": 0.44,
    "pickUpLon": -73.956528, "pickUpLat": 40.716976, "dropOffLon": -73.962440,
    "dropOffLat": 40.715008, "payment_type": "CSH", "fare_amount": 3.5, "surcharge": 0.5,
    "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0, "total": 4.5,
}


def _topic(spark, values):
    rows = [(0, i, None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


def test_ride_time_parse_is_exact_utc(spark):
    df = spark.createDataFrame([("2013-01-01 00:02:00",), ("2013-01-01T00:02:00",),
                                ("2013-02-30 00:00:00",), ("2013-1-1 00:02:00",), (None,)], "t string")
    got = [r[0] for r in df.select(epoch_millis(parse_ride_time("t"))).collect()]
    assert got == [1356998520000, None, None, None, None]


def test_enriched_json_keeps_nulls_and_milliseconds(spark):
    df = spark.createDataFrame([(None, 7)], "medallion string, Area int")
    run = dt.datetime(2013, 1, 1, 0, 2, 0, 120000, tzinfo=dt.timezone.utc)
    enriched = df.select("medallion", en.processing_time(run).alias("TimeStamp"), "Area")
    text = en.to_json_messages(enriched).first()["value"]
    assert json.loads(text) == {"medallion": None, "TimeStamp": "2013-01-01T00:02:00.120Z",
                                "Area": 7}


def test_ride_lines_print_floats_like_java(spark):
    df = spark.createDataFrame(
        [(0, 1, None, "L", "2013-01-01 00:00:00", "bad", 4.50, 0.0, -73.962440, 1e9, float("nan"))],
        "src_partition int, src_offset bigint, medallion string, licenseId string, "
        "pickUpTime string, dropOffTime string, pickUpLon float, pickUpLat float, "
        "dropOffLon float, dropOffLat float, total float")
    line = ts.ride_lines(df).first()["line"]
    assert line == "[null,L,1356998400000,null,4.5,0.0,-73.96244,1.0E9,NaN]"


def test_insert_by_position_names_columns(spark):
    df = spark.createDataFrame([("m", dt.datetime(2013, 1, 1), 5)], "a string, b timestamp, c int")
    out = en.insert_by_position(df)
    assert out.columns == ["medallion", "TimeStamp", "Area"]
    with pytest.raises(ValueError):
        en.insert_by_position(df.select("a"))
