"""The replay and the complete history, on whole tables and on made-up odd rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewire.functions.text import parse_ride_time
from ridewire.operators import history as hs
from ridewire.operators.ordered import with_numbers
from ridewire.plans import history_jobs as hj
from ridewire.schemas import LANDED_TRIPS, TRIP_FIELDS, TRIP_STAGING
from ridewire.sources.folders import write_whole
from ridewire.streaming.jobs import run_to_end
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_replay_is_a_plain_sort(spark, data_root, name):
    folder = os.path.join(data_root, name)
    stored = duck(folder).execute(f"SELECT {', '.join(LANDED_TRIPS.names)} FROM trips").fetchall()
    want = {}
    for row in stored:
        ride, (part, offset, arrival) = dict(zip(TRIP_FIELDS, row, strict=False)), row[-3:]
        try:
            text = ride["dropOffTime"] or ""
            event = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if len(text) == 19:
            want[part, offset] = (event, arrival.replace(tzinfo=None), part, offset, ride)
    want = sorted(want.values(), key=lambda r: r[:4])
    found = hj.replay_rides_in_event_order(spark, folder)
    assert found.columns == ["offset", "event_time", "src_partition", "src_offset", "value"]
    rows = sorted(found.withColumn("event_time", F.unix_seconds("event_time")).collect())
    assert [r["offset"] for r in rows] == list(range(len(want)))
    for row, (event, _, part, offset, ride) in zip(rows, want, strict=True):
        assert row[1:4] == (int(event.replace(tzinfo=dt.timezone.utc).timestamp()), part, offset)
        sent = json.loads(row["value"])
        assert list(sent) == TRIP_FIELDS
        for field, value in ride.items():
            if isinstance(value, float):
                got = float(np.float32(float(sent[field])))
                assert got == value or (math.isnan(got) and math.isnan(value))
            else:
                assert sent[field] == value


def test_numbers_have_no_gaps_when_partitions_are_empty(spark):
    rows = spark.createDataFrame([(x % 3, x) for x in range(500)], "a int, b int").repartition(7)
    found = with_numbers(rows, ["a", "b"], "n", parts=40).orderBy("n").collect()
    assert [r["n"] for r in found] == list(range(500))
    assert [(r["a"], r["b"]) for r in found] == sorted((x % 3, x) for x in range(500))
    assert with_numbers(rows.limit(0), ["a"], "n").count() == 0


def test_published_replay_arrives_in_order(spark, sf0001, scratch):
    topic, failures, seen = os.path.join(scratch, "topic"), os.path.join(scratch, "failures"), []
    slices = hj.publish_replay(spark, sf0001, topic, failures, slice_rows=300)
    assert hj.publish_replay(spark, sf0001, topic, failures, slice_rows=300) == slices > 2  # adds nothing
    stream = spark.readStream.schema(spark.read.parquet(topic).schema).option("maxFilesPerTrigger", "1").parquet(topic)
    query = stream.writeStream.foreachBatch(lambda batch, _: seen.extend(r["offset"] for r in batch.select("offset").collect())) \
        .option("checkpointLocation", os.path.join(scratch, "checkpoint")).trigger(availableNow=True).start()
    run_to_end(query, 300)
    assert seen == list(range(len(seen)))
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    assert len(seen) == trips.filter(parse_ride_time("dropOffTime").isNotNull()).select("src_partition", "src_offset") \
        .distinct().count()
    bad = spark.read.parquet(failures)
    assert bad.count() == trips.filter(parse_ride_time("dropOffTime").isNull()).count() > 0
    assert bad.filter("reason is null").count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_matches_reference(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(hj.complete_ride_history(spark, folder), duck(folder), hj.COMPLETE_RIDE_HISTORY_SQL)


def test_history_counts_equal_rides_of_all_sources(spark):
    good = ["M", "D", "2026-02-02 08:00:00", "2026-02-02 08:10:00", "600", "1.5", "-73.9", "40.7", "-0", "0",
            "CSH", "5", "0", ".5", "0", "0", "5.5"]

    def changed(**fields) -> list:
        return [fields.get(name, value) for name, value in zip(TRIP_FIELDS, good, strict=True)]

    landed = [("M", "D", good[2], good[3], 600, 1.5, -73.9, 40.7, 0.0, -0.0, "CSH", 5.0, 0.0, 0.5, 0.0, 0.0, 5.5, 0, n, None)
              for n in range(2)] + [(*[None] * 4, None, *[float("nan")] * 5, None, *[None] * 6, 0, 5, None)] * 2
    staging = [changed(total=" 5.50 "), changed(total=None), changed(total="1e39"), changed(dropOffTime="2026-02-30 08:10:00"),
               changed(trip_time_in_secs="3000000000"), changed(pickUpTime="2026-02-02T08:00:00"), changed(licenseId="")]
    lines = [(1, ",".join(good) + "\r"), (2, ",".join(good) + "\r\r"), (3, ",".join(good[:16])), (4, ",".join([*good, ""])),
             (5, ",".join(changed(total="N/A"))), (6, "")]
    tables = (spark.createDataFrame(landed, LANDED_TRIPS),
              spark.createDataFrame([("f.csv", n, line) for n, line in lines], "file_name string, line_no long, line string"),
              spark.createDataFrame(staging, TRIP_STAGING))
    found = hs.complete_history(*tables)
    assert sorted(tuple(r)[-3:] for r in found.collect()) == [(0, 0, 1), (2, 0, 0), (2, 1, 1)]
    rejects = hs.rejected_records(*tables[1:]).collect()
    assert {(r["line_no"], r["reason"]) for r in rejects if r["source"] == "csv"} == {
        (2, "bad field: total"), (3, "16 fields"), (4, "18 fields"), (5, "bad field: total"), (6, "1 fields")}
    assert sorted(r["reason"] for r in rejects if r["source"] == "staging") == [
        "bad field: dropOffTime", "bad field: pickUpTime", "bad field: total", "bad field: total",
        "bad field: trip_time_in_secs"]


def test_written_history_replaces_an_earlier_one(spark, sf0001, scratch):
    history, quarantine = os.path.join(scratch, "history"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        hj.write_complete_history(spark, sf0001, history, quarantine)
    written, lines = spark.read.parquet(history), spark.read.parquet(f"{sf0001}/trip_csv_lines.parquet")
    assert written.count() == hj.complete_ride_history(spark, sf0001).count()
    rejected = spark.read.parquet(quarantine).filter("source = 'csv'").count()
    assert written.agg(F.sum("csv_rows")).first()[0] + rejected == lines.count()


def test_a_broken_write_is_replaced_and_nothing_is_deleted(spark, scratch):
    """Data files without a commit marker, as a broken move could leave them, do not add to the next attempt."""
    path, rows = os.path.join(scratch, "out", "batch_id=3"), spark.range(10)
    rows.write.parquet(path)
    os.rename(os.path.join(path, "_SUCCESS"), os.path.join(path, "_lost"))
    assert write_whole(rows, path) and not write_whole(rows, path)
    assert spark.read.parquet(os.path.dirname(path)).count() == 10
    assert len(os.listdir(os.path.dirname(path))) == 2
