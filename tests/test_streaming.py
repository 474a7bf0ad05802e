"""Streaming jobs: a stream gives the batch result, restarts add nothing, traces hold."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridewire.operators import changelog as cl
from ridewire.operators import trip_stats as ts
from ridewire.schemas import LANDED_TRIPS
from ridewire.streaming import jobs as sj

RUN_TIME = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)


def _split(df, path, parts):
    """Lay a table out as ``parts`` files, in arrival order, to feed a stream."""
    df.repartitionByRange(parts, *[c for c in ("partition", "offset") if c in df.columns]) \
        .write.mode("overwrite").parquet(path)


def test_latest_start_on_an_empty_topic_can_restart(spark, sf0001, scratch):
    topic, ckpt = os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt")
    spark.read.parquet(f"{sf0001}/ride_messages.parquet").limit(0).write.parquet(topic)
    assert sj.start_positions(spark, topic, ckpt) == sj.start_positions(spark, topic, ckpt) == {}


def test_console_lines_are_whole(spark):
    rows = [(i, "long value " * 5 + str(i)) for i in range(50)]
    df = spark.createDataFrame([*rows, (50, None)], "id int, value string").repartition(3)
    lines = {json.loads(r["line"])["id"]: json.loads(r["line"])["value"] for r in sj.row_lines(df).collect()}
    assert lines == dict(rows) | {50: None}
    sj.print_rows(df)


def test_counts_stream_merges_to_batch_table(spark, sf0001, scratch):
    trips_dir = os.path.join(scratch, "trips")
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    trips.repartitionByRange(4, "arrival_time").write.parquet(trips_dir)
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    sj.run_to_end(sj.medallion_counts_stream(spark, trips_dir, table, ckpt, available_now=True,
                                             max_files_per_trigger=1), 300)
    got = sorted(tuple(r) for r in sj.read_keyed_table(spark, table).select(
        "medallion", "countTotal", "rides").fillna("<null>").collect())
    want = sorted(tuple(r) for r in ts.medallion_counts(trips).select(
        "medallion", "countTotal", "rides").fillna("<null>").collect())
    assert got == want


def test_last_position_stream_matches_batch(spark, sf0001, scratch):
    trips_dir = os.path.join(scratch, "trips")
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    trips.repartitionByRange(3, "arrival_time").write.parquet(trips_dir)
    table, ckpt = os.path.join(scratch, "pos"), os.path.join(scratch, "ckpt")
    sj.run_to_end(sj.last_position_stream(spark, trips_dir, table, ckpt, available_now=True,
                                          max_files_per_trigger=1), 300)
    cols = ["medallion", "dropoff_time", "arrival_time"]
    got = sorted(tuple(r) for r in sj.read_keyed_table(spark, table).select(*cols).collect())
    want = sorted(tuple(r) for r in ts.last_positions(trips).select(*cols).collect())
    assert got == want


def _trace_rows(batch):
    """The stream trace: key@event_second, '*' for a null total; made up for the test."""
    traces = [["a@1", "a@2", "b@3*"], ["a@20", "b@21*"], ["a@3", "a@30"], ["a@4", "a@28", "a@60"]]
    base = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for j, item in enumerate(traces[batch]):
        key, sec = item.rstrip("*").split("@")
        total = None if item.endswith("*") else 1.0
        drop = (base + dt.timedelta(seconds=int(sec))).strftime("%Y-%m-%d %H:%M:%S")
        values = {f.name: None for f in LANDED_TRIPS.fields}
        values.update(medallion=key, dropOffTime=drop, total=total, src_partition=0,
                      src_offset=batch * 10 + j,
                      arrival_time=base + dt.timedelta(minutes=batch, seconds=j))
        rows.append(tuple(values[f.name] for f in LANDED_TRIPS.fields))
    return rows


def _trace_folder(spark, scratch):
    folder = os.path.join(scratch, "trace")
    for b in range(4):
        spark.createDataFrame(_trace_rows(b), LANDED_TRIPS).coalesce(1).write.mode(
            "append").parquet(folder)
        # the file source takes files in modification-time order: one file per batch
        time.sleep(0.05)
    return folder


def test_changelog_stream_trace(spark, scratch):
    folder = _trace_folder(spark, scratch)
    out, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    sj.run_to_end(sj.changelog_stream(spark, folder, out, ckpt, available_now=True,
                                      max_files_per_trigger=1), 300)
    got = sorted((r["is_add"], r["medallion"], r["countTotal"])
                 for r in spark.read.parquet(out).collect())
    adds = [("a", n) for n in range(1, 9)] + [("b", 0)]
    retracts = [("a", n) for n in range(1, 8)]
    want = sorted([(True, k, n) for k, n in adds] + [(False, k, n) for k, n in retracts])
    assert got == want
    batch = sorted((r["is_add"], r["medallion"], r["countTotal"])
                   for r in cl.count_changelog(spark.read.parquet(folder)).collect())
    assert batch == want


class _State:
    """Stands in for Spark's group state."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


@pytest.mark.parametrize("size", [1, 2, 5])
@pytest.mark.parametrize("turn", [1, -1])
def test_changelog_does_not_depend_on_chunks_or_row_order(size, turn):
    rides = pd.DataFrame({"has_total": [False, True, True, False, True],
                          "arrival_time": pd.date_range("2026-02-02", periods=5, freq="min"),
                          "src_partition": 0, "src_offset": range(5)})[::turn]
    state = _State()
    rows = []
    for batch in (rides, rides):
        chunks = (batch[i:i + size] for i in range(0, len(batch), size))
        for part in sj._changelog_state(("a",), chunks, state):
            rows += part[["is_add", "countTotal"]].itertuples(index=False, name=None)
    assert rows == [(True, 0)] + [row for n in range(6) for row in ((False, n), (True, n + 1))]
    assert state.get == (6, True)


def test_window_stream_trace(spark, scratch):
    folder = _trace_folder(spark, scratch)
    out, ckpt = os.path.join(scratch, "win"), os.path.join(scratch, "ckpt")
    sj.run_to_end(sj.window_counts_stream(spark, folder, out, ckpt, available_now=True,
                                          max_files_per_trigger=1), 300)
    got = {r["window_start"].second: r["rides"] for r in spark.read.parquet(out).collect()}
    # a@3 is one batch late and still counted; a@4 is dropped; a@60's window never closes
    for start, rides in {0: 4, 20: 2, 25: 1}.items():
        assert got[start] == rides
    assert set(got) <= {0, 20, 25, 30} and 60 not in got


def _csv_files(spark, sf0001, scratch, files):
    """Write the first ``files`` CSV files of the lines table back out as files."""
    lines = spark.read.parquet(f"{sf0001}/trip_csv_lines.parquet")
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, content in list(by_file.items())[:files]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(content) + "\n")
    return folder, by_file


def test_hourly_stream_appends_each_closed_hour_once(spark, sf0001, scratch):
    trips_dir = os.path.join(scratch, "trips")
    spark.read.parquet(f"{sf0001}/trips.parquet").repartitionByRange(3, "arrival_time") \
        .write.parquet(trips_dir)
    out, ckpt = os.path.join(scratch, "hours"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        sj.run_to_end(sj.hourly_windows_stream(spark, trips_dir, out, ckpt, by="medallion",
                                               delay="6 hours", available_now=True,
                                               max_files_per_trigger=1), 300)
    hours = spark.read.parquet(out)
    assert hours.count() == hours.select("medallion", "hour_start").distinct().count()
    assert hours.columns == ["medallion", "hour_start", "rides", "revenue", "distance"]


@pytest.mark.parametrize("delay,late", [(0, {"a@3", "a@4", "a@28"}), (10, {"a@3", "a@4"})])
def test_late_split_stream_trace(spark, scratch, delay, late):
    folder = _trace_folder(spark, scratch)
    on_time, side, ckpt = (os.path.join(scratch, n) for n in ("main", "late", "ckpt"))
    for _ in range(2):
        sj.run_to_end(sj.late_split_stream(spark, folder, on_time, side, ckpt, delay_secs=delay,
                                           available_now=True, max_files_per_trigger=1), 300)
    rows = {(r["src_offset"]): r for r in sj.read_batches(spark, side).collect()}
    names = {o: n for b in range(4) for o, n in
             ((b * 10 + j, item.rstrip("*")) for j, item in enumerate(
                 [["a@1", "a@2", "b@3*"], ["a@20", "b@21*"], ["a@3", "a@30"],
                  ["a@4", "a@28", "a@60"]][b]))}
    assert {names[o] for o in rows} == late
    assert all(r["lateness_secs"] > 0 for r in rows.values())
    assert sj.read_batches(spark, on_time).count() + len(rows) == 10


def test_replayed_batch_is_written_once(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    root = os.path.join(scratch, "out")
    sj.write_batch(df, root, 7)
    sj.write_batch(df, root, 7)
    assert spark.read.parquet(root).count() == 2


def test_archive_reruns_replace_the_same_folders(spark, sf0001, scratch):
    from ridewire.plans import trip_reports as tr
    out = os.path.join(scratch, "archive")
    reports = [tr.archive_trips_by_hour(spark, sf0001, out).collect() for _ in range(2)]
    assert sorted(map(str, reports[0])) == sorted(map(str, reports[1]))
    stored = spark.read.parquet(f"{sf0001}/trips.parquet")
    archived = spark.read.parquet(out)
    assert archived.count() == stored.count() == sum(r["rows"] for r in reports[1])
    assert set(archived.columns) == {*stored.columns, "drop_date", "drop_hour"}


def test_half_committed_batch_ends_with_one_copy(spark, scratch):
    """A commit that broke off after moving some files, but before its marker, is replaced by the replay."""
    root, rows = os.path.join(scratch, "out"), spark.range(20).repartition(2)
    sj.write_batch(rows, root, 0)
    rows.limit(7).write.parquet(os.path.join(root, "batch_id=1"))
    os.rename(os.path.join(root, "batch_id=1", "_SUCCESS"), os.path.join(root, "batch_id=1", "_gone"))
    for _ in range(2):
        sj.write_batch(rows, root, 1)
    assert sorted(r["id"] for r in spark.read.parquet(root).filter("batch_id = 1").collect()) == list(range(20))


def test_sql_functions_work_on_a_stream(spark, sf0001, scratch):
    from ridewire.functions.geo import register_sql_functions
    from ridewire.plans import trip_reports as tr
    register_sql_functions(spark)
    trips_dir = os.path.join(scratch, "trips")
    spark.read.parquet(f"{sf0001}/trips.parquet").write.parquet(trips_dir)
    stream = spark.readStream.schema(spark.read.parquet(trips_dir).schema).parquet(trips_dir)
    stream.createOrReplaceTempView("trips_stream")
    cells = spark.sql(tr.GEO_FUNCTIONS_QUERY.format(table="trips_stream"))
    out, ckpt = os.path.join(scratch, "cells"), os.path.join(scratch, "ckpt")
    sj.run_to_end(cells.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", ckpt).trigger(availableNow=True).start(), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(out).fillna(-1).collect())
    want = sorted(tuple(r) for r in tr.sql_geo_functions(spark, sf0001).fillna(-1).collect())
    assert got == want


def test_sliding_counts_stream_matches_batch_counts(spark, sf0001, scratch):
    """One micro-batch drops nothing, so every window the stream closes holds all the
    in-box drop-offs of its cell."""
    from ridewire.functions.geo import grid_cell, in_box
    from ridewire.functions.text import parse_ride_time
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    trips_dir = os.path.join(scratch, "trips")
    trips.coalesce(1).write.parquet(trips_dir)
    out, ckpt = os.path.join(scratch, "win"), os.path.join(scratch, "ckpt")
    sj.run_to_end(sj.sliding_counts_stream(spark, trips_dir, out, ckpt, delay="1 day",
                                           available_now=True), 300)
    got = {(r["window_start"], r["cell"]): r["rides"] for r in spark.read.parquet(out).collect()}
    inside = F.coalesce(in_box("dropOffLon", "dropOffLat"), F.lit(False))
    rides = trips.filter(inside).select(parse_ride_time("dropOffTime").alias("t"),
                                        grid_cell("dropOffLon", "dropOffLat").alias("cell"))
    want = {(r["w"]["start"], r["cell"]): r["n"] for r in rides.filter(F.col("t").isNotNull())
            .groupBy(F.window("t", "15 minutes", "5 minutes").alias("w"), "cell")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got and all(want.get(k) == v for k, v in got.items())


def test_hourly_area_stream_appends_closed_hours(spark, sf0001, scratch):
    trips_dir = os.path.join(scratch, "trips")
    spark.read.parquet(f"{sf0001}/trips.parquet").coalesce(1).write.parquet(trips_dir)
    out, ckpt = os.path.join(scratch, "hours"), os.path.join(scratch, "ckpt")
    sj.run_to_end(sj.hourly_windows_stream(spark, trips_dir, out, ckpt, by="area",
                                           delay="2 hours", available_now=True), 300)
    hours = spark.read.parquet(out)
    assert hours.columns == ["area", "hour_start", "rides", "avg_total"]
    assert hours.count() > 0
    assert hours.count() == hours.select("area", "hour_start").distinct().count()


def test_select_all_stream_prints_a_query(spark, sf0001, scratch):
    """With no output the rows are printed by the tasks; here the printing is only started and finished."""
    topic = os.path.join(scratch, "topic")
    _split(spark.read.parquet(f"{sf0001}/ride_messages.parquet").limit(50), topic, 1)
    query = sj.select_all_stream(spark, topic, os.path.join(scratch, "q"), os.path.join(scratch, "c"), view="Rides",
                                 query="SELECT medallion, toCellId(dropOffLon, dropOffLat) AS area FROM Rides",
                                 available_now=True)
    sj.run_to_end(query, 300)
    assert query.exception() is None


def test_upserts_rewrite_only_the_parts_they_touch(spark, scratch):
    table = os.path.join(scratch, "table")
    sj.upsert(spark, table, spark.range(200).selectExpr("id as k", "0 as v").unionByName(
        spark.createDataFrame([(None, 0)], "k long, v int")), "k", 0)
    stored = {r["_f"] for r in sj.read_keyed_table(spark, table).select(F.input_file_name().alias("_f")).collect()}
    changes = spark.createDataFrame([(5, 1), (None, 1), (900, 1)], "k long, v int")
    for _ in range(2):  # the second time is a replay
        sj.upsert(spark, table, changes, "k", 1)
    found = sj.read_keyed_table(spark, table)
    assert {(r["k"], r["v"]) for r in found.collect()} == {(k, int(k == 5)) for k in range(200)} | {(None, 1), (900, 1)}
    assert found.count() == 202
    files = {r["_f"] for r in found.select(F.input_file_name().alias("_f")).collect()}
    assert len(files - stored) <= 3 and len(stored - files) <= 3 < len(files & stored)
    sj.upsert(spark, table, changes.limit(0), "k", 2)
    assert sj.read_keyed_table(spark, table).count() == 202
