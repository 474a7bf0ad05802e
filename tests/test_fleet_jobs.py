"""Fleet and driver reports against their reference queries and against a count of single seconds."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from ridewire.operators import shift_time as st
from ridewire.plans import fleet_jobs as fj
from tests.compare import assert_same, duck

JOBS = [(fj.fleet_occupancy_by_hour, fj.FLEET_OCCUPANCY_BY_HOUR_SQL),
        (fj.driver_in_two_taxis, fj.DRIVER_IN_TWO_TAXIS_SQL),
        (fj.driver_hours_limit, fj.DRIVER_HOURS_LIMIT_SQL)]
SCHEMA = "src_partition int, src_offset long, licenseId string, medallion string, pickUpTime string, dropOffTime string"
START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, name)
    assert_same(job(spark, folder), duck(folder), sql)


def text(seconds: int) -> str:
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def rides() -> list[tuple]:
    """(partition, offset, driver, taxi, start, end): a driver and a taxi with a third of all rides each."""
    rng = random.Random(11)
    out = []
    for offset in range(400):
        start = rng.randrange(0, 2 * 86400, 600) + rng.choice([0, 0, 1, 599])
        length = rng.choice([1, 60, 600, 3600, 5000, 30000])
        out.append((0, offset, rng.choice(["D1", " d1", "D2", "D3"]), rng.choice(["T1", "t1 ", "T2", "T3", "T4"]),
                    start, start + length))
    return out


@pytest.fixture(scope="module")
def trips(spark, rides):
    rows = [(p, o, d, t, text(s), text(e)) for p, o, d, t, s, e in rides]
    bad = [(1, 0, None, "T1", text(0), text(9)), (1, 1, "D1", "  ", text(0), text(9)), (1, 2, "D1", "T9", None, text(9)),
           (1, 3, "D1", "T9", text(9), text(9)), (1, 4, "D1", "T9", text(0), text(86401)),
           (1, 5, "D1", "T9", text(0).replace(" ", "T"), text(9))]
    # Ride (1, 0) has a taxi but no driver, so it still occupies taxi T1.
    return spark.createDataFrame((rows + bad) + rows[:150], SCHEMA).repartition(6)


def common(name: str) -> str:
    return name.strip(" ").upper()


def test_occupancy_second_by_second(trips, rides):
    taxis = defaultdict(set)
    for _, _, _, taxi, start, end in [*rides, (1, 0, None, "T1", 0, 9)]:
        for t in range(start, end):
            taxis[t].add(common(taxi))
    hours = defaultdict(lambda: [set(), 0, 0, None])
    for t in sorted(taxis):
        hour = hours[t // 3600]
        hour[0] |= taxis[t]
        hour[1] += len(taxis[t])
        if len(taxis[t]) > hour[2]:
            hour[2:] = [len(taxis[t]), t]
    found = {(int(r["hour_start"].timestamp()), *r[1:4], int(r["peak_time"].timestamp()))
             for r in st.fleet_occupancy(trips).collect()}
    begin = int(START.timestamp())
    assert found == {(begin + h * 3600, len(names), secs, peak, begin + first)
                     for h, (names, secs, peak, first) in hours.items()}


def test_clashes_and_long_shifts_second_by_second(trips, rides):
    used = defaultdict(lambda: defaultdict(set))
    for _, _, driver, taxi, start, end in rides:
        for t in range(start, end):
            used[common(driver)][t].add(common(taxi))
    clashes, driven = {}, {}
    for p, o, driver, taxi, start, end in rides:
        mine = used[common(driver)]
        clashes[p, o] = sum(bool(mine[t] - {common(taxi)}) for t in range(start, end))
        driven[p, o] = sum(t in mine and bool(mine[t]) for t in range(end - 86400, end))
    # The ride (1, 1) names no taxi but is driving time, which it shares with other rides or adds.
    found = {(r["src_partition"], r["src_offset"]): r["overlap_secs"] for r in st.driver_clashes(trips).collect()}
    assert found == {ride: secs for ride, secs in clashes.items() if secs}
    plain = trips.filter("src_partition = 0")
    found = {(r["src_partition"], r["src_offset"]): r["driven_secs"] for r in st.long_shifts(plain, 20_000).collect()}
    assert found == {ride: secs for ride, secs in driven.items() if secs > 20_000}
    assert st.long_shifts(trips.limit(0)).count() == st.driver_clashes(trips.limit(0)).count() == 0
    assert st.fleet_occupancy(trips.limit(0)).count() == 0


def test_clashes_deal_whole_rides_once(trips):
    plan = st.driver_clashes(trips)._jdf.queryExecution().executedPlan().toString()
    # Once by driver and hour, and once to add up the hours of a ride.
    assert plan.count("Exchange hashpartitioning") == 2
