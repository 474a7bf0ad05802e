"""Change-emitting rankings against a plain-Python per-slice simulation."""

from __future__ import annotations

import datetime as dt
import math
import random

from ridewire.operators.rankings import profitable_cell_changes, route_top_changes
from ridewire.schemas import LANDED_TRIPS

BASE = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
# A few neighbouring points inside the city box (lon, lat), all in distinct cells.
POINTS = [(-73.9851, 40.7589), (-73.9712, 40.7614), (-73.9934, 40.7505), (-73.9772, 40.7527)]


def _cell(lon, lat):
    import numpy as np
    lon, lat = float(np.float32(lon)), float(np.float32(lat))
    return int(math.floor((74.05 - abs(lon)) / 0.0014) + 250 * math.floor((41.0 - lat) / 0.00125))


def _rides(n=400, seed=1):
    """Made-up rides: six taxis moving between four places over three hours, arriving
    up to ten minutes after drop-off, some late by an hour."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        drop = BASE + dt.timedelta(seconds=rnd.randint(0, 3 * 3600))
        delay = rnd.choice([rnd.randint(0, 600)] * 9 + [3600])
        p, d = rnd.choice(POINTS), rnd.choice(POINTS)
        v = {f.name: None for f in LANDED_TRIPS.fields}
        v.update(medallion=f"T{rnd.randint(1, 6)}", pickUpLon=p[0], pickUpLat=p[1],
                 dropOffLon=d[0], dropOffLat=d[1], fare_amount=float(rnd.randint(5, 30)),
                 tip_amount=float(rnd.randint(0, 6)),
                 dropOffTime=drop.strftime("%Y-%m-%d %H:%M:%S"), src_partition=i % 2,
                 src_offset=i, arrival_time=drop + dt.timedelta(seconds=delay))
        rows.append(v)
    return rows


def _slices(rows, slice_secs=60):
    by_slice = {}
    for r in rows:
        s = int(r["arrival_time"].timestamp() // slice_secs)
        by_slice.setdefault(s, []).append(r)
    return sorted(by_slice.items())


def _drop_us(r):
    t = dt.datetime.strptime(r["dropOffTime"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def _simulate(rows, rank_fn):
    out, seen, hw, prev = [], [], None, None
    for s, new in _slices(rows):
        seen += new
        m = max(_drop_us(r) for r in new)
        hw = m if hw is None else max(hw, m)
        ranking = rank_fn(seen, hw)
        if (prev is None and ranking) or (prev is not None and ranking != prev):
            out.append((s, tuple(ranking)))
        prev = ranking
    return out


def _lower_median(values):
    values = sorted(values)
    return values[math.ceil(0.5 * len(values)) - 1]


def _profitable(seen, hw, top=10):
    profit, taxis = {}, {}
    for r in seen:
        if hw - 900_000_000 < _drop_us(r) <= hw:
            profit.setdefault(_cell(r["pickUpLon"], r["pickUpLat"]), []).append(
                r["fare_amount"] + r["tip_amount"])
        key = (_drop_us(r), r["arrival_time"], r["src_partition"], r["src_offset"])
        if r["medallion"] not in taxis or key > taxis[r["medallion"]][0]:
            taxis[r["medallion"]] = (key, r)
    empty = {}
    for _, (key, r) in taxis.items():
        if hw - 1_800_000_000 < key[0] <= hw:
            c = _cell(r["dropOffLon"], r["dropOffLat"])
            empty[c] = empty.get(c, 0) + 1
    scored = [(_lower_median(v) / empty[c], c) for c, v in profit.items() if c in empty]
    scored.sort(key=lambda x: (-x[0], x[1]))
    return [(i + 1, c, round(p, 9)) for i, (p, c) in enumerate(scored[:top])]


def _routes(seen, hw, top=10):
    counts = {}
    for r in seen:
        if hw - 1_800_000_000 < _drop_us(r) <= hw:
            k = (_cell(r["pickUpLon"], r["pickUpLat"]), _cell(r["dropOffLon"], r["dropOffLat"]))
            counts[k] = counts.get(k, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    return [(i + 1, k[0], k[1], n) for i, (k, n) in enumerate(ranked)]


def _emitted(df, cols):
    got = {}
    for r in df.collect():
        s = int(r["slice_end"].timestamp() // 60) - 1
        entry = tuple(r[c] for c in cols)
        got.setdefault(s, [])
        if r["rank"] is not None:
            got[s].append(entry)
    return sorted((s, tuple(sorted(v))) for s, v in got.items())


def test_profitable_cells_match_simulation(spark):
    rows = _rides()
    df = spark.createDataFrame([tuple(r[f.name] for f in LANDED_TRIPS.fields) for r in rows],
                               LANDED_TRIPS)
    got = profitable_cell_changes(df)
    got_rows = [(s, tuple((a, b, round(c, 9)) for a, b, c in v))
                for s, v in _emitted(got, ["rank", "cell", "profitability"])]
    want = _simulate(rows, _profitable)
    assert len(want) > 10 and any(len(v) > 1 for _, v in want)
    assert got_rows == want


def test_route_changes_match_simulation(spark):
    rows = _rides(seed=2)
    df = spark.createDataFrame([tuple(r[f.name] for f in LANDED_TRIPS.fields) for r in rows],
                               LANDED_TRIPS)
    got = _emitted(route_top_changes(df), ["rank", "pickup_cell", "dropoff_cell", "rides"])
    want = _simulate(rows, _routes)
    assert len(want) > 10 and any(len(v) == 10 for _, v in want)
    assert got == want
