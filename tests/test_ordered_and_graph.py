"""Ordered scans and graph jobs against brute-force versions on rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewire.operators import graph as gr
from ridewire.operators.ordered import range_buckets, with_max_so_far, with_neighbour, with_prefix_max


@pytest.fixture(scope="module")
def skewed(spark):
    """One hot key with most rows, exact repeats, a null key and single-row keys."""
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 4 else rnd.choice(["a", "b", None, f"k{i}"])
        rows.append((key, rnd.randint(0, 500), rnd.randint(0, 10_000)))
    rows += [("hot", 7, 7)] * 50
    return spark.createDataFrame(rows, "k string, t int, v int")


def _brute(rows, fn):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = []
    for key, items in by_key.items():
        items.sort(key=lambda r: r[1])
        out += fn(key, items)
    return sorted(out, key=lambda r: (str(r[0]), r[1:]))


def test_prefix_max_matches_brute_force(spark, skewed):
    ranged = range_buckets(skewed, ["k"], ["t"], buckets=16)
    got = with_prefix_max(ranged, ["k"], ["t"], "v", "m", inclusive=True)
    rows = [tuple(r) for r in skewed.collect()]

    def fn(key, items):
        out, best = [], None
        # equal t values form one peer group; their running maximum depends on the order
        # inside it, so compare the maximum at the end of each group of equal t
        for i, r in enumerate(items):
            best = r[2] if best is None else max(best, r[2])
            if i + 1 == len(items) or items[i + 1][1] != r[1]:
                out.append((key, r[1], best))
        return out
    got_ends = (got.groupBy("k", "t").agg(F.max("m").alias("m")).collect())
    assert sorted(((r["k"], r["t"], r["m"]) for r in got_ends), key=lambda r: (str(r[0]), r[1:])) \
        == _brute(rows, fn)


def test_next_value_matches_brute_force(spark, skewed):
    distinct = skewed.select("k", "t").distinct()
    ranged = range_buckets(distinct, ["k"], ["t"], buckets=16)
    got = with_neighbour(ranged, ["k"], ["t"], ["t"], "next_", "next")
    rows = [tuple(r) + (0,) for r in distinct.collect()]

    def fn(key, items):
        return [(key, r[1], items[i + 1][1] if i + 1 < len(items) else None)
                for i, r in enumerate(items)]
    pairs = sorted(((r["k"], r["t"], r["next_t"]) for r in got.collect()),
                   key=lambda r: (str(r[0]), r[1:]))
    assert pairs == _brute(rows, fn)


def _components_brute(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c
    for c in cells:
        x, y = c % 250, c // 250
        for n in ((x + 1) + 250 * y, x + 250 * (y + 1)):
            nx = n % 250
            if n in parent and abs(nx - x) + abs(n // 250 - y) == 1:
                a, b = find(c), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    return {c: min(k for k in cells if find(k) == find(c)) for c in cells}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    cells = sorted({rnd.randint(0, 250 * 30 - 1) for _ in range(2500)})
    nodes = spark.createDataFrame([(c,) for c in cells], "cell int")
    labelled = gr.connected_components(nodes, gr.grid_neighbour_edges(nodes))
    got = {r["cell"]: r["component"] for r in labelled.collect()}
    assert got == _components_brute(cells)


def test_small_layouts_match_union_find(spark):
    # 300 random 12 x 12 layouts, far enough apart on the grid that none touch, and the
    # smallest layout that has two roots joined by one cell.
    rnd = random.Random(4)
    cells = {1, 250, 251}
    for layout in range(300):
        corner = 250 * 20 * (layout // 15 + 1) + 16 * (layout % 15)
        cells |= {corner + 250 * y + x for x in range(12) for y in range(12) if rnd.random() < 0.55}
    nodes = spark.createDataFrame([(c,) for c in sorted(cells)], "cell int")
    got = {r["cell"]: r["component"] for r in
           gr.connected_components(nodes, gr.grid_neighbour_edges(nodes)).collect()}
    for c in cells:
        for beside in (c + 1, c + 250):
            if beside in cells and (beside != c + 1 or beside % 250):
                assert got[c] == got[beside]
    assert all(got[c] <= c and got[got[c]] == got[c] for c in cells)


def test_page_rank_matches_dense_solution(spark):
    rnd = random.Random(4)
    n = 60
    edges = [(rnd.randrange(n), rnd.randrange(n), float(rnd.randint(1, 5))) for _ in range(240)]
    edges += [(5, 5, 2.0)]
    df = spark.createDataFrame(edges, "src int, dst int, w double").groupBy("src", "dst").agg(
        F.sum("w").alias("w"))
    got = {r["node"]: r["rank"] for r in gr.page_rank(df).collect()}
    nodes = sorted(got)
    idx = {v: i for i, v in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for r in df.collect():
        w[idx[r["src"]], idx[r["dst"]]] += r["w"]
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / m)
    g = 0.85 * p.T + 0.15 / m
    vals, vecs = np.linalg.eig(g)
    r = np.real(vecs[:, np.argmax(np.real(vals))])
    r = r / r.sum()
    for v, i in idx.items():
        assert abs(got[v] - r[i]) <= 1e-6 * r[i]


def test_busy_cell_regions_match_union_find_on_the_rides(spark, sf001):
    import duckdb

    from ridewire.plans import analytics_jobs as aj
    from ridewire.plans.sql_parts import cell, in_box
    counts = dict(duckdb.sql(
        f"SELECT {cell('dropOffLon', 'dropOffLat')} c, count(*) FROM '{sf001}/trips.parquet' "
        f"WHERE {in_box('dropOffLon', 'dropOffLat')} GROUP BY 1").fetchall())
    busy = sorted(c for c, n in counts.items() if n >= 5)
    labels = _components_brute(busy)
    sizes, rides = {}, {}
    for c in busy:
        sizes[labels[c]] = sizes.get(labels[c], 0) + 1
        rides[labels[c]] = rides.get(labels[c], 0) + counts[c]
    want = sorted((c, counts[c], labels[c], sizes[labels[c]], rides[labels[c]]) for c in busy)
    got = sorted(tuple(r) for r in aj.busy_cell_regions(spark, sf001).collect())
    assert got == want and len(want) > 10


def test_cell_flow_rank_matches_dense_power_iteration(spark, sf001):
    import duckdb

    from ridewire.plans import analytics_jobs as aj
    from ridewire.plans.sql_parts import cell, in_box
    flows = duckdb.sql(
        f"SELECT {cell('pickUpLon', 'pickUpLat')} a, {cell('dropOffLon', 'dropOffLat')} b, "
        f"count(*) w FROM '{sf001}/trips.parquet' WHERE {in_box('pickUpLon', 'pickUpLat')} "
        f"AND {in_box('dropOffLon', 'dropOffLat')} GROUP BY 1, 2").fetchall()
    nodes = sorted({a for a, _, _ in flows} | {b for _, b, _ in flows})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in flows:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    has_out = out > 0
    p = w[has_out] / out[has_out][:, None]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (r[has_out] @ p + r[~has_out].sum() / n)
        if np.max(np.abs(nxt - r) / nxt) < 1e-14:
            r = nxt
            break
        r = nxt
    got = {row["cell"]: row["rank"] for row in aj.cell_flow_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - r[i]) <= 1e-6 * r[i] for v, i in idx.items())


def test_max_so_far_over_pieces(spark):
    """Equal to a plain scan, with empty pieces, ties and a key that holds most rows."""
    rng = random.Random(9)
    rows = [("hot" if rng.random() < 0.8 else "cold", t, rng.choice([None, rng.randrange(1000)]))
            for t in rng.sample(range(5000), 600)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    got = with_max_so_far(df, ["k"], F.floor(F.col("t") / 1000), F.floor(F.col("t") / 50), ["t"], "v", "m")
    want, top = [], {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        want.append((k, t, v, top.get(k)))
        if v is not None:
            top[k] = max(v, top.get(k, v))
    assert got.columns == ["k", "t", "v", "m"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
