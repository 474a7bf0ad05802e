"""Leading keys per step against a plain count, and the rows that finding them takes."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from ridewire.operators.leaders import _in_blocks, leaders_per_step


def test_leaders_match_a_plain_count(spark):
    rng = random.Random(3)
    runs = [(rng.randrange(9), rng.randrange(3), a, a + rng.choice([-1, 0, 1, 5, 29, 64])) for a in
            (rng.randrange(-20, 90) for _ in range(500))]
    counts = {}
    for x, y, a, b in runs:
        for step in range(a, b + 1):
            counts.setdefault(step, Counter())[x, y] += 1
    want = {(step, rank, *key, n) for step, count in counts.items()
            for rank, (key, n) in enumerate(sorted(count.items(), key=lambda kv: (-kv[1], kv[0]))[:4], 1)}
    found = leaders_per_step(spark.createDataFrame(runs, "x int, y int, _a long, _b long"), ["x", "y"], 4, 3)
    rows = found.select("_step", "rank", "x", "y", "rides").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_a_long_stretch_takes_few_blocks(spark):
    stretches = spark.createDataFrame([(1, 5, 5 + 4000), (2, 7, 8), (3, 64, 128)], "k int, _step long, _until long")
    blocks = _in_blocks(stretches).groupBy("k").agg(F.count("*").alias("n"), F.sum("_width").alias("steps")).collect()
    assert {r.k: r.steps for r in blocks} == {1: 4000, 2: 1, 3: 64}
    assert {r.k: r.n for r in blocks if r.k > 1} == {2: 1, 3: 1} and max(r.n for r in blocks) <= 24
