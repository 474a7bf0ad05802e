"""Integer k-means against a plain version, on made-up vectors and on a whole table."""

from __future__ import annotations

import hashlib
import os

import duckdb
import numpy as np
import pytest

from ridewire.llm.clusters import cluster_vectors, whole_numbers
from ridewire.llm.queries import clustered_vectors


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int, seed: int):
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [list(vectors[i]) for i in first]

    def place():
        matrix = np.array(centroids, dtype=object)
        out = {}
        for i, v in vectors.items():
            distances = ((matrix - np.array(v, dtype=object)) ** 2).sum(axis=1)
            out[i] = min((d, c) for c, d in enumerate(distances))
        return out

    for _ in range(rounds):
        placed = place()
        for c in range(len(centroids)):
            members = [vectors[i] for i, (_, at) in placed.items() if at == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {i: (c, d, centroids[c]) for i, (d, c) in place().items()}


@pytest.mark.parametrize(("width", "size"), [(5, 40), (70, 3), (33, 1 << 24)])
def test_equals_plain_version(spark, width, size):
    rng = np.random.default_rng(width)
    vectors = {i: rng.integers(-size, size, width).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[i] for i in range(20)}  # equal vectors
    rows = [(i, v, "x") for i, v in vectors.items()]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1] * (width + 1), "x"), (903, [None] * width, "x")]
    found = cluster_vectors(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, cluster string")
                            .repartition(5), k=9, rounds=3, width=width, seed=4).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == \
        plain_clusters(vectors, 9, 3, 4)


def test_odd_tables(spark):
    def run(rows, k=3):
        return cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"), k, 2, 2, 1).collect()

    assert run([]) == []
    same = run([(1, [4, 4]), (1, [4, 4]), (None, [4, 4])])  # repeated and missing ids, fewer rows than centroids
    assert [(r["cluster"], r["distance"]) for r in same] == [(0, 0)] * 3
    with pytest.raises(Exception, match="must be below"):
        run([(1, [1 << 40, 0])])


def test_whole_numbers(spark):
    row = spark.sql("select array(0.999f, -0.001f, 1f, null, float('nan'), float('-inf')) v").select(
        whole_numbers("v", 256).alias("v")).first()
    assert row["v"] == [255, -1, 256, None, None, None]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, name):
    folder = os.path.join(data_root, name)
    stored = duckdb.sql(f"select vec_id, embedding from '{folder}/embeddings.parquet'").fetchall()
    vectors = {i: np.floor(np.array(v) * 256).astype(int).tolist() for i, v in stored
               if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()}
    plain = plain_clusters(vectors, 40, 5, 2)
    found = clustered_vectors(spark, folder).collect()
    inertia = sum(d for _, d, _ in plain.values())
    of_cluster: dict[int, int] = {}
    for c, d, _ in plain.values():
        of_cluster[c] = of_cluster.get(c, 0) + d
    assert {tuple(r) for r in found} == {
        (i, c, d, of_cluster[c], inertia, hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
        for i, (c, d, centre) in plain.items()}
    assert len(found) == len(plain)
