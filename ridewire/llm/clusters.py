"""K-means in exact integer arithmetic, with vectors and centroids cut into blocks of columns.

Lloyd's algorithm repeats two steps.  To assign vectors, a task takes one block of columns of some
vectors and the same columns of the centroids, and computes exact partial squared distances.  These
are added up over the blocks and the nearest centroid is taken.  To move the centroids, each block
adds up its own columns of the vectors of every cluster.  So no task needs whole centroids or whole
vectors, however many columns there are, and the sums are exact: results do not depend on the order
of rows or on how the work is split.

Vectors travel in chunks of rows, so Python handles matrices and never single rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.session import cut_lineage

#: Columns of a block.
BLOCK_COLUMNS = 32
#: Whole numbers of this size give distances over a thousand columns that fit 64 bits.
LARGEST = 1 << 25


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """The components of a vector times ``scale``, rounded down; null for infinite ones and NaN."""
    return F.transform(vector, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors as one chunk: a matrix for every block of columns, and its row ids."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        columns = batch.column("vector")
        values = np.asarray(columns.flatten()).reshape(batch.num_rows, -1)
        parts = [np.ascontiguousarray(values[:, at:at + BLOCK_COLUMNS], dtype=np.int32)
                 for at in range(0, values.shape[1], BLOCK_COLUMNS)]
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array([(task << 32) + number] * len(parts), pa.int64()),
            "block": pa.array(range(len(parts)), pa.int32()),
            "rows": pa.array([batch.num_rows] * len(parts), pa.int32()),
            "data": pa.array([part.tobytes() for part in parts], pa.binary()),
            "ids": pa.array([batch.column("vec_id").to_pylist()] + [None] * (len(parts) - 1), pa.list_(pa.int64()))})


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(rows, -1).astype(np.int64)


def _partial_distances(centroids: np.ndarray):
    """Squared distances of a block's rows to all centroids over the block's columns."""
    slices = [centroids[:, at:at + BLOCK_COLUMNS] for at in range(0, centroids.shape[1], BLOCK_COLUMNS)]

    def run(batches):
        for batch in batches:
            parts = []
            for block, rows, data in zip(*(batch.column(c).to_pylist() for c in ("block", "rows", "data")), strict=True):
                vectors, centres = _matrix(data, rows), slices[block]
                exact = np.int64
                if max(np.abs(vectors).max(), np.abs(centres).max()) < 1 << 23:
                    exact = np.float64  # all sums stay below 2**53, and floats multiply faster
                cross = (vectors.astype(exact) @ centres.T.astype(exact)).astype(np.int64)
                parts.append(((vectors ** 2).sum(1)[:, None] - 2 * cross + (centres ** 2).sum(1)).tobytes())
            yield pa.RecordBatch.from_pydict({"chunk": batch.column("chunk"), "rows": batch.column("rows"),
                                              "partial": pa.array(parts, pa.binary())})
    return run


def _nearest(table: pa.Table) -> pa.Table:
    """One chunk's partial distances added up: the nearest centroid of each row, and the distance."""
    distances = sum(np.frombuffer(part.as_buffer(), np.int64) for part in table.column("partial"))
    distances = distances.reshape(table.column("rows")[0].as_py(), -1)
    cluster = distances.argmin(1)  # the first of equal ones
    return pa.table({"chunk": table.column("chunk")[:1],
                     "cluster": pa.array([cluster.astype(np.int32)], pa.list_(pa.int32())),
                     "distance": pa.array([distances.min(1)], pa.list_(pa.int64()))})


def _assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    return (blocks.select("chunk", "block", "rows", "data")
            .mapInArrow(_partial_distances(centroids), "chunk long, rows int, partial binary")
            .groupBy("chunk").applyInArrow(_nearest, "chunk long, cluster array<int>, distance array<long>"))


def _block_sums(k: int):
    """For each block in a task, its columns added up over the members of every cluster."""
    def run(batches):
        sums, counts = {}, {}
        for batch in batches:
            for block, rows, data, cluster in zip(
                    *(batch.column(c).to_pylist() for c in ("block", "rows", "data", "cluster")), strict=True):
                vectors = _matrix(data, rows)
                total = sums.setdefault(block, np.zeros((k, vectors.shape[1]), np.int64))
                np.add.at(total, np.asarray(cluster), vectors)
                counts[block] = counts.get(block, 0) + np.bincount(cluster, minlength=k)
        if sums:
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(list(sums), pa.int32()),
                "sums": pa.array([x.ravel() for x in sums.values()], pa.list_(pa.int64())),
                "counts": pa.array([counts[b] for b in sums], pa.list_(pa.int64()))})
    return run


def _new_slice(table: pa.Table) -> pa.Table:
    """One block's centroid columns: the rounded-down means; null where a cluster is empty."""
    sums = sum(np.asarray(x.values) for x in table.column("sums"))
    counts = sum(np.asarray(x.values) for x in table.column("counts"))
    means = sums.reshape(len(counts), -1) // np.maximum(counts, 1)[:, None]
    return pa.table({"block": table.column("block")[:1], "counts": pa.array([counts], pa.list_(pa.int64())),
                     "means": pa.array([means.ravel()], pa.list_(pa.int64()))})


def _moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after every block has moved its own columns.  Empty clusters stay."""
    slices = (blocks.join(assigned.select("chunk", "cluster"), "chunk")
              .select("block", "rows", "data", "cluster")
              .mapInArrow(_block_sums(len(centroids)), "block int, sums array<long>, counts array<long>")
              .groupBy("block").applyInArrow(_new_slice, "block int, counts array<long>, means array<long>"))
    moved = centroids.copy()
    for block, counts, means in slices.collect():  # k centroids in all, whatever the table's size
        filled, at = np.asarray(counts) > 0, block * BLOCK_COLUMNS
        moved[filled, at:at + BLOCK_COLUMNS] = np.asarray(means).reshape(len(counts), -1)[filled]
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, width: int, seed: int) -> DataFrame:
    """(vec_id, cluster, distance, centroid) of every vector of ``vectors`` (vec_id, vector).

    ``vector`` is an array of whole numbers below 2**25 in size; a larger one is an error, as
    distances would not fit 64 bits.  Vectors of another length than ``width``, and null ones or
    ones that hold a null, take no part.  The first centroids are the ``k`` vectors with the smallest
    SHA-256 of ``seed:vec_id``, or all if there are fewer; vectors without an id come last, and equal
    ids are ordered by their vectors.  ``rounds`` times all vectors go to the nearest centroid by
    squared Euclidean distance, the first of equal ones, and each centroid moves to the mean of its
    vectors, rounded down.  Then vectors are assigned once more; ``centroid`` is the final one.  Rows
    that repeat an id are separate vectors.  Other columns are ignored; an empty table gives none.
    """
    whole = (F.size("vector") == width) & ~F.exists("vector", lambda x: x.isNull())
    in_range = F.assert_true(F.forall("vector", lambda x: F.abs(x) < LARGEST),
                             f"vector components must be below {LARGEST}").isNull()
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").filter(F.when(whole, in_range))
    blocks = cut_lineage(kept.mapInArrow(_blocks, "chunk long, block int, rows int, data binary, ids array<long>"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    if len(first):
        for _ in range(rounds):
            centroids = _moved(blocks, _assigned(blocks, centroids), centroids)
    final = kept.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    ids = blocks.filter("block = 0").select("chunk", "ids")
    placed = _assigned(blocks, centroids).join(ids, "chunk").select(
        F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("_row"))
    return placed.select(F.col("_row.ids").alias("vec_id"), "_row.cluster", "_row.distance") \
        .join(F.broadcast(final), "cluster").select("vec_id", "cluster", "distance", "centroid")
