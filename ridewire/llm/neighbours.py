"""Approximate nearest neighbours with balanced posting lists.

Vectors lie in posting lists around centroids.  A vector near the border of several lists is
in each of them, so a search has to open fewer.  Centroids come from a sample that is halved
again and again at its median, which keeps the lists even.  They fit in memory, and a graph
that links each to its nearest ones finds the lists for a vector.  A query opens the lists
whose centroids are not much farther than its nearest one.  How many that takes depends on the
table, so it is measured first: some queries are compared with every vector, and enough lists
are opened to meet nearly all of their true neighbours.

Long lists are cut into blocks, so that no task holds a whole list however common a vector is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridewire.session import cut_lineage

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
#: Vectors that a list should hold, and the most lists there are.
LIST_SIZE, MOST_LISTS = 400, 4_096
BLOCK_SIZE = 4_000
#: A vector joins, and a query opens, the lists within this factor of the nearest centroid's
#: distance, up to a number.  For queries these are the least values.
JOIN_RATIO, JOIN_MOST = 1.1, 4
OPEN_RATIO, OPEN_MOST = 1.6, 48
#: Queries compared with every vector, and the part of their neighbours that each limit must allow.
PROBES, ALLOWED = 100, 0.99
DEGREE = 24


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` even parts; each cut is across the direction of greatest spread."""
    parts = [np.arange(len(sample))]
    while len(parts) < lists:
        parts.sort(key=len)
        part = parts.pop()
        if len(part) < 2:
            parts.append(part)
            break
        centred = sample[part] - sample[part].mean(axis=0)
        axis = np.ones(sample.shape[1])
        for _ in range(8):
            axis = centred.T @ (centred @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        order = np.argsort(centred @ axis, kind="stable")
        parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return np.unique(np.array([sample[part].mean(axis=0) for part in parts]), axis=0)


class CentroidGraph:
    """Centroids, each linked to its nearest ones, searched from a few entry points."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.norms = (centroids ** 2).sum(axis=1)
        degree = min(DEGREE, len(centroids))
        self.links = np.empty((len(centroids), degree), np.int64)
        for start in range(0, len(centroids), 512):
            block = centroids[start:start + 512]
            far = self.norms - 2 * block @ centroids.T
            self.links[start:start + 512] = np.argpartition(far, degree - 1, axis=1)[:, :degree]
        self.entries = np.unique(np.linspace(0, len(centroids) - 1, 16).astype(int))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(lists, distances) of about ``width`` nearest centroids of each vector, in order."""
        n, size = len(vectors), len(self.centroids)
        width = min(width, size)
        rows = np.arange(n)[:, None]
        distance = np.full((n, size), np.inf)
        opened = np.zeros((n, size), bool)

        def measure(lists: np.ndarray) -> None:
            offset = np.einsum("nd,nkd->nk", vectors, self.centroids[lists])
            distance[rows, lists] = self.norms[lists] - 2 * offset

        measure(np.tile(self.entries, (n, 1)))
        while True:
            best = np.argpartition(distance, width - 1, axis=1)[:, :width]
            near = distance[rows, best]
            near[opened[rows, best] | np.isinf(near)] = np.inf
            if np.isinf(near).all():
                break
            step = np.argsort(near, axis=1)[:, :4]  # the nearest few that are not open yet
            chosen = best[rows, step]
            opened[rows, chosen] = True
            measure(self.links[chosen].reshape(n, -1))
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        squares = distance[rows, order] + (vectors ** 2).sum(axis=1)[:, None]
        return order, np.sqrt(np.maximum(squares, 0))


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) as doubles, without vectors that have no place in space."""
    x = F.col("embedding")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding")) \
        .filter(F.col("vec_id").isNotNull() & x.isNotNull()) \
        .filter(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0))


def _opening(vectors: DataFrame, queries: DataFrame, graph: Broadcast, k: int) -> tuple[float, int]:
    """The ratio and number of lists that let queries meet their true neighbours."""
    probes = queries.select("vec_id", "embedding", F.xxhash64("vec_id").alias("_pick")).orderBy("_pick") \
        .limit(PROBES).toArrow()
    if not probes.num_rows:
        return OPEN_RATIO, OPEN_MOST
    asking, points = np.asarray(probes["vec_id"]), _matrix(probes["embedding"])

    def nearest(batches):
        """The nearest vectors of a partition to each probe, with the lists they are in."""
        n, size = points.shape
        score, ids, space = np.full((0, n), np.inf), np.zeros((0, n), np.int64), np.zeros((0, n, size))
        for batch in batches:
            own, rows = np.asarray(batch.column("vec_id")), _matrix(batch.column("embedding"))
            far = (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ points.T
            far[own[:, None] == asking] = np.inf
            best = np.argsort(far, axis=0)[:k]
            score = np.concatenate([score, np.take_along_axis(far, best, axis=0)])
            ids, space = np.concatenate([ids, own[best]]), np.concatenate([space, rows[best]])
            best = np.argsort(score, axis=0)[:k]
            score, ids = np.take_along_axis(score, best, axis=0), np.take_along_axis(ids, best, axis=0)
            space = np.take_along_axis(space, best[:, :, None], axis=0)
        place, probe = np.nonzero(score < np.inf)
        if len(place):
            found, far = graph.value.search(space[place, probe], JOIN_MOST)
            lists = [row[near].tolist() for row, near in zip(found, far <= JOIN_RATIO * far[:, :1], strict=True)]
            yield pa.RecordBatch.from_pydict({"probe": probe, "vec_id": ids[place, probe],
                                              "score": score[place, probe], "lists": lists})

    order = Window.partitionBy("probe").orderBy("score", "vec_id")
    true = vectors.mapInArrow(nearest, "probe long, vec_id long, score double, lists array<long>") \
        .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k).select("probe", "lists").collect()
    if not true:
        return OPEN_RATIO, OPEN_MOST
    found, far = graph.value.search(points, len(graph.value.centroids))
    place = np.argsort(found, axis=1)
    probe = np.array([row["probe"] for row in true])
    needed = np.array([place[row["probe"], row["lists"]].min() for row in true])
    ratio = far[probe, needed] / np.maximum(far[probe, 0], np.finfo(float).tiny)
    return (max(OPEN_RATIO, float(np.quantile(ratio, ALLOWED, method="higher"))),
            max(OPEN_MOST, int(np.quantile(needed, ALLOWED, method="higher")) + 1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` to each query.

    Both have vec_id and embedding.  ``score`` is the Euclidean distance in double precision;
    ties go to the smaller vec_id.  A query never finds its own vec_id, and a repeated vec_id
    counts once, with its nearest vector.  Vectors that are null or all zero, or hold a null or
    a number that is not finite, take no part.  If there are fewer than ``k`` candidates, all
    are returned.  All vectors must have the same length.
    """
    spark = vectors.sparkSession
    vectors, queries = _usable(vectors), _usable(queries)
    sample = vectors.select("embedding", F.xxhash64("vec_id").alias("_pick")).orderBy("_pick").limit(SAMPLE) \
        .select("embedding").toArrow()
    total = vectors.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(
        _matrix(sample["embedding"]), min(MOST_LISTS, -(-total // LIST_SIZE)))))

    def lists_for(ratio: float, most: int, at_least: list[int] | None = None):
        """Deal vectors to lists; ``at_least`` has the lists' own vectors, of which a query
        must meet more than ``k``."""
        def run(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    part = batch.slice(start, 512)
                    found, far = graph.value.search(_matrix(part.column("embedding")), most)
                    chosen = far <= ratio * far[:, :1]
                    if at_least is not None:
                        own = np.array(at_least)[found]
                        chosen |= np.cumsum(own, axis=1) - own <= k
                    row, place = np.nonzero(chosen)
                    yield pa.RecordBatch.from_pydict({
                        "list": found[row, place], "own": place == 0,
                        "vec_id": part.column("vec_id").take(pa.array(row)),
                        "embedding": part.column("embedding").take(pa.array(row))})
        return run

    dealt = "list long, own boolean, vec_id long, embedding array<double>"
    postings = cut_lineage(vectors.mapInArrow(lists_for(JOIN_RATIO, JOIN_MOST), dealt))
    lists = len(graph.value.centroids)
    own, blocks = [0] * lists, [1] * lists
    for row in postings.groupBy("list").agg(F.count("*").alias("n"), F.count_if("own").alias("own")).collect():
        own[row["list"]], blocks[row["list"]] = row["own"], -(-row["n"] // BLOCK_SIZE)

    number = F.element_at(F.array(*[F.lit(n) for n in blocks]), (F.col("list") + 1).cast("int"))
    postings = postings.withColumn("block", F.pmod(F.xxhash64("vec_id"), number)).drop("own")
    ratio, most = _opening(vectors, queries, graph, k)
    asked = queries.mapInArrow(lists_for(ratio, max(most, k + 1), own), dealt) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), (number - 1).cast("long")))).drop("own")

    def closest(own: pa.Table, asking: pa.Table) -> pa.Table:
        query, found, score = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if own.num_rows and asking.num_rows:
            ids, space = np.asarray(own["vec_id"]), _matrix(own["embedding"])
            for q, vector in zip(np.asarray(asking["vec_id"]), _matrix(asking["embedding"]), strict=True):
                far = np.sqrt(((space - vector) ** 2).sum(axis=1))
                far[ids == q] = np.inf
                limit = np.partition(far, k - 1)[k - 1] if len(far) > k else np.inf
                near = np.flatnonzero((far <= limit) & (far < np.inf))
                near = near[np.lexsort((ids[near], far[near]))]
                near = near[np.sort(np.unique(ids[near], return_index=True)[1])][:k]
                query.append(np.full(len(near), q))
                found.append(ids[near])
                score.append(far[near])
        return pa.table({"query_id": np.concatenate(query), "vec_id": np.concatenate(found),
                         "score": np.concatenate(score)})

    near = postings.groupBy("list", "block").cogroup(asked.groupBy("list", "block")).applyInArrow(
        closest, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
