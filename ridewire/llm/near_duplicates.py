"""Groups of near-duplicate documents: one-permutation MinHash, banding and star edges.

Each document is a set of word shingles.  One hash per shingle fills a signature: its top
bits name a bin and the bin keeps its smallest hash.  Empty bins borrow from bins drawn by a
hash of the bin's number (optimal densification).  Rows of the signature form bands; two
documents that agree on a band meet in that band's bucket.

A bucket never lists its pairs.  Every member gets one edge to a hub, so a bucket of n documents costs
n - 1 edges, and every edge is confirmed on the full shingle sets.  Members that are still in different
groups are compared by their differences from the hub (see ``hubs``), which finds every pair of the
bucket that is similar.  Documents with equal sets are one node from the start.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.columns import put_back, set_aside
from ridewire.llm.hubs import hub_pairs, similar_groups
from ridewire.llm.words import mix, split_words, text_slices
from ridewire.operators.graph import connected_components
from ridewire.session import cut_lineage, store_result

BIN_BITS = 8
#: (bands, rows): two sets with similarity 0.8 share one of 32 bands of 5 rows but for 3 in a
#: million.
BANDS = (32, 5)
PROBES = 4096
#: Sets whose signatures are made at once.
SETS = 256


@cache
def _probes() -> np.ndarray:
    """For each attempt and bin, the bin to borrow from."""
    n = 1 << BIN_BITS
    return (mix(np.arange(1, PROBES * n + 1, dtype=np.uint64)) >> np.uint64(64 - BIN_BITS)) \
        .astype(np.int64).reshape(PROBES, n)


def shingle_sets(texts: pa.Array, words: int):
    """The sorted different shingle hashes of each text.

    A text with fewer words than a shingle has its whole sequence as one shingle; a null
    text or one without words has the empty set.
    """
    split = split_words(texts)
    hashes = mix(split.type_hashes())[split.codes]
    n = len(hashes)
    rolled = np.zeros(max(n - words + 1, 0), np.uint64)
    for j in range(words):
        rolled = mix(rolled + np.uint64(j + 1)) + hashes[j:j + len(rolled)]
    rolled = mix(rolled)
    for start, end in zip(split.offsets[:-1], split.offsets[1:], strict=True):
        if end - start >= words:
            yield np.unique(rolled[start:end - words + 1])
        elif end > start:
            short = np.zeros(1, np.uint64)
            for j, h in enumerate(hashes[start:end]):
                short = mix(short + np.uint64(j + 1)) + h
            yield mix(short + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def band_keys(sets: list[np.ndarray], shape: tuple[int, int] = BANDS) -> np.ndarray:
    """The keys of the buckets of each non-empty shingle set, one for each band."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    bins = (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(row << BIN_BITS | bins, prepend=-1))  # sorted, so a bin's first is its smallest
    signature = np.zeros((len(sets), 1 << BIN_BITS), np.uint64)
    filled = np.zeros(signature.shape, bool)
    signature[row[first], bins[first]], filled[row[first], bins[first]] = shingles[first], True
    owner, empty = np.nonzero(~filled[:, :shape[0] * shape[1]])  # no band reads the others
    donors = filled.argmax(axis=1)[owner]
    start, step = 0, 8
    left = np.arange(len(empty))
    while len(left) and start < PROBES:
        tried = _probes()[start:start + step, empty[left]]
        hit = filled[owner[left], tried]
        found = hit.any(axis=0)
        donors[left[found]] = tried[hit.argmax(axis=0)[found], np.flatnonzero(found)]
        left, start, step = left[~found], start + step, step * 4
    signature[owner, empty] = signature[owner, donors]
    rows = signature[:, :shape[0] * shape[1]].reshape(-1, *shape)
    key = np.arange(shape[0], dtype=np.uint64)
    for j in range(shape[1]):
        key = mix(key + np.uint64(1)) + rows[:, :, j]
    return mix(key).view(np.int64)


def set_digest(shingles: np.ndarray) -> str | None:
    """A digest that only equal sets share; none for an empty set."""
    if not len(shingles):
        return None
    low = np.bitwise_xor.reduce(mix(shingles + np.uint64(7)))
    return f"{len(shingles):x}-{int(shingles.sum(dtype=np.uint64)):016x}{int(low):016x}"


def _signatures(words: int, shape: tuple[int, int]):
    def run(batches):
        for batch in batches:
            for start, end in text_slices(batch.column("text")):
                count, digest, keys, some = [], [], [], []
                for shingles in shingle_sets(batch.column("text").slice(start, end - start), words):
                    count.append(len(shingles))
                    digest.append(set_digest(shingles))
                    if len(shingles):
                        some.append(shingles)
                    if len(some) == SETS:
                        keys, some = [*keys, *band_keys(some, shape)], []
                keys = iter([*keys, *(band_keys(some, shape) if some else [])])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "n_shingles": pa.array(count, pa.int64()),
                    "digest": pa.array(digest, pa.string()),
                    "bands": pa.array([next(keys) if n else None for n in count], pa.list_(pa.int64()))})
    return run


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            for start, end in text_slices(batch.column("text")):
                sets = list(shingle_sets(batch.column("text").slice(start, end - start), words))
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array([set_digest(s) for s in sets], pa.string()),
                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return run


def _one_group_per_id(found: DataFrame) -> DataFrame:
    """``found`` (doc_id, component_id, ...) with the groups joined that rows of one id lie in."""
    tied = cut_lineage(found.groupBy("doc_id").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("_hi"))
                       .filter("lo != _hi").select("doc_id", "lo"))
    if tied.isEmpty():
        return found
    edges = found.join(tied, "doc_id").filter("component_id != lo").select(F.col("component_id").alias("hi"), "lo")
    groups = found.filter("component_id is not null").select("component_id").distinct()
    labels = connected_components(groups, edges, "component_id")
    return found.join(labels, "component_id", "left").withColumn("component_id", F.col("component")).drop("component")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          bands: tuple[int, int] = BANDS) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths; A-Z is folded.  ``component_id`` is the smallest
    doc_id reachable over links.  Texts without words link with nothing.  Rows that share a
    doc_id are one document; a row with a null doc_id is not linked and has a null group.
    Other columns of ``docs`` are ignored.  ``bands`` sets the number of bands and their rows,
    at most 256 in all; fewer bands cost less and miss more links near the limit.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = cut_lineage(texts.mapInArrow(
        _signatures(words, bands), "doc_id long, n_shingles long, digest string, bands array<long>")
        .withColumn("node", F.monotonically_increasing_id()))
    known = signatures.filter("doc_id is not null and digest is not null")
    # Equal sets are one node, that of their first row, whose bands stand for all.
    sets = cut_lineage(known.groupBy("digest").agg(F.min("doc_id").alias("label"), F.min("node").alias("node")))

    # Texts that meet are neighbours in the order of buckets, so the bands are dealt out only once.
    order = Window.partitionBy("token").orderBy("node")
    buckets = cut_lineage(known.join(sets.select("node").hint("shuffle_hash"), "node", "left_semi")
                          .select("node", F.explode("bands").alias("token"))
                          .withColumn("_met", F.coalesce(F.lag("node").over(order), F.lead("node").over(order)))
                          .filter("_met is not null").drop("_met"))
    weights = buckets.groupBy("node").agg(F.count("*").alias("weight"))
    pairs = hub_pairs(buckets.join(weights, "node"))
    met = cut_lineage(sets.select("node", "digest", "label").join(weights, "node", "left_semi"))
    # Hashing spares the sort of all texts that a merge join would need.
    wanted = met.select(F.col("label").alias("doc_id")).hint("shuffle_hash")
    full = cut_lineage(texts.join(wanted, "doc_id", "left_semi")
                       .mapInArrow(_full_sets(words), "digest string, shingles array<long>")
                       .dropDuplicates(["digest"]).join(met.select("node", "digest"), "digest").drop("digest"))
    groups = similar_groups(pairs, full, percent)

    labels = sets.select("digest", "label", "node").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = labels.groupBy("component").agg(F.min("label").alias("component_id"))
    labels = labels.join(least, "component").select("digest", "component_id")
    return _one_group_per_id(cut_lineage(signatures.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
                                         .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                                             "component_id", "doc_id")).alias("component_id")))) \
        .select("doc_id", "n_shingles", "component_id")


def keep_first_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Rows that repeat an id are one document, of which one row stays: the one whose text has
    the smallest hash.  Rows without an id all stay.  Columns are unchanged.
    """
    groups = store_result(docs.sparkSession, lambda: near_duplicate_groups(docs, words, percent))
    gone = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    kept = set_aside(docs).join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
    if not groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
        first = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))) \
            .orderBy(F.xxhash64("text"))
        kept = kept.withColumn("_row", F.row_number().over(first)).filter("_row = 1 or doc_id is null")
    return put_back(kept, docs.columns)
