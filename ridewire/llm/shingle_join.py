"""Exact Jaccard join of word-shingle sets under several global token orders.

Two sets of similarity t share a token near the start of both under *any* order of all
tokens.  The join uses several orders and keeps only what passes all of them:

1. By hash.  The first tokens of a set under this order (its head) hold a known number of the
   tokens that it shares with any similar set, so only heads are counted and compared.
2. Rare tokens first, within the heads.  Texts meet if they share one of their rarest head
   tokens; a passage that many texts quote comes last and brings no texts together.
3. By two further hashes.  A pair whose first tokens are disjoint under either is dropped before
   the full sets are compared.

Texts that meet at a token are compared with one of them only, and then by how they differ from it
(see ``hubs``), so no similar pair is missed and a family of n copies costs about n comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.hubs import hub_pairs, similar_groups
from ridewire.llm.near_duplicates import set_digest, shingle_sets
from ridewire.llm.words import mix, text_slices
from ridewire.session import cut_lineage

#: Seeds of the further orders under which a pair must share one of its first tokens.
ORDERS = (0x51ED270B, 0x2545F491)


def _least(percent: int, size: int) -> int:
    """The fewest tokens that a set of ``size`` shares with a similar one, and its least size."""
    return -(-percent * size // 100)


def _in_heads(percent: int, size: int) -> int:
    """How many shared tokens the head of a set of ``size`` is made to hold."""
    return max(1, (100 - percent) * size // 100)


def _heads(words: int, percent: int):
    """Per text: the digest of its set, the set's size, its head, and how many of the head's rarest
    tokens must hold one that it shares with a similar set."""
    def run(batches):
        for batch in batches:
            for start, end in text_slices(batch.column("text")):
                sizes, digests, heads, firsts = [], [], [], []
                for shingles in shingle_sets(batch.column("text").slice(start, end - start), words):
                    n = len(shingles)
                    head = shingles[:n - _least(percent, n) + _in_heads(percent, n)]
                    sizes.append(n)
                    digests.append(set_digest(shingles))
                    heads.append(head.view(np.int64))
                    firsts.append(len(head) - _in_heads(percent, _least(percent, n)) + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "size": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.string()),
                    "head": pa.array(heads, pa.list_(pa.int64())), "first": pa.array(firsts, pa.int64())})
    return run


def _full_sets(words: int, percent: int):
    """Per text: the digest of its set, the set, and its first tokens under the further orders."""
    def run(batches):
        for batch in batches:
            for start, end in text_slices(batch.column("text")):
                digests, sets, firsts = [], [], [[] for _ in ORDERS]
                for shingles in shingle_sets(batch.column("text").slice(start, end - start), words):
                    n = len(shingles)
                    digests.append(set_digest(shingles))
                    sets.append(shingles.view(np.int64))
                    for seed, first in zip(ORDERS, firsts, strict=True):
                        order = np.argsort(mix(shingles ^ np.uint64(seed)))
                        first.append(shingles[order[:n - _least(percent, n) + 1]].view(np.int64))
                yield pa.RecordBatch.from_pydict(
                    {"digest": pa.array(digests, pa.string()), "shingles": pa.array(sets, pa.list_(pa.int64()))}
                    | {f"first{i}": pa.array(first, pa.list_(pa.int64())) for i, first in enumerate(firsts)})
    return run


def _meetings(sets: DataFrame) -> DataFrame:
    """(token, node, weight): the texts that share one of their rarest head tokens.

    ``weight`` is the number of such tokens of a text against the size of its set.
    """
    tokens = sets.select("node", "size", F.size("head").alias("_head"), "first", F.explode("head").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("_count")).filter("_count > 1")
    shared = cut_lineage(tokens.join(counts, "token"))
    # Tokens of one text alone come first, so the shared ones take the places behind them.
    own, rare_first = Window.partitionBy("node"), Window.partitionBy("node").orderBy("_count", "token")
    placed = shared.withColumn("_place", F.row_number().over(rare_first)
                               + F.col("_head") - F.count("*").over(own)).filter("_place <= first")
    return placed.select("token", "node", (F.count("*").over(own) / F.col("size")).alias("weight"))


def similar_text_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` hundredths; A-Z is folded.  A text with fewer words has its whole sequence
    as one shingle.  ``component_id`` is the smallest doc_id reachable over links, its own
    included.  A null text, or one without words, has an empty set and links with nothing: it is
    its own component.  Rows are judged by their text, also where they repeat an id or have none;
    a component without any id is null.  Other columns are ignored; an empty table gives none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = cut_lineage(texts.mapInArrow(
        _heads(words, percent), "doc_id long, size long, digest string, head array<long>, first long"))
    sets = cut_lineage(found.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("label"), F.any_value("size").alias("size"), F.any_value("head").alias("head"),
        F.any_value("first").alias("first")).withColumn("node", F.monotonically_increasing_id()))

    meetings = cut_lineage(_meetings(sets))
    pairs = hub_pairs(meetings)
    met = cut_lineage(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
                      .join(sets.select("node", "digest"), "node"))
    wanted = found.join(met, "digest", "left_semi").select(F.col("doc_id").alias("_id")).distinct()
    full = cut_lineage(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").mapInArrow(
        _full_sets(words, percent), "digest string, shingles array<long>, "
        + ", ".join(f"first{i} array<long>" for i in range(len(ORDERS))))
        .dropDuplicates(["digest"]).join(met, "digest").drop("digest"))
    near = F.lit(True)
    for i in range(len(ORDERS)):
        near = near & F.arrays_overlap(f"a_first{i}", f"b_first{i}")
    groups = similar_groups(pairs, full, percent, near)
    labels = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labels.groupBy("component").agg(F.min("label").alias("component_id"))
    labels = labels.select("digest", "component").join(least, "component").drop("component")
    return found.join(labels, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
