"""Fingerprints of documents by content-defined chunks.

A gear hash over the last 16 bytes decides where a chunk may end, so an edit moves only the
chunk ends near it.  Chunk sizes are normalised: up to the usual size an end needs seven zero
bits, beyond it five.  A fingerprint is the set of chunk digests with their lengths, and the
likeness of one document to another is the share of its chunk bytes that the other has too.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SMALLEST, USUAL, LARGEST = 24, 64, 255
WINDOW = 16
#: One random 32-bit number for each byte value.
GEAR = np.array([xxh3_64_intdigest(bytes([b])) & 0xFFFFFFFF for b in range(256)], np.uint32)
#: Documents that one task sorts and compares.
RANGE_ROWS = 10_000


def _ends(data: bytes) -> tuple[list[int], list[int]]:
    """Places after which a chunk may end: by the strict rule, and by the loose one."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    span = 1
    while span < WINDOW:  # each step doubles the bytes that a hash covers
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint32(span)
        rolled, span = longer, span * 2
    loose = np.flatnonzero((rolled >> np.uint32(11)) & np.uint32(31) == 0)
    strict = loose[(rolled[loose] >> np.uint32(9)) & np.uint32(3) == 0]
    return (strict + 1).tolist(), (loose + 1).tolist()


def chunks(data: bytes) -> dict[int, int]:
    """The different chunks of ``data``: 40-bit digest and length."""
    strict, loose = _ends(data) if len(data) > SMALLEST else ([], [])
    found, start, size = {}, 0, len(data)
    i = j = 0
    while start < size:
        end = min(start + LARGEST, size)
        i = bisect_left(strict, start + SMALLEST, i)
        if i < len(strict) and strict[i] < min(start + USUAL, size):
            end = strict[i]
        else:
            j = bisect_left(loose, start + USUAL, j)
            if j < len(loose) and loose[j] < end:
                end = loose[j]
        found[xxh3_64_intdigest(data[start:end]) >> 24] = end - start
        start = end
    return found


def as_text(found: dict[int, int]) -> str:
    """A fingerprint as text: ten hexadecimal digits of digest and two of length, in order."""
    return "".join([f"{digest:010x}{found[digest]:02x}" for digest in sorted(found)])


def likeness(own: dict[int, int], other: dict[int, int]) -> float:
    """Share of ``own``'s chunk bytes that ``other`` has too; two empty texts are alike."""
    if not own:
        return float(not other)
    return sum([own[digest] for digest in own.keys() & other.keys()]) / sum(own.values())


def fingerprint(docs: DataFrame, output: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in column ``output``; null counts as empty."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([as_text(chunks((x.as_py() or "").encode())) for x in texts], pa.string())
    return docs.withColumn(output, run("text"))


def _with_next(rows):
    """From rows in order, every document compared with the next and with its edited text."""
    def compare(before, text, found, after, next_found):
        half = len(text) // 2
        edited = (text[:len(text) - half] + after[:half]).encode()
        other = chunks(edited)
        return (before, len(text), hashlib.sha256(edited).hexdigest(), as_text(found),
                as_text(other), likeness(found, other), likeness(found, next_found))

    held = None
    for part, tail, doc_id, text in rows:
        found = chunks(text.encode())
        if held and held[0] == part:
            yield compare(*held[1:], text, found)
        elif held:
            yield compare(*held[1:], *held[2:])
        held = None if tail else (part, doc_id, text, found)
    if held:
        yield compare(*held[1:], *held[2:])


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double")


def _compare_ranges(batches):
    def rows():
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield from zip(*[column.to_pylist() for column in part.columns], strict=True)

    names = [field.split()[0] for field in COMPARED.split(", ")]
    results = _with_next(rows())
    while block := list(islice(results, 500)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) if any(x is not None for x in column) else pa.nulls(len(column), pa.int64())
             for column in zip(*block, strict=True)], names)


def _range_of(limits: list[int]) -> Column:
    """How many of the sorted ``limits`` are below doc_id, by a search in two steps."""
    step = math.isqrt(len(limits)) + 1
    blocks = [limits[i:i + step] for i in range(0, len(limits), step)]
    if not blocks:
        return F.lit(0)

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda x: x < F.col("doc_id")))

    last = F.array(*[F.lit(block[-1]).cast("long") for block in blocks])
    inner = F.array(*[F.array(*[F.lit(x).cast("long") for x in block]) for block in [*blocks, limits[:1]]])
    full = below(last)
    return F.when(F.col("doc_id").isNull(), 0).when(full == len(blocks), len(limits)).otherwise(
        full * step + below(F.element_at(inner, full + 1)))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document (doc_id, text), and its likeness to the next document
    in the order of doc_id and to an edited text, whose second half is the next one's start.

    The first document follows the last.  Null texts count as empty.  Rows without an id
    come before all others, and rows that share an id are in the order of their texts.

    Documents are dealt into ranges of ids, and the first of each range also goes to the end
    of the range before it.  So each text moves once, and only the range limits, one for
    ``RANGE_ROWS`` documents, reach the driver.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, docs.count() // RANGE_ROWS)
    limits = [] if parts == 1 else docs.agg(F.percentile_approx(
        "doc_id", [i / parts for i in range(1, parts)], 20 * parts)).first()[0]
    part = _range_of(sorted(set(limits or [])))
    firsts = sorted(tuple(row) for row in docs.groupBy(part.alias("part")).agg(
        F.min("doc_id").alias("first")).filter("first is not null").collect())
    parts = len(set(limits or [])) + 1
    first, before = [None] * parts, [None] * parts
    for (own, doc_id), (previous, _) in zip(firsts, firsts[-1:] + firsts[:-1], strict=True):
        first[own], before[own] = doc_id, previous

    def place(at: Column, tail: bool) -> Column:
        return F.struct(at.cast("int").alias("part"), F.lit(tail).alias("tail"))

    def by_part(values: list, kind: str) -> Column:
        return F.element_at(F.array(*[F.lit(x).cast(kind) for x in values]), here + 1)

    here = F.col("_part")
    starts = by_part(first, "long") == F.col("doc_id")
    dealt = docs.withColumn("_part", part).select("doc_id", "text", F.explode(F.when(
        starts, F.array(place(here, False), place(by_part(before, "int"), True)))
        .otherwise(F.array(place(here, False)))).alias("_at"))
    return (dealt.select("_at.part", "_at.tail", "doc_id", "text").repartitionById(parts, F.col("part"))
            .sortWithinPartitions("part", "tail", "doc_id", "text").mapInArrow(_compare_ranges, COMPARED))
