"""Passages that repeat across documents: equal runs of words, and paragraphs of similar wording.

Equal runs are found wherever they lie, also across lines or inside longer ones.  Of any
``min_words`` words in a row, the short run with the smallest hash is an anchor, so two equal
passages have an anchor in common.  Every window of ``min_words`` words with a shared anchor is
compared by its digest with the others of that anchor.  Windows that follow each other travel and are
stored as one row, and are joined to passages.  No pairs of documents are listed, so the work grows
with the words and not with the copies.

Edited copies are found by MinHash banding of paragraphs: long lines, and short lines in a row
joined up to the next long or blank one.  Paragraphs meet in the buckets of 20 bands of 5 rows, which two paragraphs with similarity
0.8 miss once in three thousand pairs, and are linked after an exact comparison of their shingle
sets.  The first occurrence of each passage stays and the others can be removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.near_duplicates import near_duplicate_groups
from ridewire.llm.words import mix, split_words, strings, text_slices
from ridewire.session import cut_lineage, store_result

BANDS = (20, 5)
#: Words of an anchor, at most.
ANCHOR = 10
#: An anchor with more places than this has its windows compared in several groups.
CROWDED = 10_000
#: Stretches of windows that are compared at once, about.
STRETCHES = 10_000
#: Text bytes whose windows are made at once.
TEXT_BYTES = 1 << 20
PLACE = "doc_id long, version long, line long, start long, end long, n_words long"


def run_digests(hashes: np.ndarray, n: int) -> np.ndarray:
    """A digest of the ``n`` words from each place on, put together from runs of doubled length."""
    def joined(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        return mix(a[:max(len(b) - length, 0)] + np.uint64(length)) + b[length:]

    out, done, size = None, 0, 1
    while True:
        if n & size:
            out, done = (hashes if out is None else joined(out, hashes, done)), done + size
        if done == n:
            return mix(out)
        hashes, size = joined(hashes, hashes, size), 2 * size


def _extreme(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of the ``n`` values from each place on."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def _anchors(min_words: int):
    """(doc_id, version, anchor, place) of all anchors."""
    length = min(ANCHOR, min_words)
    width = min_words - length + 1

    def run(batches):
        for batch in batches:
            for start, end in text_slices(batch.column("text")):
                part = batch.slice(start, end - start)
                words = split_words(part.column("text"))
                n = len(words.codes)
                if n < min_words:
                    continue
                digests = run_digests(mix(words.type_hashes())[words.codes], length)
                least = _extreme(digests, width, np.minimum)
                edge = np.zeros(width - 1, np.uint64)
                chosen = _extreme(np.concatenate([edge, least, edge]), width, np.maximum) == digests
                owner = words.owners()
                chosen &= owner[:n - length + 1] == owner[length - 1:]  # not from one text into the next
                at = np.flatnonzero(chosen)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(owner[at])),
                    "version": part.column("version").take(pa.array(owner[at])),
                    "anchor": digests[at].view(np.int64), "place": at - words.offsets[owner[at]]})
    return run


def _stretches(min_words: int):
    """The windows of ``min_words`` words whose anchor is shared, one row for those in a row with one anchor.

    Windows of a crowded anchor are rows of their own, with their digest in the place of the anchor.
    """
    length = min(ANCHOR, min_words)

    def run(batches):
        for batch in batches:
            for begin, stop in text_slices(batch.column("text"), TEXT_BYTES):
                part = batch.slice(begin, stop - begin)
                words = split_words(part.column("text"))
                hashes, owner = mix(words.type_hashes())[words.codes], words.owners()
                anchors, digests = run_digests(hashes, length), run_digests(hashes, min_words)
                key = _extreme(anchors, min_words - length + 1, np.minimum)

                def marked(name: str, part=part, words=words, anchors=anchors) -> np.ndarray:
                    places = part.column(name)
                    size = np.asarray(pc.list_value_length(places))
                    return anchors[np.asarray(places.flatten()) + np.repeat(words.offsets[:-1], size)]

                whole = owner[:len(digests)] == owner[min_words - 1:]  # not from one text into the next
                at = np.flatnonzero(whole & np.isin(key, marked("places")))
                key = np.where(np.isin(key[at], marked("crowded")), digests[at], key[at])
                owner = owner[at]
                texts = strings(part.column("text"))
                base = np.cumsum([0, *(len(text) + 1 for text in texts)])[owner]
                letters = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
                inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
                edges = np.flatnonzero(inside[1:] != inside[:-1])
                first, last = edges[::2][at], edges[1::2][at + min_words - 1]
                breaks = np.flatnonzero(letters == 10)
                line = np.searchsorted(breaks, first) - np.searchsorted(breaks, base) + 1
                fresh = np.diff(at, prepend=-2) != 1
                fresh[1:] |= (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
                fresh = np.flatnonzero(fresh)
                cuts = pa.array(np.append(fresh, len(at)), pa.int32())

                def lists(values: np.ndarray, kind: pa.DataType, cuts=cuts) -> pa.Array:
                    return pa.ListArray.from_arrays(cuts, pa.array(values, kind))

                yield pa.RecordBatch.from_pydict({
                    **{c: part.column(c).take(pa.array(owner[fresh])) for c in ("doc_id", "version", "last_doc_id")},
                    "anchor": key[fresh].view(np.int64), "place": at[fresh] - words.offsets[owner[fresh]],
                    "digests": lists(digests[at].view(np.int64), pa.int64()), "lines": lists(line, pa.int32()),
                    "starts": lists(first - base, pa.int32()), "ends": lists(last - base, pa.int32())})
    return run


def _first_places(table: pa.Table) -> pa.Table:
    """Runs of windows that several documents hold, each with the place where its words occur first.

    ``table`` has all stretches of some anchors, and so all windows equal to one of its windows.
    """
    table = table.sort_by([(c, "ascending") for c in ("doc_id", "version", "place")]).combine_chunks()
    lists = {c: table.column(c).combine_chunks() for c in ("digests", "lines", "starts", "ends")}
    size = np.asarray(pc.list_value_length(lists["digests"])).astype(np.int64)
    digests, lines, starts, ends = (np.asarray(x.flatten()) for x in lists.values())
    owner = np.repeat(np.arange(len(size)), size)
    doc_id, version, last, place = (np.asarray(table.column(c))[owner] for c in ("doc_id", "version", "last_doc_id", "place"))
    place = place + np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    _, first, group = np.unique(digests, return_index=True, return_inverse=True)
    latest = np.full(len(first), np.iinfo(np.int64).min)
    np.maximum.at(latest, group, last)
    kept = np.flatnonzero((latest != doc_id[first])[group])
    origin = first[group[kept]]
    # A run goes on while the next window follows both here and at the first place.
    fresh = np.diff(kept, prepend=-2) != 1
    for values, step in ((owner[kept], 0), (doc_id[origin], 0), (version[origin], 0), (place[origin], 1)):
        fresh[1:] |= values[1:] != values[:-1] + step
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(kept))[:len(begin)] - 1
    here, there = kept[begin], origin[begin]
    return pa.table({
        "version": version[here], "place": place[here], "n": end - begin + 1, "line": lines[here].astype(np.int64),
        "start": starts[here].astype(np.int64), "end": ends[kept[end]].astype(np.int64),
        "first_doc_id": doc_id[there], "first_version": version[there], "first_place": place[there]})


def _joined(runs: DataFrame, place: str, *keys: str) -> DataFrame:
    """``runs`` of ``n`` windows with ``_part``, the place where the unbroken row of windows around each starts."""
    order = Window.partitionBy(*keys).orderBy(place)
    before = F.max(F.col(place) + F.col("n")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumn("_fresh", F.when(before.isNull() | (F.col(place) > before), F.col(place))) \
        .withColumn("_part", F.last("_fresh", ignorenulls=True).over(order)).drop("_fresh")


def _shared_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, version, last_doc_id, places, crowded): where each text has anchors that other documents have too.

    Documents with equal texts are searched once, as the one with the smallest id.
    """
    holders = cut_lineage(texts.groupBy("version").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc_id")))
    anchors = cut_lineage(texts.mapInArrow(_anchors(min_words), "doc_id long, version long, anchor long, place long"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b"), F.count("*").alias("_n")) \
        .filter("_a != _b").select("anchor", (F.col("_n") > CROWDED).alias("_crowded"))
    return anchors.join(holders, ["doc_id", "version"]).join(shared, "anchor").groupBy("doc_id", "version", "last_doc_id").agg(
        F.collect_list("place").alias("places"),
        F.collect_list(F.when(F.col("_crowded"), F.col("place"))).alias("crowded"))


def _equal_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Places of all runs of at least ``min_words`` words that several documents hold."""
    places = store_result(texts.sparkSession, lambda: _shared_anchors(texts, min_words))
    n = places.agg(F.sum(F.size("places") + ANCHOR * F.size("crowded"))).first()[0] or 0
    stretches = texts.join(places, ["doc_id", "version"]).mapInArrow(
        _stretches(min_words), "doc_id long, version long, last_doc_id long, anchor long, place long, digests array<long>, "
                               "lines array<int>, starts array<int>, ends array<int>")
    # Equal windows have equal anchors, so they meet in one of these groups of about equal size.
    runs = cut_lineage(stretches.groupBy(F.pmod("anchor", F.lit(n // STRETCHES + 1)).alias("_group")).applyInArrow(
        _first_places, "version long, place long, n long, line long, start long, end long, first_doc_id long, "
                       "first_version long, first_place long"))
    # A passage is named by its first occurrence, so copies of any part of it have its name.
    origin = ["first_doc_id", "first_version", "first_place"]
    names = _joined(runs.groupBy(*origin).agg(F.max("n").alias("n")), "first_place", "first_doc_id", "first_version") \
        .select(*origin, F.xxhash64("first_doc_id", "first_version", "_part").alias("passage_id"))
    found = _joined(runs.join(names, origin), "place", "version", "passage_id")
    found = found.groupBy("version", "passage_id", "first_doc_id", "_part").agg(
        F.min("line").alias("line"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max(F.col("place") + F.col("n")) - 1 - F.col("_part") + min_words).alias("n_words")).drop("_part")
    return found.join(texts.select("doc_id", "version").distinct(), "version")


def _paragraphs(min_words: int):
    """Lines of at least ``min_words`` words, and shorter lines in a row that have as many together."""
    def pieces(text: str):
        """(line, start, end, words); each word is in one piece."""
        start = first = begin = end = total = 0
        for line, piece in enumerate(text.split("\n"), 1):
            n = len(piece.encode().split())  # bytes split at ASCII white space only
            if total and not 0 < n < min_words:
                yield first, begin, end, total
                total = 0
            if n >= min_words:
                yield line, start, start + len(piece), n
            elif n:
                if not total:
                    first, begin = line, start
                end, total = start + len(piece), total + n
            start += len(piece) + 1
        if total:
            yield first, begin, end, total

    def run(batches):
        for batch in batches:
            for start, end in text_slices(batch.column("text")):
                rows = []
                for doc_id, version, text in zip(*[batch.column(c).slice(start, end - start).to_pylist()
                                                   for c in ("doc_id", "version", "text")], strict=True):
                    rows += [(doc_id, version, line, first, last, n, text[first:last])
                             for line, first, last, n in pieces(text) if n >= min_words]
                if rows:
                    names = ("doc_id", "version", "line", "start", "end", "n_words", "text")
                    yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)))
    return run


def _similar_paragraphs(texts: DataFrame, min_words: int, words: int, percent: int) -> DataFrame:
    """Places of all paragraphs that have a near copy in another document."""
    pieces = texts.mapInArrow(_paragraphs(min_words), f"{PLACE}, text string").withColumn("node", F.xxhash64("text"))
    places = cut_lineage(pieces.drop("text"))
    # Copies of a paragraph share a node, so their group is the same on every row.
    groups = store_result(texts.sparkSession, lambda: near_duplicate_groups(
        pieces.select(F.col("node").alias("doc_id"), "text"), words, percent, BANDS)
        .groupBy(F.col("doc_id").alias("node")).agg(F.min("component_id").alias("passage_id")))
    found = cut_lineage(places.join(groups, "node").drop("node"))
    shared = found.groupBy("passage_id").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last")) \
        .filter("first_doc_id != _last").drop("_last")
    return found.join(shared, "passage_id")


def repeated_passages(docs: DataFrame, min_words: int = 30, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each occurrence of a passage that more than one document holds.

    ``docs`` has doc_id and text.  A passage is a run of at least ``min_words`` equal words, A-Z
    folded, whatever white space lies between them, or a paragraph of as many words whose set of
    ``words``-word shingles is ``percent`` hundredths like another's.  Returned: doc_id, line (from
    1) and start, where it begins, end (both in characters from 0, the end not included), n_words,
    passage_id (the same for all copies), first_doc_id (the smallest id that holds it) and
    ``removed``, false for the occurrences in that document.  Occurrences can overlap; one inside
    another that says the same of it is left out.  Null texts and rows without an id have none.
    """
    texts = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    columns = ["doc_id", "version", "line", "start", "end", "n_words", "passage_id", "first_doc_id"]
    found = _similar_paragraphs(texts, min_words, words, percent).select(*columns, F.lit(0).alias("_kind")) \
        .unionByName(_equal_runs(texts, min_words).select(*columns, F.lit(1).alias("_kind"))) \
        .withColumn("removed", F.col("doc_id") != F.col("first_doc_id"))
    before = Window.partitionBy("doc_id", "version").orderBy("start", F.desc("end"), F.desc("removed"), "_kind") \
        .rowsBetween(Window.unboundedPreceding, -1)
    around = F.when(F.col("removed"), F.max(F.when(F.col("removed"), F.col("end"))).over(before)) \
        .otherwise(F.max("end").over(before))
    return found.withColumn("_around", around).filter("_around is null or _around < end").select(
        "doc_id", "line", "start", "end", "n_words", "passage_id", "first_doc_id", "removed")
