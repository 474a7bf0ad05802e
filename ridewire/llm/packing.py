"""Packing tokenised documents into training sequences by vector best fit.

A document is its token ids and an end id.  Longer documents than a sequence are cut; all
others stay whole.  Pieces are packed largest first.  A sequence has three capacities: tokens,
documents, and attention cost (the sum of squared piece lengths, as attention stays within a
document).  A piece goes to the open sequence that fits it under all three and whose weighted
residual vector is then shortest; if none fits, it opens a new one.

Pieces carry their token ids, so the packed rows are the training sequences themselves: the ids of
one sequence, laid out by offset.  The lengths of pieces are dealt evenly into shards of limited size,
each task packs one shard, and the places found are joined to the pieces.  A shard leaves only its last few sequences short, so more shards cost next to nothing.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridewire.llm.words import split_words, strings, text_slices
from ridewire.session import cut_lineage

#: Pieces, and tokens in them, that one task packs.
SHARD_PIECES, SHARD_TOKENS = 20_000, 20_000_000
#: Weights of the residual tokens, documents and attention cost, each as a share of its capacity.
WEIGHTS = (1.0, 0.01, 0.01)
#: Text bytes whose tokens are made at once.
TEXT_BYTES = 1 << 20
#: Word types whose ids a worker remembers.
REMEMBERED = 300_000
#: Words handed to the tokenizer at once: its answer takes far more memory than the ids.
WORDS = 1000
#: Characters that a word can end in without changing the ids before them.
CLOSING = ".,;:!?%$&*#"


class WordTokenizer:
    """Token ids of whole texts, found once for each word type.

    For tokenizers that never join ids across white space or between a letter or digit and
    the punctuation after it, as word-level BPE tokenizers do: the ids of a text are then
    those of its parts in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        # Normalising and splitting cost more than the merges.  A word of lower-case ASCII
        # letters needs neither, unless the tokenizer treats letters in a way of its own.
        self._merge = self._tokenizer.model.tokenize
        self._direct = all(self._tokenizer.encode(word, add_special_tokens=False).ids == [x.id for x in self._merge(word)]
                           for word in ("a", "sample", "ofwords"))

    def _ids(self, parts: pa.Array) -> list[bytes]:
        names = strings(parts).tolist()
        new = [name for name in names if name not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, names
        if self._direct:
            plain = [name for name in new if name.isascii() and name.isalpha() and name.islower()]
            self._known.update((name, array("I", [x.id for x in self._merge(name)]).tobytes()) for name in plain)
            new = [name for name in new if name not in self._known]
        for first in range(0, len(new), WORDS):
            some = new[first:first + WORDS]
            coded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self._known.update((name, array("I", x.ids).tobytes()) for name, x in zip(some, coded, strict=True))
        return [self._known[name] for name in names]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): the ids of text i, then ``end_id``, at ``offsets[i]:offsets[i + 1]``."""
        # Names of special tokens are the one place where these tokenizers heed capitals.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = split_words(texts, lower=not special)
        stems = pc.ascii_rtrim(words.types, characters=CLOSING)
        plain = pc.match_substring_regex(stems, "[A-Za-z0-9]$")
        stems = pc.if_else(plain, stems, words.types)
        closings = pa.array([w[len(s):] if len(w) > len(s) else "" for w, s in
                             zip(strings(words.types), strings(stems), strict=True)], pa.string())
        ids, starts, lengths = [], [], []
        for part in (stems.dictionary_encode(), closings.dictionary_encode()):
            found = self._ids(part.dictionary)
            size = np.array([len(x) // 4 for x in found], np.int64)
            at = np.cumsum(size) - size + sum(len(x) for x in ids)
            ids.append(np.frombuffer(b"".join(found), np.uint32))
            code = np.asarray(part.indices)
            starts.append(at[code] if len(found) else code)
            lengths.append(size[code] if len(found) else code)
        # Each word is two runs of ids, its stem and its closing; each text ends in one more.
        runs = 2 * len(words.codes)
        start, length = np.empty(runs, np.int64), np.empty(runs, np.int64)
        for k in (0, 1):
            start[k::2], length[k::2] = starts[k][words.codes], lengths[k][words.codes]
        ends = 2 * words.offsets[1:]
        table = np.concatenate([*ids, np.array([end_id], np.uint32)])
        start, length = np.insert(start, ends, len(table) - 1), np.insert(length, ends, 1)
        total = np.cumsum(length)
        out = table[np.repeat(start - total + length, length) + np.arange(total[-1] if len(total) else 0)]
        offsets = np.concatenate([[0], total])[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
        return offsets, out


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096,
                     end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids) for every piece of every row of ``docs``.

    ``ids`` are the piece's tokens and ``ids_crc32`` is their digest.  A null or empty text is the
    end id alone.  ``tokenizer_path`` must be readable on every executor.
    """
    def run(batches):
        for batch in batches:
            for first, last in text_slices(batch.column("text"), TEXT_BYTES):
                offsets, ids = _tokenizer(tokenizer_path).encode(
                    pc.fill_null(batch.column("text").slice(first, last - first), ""), end_id)
                size = np.diff(offsets)
                pieces = -(-size // length)
                row = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                long = np.minimum(size[row] - start, length)
                at = offsets[row] + start
                view = memoryview(ids.astype("<u4", copy=False)).cast("B")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, last - first).take(pa.array(row)),
                    "piece": piece.astype(np.int32), "start": start, "length": long,
                    "ids_crc32": [zlib.crc32(view[4 * a:4 * (a + n)])
                                  for a, n in zip(at.tolist(), long.tolist(), strict=True)],
                    # Pieces follow each other without gaps.
                    "ids": pa.ListArray.from_arrays(np.append(at, len(ids)).astype(np.int32), ids.view(np.int32))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; ``capacity``: tokens, documents, attention cost."""
    scale = np.sqrt(WEIGHTS) / np.array(capacity, float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((len(lengths) + 1, 3))
    opened = np.zeros(0, np.int64)
    made, since = 0, 0
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=capacity[0])
    for item in order:
        need = np.array([lengths[item], 1, lengths[item] ** 2], float)
        if since >= 256:  # now and then, forget sequences that nothing fits any more
            opened, since = opened[(room[opened, 0] >= smallest) & (room[opened, 1] >= 1)], 0
        left = room[opened] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            norm = ((left[fits] * scale) ** 2).sum(axis=1)
            bin_ = opened[fits[norm.argmin()]]
        else:
            bin_, made = made, made + 1
            room[bin_] = capacity
            if lengths[item] < capacity[0]:
                opened = np.append(opened, bin_)
        sequence[item], offset[item] = bin_, capacity[0] - room[bin_, 0]
        room[bin_] -= need
        since += 1
    return sequence, offset


def pack_sequences(pieces: DataFrame, length: int = 4096, max_documents: int | None = None,
                   max_attention: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    ``pieces`` needs a column ``length`` of 1 to ``length`` tokens; other columns are kept.
    ``max_documents`` and ``max_attention`` limit a sequence further; by default only its
    tokens do.  A single piece must fit: ``max_attention`` is at least the square of ``length``
    unless pieces are shorter.  Ids are unique, not consecutive.
    """
    capacity = (length, max_documents or length, max_attention or length ** 2)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Counted first, and packed from one fixed order.
    pieces = cut_lineage(pieces.select(*names).withColumn("_row", F.monotonically_increasing_id()))
    rows, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    shards = max(1, -(-rows // SHARD_PIECES), -(-tokens // SHARD_TOKENS))

    def run(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).sort_by("_row")  # a repeated task finds the same places
            sequence, offset = best_fit(np.asarray(table["length"]), capacity)
            shard = np.asarray(table["_shard"]).astype(np.int64)
            yield from pa.table({"_row": table["_row"], "sequence_id": (shard << 32) + sequence,
                                 "offset": offset}).to_batches()

    # Only lengths are needed to find the places, so the other columns stay out of the packing tasks.
    places = pieces.select("_row", "length").repartition(shards).withColumn("_shard", F.spark_partition_id()) \
        .mapInArrow(run, "_row long, sequence_id long, offset long")
    return pieces.join(places.hint("shuffle_hash"), "_row").drop("_row")
