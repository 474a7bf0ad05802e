"""Text scores from a bigram language model with deleted interpolation.

The chance of a word after another mixes three estimates: how often it followed that word,
how often it occurred at all, and a flat share of the vocabulary.  The mixture weights depend
on how often the context was seen, in buckets that double in size.  They are learned by
expectation-maximisation on every learned document, each predicted from the counts of all the
others: its own words and bigrams are taken out of the totals first.

Counts never meet on one machine.  Documents are dealt into blocks.  A block lists its
different words and bigrams with their counts, those lists are cut by hash and summed where
their parts meet, and each block gets back the totals of what it asked for, in its own order.
The totals are stored beside each document, so that scoring with the learned weights reads
them once more and moves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.words import mix, split_words
from ridewire.session import cut_lineage

#: Characters of text in one block, about.
BLOCK_CHARACTERS = 4_000_000
#: Tokens scored at once, about.
SCORED_TOKENS = 500_000
CONTEXT_BUCKETS = 40
#: The grid on which the estimates of predicted words are gathered: its cells, how many there are
#: for each factor e, and the power of e it starts from.
CELLS, STEPS, LOWEST = 160, 4, -12
#: Keys have 56 bits: the gaps in a sorted list of them take half the space of 64-bit keys.
KEY_BITS = 56
END = np.uint64(0x9E3779B97F4A7C >> 1 << 1)
PLACED = ("doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, train_types long, "
          "base_score double, words binary, pairs binary, cells array<long>, cell_tokens array<long>")
SCORED = ("doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed: first all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``pack`` compressed."""
    if not size:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


@dataclass
class _Block:
    """Words and ends of a block's texts in order, as places in the sorted keys."""

    keys: np.ndarray     # of different words and bigrams
    word: np.ndarray     # for each token, the place of its word
    pair: np.ndarray     # and of the bigram it ends
    owner: np.ndarray    # and the number of its text

    @classmethod
    def of(cls, texts: pa.Array) -> _Block:
        words = split_words(texts)
        shift, odd = np.uint64(64 - KEY_BITS), np.uint64(1)
        hashed = mix(words.type_hashes())[words.codes] >> shift
        # Words have even keys and bigrams odd ones.
        token = np.insert(hashed, words.offsets[1:], END) & ~odd
        owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets) + 1)
        before = np.concatenate([[END], token[:-1]]).astype(np.uint64)
        pair = (mix(mix(before) + token) >> shift) | odd
        keys, place = np.unique(np.concatenate([token, pair]), return_inverse=True)
        return cls(keys.astype(np.int64), place[:len(token)], place[len(token):], owner)

    def parts(self, count: int) -> np.ndarray:
        """The first place of each hash part, and the end."""
        limits = [(part << KEY_BITS) // count for part in range(1, count)]
        return np.concatenate([[0], np.searchsorted(self.keys, np.array(limits, np.int64)), [len(self.keys)]])


def _count_blocks(parts: int):
    def run(table: pa.Table) -> pa.Table:
        block = _Block.of(table["text"].combine_chunks())
        learned = np.asarray(table["learn"])[block.owner]
        counts = np.bincount(block.word[learned], minlength=len(block.keys)) \
            + np.bincount(block.pair[learned], minlength=len(block.keys))
        ends = block.parts(parts)
        cut = [slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({
            "part": pa.array(range(parts), pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * parts, pa.int32()),
            "size": pa.array(np.diff(ends), pa.int64()),
            "gaps": pa.array([pack(np.diff(block.keys[c], prepend=0)) for c in cut], pa.binary()),
            "counts": pa.array([pack(counts[c]) for c in cut], pa.binary())})
    return run


def _sum_part(table: pa.Table) -> pa.Table:
    """Totals of one hash part, sent back to each block in the order of its keys."""
    size = np.asarray(table["size"])
    keys = [np.cumsum(unpack(x.as_py(), n)) for x, n in zip(table["gaps"], size, strict=True)]
    counts = np.concatenate([unpack(x.as_py(), n) for x, n in zip(table["counts"], size, strict=True)])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, minlength=len(found)).astype(np.int64)
    word = total[found & 1 == 0]
    return pa.table({
        "part": table["part"], "block": table["block"], "size": table["size"],
        "totals": pa.array([pack(total[place[end - n:end]])
                            for end, n in zip(np.cumsum(size), size, strict=True)], pa.binary()),
        "tokens": np.full(len(size), word.sum(), np.int64),
        "types": np.full(len(size), np.count_nonzero(word), np.int64)})


def _before(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token, the count of the word before it.  A text starts after an end, and the
    last token of every text is one; ``ends`` are the places behind them."""
    context = np.roll(words, 1)
    context[np.concatenate([[0], ends[:-1]])] = words[ends - 1]
    return context


def _estimates(pairs: np.ndarray, context: np.ndarray, words: np.ndarray, tokens) -> tuple[np.ndarray, ...]:
    """For each token, its share after its context and in the corpus, and the context's bucket."""
    bucket = np.minimum(np.frexp(context.astype(np.float64))[1], CONTEXT_BUCKETS - 1)  # 0 for an unseen context
    return pairs / np.maximum(context, 1), words / np.maximum(tokens, 1), bucket


def _cell(share: np.ndarray, types: int) -> np.ndarray:
    """A share against the flat share, on a logarithmic grid; 0 stands for none."""
    with np.errstate(divide="ignore"):
        cell = np.clip((np.log(share * (types + 1)) - LOWEST) * STEPS + 1, 1, CELLS - 1)
    return np.where(share > 0, cell, 0).astype(np.int64)


def _own(owner: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """For each token, how often its text holds the same word or bigram."""
    _, same, count = np.unique(owner * width + place, return_inverse=True, return_counts=True)
    return count[same]


def _gather(block: _Block, learned: np.ndarray, words: np.ndarray, pairs: np.ndarray, ends: np.ndarray,
            tokens: int, types: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of learned texts by context bucket and by both shares, without what the text itself adds."""
    width = len(block.keys)
    own = _own(block.owner, block.word, width)
    after, alone, bucket = _estimates(pairs - _own(block.owner, block.pair, width),
                                      _before(words, ends) - _before(own, ends), words - own,
                                      tokens - np.bincount(block.owner)[block.owner])
    after, alone, bucket = (x[learned[block.owner]] for x in (after, alone, bucket))
    return np.unique((bucket * CELLS + _cell(after, types)) * CELLS + _cell(alone, types), return_counts=True)


def _place(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """A block's texts with the totals of their words and bigrams.  The first row carries the
    block's grid of predicted tokens.  Every part answers every block, so the parts' tokens and
    types add up to the corpus's."""
    block = _Block.of(texts["text"].combine_chunks())
    answers = answers.sort_by("part")
    totals = np.concatenate([unpack(x.as_py(), n.as_py())
                             for x, n in zip(answers["totals"], answers["size"], strict=True)])
    tokens, types = sum(answers["tokens"].to_pylist()), sum(answers["types"].to_pylist())
    words, pairs, rows = totals[block.word], totals[block.pair], texts.num_rows
    length = np.bincount(block.owner, minlength=rows)
    ends = np.cumsum(length)
    cells, counts = _gather(block, np.asarray(texts["learn"]), words, pairs, ends, tokens, types)
    base = np.log10((words + 0.1) / (tokens + 0.1 * (types + 1)))
    cut = [slice(end - n, end) for end, n in zip(ends, length, strict=True)]
    return pa.table({
        "doc_id": texts["doc_id"], "learn": texts["learn"], "n_tokens": length,
        "n_known": np.bincount(block.owner, words > 0, rows).astype(np.int64),
        "train_tokens": np.full(rows, tokens, np.int64), "train_types": np.full(rows, types, np.int64),
        "base_score": np.bincount(block.owner, base, rows),
        "words": pa.array([pack(words[c]) for c in cut], pa.binary()),
        "pairs": pa.array([pack(pairs[c]) for c in cut], pa.binary()),
        "cells": pa.array([cells] + [None] * (rows - 1), pa.list_(pa.int64())),
        "cell_tokens": pa.array([counts] + [None] * (rows - 1), pa.list_(pa.int64()))})


def learn_weights(cells: np.ndarray, tokens: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of (context, corpus, flat) for each context bucket by expectation-maximisation.

    A bucket's counts are joined by a few of its lower neighbour's weights, so a bucket that
    no learned text reaches still has some.
    """
    weights = np.zeros((CONTEXT_BUCKETS, 3))
    prior = np.array([0.2, 0.7, 0.1])
    bucket, rest = np.divmod(cells, CELLS * CELLS)

    def share(cell: np.ndarray) -> np.ndarray:
        return np.where(cell > 0, np.exp((cell - 0.5) / STEPS + LOWEST), 0.0)

    estimates = np.column_stack([share(rest // CELLS), share(rest % CELLS), np.ones(len(cells))])
    for b in range(CONTEXT_BUCKETS):
        own, n = estimates[bucket == b], tokens[bucket == b]
        weight = np.array([0.0, 0.9, 0.1]) if b == 0 else prior
        for _ in range(rounds if len(n) else 0):
            part = own * weight
            new = (part / part.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + 10 * prior * (b > 0) \
                + np.array([0.0, 9.0, 1.0]) * (b == 0)
            weight, old = new / new.sum(), weight
            if np.abs(weight - old).max() < 1e-9:
                break
        weights[b] = weight
        prior = weight if b else prior
    return weights


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(np.asarray(batch["n_tokens"])) // SCORED_TOKENS
            starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield scored(batch.slice(start, end - start))

    def scored(texts: pa.RecordBatch) -> pa.RecordBatch:
        length = np.asarray(texts["n_tokens"])
        words, pairs = (np.concatenate([unpack(x.as_py(), n) for x, n in zip(texts[c], length, strict=True)])
                        for c in ("words", "pairs"))
        tokens, types = texts["train_tokens"][0].as_py(), texts["train_types"][0].as_py()
        after, alone, bucket = _estimates(pairs, _before(words, np.cumsum(length)), words, tokens)
        weight = weights[bucket]
        chance = weight[:, 0] * after + weight[:, 1] * alone + weight[:, 2] / (types + 1)
        score = np.bincount(np.repeat(np.arange(len(length)), length), np.log10(chance))
        kept = ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score"]
        return pa.RecordBatch.from_arrays([*[texts[c] for c in kept], pa.array(score)], [*kept, "score"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``docs`` has doc_id, text and ``learn``, which says whether the model may learn from the
    row; null means no.  Tokens are the words of the text, with A-Z folded, and one end; a
    null text is its end alone.  ``n_known`` counts tokens that occur in what was learned and
    ``train_tokens`` all that was learned.  ``base_score`` is the log10 probability under
    single-word counts with 0.1 added to each, ``score`` the one under the interpolated model.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("learn", F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = -(-size // BLOCK_CHARACTERS) or 1
    # Both groupings below deal the same rows by the same key, so Spark moves the texts once.
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    answers = (dealt.groupBy("block")
               .applyInArrow(_count_blocks(blocks), "part int, block int, size long, gaps binary, counts binary")
               .groupBy("part").applyInArrow(
                   _sum_part, "part int, block int, size long, totals binary, tokens long, types long"))
    placed = cut_lineage(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_place, PLACED))
    cells = (placed.select(F.explode(F.arrays_zip("cells", "cell_tokens")).alias("x"))
             .groupBy("x.cells").agg(F.sum("x.cell_tokens").alias("tokens")).toArrow())  # a grid of fixed size
    weights = learn_weights(np.asarray(cells["cells"]), np.asarray(cells["tokens"]))
    return placed.drop("cells", "cell_tokens").mapInArrow(_score(weights), SCORED)
