"""Words of many texts at once, as Arrow and NumPy arrays.

A word is a run of characters other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``).  Working on word types instead of tokens keeps Python out of
the inner loops: a block of texts has far fewer different words than words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; one longer text is handled alone.
BLOCK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The finishing steps of SplitMix64: close inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def strings(values: pa.Array) -> np.ndarray:
    """Arrow text as Python strings, several times faster than one scalar after another."""
    return values.to_numpy(zero_copy_only=False).astype(object)


@dataclass
class Words:
    """``codes[offsets[i]:offsets[i + 1]]`` are the words of text i, as places in ``types``."""

    offsets: np.ndarray
    codes: np.ndarray
    types: pa.Array

    def type_hashes(self) -> np.ndarray:
        """A 64-bit digest of each word type, the same on every machine."""
        return pd.util.hash_array(strings(self.types), categorize=False)

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts into words; ``lower`` folds A-Z first.  A null text has no words."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = np.asarray(lists.offsets).astype(np.int64)
    flat = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    real = np.asarray(pc.binary_length(flat)) > 0  # white space at an end leaves an empty piece
    if not real.all():
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return Words(offsets, np.asarray(coded.indices).astype(np.int64), coded.dictionary)


def text_slices(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of texts that hold about ``most`` bytes, or a single text."""
    if len(texts):
        size = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
        part = np.cumsum(size) // most
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        yield from zip(starts, [*starts[1:], len(texts)], strict=True)
