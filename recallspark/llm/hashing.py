"""Vectorised hashing of words, shingles and passages.

Everything works on the UTF-8 bytes of a batch of texts laid end to end, so
numpy touches each byte a fixed number of times and no Python object is made
per word. Memory is about 60 bytes per byte of the batch, or of the longest
text if that is larger than a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in batches of about this many bytes.
BATCH_BYTES = 2_000_000
#: An odd multiplier and its inverse modulo 2**64, which make hashes position-free.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finalizer of the splitmix family)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values in constant time each.

    Equal spans have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def grams(self, n: int) -> np.ndarray:
        """Hash of every run of n values."""
        if len(self.sums) <= n:
            return np.zeros(0, np.uint64)
        return mix((self.sums[n:] - self.sums[:-n]) * self.back[: len(self.sums) - n])


@dataclass
class Words:
    """Words of a batch of texts: where each begins and ends in ``data``, and
    ``first``, the number of the first word of each text (and of the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash of each word's bytes; fold_case reads A-Z as a-z."""
        table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if fold_case:
            table[65:91] = table[97:123]
        return SpanHash(table[self.data]).of(self.starts, self.ends)


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> Words:
    """Words are runs of bytes other than space and the controls 9 to 13, or of
    the bytes that ``inside`` marks."""
    if inside is None:
        inside = np.ones(256, bool)
        inside[[9, 10, 11, 12, 13, 32]] = False
    word = np.concatenate(([False], inside[data], [False]))
    # A text boundary ends a word although no byte stands there.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offset of each text and of the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each has about BATCH_BYTES of text, whole texts always."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8(batch.column(column))
        cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + BATCH_BYTES, BATCH_BYTES)))
        cuts = np.unique(np.concatenate(([0], cuts[cuts < batch.num_rows], [batch.num_rows])))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a), data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
