"""Remove long byte strings that an earlier document already has.

Identical passages, and those of crowded anchors, are settled by 64-bit hashes
(see ``repeats``). The rest are dealt to tasks by anchor; each task orders the
suffixes of its share with the difference-cover method: suffixes at two of
every three positions are ranked by triples, recursively by the names of the
triples, the rest follow from those ranks and are merged in. Strings that
repeat are then neighbours, found by comparing adjacent prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.repeats import heads, repeated_spans

#: Bytes that anchor a window; any value up to the window size gives the same result.
GRAM = 20
#: Bytes whose suffixes are ordered at a time. Ranks then fit in 21 bits, three to a key.
SHARE = 500_000


def ranked(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of rows of up to three numbers below 2**21."""
    packed = keys[0].astype(np.uint64)
    for k in keys[1:]:
        packed = (packed << np.uint64(21)) | k.astype(np.uint64)
    order = np.argsort(packed)
    ordered = packed[order]
    out = np.empty(len(packed), np.int64)
    out[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
    return out


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Positions of s (numbers from 1 to 2**21 - 1) in the order of their suffixes.

    Suffixes are told apart by their first ``depth`` numbers at least; equal
    ones then stand together in any order."""
    n = len(s)
    if max(n, s.max(initial=0)) >= 2**21:
        raise ValueError(f"{n} numbers up to {s.max(initial=0)} do not fit in keys of 21 bits")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    padded = np.concatenate((s, np.zeros(3, np.int64)))
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate((one, two))
    names = ranked(padded[sample], padded[sample + 1], padded[sample + 2])
    if depth > 3 and names.max() < len(sample):
        order = suffix_array(names, -(-depth // 3))
    else:
        order = np.argsort(names, kind="stable")
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(order) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    key = lambda at: (padded[at].astype(np.uint64) << np.uint64(21)) | rank[at + 1].astype(np.uint64)
    long_key = lambda at: (padded[at].astype(np.uint64) << np.uint64(42)) | (padded[at + 1].astype(np.uint64) << np.uint64(21)) | rank[at + 2].astype(np.uint64)
    rest = rest[np.argsort(key(rest), kind="stable")]
    # Sampled suffixes find their place among the rest by the first position whose follower is ranked.
    before = np.empty(len(sampled), np.int64)
    first = sampled % 3 == 1
    before[first] = np.searchsorted(key(rest), key(sampled[first]))
    before[~first] = np.searchsorted(long_key(rest), long_key(sampled[~first]))
    before = np.maximum.accumulate(before) if len(before) else before
    out = np.empty(n, np.int64)
    place = before + np.arange(len(sampled))
    out[place] = sampled
    free = np.ones(n, bool)
    free[place] = False
    out[free] = rest
    return out


def repeated_strings(text: np.ndarray, length: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of strings of ``size`` bytes, in ``text``, that also start in a
    passage of an earlier document; and the passage of each."""
    begin = np.cumsum(length) - length
    # A zero ends each passage, so no string runs into the next one.
    s = np.insert(text.astype(np.int64) + 2, begin[1:], 1)
    owner = np.repeat(np.arange(len(length)), length + (np.arange(len(length)) < len(length) - 1))
    order = suffix_array(s, size)
    end = (begin + length + np.arange(len(length)))[owner]
    order = order[order + size <= end[order]]
    if not len(order):
        return order, order
    windows = np.lib.stride_tricks.sliding_window_view(s.astype(np.uint16), size)
    new = np.ones(len(order), bool)
    for k in range(1, len(order), 100_000):
        new[k : k + 100_000] = (windows[order[k : k + 100_000]] != windows[order[k - 1 : k - 1 + 100_000][: len(order[k : k + 100_000])]]).any(axis=1)
    at = np.flatnonzero(new)
    first = np.repeat(np.minimum.reduceat(doc[owner[order]], at), np.diff(np.append(at, len(order))))
    found = np.sort(order[doc[owner[order]] > first])
    return found - owner[found], owner[found]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """Each document's UTF-8 bytes without those that stand in a string of
    ``size`` bytes which also starts in a document with a smaller id.

    Returns id, kept (binary), n_bytes, n_removed and n_spans (maximal removed
    runs). Strings are judged on the input, not on what is left, and never
    cross documents. Null texts count as empty. See ``repeats`` for repeated
    and missing ids.
    """

    def read(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return data, offsets

    def compare(tokens: np.ndarray, length: np.ndarray, doc: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bounds = np.append(0, np.cumsum(length))
        groups = np.append(heads(anchor), len(anchor))
        # Equal strings share an anchor, so whole anchors are ordered a share at a time.
        share = np.unique(np.append(groups[np.searchsorted(bounds[groups], np.arange(0, bounds[-1], SHARE))], len(anchor)))
        found = []
        for a, b in zip(share[:-1], share[1:], strict=True):
            start, which = repeated_strings(tokens[bounds[a] : bounds[b]], length[a:b], doc[a:b], size)
            found.append((which + a, start + bounds[a] - bounds[which + a]))
        which, start = (np.concatenate(x) for x in zip(*found, strict=True))
        return which, start, start + size

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kept, counts = [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True):
                text, cuts = text.as_py() or b"", np.frombuffer(spans.as_py(), np.uint32).reshape(-1, 2).tolist()
                edges = [0, *(x for cut in cuts for x in cut), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                counts.append((len(text), len(text) - len(kept[-1]), len(cuts)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in zip(*counts, strict=True))],
                                             ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return repeated_spans(given, size, min(GRAM, size), read, compare).mapInArrow(
        finish, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col)


def removed_strings(docs: DataFrame) -> DataFrame:
    """A digest of every document after the removal of repeated 50-byte strings."""
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
