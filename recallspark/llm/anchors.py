"""Passages that may repeat, found by anchors.

A window of ``size`` tokens is anchored at its least gram (by hash), so equal
windows have equal anchors wherever they stand. Neighbouring windows that
share an anchor form one passage. All places where some window can repeat are
therefore places whose passages have the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from recallspark.llm.hashing import SpanHash


@dataclass
class Passages:
    """text: number of the text in the batch; start, end: tokens within the text."""

    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def passages(tokens: np.ndarray, first: np.ndarray, size: int, gram: int) -> Passages:
    """Passages of a batch; first: index of each text's first token, and the end."""
    hashed = SpanHash(tokens)
    if len(tokens) < size:
        none = np.zeros(0, np.int64)
        return Passages(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
    grams = hashed.grams(gram)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_min(order, size - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows must not cross the end of a text.
    whole = np.ones(len(at) + 1, bool)
    for k in first[1:-1]:
        whole[max(0, k - size + 1) : k] = False
    whole[-1] = False
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = at[1:] != at[:-1]
    new[1:] |= ~whole[:-1]
    heads = np.flatnonzero(new[:-1] & whole[:-1])
    breaks = np.flatnonzero(new | ~whole)
    last = breaks[np.searchsorted(breaks, heads, side="right")]
    ends = last + size - 1
    text = np.searchsorted(first, heads, side="right") - 1
    return Passages(grams[at[heads]], hashed.of(heads, ends), text, heads - first[text], ends - first[text])
