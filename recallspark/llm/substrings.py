"""Remove long word sequences that an earlier document already has.

Identical passages, and those of crowded anchors, are settled by 64-bit hashes
(see ``repeats``). Of the rest, reference passages become suffix automata, built
shard by shard as documents come in order of id; each later passage is streamed
through the automaton of those before it for its matching statistics (the longest match ending at
each word), and stretches of ``size`` or more matched words are removed.

A shard is the set of passages that share an anchor, so a document meets only
shards that can match it, and a shard's size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.hashing import find_words
from recallspark.llm.repeats import heads, repeated_spans

#: Words that anchor a window; any value up to the window size gives the same result.
GRAM = 12


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _split(self, state: int, token: int, target: int) -> int:
        """A state for the strings of ``target`` no longer than those of ``state`` and a token."""
        copy = len(self.next)
        self.next.append(self.next[target].copy())
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        step, link, length = self.next, self.link, self.length
        last = 0
        for token in sequence:
            target = step[last].get(token)
            if target is not None:
                last = target if length[target] == length[last] + 1 else self._split(last, token, target)
                continue
            new = len(step)
            step.append({})
            length.append(length[last] + 1)
            state = last
            while state >= 0 and token not in step[state]:
                step[state][token] = new
                state = link[state]
            if state < 0:
                link.append(0)
            else:
                link.append(-1)
                target = step[state][token]
                link[new] = target if length[target] == length[state] + 1 else self._split(state, token, target)
            last = new

    def spans(self, sequence: list[int], size: int) -> list[tuple[int, int]]:
        """Maximal stretches covered by matches of at least ``size`` tokens."""
        step, link, length = self.next, self.link, self.length
        state = matched = 0
        out: list[tuple[int, int]] = []
        for end, token in enumerate(sequence, 1):
            while state and token not in step[state]:
                state = link[state]
                matched = length[state]
            target = step[state].get(token)
            if target is None:
                continue
            state, matched = target, matched + 1
            if matched >= size:
                start = end - matched
                if out and start <= out[-1][1]:
                    out[-1] = (min(start, out[-1][0]), end)
                else:
                    out.append((start, end))
        return out


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """Each document without the words that stand in a window of ``size`` words
    which also starts in a document with a smaller id.

    Returns id, text (the kept words joined by one space), n_words and n_removed.
    Windows are judged on the input, not on what is left. Null, empty and short
    texts lose nothing. See ``repeats`` for repeated and missing ids.
    """

    def read(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(data, offsets)
        return words.hashes(), words.first

    def compare(tokens: np.ndarray, length: np.ndarray, doc: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begin = np.append(0, np.cumsum(length))
        found = []
        bounds = np.append(heads(anchor), len(anchor))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            shard, waiting = SuffixAutomaton(), []
            for k in range(a, b):
                if waiting and doc[k] != doc[k - 1]:
                    for earlier in waiting:
                        shard.add(earlier)
                    waiting = []
                passage = tokens[begin[k] : begin[k + 1]].tolist()
                found += [(k, *span) for span in shard.spans(passage, size)]
                waiting.append(passage)
        return tuple(np.array(found, np.int64).reshape(-1, 3).T)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                for start, end in np.frombuffer(spans.as_py(), np.uint32).reshape(-1, 2)[::-1].tolist():
                    del words[start:end]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                                             ["id", "text", "n_words", "n_removed"])

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return repeated_spans(given, size, min(GRAM, size), read, compare).mapInArrow(finish, "id long, text string, n_words long, n_removed long").withColumnRenamed("id", id_col).withColumnRenamed("text", text_col)


def removed_passages(docs: DataFrame) -> DataFrame:
    """A digest of every document after the removal of repeated 50-word passages."""
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
