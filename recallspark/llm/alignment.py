"""Align the tokens that two tokenizers make of the same texts.

Both token sequences end at the same byte, so aligning them is merging two
sorted lists of token ends. Binary searches on the diagonals of that merge cut
it into pieces of equal work, which are merged on their own; a group of tokens
that reaches over a cut is put together again from the ends found on both
sides.

How many documents link two ids is counted over the whole corpus. Each batch of
texts tells its distinct id pairs once, and gets their counts back, so neither
texts nor tokens are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.byte_bpe import PATTERN
from recallspark.llm.hashing import text_batches
from recallspark.plans.workspace import new_run_dir

#: Token ends in a piece of the merge.
PIECE = 2**16
ENDLESS = re.compile(r"\s{50000}")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 letters are themselves, the other bytes follow from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def byte_level_tokens(vocabulary: str) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary (JSON text of a tokenizer);
    none for special tokens, which no text gives."""
    letters, given = byte_letters(), json.loads(vocabulary)
    ids, special = given["model"]["vocab"], {t["id"] for t in given["added_tokens"]}
    out = [b""] * (max(ids.values(), default=-1) + 1)
    for token, k in ids.items():
        if k not in special:
            out[k] = bytes(letters[c] for c in token)
    return out


def merged_by_id(vocabulary: str) -> bool:
    """Whether merges come in the order of the ids that they make, so that ids can serve as ranks."""
    model = json.loads(vocabulary)["model"]
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    return made == sorted(made)


def byte_level_encoder(vocabulary: str, ranks: dict[bytes, int] | None) -> Callable[[str], list[int]]:
    """A function that gives the ids of a text. With ranks, a faster library does
    the same work, but for texts with endless white space, which it can't split."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    @cache
    def plain() -> Tokenizer:
        made = Tokenizer.from_str(vocabulary)
        made.encode_special_tokens = True
        return made

    fast = ranks and Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: plain().encode(text, add_special_tokens=False).ids if not fast or ENDLESS.search(text) else fast.encode_ordinary(text)


def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of each id of a sentence piece model."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    text = lambda k: pieces.id_to_piece(k)
    return [bytes([int(text(k)[3:5], 16)]) if pieces.is_byte(k) else text(k).replace("▁", " ").encode() for k in range(pieces.get_piece_size())]


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of a and of b lie before each cut of their merge (of equal ends, a's first)."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two sequences with these (rising) ends, which cover the same bytes.

    Returns the positions of both tokens of each link, and how many tokens of
    each sequence lie before the end of each group."""
    out = []
    i, j = merge_cuts(a, b, piece)
    for i0, i1, j0, j1 in zip(i[:-1], i[1:], j[:-1], j[1:], strict=True):
        # Each token end closes a stretch that lies in one token of either sequence.
        of_a = j0 + np.searchsorted(b[j0:j1], a[i0:i1])
        of_b = i0 + np.searchsorted(a[i0:i1], b[j0:j1], side="right")
        # The end of a that equals one of b may lie just before the cut.
        joint = a[np.maximum(of_b - 1, 0)] == b[j0:j1]
        own = np.arange(j0, j1)
        out.append((np.concatenate((np.arange(i0, i1), of_b[~joint])), np.concatenate((of_a, own[~joint])), of_b[joint], own[joint] + 1))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate((none, *x)) for x in (zip(*out, strict=True) if out else ((), (), (), ())))


def listed_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, numbers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All groups written as a1,a2|b1;a3|b2,b3; and where each group ends in that text.

    ``numbers``: every id followed by a comma, then all by |, then all by ;"""
    size = len(numbers) // 3
    before_a, before_b = np.append(0, cut_a), np.append(0, cut_b)
    what = np.empty(len(ids_a) + len(ids_b), np.int64)
    # Tokens of a stand behind all groups before theirs, those of b also behind the a tokens of their own.
    place_a = np.arange(len(ids_a)) + np.repeat(before_b[:-1], np.diff(before_a))
    place_b = np.arange(len(ids_b)) + np.repeat(before_a[1:], np.diff(before_b))
    what[place_a], what[place_b] = ids_a, ids_b
    what[place_a[cut_a - 1]] += size
    what[place_b[cut_b - 1]] += 2 * size
    text = numbers.take(pa.array(what))
    ends = np.frombuffer(text.buffers()[1], np.int32)[: len(text) + 1]
    return np.frombuffer(text.buffers()[2] or b"", np.uint8), ends[cut_a + cut_b]


def joined(ids: np.ndarray, tokens: pa.Array) -> np.ndarray:
    return np.frombuffer(tokens.take(pa.array(ids)).buffers()[2] or b"", np.uint8)


def flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids end to end, and where each begins (and the end)."""
    first = np.cumsum([0, *map(len, lists)])
    out = np.empty(first[-1], np.int64)
    for x, at, end in zip(lists, first[:-1], first[1:], strict=True):
        out[at:end] = x
    return out, first


def aligned_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text, with a space before it, as two vocabularies cut it.

    A is a byte-level vocabulary (JSON), B a sentence piece model that sets the
    space itself. Returns, for each row: id, n_a, n_b, n_groups (stretches
    between two bytes at which tokens of both end), n_links (overlapping
    tokens), n_best (links whose ids are linked in as many documents as any
    pair with the same A id), count_sum (documents that link the ids, summed
    over links) and groups_sha256. Special tokens' strings are plain text.
    Null and empty texts, and those that one of the vocabularies does not give
    back byte for byte, have no tokens. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as file:
        vocabulary = file.read()
    with open(piece_path, "rb") as file:
        model = file.read()
    tokens_a, tokens_b = pa.array(byte_level_tokens(vocabulary), pa.binary()), pa.array(piece_tokens(model), pa.binary())
    length_a, length_b = (np.diff(np.frombuffer(t.buffers()[1], np.int32)[: len(t) + 1]).astype(np.int64) for t in (tokens_a, tokens_b))
    ids = range(max(len(tokens_a), len(tokens_b)))
    numbers = pa.array([f"{k}{mark}" for mark in ",|;" for k in ids])
    width, ranked = len(tokens_b), merged_by_id(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        cut_a = byte_level_encoder(vocabulary, {t.as_py(): k for k, t in enumerate(tokens_a) if t.as_py()} if ranked else None)
        cut_b = SentencePieceProcessor(model_proto=model)
        for number, (batch, _, offsets) in enumerate(text_batches(batches)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            a, first_a = flat([cut_a(f" {t}") for t in texts])
            b, first_b = flat(cut_b.encode(texts, num_threads=1))
            size = np.where(np.diff(offsets) > 0, np.diff(offsets) + 1, 0)
            total = lambda x, first: np.diff(np.append(0, np.cumsum(x))[first])
            sound = (size > 0) & (total(length_a[a], first_a) == size) & (total(length_b[b], first_b) == size)
            keep = lambda x, first: x[np.repeat(sound, np.diff(first))]
            want = np.frombuffer("".join(f" {t}" for t, ok in zip(texts, sound, strict=True) if ok).encode(), np.uint8)
            differ = np.flatnonzero((joined(keep(a, first_a), tokens_a) != want) | (joined(keep(b, first_b), tokens_b) != want))
            sound[np.flatnonzero(sound)[np.searchsorted(np.cumsum(size[sound]), differ, side="right")]] = False
            a, b, n_a, n_b = keep(a, first_a), keep(b, first_b), np.diff(first_a) * sound, np.diff(first_b) * sound
            i, j, end_a, end_b = overlaps(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
            # Documents end where groups end.
            last = np.searchsorted(end_a, np.cumsum(n_a), side="right")
            listed, ends = listed_groups(a, b, end_a, end_b, numbers)
            ends, last = np.append(0, ends), np.append(0, last)
            digests = [hashlib.sha256(listed[ends[x] : ends[y] - 1]).hexdigest() if y > x else "" for x, y in zip(last[:-1], last[1:], strict=True)]
            # The distinct id pairs of each document, as numbers in those of the batch, and how often each is linked.
            doc = np.repeat(np.arange(len(texts)), n_a)[i]
            pairs, pair = np.unique(a[i] * width + b[j], return_inverse=True)
            held, times = np.unique(doc * max(len(pairs), 1) + pair, return_counts=True)
            owner, pair = np.divmod(held, max(len(pairs), 1))
            yield pa.RecordBatch.from_pydict({
                "batch": [TaskContext.get().partitionId() * 2**32 + number], "id": [batch.column("id")], "n_a": [n_a], "n_b": [n_b], "n_groups": [np.diff(last)], "digest": [digests],
                "n_pairs": [np.bincount(owner, minlength=len(texts))], "pair": [pair.astype(np.int32).tobytes()], "times": [times.astype(np.int32).tobytes()],
                "pairs": [pairs], "seen": [np.bincount(pair, minlength=len(pairs))]}, schema=layout)

    longs = pa.list_(pa.int64())
    layout = pa.schema([("batch", pa.int64()), ("id", longs), ("n_a", longs), ("n_b", longs), ("n_groups", longs), ("digest", pa.list_(pa.string())), ("n_pairs", longs),
                        ("pair", pa.binary()), ("times", pa.binary()), ("pairs", longs), ("seen", longs)])
    out = new_run_dir(spark, "alignment")
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    given.mapInArrow(read, "batch long, id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digest array<string>, n_pairs array<long>, pair binary, times binary, "
                     "pairs array<long>, seen array<long>").write.parquet(f"{out}/batches")
    batches = spark.read.parquet(f"{out}/batches")
    told = batches.select("batch", F.explode(F.arrays_zip("pairs", "seen")).alias("_p")).select("batch", F.col("_p.pairs").alias("pair"), F.col("_p.seen").alias("seen"))
    counts = told.groupBy("pair").agg(F.sum("seen").alias("n")).withColumn("a", F.expr(f"pair div {width}"))
    counts.write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    judged = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    # A batch has each pair once, so its answer is no larger than what it told.
    answers = told.join(judged, "pair").groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("known"))

    def finish(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for k in range(part.num_rows):
                row = {name: part.column(name)[k] for name in part.schema.names}
                pair, times = (np.frombuffer(row[c].as_buffer(), np.int32) for c in ("pair", "times"))
                sums = {c: row[c].values.to_numpy(zero_copy_only=False).astype(np.int64) if row[c].is_valid else np.zeros(0, np.int64) for c in ("n", "best")}
                end = np.append(0, np.cumsum(row["n_pairs"].values.to_numpy()))
                total = lambda x: np.diff(np.append(0, np.cumsum(x))[end])
                yield pa.RecordBatch.from_arrays(
                    [*(row[c].values for c in ("id", "n_a", "n_b", "n_groups")), *map(pa.array, (total(times), total(times * sums["best"][pair]), total(times * sums["n"][pair]))), row["digest"].values],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    told_back = batches.drop("pairs", "seen").join(answers, "batch", "left").select("*", F.col("known.n").alias("n"), F.col("known.best").alias("best")).drop("known")
    return told_back.mapInArrow(finish, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string").withColumnRenamed("id", id_col)
